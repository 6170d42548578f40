"""Pure-Python reference implementation of the loads, processing one record at a time."""

import csv
import datetime
import io
import re
from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path

import pyarrow.parquet as pq

from quadrangle import schema
from quadrangle.schema import DIRECTORY, SCORECARD, Extract

LOAD_DATE = datetime.date(2026, 7, 1)


def read_table(folder: str, name: str) -> list[dict]:
    return pq.read_table(Path(folder, f"{name}.parquet")).to_pylist()


def file_year(path: str, extract: Extract) -> int | None:
    match = re.search(extract.year_pattern, path.rpartition("/")[2])
    return int(match[1]) + extract.year_offset if match else None


def validate_cell(
    column: str, cell: str | None, extract: Extract
) -> tuple[object, str | None]:
    """Return the cell's typed value and the validation rule it violates, if any."""
    data_type = schema.COLUMN_TYPES[column]
    pattern = (
        "[0-9]+"
        if column in schema.ID_COLUMNS
        else r"([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    )
    number = Decimal(cell) if re.fullmatch(f" *[+-]?{pattern} *", cell or "") else None
    is_missing = cell is None or cell in extract.missing_markers or number == -999
    if data_type != "string" and not is_missing:
        is_infinite = re.fullmatch("[+-]?inf(inity)?", cell, re.IGNORECASE | re.ASCII)
        is_missing = is_infinite or (
            number is not None and not -(2**63) <= number <= 2**63 - 1
        )
    if is_missing:
        return None, "required" if column in schema.REQUIRED_COLUMNS else None
    if data_type == "string":
        return cell, (
            "length" if len(cell) > schema.MAX_LENGTHS.get(column, len(cell)) else None
        )
    value = None if number is None else _cast_to_stored_type(column, data_type, number)
    if value is None:
        return None, "type"
    low, high = schema.DOMAINS.get(column, (value, value))
    return value, None if low <= value <= high else "domain"


def _cast_to_stored_type(column: str, data_type: str, number: Decimal):
    if data_type == "boolean":
        return bool(number) if number in (0, 1) else None
    if data_type == "double":
        return float(int(number) if column in schema.INTEGER_MEASURES else number)
    if data_type == schema.DECIMAL:
        if not -(10**8) < number < 10**8:
            return None
        rounded = number.quantize(Decimal("1e-10"), ROUND_HALF_UP)
        return rounded if abs(rounded) < 10**8 else None
    if column not in schema.INTEGER_MEASURES and number != int(number):
        return None
    return (
        int(number)
        if data_type == "bigint" or -(2**31) <= int(number) < 2**31
        else None
    )


def parse_record(record: dict, extract: Extract) -> dict:
    """Return the typed record with its ``year`` and its ``missing`` and ``invalid`` column sets."""
    validated = {
        column: validate_cell(column, record[column], extract)
        for column in extract.columns
    }
    return record | {
        **{column: value for column, (value, _) in validated.items()},
        "year": file_year(record["file_path"], extract),
        "missing": {
            c
            for c, (value, rule) in validated.items()
            if value is None and rule != "type"
        },
        "invalid": {c for c, (_, rule) in validated.items() if rule},
    }


def parse_csv(content: bytes) -> tuple[str, list[str], list[list[str]]]:
    """Parse CSV bytes and return the encoding, header and records."""
    try:
        encoding, text = "UTF-8", content.decode("utf-8-sig")
    except UnicodeDecodeError:
        encoding, text = "ISO-8859-1", content.decode("latin-1")
    lines = [cells for cells in csv.reader(io.StringIO(text, newline="")) if cells]
    return encoding, lines[0] if lines else [], lines[1:]


def read_archived_files(folder: str, extract: Extract) -> list[dict]:
    """Return the parsed archived files in load order, each with its missing columns."""
    files = read_table(folder, extract.files_table)
    for file in files:
        encoding, header, lines = parse_csv(file["content"])
        column_indexes = {
            c: header.index(c.upper()) for c in extract.columns if c.upper() in header
        }
        records = [
            {"file_path": file["file_path"], "record_no": record_no}
            | dict.fromkeys(extract.columns)
            | {
                column: cells[i] or None
                for column, i in column_indexes.items()
                if i < len(cells)
            }
            for record_no, cells in enumerate(lines, start=1)
        ]
        missing_columns = sorted(
            c.upper() for c in extract.columns if c not in column_indexes
        )
        year = file_year(file["file_path"], extract)
        file.update(
            encoding=encoding,
            header=header,
            records=records,
            lacking=missing_columns,
            year=year,
        )
    return sorted(files, key=lambda file: (file["landed_at"], file["file_path"]))


def deduplicate_per_file(records: list[dict], key: str) -> list[dict]:
    first_by_key = {}
    for record in records:
        first_by_key.setdefault((record["file_path"], record[key]), record)
    return list(first_by_key.values())


def select_columns(record: dict, columns) -> dict:
    return {column: record[column] for column in columns}


def get_stored_measures(record: dict) -> dict:
    """Return a valid record's measures as stored in the fact tables, zero-filling integer measures."""
    zeros = {
        c: 0.0 if c == "actcmmid" else 0
        for c in schema.INTEGER_MEASURES
        if record[c] is None
    }
    return select_columns(record, schema.MEASURES) | zeros


def _load_institutions(folder: str) -> tuple[dict[int, dict], dict[int, int]]:
    """Return the stored institutions keyed by unitid, and an opeid-to-unitid lookup."""
    rows = read_table(folder, "institution")
    return {r["unitid"]: r for r in rows}, {r["opeid"]: r["unitid"] for r in rows}


def _new_institution(record: dict) -> dict:
    return dict.fromkeys(schema.INSTITUTION_COLUMNS) | select_columns(
        record, schema.ID_COLUMNS
    )


def load_scorecard(folder: str) -> tuple[list[dict], list[dict], int]:
    """Return the inserted records, the final institutions and the record count after cleaning."""
    institutions, unitid_by_opeid = _load_institutions(folder)
    files = [
        f
        for f in read_archived_files(folder, SCORECARD)
        if f["year"] and not f["lacking"]
    ]
    records = [
        parse_record(record, SCORECARD) for file in files for record in file["records"]
    ]
    cleaned = [record for record in records if "opeid" not in record["missing"]]
    valid = [record for record in cleaned if not record["invalid"]]
    rejected_unitids = set()
    for record in deduplicate_per_file(valid, "opeid"):
        unitid = record["unitid"]
        if unitid not in institutions and (
            unitid in rejected_unitids or record["opeid"] in unitid_by_opeid
        ):
            rejected_unitids.add(unitid)
            continue
        if unitid not in institutions:
            institutions[unitid], unitid_by_opeid[record["opeid"]] = (
                _new_institution(record),
                unitid,
            )
        institutions[unitid].update(select_columns(record, schema.DESCRIPTIVE_COLUMNS))
    inserted = [
        select_columns(record, ("file_path", "record_no", "year", "opeid"))
        | get_stored_measures(record)
        | select_columns(
            institutions[unitid_by_opeid[record["opeid"]]], ("unitid", "instnm")
        )
        for record in valid
        if record["opeid"] in unitid_by_opeid
    ]
    return inserted, list(institutions.values()), len(cleaned)


def load_directory(folder: str) -> list[dict]:
    """Return the institutions after upserting all directory files."""
    institutions, unitid_by_opeid = _load_institutions(folder)
    fact_opeids = {
        row["opeid"]
        for table in schema.FACT_TABLES
        for row in read_table(folder, table)
    }
    referenced_opeids = {
        u: row["opeid"]
        for u, row in institutions.items()
        if row["opeid"] in fact_opeids - {None}
    }
    files = read_archived_files(folder, DIRECTORY)
    records = [
        parse_record(record, DIRECTORY) for file in files for record in file["records"]
    ]
    valid = [
        r
        for r in records
        if not r["missing"] & set(schema.ID_COLUMNS) and not r["invalid"]
    ]
    for record in deduplicate_per_file(valid, "unitid"):
        unitid, opeid = record["unitid"], record["opeid"]
        if (
            unitid_by_opeid.setdefault(opeid, unitid) != unitid
            or referenced_opeids.get(unitid, opeid) != opeid
        ):
            continue
        institution = institutions.setdefault(
            unitid, _new_institution(record) | {"created_at": LOAD_DATE}
        )
        institution.update(
            select_columns(record, ("opeid", "instnm", *schema.LOCATION_COLUMNS)),
            updated_at=LOAD_DATE,
        )
        institution.update(
            {
                c: record[c]
                for c in schema.CLASSIFICATION_COLUMNS
                if record[c] is not None
            }
        )
    return list(institutions.values())


def upsert_sequentially(folder: str) -> tuple[list[dict], list[dict]]:
    """Return the upsert outcome of each deduplicated scorecard record, and the final institutions."""
    institutions, unitid_by_opeid = _load_institutions(folder)
    records = []
    for raw in sorted(
        read_table(folder, "scorecard_rows"), key=lambda row: row["row_id"]
    ):
        record = parse_record(raw, SCORECARD)
        if "opeid" not in record["missing"]:
            key = raw["opeid"] if record["opeid"] is None else record["opeid"]
            records.append(record | {"key": key})
    outcomes = []
    for record in deduplicate_per_file(records, "key"):
        unitid = record["unitid"]
        if record["invalid"] - set(schema.MEASURES):
            outcome = "invalid"
        elif unitid in institutions:
            outcome = "updated"
        elif record["opeid"] in unitid_by_opeid:
            outcome = "opeid_taken"
        else:
            outcome = "inserted"
            institutions[unitid], unitid_by_opeid[record["opeid"]] = (
                _new_institution(record),
                unitid,
            )
        if outcome in ("inserted", "updated"):
            institutions[unitid].update(
                select_columns(record, schema.DESCRIPTIVE_COLUMNS)
            )
        outcomes.append(
            select_columns(record, ("row_id", *schema.ID_COLUMNS))
            | {"outcome": outcome}
        )
    enriched_outcomes = [
        o | {"final_instnm": institutions.get(o["unitid"], {}).get("instnm")}
        for o in outcomes
    ]
    return enriched_outcomes, list(institutions.values())
