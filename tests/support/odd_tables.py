"""Generate small tables of edge cases. All names, values and malformed cells are synthetic.

IDs and values are drawn from small pools, so ties, duplicates and chained key conflicts are common.
The data is skewed: one hot opeid accounts for a third of the rows.
"""

import csv
import datetime
import io
import random
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from quadrangle import schema
from quadrangle.schema import DIRECTORY, SCORECARD, Extract

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "binary": pa.binary(),
    schema.DECIMAL: pa.decimal128(18, 10),
}

HOT_OPEID = 9_000_100
_STORED_OPEIDS = [*range(HOT_OPEID, 9_002_600, 100), -2, 0, 7, 2**63 - 1]
_STORED_UNITIDS = [*range(1, 35), -5, 2**63 - 1]
_NAMES = [
    *(f"College {letter}" for letter in "ABCDEFGH"),
    "college a",
    "College A ",
    "Collège",
    "Collège",
    "COLLÈGE",
    'The "Old", Hall',
    "Ａ School",
    "\U0001f393 School",
    "Two\nLines",
]
_EDGE_CASE_CELLS = [
    *schema.MISSING_MARKERS,
    *(
        "PrivacySuppressed",
        "privacysuppressed",
        None,
        "  ",
        "abc",
        "12,500",
        "$9",
        "12d",
        ".",
    ),
    *(
        "-999",
        "-999.0",
        " -0999 ",
        "-9.99e2",
        "-999.5",
        "inf",
        "-Infinity",
        " inf",
        "1e30",
    ),
    *(
        "9223372036854775807",
        "9223372036854775808",
        "-9223372036854775808",
        "3000000000",
    ),
    *(
        "2147483647.9",
        "-2147483648",
        "1200.9",
        "-1.7",
        "-0.5",
        ".5",
        "5.",
        "2.0",
        "+1",
        "1e0",
    ),
    *(
        "007",
        " 3 ",
        "3\n",
        "\t3",
        "٣",
        "-0",
        "10",
        "0.12345678905",
        "99999999.99999999995",
    ),
    *("x" * 11, "\U0001f393" * 30, "y" * 31, "z" * 256),
]
_FILE_NAMES = {
    "scorecard": [
        *("MERGED2018_19_PP.csv", "MERGED_2020_21_PP (1).csv", "MERGED2021_22_PP.csv"),
        *(
            "MERGED2023_24_[x]+%41.csv",
            "_MERGED2019_20_MERGED2001_02_.csv",
            "MERGED2018_19_b.csv",
        ),
        *("MERGED2022_23_PP.csv", "MERGED2023_PP.csv"),
    ],
    "directory": [
        *("hd2019.csv", "HD_2021.csv", "hd 2024.csv"),
        *("hd20221_rv0001.csv", "directory.csv"),
    ],
}


def write_tables(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write all ten tables as Parquet. Omitted tables are empty and omitted values are null."""
    for name, columns in (schema.STORE_TABLES | schema.DELIVERY_TABLES).items():
        arrow_schema = pa.schema(
            {column: _ARROW_TYPES[data_type] for column, data_type in columns.items()}
        )
        table = pa.Table.from_pylist(tables.get(name, []), arrow_schema)
        pq.write_table(table, folder / f"{name}.parquet", row_group_size=200)
    return str(folder)


def generate_edge_case_tables(seed: int, orphans: bool = True) -> dict[str, list[dict]]:
    """Generate all ten tables. With ``orphans``, some fact rows have no matching institution."""
    rng = random.Random(seed)
    tables = {"institution": _generate_institutions(rng)}
    tables |= {
        table: _generate_facts(rng, table, orphans) for table in schema.FACT_TABLES
    }
    for extract in (SCORECARD, DIRECTORY):
        tables[extract.rows_table] = _generate_record_rows(rng, extract)
        tables[extract.files_table] = _files(rng, extract)
    return tables


def _value(rng: random.Random, column: str):
    data_type = schema.COLUMN_TYPES[column]
    if column == "instnm":
        return rng.choice(_NAMES)
    if column == "latitude":
        degrees = ["40", "40", "40", "40.1", "39.9", "-70.2", "90", "12345678.5"]
        return Decimal(rng.choice(degrees))
    if column == "longitud":
        return Decimal(
            rng.choice(["179.9", "-179.9", "180", "-180", "179.8", "-70.2", "181"])
        )
    if column in schema.DOMAINS:
        return rng.randint(*schema.DOMAINS[column])
    if column in schema.INTEGER_MEASURES:
        return rng.choice([0, -3, 1000, 1000, 2**31 - 1, *rng.sample(range(90_000), 5)])
    values_by_type = {
        "int": [-2, 1, 15],
        "string": ["00501", "A", "a", "A ", "Zürich"],
        "boolean": [True, False],
        "double": [0.0, 0.1, 0.1, 0.25, 0.75, 1.0, -0.5, 1.5, round(rng.random(), 7)],
        "date": [datetime.date(2024, 9, 2)],
        schema.DECIMAL: [Decimal("0.05"), Decimal("0.1234567891"), Decimal("-3")],
    }
    return rng.choice(values_by_type[data_type])


def _row(rng: random.Random, columns) -> dict:
    return {c: None if rng.random() < 0.12 else _value(rng, c) for c in columns}


def _generate_institutions(rng: random.Random) -> list[dict]:
    opeids = _STORED_OPEIDS + [None] * len(_STORED_UNITIDS)
    return [
        _row(rng, schema.INSTITUTION_COLUMNS[3:])
        | {"unitid": unitid, "opeid": opeid, "instnm": rng.choice(_NAMES)}
        for unitid, opeid in zip(_STORED_UNITIDS, opeids)
    ]


def _generate_facts(rng: random.Random, table: str, orphans: bool) -> list[dict]:
    # Four stored opeids have no fact rows, and one has only null measures.
    opeids = [
        *_STORED_OPEIDS[:20],
        *_STORED_OPEIDS[25:],
        None,
        *([11, 12] if orphans else []),
    ]
    rows = [
        _row(rng, schema.FACT_MEASURES[table])
        | {
            "opeid": HOT_OPEID if rng.random() < 1 / 3 else rng.choice(opeids),
            "year": rng.choice(
                [2019, 2019, 2019, 2020, 2021, 2022, 2022, 2022, 1999, None]
            ),
        }
        for _ in range(260)
    ]
    rows += [
        *rng.choices(rows, k=25),
        {"opeid": _STORED_OPEIDS[20], "year": 2019},
        {},
        {},
    ]
    ids = rng.sample(range(-50, 5000), len(rows))
    return [row | {schema.id_column(table): row_id} for row, row_id in zip(rows, ids)]


def _generate_record(
    rng: random.Random, extract: Extract, corruption_rate: float
) -> dict:
    if corruption_rate:
        opeids = [*_STORED_OPEIDS, *range(1, 30)]
        unitid = rng.choice([*_STORED_UNITIDS, *range(100, 130)])
    else:
        opeids = _STORED_OPEIDS
        unitid = rng.choice(_STORED_UNITIDS)
    opeid = HOT_OPEID if rng.random() < 1 / 3 else rng.choice(opeids)
    values = {column: _value(rng, column) for column in extract.columns[2:]}
    cells = {c: str(int(v) if isinstance(v, bool) else v) for c, v in values.items()}
    cells |= {
        "unitid": str(unitid),
        "opeid": rng.choice(["{:08d}", "{}", "{}  "]).format(opeid),
    }
    return {
        column: (
            rng.choice(_EDGE_CASE_CELLS)
            if rng.random()
            < corruption_rate * (3 if column in schema.ID_COLUMNS else 1)
            else cell
        )
        for column, cell in cells.items()
    }


def _generate_files(rng: random.Random, extract: Extract, count: int):
    """Yield each file's path, arrival time and records, with duplicates. Some files are uncorrupted."""
    midnight = datetime.datetime(2025, 3, 9, tzinfo=datetime.UTC)
    names = _FILE_NAMES[extract.name]
    for file_index in range(count):
        path = f"MERGED1990_91_ 1234/{file_index}/{names[file_index % len(names)]}"
        delay = datetime.timedelta(
            days=rng.randint(0, 2), microseconds=-rng.randint(0, 1)
        )
        records = [
            _generate_record(rng, extract, (0.01, 0, 0.08)[file_index % 3])
            for _ in range(40)
        ]
        yield path, midnight + delay, records + rng.choices(records, k=4)


def _generate_record_rows(rng: random.Random, extract: Extract) -> list[dict]:
    rows = [
        record | {"file_path": path, "landed_at": landed_at}
        for path, landed_at, records in _generate_files(rng, extract, 12)
        for record in records
    ]
    rows += [row | {"file_path": f"again/{row['file_path']}"} for row in rows[:30]]
    rows.append(
        rows[0] | {"file_path": "only/MERGED2018_19_PP 2019.csv", "opeid": "NULL"}
    )
    ids = rng.sample(range(-100, 10_000), len(rows))
    return [row | {"row_id": row_id} for row, row_id in zip(rows, ids)]


def _files(rng: random.Random, extract: Extract) -> list[dict]:
    files = []
    for file_index, (path, landed_at, records) in enumerate(
        _generate_files(rng, extract, 14)
    ):
        header = [c.upper() for c in rng.sample(extract.columns, len(extract.columns))]
        header.insert(3, 'Note, "é"')
        header += {1: ["OPEID"], 2: ["unitid", "EXTRA", "EXTRA"]}.get(file_index, [])
        if file_index == 9:
            header = [
                name
                for name in header
                if name != "GRADS" and not name.startswith("C21")
            ]
        if file_index == 10:
            header = [name.lower() for name in header]
        lines = [
            [record.get(name.lower(), "a\n\nb") for name in header]
            for record in records
        ]
        lines[5], lines[6], lines[7] = lines[5][:-2], [*lines[6], "beyond"], []
        if file_index == 1:
            lines = [[*cells[:-1], "1"] for cells in lines]
        content = to_csv_bytes(
            [header, *([] if file_index == 11 else lines)], file_index
        )
        files.append(
            {
                "file_path": path,
                "landed_at": landed_at,
                "content": b"" if file_index == 12 else content,
            }
        )
    duplicate_files = [
        file | {"file_path": f"again/{i}.csv"} for i, file in enumerate(files[11:])
    ]
    return files + duplicate_files


def to_csv_bytes(lines: list[list], style: int = 0) -> bytes:
    """Serialize rows to CSV bytes; ``style`` selects the line endings, quoting and encoding."""
    buffer = io.StringIO()
    line_ending = "\r\n" if style % 2 else "\n"
    quoting = csv.QUOTE_ALL if style % 5 == 4 else csv.QUOTE_MINIMAL
    csv.writer(buffer, lineterminator=line_ending, quoting=quoting).writerows(lines)
    content = buffer.getvalue().removesuffix(line_ending if style % 4 == 3 else "")
    return content.encode(
        ("utf-8", "utf-8-sig", "latin-1")[style % 3], errors="replace"
    )
