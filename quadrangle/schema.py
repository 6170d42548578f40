"""Schemas for the store tables and the two extracts, and their cell validation rules.

``unitid`` identifies a campus. ``opeid`` is its student-aid id, which can be shared between
campuses and can change. Fact tables reference ``opeid``, so ``(opeid, year)`` is not unique there.
"""

from collections.abc import Iterable
from dataclasses import dataclass

DECIMAL = "decimal(18,10)"

# Column types of the six store tables, in column order.
STORE_TABLES: dict[str, dict[str, str]] = {
    "institution": {
        "unitid": "bigint",
        "opeid": "bigint",
        "instnm": "string",
        "accredagency": "string",
        "control": "int",
        "region": "int",
        "main": "boolean",
        "numbranch": "int",
        "preddeg": "int",
        "highdeg": "int",
        "zip": "string",
        "city": "string",
        "addr": "string",
        "latitude": DECIMAL,
        "longitud": DECIMAL,
        "fips": "int",
        "cbsa": "int",
        "cbsatype": "int",
        "csa": "int",
        "c21basic": "int",
        "c21ipug": "int",
        "c21ipgrd": "int",
        "c21ugprf": "int",
        "c21enprf": "int",
        "c21szset": "int",
        "created_at": "date",
        "updated_at": "date",
    },
    "loan": {
        "loan_id": "bigint",
        "opeid": "bigint",
        "cdr2": DECIMAL,
        "cdr3": DECIMAL,
        "year": "int",
        "dbrr5_fed_ug_rt": "double",
    },
    "graduation": {
        "graduation_id": "bigint",
        "opeid": "bigint",
        "year": "int",
        "ugnonds": "int",
        "grads": "int",
        "md_earn_wne_4yr": "int",
    },
    "faculty": {
        "faculty_id": "bigint",
        "opeid": "bigint",
        "year": "int",
        "avgfacsal": "int",
    },
    "admission": {
        "admission_id": "bigint",
        "opeid": "bigint",
        "year": "int",
        "adm_rate": "double",
        "satvrmid": "int",
        "satmtmid": "int",
        "satwrmid": "int",
        "actcmmid": "double",
        "admcon7": "string",
    },
    "tuition": {
        "tuition_id": "bigint",
        "opeid": "bigint",
        "year": "int",
        "tuitionfee_in": "int",
        "tuitionfee_out": "int",
        "tuitionfee_prog": "int",
        "tuitfte": "int",
        "costt4_a": "int",
        "costt4_p": "int",
    },
}

COLUMN_TYPES = {
    column: data_type
    for schema in STORE_TABLES.values()
    for column, data_type in schema.items()
}
FACT_TABLES = ("loan", "graduation", "faculty", "admission", "tuition")
FACT_KEY = ("opeid", "year")


def id_column(table: str) -> str:
    """Return the name of a fact table's surrogate key column."""
    return f"{table}_id"


def to_ddl(columns: dict[str, str]) -> str:
    """Convert a column-to-type mapping to a Spark DDL schema string."""
    return ", ".join(f"{column} {data_type}" for column, data_type in columns.items())


FACT_MEASURES = {
    table: tuple(
        c for c in STORE_TABLES[table] if c not in (id_column(table), *FACT_KEY)
    )
    for table in FACT_TABLES
}

INSTITUTION_COLUMNS = tuple(STORE_TABLES["institution"])
ID_COLUMNS = ("unitid", "opeid")
DESCRIPTIVE_COLUMNS = (
    "instnm",
    "accredagency",
    "control",
    "region",
    "main",
    "numbranch",
    "preddeg",
    "highdeg",
    "zip",
    "city",
    "addr",
)
LOCATION_COLUMNS = ("latitude", "longitud", "fips", "cbsa", "cbsatype", "csa")
CLASSIFICATION_COLUMNS = (
    "c21basic",
    "c21ipug",
    "c21ipgrd",
    "c21ugprf",
    "c21enprf",
    "c21szset",
)
MEASURES = tuple(column for measures in FACT_MEASURES.values() for column in measures)
SAT_SECTIONS = ("satvrmid", "satmtmid", "satwrmid")

# Measures that are truncated to integers and zero-filled when not reported.
INTEGER_MEASURES = (
    *FACT_MEASURES["graduation"],
    *FACT_MEASURES["faculty"],
    *SAT_SECTIONS,
    "actcmmid",
    *FACT_MEASURES["tuition"],
)

# Validation rules: required columns, maximum string lengths in code points, inclusive code ranges.
REQUIRED_COLUMNS = ("unitid", "instnm")
MAX_LENGTHS = {"instnm": 255, "accredagency": 255, "zip": 10, "city": 30, "addr": 100}
DOMAINS = {"control": (1, 3), "region": (0, 9), "preddeg": (0, 4), "highdeg": (0, 4)}

# Strings treated as missing values in both extracts.
MISSING_MARKERS = (
    "",
    " ",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)
SUPPRESSED_MARKER = "PrivacySuppressed"


@dataclass(frozen=True)
class Extract:
    """A yearly source extract: its columns, missing-value markers and file naming convention."""

    name: str
    columns: tuple[str, ...]
    missing_markers: tuple[str, ...]
    year_pattern: str
    year_offset: int

    @property
    def files_table(self) -> str:
        """Name of the staging table that holds deliveries as whole files."""
        return f"{self.name}_files"

    @property
    def rows_table(self) -> str:
        """Name of the staging table that holds deliveries parsed into rows of strings."""
        return f"{self.name}_rows"

    @property
    def quarantine(self) -> str:
        """Name of the store table that holds records quarantined during loads."""
        return f"{self.name}_quarantine"


# Scorecard files are named by academic year and assigned to the year in which it ends.
SCORECARD = Extract(
    name="scorecard",
    columns=(*ID_COLUMNS, *DESCRIPTIVE_COLUMNS, *MEASURES),
    missing_markers=(*MISSING_MARKERS, SUPPRESSED_MARKER),
    year_pattern="MERGED_?([0-9]{4})_[0-9]{2}_",
    year_offset=1,
)
DIRECTORY = Extract(
    name="directory",
    columns=(*ID_COLUMNS, "instnm", *LOCATION_COLUMNS, *CLASSIFICATION_COLUMNS),
    missing_markers=MISSING_MARKERS,
    year_pattern="([0-9]{4})",
    year_offset=0,
)
EXTRACTS = {extract.name: extract for extract in (SCORECARD, DIRECTORY)}


def _build_record_schema(columns: Iterable[str]) -> dict[str, str]:
    metadata_columns = {
        "row_id": "bigint",
        "file_path": "string",
        "landed_at": "timestamp",
    }
    return metadata_columns | dict.fromkeys(columns, "string")


_ARCHIVE_SCHEMA = {"file_path": "string", "landed_at": "timestamp", "content": "binary"}

# Staging tables for pending deliveries: parsed rows (``row_id`` is the load order) or whole files.
DELIVERY_TABLES = {
    "scorecard_rows": _build_record_schema(SCORECARD.columns),
    "directory_rows": _build_record_schema(DIRECTORY.columns),
    "scorecard_files": _ARCHIVE_SCHEMA,
    "directory_files": _ARCHIVE_SCHEMA,
    "directory_measure_files": _ARCHIVE_SCHEMA,
}
