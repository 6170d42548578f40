"""SQL expressions that clean, cast and validate the raw string cells of an extract.

Numbers are normalized to plain decimal strings and then cast directly to their stored type. They
never pass through a double, so range checks, fractions and rounding are exact at any length.
The functions take and return SQL strings, which keeps a 32-column projection cheap to build.
"""

from collections.abc import Iterable

from quadrangle.functions.sql_text import to_sql_array, bind_sql_variable, to_sql_list
from quadrangle.schema import (
    COLUMN_TYPES,
    DOMAINS,
    ID_COLUMNS,
    MAX_LENGTHS,
    REQUIRED_COLUMNS,
    INTEGER_MEASURES,
)

SENTINEL = -999

_EXPONENT_PATTERN = r"([eE][+-]?[0-9]+)?"
_INTEGER_PATTERN = r"^ *[+-]?[0-9]+ *\z"
_NUMBER_PATTERN = rf"^ *[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++){_EXPONENT_PATTERN} *\z"
_SENTINEL_PATTERN = rf"^ *-[0.]*9\.?9\.?9[0.]*{_EXPONENT_PATTERN} *\z"
_INFINITY_PATTERN = r"^[+-]?(?i:inf|infinity)\z"
# Fast path: nearly every cell matches one of these patterns and needs no normalization.
_PLAIN_ID_PATTERN = r"^[0-9]{1,18}\z"
_PLAIN_INTEGER_PATTERN = r"^-?[1-9][0-9]{0,17}\z"
_PLAIN_DECIMAL_PATTERN = r"^-?[0-9]{1,18}\.0*[1-9][0-9]*\z"

_BIGINT_DIGITS = 19
# A fraction with this many leading zeros underflows to 0 in every stored type.
_MAX_DECIMAL_PLACES = 400
# Placeholder for non-numeric text; it fails every cast.
_UNPARSEABLE_MARKER = "'?'"


def cell_kind(column: str) -> str:
    """Return how a column's cells are parsed: as ``id``, ``text`` or any other ``number``."""
    if column in ID_COLUMNS:
        return "id"
    return "text" if COLUMN_TYPES[column] == "string" else "number"


def is_sentinel(cell: str, kind: str) -> str:
    """Build a predicate for -999. Non-id cells also match as ``-999.0`` or ``-9.99e2``."""
    pattern = _INTEGER_PATTERN if kind == "id" else _SENTINEL_PATTERN
    return f"""(contains({cell}, '-')
        AND {cell} RLIKE r'{pattern}'
        AND try_cast({cell} AS double) <=> {SENTINEL}D)"""


def clean_cells(columns: Iterable[str], kind: str, null_markers: Iterable[str]) -> str:
    """Build an array of cleaned cells of one kind, ready for casting.

    Missing values become null and unparseable numbers become ``?``. All columns share one lambda,
    so the query plan stays small regardless of the column count.
    """
    unparseable_branch = (
        f"WHEN cell NOT RLIKE r'{_INFINITY_PATTERN}' THEN {_UNPARSEABLE_MARKER}"
    )
    branches_by_kind = {
        "text": f"WHEN NOT {is_sentinel('cell', kind)} THEN cell",
        "id": f"""
            WHEN cell RLIKE r'{_PLAIN_ID_PATTERN}' THEN cell
            WHEN {is_sentinel("cell", kind)} THEN NULL
            WHEN cell RLIKE r'{_INTEGER_PATTERN}' THEN string(try_cast(cell AS bigint))
            {unparseable_branch}""",
        "number": f"""
            WHEN cell = '0' THEN cell
            WHEN contains(cell, '.') AND cell RLIKE r'{_PLAIN_DECIMAL_PATTERN}' THEN cell
            WHEN cell RLIKE r'{_PLAIN_INTEGER_PATTERN}' THEN cell
            WHEN cell RLIKE r'{_NUMBER_PATTERN}' THEN {_normalize_decimal("cell")}
            {unparseable_branch}""",
    }
    return f"""transform({to_sql_array(columns)}, cell -> CASE
        WHEN cell IS NULL OR cell IN ({to_sql_list(null_markers)}, '{SENTINEL}') THEN NULL
        {branches_by_kind[kind]}
    END)"""


def _normalize_decimal(number: str) -> str:
    """Rewrite a number as a plain decimal without exponent, padding or redundant zeros.

    The number is parsed into its sign, significant digits and decimal point position. The result
    is null for -999 and for values outside the 64-bit range.
    """
    digits = f"trim(LEADING '0' FROM regexp_replace({number}, '[eE].*|[^0-9]', ''))"
    scale = rf"length(regexp_extract({number}, r'\.([0-9]*)'))"
    exponent = f"double(regexp_extract({number} || 'e0', '[eE]([+-]?[0-9]+)'))"
    parts = f"""named_struct(
        'sign', regexp_extract({number}, '^ *(-?)'),
        'digits', trim(TRAILING '0' FROM digits),
        'point', int(greatest(-{_MAX_DECIMAL_PLACES}D,
            least({_BIGINT_DIGITS + 1}D, length(digits) - {scale} + {exponent}))))"""
    normalized = f"""CASE
        WHEN n.digits = '' THEN '0'
        WHEN n.point = 3 AND n.sign || n.digits = '{SENTINEL}' THEN NULL
        WHEN n.point > {_BIGINT_DIGITS} THEN NULL
        WHEN n.point = {_BIGINT_DIGITS}
            AND n.digits > if(n.sign = '-', '{2**63}', '{2**63 - 1}') THEN NULL
        WHEN n.point >= length(n.digits) THEN n.sign || rpad(n.digits, n.point, '0')
        WHEN n.point > 0 THEN n.sign || overlay(n.digits, '.', n.point + 1, 0)
        ELSE concat(n.sign, '0.', repeat('0', -n.point), n.digits)
    END"""
    return bind_sql_variable(
        "n", bind_sql_variable("digits", digits, parts), normalized
    )


def cast_to_stored_type(column: str, cleaned: str) -> str:
    """Cast a cleaned cell to its column's stored type, or to null if the cast fails."""
    data_type = COLUMN_TYPES[column]
    if data_type == "string":
        return cleaned
    if data_type == "boolean":
        return f"CASE {cleaned} WHEN '1' THEN true WHEN '0' THEN false END"
    if column in INTEGER_MEASURES:
        cleaned = f"try_cast(substring_index({cleaned}, '.', 1) AS bigint)"
    return f"try_cast({cleaned} AS {data_type})"


def build_violation_conditions(column: str, value: str) -> dict[str, str]:
    """Map each of a column's validation rules to a predicate for typed values that violate it."""
    conditions = {}
    if column in REQUIRED_COLUMNS:
        conditions["required"] = f"{value} IS NULL"
    if column in MAX_LENGTHS:
        conditions["length"] = f"length({value}) > {MAX_LENGTHS[column]}"
    if column in DOMAINS:
        low, high = DOMAINS[column]
        conditions["domain"] = f"{value} < {low} OR {value} > {high}"
    return conditions
