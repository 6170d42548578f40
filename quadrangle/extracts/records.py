"""Type casting and cell-level validation, shared by all readers of extract records."""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull

from quadrangle.functions import cells
from quadrangle.functions.file_years import file_year
from quadrangle.functions.sql_text import to_sql_array
from quadrangle.operators.sizing import repartition_if_small
from quadrangle.schema import INTEGER_MEASURES, Extract
from quadrangle.sources.tables import Tables

# Casting up to this many columns is cheaper than shuffling the records for more parallelism.
_FEW_COLUMNS_THRESHOLD = 3


def cast_records(
    records: DataFrame, extract: Extract, columns: Sequence[str] | None = None
) -> DataFrame:
    """Cast ``columns`` (default: all extract columns) to their storage types without a shuffle.

    Missing and unparseable values become null. Unselected extract columns are dropped, and all
    other columns pass through. Two columns are added: ``year`` is the file year, and ``problems``
    maps each invalid column to the ``rule`` it violates (``required``, ``type``, ``length`` or
    ``domain``) and its raw ``cell`` value.
    """
    columns = extract.columns if columns is None else columns
    passthrough_columns = [
        c for c in records.columns if c not in (*extract.columns, *columns)
    ]
    columns_by_kind = defaultdict(list)
    cleaned_exprs = {}
    for column in columns:
        kind = cells.cell_kind(column)
        cleaned_exprs[column] = f"{kind}_cells[{len(columns_by_kind[kind])}]"
        columns_by_kind[kind].append(column)
    array_exprs = [
        f"{cells.clean_cells(kind_columns, kind, extract.missing_markers)} AS {kind}_cells"
        for kind, kind_columns in columns_by_kind.items()
    ]
    cast_exprs = [
        f"{cells.cast_to_stored_type(column, expr)} AS {column}"
        for column, expr in cleaned_exprs.items()
    ]
    # Catalyst inlines a projected expression into every filter that references it. Exploding a
    # one-element array prevents this, so each record is parsed once however often downstream
    # steps read `problems`.
    return (
        records.selectExpr("*", *array_exprs)
        .selectExpr(
            *passthrough_columns,
            *cast_exprs,
            f"{_build_error_map_sql(cleaned_exprs)} AS problems",
        )
        .withColumns(
            {"problems": F.expr("explode(array(problems))"), "year": file_year(extract)}
        )
    )


def _build_error_map_sql(cleaned_exprs: Mapping[str, str]) -> str:
    """Build the SQL for a record's error map, whose entries are only evaluated if it is invalid."""
    conditions, entries = [], []
    for column, expr in cleaned_exprs.items():
        cast_expr = cells.cast_to_stored_type(column, expr)
        violations = {"type": f"{cast_expr} IS NULL AND {expr} IS NOT NULL"}
        violations |= cells.build_violation_conditions(column, cast_expr)
        conditions += violations.values()
        when_clauses = " ".join(
            f"WHEN {condition} THEN ('{column}', named_struct('rule', '{rule}', 'cell', {column}))"
            for rule, condition in violations.items()
        )
        entries.append(f"CASE {when_clauses} END")
    has_violation = f"array_contains({to_sql_array(conditions)}, true)"
    # array_compact() uses a lambda internally, which would exclude all casts from whole-stage
    # codegen.
    non_null_entries = f"array_except({to_sql_array(entries)}, array(NULL))"
    return f"map_from_entries(if({has_violation}, {non_null_entries}, array()))"


def read_records(
    tables: Tables, extract: Extract, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read the extract's ``<name>_rows`` table as typed records."""
    records = tables[extract.rows_table]
    if columns is None or len(columns) > _FEW_COLUMNS_THRESHOLD:
        records = repartition_if_small(records, "row_id")
    return cast_records(records, extract, columns)


def fill_missing_with_zero(
    records: DataFrame, columns: Sequence[str] = INTEGER_MEASURES
) -> DataFrame:
    """Replace nulls in ``columns`` with 0, as the fact tables store them. Expects valid records."""
    return records.na.fill(0, [c for c in columns if c in records.columns])


def is_valid() -> Column:
    """True if the record's typed columns have no validation errors."""
    return F.expr("size(problems) = 0")


def is_unparseable(*columns: str) -> Column:
    """True if any of ``columns`` has a raw value that cannot be cast to the column's type."""
    return F.expr(
        " OR ".join(f"problems['{column}'].rule <=> 'type'" for column in columns)
    )


def is_missing(column: str) -> Column:
    """True if the raw value is empty or a missing-value marker."""
    return isnull(column) & ~is_unparseable(column)


def count_unparseable_cells() -> Column:
    """Count the unparseable values in the record."""
    return F.expr(
        "size(map_filter(problems, (name, problem) -> problem.rule = 'type'))"
    )


def get_invalid_raw_value(column: str) -> Column:
    """Return the column's raw value if it is invalid, otherwise null."""
    return F.expr(f"problems['{column}'].cell")
