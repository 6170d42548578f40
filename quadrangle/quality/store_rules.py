"""Integrity constraints on the store tables, and the checks that audit them."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from quadrangle.functions.cells import build_violation_conditions
from quadrangle.operators.unions import union_by_name
from quadrangle.quality.audits import fact_row_counts
from quadrangle.schema import FACT_TABLES, ID_COLUMNS, STORE_TABLES, id_column
from quadrangle.sources.store import Store
from quadrangle.sources.tables import Source, Tables, open_tables

_UNIQUE_KEYS = (
    *(("institution", column) for column in ID_COLUMNS),
    *((table, id_column(table)) for table in FACT_TABLES),
)


class StoreConstraintError(ValueError):
    """Raised when tables about to be published violate a store constraint."""


def audit_store_rules(spark: SparkSession, source: Source) -> DataFrame:
    """Count the ``offending_rows`` for each store constraint, by table and column.

    Checks that keys are ``unique``, fact opeids are a ``foreign_key`` into ``institution``, doubles
    are ``finite``, and cells satisfy the ``required``, ``length`` and ``domain`` rules.
    """
    tables = open_tables(spark, source)
    return union_by_name(
        [
            *_check_row_constraints(tables),
            *_check_unique_constraints(tables),
            _check_foreign_key_constraints(tables),
        ]
    )


def validate_store_constraints(draft: Store) -> None:
    """Raise ``StoreConstraintError`` to block publishing if the draft violates a constraint."""
    violations = (
        audit_store_rules(draft.spark, draft).filter("offending_rows > 0").collect()
    )
    if violations:
        messages = (
            f"{table}.{column}: {n} rows break {rule}"
            for table, column, rule, n in violations
        )
        raise StoreConstraintError("; ".join(messages))


def _check_result_sql(table: str, column: str, rule: str, count_sql: str) -> str:
    return f"""named_struct('table_name', '{table}', 'column_name', '{column}', 'rule', '{rule}',
        'offending_rows', coalesce({count_sql}, 0))"""


def _build_check_report(df: DataFrame, check_exprs: list[str]) -> DataFrame:
    return df.selectExpr(f"array({', '.join(check_exprs)}) AS found").selectExpr(
        "inline(found)"
    )


def _check_row_constraints(tables: Tables) -> Iterator[DataFrame]:
    for table, columns in STORE_TABLES.items():
        check_exprs = []
        for column, data_type in columns.items():
            conditions = build_violation_conditions(column, column)
            if column == id_column(table):
                conditions["required"] = f"{column} IS NULL"
            if data_type == "double":
                conditions["finite"] = (
                    f"isnan({column}) OR abs({column}) = double('inf')"
                )
            check_exprs += [
                _check_result_sql(table, column, rule, f"count_if({condition})")
                for rule, condition in conditions.items()
            ]
        yield _build_check_report(tables[table], check_exprs)


def _check_unique_constraints(tables: Tables) -> Iterator[DataFrame]:
    for table, column in _UNIQUE_KEYS:
        key_counts = tables[table].filter(isnotnull(column)).groupBy(column).count()
        yield _build_check_report(
            key_counts.filter("count > 1"),
            [_check_result_sql(table, column, "unique", "sum(count)")],
        )


def _check_foreign_key_constraints(tables: Tables) -> DataFrame:
    orphans = fact_row_counts(tables, ["opeid"]).join(
        tables["institution"], "opeid", "left_anti"
    )
    check_exprs = [
        _check_result_sql(t, "opeid", "foreign_key", f"sum({t}_rows)")
        for t in FACT_TABLES
    ]
    return _build_check_report(orphans, check_exprs)
