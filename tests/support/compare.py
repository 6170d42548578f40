"""Helpers for comparing results row by row with a floating-point tolerance."""

import math
from collections import Counter
from collections.abc import Iterable
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from quadrangle.definitions import load_sql_definition
from quadrangle.schema import DELIVERY_TABLES, STORE_TABLES


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB statement against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in (*STORE_TABLES, *DELIVERY_TABLES):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{Path(data_dir, name)}.parquet'"
            )
        return pa.table(connection.sql(statement))


def to_dicts(result: DataFrame | pa.Table | Iterable[dict]) -> list[dict]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    return result.to_pylist() if isinstance(result, pa.Table) else list(result)


def to_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    return sorted(
        map(tuple, df.collect()), key=lambda row: [(v is not None, v) for v in row]
    )


def assert_same_rows(actual, expected, ordered_by: Iterable[str] = ()) -> None:
    """Assert that both results have the same rows, checking order only for ``ordered_by`` columns."""
    actual, expected = to_dicts(actual), to_dicts(expected)
    assert len(actual) == len(expected)
    for column in ordered_by:
        assert [row[column] for row in actual] == [row[column] for row in expected]
    for left, right in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert left.keys() == right.keys()
        differences = {
            c: (left[c], right[c]) for c in left if not _values_equal(left[c], right[c])
        }
        assert not differences, f"{differences} in {left}"


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-8)
    return left == right


def _sort_key(row: dict) -> tuple:
    values = [row[column] for column in sorted(row)]
    exact_values = [
        repr(+v if isinstance(v, Decimal) else v)
        for v in values
        if not isinstance(v, float)
    ]
    rounded_floats = [round(value, 6) for value in values if isinstance(value, float)]
    return [value is None for value in values], exact_values, rounded_floats


def assert_matches_reference_sql(
    result_df: DataFrame, data_dir: str, job_name: str, ordered_by=()
) -> None:
    """Assert that a job's result has the same schema and rows as its reference SQL query."""
    actual = result_df.toArrow()
    expected = run_sql(data_dir, load_sql_definition(job_name))
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(actual, expected, ordered_by)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition, as a measure of skew."""
    partition_sizes = Counter(
        df.selectExpr("spark_partition_id()").toArrow()[0].to_pylist()
    )
    return max(partition_sizes.values()) / partition_sizes.total()
