"""Check incoming records against the store's constraints, which Parquet does not enforce."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnull, lit

from quadrangle.extracts.records import read_records
from quadrangle.extracts.screening import add_opeid_known_flag
from quadrangle.functions.nulls import has
from quadrangle.operators.joins import lookup
from quadrangle.operators.sizing import can_broadcast
from quadrangle.operators.unions import union_by_name
from quadrangle.schema import COLUMN_TYPES, DIRECTORY, DOMAINS, ID_COLUMNS, SCORECARD
from quadrangle.sources.scratch import materialize
from quadrangle.sources.tables import Source, Tables, open_tables


def _find_invalid_cells(
    tables: Tables, columns: Collection[str], rules: list[str]
) -> DataFrame:
    return union_by_name(
        read_records(tables, extract, [c for c in extract.columns if c in columns])
        .selectExpr("row_id", "explode(problems) AS (column_name, problem)")
        .select(lit(extract.name).alias("source"), "row_id", "column_name", "problem.*")
        .filter(col("rule").isin(rules))
        for extract in (SCORECARD, DIRECTORY)
    )


def check_domains(spark: SparkSession, source: Source) -> DataFrame:
    """Return incoming cells with a missing required name or an out-of-range code."""
    tables = open_tables(spark, source)
    return _find_invalid_cells(tables, ("instnm", *DOMAINS), ["required", "domain"])


def check_types_lengths(spark: SparkSession, source: Source) -> DataFrame:
    """Return incoming cells that cannot be cast to their column's type or exceed its length limit."""
    return _find_invalid_cells(
        open_tables(spark, source), COLUMN_TYPES, ["type", "length"]
    )


def check_unique_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return scorecard records that would violate an ``institution`` key, one row per violation.

    ``unitid_absent``: the record has no unitid. ``unitid_repeated`` and ``opeid_repeated``:
    ``group_size`` records in its file share the id. ``opeid_taken``: another institution owns its opeid.
    """
    tables = open_tables(spark, source)
    lineage_columns = ("row_id", "file_path")
    records = materialize(
        read_records(tables, SCORECARD, ID_COLUMNS).select(
            *lineage_columns, *ID_COLUMNS
        )
    )

    key_columns = [col(key).alias(f"{key}_repeated") for key in ID_COLUMNS]
    key_values = records.unpivot(
        lineage_columns, key_columns, "rule", "key_value"
    ).filter(has("key_value"))
    group_keys = ["file_path", "rule", "key_value"]
    duplicate_keys = (
        key_values.groupBy(*group_keys)
        .agg(count("*").alias("group_size"))
        .filter("group_size > 1")
    )
    duplicates = lookup(
        key_values, duplicate_keys, group_keys, "inner", row_key="row_id"
    )

    owners = tables["institution"].selectExpr("opeid", "unitid AS holder")
    opeid_conflicts = (
        lookup(records, owners, "opeid", "inner", row_key="row_id")
        .filter("unitid <> holder")
        .selectExpr(*lineage_columns, "'opeid_taken' AS rule", "opeid AS key_value")
    )
    missing_unitids = records.filter(isnull("unitid")).selectExpr(
        *lineage_columns, "'unitid_absent' AS rule"
    )
    return union_by_name([duplicates, opeid_conflicts, missing_unitids]).select(
        *lineage_columns, "rule", "key_value", "group_size"
    )


def check_foreign_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return scorecard records whose opeid has no match in ``institution``.

    ``cause`` is ``opeid_changed`` if the unitid exists, with its current opeid in ``stored_opeid``,
    and ``unknown_campus`` otherwise.
    """
    tables = open_tables(spark, source)
    institutions = tables["institution"]
    records = read_records(tables, SCORECARD, ID_COLUMNS).filter(has("opeid"))
    orphans = add_opeid_known_flag(records, institutions).filter("NOT opeid_known")
    orphans = orphans.select("row_id", "file_path", "year", *ID_COLUMNS)
    stored_opeids = institutions.selectExpr(
        "unitid", "'opeid_changed' AS cause", "opeid AS stored_opeid"
    )
    if not can_broadcast(stored_opeids):
        orphans = materialize(orphans)
    return (
        lookup(orphans, stored_opeids, "unitid", row_key="row_id")
        .na.fill({"cause": "unknown_campus"})
        .select("row_id", "file_path", "year", "opeid", "cause", "stored_opeid")
    )
