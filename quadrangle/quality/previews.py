"""Preview pending merges into ``institution`` and report discrepancies between the two sources."""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnull, max_by, struct, translate, trim, when

from quadrangle.extracts.records import read_records
from quadrangle.extracts.screening import directory_updates, scorecard_updates
from quadrangle.functions.nulls import has
from quadrangle.operators.joins import lookup
from quadrangle.operators.ordering import last_per_key
from quadrangle.operators.unions import union_by_name
from quadrangle.quality.audits import fact_row_counts, in_common_years
from quadrangle.schema import (
    DESCRIPTIVE_COLUMNS,
    DIRECTORY,
    FACT_TABLES,
    ID_COLUMNS,
    SCORECARD,
)
from quadrangle.sources.tables import Source, open_tables


def institution_change_preview(spark: SparkSession, source: Source) -> DataFrame:
    """Return each stored value that a scorecard merge would overwrite and its new value, as strings."""
    tables = open_tables(spark, source)
    latest_updates = last_per_key(scorecard_updates(tables), ["unitid"]).alias("new")
    stack_args = ", ".join(
        f"'{c}', string(old.{c}), string(new.{c})" for c in DESCRIPTIVE_COLUMNS
    )
    stack_sql = f"stack({len(DESCRIPTIVE_COLUMNS)}, {stack_args}) AS (column_name, old_value, new_value)"
    return (
        latest_updates.join(tables["institution"].alias("old"), "unitid")
        .selectExpr("unitid", stack_sql, "row_id", "year")
        .filter("old_value IS DISTINCT FROM new_value")
    )


def opeid_change_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Return institutions whose opeid the directory would change, with fact counts for the old opeid.

    ``held_by`` is the institution that currently owns the new opeid, if any.
    """
    tables = open_tables(spark, source)
    institutions = tables["institution"]
    latest_opeids = (
        directory_updates(read_records(tables, DIRECTORY))
        .groupBy("unitid")
        .agg(max_by("opeid", "row_id").alias("new_opeid"))
    )
    changed = (
        institutions.select(*ID_COLUMNS)
        .join(latest_opeids, "unitid")
        .filter("opeid <> new_opeid")
    )
    owners = institutions.selectExpr("opeid AS new_opeid", "unitid AS held_by")
    count_exprs = [
        f"coalesce({table}_rows, 0) AS {table}_rows" for table in FACT_TABLES
    ]
    return (
        lookup(changed, owners, "new_opeid", row_key="unitid")
        .join(fact_row_counts(tables, ["opeid"]), "opeid", "left")
        .selectExpr(
            "unitid", "opeid AS old_opeid", "new_opeid", "held_by", *count_exprs
        )
    )


def source_disagreements(spark: SparkSession, source: Source) -> DataFrame:
    """Return institutions that differ between the two sources, for the years that both cover.

    Compares each source's latest record per unitid and year. ``finding`` is the first match among
    ``only_scorecard``, ``only_directory``, ``opeid_differs``, ``name_differs`` and ``name_format``
    (names that differ only in case or surrounding spaces).
    """
    tables = open_tables(spark, source)
    source_names = (SCORECARD.name, DIRECTORY.name)
    records = union_by_name(
        read_records(tables, extract, (*ID_COLUMNS, "instnm"))
        .filter(has("unitid", "year"))
        .select(
            "unitid", "year", struct("row_id", "opeid", "instnm").alias(extract.name)
        )
        for extract in (SCORECARD, DIRECTORY)
    )
    latest_records = records.groupBy("unitid", "year").agg(
        *(F.max(name).alias(name) for name in source_names)
    )
    finding = (
        when(isnull("directory"), "only_scorecard")
        .when(isnull("scorecard"), "only_directory")
        .when(expr("scorecard.opeid IS DISTINCT FROM directory.opeid"), "opeid_differs")
        .when(
            ~_normalize_name("scorecard.instnm").eqNullSafe(
                _normalize_name("directory.instnm")
            ),
            "name_differs",
        )
        .when(expr("scorecard.instnm IS DISTINCT FROM directory.instnm"), "name_format")
    )
    return (
        in_common_years(
            latest_records, "scorecard IS NOT NULL", "directory IS NOT NULL"
        )
        .withColumn("finding", finding)
        .filter(has("finding"))
        .selectExpr(
            "unitid",
            "year",
            "finding",
            *(f"{name}.opeid AS {name}_opeid" for name in source_names),
            *(f"{name}.instnm AS {name}_name" for name in source_names),
        )
    )


def _normalize_name(column: str) -> Column:
    return translate(trim(column), string.ascii_uppercase, string.ascii_lowercase)
