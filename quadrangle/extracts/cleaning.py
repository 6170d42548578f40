"""Staging tables of extract records that are cleaned and typed but not yet validated."""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, min_by, struct, when

from quadrangle.extracts.records import (
    is_missing,
    is_unparseable,
    read_records,
    cast_records,
    count_unparseable_cells,
)
from quadrangle.functions.nulls import has
from quadrangle.schema import DIRECTORY, SAT_SECTIONS, SCORECARD, INTEGER_MEASURES
from quadrangle.sources.tables import Source, open_tables

# Jobs take the load date as a parameter instead of reading the clock, so reruns are deterministic.
DEFAULT_LOAD_DATE = datetime.date(2026, 7, 1)


def build_audit_date_columns(load_date: datetime.date) -> dict[str, Column]:
    """Build the ``created_at`` and ``updated_at`` audit columns for directory records."""
    return {"created_at": lit(load_date), "updated_at": lit(load_date)}


def clean_scorecard_rows(
    spark: SparkSession, source: Source, zero_fill: Sequence[str] = INTEGER_MEASURES
) -> DataFrame:
    """Return typed scorecard records with their file year and a combined SAT score.

    Records with a missing opeid are dropped. Missing values in the ``zero_fill`` columns become 0.
    Unparseable values become null, never 0, and are counted in ``unreadable_cells``.
    """
    records = read_records(open_tables(spark, source), SCORECARD).filter(
        ~is_missing("opeid")
    )
    fill_exprs = {c: coalesce(c, when(~is_unparseable(c), 0)) for c in zero_fill}
    return records.withColumns(fill_exprs).select(
        "row_id",
        "year",
        *SCORECARD.columns,
        sum(col(section).cast("bigint") for section in SAT_SECTIONS).alias("satcmmid"),
        count_unparseable_cells().alias("unreadable_cells"),
    )


def clean_directory_rows(
    spark: SparkSession, source: Source, load_date: datetime.date = DEFAULT_LOAD_DATE
) -> DataFrame:
    """Return typed directory records with their file year and audit dates.

    Records with a missing unitid or opeid are dropped. No columns are zero-filled.
    """
    return (
        read_records(open_tables(spark, source), DIRECTORY)
        .filter(~is_missing("unitid") & ~is_missing("opeid"))
        .select("row_id", "year", *DIRECTORY.columns, "problems")
        .withColumns(
            build_audit_date_columns(load_date)
            | {"unreadable_cells": count_unparseable_cells()}
        )
        .drop("problems")
    )


def dedup_keep_first(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate scorecard records by file and opeid, keeping the first record's raw values.

    Campuses that share an opeid each have a record, but only one can represent the institution.
    ``group_size`` is the number of records in the group before deduplication.
    """
    non_key_struct = struct(*(c for c in SCORECARD.columns if c != "opeid"))
    records = open_tables(spark, source)["scorecard_rows"].withColumn(
        "cells", non_key_struct
    )
    return (
        cast_records(records, SCORECARD, ["opeid"])
        .filter(has("opeid"))
        .groupBy("file_path", "opeid")
        .agg(
            F.min("row_id").alias("row_id"),
            count("*").alias("group_size"),
            min_by("cells", "row_id").alias("cells"),
        )
        .select("row_id", "file_path", "opeid", "group_size", "cells.*")
    )
