"""Append jobs for extract records: all-or-nothing per file, or using the available columns."""

import datetime
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr, isnull

from quadrangle.extracts.cleaning import DEFAULT_LOAD_DATE, build_audit_date_columns
from quadrangle.extracts.records import (
    is_missing,
    is_unparseable,
    is_valid,
    read_records,
    fill_missing_with_zero,
)
from quadrangle.extracts.screening import add_opeid_known_flag
from quadrangle.functions.nulls import has
from quadrangle.operators.joins import lookup
from quadrangle.plans.fact_ids import with_fact_ids
from quadrangle.schema import (
    CLASSIFICATION_COLUMNS,
    DIRECTORY,
    FACT_MEASURES,
    FACT_TABLES,
    INSTITUTION_COLUMNS,
    MEASURES,
    SCORECARD,
)
from quadrangle.sources.scratch import materialize
from quadrangle.sources.store import Table
from quadrangle.sources.tables import (
    Source,
    open_tables,
    open_target_store,
    create_working_copy,
)


def append_all_or_nothing(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Append scorecard records to the five fact tables, all-or-nothing per file and table.

    A record is invalid for a table if its file has no year, its opeid matches no institution, or
    one of that table's measures cannot be parsed. Returns ``offered_rows``, ``bad_rows`` and
    ``appended_rows`` per file and table.
    """
    tables = open_tables(spark, source)
    records_df = materialize(read_records(tables, SCORECARD, ("opeid", *MEASURES)))
    has_opeid = ~is_missing("opeid")
    has_invalid_key = isnull("year") | ~col("opeid_known")
    bad_row_counts = [
        count_if(has_opeid & (has_invalid_key | is_unparseable(*measures))).alias(
            f"bad_{table}"
        )
        for table, measures in FACT_MEASURES.items()
    ]
    file_stats_df = materialize(
        add_opeid_known_flag(records_df, tables["institution"])
        .groupBy("file_path")
        .agg(count_if(has_opeid).alias("offered_rows"), *bad_row_counts)
    )

    facts_df = fill_missing_with_zero(
        with_fact_ids(records_df, tables).filter(has_opeid)
    )
    facts_df = lookup(facts_df, file_stats_df, "file_path", row_key="row_id")
    valid_dfs = {table: facts_df.filter(f"bad_{table} = 0") for table in FACT_TABLES}
    create_working_copy(spark, tables, target).write(append=valid_dfs).publish()

    bad_count_cols = [col(f"bad_{table}").alias(table) for table in FACT_TABLES]
    return file_stats_df.unpivot(
        ["file_path", "offered_rows"], bad_count_cols, "table_name", "bad_rows"
    ).select(
        "file_path",
        "table_name",
        "offered_rows",
        "bad_rows",
        expr("if(bad_rows = 0, offered_rows, 0)").alias("appended_rows"),
    )


def get_appendable_columns(
    requested: Iterable[str], available: Sequence[str]
) -> list[str]:
    """Return the requested columns that exist, except classification codes (only ever merged)."""
    return [
        c
        for c in dict.fromkeys(requested)
        if c in available and c not in CLASSIFICATION_COLUMNS
    ]


def append_available_columns(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    table: str = "directory_listing",
    requested: Sequence[str] = INSTITUTION_COLUMNS,
    load_date: datetime.date = DEFAULT_LOAD_DATE,
) -> DataFrame:
    """Append valid directory records to a wider table, leaving missing columns null.

    ``table`` is created with the ``institution`` schema if it does not exist in ``target``. Records
    are not merged or deduplicated. Returns the table as read back after the write.
    """
    source_cols = get_appendable_columns(DIRECTORY.columns, DIRECTORY.columns)
    valid_df = (
        read_records(open_tables(spark, source), DIRECTORY, source_cols)
        .filter(has("unitid", "opeid") & is_valid())
        .withColumns(build_audit_date_columns(load_date))
    )
    store = open_target_store(spark, target)
    if table not in store:
        store = store.create({table: Table.declared("institution")})
    output_df = valid_df.select(get_appendable_columns(requested, valid_df.columns))
    return store.write(append={table: output_df}).publish()[table]
