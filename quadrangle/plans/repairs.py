"""Prevent and remove duplicate fact rows caused by redelivered files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, max_by, struct, xxhash64

from quadrangle.extracts import screening
from quadrangle.extracts.records import read_records
from quadrangle.operators.concurrency import run_concurrently
from quadrangle.operators.joins import lookup
from quadrangle.operators.unions import union_by_name
from quadrangle.plans.fact_ids import with_fact_ids
from quadrangle.schema import FACT_KEY, FACT_MEASURES, FACT_TABLES, SCORECARD, id_column
from quadrangle.sources.scratch import materialize
from quadrangle.sources.tables import Source, open_tables, create_working_copy


def replace_reissued_facts(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load tuition, replacing all earlier rows for an opeid and year with those from its latest file.

    Returns the full updated table. ``origin`` indicates whether a row was already ``stored`` or
    comes from an ``extract``, and ``origin_id`` is its stored id or its source ``row_id``.
    """
    tables = open_tables(spark, source)
    measures = FACT_MEASURES["tuition"]
    typed_records = read_records(tables, SCORECARD)
    records = screening.select_fact_records(
        typed_records, tables["institution"], ["file_path", *measures]
    )
    latest_file_path = max_by("file_path", "row_id").alias("file_path")
    latest_files = materialize(records.groupBy(*FACT_KEY).agg(latest_file_path))

    records_with_ids = with_fact_ids(records, tables, ["tuition"])
    inserted = lookup(
        records_with_ids,
        latest_files,
        latest_files.columns,
        "left_semi",
        row_key="row_id",
    )
    incoming_keys = latest_files.select(*FACT_KEY)
    unchanged = lookup(
        tables["tuition"], incoming_keys, FACT_KEY, "left_anti", row_key="tuition_id"
    )

    columns = ("tuition_id", *FACT_KEY, *measures)
    unchanged = unchanged.selectExpr(
        "'stored' AS origin", "tuition_id AS origin_id", *columns
    )
    tuition = materialize(
        unchanged.union(inserted.selectExpr("'extract'", "row_id", *columns))
    )
    create_working_copy(spark, tables, target).write(
        replace={"tuition": tuition}
    ).publish()
    return tuition.drop("tuition_id")


def remove_reloaded_facts(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Deduplicate fact rows that differ only by id, keeping the lowest id. Return the removed rows.

    Campuses that share an opeid and report identical measures are indistinguishable from duplicates.
    """
    tables = open_tables(spark, source)
    tasks = [partial(_with_canonical_id, table, tables[table]) for table in FACT_TABLES]
    annotated_tables = dict(zip(FACT_TABLES, run_concurrently(spark, tasks)))
    deduplicated_tables = {
        table: df.filter("own_id = kept_id") for table, df in annotated_tables.items()
    }
    create_working_copy(spark, tables, target).write(
        replace=deduplicated_tables
    ).publish()
    return union_by_name(
        df.filter("own_id <> kept_id").selectExpr(
            f"'{table}' AS table_name", "own_id AS removed_id", "kept_id", *FACT_KEY
        )
        for table, df in annotated_tables.items()
    )


def _with_canonical_id(table: str, facts: DataFrame) -> DataFrame:
    """Add each row's id as ``own_id`` and the lowest id in its duplicate group as ``kept_id``."""
    # Joining on a struct is null-safe. The leading hash key only speeds up a sort-merge join.
    content = struct(*FACT_KEY, *FACT_MEASURES[table])
    join_keys = {"content_hash": xxhash64(content), "content": content}
    df = facts.withColumn("own_id", col(id_column(table)))
    duplicate_groups = (
        df.groupBy(*FACT_KEY, *FACT_MEASURES[table])
        .agg(F.min("own_id").alias("kept_id"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    canonical_ids = (
        materialize(duplicate_groups)
        .withColumns(join_keys)
        .select(*join_keys, "kept_id")
    )
    annotated = lookup(
        df.withColumns(join_keys), canonical_ids, list(join_keys), row_key="own_id"
    )
    return annotated.withColumn("kept_id", coalesce("kept_id", "own_id"))
