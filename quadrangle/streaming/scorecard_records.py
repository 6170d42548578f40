"""Streaming deduplication and data quality monitoring for scorecard records."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from quadrangle.extracts import screening
from quadrangle.extracts.records import cast_records
from quadrangle.functions.file_years import file_year
from quadrangle.schema import SCORECARD
from quadrangle.sources.store import Store, Table
from quadrangle.sources.tables import Source, open_tables
from quadrangle.streaming.replay import StreamReplay
from quadrangle.streaming.sink import merge_running_totals, start_store_sink

DISTINCT_RECORDS_TABLE = "distinct_scorecard_records"
DAILY_VERDICTS_TABLE = "daily_verdicts"

_SECONDS_PER_DAY = 86_400


def start_deduplication(
    records_df: DataFrame, store_location: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Deduplicate the stream and append new records to ``distinct_scorecard_records``.

    Duplicates have the same file year and the same raw column values. A file may be resent at any
    time, so there is no watermark; the state is one SHA-256 digest per distinct record.
    """
    payload_df = records_df.select(
        file_year(SCORECARD).alias("year"), *SCORECARD.columns
    )
    hashed_df = payload_df.withColumn(
        "digest", expr("unhex(sha2(to_json(struct(*)), 256))")
    )
    deduplicated_df = hashed_df.mapInArrow(
        _deduplicate_locally, hashed_df.schema
    ).dropDuplicates(["digest"])
    return start_store_sink(
        deduplicated_df,
        store_location,
        DISTINCT_RECORDS_TABLE,
        lambda store, batch_df: store.write(append={DISTINCT_RECORDS_TABLE: batch_df}),
        tables={DISTINCT_RECORDS_TABLE: Table.like(payload_df)},
        interval=trigger_interval,
    )


def _deduplicate_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch before the shuffle to reduce skew.

    Streaming deduplication has no map-side step, so all duplicates of a record would otherwise
    be shuffled to one task.
    """
    for batch in batches:
        yield batch.take(pc.index_in(pc.unique(batch["digest"]), batch["digest"]))


def stream_drop_resent_rows(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Replay the scorecard records and return the deduplicated records with their file year."""
    replay = StreamReplay(spark, target)
    records_df = replay.table(open_tables(spark, source)["scorecard_rows"], "row_id")
    return replay.run(lambda: start_deduplication(records_df, replay.location))[
        DISTINCT_RECORDS_TABLE
    ]


def start_quality_monitor(
    records_df: DataFrame,
    institution_df: DataFrame,
    store_location: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``daily_verdicts``: record counts by UTC arrival date and validation status."""

    def process_batch(store: Store, batch_df: DataFrame) -> Store:
        return merge_running_totals(
            store,
            DAILY_VERDICTS_TABLE,
            daily_verdicts(batch_df, institution_df),
            ["landed_day"],
        )

    schema = {"landed_day": "date"} | dict.fromkeys(
        ("records", *screening.VALIDATION_STATUSES), "bigint"
    )
    tables = {DAILY_VERDICTS_TABLE: Table(schema)}
    return start_store_sink(
        records_df,
        store_location,
        DAILY_VERDICTS_TABLE,
        process_batch,
        tables=tables,
        interval=trigger_interval,
    )


def daily_verdicts(records_df: DataFrame, institution_df: DataFrame) -> DataFrame:
    """Count raw records by UTC date and validation status, regardless of the session time zone."""
    utc_date_sql = (
        f"date_from_unix_date(int(floor(unix_seconds(landed_at) / {_SECONDS_PER_DAY})))"
    )
    opeid_counts_df = (
        cast_records(records_df, SCORECARD)
        .groupBy(
            expr(utc_date_sql).alias("landed_day"),
            screening.get_record_error().alias("fault"),
            "opeid",
        )
        .count()
    )
    return (
        opeid_counts_df.join(
            institution_df.selectExpr("opeid", "true AS opeid_known"), "opeid", "left"
        )
        .withColumn("verdict", screening.verdict(col("fault")))
        .groupBy("landed_day")
        .agg(
            F.sum("count").alias("records"),
            *(
                expr(f"sum(if(verdict = '{status}', count, 0)) AS {status}")
                for status in screening.VALIDATION_STATUSES
            ),
        )
    )


def stream_quality_monitor(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Replay the scorecard records through the quality monitor and return its daily counts."""
    tables = open_tables(spark, source)
    replay = StreamReplay(spark, target)
    records_df = replay.table(tables["scorecard_rows"], "row_id")
    institution_df = tables["institution"]
    store = replay.run(
        lambda: start_quality_monitor(records_df, institution_df, replay.location)
    )
    return store[DAILY_VERDICTS_TABLE]
