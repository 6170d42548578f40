"""Update institution names, locations and classifications from a stream of directory records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from quadrangle.extracts.records import cast_records
from quadrangle.extracts.screening import directory_updates
from quadrangle.functions.nulls import has
from quadrangle.operators.joins import lookup
from quadrangle.operators.merge import MergeRule, merge, net_changes
from quadrangle.operators.ordering import first_per_key
from quadrangle.schema import (
    CLASSIFICATION_COLUMNS,
    COLUMN_TYPES,
    DIRECTORY,
    LOCATION_COLUMNS,
)
from quadrangle.sources.scratch import materialize
from quadrangle.sources.store import Store, Table
from quadrangle.sources.tables import Source, open_tables
from quadrangle.streaming.buckets import DEFAULT_BUCKETS, HashBuckets
from quadrangle.streaming.replay import StreamReplay
from quadrangle.streaming.sink import start_store_sink

BASELINE_TABLE = "baseline_institution"
CURRENT_TABLE = "current_institution"
RECEIVED_RECORDS_TABLE = "received_directory_records"

_RECEIVED_RECORDS_SCHEMA = {"row_id": "bigint", "file_path": "string"} | {
    column: COLUMN_TYPES[column] for column in ("year", *DIRECTORY.columns)
}
_LATEST_RECORD_MERGE_RULE = MergeRule(
    "unitid",
    overwrite=("instnm", *LOCATION_COLUMNS, "source_year", "source_row_id"),
    fill=CLASSIFICATION_COLUMNS,
)


def start_institution_updates(
    records_df: DataFrame,
    institution_df: DataFrame,
    store_location: str,
    trigger_interval: str | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> StreamingQuery:
    """Maintain ``current_institution`` by merging the latest records into the given institutions.

    Records are ordered by file year, then ``row_id``, so late data for an older year never
    overwrites newer values. Only the first record per file and unitid applies, and it may arrive
    out of order. Records are therefore retained, and each micro-batch recomputes the affected
    institutions from their full history. All tables are hash-partitioned by unitid into
    ``buckets`` buckets, and a micro-batch reads and rewrites only the affected ones.
    """
    baseline_df = institution_df.selectExpr(
        *DIRECTORY.columns, "int(NULL) AS source_year", "bigint(NULL) AS source_row_id"
    )
    bucketing = HashBuckets("unitid", buckets)
    initial_store = Store.open(records_df.sparkSession, store_location)
    if CURRENT_TABLE not in initial_store:
        staged_store = initial_store.create(
            dict.fromkeys(
                (BASELINE_TABLE, CURRENT_TABLE), bucketing.table_like(baseline_df)
            )
        )
        staged_store.write(
            append=dict.fromkeys(
                (BASELINE_TABLE, CURRENT_TABLE), bucketing.arranged(baseline_df)
            )
        ).publish()

    def process_batch(store: Store, batch_df: DataFrame) -> Store:
        updates_df = materialize(
            directory_updates(cast_records(batch_df, DIRECTORY).filter(has("year")))
        )
        affected_keys_df = updates_df.select("unitid").distinct()
        bucket_filter = bucketing.touched_by(updates_df)
        received_df, stored_baseline_df, current_df = (
            store[name].filter(bucket_filter).drop(bucketing.column)
            for name in (RECEIVED_RECORDS_TABLE, BASELINE_TABLE, CURRENT_TABLE)
        )
        previous_df = lookup(
            received_df, affected_keys_df, "unitid", "left_semi", row_key="row_id"
        )
        history_df = previous_df.unionByName(
            updates_df.select(*_RECEIVED_RECORDS_SCHEMA)
        )
        deduplicated_df = first_per_key(
            history_df, ["file_path", "unitid"]
        ).withColumns({"source_year": col("year"), "source_row_id": col("row_id")})
        changes_df = net_changes(
            deduplicated_df, _LATEST_RECORD_MERGE_RULE, order="struct(year, row_id)"
        )
        affected_df = stored_baseline_df.join(affected_keys_df, "unitid", "left_semi")
        merged_df = merge(
            affected_df, changes_df, _LATEST_RECORD_MERGE_RULE, insert=False
        ).drop("action")
        current_df = current_df.join(
            affected_keys_df, "unitid", "left_anti"
        ).unionByName(merged_df)
        staged_store = store.write(
            append={RECEIVED_RECORDS_TABLE: bucketing.arranged(updates_df)}
        )
        return staged_store.replace_partitions(
            CURRENT_TABLE, bucketing.arranged(current_df)
        )

    tables = {
        RECEIVED_RECORDS_TABLE: Table(
            _RECEIVED_RECORDS_SCHEMA | {bucketing.column: "int"}, bucketing.column
        )
    }
    return start_store_sink(
        records_df,
        store_location,
        CURRENT_TABLE,
        process_batch,
        tables=tables,
        interval=trigger_interval,
    )


def stream_institution_upsert(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Replay the directory records and return the latest state of every stored institution."""
    tables = open_tables(spark, source)
    replay = StreamReplay(spark, target)
    records_df = replay.table(tables["directory_rows"], "row_id")
    institution_df = tables["institution"]
    store = replay.run(
        lambda: start_institution_updates(records_df, institution_df, replay.location)
    )
    return store[CURRENT_TABLE].drop(store.tables[CURRENT_TABLE].partition_by)
