"""Exactly-once Structured Streaming sink for the store."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quadrangle.sources.scratch import scratch_scope
from quadrangle.sources.store import Store, Table


class CheckpointMismatchError(RuntimeError):
    """Raised when a stream's checkpoint does not match the progress recorded in the store."""


def start_store_sink(
    stream: DataFrame,
    store_location: str,
    query_name: str,
    update_fn: Callable[[Store, DataFrame], Store],
    *,
    tables: Mapping[str, Table],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that applies ``update_fn`` to each micro-batch and publishes the draft store.

    The batch ID is committed with the data, so replaying a batch after a crash is idempotent. If
    the checkpoint is lost or reset, the recorded batch IDs are no longer valid and the query fails.
    Any ``tables`` missing from the store are created first. The query triggers every ``interval``;
    if no interval is given, it processes the available input and stops.
    """
    store = Store.open(stream.sparkSession, store_location)
    if missing_tables := {
        name: table for name, table in tables.items() if name not in store
    }:
        store = store.create(missing_tables).publish()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        current_store = Store.open(batch_df.sparkSession, store_location)
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        progress_key = f"{query_name}/{query_id}"
        last_batch_id = current_store.progress.get(progress_key, -1)
        writer_keys = {
            key for key in current_store.progress if key.partition("/")[0] == query_name
        }
        if writer_keys - {progress_key} or batch_id < last_batch_id:
            raise CheckpointMismatchError(
                f"the checkpoint of {query_name} is not the one that {current_store.location} was written "
                "under; restore it, or start again with a new store"
            )
        if batch_id > last_batch_id:
            with scratch_scope(batch_df.sparkSession):
                update_fn(current_store, batch_df).publish({progress_key: batch_id})
        else:
            # The batch is already committed, but stateful operators must still process it.
            batch_df.write.format("noop").mode("append").save()

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{store.location}/_streams/{query_name}")
        .trigger(**trigger)
        .start()
    )


def merge_running_totals(
    store: Store, table: str, totals_df: DataFrame, keys: list[str]
) -> Store:
    """Return a draft store with a batch's totals added to the per-key totals in ``table``."""
    return store.write(
        replace={table: sum_by_key(store[table].unionByName(totals_df), keys)}
    )


def sum_by_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Group by ``keys`` and sum every other column, preserving the column names."""
    value_columns = [column for column in df.columns if column not in keys]
    return df.groupBy(*keys).sum(*value_columns).toDF(*keys, *value_columns)
