"""Replay stored tables as file streams to backfill or test a streaming job."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import format_string, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from quadrangle.session import LISTING_PARALLELISM_KEY, RECOMMENDED_SETTINGS
from quadrangle.sources.archives import unpack
from quadrangle.sources.folders import Folder
from quadrangle.sources.scratch import scratch_location
from quadrangle.sources.store import Store
from quadrangle.sources.tables import open_target_store


class StreamReplay:
    """Replays tables into a stream's input folders in several chunks.

    Rows are assigned to chunks by hash to simulate late and out-of-order data.
    The query stops after each chunk and restarts from its checkpoint.
    """

    def __init__(
        self, spark: SparkSession, target: str | None, num_chunks: int = 3
    ) -> None:
        store = open_target_store(spark, target)
        if store.progress:
            raise ValueError(
                f"a stream has already written to {store.location}; use a new target"
            )
        self.location = store.location
        self._spark = spark
        self._installments = num_chunks
        self._feeds: list[Folder] = []

    def table(self, df: DataFrame, key: str) -> DataFrame:
        """Stage ``df`` for replay and return a streaming DataFrame that will read it."""
        staging_path, inbox = self._new_feed()
        df.withColumn("part", self._installment(key)).write.parquet(
            staging_path, partitionBy="part"
        )
        return self._spark.readStream.schema(df.schema).parquet(
            inbox, recursiveFileLookup=True
        )

    def files(self, archive_df: DataFrame) -> str:
        """Stage an archive table's files for replay and return the folder they will arrive in."""
        staging_path, inbox = self._new_feed()
        unpack(
            archive_df,
            staging_path,
            format_string("part=%d", self._installment("file_path")),
        )
        return inbox

    def run(self, start_query: Callable[[], StreamingQuery]) -> Store:
        """Run the query to completion on each chunk in turn and return the final store."""
        for chunk_id in range(self._installments):
            for feed in self._feeds:
                if feed.contains(f"waiting/part={chunk_id}"):
                    feed.rename(f"waiting/part={chunk_id}", f"inbox/{chunk_id}")
            with _limit_listing_parallelism(self._spark):
                start_query().awaitTermination()
        return Store.open(self._spark, self.location)

    def _installment(self, key: str) -> Column:
        return pmod(xxhash64(key), self._installments)

    def _new_feed(self) -> tuple[str, str]:
        spark_context = self._spark.sparkContext
        feed = Folder(spark_context, scratch_location(self._spark, "replay"))
        self._feeds.append(feed)
        inbox = Folder(spark_context, f"{feed.location}/inbox").create()
        return f"{feed.location}/waiting", inbox.location


@contextmanager
def _limit_listing_parallelism(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the recommended file listing parallelism, unless already configured."""
    if spark.conf.get(LISTING_PARALLELISM_KEY, None) is not None:
        yield
        return
    spark.conf.set(
        LISTING_PARALLELISM_KEY, RECOMMENDED_SETTINGS[LISTING_PARALLELISM_KEY]
    )
    try:
        yield
    finally:
        spark.conf.unset(LISTING_PARALLELISM_KEY)
