"""Build a SparkSession with recommended settings. The library also works with any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Streaming state grows with key cardinality, so keep it on disk instead of the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Loads and streams rerun the same wide projections, so cache more generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # A per-session class loader would recompile those projections on every stream restart.
    "spark.sql.artifact.isolation.enabled": "false",
    # Full explain output for wide plans and column call-site capture slow down short jobs.
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # No input comes from Spark's file sink, and checking for its metadata log warns on glob paths.
    "spark.sql.streaming.fileStreamSink.ignoreMetadata": "true",
    # A stream would otherwise launch one task per file in a micro-batch just to get its size.
    LISTING_PARALLELISM_KEY: "32",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Under ``spark-submit``, set ``master`` on the command line only."""
    builder = SparkSession.builder.appName("quadrangle")
    if master:
        builder = builder.master(master)
    return builder.config(map=RECOMMENDED_SETTINGS | dict(settings or {})).getOrCreate()
