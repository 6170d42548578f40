"""Size estimates for choosing between a small-input plan and one that scales to any size."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

_BYTE_UNITS = ("", "k", "m", "g", "t", "p")


def _get_conf_bytes(spark: SparkSession, key: str) -> int:
    """Parse a Spark size setting such as ``-1``, ``4096b`` or ``10MB`` into bytes."""
    number, unit = re.match(
        r"\s*(-?\d+)\s*([kmgtp]?)", spark.conf.get(key).lower()
    ).groups()
    return int(number) * 1024 ** _BYTE_UNITS.index(unit)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before AQE coalesces them."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def get_max_partition_bytes(spark: SparkSession) -> int:
    """Return the maximum number of bytes that one task reads from a splittable file."""
    return _get_conf_bytes(spark, "spark.sql.files.maxPartitionBytes")


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which uses file sizes and overestimates after joins."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def can_broadcast(df: DataFrame) -> bool:
    """True if Spark will broadcast ``rows`` under ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = _get_conf_bytes(df.sparkSession, "spark.sql.autoBroadcastJoinThreshold")
    return estimate_size_bytes(df) <= threshold


def is_tiny(df: DataFrame) -> bool:
    """Return whether ``df`` is smaller than Spark's estimated cost of opening a file."""
    open_cost_bytes = _get_conf_bytes(
        df.sparkSession, "spark.sql.files.openCostInBytes"
    )
    return estimate_size_bytes(df) < open_cost_bytes


def coalesce_if_tiny(df: DataFrame) -> DataFrame:
    """Coalesce a tiny DataFrame to one partition to avoid downstream shuffles and small files."""
    return df.coalesce(1) if is_tiny(df) else df


def repartition_if_small(df: DataFrame, partition_col: str) -> DataFrame:
    """Repartition a scan that would leave most cores idle. Use before expensive per-row work."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if _has_enough_parallelism(df, num_cores)
        else df.repartition(num_cores, partition_col)
    )


def _has_enough_parallelism(df: DataFrame, num_cores: int) -> bool:
    spark = df.sparkSession
    bytes_per_core = estimate_size_bytes(df) // num_cores
    if bytes_per_core >= get_max_partition_bytes(spark):
        return True
    if bytes_per_core < _get_conf_bytes(spark, "spark.sql.files.openCostInBytes"):
        return False
    # Between these thresholds, it depends on the row group size. This count reads only the footers.
    return df.select(spark_partition_id()).distinct().count() > num_cores // 2
