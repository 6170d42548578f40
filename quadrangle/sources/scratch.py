"""Store intermediate results in the shared checkpoint folder, where they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark import SparkContext
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from quadrangle.sources.folders import TemporaryFolder, write_table

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[TemporaryFolder | None] = ContextVar("scratch_scope", default=None)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads them back.

    Besides truncating the lineage, a Parquet table gives downstream steps column pruning and
    accurate size statistics, which the optimizer uses to choose broadcast joins.
    """
    return write_table(rows, scratch_location(rows.sparkSession, "step"))


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and also return the row count, observed during the write."""
    observation = Observation()
    return (
        materialize(rows.observe(observation, count("*").alias("rows"))),
        observation.get["rows"],
    )


def scratch_location(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path that is accessible to every executor.

    It is cleaned up when the enclosing ``scratch_scope`` exits, or otherwise on application exit.
    """
    folder = _scope.get() or _get_application_folder(
        spark.sparkContext, _get_scratch_root(spark)
    )
    return f"{folder.location}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit, so long-running applications do not leak storage.

    DataFrames created inside the block cannot be used after it exits.
    """
    folder = TemporaryFolder(spark.sparkContext, _get_scratch_root(spark))
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, where tasks share the driver's memory and disk."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def _get_scratch_root(spark: SparkSession) -> str:
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return f"file:{tempfile.gettempdir()}"


@cache
def _get_application_folder(context: SparkContext, shared: str) -> TemporaryFolder:
    return TemporaryFolder(context, shared)
