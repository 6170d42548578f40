from functools import partial
from pathlib import Path

import pytest

from quadrangle.operators.concurrency import run_concurrently
from quadrangle.sources import scratch


def get_input_paths(df):
    return [Path(uri.removeprefix("file:")) for uri in df.inputFiles()]


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    files = scratch.materialize(spark.range(5)).inputFiles()
    assert files and all(checkpoint_dir.removeprefix("file:") in path for path in files)


def test_cluster_requires_shared_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(scratch, "CHECKPOINT_SETTING", "spark.unset.setting")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        scratch.scratch_location(spark, "step")


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    write = partial(scratch.materialize, spark.range(5))
    existing_df = write()
    with scratch.scratch_scope(spark):
        (other_thread_df,) = run_concurrently(spark, [write])
        scoped_files = get_input_paths(write()) + get_input_paths(other_thread_df)
        assert scoped_files and all(file.exists() for file in scoped_files)
    assert not any(file.exists() for file in scoped_files)
    assert existing_df.count() == write().count() == 5
