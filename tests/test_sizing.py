import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quadrangle.operators.sizing import can_broadcast, repartition_if_small
from tests.support.compare import max_partition_fraction, physical_plan


@pytest.mark.parametrize(
    ("threshold", "fits"),
    [("-1", False), ("8191b", False), ("8k", True), ("1MB", True)],
)
def test_can_broadcast_parses_threshold_units(spark, configured, threshold, fits):
    with configured({"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert can_broadcast(spark.range(1024)) == fits


@pytest.mark.parametrize(
    ("row_group_size", "is_shuffled"), [(40_000, True), (1000, False)]
)
def test_repartitions_only_unsplittable_scans(
    spark, large_scale, tmp_path, row_group_size, is_shuffled
):
    path = str(tmp_path / "ids.parquet")
    pq.write_table(pa.table({"id": range(40_000)}), path, row_group_size=row_group_size)
    df = repartition_if_small(spark.read.parquet(path), "id")
    assert ("Exchange" in physical_plan(df)) == is_shuffled
    assert max_partition_fraction(df) < 0.4
