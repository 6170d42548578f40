import pytest

from quadrangle.operators.joins import join_facts, join_facts_in_order, lookup
from tests.support.compare import (
    assert_same_rows,
    max_partition_fraction,
    physical_plan,
)


def make_skewed_df(spark, id_col, num_rows, hot_key=0):
    """Build a DataFrame where a third of the keys are ``hot_key`` and up to a tenth are null."""
    key_expr = f"CASE WHEN id % 3 = 0 THEN {hot_key} WHEN id % 10 <> 1 THEN id % 401 END AS key"
    return spark.range(num_rows).selectExpr(f"id AS {id_col}", key_expr)


@pytest.fixture
def many_tasks(configured, large_scale):
    with configured({"spark.sql.shuffle.partitions": 16}):
        yield


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, large_scale, how):
    df = make_skewed_df(spark, "row", 3000)
    lookup_df = spark.range(300).selectExpr("id AS key", "-id AS value")
    assert_same_rows(
        lookup(df, lookup_df, "key", how, row_key="row"), df.join(lookup_df, "key", how)
    )


def test_lookup_distributes_hot_key_across_partitions(spark, many_tasks):
    df = make_skewed_df(spark, "row", 30_000)
    lookup_df = spark.range(300).selectExpr("id AS key")
    assert max_partition_fraction(df.join(lookup_df, "key", "left")) > 1 / 3
    assert max_partition_fraction(lookup(df, lookup_df, "key", row_key="row")) < 1 / 8


def test_lookup_broadcasts_small_table_without_salting(spark):
    df = make_skewed_df(spark, "row", 3000)
    lookup_df = spark.range(300).selectExpr("id AS key")
    plan = physical_plan(lookup(df, lookup_df, "key", row_key="row"))
    assert "BroadcastHashJoin" in plan and "_piece" not in plan


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("right_hot", [0, 5])
def test_salted_fact_join_matches_plain_join(spark, many_tasks, how, right_hot):
    left = make_skewed_df(spark, "a", 600)
    right = make_skewed_df(spark, "b", 90, right_hot)
    joined_df = join_facts(left, right, ["key"], how, row_keys=("a", "b"))
    assert_same_rows(joined_df, left.join(right, "key", how))


@pytest.mark.parametrize("packs_by_size", [False, True])
def test_fact_join_distributes_hot_key_across_partitions(
    spark, many_tasks, configured, packs_by_size
):
    left = make_skewed_df(spark, "a", 900)
    right = make_skewed_df(spark, "b", 900)
    with configured({"spark.sql.adaptive.coalescePartitions.enabled": packs_by_size}):
        assert (
            max_partition_fraction(
                join_facts(left, right, ["key"], "inner", row_keys=("a", "b"))
            )
            < 1 / 8
        )


def test_broadcast_fact_join_distributes_hot_key_across_partitions(spark, configured):
    left = make_skewed_df(spark, "a", 900).coalesce(1)
    right = make_skewed_df(spark, "b", 900)
    with configured({"spark.sql.shuffle.partitions": 16}):
        assert (
            max_partition_fraction(
                join_facts(left, right, ["key"], "inner", row_keys=("a", "b"))
            )
            < 1 / 8
        )


@pytest.mark.parametrize(
    ("how", "threshold"), [("inner", "10MB"), ("left", "10MB"), ("left", -1)]
)
def test_ordered_join_preserves_order_without_sorting_output(
    spark, configured, how, threshold
):
    left = make_skewed_df(spark, "a", 300).selectExpr("*", "a * 7919 % 100 AS rank")
    right = make_skewed_df(spark, "b", 900).filter("key <> 5")
    with configured({"spark.sql.autoBroadcastJoinThreshold": threshold}):
        joined_df = join_facts_in_order(
            left, right, ["key"], how, ["rank"], row_keys=("a", "b")
        )
        assert_same_rows(
            joined_df, left.join(right, "key", how).orderBy("rank"), ordered_by=["rank"]
        )
        post_sort_plan = physical_plan(joined_df).partition("Sort [")[0]
        assert (
            "BroadcastHashJoin" in post_sort_plan or "Generate inline" in post_sort_plan
        )
        assert max_partition_fraction(joined_df) < 1 / 2
