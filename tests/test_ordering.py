from pyspark.sql import Window
from pyspark.sql.functions import avg, count, desc, median, rank

from quadrangle.operators import ordering
from tests.support.compare import assert_same_rows, physical_plan, to_sorted_tuples


def scores(spark):
    """Build a DataFrame with skewed group sizes, a null group and many tied values."""
    group_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id < 9 THEN id WHEN id % 7 <> 0 THEN id % 5 END"
    value_expr = "double(pmod(hash(id), id % 3 * 400 + 1))"
    return spark.range(2001).selectExpr(
        "id", f"{group_expr} AS grp", f"{value_expr} AS v"
    )


def test_global_positions_are_consecutive_across_partitions(spark, large_scale):
    df = (
        spark.range(5000)
        .selectExpr("id", "(id - 2500) * 1000000007 AS sparse")
        .repartition(7)
    )
    numbered_df = ordering.add_global_position(df, ["sparse"])
    assert (
        numbered_df.filter("position = id + 1").count() == numbered_df.count() == 5000
    )


def test_prefix_sum_accumulates_across_partitions(spark, large_scale):
    df = ordering.add_prefix_sum(
        spark.range(3000).repartition(5), ["id"], "id", "total"
    )
    assert df.filter("total = id * (id - 1) / 2").count() == 3000


def test_group_ranks_and_medians_match_window_functions(spark, large_scale):
    df = scores(spark)
    window = Window.partitionBy("grp")
    expected_df = df.withColumns(
        {
            "group_size": count("*").over(window),
            "group_mean": avg("v").over(window),
            "group_median": median("v").over(window),
            "group_rank": rank().over(window.orderBy(desc("v"))),
        }
    )
    assert_same_rows(ordering.with_group_rank(df, ["grp"], "v", "id"), expected_df)
    summary_df = expected_df.drop("id", "v", "group_rank").distinct()
    assert_same_rows(ordering.compute_group_medians(df, ["grp"], "v"), summary_df)


def test_top_k_applies_partial_limit_before_shuffle(spark):
    top_df = ordering.top_k_per_group(
        scores(spark).filter("grp = 0 OR grp IS NULL"), ["grp"], ["id"], 2
    )
    assert "Partial" in physical_plan(top_df)
    assert to_sorted_tuples(top_df.select("id", "place")) == [
        (0, 1),
        (2, 2),
        (21, 1),
        (35, 2),
    ]
