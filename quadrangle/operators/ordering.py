"""Deduplication, top-k, row numbers, ranks and medians that avoid one task per large group."""

from collections.abc import Sequence
from decimal import Decimal
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
)

from quadrangle.operators.joins import lookup
from quadrangle.operators.sizing import is_tiny
from quadrangle.sources.scratch import materialize

SortOrder = Sequence[Column | str]

# monotonically_increasing_id() stores the row number in this many low bits, below the partition id.
_ROW_BITS = 33


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their 1-based rank in ``place``.

    Spark applies the limit to every input partition before the shuffle, so only a few rows of a
    skewed group are shuffled.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= k)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder = ("row_id",)
) -> DataFrame:
    """Deduplicate by key, keeping the first row by ``order_by`` (load order by default)."""
    return top_k_per_group(df, keys, order_by, 1).drop("place")


def last_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping the last row in load order."""
    return first_per_key(df, keys, [desc("row_id")])


def add_global_position(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Add ``position``, a consecutive 1-based row number sorted by ``order_by``.

    The rows are range-partitioned and sorted. A position is the row's number within its partition
    plus the row counts of all preceding partitions.
    """
    sorted_df = _materialize_sorted_ranges(df, order_by)
    local_index = col("_slot").bitwiseAND(2**_ROW_BITS - 1)
    position = _partition_prefix_sum(sorted_df, lit(1)) + local_index + 1
    return sorted_df.withColumn("position", position).drop("_slot", "_range")


def add_prefix_sum(
    df: DataFrame, order_by: SortOrder, value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, the sum of the integer column ``value_col`` over all preceding rows."""
    if is_tiny(df):
        window = Window.partitionBy("_range").orderBy(*order_by)
        prefix_sum = F.sum(value_col).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col(value_col)
        single_partition_df = df.coalesce(1).withColumn("_range", spark_partition_id())
        return single_partition_df.withColumn(output_col, prefix_sum).drop("_range")
    sorted_df = _materialize_sorted_ranges(df, order_by)
    local_sum = F.sum(value_col).over(
        Window.partitionBy("_range").orderBy("_slot")
    ) - col(value_col)
    prefix_sum = _partition_prefix_sum(sorted_df, col(value_col)) + local_sum
    return sorted_df.withColumn(output_col, prefix_sum).drop("_slot", "_range")


def _materialize_sorted_ranges(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Sort and materialize ``df``, because Spark resamples the range boundaries on every sort."""
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn("_slot", monotonically_increasing_id())
    )
    return sorted_df.withColumn("_range", shiftright("_slot", _ROW_BITS).cast("int"))


def _partition_prefix_sum(sorted_df: DataFrame, value: Column) -> Column:
    """Sum ``value`` over preceding partitions. Collects one total per partition to the driver."""
    totals = dict(sorted_df.groupBy("_range").agg(F.sum(value)).collect())
    offsets = accumulate(
        (totals.get(i, 0) for i in range(max(totals, default=0))), initial=0
    )
    literals = (
        f"{offset}{'BD' if isinstance(offset, Decimal) else 'L'}" for offset in offsets
    )
    return expr(f"array({', '.join(literals)})[_range]")


def compute_group_medians(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return the ``group_size``, ``group_mean`` and exact ``group_median`` of non-null values."""
    stats_df = _compute_group_stats(
        _compute_value_offsets(df, keys, value_col), value_col
    )
    return stats_df.select("_group.*", "group_size", "group_mean", "group_median")


def with_group_rank(
    df: DataFrame, keys: Sequence[str], value_col: str, row_key: str
) -> DataFrame:
    """Add the ``compute_group_medians`` columns and ``group_rank`` (1 + count of higher values)."""
    offsets_df = _compute_value_offsets(df, keys, value_col)
    ranks_df = lookup(
        offsets_df,
        materialize(_compute_group_stats(offsets_df, value_col)),
        "_group",
        row_key=value_col,
    )
    ranks_df = ranks_df.withColumn(
        "group_rank", col("_before") - col("_group_start") + 1
    )
    ranks_df = materialize(ranks_df.drop("_before", "_group_start", "_length"))
    keyed_df = df.withColumn("_group", struct(*keys))
    return lookup(keyed_df, ranks_df, ["_group", value_col], row_key=row_key).drop(
        "_group"
    )


def _compute_value_offsets(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return each distinct value's global row offset, sorted by group and descending value."""
    counts_df = df.groupBy(struct(*keys).alias("_group"), value_col).agg(
        count("*").alias("_length")
    )
    return add_prefix_sum(counts_df, ["_group", desc(value_col)], "_length", "_before")


def _compute_group_stats(offsets_df: DataFrame, value_col: str) -> DataFrame:
    groups_df = offsets_df.groupBy("_group").agg(
        F.min("_before").alias("_group_start"),
        F.sum("_length").alias("group_size"),
        (F.sum(col(value_col) * col("_length")) / F.sum("_length")).alias("group_mean"),
    )
    # A group's midpoint falls within one run of equal values, or on the boundary between two.
    midpoint = col("_group_start") + col("group_size") / 2
    return (
        lookup(offsets_df, groups_df, "_group", "inner", row_key=value_col)
        .filter(midpoint.between(col("_before"), col("_before") + col("_length")))
        .groupBy(*groups_df.columns)
        .agg(avg(value_col).alias("group_median"))
    )
