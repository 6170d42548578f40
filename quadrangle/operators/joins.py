"""Equi-joins that handle data skew in the join key.

Jobs that aggregate their result do so first and then join one row per key. These joins are for
row-level results. A right side below Spark's broadcast threshold is broadcast. Otherwise, skewed
keys are detected by counting; their rows are salted, and only the matching rows on the other side
are replicated for each salt value.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline_outer,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from quadrangle.operators.sizing import can_broadcast, get_shuffle_partitions

RowKey = Column | str

# Salt buckets can hash to the same task, so each is kept well below a task's share of the rows.
_SALTS_PER_TASK = 4

_ROWS_PER_BUNDLE = 256


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that Spark broadcasts neither side, regardless of file size."""
    return df.hint("merge")


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    row_key: RowKey,
    may_broadcast: bool = True,
) -> DataFrame:
    """Join ``rows`` to a ``table`` that has at most one row per non-null key.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. ``row_key`` distinguishes rows
    that share a join key; deriving the salt from it keeps task retries deterministic.
    Disable ``may_broadcast`` when either side is much larger in memory than on disk.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if may_broadcast and can_broadcast(table):
        return rows.join(table, keys, how)
    rows, table = _salt_join_sides(
        rows, table, keys, _find_skewed_keys(rows, keys), row_key, "_piece"
    )
    table = table if may_broadcast else disable_broadcast(table)
    return rows.join(table, [*keys, "_piece"], how).drop("_piece")


def join_facts(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    *,
    row_keys: tuple[RowKey, RowKey],
    may_broadcast: bool = True,
) -> DataFrame:
    """Perform a many-to-many ``inner`` or ``left`` join.

    Even tiny inputs can produce a huge output, so each key's matches are spread over many tasks:
    either the left side is repartitioned before a broadcast join, or both sides are salted.
    """
    keys = list(on)
    num_partitions = get_shuffle_partitions(left.sparkSession)
    # Tasks have small inputs but large outputs, so Spark must not coalesce partitions by size.
    if may_broadcast and can_broadcast(right):
        return left.repartition(num_partitions, row_keys[0]).join(
            broadcast(right), keys, how
        )
    left_df, right_df = _salt_join_sides(
        left, right, keys, _find_skewed_keys(left, keys), row_keys[0], "_row"
    )
    right_df, left_df = _salt_join_sides(
        right_df, left_df, keys, _find_skewed_keys(right, keys), row_keys[1], "_column"
    )
    salted_keys = [*keys, "_row", "_column"]
    left_df, right_df = (
        df.repartition(num_partitions, *salted_keys) for df in (left_df, right_df)
    )
    right_df = right_df if may_broadcast else disable_broadcast(right_df)
    matched_df = left_df.join(right_df, salted_keys).drop("_row", "_column")
    if how == "inner":
        return matched_df
    unmatched_df = lookup(
        left, right.select(keys).distinct(), keys, "left_anti", row_key=row_keys[0]
    )
    return matched_df.unionByName(unmatched_df, allowMissingColumns=True)


def join_facts_in_order(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    order_by: Sequence[Column | str],
    *,
    row_keys: tuple[str, str],
) -> DataFrame:
    """Join like ``join_facts``, sorted by columns of ``left``. Rows fan out only after the sort.

    A right side that is too large to broadcast is bundled into arrays and exploded after the sort.
    """
    keys = list(on)
    num_partitions = get_shuffle_partitions(left.sparkSession)

    def range_sort(df: DataFrame, *tiebreakers: str) -> DataFrame:
        sort_cols = [*order_by, row_keys[0], *tiebreakers]
        return df.repartitionByRange(num_partitions, *sort_cols).sortWithinPartitions(
            *sort_cols
        )

    if can_broadcast(right):
        # Spark eliminates a sort before a join unless an operator in between depends on row order.
        sorted_df = range_sort(left).filter(monotonically_increasing_id() >= 0)
        return sorted_df.join(broadcast(right), keys, how)

    num_bundles = ceil(count("*") / _ROWS_PER_BUNDLE).alias("_bundles")
    right_rows = collect_list(struct(*right.drop(*keys).columns)).alias("_partners")
    bundles_df = (
        lookup(
            right,
            right.groupBy(*keys).agg(num_bundles),
            keys,
            "inner",
            row_key=row_keys[1],
        )
        .groupBy(*keys, pmod(xxhash64(row_keys[1]), "_bundles").alias("_bundle"))
        .agg(right_rows)
    )
    joined_df = join_facts(
        left, bundles_df, keys, how, row_keys=(row_keys[0], "_bundle")
    )
    return range_sort(joined_df, "_bundle").select(
        *left.columns, inline_outer("_partners")
    )


def _find_skewed_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the hash and salt count of each skewed key, or ``None`` if there is no skew.

    A key is skewed if it holds more than ``1 / num_buckets`` of the rows, so the result has fewer
    than ``num_buckets`` rows.
    """
    num_buckets = _SALTS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    key_counts_df = df.groupBy(xxhash64(*keys).alias("_hot_key")).count()
    bucket_size = ceil(key_counts_df.agg(F.sum("count")).scalar() / num_buckets)
    salt_counts_df = key_counts_df.select(
        "_hot_key", ceil(col("count") / bucket_size).alias("_pieces")
    )
    skewed_keys = salt_counts_df.filter("_pieces > 1").toArrow()
    return (
        broadcast(df.sparkSession.createDataFrame(skewed_keys))
        if len(skewed_keys)
        else None
    )


def _salt_join_sides(
    rows: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    skewed_keys_df: DataFrame | None,
    row_key: RowKey,
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Assign one salt to each of ``rows``, and replicate ``other_df`` for every salt of its key."""

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        if skewed_keys_df is None:
            return df.withColumn(salt_col, lit(0))
        joined_df = df.join(skewed_keys_df, xxhash64(*keys) == col("_hot_key"), "left")
        return joined_df.withColumn(salt_col, salt).drop(*skewed_keys_df.columns)

    num_salts = coalesce("_pieces", lit(1))
    return (
        add_salt(rows, pmod(xxhash64(row_key), num_salts)),
        add_salt(other_df, explode(sequence(lit(0), num_salts - 1))),
    )
