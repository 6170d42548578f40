"""Bootstrap confidence intervals for group means, for many groups of any size."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_list,
    count,
    floor,
    greatest,
    least,
    lit,
    pmod,
    posexplode_outer,
    size,
    sort_array,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from quadrangle.operators.joins import lookup
from quadrangle.operators.sizing import get_shuffle_partitions
from quadrangle.sources.scratch import materialize

_CHUNK_SIZE = 1000


def bootstrap_mean_intervals(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    *,
    weight: str | None = None,
    level: float = 0.95,
    resamples: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Return each group's ``observations``, ``mean`` and confidence bounds ``band_low``/``band_high``.

    Keys and values must not be null. Each row counts as ``weight`` observations (one by default),
    and groups with a single observation get null bounds. A group's distinct values are hashed into
    chunks of about a thousand. Each chunk draws a binomial share of every resample, or the whole
    resample if it is the only chunk. Draws are seeded by group and chunk, so they are independent
    and reproducible.
    """
    frequency = F.sum(weight or lit(1)).alias("times")
    value_counts = materialize(
        df.groupBy(*keys, col(value_col).cast("double").alias("x")).agg(frequency)
    )
    group_stats = materialize(
        value_counts.groupBy(*keys).agg(
            F.sum("times").alias("observations"),
            (F.sum(col("x") * col("times")) / F.sum("times")).alias("mean"),
            F.min("x").alias("lowest"),
            F.max("x").alias("highest"),
            ceil(count("*") / _CHUNK_SIZE).alias("parts"),
        )
    )
    tail_prob = (1 - level) / 2

    @arrow_udf("array<struct<total: double, drawn: bigint>>")
    def resample(chunks: pa.Array) -> pa.Array:
        results = [
            _resample_chunk(chunk.as_py(), resamples, tail_prob) for chunk in chunks
        ]
        totals, draw_counts = (np.concatenate(column) for column in zip(*results))
        offsets = np.cumsum([0, *(len(result[0]) for result in results)])
        entries = pa.StructArray.from_arrays([totals, draw_counts], ["total", "drawn"])
        return pa.ListArray.from_arrays(offsets, entries)

    chunk_seed = xxhash64(*keys, "part", lit(seed)).alias("seed")
    resampled_means = (
        lookup(
            value_counts,
            group_stats.filter("lowest < highest"),
            keys,
            "inner",
            row_key="x",
        )
        .withColumn("part", pmod(xxhash64("x"), "parts"))
        # Chunks are small but CPU-intensive, so Spark must not coalesce partitions by size.
        .repartition(get_shuffle_partitions(df.sparkSession), *keys, "part")
        .groupBy(*keys, "part", "observations")
        .agg(sort_array(collect_list(struct("x", "times"))).alias("held"))
        .withColumns({"x": col("held.x"), "times": col("held.times")})
        .withColumn("drawn", resample(struct(chunk_seed, "observations", "x", "times")))
        .select(*keys, posexplode_outer("drawn"))
        .groupBy(*keys, "pos")
        .agg(try_divide(F.sum("col.total"), F.sum("col.drawn")).alias("x"))
        .groupBy(*keys)
        .agg(sort_array(collect_list("x")).alias("means"))
    )

    def get_bound(rank: Column) -> Column:
        # Clamp to the value range to guard against rounding error. Constant groups have no resamples.
        clamped = least(greatest(try_element_at("means", rank), "lowest"), "highest")
        return when(col("observations") > 1, clamped)

    tail_rank = (floor(size("means") * tail_prob) + 1).cast("int")
    return group_stats.join(resampled_means, list(keys), "left").select(
        *keys,
        "observations",
        "mean",
        get_bound(tail_rank).alias("band_low"),
        get_bound(-tail_rank).alias("band_high"),
    )


def _resample_chunk(
    chunk: dict, resamples: int, tail_prob: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sum and count of the values that each resample draws from one chunk."""
    rng = np.random.default_rng(chunk["seed"] % 2**64)
    frequencies = np.array(chunk["times"])
    draw_counts = rng.binomial(
        chunk["observations"], frequencies.sum() / chunk["observations"], resamples
    )
    totals = rng.multinomial(draw_counts, frequencies / frequencies.sum()) @ np.array(
        chunk["x"]
    )
    if frequencies.sum() < chunk["observations"]:
        return totals, draw_counts
    # This is the group's only chunk, so only the two resamples at the bounds need to be shuffled.
    tail_index = int(resamples * tail_prob)
    bound_indices = np.argsort(totals)[[tail_index, -tail_index - 1]]
    return totals[bound_indices], draw_counts[bound_indices]
