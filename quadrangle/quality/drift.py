"""Detect distribution drift between incoming and stored measures, e.g. changed units or definitions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, broadcast, col, desc, last, struct

from quadrangle.extracts.records import read_records
from quadrangle.functions.nulls import has
from quadrangle.operators.ordering import add_prefix_sum
from quadrangle.operators.unions import union_by_name
from quadrangle.schema import COLUMN_TYPES, DECIMAL, FACT_TABLES, MEASURES, SCORECARD
from quadrangle.sources.scratch import materialize
from quadrangle.sources.tables import Source, open_tables

_NUMERIC_MEASURES = [
    measure for measure in MEASURES if COLUMN_TYPES[measure] != "string"
]
_SAMPLE_KEYS = ["year", "measure"]
# The exact value distinguishes decimals that round to the same double.
_VALUE_COLUMNS = ["value", "exact"]


def measure_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the drift between incoming and stored values for each year and measure.

    Positive values are compared with those of the nearest stored year, ``baseline_year``, with ties
    going to the earlier year. ``distance`` is the exact Kolmogorov-Smirnov statistic: the maximum
    absolute difference, from 0 to 1, between the two empirical CDFs.
    """
    tables = open_tables(spark, source)
    records = read_records(tables, SCORECARD, ["opeid", *_NUMERIC_MEASURES]).filter(
        has("opeid")
    )
    incoming = _count_values([records])
    stored = _count_values([tables[name] for name in FACT_TABLES])
    summaries = _summarize_samples(incoming, "incoming"), _summarize_samples(
        stored, "stored"
    )
    samples = materialize(_with_baseline(*summaries))
    return samples.join(
        _compute_ks_distances(incoming, stored, samples), _SAMPLE_KEYS, "left"
    )


def _count_values(dfs: list[DataFrame]) -> DataFrame:
    def unpivot_measures(df: DataFrame) -> DataFrame:
        measure_exprs = [
            f"'{m}', double({m}), CAST({m if COLUMN_TYPES[m] == DECIMAL else 0} AS {DECIMAL})"
            for m in _NUMERIC_MEASURES
            if m in df.columns
        ]
        stack_sql = f"stack({len(measure_exprs)}, {', '.join(measure_exprs)}) AS (measure, value, exact)"
        return df.selectExpr("year", stack_sql).filter("year IS NOT NULL AND value > 0")

    return materialize(
        union_by_name(map(unpivot_measures, dfs))
        .groupBy(*_SAMPLE_KEYS, *_VALUE_COLUMNS)
        .count()
    )


def _summarize_samples(value_counts: DataFrame, output_column: str) -> DataFrame:
    mean = F.sum(col("value") * col("count")) / F.sum("count")
    return value_counts.groupBy(*_SAMPLE_KEYS).agg(
        struct("year", F.sum("count").alias("count"), mean.alias("mean")).alias(
            output_column
        )
    )


def _with_baseline(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    measure_window = Window.partitionBy("measure")
    earlier, later = (
        last("stored", ignorenulls=True).over(measure_window.orderBy(order))
        for order in (asc("year"), desc("year"))
    )
    is_later_nearer = "bigint(later.year) - year < bigint(year) - earlier.year"
    return (
        incoming.join(stored, _SAMPLE_KEYS, "full")
        .withColumns({"earlier": earlier, "later": later})
        .filter(has("incoming"))
        .selectExpr(
            "*", f"if(earlier IS NULL OR {is_later_nearer}, later, earlier) AS baseline"
        )
        .selectExpr(
            *_SAMPLE_KEYS,
            "baseline.year AS baseline_year",
            "incoming.count AS incoming_count",
            "incoming.mean AS incoming_mean",
            "coalesce(baseline.count, 0) AS stored_count",
            "baseline.mean AS stored_mean",
        )
    )


def _compute_ks_distances(
    incoming: DataFrame, stored: DataFrame, samples: DataFrame
) -> DataFrame:
    """Compute each sample's KS statistic using a single prefix sum across all samples.

    Each incoming value adds the stored count and each stored value subtracts the incoming count.
    This keeps the steps integral and returns the prefix sum to 0 at the end of every sample.
    """
    # Safe to broadcast: file years have four digits, which bounds the number of samples.
    comparable_samples = broadcast(samples.filter(has("baseline_year")))
    baselines = stored.withColumnRenamed("year", "baseline_year")
    weighted_sides = (
        (incoming.join(comparable_samples, _SAMPLE_KEYS), col("stored_count")),
        (
            baselines.join(comparable_samples, ["baseline_year", "measure"]),
            -col("incoming_count"),
        ),
    )
    frequency = col("count").cast("decimal(17,0)")
    steps = union_by_name(
        df.select(*_SAMPLE_KEYS, *_VALUE_COLUMNS, (frequency * weight).alias("step"))
        for df, weight in weighted_sides
    )
    steps = steps.groupBy(*_SAMPLE_KEYS, *_VALUE_COLUMNS).agg(
        F.sum("step").alias("step")
    )
    return (
        add_prefix_sum(steps, [*_SAMPLE_KEYS, *_VALUE_COLUMNS], "step", "gap")
        .groupBy(*_SAMPLE_KEYS)
        .agg(F.max(F.abs("gap")).cast("double").alias("gap"))
        .join(comparable_samples, _SAMPLE_KEYS)
        .selectExpr(*_SAMPLE_KEYS, "gap / incoming_count / stored_count AS distance")
    )
