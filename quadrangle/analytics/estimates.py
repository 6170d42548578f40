"""Approximate aggregations using mergeable, bounded-size sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    count,
    inline,
    lit,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
)

from quadrangle.functions.nulls import has
from quadrangle.operators.joins import lookup
from quadrangle.schema import FACT_KEY
from quadrangle.sources.tables import Source, open_tables

# The relative rank error of a quantile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000
# The theta sketch retains the 2 ** 14 smallest hashes, for a standard error below 1% regardless
# of row order.
_HLL_PRECISION_BITS = 14


def approx_tuition_quantiles(
    spark: SparkSession,
    source: Source,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90),
) -> DataFrame:
    """Compute approximate percentiles of reported in-state tuition by year and control type."""
    tables = open_tables(spark, source)
    reported_tuition = tables["tuition"].filter("tuitionfee_in > 0")
    control_lookup = tables["institution"].select("opeid", "control")
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        lookup(reported_tuition, control_lookup, "opeid", row_key="tuition_id")
        .groupBy("year", "control")
        .agg(
            count("*").alias("value_count"),
            percentile_approx(
                "tuitionfee_in", probabilities, _PERCENTILE_ACCURACY
            ).alias("tuition"),
        )
        .withColumn("percentile", lit(list(percentiles)))
        .select(
            "year",
            "control",
            "value_count",
            inline(arrays_zip("percentile", "tuition")),
        )
        .select("year", "control", "percentile", "value_count", "tuition")
    )


def approx_distinct_institutions(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the number of distinct opeids in the tuition table for each region.

    Returns one row per region and year, plus an all-years rollup per region with a null year.
    """
    tables = open_tables(spark, source)
    row_counts = tables["tuition"].filter(has(*FACT_KEY)).groupBy(*FACT_KEY).count()
    approx_count = theta_sketch_estimate(theta_sketch_agg("opeid", _HLL_PRECISION_BITS))
    return (
        row_counts.join(tables["institution"], "opeid", "left")
        .groupingSets([["region", "year"], ["region"]], "region", "year")
        .agg(F.sum("count").alias("tuition_rows"), approx_count.alias("approx_opeids"))
    )
