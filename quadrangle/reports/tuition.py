"""Mean tuition by institution attributes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    expr,
    grouping,
    row_number,
    when,
)

from quadrangle.functions.means import mean_from_totals, build_sum_count_aggs
from quadrangle.reports.parameters import DEFAULT_YEAR, in_years
from quadrangle.schema import FACT_KEY
from quadrangle.sources.tables import Source, Tables, open_tables

REGION_CLASS_KEYS = ("year", "region", "c21basic")
_MEAN_ALIASES = {
    "tuitionfee_in": "avg_in_state_tuition",
    "tuitionfee_out": "avg_out_of_state_tuition",
}
_TOTAL_COLUMNS = (
    "tuition_rows",
    *(f"{fee}_{stat}" for fee in _MEAN_ALIASES for stat in ("sum", "count")),
)


def tuition_totals(tuition: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute ``tuition_rows`` and the sums and counts of both fees per opeid and year."""
    row_count = count("*").alias("tuition_rows")
    return tuition.groupBy(*FACT_KEY).agg(
        row_count, *build_sum_count_aggs(*_MEAN_ALIASES), *extra_aggs
    )


def tuition_sum_exprs() -> list[Column]:
    """Return the sum expressions that roll up ``tuition_totals`` rows."""
    return [F.sum(column).alias(column) for column in _TOTAL_COLUMNS]


def tuition_mean_exprs() -> list[Column]:
    """Return expressions for mean in-state and out-of-state tuition from totals, zeros included."""
    return [mean_from_totals(fee).alias(alias) for fee, alias in _MEAN_ALIASES.items()]


def institution_totals(tuition: DataFrame, institution: DataFrame) -> DataFrame:
    """Left join ``tuition_totals`` to the institution name and codes on opeid."""
    attributes = institution.select("opeid", "instnm", "control", "region", "c21basic")
    return tuition_totals(tuition).join(attributes, "opeid", "left")


def institution_totals_for_years(tables: Tables, years: Sequence[int]) -> DataFrame:
    """Return ``institution_totals`` for the given years, the input to all yearly summaries."""
    return institution_totals(
        tables["tuition"].filter(in_years(years)), tables["institution"]
    )


def region_class_totals(totals: DataFrame) -> DataFrame:
    """Sum ``institution_totals`` by year, region and classification, keeping null groups."""
    return totals.groupBy(*REGION_CLASS_KEYS).agg(*tuition_sum_exprs())


def format_region_class_report(totals: DataFrame) -> DataFrame:
    """Project totals to the dashboard's columns, where ``state`` holds the region code."""
    return totals.select(
        "year",
        col("region").alias("state"),
        col("c21basic").alias("carnegie_classification"),
        "tuition_rows",
        *tuition_mean_exprs(),
    )


def region_class_by_year(totals: DataFrame) -> DataFrame:
    """Build ``tuition_by_region_class`` for every year in ``institution_totals``."""
    sorted_totals = region_class_totals(totals).orderBy(
        *map(asc_nulls_last, REGION_CLASS_KEYS)
    )
    return format_region_class_report(sorted_totals).drop("tuition_rows")


def tuition_by_region_class(
    spark: SparkSession, source: Source, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Compute a year's mean in-state and out-of-state tuition by region and basic classification."""
    return region_class_by_year(
        institution_totals_for_years(open_tables(spark, source), [year])
    ).drop("year")


def tuition_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Compute a cube of counts and mean tuition over year, control and region.

    The ``by_`` flags distinguish a real null from a rolled-up dimension. Each opeid has one control
    and one region, so its distinct count is additive if it is counted once per year, or only in
    its first year when years are rolled up. This avoids a distinct aggregation in the cube.
    """
    tables = open_tables(spark, source)
    dimensions = ("year", "control", "region")
    is_first_year = row_number().over(Window.partitionBy("opeid").orderBy("year")) == 1
    base_totals = (
        tuition_totals(tables["tuition"])
        .withColumn("first_opeid", when(is_first_year, col("opeid")))
        .join(tables["institution"], "opeid", "left")
        .groupBy(*dimensions)
        .agg(
            *tuition_sum_exprs(),
            count("opeid").alias("seen"),
            count("first_opeid").alias("new"),
        )
    )
    grouping_flags = [
        (grouping(dimension) == 0).alias(f"by_{dimension}") for dimension in dimensions
    ]
    return (
        base_totals.cube(*dimensions)
        .agg(
            *grouping_flags,
            *tuition_sum_exprs(),
            F.sum("seen").alias("seen"),
            F.sum("new").alias("new"),
        )
        .filter("tuition_rows > 0")
        .select(
            *(f"by_{dimension}" for dimension in dimensions),
            *dimensions,
            "tuition_rows",
            expr("if(by_year, seen, new)").alias("opeid_count"),
            *tuition_mean_exprs(),
        )
    )
