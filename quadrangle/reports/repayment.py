"""Rankings by loan repayment rate."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, lit

from quadrangle.functions.means import (
    build_sum_count_aggs,
    weighted_mean,
    round_float_noise,
)
from quadrangle.operators.ordering import top_k_per_group
from quadrangle.reports.parameters import DEFAULT_YEAR, DEFAULT_TOP_K
from quadrangle.reports.tuition import institution_totals_for_years
from quadrangle.sources.tables import Source, Tables, open_tables

REPAYMENT_RATE_COLUMN = "dbrr5_fed_ug_rt"
BEST_CATEGORY = "Best Performing"
WORST_CATEGORY = "Worst Performing"


def rates_by_name(totals: DataFrame, loan: DataFrame) -> DataFrame:
    """Compute the mean positive repayment rate per year and name in ``institution_totals``.

    Uses loan rows from all years, each weighted by its opeid's tuition row count for the year.
    """
    rate_totals = (
        loan.filter(col(REPAYMENT_RATE_COLUMN) > 0)
        .groupBy("opeid")
        .agg(*build_sum_count_aggs(REPAYMENT_RATE_COLUMN))
    )
    return (
        totals.join(rate_totals, "opeid")
        .groupBy("year", col("instnm").alias("institution_name"))
        .agg(
            weighted_mean(REPAYMENT_RATE_COLUMN, col("tuition_rows")).alias(
                "avg_loan_repayment_rate"
            )
        )
    )


def ranking_by_year(rates: DataFrame, category: str, k: int) -> DataFrame:
    """Build the ``BEST_CATEGORY`` or ``WORST_CATEGORY`` ranking per year in ``rates_by_name``."""
    ranked = top_k_per_group(rates, ["year"], _ranking_order(category), k).orderBy(
        "year", "place"
    )
    return ranked.drop("place").withColumn("performance_category", lit(category))


def _build_ranking(tables: Tables, year: int, category: str, k: int) -> DataFrame:
    rates = rates_by_name(
        institution_totals_for_years(tables, [year]), tables["loan"]
    ).drop("year")
    ranked = rates.orderBy(*_ranking_order(category)).limit(k)
    return ranked.withColumn("performance_category", lit(category))


def _ranking_order(category: str) -> list[Column]:
    rate = round_float_noise("avg_loan_repayment_rate")
    return [
        rate.desc() if category == BEST_CATEGORY else rate.asc(),
        asc_nulls_last("institution_name"),
    ]


def best_loan_repayment(
    spark: SparkSession,
    source: Source,
    year: int = DEFAULT_YEAR,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return the ``k`` institutions with the highest mean repayment rate.

    Only institutions with a tuition row in ``year`` are ranked, and those with the same name are
    grouped together. Ties are broken by name, ascending.
    """
    return _build_ranking(open_tables(spark, source), year, BEST_CATEGORY, k)


def worst_loan_repayment(
    spark: SparkSession,
    source: Source,
    year: int = DEFAULT_YEAR,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return the ``k`` institutions with the lowest mean repayment rate.

    Only institutions with a tuition row in ``year`` are ranked, and those with the same name are
    grouped together. A rate of 0 means unreported and is excluded.
    """
    return _build_ranking(open_tables(spark, source), year, WORST_CATEGORY, k)
