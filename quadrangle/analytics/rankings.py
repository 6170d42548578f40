"""Institution rankings within a region or classification."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, isnotnull, lit, when

from quadrangle.analytics.figures import get_institution_measures
from quadrangle.functions.means import round_float_noise
from quadrangle.operators.ordering import top_k_per_group, with_group_rank
from quadrangle.reports.parameters import DEFAULT_TOP_K
from quadrangle.reports.repayment import (
    BEST_CATEGORY,
    REPAYMENT_RATE_COLUMN,
    WORST_CATEGORY,
)
from quadrangle.sources.scratch import materialize
from quadrangle.sources.tables import Source, open_tables


def repayment_leaders_by_region(
    spark: SparkSession, source: Source, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the top and bottom ``k`` institutions by loan repayment rate per region and year."""
    group_keys = ("year", "region", "performance_category")
    rates = (
        get_institution_measures(open_tables(spark, source), REPAYMENT_RATE_COLUMN)
        .filter(isnotnull("region"))
        .withColumn(
            "performance_category", explode(lit([BEST_CATEGORY, WORST_CATEGORY]))
        )
    )
    rate = round_float_noise(REPAYMENT_RATE_COLUMN)
    sort_key = when(col("performance_category") == BEST_CATEGORY, -rate).otherwise(rate)
    ranked = top_k_per_group(rates, group_keys, [sort_key, "unitid"], k)
    return ranked.selectExpr(
        *group_keys,
        "place",
        "unitid",
        "instnm",
        f"{REPAYMENT_RATE_COLUMN} AS repayment_rate",
    )


def faculty_salary_peer_rank(spark: SparkSession, source: Source) -> DataFrame:
    """Rank institutions by faculty salary within each year and basic classification.

    Ties share a rank, and the median is exact. Null and negative classification codes form their
    own groups.
    """
    yearly_measures = get_institution_measures(open_tables(spark, source), "avgfacsal")
    salaries = materialize(
        yearly_measures.selectExpr("unitid", "year", "c21basic", "avgfacsal AS salary")
    )
    return with_group_rank(
        salaries, ["year", "c21basic"], "salary", row_key="unitid"
    ).selectExpr(
        *salaries.columns,
        "group_size AS peer_count",
        "group_rank AS salary_rank",
        "group_median AS peer_median",
        "salary / group_median AS ratio_to_median",
    )
