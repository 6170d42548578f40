"""Graduate earnings and loan repayment in relation to tuition, faculty salary and selectivity."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    covar_pop,
    expr,
    greatest,
    least,
    lit,
    stddev_pop,
    try_divide,
    when,
)

from quadrangle.analytics.figures import yearly_figures
from quadrangle.functions.means import has_variance, round_float_noise
from quadrangle.functions.nulls import has
from quadrangle.operators.joins import lookup
from quadrangle.operators.models import fit_linear_regression
from quadrangle.operators.ordering import compute_group_medians
from quadrangle.reports.parameters import LATEST_YEAR
from quadrangle.reports.repayment import REPAYMENT_RATE_COLUMN
from quadrangle.schema import DOMAINS, FACT_KEY
from quadrangle.sources.scratch import materialize
from quadrangle.sources.tables import Source, open_tables

EARNINGS_COLUMN = "md_earn_wne_4yr"
CORRELATION_COLUMNS = (
    "adm_rate",
    "avgfacsal",
    REPAYMENT_RATE_COLUMN,
    EARNINGS_COLUMN,
    "tuitionfee_in",
)
EARNINGS_FEATURES = ("tuitionfee_in", "avgfacsal", REPAYMENT_RATE_COLUMN)

# A small ridge penalty keeps the solution unique when indicator features are collinear.
_IMPUTATION_REG_PARAM = 1e-4


def earnings_by_selectivity(spark: SparkSession, source: Source) -> DataFrame:
    """Compute mean and exact median earnings by year, control type and admission selectivity.

    Selectivity is based on the institution's lowest admission rate for the year: ``high`` below
    0.25, ``medium`` below 0.75, otherwise ``low``, or ``unreported`` if there is no rate.
    """
    tables = open_tables(spark, source)
    min_admission_rates = (
        tables["admission"].groupBy(*FACT_KEY).agg(F.min("adm_rate").alias("rate"))
    )
    selectivity_sql = """CASE
        WHEN rate IS NULL THEN 'unreported'
        WHEN rate < 0.25 THEN 'high'
        WHEN rate < 0.75 THEN 'medium'
        ELSE 'low'
    END"""
    earnings = (
        yearly_figures(tables, [EARNINGS_COLUMN])
        .filter(has(EARNINGS_COLUMN))
        .join(min_admission_rates, list(FACT_KEY), "left")
        .join(tables["institution"], "opeid")
        .withColumn("selectivity", expr(selectivity_sql))
    )
    group_keys = ["year", "control", "selectivity"]
    summary = compute_group_medians(earnings, group_keys, EARNINGS_COLUMN)
    return summary.toDF(*group_keys, "institutions", "mean_earnings", "median_earnings")


def measure_correlations(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the yearly Pearson correlation of each pair of measures over opeids with both."""
    yearly_measures = yearly_figures(open_tables(spark, source), CORRELATION_COLUMNS)
    pairs_sql = ", ".join(
        f"named_struct('measure_a', '{a}', 'measure_b', '{b}', 'a', {a}, 'b', {b})"
        for a, b in combinations(sorted(CORRELATION_COLUMNS), 2)
    )
    pearson = try_divide(covar_pop("a", "b"), stddev_pop("a") * stddev_pop("b"))
    return (
        yearly_measures.selectExpr("year", f"inline(array({pairs_sql}))")
        .filter(has("a", "b"))
        .groupBy("year", "measure_a", "measure_b")
        .agg(
            count("*").alias("opeid_count"),
            when(has_variance("a") & has_variance("b"), pearson).alias("correlation"),
        )
    )


def earnings_regression(
    spark: SparkSession, source: Source, year: int = LATEST_YEAR
) -> DataFrame:
    """Predict a year's earnings from tuition, faculty salary and repayment rate.

    Rows with suppressed earnings also get a prediction. The ordinary least squares model is
    trained on earlier years only, so the target year serves as a holdout set.
    """
    yearly_measures = yearly_figures(
        open_tables(spark, source), (*EARNINGS_FEATURES, EARNINGS_COLUMN)
    )
    yearly_measures = materialize(
        yearly_measures.filter(has(*EARNINGS_FEATURES) & (col("year") <= year))
    )
    train_df = yearly_measures.filter(has(EARNINGS_COLUMN) & (col("year") < year))
    return yearly_measures.filter(col("year") == year).select(
        "opeid",
        col(EARNINGS_COLUMN).alias("actual_earnings"),
        fit_linear_regression(train_df, EARNINGS_FEATURES, EARNINGS_COLUMN).alias(
            "predicted_earnings"
        ),
    )


def impute_missing_repayment(
    spark: SparkSession, source: Source, held_out_year: int = LATEST_YEAR
) -> DataFrame:
    """Impute suppressed repayment rates from default rates and institution attributes.

    The model is trained on the years before ``held_out_year``. Known rates in that year are also
    predicted, with ``role`` set to ``held_out``, to evaluate the accuracy of the ``imputed`` rows.
    """
    tables = open_tables(spark, source)
    attributes = tables["institution"].select("opeid", *DOMAINS)
    loans = materialize(lookup(tables["loan"], attributes, "opeid", row_key="loan_id"))
    rate = col(REPAYMENT_RATE_COLUMN)
    year = col("year")
    train_df = loans.filter((rate > 0) & (year < held_out_year))

    prediction = fit_linear_regression(
        train_df,
        _build_repayment_features(held_out_year),
        REPAYMENT_RATE_COLUMN,
        _IMPUTATION_REG_PARAM,
    )
    min_rate, max_rate = train_df.agg(F.min(rate), F.max(rate)).first()
    return loans.filter(rate.isNull() | ((rate > 0) & (year == held_out_year))).select(
        "loan_id",
        "opeid",
        "year",
        when(rate.isNull(), "imputed").otherwise("held_out").alias("role"),
        rate.alias("actual_rate"),
        _clip(round_float_noise(prediction), min_rate, max_rate).alias(
            "estimated_rate"
        ),
    )


def _clip(value: Column, lower: float | None, upper: float | None) -> Column:
    return greatest(least(value, lit(upper)), lit(lower))


def _build_repayment_features(held_out_year: int) -> list[str]:
    """Build the SQL feature expressions for the repayment model.

    The features are a year trend, an intercept and slopes for each combination of non-null default
    rates, and one-hot encoded institution codes. The two default rates are highly correlated, so
    each needs a larger coefficient when the other is null.
    """
    features = [f"greatest(least(bigint(year) - {held_out_year}, 0), -10)"]
    for non_null_columns in (["cdr2"], ["cdr3"], ["cdr2", "cdr3"]):
        indicator = " AND ".join(
            f"isnotnull({c}) = {c in non_null_columns}" for c in ("cdr2", "cdr3")
        )
        features.append(indicator)
        features += [
            f"if({indicator}, least(greatest({c}, 0), 1), 0)" for c in non_null_columns
        ]
    for column, (min_code, max_code) in DOMAINS.items():
        features += [f"{column} <=> {code}" for code in range(min_code, max_code + 1)]
    min_code, max_code = DOMAINS["control"]
    both_null = "cdr2 IS NULL AND cdr3 IS NULL"
    return features + [
        f"{both_null} AND control <=> {code}" for code in range(min_code, max_code + 1)
    ]
