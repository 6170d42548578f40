"""Tuition and loan repayment trends, overall and for the most expensive institutions.

As in a left join, each tuition row is weighted by the number of loan rows with the same opeid and
year, or by 1 if there are none. The weights come from row counts, so shared opeids cause no join
fan-out.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    desc_nulls_first,
    greatest,
    inline,
    isnotnull,
    lit,
    struct,
    when,
    xxhash64,
)

from quadrangle.functions.means import (
    mean_from_totals,
    build_sum_count_aggs,
    weighted_mean,
)
from quadrangle.operators.joins import join_facts_in_order, lookup
from quadrangle.operators.unions import union_by_name
from quadrangle.reports.parameters import DEFAULT_TOP_K, in_opeids
from quadrangle.reports.repayment import REPAYMENT_RATE_COLUMN
from quadrangle.schema import FACT_KEY
from quadrangle.sources.tables import Source, Tables, open_tables

TUITION_COLUMN = "tuitionfee_in"


def union_tuition_and_loans(tuition: DataFrame, loan: DataFrame) -> DataFrame:
    """Union the tuition and loan rows, keeping only the columns needed for the trend."""
    fees = tuition.select(*FACT_KEY, TUITION_COLUMN, lit(True).alias("is_tuition"))
    rates = loan.dropna(subset=FACT_KEY).select(
        *FACT_KEY, REPAYMENT_RATE_COLUMN, lit(True).alias("is_loan")
    )
    return union_by_name([fees, rates])


def aggregate_by_opeid_year(df: DataFrame) -> DataFrame:
    """Aggregate ``union_tuition_and_loans`` output to row counts and totals per opeid and year."""
    return df.groupBy(*FACT_KEY).agg(
        count("is_tuition").alias("tuition_rows"),
        count("is_loan").alias("loan_rows"),
        *build_sum_count_aggs(TUITION_COLUMN, REPAYMENT_RATE_COLUMN),
    )


def _pair_weights() -> dict[str, Column]:
    """Return each measure's weight: how often its rows would repeat in a tuition-loan left join."""
    return {
        TUITION_COLUMN: greatest("loan_rows", lit(1)),
        REPAYMENT_RATE_COLUMN: col("tuition_rows"),
    }


def aggregate_by_year(totals: DataFrame) -> DataFrame:
    """Roll up ``aggregate_by_opeid_year`` output to a yearly pair count and weighted totals."""
    weights = _pair_weights()
    weighted_sums = [
        F.sum(weight.cast("double") * col(f"{measure}_{stat}")).alias(
            f"{measure}_{stat}"
        )
        for measure, weight in weights.items()
        for stat in ("sum", "count")
    ]
    pair_count = F.sum(col("tuition_rows") * weights[TUITION_COLUMN]).alias("pairs")
    return totals.groupBy("year").agg(pair_count, *weighted_sums)


def compute_yearly_trend(yearly_totals: DataFrame) -> DataFrame:
    """Return ``pairs`` and both means for each ``aggregate_by_year`` year with tuition rows."""
    return yearly_totals.filter("pairs > 0").select(
        "year",
        "pairs",
        mean_from_totals(TUITION_COLUMN).alias("avg_in_state_tuition"),
        mean_from_totals(REPAYMENT_RATE_COLUMN).alias("avg_loan_repayment_rate"),
    )


def tuition_repayment_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Compute mean in-state tuition and mean loan repayment rate per year, including zeros."""
    tables = open_tables(spark, source)
    totals = aggregate_by_opeid_year(
        union_tuition_and_loans(tables["tuition"], tables["loan"])
    )
    trend = compute_yearly_trend(aggregate_by_year(totals))
    return trend.drop("pairs").orderBy(asc_nulls_last("year"))


def _select_most_expensive(
    tables: Tables, k: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the tuition rows, loan rows and names of the top ``k`` opeids by mean tuition.

    Null means sort first, as in SQL databases. The ``k`` ids are collected to the driver so that
    the filter can be pushed down to all three scans.
    """
    mean_tuition = (
        tables["tuition"].groupBy("opeid").agg(avg(TUITION_COLUMN).alias("mean"))
    )
    top_rows = mean_tuition.orderBy(
        desc_nulls_first("mean"), asc_nulls_last("opeid")
    ).take(k)
    opeid_filter = in_opeids(row.opeid for row in top_rows if row.opeid is not None)
    names = (
        tables["institution"]
        .filter(opeid_filter)
        .selectExpr("opeid", "instnm AS institution_name")
    )
    loan = (
        tables["loan"]
        .filter(opeid_filter)
        .select("loan_id", *FACT_KEY, REPAYMENT_RATE_COLUMN)
    )
    return tables["tuition"].filter(opeid_filter), loan, broadcast(names)


def most_expensive_trend(
    spark: SparkSession, source: Source, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return yearly tuition and repayment rows for the top ``k`` institutions by mean tuition."""
    tuition, loan, names = _select_most_expensive(open_tables(spark, source), k)
    joined = join_facts_in_order(
        tuition.join(names, "opeid", "left"),
        loan,
        FACT_KEY,
        "left",
        [asc_nulls_last("year"), "opeid"],
        row_keys=("tuition_id", "loan_id"),
    )
    return joined.selectExpr(
        "year",
        "opeid",
        "institution_name",
        "tuitionfee_in AS in_state_tuition",
        "tuitionfee_out AS out_of_state_tuition",
        f"{REPAYMENT_RATE_COLUMN} AS loan_repayment_rate",
    )


def most_expensive_series(
    spark: SparkSession, source: Source, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Compute the means per name and year for the two ``most_expensive_trend`` line charts."""
    tuition, loan, names = _select_most_expensive(open_tables(spark, source), k)
    weights = _pair_weights()
    series_aggs = [
        struct(
            lit(series).alias("series"),
            F.sum(col(f"{measure}_count") * weights[measure]).alias("observations"),
            weighted_mean(measure, weights[measure]).alias("mean_value"),
        )
        for series, measure in (
            ("in_state_tuition", TUITION_COLUMN),
            ("loan_repayment_rate", REPAYMENT_RATE_COLUMN),
        )
    ]
    return (
        aggregate_by_opeid_year(
            union_tuition_and_loans(tuition.filter(isnotnull("year")), loan)
        )
        .join(names, "opeid")
        .groupBy("institution_name", "year")
        .agg(array(*series_aggs).alias("points"))
        .select("institution_name", "year", inline("points"))
        .filter("observations > 0")
        .select("series", "institution_name", "year", "observations", "mean_value")
    )


def most_expensive_observations(tables: Tables, k: int) -> DataFrame:
    """Return the input values of ``most_expensive_series``, with pair counts as ``weight``."""
    tuition, loan, names = _select_most_expensive(tables, k)
    combined = union_tuition_and_loans(tuition.filter(isnotnull("year")), loan)
    is_tuition = isnotnull("is_tuition")
    weights = _pair_weights()
    row_weight = when(is_tuition, weights[TUITION_COLUMN]).otherwise(
        weights[REPAYMENT_RATE_COLUMN]
    )
    value_counts = combined.groupBy(*combined.columns).count()
    return (
        lookup(
            value_counts,
            aggregate_by_opeid_year(combined),
            FACT_KEY,
            row_key=xxhash64(TUITION_COLUMN, REPAYMENT_RATE_COLUMN),
        )
        .join(names, "opeid")
        .select(
            when(is_tuition, "in_state_tuition")
            .otherwise("loan_repayment_rate")
            .alias("series"),
            "institution_name",
            "year",
            coalesce(col(TUITION_COLUMN).cast("double"), REPAYMENT_RATE_COLUMN).alias(
                "value"
            ),
            (col("count") * row_weight).alias("weight"),
        )
        .filter("value IS NOT NULL AND weight > 0")
    )
