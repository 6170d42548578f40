"""Precompute and publish dashboard reports so that each page view only reads a small table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, lit

from quadrangle.operators.bootstrap import bootstrap_mean_intervals
from quadrangle.operators.unions import union_by_name
from quadrangle.reports import faculty, institutions, maps, repayment, trends, tuition
from quadrangle.reports.parameters import (
    FEATURED_OPEIDS,
    DEFAULT_TOP_K,
    SELECTABLE_YEARS,
)
from quadrangle.sources.scratch import materialize
from quadrangle.sources.store import Store, Table
from quadrangle.sources.tables import Source, Tables, open_tables, open_target_store

CHART_SERIES = "chart_series"

_REPORT_YEAR = "report_year"


def dashboard_refresh(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    years: Sequence[int] = SELECTABLE_YEARS,
    opeids: Sequence[str] = FEATURED_OPEIDS,
) -> DataFrame:
    """Write all reports from a single snapshot of the store to the output folder ``target``.

    Each yearly report is computed for all years in one pass and partitioned by year. The refresh
    atomically replaces the previous one. Returns the row counts of the yearly summaries as read
    back after the write, with 0 for years that have no data.
    """
    tables = open_tables(spark, source)
    years = sorted(set(years))
    summaries = _build_yearly_summaries(tables, years)
    overview_df = institutions.overview_by_year(tables, years, opeids)
    yearly_reports = summaries | {
        "institution_overview": _drop_year_unless_kept(overview_df, keep_year=True)
    }
    multi_year_reports = {
        "admissions_and_students": institutions.admissions_and_students(spark, tables),
        "tuition_repayment_trend": trends.tuition_repayment_trend(spark, tables),
        "most_expensive_trend": trends.most_expensive_trend(spark, tables),
        "faculty_salary_trend": faculty.faculty_salary_trend(spark, tables, opeids),
        "most_expensive_series": trends.most_expensive_series(spark, tables),
        "faculty_salary_series": faculty.faculty_salary_series(spark, tables, opeids),
    }
    reports = yearly_reports | multi_year_reports
    partitioned_tables = {
        name: Table.like(df, _REPORT_YEAR) for name, df in yearly_reports.items()
    }
    staged_store = (
        open_target_store(spark, target)
        .drop(reports)
        .create(partitioned_tables)
        .write(replace=reports)
    )
    return _count_report_rows(staged_store.publish(), list(summaries), years)


def publish_chart_series(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    k: int = DEFAULT_TOP_K,
    opeids: Sequence[str] = FEATURED_OPEIDS,
) -> DataFrame:
    """Write the points of the three line charts, with 95% confidence intervals, as a report.

    The charts show tuition and repayment for the ``k`` most expensive institutions, and faculty
    salaries for ``opeids``. The ``chart_series`` report is stored with the other reports,
    partitioned by ``series``, and overwrites its previous version. Returns it as read back.
    """
    tables = open_tables(spark, source)
    group_cols = ["series", "institution_name", "year"]
    salaries_df = faculty.salary_observations(tables, opeids).selectExpr(
        "'faculty_salary' AS series",
        *group_cols[1:],
        "double(avgfacsal) AS value",
        "1L AS weight",
    )
    observations_df = trends.most_expensive_observations(tables, k).unionByName(
        salaries_df
    )
    intervals_df = bootstrap_mean_intervals(
        observations_df, group_cols, "value", weight="weight"
    )
    intervals_df = intervals_df.withColumnRenamed("mean", "mean_value")
    store = open_target_store(spark, target).drop([CHART_SERIES])
    store = store.create({CHART_SERIES: Table.like(intervals_df, "series")})
    return store.write(replace={CHART_SERIES: intervals_df}).publish()[CHART_SERIES]


def read_report(
    spark: SparkSession, location: str, name: str, year: int | None = None
) -> DataFrame:
    """Read a published report. For a yearly report, read only the partition for ``year``."""
    report_df = Store.open(spark, location)[name]
    if _REPORT_YEAR not in report_df.columns:
        return report_df
    if year is None:
        raise ValueError(f"{name} is published per year; choose one")
    return report_df.filter(col(_REPORT_YEAR) == year).drop(_REPORT_YEAR)


def _build_yearly_summaries(
    tables: Tables, years: Sequence[int]
) -> dict[str, DataFrame]:
    totals_df = materialize(tuition.institution_totals_for_years(tables, years))
    rates_df = materialize(repayment.rates_by_name(totals_df, tables["loan"]))

    def build_ranking(category: str) -> DataFrame:
        return _drop_year_unless_kept(
            repayment.ranking_by_year(rates_df, category, DEFAULT_TOP_K)
        )

    def build_map_points(fee_col: str) -> DataFrame:
        return _drop_year_unless_kept(
            maps.map_by_year(tables, years, fee_col), keep_year=True
        )

    return {
        "institutions_by_control": _drop_year_unless_kept(
            institutions.counts_by_year(totals_df, "control")
        ),
        "institutions_by_region": _drop_year_unless_kept(
            institutions.counts_by_year(totals_df, "region")
        ),
        "tuition_by_region_class": _drop_year_unless_kept(
            tuition.region_class_by_year(totals_df)
        ),
        "best_loan_repayment": build_ranking(repayment.BEST_CATEGORY),
        "worst_loan_repayment": build_ranking(repayment.WORST_CATEGORY),
        "geo_in_state_tuition": build_map_points("tuitionfee_in"),
        "geo_out_of_state_tuition": build_map_points("tuitionfee_out"),
    }


def _drop_year_unless_kept(report_df: DataFrame, keep_year: bool = False) -> DataFrame:
    report_df = report_df.withColumn(_REPORT_YEAR, col("year"))
    return report_df if keep_year else report_df.drop("year")


def _count_report_rows(
    store: Store, report_names: list[str], years: list[int]
) -> DataFrame:
    written_dfs = [
        store[name].selectExpr(
            f"'{name}' AS report", f"{_REPORT_YEAR} AS year", "1 AS written"
        )
        for name in report_names
    ]
    expected_df = (
        store.spark.range(1, numPartitions=1)
        .select(explode(lit(report_names)).alias("report"))
        .withColumn("year", explode(lit(years)))
    )
    grouped = union_by_name([expected_df, *written_dfs]).groupBy("report", "year")
    return grouped.agg(count("written").alias("row_count"))
