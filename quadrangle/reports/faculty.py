"""Faculty salary trends. Institutions with the same name are grouped into one series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, avg, broadcast, count

from quadrangle.operators.bootstrap import bootstrap_mean_intervals
from quadrangle.operators.joins import lookup
from quadrangle.reports.parameters import FEATURED_OPEIDS, in_opeids
from quadrangle.sources.tables import Source, Tables, open_tables

_SERIES_KEYS = ("institution_name", "year")


def _get_institution_names(tables: Tables) -> DataFrame:
    return tables["institution"].selectExpr("opeid", "instnm AS institution_name")


def _get_selected_salaries(tables: Tables, opeids: Sequence[str]) -> DataFrame:
    # Safe to broadcast: opeid is unique, so there are at most len(opeids) rows.
    names = broadcast(_get_institution_names(tables).filter(in_opeids(opeids)))
    return tables["faculty"].filter(in_opeids(opeids)).join(names, "opeid", "left")


def salary_observations(tables: Tables, opeids: Sequence[str]) -> DataFrame:
    """Return the salary rows that are aggregated for the line chart."""
    return _get_selected_salaries(tables, opeids).dropna(
        subset=[*_SERIES_KEYS, "avgfacsal"]
    )


def faculty_salary_trend(
    spark: SparkSession, source: Source, opeids: Sequence[str] = FEATURED_OPEIDS
) -> DataFrame:
    """Return all salary rows for the given institutions, sorted by year and name."""
    return (
        _get_selected_salaries(open_tables(spark, source), opeids)
        .orderBy(
            asc_nulls_last("year"), asc_nulls_last("institution_name"), "faculty_id"
        )
        .selectExpr("year", "avgfacsal AS avg_faculty_salary", "institution_name")
    )


def faculty_salary_series(
    spark: SparkSession, source: Source, opeids: Sequence[str] = FEATURED_OPEIDS
) -> DataFrame:
    """Compute the given institutions' mean salary per name and year, including zeros."""
    return (
        salary_observations(open_tables(spark, source), opeids)
        .groupBy(*_SERIES_KEYS)
        .agg(count("*").alias("observations"), avg("avgfacsal").alias("mean_salary"))
    )


def salary_confidence_bands(
    spark: SparkSession, source: Source, level: float = 0.95, seed: int = 0
) -> DataFrame:
    """Compute every institution's salary series with bootstrap confidence intervals."""
    tables = open_tables(spark, source)
    salaries = tables["faculty"].filter("year IS NOT NULL AND avgfacsal IS NOT NULL")
    salaries_with_names = lookup(
        salaries, _get_institution_names(tables), "opeid", "inner", row_key="faculty_id"
    )
    intervals = bootstrap_mean_intervals(
        salaries_with_names, _SERIES_KEYS, "avgfacsal", level=level, seed=seed
    )
    return intervals.withColumnRenamed("mean", "mean_salary")
