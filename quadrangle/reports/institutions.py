"""Institution reports: an overview of selected institutions, and counts across all of them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc, isnotnull, lit, xxhash64

from quadrangle.functions.labels import label
from quadrangle.operators.joins import join_facts, join_facts_in_order, lookup
from quadrangle.reports.parameters import (
    DEFAULT_YEAR,
    FEATURED_OPEIDS,
    in_years,
    in_opeids,
)
from quadrangle.reports.tuition import institution_totals_for_years
from quadrangle.schema import FACT_KEY, INSTITUTION_COLUMNS, id_column
from quadrangle.sources.tables import Source, Tables, open_tables

_OVERVIEW_MEASURES = {
    "tuition": ("tuitionfee_in", "tuitionfee_out"),
    "admission": ("adm_rate",),
    "graduation": ("ugnonds", "grads"),
}


def overview_by_year(
    tables: Tables, years: Sequence[int], opeids: Sequence[str]
) -> DataFrame:
    """Build ``institution_overview`` for multiple years."""
    facts = {
        table: tables[table]
        .filter(in_opeids(opeids) & in_years(years))
        .select(id_column(table), *FACT_KEY, *measures)
        for table, measures in _OVERVIEW_MEASURES.items()
    }
    joined = facts["tuition"]
    id_columns = ["tuition_id"]
    for table in ("admission", "graduation"):
        row_keys = (xxhash64(*id_columns), id_column(table))
        joined = join_facts(joined, facts[table], FACT_KEY, "left", row_keys=row_keys)
        id_columns.append(id_column(table))
    # Safe to broadcast: opeid is unique, so there are at most len(opeids) rows.
    institutions = broadcast(tables["institution"].filter(in_opeids(opeids)))
    measures = [
        measure for measures in _OVERVIEW_MEASURES.values() for measure in measures
    ]
    return joined.join(institutions, "opeid").select(
        *INSTITUTION_COLUMNS, "year", *measures
    )


def institution_overview(
    spark: SparkSession,
    source: Source,
    year: int = DEFAULT_YEAR,
    opeids: Sequence[str] = FEATURED_OPEIDS,
) -> DataFrame:
    """Return the given institutions with one year's tuition, admission rate and student counts.

    The result has one row per combination of an institution's tuition, admission and graduation
    rows for the year. Institutions with no tuition row in that year are excluded.
    """
    return overview_by_year(open_tables(spark, source), [year], opeids)


def counts_by_year(totals: DataFrame, code_column: str) -> DataFrame:
    """Count tuition rows in ``institution_totals`` by year and ``control`` or ``region`` label."""
    return (
        totals.filter(isnotnull(code_column))
        .groupBy("year", code_column)
        .agg(F.sum("tuition_rows").alias("number_of_institutions"))
        .orderBy("year", code_column)
        .withColumn(code_column, label(code_column))
    )


def institutions_by_control(
    spark: SparkSession, source: Source, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Count one year's reporting institutions by control type. Each tuition row counts as one."""
    totals = institution_totals_for_years(open_tables(spark, source), [year])
    return counts_by_year(totals, "control").drop("year")


def institutions_by_region(
    spark: SparkSession, source: Source, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Count one year's reporting institutions by region. Each tuition row counts as one."""
    totals = institution_totals_for_years(open_tables(spark, source), [year])
    return counts_by_year(totals, "region").drop("year")


def admissions_and_students(
    spark: SparkSession, source: Source, year: int | None = None
) -> DataFrame:
    """Join admission rates below 1 to the same year's student counts, highest rate first.

    Covers all years unless ``year`` is given. Only institutions that report both graduate and
    non-degree students are included.
    """
    tables = open_tables(spark, source)
    year_filter = lit(True) if year is None else in_years([year])
    names = tables["institution"].selectExpr("opeid", "instnm AS institution_name")
    admissions = tables["admission"].filter(year_filter).filter("adm_rate < 1")
    students = (
        tables["graduation"].filter(year_filter).filter("grads > 0 AND ugnonds > 0")
    )
    joined = join_facts_in_order(
        lookup(admissions, names, "opeid", row_key="admission_id"),
        students.drop("md_earn_wne_4yr"),
        FACT_KEY,
        "inner",
        [desc("adm_rate")],
        row_keys=("admission_id", "graduation_id"),
    )
    return joined.select(
        "institution_name", "adm_rate", "satvrmid", "year", "ugnonds", "grads"
    )
