"""Yearly measures per institution, computed as the mean of the stored values greater than 0."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg

from quadrangle.functions.means import null_if_unreported
from quadrangle.functions.nulls import has
from quadrangle.operators.unions import union_by_name
from quadrangle.schema import FACT_KEY, FACT_MEASURES
from quadrangle.sources.store import Table
from quadrangle.sources.tables import Source, Tables, open_tables, open_target_store

PANEL_TABLE = "institution_year_panel"
_PANEL_ATTRIBUTES = ("instnm", "control", "region", "c21basic")
_PANEL_MEASURES = (
    "tuitionfee_in",
    "tuitionfee_out",
    "costt4_a",
    "adm_rate",
    "avgfacsal",
    "grads",
    "md_earn_wne_4yr",
    "dbrr5_fed_ug_rt",
)


def yearly_figures(tables: Tables, measures: Sequence[str]) -> DataFrame:
    """Average each measure by non-null opeid and year, returning null where it is unreported.

    The fact tables are unioned and aggregated once instead of joined, which avoids fan-out from
    duplicate keys.
    """
    facts = union_by_name(
        tables[table].select(
            *FACT_KEY,
            *(null_if_unreported(measure).alias(measure) for measure in selected),
        )
        for table, table_measures in FACT_MEASURES.items()
        if (selected := [measure for measure in measures if measure in table_measures])
    )
    avg_exprs = [avg(measure).alias(measure) for measure in measures]
    return facts.filter(has(*FACT_KEY)).groupBy(*FACT_KEY).agg(*avg_exprs)


def get_institution_measures(tables: Tables, *measures: str) -> DataFrame:
    """Join institutions to their yearly measures, keeping years in which all are reported."""
    yearly_measures = yearly_figures(tables, measures).filter(has(*measures))
    return yearly_measures.join(tables["institution"], "opeid")


def institution_year_panel(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Combine all facts into one row per institution and year, and write them to ``target``."""
    tables = open_tables(spark, source)
    panel = (
        yearly_figures(tables, _PANEL_MEASURES)
        .join(tables["institution"], "opeid")
        .select("unitid", *FACT_KEY, *_PANEL_ATTRIBUTES, *_PANEL_MEASURES)
    )
    pending_store = (
        open_target_store(spark, target)
        .drop([PANEL_TABLE])
        .create({PANEL_TABLE: Table.like(panel, "year")})
    )
    return pending_store.write(append={PANEL_TABLE: panel}).publish()[PANEL_TABLE]
