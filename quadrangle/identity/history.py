"""SCD Type 2 campus history, which ``institution`` loses because merges overwrite its rows."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lag, lead, row_number, struct

from quadrangle.extracts.records import is_valid, read_records
from quadrangle.functions.nulls import has
from quadrangle.operators.ordering import last_per_key
from quadrangle.schema import DESCRIPTIVE_COLUMNS, ID_COLUMNS, SCORECARD
from quadrangle.sources.tables import Source, open_tables

TRACKED_COLUMNS = ("opeid", "instnm", "accredagency", "control", "region", "addr")


def institution_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return the versions of each campus, valid from ``from_year`` to ``until_year`` (exclusive).

    Each year uses its last valid scorecard record, including late-arriving ones. A new version
    starts when a tracked value differs from the previous reported year.
    """
    records = read_records(
        open_tables(spark, source), SCORECARD, (*ID_COLUMNS, *DESCRIPTIVE_COLUMNS)
    )
    yearly = last_per_key(
        records.filter(has("year", *ID_COLUMNS) & is_valid()), ["unitid", "year"]
    )
    year_window = Window.partitionBy("unitid").orderBy("year")
    tracked = struct(*TRACKED_COLUMNS)
    return (
        yearly.withColumn(
            "is_unchanged", tracked.eqNullSafe(lag(tracked).over(year_window))
        )
        .filter("NOT is_unchanged")
        .select(
            "unitid",
            row_number().over(year_window).alias("version_no"),
            *TRACKED_COLUMNS,
            col("year").alias("from_year"),
            lead("year").over(year_window).alias("until_year"),
        )
    )
