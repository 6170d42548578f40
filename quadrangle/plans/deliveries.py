"""Load both sources and reprocess quarantined scorecard records whose opeid is now known."""

import datetime
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from quadrangle.extracts import screening
from quadrangle.extracts.cleaning import DEFAULT_LOAD_DATE
from quadrangle.extracts.records import fill_missing_with_zero
from quadrangle.functions.file_years import file_year
from quadrangle.operators.ordering import add_global_position
from quadrangle.operators.unions import union_by_name
from quadrangle.plans.directory_load import load_directory_files
from quadrangle.plans.fact_ids import fact_ids
from quadrangle.plans.scorecard_load import load_scorecard_files
from quadrangle.schema import DIRECTORY, FACT_TABLES, SCORECARD
from quadrangle.sources.archives import get_arrival_metadata, unpack
from quadrangle.sources.store import Store
from quadrangle.sources.tables import Source, open_tables, create_working_copy

log = logging.getLogger(__name__)


def release_quarantined(spark: SparkSession, store_location: str) -> DataFrame:
    """Load quarantined scorecard records whose previously unknown opeid now has an institution.

    The records are appended to the fact tables in load order and removed from quarantine in a
    single commit, so the job is idempotent. Returns the released records.
    """
    store = Store.open(spark, store_location)
    quarantine_df = store[SCORECARD.quarantine]
    is_unknown_opeid = col("reason") == "unknown_opeid"
    pending_df = add_global_position(
        quarantine_df.filter(is_unknown_opeid), ["load_no", "row_id"]
    )
    pending_df = pending_df.withColumns(fact_ids(col("position"), store))
    flagged_df = screening.add_opeid_known_flag(pending_df, store["institution"])

    released_df = fill_missing_with_zero(flagged_df.filter("opeid_known")).withColumn(
        "year", file_year(SCORECARD)
    )
    if released_count := released_df.count():
        remaining_df = union_by_name(
            [
                quarantine_df.filter(~is_unknown_opeid),
                flagged_df.filter("NOT opeid_known"),
            ]
        )
        fact_dfs = dict.fromkeys(FACT_TABLES, released_df)
        store.write(
            append=fact_dfs, replace={SCORECARD.quarantine: remaining_df}
        ).publish()
    log.info("%d scorecard records have left the quarantine", released_count)
    return released_df


def load_all_deliveries(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    load_date: datetime.date = DEFAULT_LOAD_DATE,
) -> DataFrame:
    """Load the archived files of both sources into a copy of the store and summarize the outcomes.

    The directory load can assign a campus the opeid used by its quarantined scorecard records, so
    those are reprocessed last. Returns this run's ``records`` count per source and ``outcome``:
    ``loaded``, ``released``, or the quarantine reason.
    """
    tables = open_tables(spark, source)
    initial_store = create_working_copy(spark, tables, target)
    location = initial_store.location
    is_current_run = col("load_no") > initial_store.version
    files_df = tables["scorecard_files"]
    scorecard_result = load_scorecard_files(
        spark, unpack(files_df), location, get_arrival_metadata(files_df)
    )
    files_df = tables["directory_files"]
    directory_result = load_directory_files(
        spark, unpack(files_df), location, load_date, get_arrival_metadata(files_df)
    )
    released_df = release_quarantined(spark, location)

    store = Store.open(spark, location)
    outcomes = [
        (SCORECARD, scorecard_result.loaded, lit("loaded")),
        (SCORECARD, released_df.filter(is_current_run), lit("released")),
        (SCORECARD, store[SCORECARD.quarantine].filter(is_current_run), col("reason")),
        (DIRECTORY, directory_result.loaded, lit("loaded")),
        (DIRECTORY, store[DIRECTORY.quarantine].filter(is_current_run), col("reason")),
    ]
    outcomes_df = union_by_name(
        df.select(lit(extract.name).alias("source"), outcome.alias("outcome"))
        for extract, df, outcome in outcomes
    )
    return outcomes_df.groupBy("source", "outcome").agg(count("*").alias("records"))
