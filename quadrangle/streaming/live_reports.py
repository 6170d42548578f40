"""Dashboard reports updated incrementally from fact streams, including arbitrarily late data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quadrangle.reports.trends import (
    union_tuition_and_loans,
    aggregate_by_opeid_year,
    aggregate_by_year,
    compute_yearly_trend,
)
from quadrangle.reports.tuition import (
    REGION_CLASS_KEYS,
    institution_totals,
    format_region_class_report,
    region_class_totals,
)
from quadrangle.schema import FACT_KEY
from quadrangle.sources.scratch import materialize
from quadrangle.sources.store import Store, Table
from quadrangle.sources.tables import Source, open_tables
from quadrangle.streaming.buckets import DEFAULT_BUCKETS, HashBuckets
from quadrangle.streaming.replay import StreamReplay
from quadrangle.streaming.sink import merge_running_totals, start_store_sink, sum_by_key

REGION_CLASS_REPORT_TABLE = "live_tuition_by_region_class"
REGION_CLASS_TOTALS_TABLE = "live_tuition_totals"
TREND_REPORT_TABLE = "live_tuition_repayment_trend"
TREND_TOTALS_TABLE = "live_trend_totals"
TREND_HISTORY_TABLE = "live_trend_history"


def start_region_class_report(
    tuition_df: DataFrame,
    institution_df: DataFrame,
    store_location: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain mean tuition by year, region and classification using running totals."""

    def process_batch(store: Store, batch_df: DataFrame) -> Store:
        batch_totals_df = region_class_totals(
            institution_totals(batch_df, institution_df)
        )
        staged_store = merge_running_totals(
            store, REGION_CLASS_TOTALS_TABLE, batch_totals_df, list(REGION_CLASS_KEYS)
        )
        report_df = format_region_class_report(staged_store[REGION_CLASS_TOTALS_TABLE])
        return staged_store.write(replace={REGION_CLASS_REPORT_TABLE: report_df})

    totals_df = region_class_totals(institution_totals(tuition_df, institution_df))
    tables = {
        REGION_CLASS_TOTALS_TABLE: Table.like(totals_df),
        REGION_CLASS_REPORT_TABLE: Table.like(format_region_class_report(totals_df)),
    }
    return start_store_sink(
        tuition_df,
        store_location,
        REGION_CLASS_REPORT_TABLE,
        process_batch,
        tables=tables,
        interval=trigger_interval,
    )


def stream_tuition_by_region_class(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Replay the tuition rows and return the report by region and classification for all years."""
    tables = open_tables(spark, source)
    replay = StreamReplay(spark, target)
    tuition_df = replay.table(tables["tuition"], "tuition_id")
    institution_df = tables["institution"]
    store = replay.run(
        lambda: start_region_class_report(tuition_df, institution_df, replay.location)
    )
    return store[REGION_CLASS_REPORT_TABLE]


def start_repayment_trend(
    tuition_df: DataFrame,
    loan_df: DataFrame,
    store_location: str,
    trigger_interval: str | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> StreamingQuery:
    """Maintain the yearly tuition and repayment trend from two independent streams.

    Matching rows can arrive arbitrarily far apart, so a stream-stream join would need unbounded
    state. Instead, each micro-batch appends six partial aggregates per opeid and year to a history
    table with ``buckets`` hash buckets. It reads back only the affected keys and applies the
    change in their contribution to the yearly totals.
    """
    keys = list(FACT_KEY)
    bucketing = HashBuckets("opeid", buckets)
    facts_df = union_tuition_and_loans(tuition_df, loan_df)

    def process_batch(store: Store, batch_df: DataFrame) -> Store:
        batch_totals_df = materialize(aggregate_by_opeid_year(batch_df))
        history_df = (
            store[TREND_HISTORY_TABLE]
            .filter(bucketing.touched_by(batch_totals_df))
            .drop(bucketing.column)
        )
        previous_df = sum_by_key(
            history_df.join(batch_totals_df, keys, "left_semi"), keys
        )
        previous_yearly_df = aggregate_by_year(previous_df)
        retractions_df = previous_yearly_df.withColumns(
            {
                c: -previous_yearly_df[c]
                for c in previous_yearly_df.columns
                if c != "year"
            }
        )
        delta_df = aggregate_by_year(
            sum_by_key(previous_df.unionByName(batch_totals_df), keys)
        ).unionByName(retractions_df)
        staged_store = merge_running_totals(
            store, TREND_TOTALS_TABLE, delta_df, ["year"]
        )
        return staged_store.write(
            append={TREND_HISTORY_TABLE: bucketing.arranged(batch_totals_df)},
            replace={
                TREND_REPORT_TABLE: compute_yearly_trend(
                    staged_store[TREND_TOTALS_TABLE]
                )
            },
        )

    totals_df = aggregate_by_opeid_year(facts_df)
    tables = {
        TREND_HISTORY_TABLE: bucketing.table_like(totals_df),
        TREND_TOTALS_TABLE: Table.like(aggregate_by_year(totals_df)),
        TREND_REPORT_TABLE: Table.like(
            compute_yearly_trend(aggregate_by_year(totals_df))
        ),
    }
    return start_store_sink(
        facts_df,
        store_location,
        TREND_REPORT_TABLE,
        process_batch,
        tables=tables,
        interval=trigger_interval,
    )


def stream_tuition_repayment_trend(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Replay the tuition and loan rows as two streams and return the final yearly trend."""
    tables = open_tables(spark, source)
    replay = StreamReplay(spark, target)
    tuition_df = replay.table(tables["tuition"], "tuition_id")
    loan_df = replay.table(tables["loan"], "loan_id")
    return replay.run(
        lambda: start_repayment_trend(tuition_df, loan_df, replay.location)
    )[TREND_REPORT_TABLE]
