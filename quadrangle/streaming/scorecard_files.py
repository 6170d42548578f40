"""Ingest scorecard CSV files from a watched folder into the fact tables exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from quadrangle.extracts import screening
from quadrangle.functions.file_years import file_year
from quadrangle.operators.joins import disable_broadcast
from quadrangle.operators.sizing import get_shuffle_partitions
from quadrangle.plans.fact_ids import fact_ids
from quadrangle.schema import FACT_TABLES, SCORECARD
from quadrangle.sources.archives import get_arrival_metadata
from quadrangle.sources.csv_files import (
    file_contents,
    large_paths,
    parse_csv_files,
    scan_files,
)
from quadrangle.sources.folders import list_input_files
from quadrangle.sources.scratch import materialize
from quadrangle.sources.store import Store, Table
from quadrangle.sources.tables import Source, open_tables
from quadrangle.streaming.replay import StreamReplay
from quadrangle.streaming.sink import start_store_sink

FILE_LOG_TABLE = "scorecard_file_log"

_FILE_LOG_SCHEMA = {
    "location": "string",
    "file_path": "string",
    "status": "string",
    "year": "int",
    "dropped_rows": "bigint",
    "quarantined_rows": "bigint",
    "appended_rows": "bigint",
    "tuition_sum": "bigint",
    "refusal": "string",
}
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
# Moved files keep their modification time, and by default Spark skips files over a week old.
_MAX_FILE_AGE = "36500d"


def start_file_loads(
    spark: SparkSession,
    inbox: str,
    store_location: str,
    *,
    institution: DataFrame | None = None,
    arrivals: DataFrame | None = None,
    interval: str | None = None,
    files_per_batch: int = 10_000,
) -> StreamingQuery:
    """Append the loadable records of each file that arrives in ``inbox`` to the five fact tables.

    Files must be added atomically, for example by a rename. Every file is logged in
    ``scorecard_file_log``, and records that are invalid or match no institution are written to
    ``scorecard_quarantine``. If ``institution`` is omitted, each micro-batch reads the store's
    institution table.
    """

    def process_batch(store: Store, batch_df: DataFrame) -> Store:
        batch_df = _coalesce_files(batch_df)
        empty_files_df = _find_new_empty_files(store, inbox)
        csv_files = parse_csv_files(
            batch_df, large_paths(batch_df), empty_files_df, arrivals
        )
        records_df = materialize(screening.parse_accepted_files(csv_files))
        institution_df = store["institution"] if institution is None else institution
        records_with_ids_df = records_df.withColumns(fact_ids(col("row_id"), store))
        validated_df = screening.add_validation_status(
            records_with_ids_df, institution_df
        )
        facts_df = screening.loadable(validated_df)
        audit_tables = {
            SCORECARD.quarantine: screening.build_quarantine_records(
                validated_df, SCORECARD, store
            ),
            FILE_LOG_TABLE: _build_file_log(csv_files.files, validated_df),
        }
        return store.write(append=dict.fromkeys(FACT_TABLES, facts_df) | audit_tables)

    stream_df = file_contents(
        spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .options(
            recursiveFileLookup=True,
            maxFilesPerTrigger=files_per_batch,
            maxFileAge=_MAX_FILE_AGE,
        )
        .load(inbox)
    )
    tables = {name: Table.declared(name) for name in FACT_TABLES} | {
        FILE_LOG_TABLE: Table(_FILE_LOG_SCHEMA)
    }
    return start_store_sink(
        stream_df,
        store_location,
        FILE_LOG_TABLE,
        process_batch,
        tables=tables,
        interval=interval,
    )


def _coalesce_files(files_df: DataFrame) -> DataFrame:
    """Coalesce to the larger of the shuffle partition count and the default parallelism.

    Otherwise many small input files create many tasks, each of which writes small output files.
    """
    spark = files_df.sparkSession
    return files_df.coalesce(
        max(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
    )


def _find_new_empty_files(store: Store, inbox: str) -> DataFrame:
    """Find unlogged zero-byte files by listing, as they trigger a micro-batch but yield no rows."""
    scan_df = scan_files(store.spark, inbox)
    non_empty_df = _coalesce_files(scan_df.select("_metadata.file_path"))
    excluded_df = store[FILE_LOG_TABLE].select("location").union(non_empty_df)
    return list_input_files(scan_df).join(
        disable_broadcast(excluded_df), "location", "left_anti"
    )


def _build_file_log(files_df: DataFrame, validated_df: DataFrame) -> DataFrame:
    agg_exprs = {
        "dropped_rows": "count_if(verdict = 'no_opeid')",
        "quarantined_rows": "count_if(verdict IN ('invalid', 'unknown_opeid'))",
        "appended_rows": "count_if(verdict = 'loadable')",
        "tuition_sum": "sum(tuitionfee_in) FILTER (WHERE verdict = 'loadable')",
    }
    metrics_df = validated_df.groupBy("file_path").agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items())
    )
    rejection_reason = screening.get_file_rejection_reason()
    status = when(rejection_reason.isNull(), "loaded").otherwise("refused")
    return (
        files_df.withColumns(
            {
                "status": status,
                "refusal": rejection_reason,
                "year": file_year(SCORECARD),
            }
        )
        .join(metrics_df, "file_path", "left")
        .na.fill(0, list(agg_exprs))
    )


def stream_scorecard_files(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Replay the archived scorecard files into fact tables at ``target``; return the file log."""
    tables = open_tables(spark, source)
    replay = StreamReplay(spark, target)
    archive_df = tables["scorecard_files"]
    institution_df = tables["institution"]
    inbox = replay.files(archive_df)
    arrivals_df = get_arrival_metadata(archive_df)
    store = replay.run(
        lambda: start_file_loads(
            spark,
            inbox,
            replay.location,
            institution=institution_df,
            arrivals=arrivals_df,
        )
    )
    return store[FILE_LOG_TABLE].drop("location", "refusal")
