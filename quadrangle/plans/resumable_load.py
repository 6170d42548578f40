"""Resumable fact load that commits one table at a time, so an interrupted run keeps its progress."""

from collections.abc import Iterator
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    coalesce,
    col,
    collect_set,
    count_distinct,
    count_if,
    explode,
    lit,
    size,
)

from quadrangle.extracts import screening
from quadrangle.extracts.records import cast_records
from quadrangle.operators.joins import lookup
from quadrangle.operators.sizing import repartition_if_small
from quadrangle.operators.unions import union_by_name
from quadrangle.plans.fact_ids import last_ids, with_fact_ids
from quadrangle.schema import FACT_TABLES, MEASURES, SCORECARD, id_column
from quadrangle.sources.scratch import materialize
from quadrangle.sources.store import Store, Table
from quadrangle.sources.tables import Source, open_tables, create_working_copy

RECEIVED_FILES_TABLE = "received_files"

# The measure summed as each table's control total after a load.
CONTROL_MEASURES = {
    "loan": "dbrr5_fed_ug_rt",
    "graduation": "md_earn_wne_4yr",
    "faculty": "avgfacsal",
    "admission": "adm_rate",
    "tuition": "tuitionfee_in",
}


def append_pending_files(records: DataFrame, store_location: str) -> Iterator[str]:
    """Append raw scorecard ``records`` to each fact table, skipping files it has already loaded.

    A table's new rows and its ``received_files`` entries are committed atomically, then the table
    name is yielded. The load is therefore idempotent and can be rerun after any interruption.
    """
    store = Store.open(records.sparkSession, store_location)
    if RECEIVED_FILES_TABLE not in store:
        store = store.create(
            {
                RECEIVED_FILES_TABLE: Table(
                    {"table_name": "string", "file_path": "string"}
                )
            }
        )
    pending_files = materialize(
        _find_pending_files(records, store[RECEIVED_FILES_TABLE])
    )
    pending_tables = {
        name for (name,) in pending_files.select(explode("due")).distinct().collect()
    }
    if not pending_tables:
        return

    records = repartition_if_small(records, "row_id")
    pending_records = lookup(
        records, pending_files, "file_path", "inner", row_key="row_id"
    )
    typed_records = cast_records(pending_records, SCORECARD)
    facts = screening.select_fact_records(
        typed_records, store["institution"], ["due", *MEASURES]
    )
    facts = with_fact_ids(facts, store, pending_tables)
    for table in filter(pending_tables.__contains__, FACT_TABLES):
        is_pending = array_contains("due", table)
        log_entries = pending_files.filter(is_pending).withColumn(
            "table_name", lit(table)
        )
        store = store.write(
            append={table: facts.filter(is_pending), RECEIVED_FILES_TABLE: log_entries}
        ).publish()
        yield table


def _find_pending_files(records: DataFrame, load_log: DataFrame) -> DataFrame:
    """Return the files not yet loaded into every fact table, with the remaining tables in ``due``."""
    loaded_files = load_log.groupBy("file_path").agg(
        collect_set("table_name").alias("received")
    )
    pending_tables = array_except(lit(list(FACT_TABLES)), coalesce("received", array()))
    return (
        records.select("file_path")
        .distinct()
        .join(loaded_files, "file_path", "left")
        .select("file_path", pending_tables.alias("due"))
        .filter(size("due") > 0)
    )


def load_resume_after_stop(
    spark: SparkSession, source: Source, target: str | None = None, stop_after: int = 2
) -> DataFrame:
    """Test recovery: stop a load after ``stop_after`` tables, resume it, and check a rerun is a no-op.

    Returns control totals per table and year, read from the final tables. They match those of a
    single uninterrupted load.
    """
    tables = open_tables(spark, source)
    records = tables["scorecard_rows"]
    location = create_working_copy(spark, tables, target).location
    list(islice(append_pending_files(records, location), stop_after))
    list(append_pending_files(records, location))
    if reloaded_tables := list(append_pending_files(records, location)):
        raise RuntimeError(
            f"a finished load appended to {', '.join(reloaded_tables)} again"
        )
    return _compute_control_totals(Store.open(spark, location), last_ids(tables))


def _compute_control_totals(store: Store, last_stored_ids: dict[str, int]) -> DataFrame:
    facts = union_by_name(
        store[table].selectExpr(
            f"'{table}' AS table_name",
            "year",
            f"{id_column(table)} AS id",
            f"{id_column(table)} > {last_stored_ids[table]} AS is_added",
            f"double({measure}) AS measure",
        )
        for table, measure in CONTROL_MEASURES.items()
    )
    return facts.groupBy("table_name", "year").agg(
        count_if(~col("is_added")).alias("stored_rows"),
        count_if("is_added").alias("added_rows"),
        count_distinct("id").alias("distinct_ids"),
        F.sum("measure").alias("measure_sum"),
    )
