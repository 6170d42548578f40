"""Load IPEDS directory CSV files into ``institution`` and the fact tables they share columns with."""

import datetime
import logging
import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, create_map, isnotnull, lit, when

from quadrangle.extracts import screening
from quadrangle.extracts.cleaning import DEFAULT_LOAD_DATE, build_audit_date_columns
from quadrangle.extracts.records import is_missing, is_valid, cast_records
from quadrangle.functions.file_years import file_year
from quadrangle.operators.joins import lookup
from quadrangle.operators.merge import merge, net_changes, with_owner
from quadrangle.operators.sizing import coalesce_if_tiny
from quadrangle.operators.unions import union_by_name
from quadrangle.plans.appends import get_appendable_columns
from quadrangle.plans.fact_ids import fact_ids
from quadrangle.plans.scorecard_load import LoadResult
from quadrangle.plans.upserts import DIRECTORY_BY_UNITID
from quadrangle.schema import (
    DIRECTORY,
    FACT_KEY,
    FACT_MEASURES,
    FACT_TABLES,
    ID_COLUMNS,
    MEASURES,
    id_column,
)
from quadrangle.sources.archives import get_arrival_metadata, read_archive, unpack
from quadrangle.sources.csv_files import CsvFiles, read_csv_files
from quadrangle.sources.scratch import materialize, materialize_with_count
from quadrangle.sources.store import Store
from quadrangle.sources.tables import (
    Source,
    open_tables,
    open_target_store,
    create_working_copy,
)

log = logging.getLogger(__name__)

ALL_FACT_COLUMNS = {
    table: (*FACT_KEY, *measures) for table, measures in FACT_MEASURES.items()
}


def load_directory_files(
    spark: SparkSession,
    paths: str | Sequence[str],
    store_location: str,
    load_date: datetime.date,
    arrival_metadata: DataFrame | None = None,
) -> LoadResult:
    """Upsert names, locations and classifications from directory CSV files into ``institution``.

    Any column may be missing from a file. The first valid record per file and unitid is merged,
    unless its opeid belongs to another institution or would replace one that fact rows reference.
    Those records and invalid ones go to ``directory_quarantine`` to preserve the store's constraints.
    """
    store = Store.open(spark, store_location)
    records, cleaned_count = _clean_directory_records(
        read_csv_files(spark, paths, arrival_metadata), DIRECTORY.columns
    )
    log.info("%d directory records are left after cleaning", cleaned_count)

    institutions = coalesce_if_tiny(store["institution"])
    updates = coalesce_if_tiny(materialize(screening.directory_updates(records)))
    updates = _validate_opeid_updates(
        updates, institutions, [store[table] for table in FACT_TABLES]
    )
    invalid = records.filter(~is_valid()).withColumn("verdict", lit("invalid"))
    accepted = updates.filter("verdict = 'loadable'").withColumns(
        build_audit_date_columns(load_date)
    )
    changes = net_changes(accepted, DIRECTORY_BY_UNITID)
    quarantined = screening.build_quarantine_records(
        union_by_name([invalid, updates]), DIRECTORY, store
    )
    draft = store.write(
        replace={"institution": merge(institutions, changes, DIRECTORY_BY_UNITID)},
        append={DIRECTORY.quarantine: quarantined},
    )
    return LoadResult(draft.publish(), cleaned_count, accepted)


def _clean_directory_records(
    csv_files: CsvFiles, columns: Sequence[str]
) -> tuple[DataFrame, int]:
    records = cast_records(
        csv_files.in_load_order().records(columns), DIRECTORY, columns
    )
    cleaned, count = materialize_with_count(
        records.filter(~is_missing("unitid") & ~is_missing("opeid"))
    )
    return coalesce_if_tiny(cleaned), count


def _validate_opeid_updates(
    updates: DataFrame, institutions: DataFrame, fact_dfs: list[DataFrame]
) -> DataFrame:
    """Add a ``verdict`` column indicating whether each record's opeid can be assigned to its unitid."""
    id_pairs = updates.groupBy(*ID_COLUMNS).agg(F.min("row_id").alias("row_id"))
    referenced = _find_referenced_old_opeids(
        updates, institutions, fact_dfs
    ).selectExpr("unitid", "opeid AS in_use")
    pairs_with_owner = with_owner(
        id_pairs, institutions, "opeid", claimant="unitid", order="row_id"
    )
    verdict_sql = """CASE
        WHEN owner <> unitid THEN 'opeid_taken'
        WHEN in_use <> opeid THEN 'would_orphan_facts'
    END AS verdict"""
    validated = lookup(
        pairs_with_owner, referenced, "unitid", row_key="row_id"
    ).selectExpr(*ID_COLUMNS, verdict_sql)
    rejected = materialize(validated.filter(isnotnull("verdict")))
    return lookup(updates, rejected, ID_COLUMNS, row_key="row_id").na.fill(
        {"verdict": "loadable"}
    )


def _find_referenced_old_opeids(
    updates: DataFrame, institutions: DataFrame, fact_dfs: list[DataFrame]
) -> DataFrame:
    """Return the stored ids of institutions whose opeid would change but is referenced by fact rows.

    Few opeids change, so the fact tables can usually be filtered on them during the scan.
    """
    proposed = updates.groupBy("unitid").agg(F.min("opeid"), F.max("opeid"))
    changed = materialize(
        institutions.join(proposed.toDF("unitid", "lowest", "highest"), "unitid")
        .filter("opeid <> lowest OR opeid <> highest")
        .select(*ID_COLUMNS)
    )
    fact_opeids = union_by_name(df.select("opeid") for df in fact_dfs).distinct()
    return changed.join(
        fact_opeids.join(changed, "opeid", "left_semi"), "opeid", "left_semi"
    )


def load_ipeds(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    load_date: datetime.date = DEFAULT_LOAD_DATE,
) -> DataFrame:
    """Load the archived directory files into a copy of the store, and return its institutions."""
    tables = open_tables(spark, source)
    archive = tables["directory_files"]
    store = create_working_copy(spark, tables, target)
    input_dir = unpack(archive)
    arrival_metadata = get_arrival_metadata(archive)
    result = load_directory_files(
        spark, input_dir, store.location, load_date, arrival_metadata
    )
    return result.store["institution"]


def append_directory_facts(
    csv_files: CsvFiles, store: Store, column_lists: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Append each directory file to the fact tables whose column list it overlaps.

    A file's columns are its header columns, plus ``year`` if the file name contains one. Each table
    receives the listed columns present in the file; the rest stay null and nothing is zero-filled.
    Records with an invalid value or an unknown opeid are quarantined. Returns a report per file and
    table, where ``key_only_rows`` counts the appended rows that have no measure.
    """
    table_columns = {
        t: get_appendable_columns(names, ALL_FACT_COLUMNS[t])
        for t, names in column_lists.items()
    }
    measures = [
        m for m in MEASURES if any(m in columns for columns in table_columns.values())
    ]
    routes = csv_files.files.withColumn("year", file_year(DIRECTORY)).selectExpr(
        "file_path",
        *(
            f"{_matching_columns_sql(columns)} AS {table}"
            for table, columns in table_columns.items()
        ),
    )
    records, _ = _clean_directory_records(csv_files, (*DIRECTORY.columns, *measures))
    records = records.withColumns(fact_ids(col("row_id"), store, table_columns))
    records = screening.add_opeid_known_flag(records, store["institution"])
    validated = records.withColumn(
        "verdict", screening.verdict(when(~is_valid(), "invalid"))
    )
    loadable = lookup(
        validated.filter("verdict = 'loadable'"), routes, "file_path", row_key="row_id"
    )
    fact_appends = {
        table: loadable.filter(col(table) != "").select(id_column(table), *columns)
        for table, columns in table_columns.items()
    }
    quarantine_appends = {
        DIRECTORY.quarantine: screening.build_quarantine_records(
            validated, DIRECTORY, store
        )
    }
    store.write(append=fact_appends | quarantine_appends).publish()

    is_loadable = col("verdict") == "loadable"
    key_only_entries = []
    for table, columns in table_columns.items():
        not_null_checks = [
            isnotnull(column) for column in columns if column in MEASURES
        ]
        has_measure = reduce(operator.or_, not_null_checks, lit(False))
        key_only_entries += [lit(table), count_if(is_loadable & ~has_measure)]
    counts = validated.groupBy("file_path").agg(
        F.count("*").alias("cleaned_rows"),
        count_if(~is_loadable).alias("quarantined_rows"),
        create_map(*key_only_entries).alias("key_only"),
    )
    return (
        routes.unpivot("file_path", list(table_columns), "table_name", "shared_columns")
        .join(counts, "file_path", "left")
        .na.fill(0)
        .selectExpr(
            "* EXCEPT (key_only)",
            "if(shared_columns = '', 0, cleaned_rows - quarantined_rows) AS appended_rows",
            "if(shared_columns = '', 0, coalesce(key_only[table_name], 0)) AS key_only_rows",
        )
    )


def _matching_columns_sql(columns: Sequence[str]) -> str:
    """Build a SQL expression listing the ``columns`` present in a file, separated by commas."""
    presence_checks = {c: f"array_contains(header, '{c.upper()}')" for c in columns}
    presence_checks["year"] = "year IS NOT NULL"
    names_sql = ", ".join(f"if({presence_checks[c]}, '{c}', NULL)" for c in columns)
    return f"array_join(CAST(array({names_sql}) AS array<string>), ',')"


def load_ipeds_facts(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    column_lists: Mapping[str, Sequence[str]] | None = None,
    archive: str = DIRECTORY.files_table,
) -> DataFrame:
    """Append the directory files in the ``archive`` table to the fact tables of a copy of the store.

    By default all columns of every fact table are selected, so a file without measures adds rows
    with only an opeid and a year. These rows distort the reports, so modifying the source in place
    requires explicit ``column_lists``.
    """
    tables = open_tables(spark, source)
    if column_lists is None:
        if (
            isinstance(tables, Store)
            and open_target_store(spark, target).location == tables.location
        ):
            raise ValueError(
                "give column_lists to append directory files to the source itself"
            )
        column_lists = ALL_FACT_COLUMNS
    csv_files = read_archive(tables[archive])
    return append_directory_facts(
        csv_files, create_working_copy(spark, tables, target), column_lists
    )


def load_directory_measures(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Run ``load_ipeds_facts`` on the directory files that also contain measure columns."""
    return load_ipeds_facts(spark, source, target, archive="directory_measure_files")
