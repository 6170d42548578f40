"""Stage incoming files as raw string records, so checks and previews can run before a load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    count,
    lit,
    max_by,
    regexp_extract,
    regexp_replace,
    to_json,
    try_subtract,
    xxhash64,
)

from quadrangle.operators.joins import lookup
from quadrangle.operators.unions import union_by_name
from quadrangle.schema import EXTRACTS, Extract
from quadrangle.sources.archives import read_archive
from quadrangle.sources.csv_files import CsvFiles
from quadrangle.sources.scratch import materialize
from quadrangle.sources.store import Store, Table
from quadrangle.sources.tables import Source, open_tables, create_working_copy

_REVISION_PATTERN = "^revision-([0-9]{1,9})/"


def with_staged_files(store: Store, csv_files: CsvFiles, extract: Extract) -> Store:
    """Return a draft with the files' raw records appended to the extract's ``<name>_rows`` table.

    New ``row_id`` values continue from the staged ones in load order. Files already staged with the
    same records are skipped, so a whole inbox can be resubmitted. Changed files are restaged as
    ``revision-2/<path>`` and so on, since checks must see the same data that a load would read.
    """
    missing_tables = [
        e.rows_table for e in EXTRACTS.values() if e.rows_table not in store
    ]
    store = store.create({name: Table.declared(name) for name in missing_tables})
    staged = store[extract.rows_table]
    (last_row_id,) = staged.agg(F.max("row_id")).first()

    records = materialize(csv_files.in_load_order().records(extract.columns))
    files_to_stage = materialize(_find_files_to_stage(records, staged, extract))
    records = lookup(
        records, files_to_stage, "file_path", "inner", row_key="row_id"
    ).withColumns(
        {"row_id": col("row_id") + (last_row_id or 0), "file_path": col("staged_as")}
    )
    return store.write(append={extract.rows_table: records})


def _find_files_to_stage(
    records: DataFrame, staged: DataFrame, extract: Extract
) -> DataFrame:
    """Return each new or changed ``file_path`` with its staging path, ``staged_as``."""
    incoming_digests = _compute_file_digests(records, extract)
    original_path = regexp_replace("file_path", _REVISION_PATTERN, "").alias(
        "delivered_as"
    )
    incoming_paths = incoming_digests.select(col("file_path").alias("delivered_as"))
    prior_revisions = staged.select("*", original_path).join(
        incoming_paths, "delivered_as", "left_semi"
    )
    revision = coalesce(
        regexp_extract("file_path", _REVISION_PATTERN, 1).try_cast("int"), lit(1)
    )
    latest_revisions = (
        _compute_file_digests(prior_revisions, extract)
        .groupBy(original_path)
        .agg(F.max(revision), max_by("digest", revision))
        .toDF("file_path", "revision", "staged_digest")
    )
    return (
        incoming_digests.join(latest_revisions, "file_path", "left")
        .filter("digest IS DISTINCT FROM staged_digest")
        .selectExpr(
            "file_path", "concat_ws('/', 'revision-' || (revision + 1), file_path)"
        )
        .toDF("file_path", "staged_as")
    )


def _compute_file_digests(records: DataFrame, extract: Extract) -> DataFrame:
    """Compute an order-sensitive hash of each file's records."""
    row_hashes = records.select(
        "file_path", "row_id", xxhash64(to_json(array(*extract.columns))).alias("cells")
    )
    first_row_ids = records.groupBy("file_path").agg(F.min("row_id").alias("first"))
    joined = lookup(row_hashes, first_row_ids, "file_path", row_key="row_id")
    digest = bit_xor(xxhash64(try_subtract("row_id", "first"), "cells"))
    return joined.groupBy("file_path").agg(digest.alias("digest"))


def stage_deliveries(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Stage the archived files of both sources in a copy of the store.

    Returns the record count and ``row_id`` range of every staged file, read back from the store.
    """
    tables = open_tables(spark, source)
    draft = create_working_copy(spark, tables, target)
    for extract in EXTRACTS.values():
        draft = with_staged_files(
            draft, read_archive(tables[extract.files_table]), extract
        )
    store = draft.publish()
    staged = union_by_name(
        store[extract.rows_table].select(
            lit(name).alias("source"), "file_path", "row_id"
        )
        for name, extract in EXTRACTS.items()
    )
    return staged.groupBy("source", "file_path").agg(
        count("*").alias("records"),
        F.min("row_id").alias("first_row_id"),
        F.max("row_id").alias("last_row_id"),
    )
