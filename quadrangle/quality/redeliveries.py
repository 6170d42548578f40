"""Detect redelivered source data: duplicate files and revised values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, expr, lit, struct

from quadrangle.extracts.records import is_valid, read_records
from quadrangle.functions.file_years import file_year
from quadrangle.functions.nulls import has
from quadrangle.operators.joins import lookup
from quadrangle.operators.unions import union_by_name
from quadrangle.schema import COLUMN_TYPES, EXTRACTS, MEASURES, SCORECARD, Extract
from quadrangle.sources.scratch import materialize
from quadrangle.sources.tables import Source, open_tables

_NUMERIC_MEASURES = tuple(
    measure for measure in MEASURES if COLUMN_TYPES[measure] != "string"
)


def find_resent_files(spark: SparkSession, source: Source) -> DataFrame:
    """Find staged files that duplicate an earlier file.

    Loading them would duplicate fact rows. ``original_path`` is the earliest file from the same
    source with the same records, in any order. If the two file names imply different years, one
    is probably wrong.
    """
    tables = open_tables(spark, source)
    file_digests = materialize(
        union_by_name(
            _compute_file_digests(tables[e.rows_table], e) for e in EXTRACTS.values()
        )
    )
    earliest_file = F.min(struct("landed_at", "file_path", "file_year")).alias(
        "original"
    )
    originals = file_digests.groupBy("source", "digest").agg(earliest_file)
    return (
        lookup(
            file_digests, originals, ["source", "digest"], "inner", row_key="file_path"
        )
        .filter("file_path <> original.file_path")
        .selectExpr(
            "source",
            "file_path",
            "file_year",
            "records",
            "original.file_path AS original_path",
            "original.file_year AS original_year",
        )
    )


def _compute_file_digests(records: DataFrame, extract: Extract) -> DataFrame:
    """Compute an order-independent ``digest`` per file from two sums of 64-bit record hashes."""
    # xxhash64 skips nulls, so also hash a null flag for each column.
    hash_inputs = ", ".join(f"{column}, isnull({column})" for column in extract.columns)
    hash_sums = (
        f"sum(CAST(xxhash64({seed}, {hash_inputs}) AS decimal(28, 0)))"
        for seed in (1, 2)
    )
    return (
        records.groupBy("file_path")
        .agg(
            F.min("landed_at").alias("landed_at"),
            count("*").alias("records"),
            array(*map(expr, hash_sums)).alias("digest"),
        )
        .withColumns({"source": lit(extract.name), "file_year": file_year(extract)})
    )


def revised_figures(spark: SparkSession, source: Source) -> DataFrame:
    """Find values that differ between a campus's earliest and latest scorecard record for a year.

    Records with an unparseable value are excluded. Missing values stay null instead of being
    zero-filled, so added and removed values are reported too.
    """
    records = read_records(
        open_tables(spark, source), SCORECARD, ("unitid", *_NUMERIC_MEASURES)
    )
    record_struct = struct("row_id", *_NUMERIC_MEASURES)
    stack_args = ", ".join(
        f"'{m}', double(earliest.{m}), double(latest.{m})" for m in _NUMERIC_MEASURES
    )
    return (
        records.filter(has("unitid", "year") & is_valid())
        .groupBy("unitid", "year")
        .agg(
            F.min(record_struct).alias("earliest"), F.max(record_struct).alias("latest")
        )
        .filter("earliest.row_id < latest.row_id")
        .selectExpr(
            "unitid",
            "year",
            f"stack({len(_NUMERIC_MEASURES)}, {stack_args}) AS (measure, old_value, new_value)",
            "earliest.row_id AS old_row_id",
            "latest.row_id AS new_row_id",
        )
        .filter("old_value IS DISTINCT FROM new_value")
    )
