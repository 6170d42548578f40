"""Scans of source CSV files that return file manifests and raw records."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_except, array_join, lit, size, sort_array

from quadrangle.functions.file_years import file_year
from quadrangle.operators.unions import union_by_name
from quadrangle.schema import DIRECTORY, SCORECARD, Extract
from quadrangle.sources.archives import read_archive, read_unpacked
from quadrangle.sources.csv_files import CsvFiles, header_names, missing_columns
from quadrangle.sources.tables import Source, open_tables, open_target_store

log = logging.getLogger(__name__)


def csv_scan_strict(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Read raw string records from the scorecard files that have all 32 columns.

    A file with a missing column is rejected entirely, since its facts would otherwise be
    zero-filled as if unreported. Rejected files and their missing columns are written to the
    ``refused_files`` table at ``target``.
    """
    csv_files = read_unpacked(open_tables(spark, source)["scorecard_files"])
    missing = missing_columns(SCORECARD.columns)
    rejected_files = csv_files.files.filter(size(missing) > 0).select(
        "file_path",
        lit("missing_columns").alias("reason"),
        missing.alias("missing_columns"),
    )
    report_store = (
        open_target_store(spark, target)
        .write(append={"refused_files": rejected_files})
        .publish()
    )
    log.info(
        "Refused files are listed in the table refused_files at %s",
        report_store.location,
    )
    return csv_files.records(SCORECARD.columns, from_files=size(missing) == 0)


def csv_scan_lenient(spark: SparkSession, source: Source) -> DataFrame:
    """Read raw string records from all directory files, filling missing columns with null."""
    csv_files = read_unpacked(open_tables(spark, source)["directory_files"])
    return csv_files.records(DIRECTORY.columns)


def extract_manifest(spark: SparkSession, source: Source) -> DataFrame:
    """List every source file with its year, encoding, size and schema drift before a load."""
    tables = open_tables(spark, source)
    return union_by_name(
        build_file_manifest(read_archive(tables[extract.files_table]), extract)
        for extract in (SCORECARD, DIRECTORY)
    )


def build_file_manifest(csv_files: CsvFiles, extract: Extract) -> DataFrame:
    """Build one manifest row per file, comparing its header with the extract's columns."""
    extra_columns = sort_array(array_except("header", header_names(extract.columns)))
    return csv_files.files.select(
        lit(extract.name).alias("source"),
        "file_path",
        file_year(extract).alias("file_year"),
        "encoding",
        "byte_count",
        "record_count",
        array_join(missing_columns(extract.columns), ",").alias("missing_columns"),
        array_join(extra_columns, ",").alias("extra_columns"),
    )
