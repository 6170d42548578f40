"""Read archive tables, which store one complete source file per row."""

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, length, lit

from quadrangle.operators.sizing import repartition_if_small
from quadrangle.sources.csv_files import (
    CsvFiles,
    file_contents,
    parse_csv_files,
    read_csv_files,
    scan_files,
    whole_file_limit,
)
from quadrangle.sources.folders import Folder, resolve_arrow_path, literal_path
from quadrangle.sources.scratch import scratch_location

# Name files by hash, as the original path may be hidden, too long, or escape the target folder.
_STORED_NAME_SQL = "sha2(file_path, 256) || '.csv'"


def get_arrival_metadata(archive_df: DataFrame) -> DataFrame:
    """Map each ``stored_name`` written by ``unpack`` to its ``file_path`` and ``landed_at``."""
    return archive_df.selectExpr(
        f"{_STORED_NAME_SQL} AS stored_name", "file_path", "landed_at"
    )


def unpack(
    archive_df: DataFrame, location: str | None = None, subfolder: Column | None = None
) -> str:
    """Write each row's ``content`` to a shared folder on the executors; return the folder path."""
    spark = archive_df.sparkSession
    folder = Folder(
        spark.sparkContext, location or scratch_location(spark, "deliveries")
    ).create()
    uri = folder.uri

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = resolve_arrow_path(uri)
        for batch in batches:
            for subdir, name, content in zip(*batch.columns):
                # Readers skip underscore-prefixed temp files, so task retries do not affect them.
                temp_path = f"{root}/{subdir}/_{uuid.uuid4().hex}"
                fs.create_dir(f"{root}/{subdir}")
                with fs.open_output_stream(temp_path) as file:
                    file.write(content.as_buffer())
                fs.move(temp_path, f"{root}/{subdir}/{name}")
            yield batch.select(["stored_name"])

    subfolder = lit("files") if subfolder is None else subfolder
    stored_name = expr(_STORED_NAME_SQL).alias("stored_name")
    files_df = archive_df.select(subfolder.alias("subfolder"), stored_name, "content")
    files_df.mapInArrow(write_files, "stored_name string").write.format("noop").mode(
        "append"
    ).save()
    return literal_path(folder.location)


def read_unpacked(archive_df: DataFrame) -> CsvFiles:
    """Unpack an archive table to a folder and read it as regular CSV input."""
    return read_csv_files(
        archive_df.sparkSession, unpack(archive_df), get_arrival_metadata(archive_df)
    )


def read_archive(archive_df: DataFrame) -> CsvFiles:
    """Read an archive table in place, unpacking only large files so that they can be split."""
    spark = archive_df.sparkSession
    is_large = length("content") > whole_file_limit(spark)
    unpacked_path = unpack(archive_df.filter(is_large))
    small_files_df = (
        repartition_if_small(archive_df, "file_path")
        .filter(~is_large)
        .selectExpr(
            f"{_STORED_NAME_SQL} AS location",
            "landed_at",
            "bigint(length(content)) AS byte_count",
            "false AS is_large",
            "content",
        )
    )
    contents_df = small_files_df.unionByName(
        file_contents(scan_files(spark, unpacked_path)).filter("is_large")
    )
    return parse_csv_files(
        contents_df, unpacked_path, None, get_arrival_metadata(archive_df)
    )
