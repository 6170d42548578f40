"""The CSV scan. The files, including the malformed ones, are made up for the tests."""

import gzip
import os
import random

import pytest

from quadrangle.sources.archives import read_archive, read_unpacked
from tests.support import model
from tests.support.compare import to_sorted_tuples
from tests.support.odd_tables import to_csv_bytes


def collect_with_file_name(df, *columns):
    return to_sorted_tuples(
        df.selectExpr("substring_index(file_path, '/', -1)", *columns)
    )


def expected_records(files):
    """Return each record's file name, number and first three cells, parsed by Python's CSV reader."""
    return [
        (name, record_no, *(cell or None for cell in [*cells, "", ""][:3]))
        for name, content in files.items()
        for record_no, cells in enumerate(model.parse_csv(content)[2], start=1)
    ]


def generate_random_csv(rng, style):
    tokens = ["a", "é", " ", ",", '"', '"', "\n", "\n", "\r\n", "xyz"]

    def generate_cell():
        return "".join(rng.choices(tokens, k=rng.randint(0, 6)))

    lines = [[generate_cell() for _ in range(rng.randint(0, 4))] for _ in range(25)]
    lines.insert(9, ["long", "no quote on this line\n" * 12, "end"])
    content = to_csv_bytes([["A", "B", "C"], *lines], style)
    return content + b'\n5" disk,x"y,"q"rest\n1,"2\n2",3\n'


def make_archive_df(spark, files):
    df = spark.createDataFrame(list(files.items()), "file_path string, content binary")
    return df.selectExpr("*", "timestamp_seconds(0) AS landed_at")


def test_archived_paths_are_not_used_as_filesystem_paths(spark, tmp_path):
    paths = [f"{tmp_path}/absolute.csv", "../up.csv", "_hidden/.a:b*.csv", "x" * 400]
    records_df = read_unpacked(
        make_archive_df(spark, dict.fromkeys(paths, b"A\n1"))
    ).records(["a"])
    assert to_sorted_tuples(records_df.select("file_path", "a")) == [
        (path, "1") for path in sorted(paths)
    ]
    assert not list(tmp_path.iterdir())


def test_read_archive_matches_python_csv_reader_for_any_size_and_quoting(
    spark, configured
):
    rng = random.Random(0)
    tokens = ["a", "é", " ", ",", ",", '"', '"', "\n", "\r\n"]
    files = {
        f"{file_index}.csv": (
            "A,B,C\n" + "".join(rng.choices(tokens, k=length))
        ).encode()
        for file_index, length in enumerate([*range(300), 5000, 40_000])
    }
    with configured({"spark.sql.files.maxPartitionBytes": 16_000}):
        records_df = read_archive(make_archive_df(spark, files)).records(
            ["a", "b", "c"]
        )
    assert collect_with_file_name(records_df, "record_no", "a", "b", "c") == sorted(
        expected_records(files)
    )
