import shutil

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from quadrangle.sources.store import ConcurrentWriteError, Store, Table
from tests.support.compare import to_sorted_tuples


def salaries(spark, *rows):
    return spark.createDataFrame(list(rows), "faculty_id bigint, year int")


def create_single_row_store(spark, location):
    staged = Store.open(spark, location).write(
        append={"faculty": salaries(spark, (1, 2019))}
    )
    return staged.publish()


def ids(store):
    return [
        row_id for (row_id,) in to_sorted_tuples(store["faculty"].select("faculty_id"))
    ]


def test_append_preserves_full_schema_and_null_years(spark, target):
    store = Store.open(spark, target).write(
        append={"faculty": salaries(spark, (1, 2019))}
    )
    store = store.write(append={"faculty": salaries(spark)})
    store.write(append={"faculty": salaries(spark, (2, None))}).publish()
    rows = to_sorted_tuples(Store.open(spark, target)["faculty"])
    assert rows == [(1, None, 2019, None), (2, None, None, None)]


def test_unpublished_writes_are_invisible_and_snapshots_are_immutable(spark, target):
    snapshot = create_single_row_store(spark, target)
    staged = snapshot.write(
        replace={"faculty": snapshot["faculty"].selectExpr("5 AS faculty_id")}
    )
    assert (ids(staged), ids(Store.open(spark, target))) == ([5], [1])
    staged.publish()
    assert (ids(snapshot), ids(Store.open(spark, target))) == ([1], [5])


def test_failed_write_leaves_all_tables_unchanged(spark, target):
    store = create_single_row_store(spark, target)
    failing_df = spark.range(9).selectExpr(
        "if(id < 8, id, raise_error('stop')) AS loan_id"
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        store.write(
            append={"faculty": salaries(spark, (2, 2019)), "loan": failing_df}
        ).publish()
    reopened = Store.open(spark, target)
    assert (ids(reopened), list(reopened)) == ([1], ["faculty"])


def test_second_concurrent_writer_is_rejected(spark, target):
    first_writer = Store.open(spark, target)
    second_writer = Store.open(spark, target)
    first_writer.create({"loan": Table.declared("loan")}).publish()
    with pytest.raises(ConcurrentWriteError):
        second_writer.create({"faculty": Table.declared("faculty")}).publish()
    assert list(Store.open(spark, target)) == ["loan"]


def test_open_returns_latest_version(spark, target):
    for version in range(20):
        store = Store.open(spark, target)
        assert store.version == version
        store.publish()


def test_writing_to_copy_does_not_affect_source(spark, tmp_path):
    source = create_single_row_store(spark, tmp_path / "origin [1]")
    copy = source.copy_to(tmp_path / "copy").write(
        append={"faculty": salaries(spark, (2, 2020))}
    )
    assert (ids(copy.publish()), ids(Store.open(spark, source.location))) == (
        [1, 2],
        [1],
    )


def test_store_is_relocatable(spark, target, tmp_path):
    create_single_row_store(spark, target)
    relocated = Store.open(spark, shutil.copytree(target, tmp_path / "elsewhere"))
    assert all("elsewhere" in path for path in relocated["faculty"].inputFiles())
    assert ids(relocated) == [1]


def test_copy_overwrites_existing_tables_only_with_replace(spark, tmp_path, target):
    source = create_single_row_store(spark, tmp_path / "origin")
    Store.open(spark, target).create({"loan": Table.declared("loan")}).publish()
    with pytest.raises(FileExistsError, match="holds tables"):
        source.copy_to(target)
    assert list(Store.open(spark, target)) == ["loan"]
    assert list(source.copy_to(target, replace=True)) == ["faculty"]
