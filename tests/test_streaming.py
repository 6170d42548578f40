import gzip
import os
import shutil
import time
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from quadrangle.extracts.screening import add_opeid_known_flag
from quadrangle.schema import FACT_KEY, FACT_MEASURES, SCORECARD, id_column
from quadrangle.sources.store import Store, Table
from quadrangle.streaming import (
    directory_records,
    live_reports,
    scorecard_files,
    scorecard_records,
)
from quadrangle.streaming.replay import StreamReplay
from quadrangle.streaming.sink import start_store_sink
from tests.support import model
from tests.support.compare import assert_same_rows, to_dicts, to_sorted_tuples
from tests.support.odd_tables import to_csv_bytes, write_tables

REPLAY_JOBS = [
    scorecard_records.stream_drop_resent_rows,
    scorecard_records.stream_quality_monitor,
    directory_records.stream_institution_upsert,
    live_reports.stream_tuition_by_region_class,
    live_reports.stream_tuition_repayment_trend,
]


def test_each_incoming_file_is_appended_exactly_once(spark, data, target):
    opeids = {row["opeid"] for row in model.read_table(data, "institution")} - {None}
    expected_log, facts = [], []
    for file in model.read_archived_files(data, SCORECARD):
        is_loaded = file["year"] and not file["lacking"]
        records = [
            model.parse_record(record, SCORECARD)
            for record in file["records"]
            if is_loaded
        ]
        dropped_count = sum("opeid" in record["missing"] for record in records)
        valid_records = [
            r for r in records if not r["invalid"] and r["opeid"] in opeids
        ]
        appended = [
            record | model.get_stored_measures(record) for record in valid_records
        ]
        facts += appended
        expected_log.append(
            {
                "file_path": file["file_path"],
                "status": "loaded" if is_loaded else "refused",
                "year": file["year"],
                "dropped_rows": dropped_count,
                "quarantined_rows": len(records) - dropped_count - len(appended),
                "appended_rows": len(appended),
                "tuition_sum": sum(record["tuitionfee_in"] for record in appended),
            }
        )
    assert_same_rows(
        scorecard_files.stream_scorecard_files(spark, data, target), expected_log
    )
    store = Store.open(spark, target)
    for table, measures in FACT_MEASURES.items():
        rows = to_dicts(store[table])
        assert len({row.pop(id_column(table)) for row in rows}) == len(facts)
        assert_same_rows(
            rows, [model.select_columns(fact, (*FACT_KEY, *measures)) for fact in facts]
        )
    if expected_log:
        assert store["scorecard_quarantine"].count() == sum(
            f["quarantined_rows"] for f in expected_log
        )


def test_many_small_files_load_with_bounded_task_count(
    spark, tmp_path, target, monkeypatch
):
    parallelism_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    session = spark.newSession()
    session.conf.unset(parallelism_key)
    session.conf.set("spark.sql.files.maxPartitionBytes", "4m")
    original_start = scorecard_files.start_file_loads
    queries = []

    def start_and_capture_query(*args, **kwargs):
        queries.append(original_start(*args, **kwargs))
        return queries[-1]

    monkeypatch.setattr(scorecard_files, "start_file_loads", start_and_capture_query)
    # The institution and its files are synthetic test data.
    institution = {"unitid": 1, "opeid": 100, "instnm": "A"}
    content = to_csv_bytes(
        [[column.upper() for column in SCORECARD.columns], institution.values()]
    )
    files = [
        {"file_path": f"{i}/MERGED2018_19_PP.csv", "content": content}
        for i in range(120)
    ]
    data_dir = write_tables(
        tmp_path, {"institution": [institution], "scorecard_files": files}
    )
    log_df = scorecard_files.stream_scorecard_files(session, data_dir, target)
    assert (
        to_sorted_tuples(log_df.select("status", "appended_rows"))
        == [("loaded", 1)] * 120
    )

    tracker = spark.sparkContext.statusTracker()
    jobs = [job for query in queries for job in tracker.getJobIdsForGroup(query.runId)]
    stages = [
        tracker.getStageInfo(i)
        for job in jobs
        for i in tracker.getJobInfo(job).stageIds
    ]
    assert max(stage.numTasks for stage in stages if stage) <= 32
    assert session.conf.get(parallelism_key, None) is None


def test_batch_writes_do_not_rescan_institution_table(spark, configured, tmp_path):
    path = str(tmp_path / "institution")
    spark.range(10_000).toDF("opeid").write.parquet(path)
    institution_df = spark.read.parquet(path)
    records_df = spark.createDataFrame(
        [(1, 7), (2, 10_000), (3, None)], "row_id long, opeid long"
    )
    with configured({"spark.sql.files.openCostInBytes": "16k"}):
        flagged_df = add_opeid_known_flag(records_df, institution_df)
    flags = to_sorted_tuples(flagged_df.select("row_id", "opeid_known"))
    assert flags == [(1, True), (2, False), (3, False)]
    assert set(flagged_df.inputFiles()).isdisjoint(institution_df.inputFiles())


def test_running_stream_handles_compressed_empty_and_old_files(spark, tmp_path, target):
    # The institution and its files are synthetic test data.
    institution = {"unitid": 1, "opeid": 100, "instnm": "A"}
    Store.open(spark, write_tables(tmp_path, {"institution": [institution]})).copy_to(
        target
    )
    content = to_csv_bytes(
        [[column.upper() for column in SCORECARD.columns], institution.values()]
    )
    input_dir = tmp_path / "in box"
    input_dir.mkdir()

    def write_input_file(name, data, days_old=0):
        (tmp_path / name).write_bytes(data)
        modified_at = time.time() - days_old * 86_400
        os.utime(tmp_path / name, (modified_at, modified_at))
        (tmp_path / name).rename(input_dir / name)

    write_input_file("MERGED2018_19_PP (1).csv", content)
    write_input_file("MERGED2019_20_[PP].csv.gz", gzip.compress(content))
    query = scorecard_files.start_file_loads(
        spark, str(input_dir), target, interval="100 milliseconds", files_per_batch=1
    )
    try:
        query.processAllAvailable()
        write_input_file("MERGED2020_21_PP.csv", b"")
        query.processAllAvailable()
        write_input_file("MERGED2021_22_PP.csv", content, days_old=400)
        query.processAllAvailable()
    finally:
        query.stop()

    store = Store.open(spark, target)
    assert to_sorted_tuples(store["loan"].select("year")) == [(2019,), (2020,), (2022,)]
    log_df = store[scorecard_files.FILE_LOG_TABLE].select(
        "year", "status", "appended_rows"
    )
    assert to_sorted_tuples(log_df) == [
        (2019, "loaded", 1),
        (2020, "loaded", 1),
        (2021, "refused", 0),
        (2022, "loaded", 1),
    ]


@pytest.mark.parametrize("crash_after_publishing", [False, True])
def test_crashed_batch_is_applied_exactly_once(
    spark, tmp_path, target, monkeypatch, crash_after_publishing
):
    input_dir = str(tmp_path / "inbox")
    original_publish = Store.publish

    def write_input_and_run(start, end):
        spark.range(start, end).write.parquet(input_dir, mode="append")
        start_store_sink(
            spark.readStream.schema("id bigint").parquet(input_dir).dropDuplicates(),
            target,
            "ids",
            lambda store, batch_df: store.write(append={"ids": batch_df}),
            tables={"ids": Table({"id": "bigint"})},
        ).awaitTermination()

    def failing_publish(staged, progress):
        if crash_after_publishing:
            original_publish(staged, progress)
        raise OSError("a failure made up for the test")

    write_input_and_run(0, 4)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Store, "publish", failing_publish)
        write_input_and_run(2, 8)
    write_input_and_run(0, 10)
    assert to_sorted_tuples(Store.open(spark, target)["ids"]) == [
        (i,) for i in range(10)
    ]


def test_replay_rejects_target_with_existing_progress(spark, target):
    Store.open(spark, target).publish({"earlier": 2})
    with pytest.raises(ValueError, match="new target"):
        StreamReplay(spark, target)


def test_stream_with_missing_checkpoint_fails_instead_of_dropping_input(
    spark, tmp_path, target
):
    def write_input_and_run(input_dir, location):
        spark.range(3).write.parquet(input_dir)
        start_store_sink(
            spark.readStream.schema("id bigint").parquet(input_dir),
            location,
            "ids",
            lambda store, batch_df: store.write(append={"ids": batch_df}),
            tables={"ids": Table({"id": "bigint"})},
        ).awaitTermination()

    write_input_and_run(str(tmp_path / "first"), target)
    restored = shutil.copytree(
        target, tmp_path / "copy", ignore=shutil.ignore_patterns("_streams")
    )
    with pytest.raises(StreamingQueryException, match="checkpoint of ids"):
        write_input_and_run(str(tmp_path / "second"), str(restored))


def corrupt_other_buckets(spark, location, key):
    """Corrupt every bucket except the one for ``key`` and return that bucket's directory name."""
    (bucket_id,) = spark.sql(f"SELECT pmod(xxhash64({key}L), 8)").first()
    key_bucket = f"bucket_of_8={bucket_id}"
    for file in Path(location).glob("*/*/bucket_of_8=*/*.parquet"):
        if file.parent.name != key_bucket:
            file.write_bytes(b"damage that is made up for the test")
    return key_bucket


def test_small_tuition_batch_reads_and_writes_only_affected_bucket(
    spark, tmp_path, target
):
    def write_input_and_run(row_count):
        streams = []
        measures = {"tuition": "10 AS tuitionfee_in", "loan": "0.5 AS dbrr5_fed_ug_rt"}
        for table, measure in measures.items():
            df = spark.range(row_count).selectExpr(
                "id AS opeid", "2020 AS year", measure
            )
            df = Table.declared(table).conform(df)
            df.write.parquet(str(tmp_path / table), mode="append")
            streams.append(
                spark.readStream.schema(df.schema).parquet(str(tmp_path / table))
            )
        live_reports.start_repayment_trend(
            *streams, target, buckets=8
        ).awaitTermination()

    write_input_and_run(500)
    key_bucket = corrupt_other_buckets(spark, target, 0)
    dirs_before = set(Path(target).glob("*/*/bucket*"))
    write_input_and_run(1)
    assert [
        path.name for path in set(Path(target).glob("*/*/bucket*")) - dirs_before
    ] == [key_bucket]
    assert to_sorted_tuples(
        Store.open(spark, target)[live_reports.TREND_REPORT_TABLE]
    ) == [(2020, 503, 10, 0.5)]


def test_small_directory_batch_reads_and_writes_only_affected_bucket(
    spark, tmp_path, target
):
    input_dir = str(tmp_path / "inbox")
    institution_df = spark.range(500).toDF("unitid")

    def write_input_and_run(row_count, year):
        exprs = ("id AS unitid", "1 AS opeid", f"'Name of {year}' AS instnm")
        df = spark.range(row_count).selectExpr(
            "id AS row_id", f"'hd{year}' AS file_path", *exprs
        )
        df = Table.declared("directory_rows").conform(df)
        df.write.parquet(input_dir, mode="append")
        directory_records.start_institution_updates(
            spark.readStream.schema(df.schema).parquet(input_dir),
            Table.declared("institution").conform(institution_df),
            target,
            buckets=8,
        ).awaitTermination()

    write_input_and_run(500, 2020)
    key_bucket = corrupt_other_buckets(spark, target, 0)
    dirs_before = set(Path(target).glob("*/*/bucket*"))
    write_input_and_run(1, 2021)
    assert {
        path.name for path in set(Path(target).glob("*/*/bucket*")) - dirs_before
    } == {key_bucket}
    current_df = Store.open(spark, target)[directory_records.CURRENT_TABLE].filter(
        key_bucket
    )
    assert to_sorted_tuples(
        current_df.filter("source_year > 2020").select("unitid", "instnm")
    ) == [(0, "Name of 2021")]
