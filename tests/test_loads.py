import datetime
from collections import Counter
from dataclasses import replace
from itertools import count
from operator import itemgetter

import pyarrow.parquet as pq
import pytest

from quadrangle.plans import (
    appends,
    deliveries,
    directory_load,
    rebuild,
    repairs,
    resumable_load,
)
from quadrangle.plans.compaction import compact_store
from quadrangle.plans.opeid_moves import apply_opeid_changes
from quadrangle.plans.staging import stage_deliveries
from quadrangle.plans.store_setup import create_tables
from quadrangle.quality.store_rules import (
    StoreConstraintError,
    validate_store_constraints,
)
from quadrangle.schema import (
    DIRECTORY,
    FACT_KEY,
    FACT_MEASURES,
    FACT_TABLES,
    MEASURES,
    SCORECARD,
    STORE_TABLES,
    id_column,
)
from quadrangle.sources.store import Store
from tests.support import model
from tests.support.compare import (
    assert_matches_reference_sql,
    assert_same_rows,
    to_dicts,
    to_sorted_tuples,
)
from tests.support.odd_tables import to_csv_bytes, write_tables

BY_ROW_ID = itemgetter("row_id")


def added_rows(store, folder, table):
    """Return appended rows in ID order, asserting IDs are unique and existing rows unchanged."""
    id_col = id_column(table)
    existing = sorted(model.read_table(folder, table), key=lambda row: row[id_col])
    rows = sorted(to_dicts(store[table]), key=lambda row: row[id_col])
    assert len({row[id_col] for row in rows}) == len(rows)
    assert rows[: len(existing)] == existing
    return [
        model.select_columns(row, (*FACT_KEY, *FACT_MEASURES[table]))
        for row in rows[len(existing) :]
    ]


def test_create_tables_overwrites_existing_tables(spark, data, odd_folder, target):
    Store.open(spark, odd_folder).copy_to(target)
    report_df = create_tables(spark, data, target)
    expected = []
    for table, columns in STORE_TABLES.items():
        rows = model.read_table(data, table)
        assert_same_rows(Store.open(spark, target)[table], rows)
        expected += [
            (
                table,
                column,
                position,
                dtype,
                len(rows),
                sum(row[column] is not None for row in rows),
            )
            for position, (column, dtype) in enumerate(columns.items(), start=1)
        ]
    assert to_sorted_tuples(report_df) == sorted(expected)


def test_staging_appends_raw_records_after_existing_rows(spark, data, target):
    report_df = stage_deliveries(spark, data, target)
    counts = Counter()
    for extract in (SCORECARD, DIRECTORY):
        existing = model.read_table(data, extract.rows_table)
        known_paths = {row["file_path"] for row in existing}
        row_ids = count(max((row["row_id"] for row in existing), default=0) + 1)
        appended = [
            model.select_columns(record, extract.columns)
            | {"row_id": next(row_ids), "landed_at": file["landed_at"]}
            | {
                "file_path": "revision-2/" * (file["file_path"] in known_paths)
                + file["file_path"]
            }
            for file in model.read_archived_files(data, extract)
            for record in file["records"]
        ]
        staged = to_dicts(Store.open(spark, target)[extract.rows_table])
        assert (
            sorted(staged, key=BY_ROW_ID) == sorted(existing, key=BY_ROW_ID) + appended
        )
        counts.update((extract.name, row["file_path"]) for row in staged)
    reported = to_sorted_tuples(report_df.select("source", "file_path", "records"))
    assert reported == sorted(
        (*file_key, num_records) for file_key, num_records in counts.items()
    )


def test_record_is_quarantined_until_directory_confirms_opeid(spark, tmp_path, target):
    def make_archive(path, lines):
        landed_at = datetime.datetime(2025, 1, 1, tzinfo=datetime.UTC)
        return [
            {"file_path": path, "landed_at": landed_at, "content": to_csv_bytes(lines)}
        ]

    header = [column.upper() for column in SCORECARD.columns]
    records = [
        [1, 100, "Confirmed"],
        [2, 200, "Unconfirmed"],
        [3, 300, "New"],
        [4, 100, ""],
    ]
    tables = {
        "institution": [
            {"unitid": unitid, "instnm": "No Opeid Yet"} for unitid in (1, 2)
        ],
        "scorecard_files": make_archive("MERGED2018_19_PP.csv", [header, *records]),
        "directory_files": make_archive(
            "hd2019.csv", [header[:3], records[0], [2, 300, "Other"]]
        ),
    }
    report_df = deliveries.load_all_deliveries(
        spark, write_tables(tmp_path, tables), target
    )
    assert to_sorted_tuples(report_df) == [
        ("directory", "loaded", 1),
        ("directory", "opeid_taken", 1),
        ("scorecard", "invalid", 1),
        ("scorecard", "loaded", 1),
        ("scorecard", "released", 1),
        ("scorecard", "unknown_opeid", 1),
    ]
    assert deliveries.release_quarantined(spark, target).isEmpty()
    store = Store.open(spark, target)
    assert to_sorted_tuples(store["faculty"].drop("faculty_id")) == [
        (100, 2019, 0),
        (300, 2019, 0),
    ]
    validate_store_constraints(store)


def test_full_load_reconciles_scorecard_record_counts(spark, sample, target):
    loaded, _, cleaned_count = model.load_scorecard(sample)
    report_df = deliveries.load_all_deliveries(spark, sample, target).filter(
        "source = 'scorecard'"
    )
    outcomes = dict(report_df.drop("source").collect())
    assert (outcomes["loaded"], sum(outcomes.values())) == (len(loaded), cleaned_count)
    store = Store.open(spark, target)
    assert len(added_rows(store, sample, "loan")) == len(loaded) + outcomes.get(
        "released", 0
    )
    validate_store_constraints(store)


def test_directory_load_matches_reference_model(spark, data):
    assert_same_rows(directory_load.load_ipeds(spark, data), model.load_directory(data))


def test_directory_load_appends_shared_columns_to_fact_tables(spark, data, target):
    opeids = {row["opeid"] for row in model.read_table(data, "institution")} - {None}
    files = model.read_archived_files(data, DIRECTORY)
    records = [
        model.parse_record(record, DIRECTORY)
        for file in files
        for record in file["records"]
    ]
    valid = [
        record
        for record in records
        if not record["invalid"] and record["opeid"] in opeids
    ]
    file_counts = Counter(record["file_path"] for record in valid)

    report_df = directory_load.load_ipeds_facts(spark, data, target)
    assert to_sorted_tuples(
        report_df.select("file_path", "table_name", "appended_rows")
    ) == sorted(
        (f["file_path"], table, file_counts[f["file_path"]])
        for f in files
        for table in FACT_TABLES
    )
    assert report_df.filter("key_only_rows <> appended_rows").isEmpty()
    expected = [
        model.select_columns(record, FACT_KEY) | {"avgfacsal": None} for record in valid
    ]
    assert added_rows(Store.open(spark, target), data, "faculty") == expected


def test_compaction_merges_folders_and_preserves_rows(spark, data, target):
    store = Store.open(spark, data).copy_to(target)
    for loan_id in (-1000, -1001):
        batch_df = spark.range(loan_id, loan_id + 1).toDF("loan_id")
        store = store.write(append={"loan": batch_df, "notes": batch_df}).publish()

    report_df = compact_store(spark, target, target)
    compacted = Store.open(spark, target)
    folder_counts = {"loan": 3, "notes": 2}
    names = sorted([*STORE_TABLES, "notes"])
    assert to_sorted_tuples(report_df) == [
        (name, folder_counts.get(name, 1), store[name].count()) for name in names
    ]
    for name in names:
        assert len(compacted.tables[name].folders) == 1
        assert_same_rows(compacted[name], store[name])
    for file in compacted["loan"].inputFiles():
        arrow_table = pq.ParquetFile(file).read(["opeid", "loan_id"])
        sort_keys = [(column, "ascending") for column in arrow_table.column_names]
        assert arrow_table == arrow_table.sort_by(sort_keys, null_placement="at_start")


def test_append_is_atomic_per_file_and_table(spark, data, target):
    report_df = appends.append_all_or_nothing(spark, data, target)
    assert_matches_reference_sql(report_df, data, "append_all_or_nothing")
    reported = Counter()
    for row in to_dicts(report_df):
        year = model.file_year(row["file_path"], SCORECARD)
        reported[row["table_name"], year] += row["appended_rows"]
    store = Store.open(spark, target)
    assert reported == Counter(
        (table, row["year"])
        for table in FACT_TABLES
        for row in added_rows(store, data, table)
    )


def test_appends_available_columns(spark, data):
    result_df = appends.append_available_columns(spark, data)
    assert_matches_reference_sql(result_df, data, "append_available_columns")


def test_appends_only_requested_columns(spark, odd_folder, target):
    initial_count = appends.append_available_columns(spark, odd_folder, target).count()
    requested = ["opeid", "c21basic", "city"]
    combined_df = appends.append_available_columns(
        spark, odd_folder, target, requested=requested
    )
    counts_df = combined_df.selectExpr(
        "count(opeid)", "count(unitid)", "count(c21basic)", "count(city)"
    )
    assert counts_df.first() == (2 * initial_count, initial_count, 0, 0)


def test_resumed_load_matches_uninterrupted_load(spark, data):
    totals_df = resumable_load.load_resume_after_stop(spark, data)
    assert_matches_reference_sql(totals_df, data, "load_resume_after_stop")


def test_load_is_exactly_once_after_crash_between_write_and_publish(
    spark, odd_folder, target, monkeypatch
):
    records_df = Store.open(spark, odd_folder).copy_to(target)["scorecard_rows"]
    first_run = resumable_load.append_pending_files(
        records_df.filter("file_path LIKE '%2018%'"), target
    )
    assert next(first_run) == "loan"
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Store, "publish", lambda self: 1 / 0)
        next(first_run)
    assert not added_rows(Store.open(spark, target), odd_folder, "graduation")

    assert list(resumable_load.append_pending_files(records_df, target)) == list(
        FACT_TABLES
    )
    store = Store.open(spark, target)
    opeids = {row["opeid"] for row in model.read_table(odd_folder, "institution")} - {
        None
    }
    parsed = [
        model.parse_record(row, SCORECARD)
        for row in model.read_table(odd_folder, "scorecard_rows")
    ]
    loaded = [
        r for r in parsed if r["year"] and not r["invalid"] and r["opeid"] in opeids
    ]
    for table, measures in FACT_MEASURES.items():
        expected = [
            model.select_columns(
                r | model.get_stored_measures(r), (*FACT_KEY, *measures)
            )
            for r in loaded
        ]
        assert_same_rows(added_rows(store, odd_folder, table), expected)
    assert not list(resumable_load.append_pending_files(records_df, target))
    assert Store.open(spark, target).version == store.version


def test_backfill_matches_reference_sql(spark, data, target):
    report_df = rebuild.rebuild_store_and_report(spark, data, target)
    assert_matches_reference_sql(report_df, data, "rebuild_store_and_report")
    store = Store.open(spark, target)
    row_count = sum(row.tuition_rows for row in report_df.collect())
    assert {store[table].count() for table in FACT_TABLES} == {row_count}


def test_backfill_is_not_published_on_constraint_violation(
    spark, odd_folder, target, monkeypatch
):
    monkeypatch.setattr(rebuild, "with_fact_ids", lambda records, tables: records)
    with pytest.raises(StoreConstraintError, match="loan_id"):
        rebuild.rebuild_store_and_report(spark, odd_folder, target)
    assert not Store.open(spark, target)


def test_reissued_files_replace_existing_facts(spark, data):
    assert_matches_reference_sql(
        repairs.replace_reissued_facts(spark, data), data, "replace_reissued_facts"
    )


def test_replacing_reissued_facts_is_idempotent(spark, odd_folder, target):
    first_df, second_df = (
        repairs.replace_reissued_facts(spark, source, target).drop(
            "origin", "origin_id"
        )
        for source in (odd_folder, target)
    )
    assert_same_rows(second_df, first_df)


def test_deduplicates_reloaded_facts_idempotently(spark, data, target):
    removed_df = repairs.remove_reloaded_facts(spark, data, target)
    assert_matches_reference_sql(removed_df, data, "remove_reloaded_facts")
    removed_keys = set(to_sorted_tuples(removed_df.select("table_name", "removed_id")))
    for table in FACT_TABLES:
        rows = model.read_table(data, table)
        expected = [
            row for row in rows if (table, row[id_column(table)]) not in removed_keys
        ]
        assert_same_rows(Store.open(spark, target)[table], expected)
    assert repairs.remove_reloaded_facts(spark, target).isEmpty()


def test_load_report_excludes_records_from_previous_runs(spark, tmp_path, target):
    lines = [
        [column.upper() for column in SCORECARD.columns],
        [1, 100, "A"],
        [2, 200, ""],
    ]
    file = {"file_path": "MERGED2018_19_PP.csv", "content": to_csv_bytes(lines)}
    for source in (write_tables(tmp_path, {"scorecard_files": [file]}), target):
        report_df = deliveries.load_all_deliveries(spark, source, target)
        assert to_sorted_tuples(report_df) == [
            ("scorecard", "invalid", 1),
            ("scorecard", "loaded", 1),
        ]


def test_in_place_directory_fact_load_requires_column_lists(spark, odd_folder, target):
    version = Store.open(spark, odd_folder).copy_to(target).version
    with pytest.raises(ValueError, match="column_lists"):
        directory_load.load_ipeds_facts(spark, target, target)
    assert Store.open(spark, target).version == version


def test_loads_directory_measures_into_fact_tables(spark, sample, target):
    extract = replace(
        DIRECTORY, name="directory_measure", columns=(*DIRECTORY.columns, *MEASURES)
    )
    opeids = {row["opeid"] for row in model.read_table(sample, "institution")} - {None}
    files = model.read_archived_files(sample, extract)
    records = [
        model.parse_record(record, extract)
        for file in files
        for record in file["records"]
    ]
    valid = [
        record
        for record in records
        if not record["invalid"] and record["opeid"] in opeids
    ]

    report_df = directory_load.load_directory_measures(spark, sample, target)
    expected = [
        model.select_columns(record, (*FACT_KEY, "avgfacsal")) for record in valid
    ]
    assert added_rows(Store.open(spark, target), sample, "faculty") == expected
    (key_only_count,) = (
        report_df.filter("table_name = 'faculty'")
        .selectExpr("sum(key_only_rows)")
        .first()
    )
    assert (
        0
        < key_only_count
        == sum(row["avgfacsal"] is None for row in expected)
        < len(expected)
    )


def test_opeid_changes_match_reference_sql(spark, data):
    assert_matches_reference_sql(
        apply_opeid_changes(spark, data), data, "apply_opeid_changes"
    )


def test_opeid_changes_cascade_to_facts_unless_blocked_or_contested(
    spark, tmp_path, target
):
    # Institution n starts with opeid 10 * n. 1 and 2 swap, 3 takes the opeid that 4 releases,
    # 5 and 6 are blocked by 7, and 8 requests the same opeid as 4 but later, which blocks 9.
    new_opeids = {1: 20, 2: 10, 3: 40, 4: 99, 5: 60, 6: 70, 8: 99, 9: 80}
    tables = {
        "institution": [
            {"unitid": n, "opeid": 10 * n, "instnm": "A"} for n in range(1, 10)
        ],
        "loan": [{"loan_id": n, "opeid": 10 * n} for n in range(1, 10)],
        "directory_rows": [
            {
                "row_id": n,
                "file_path": "hd2020",
                "unitid": str(n),
                "opeid": str(opeid),
                "instnm": "A",
            }
            for n, opeid in new_opeids.items()
        ],
    }
    outcomes_df = apply_opeid_changes(spark, write_tables(tmp_path, tables), target)
    rejected_df = outcomes_df.filter("outcome <> 'applied'").select("unitid", "outcome")
    assert to_sorted_tuples(rejected_df) == [
        (5, "blocked"),
        (6, "blocked"),
        (8, "contested"),
        (9, "blocked"),
    ]
    store = Store.open(spark, target)
    expected = list(enumerate([20, 10, 40, 99, 50, 60, 70, 80, 90], start=1))
    assert to_sorted_tuples(store["institution"].select("unitid", "opeid")) == expected
    assert to_sorted_tuples(store["loan"].select("loan_id", "opeid")) == expected
