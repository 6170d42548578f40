"""The command line, from files on disk to a report. The campuses are made up for the tests."""

import csv
import datetime

import pytest

from quadrangle.cli import main
from quadrangle.schema import SCORECARD, STORE_TABLES
from quadrangle.sources.store import Store
from tests.support.compare import to_sorted_tuples
from tests.support.odd_tables import to_csv_bytes

INSTITUTION_NAME = 'The "Old", Hall '


def write_scorecard_csv(path, fee):
    cells = {
        "unitid": 1,
        "opeid": "0100",
        "instnm": "Hall",
        "control": 1,
        "tuitionfee_in": fee,
    }
    lines = [
        [c.upper() for c in SCORECARD.columns],
        [cells.get(c) for c in SCORECARD.columns],
    ]
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(to_csv_bytes(lines))
    return str(path)


def test_load_watch_and_report_end_to_end(spark, tmp_path, target, capsys):
    directory_csv = tmp_path / "hd2020.csv"
    header = ["UNITID", "OPEID", "INSTNM", "LATITUDE", "LONGITUD"]
    directory_csv.write_bytes(
        to_csv_bytes([header, [1, 100, INSTITUTION_NAME, 40.5, -80]])
    )
    main(["init", target])
    main(
        [
            "load-scorecard",
            target,
            write_scorecard_csv(tmp_path / "MERGED2018_19_PP.csv", 900),
        ]
    )
    main(["load-directory", target, str(directory_csv), "--load-date", "2025-02-03"])
    write_scorecard_csv(tmp_path / "inbox" / "MERGED2019_20_PP.csv", 1000)
    for _ in range(2):
        main(["watch", target, str(tmp_path / "inbox")])

    store = Store.open(spark, target)
    assert store["institution"].first().updated_at == datetime.date(2025, 2, 3)
    fees_df = store["tuition"].select("tuition_id", "year", "tuitionfee_in")
    assert to_sorted_tuples(fees_df) == [(1, 2019, 900), (2, 2020, 1000)]

    main(["run", "institutions-by-control", target])
    assert "Public" in capsys.readouterr().out
    output_args = ["--output", str(tmp_path / "map"), "--format", "csv"]
    main(["run", "geo-in-state-tuition", target, "--year", "2020", *output_args])
    lines = [
        line
        for file in tmp_path.glob("map/*.csv")
        for line in file.read_text().splitlines()
    ]
    assert [(row["instnm"], row["tuitionfee_in"]) for row in csv.DictReader(lines)] == [
        (INSTITUTION_NAME, "1000")
    ]


def test_describe_stage_idempotently_and_validate(spark, tmp_path, target, capsys):
    path = write_scorecard_csv(tmp_path / "MERGED2018_19_PP.csv", "12,500")
    main(["describe", "scorecard", path])
    assert "UTF-8" in capsys.readouterr().out
    for _ in range(2):
        main(["stage", target, "scorecard", path])
    main(["run", "check-types-lengths", target])
    assert capsys.readouterr().out.count("12,500") == 1


def test_init_does_not_overwrite_existing_store(spark, target):
    main(["init", target])
    with pytest.raises(ValueError, match="exist already"):
        main(["init", target])


def test_load_date_defaults_to_today_and_only_selected_measures_are_zero_filled(
    spark, tmp_path, target
):
    (tmp_path / "hd2020.csv").write_text("UNITID,OPEID,INSTNM\n1,100,Hall\n")
    path = write_scorecard_csv(tmp_path / "MERGED2018_19_PP.csv", None)
    main(["init", target])
    main(["load-scorecard", target, path, "--zero-fill", "tuitionfee_out"])
    main(["stage", target, "directory", str(tmp_path / "hd2020.csv")])
    start_date = datetime.date.today()
    main(["run", "upsert-alternate-key", target, "--target", target])
    store = Store.open(spark, target)
    assert (
        start_date <= store["institution"].first().updated_at <= datetime.date.today()
    )
    assert to_sorted_tuples(
        store["tuition"].select("tuitionfee_in", "tuitionfee_out")
    ) == [(None, 0)]
