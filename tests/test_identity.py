import random
import re
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from quadrangle.identity import history, links
from quadrangle.identity.matching import (
    _score_candidates,
    _normalize_match_attributes,
    match_records,
    match_unkeyed_records,
)
from quadrangle.schema import DIRECTORY, ID_COLUMNS, SCORECARD
from quadrangle.sources import scratch
from quadrangle.sources.store import Store
from tests.support import model
from tests.support.compare import (
    assert_matches_reference_sql,
    physical_plan,
    to_sorted_tuples,
)
from tests.support.odd_tables import write_tables


@pytest.mark.parametrize(
    "job", [history.institution_history, links.campus_families, links.opeid_successors]
)
def test_identity_jobs_match_reference_sql(spark, data, job):
    assert_matches_reference_sql(job(spark, data), data, job.__name__)


def read_parsed_ids(folder):
    return {
        (extract.name, row["row_id"]): [
            model.validate_cell(c, row[c], extract)[0] for c in ID_COLUMNS
        ]
        for extract in (SCORECARD, DIRECTORY)
        for row in model.read_table(folder, extract.rows_table)
    }


def test_returns_one_result_per_unkeyed_record(spark, data):
    unkeyed = sorted(
        record_key for record_key, ids in read_parsed_ids(data).items() if None in ids
    )
    assert (
        to_sorted_tuples(match_unkeyed_records(spark, data).select("source", "row_id"))
        == unkeyed
    )


def test_matching_precision_and_recall_with_masked_ids(spark, sample):
    tables = dict(Store.open(spark, sample))
    for name in ("scorecard_rows", "directory_rows"):
        tables[name] = tables[name].withColumns(dict.fromkeys(ID_COLUMNS, lit("NULL")))
    matches = (
        match_unkeyed_records(spark, tables).filter("status = 'matched'").collect()
    )

    stored_unitids = {row["unitid"] for row in model.read_table(sample, "institution")}
    unitids = {
        key: unitid for key, (unitid, _) in read_parsed_ids(sample).items() if unitid
    }
    for source in ("scorecard", "directory"):
        labels = {
            row_id: unitid
            for (name, row_id), unitid in unitids.items()
            if name == source
        }
        predictions = [m for m in matches if m.source == source and m.row_id in labels]
        num_correct = sum(
            match.matched_unitid == labels[match.row_id] for match in predictions
        )
        assert num_correct / len(predictions) >= 0.98
        assert (
            num_correct / sum(unitid in stored_unitids for unitid in labels.values())
            >= 0.9
        )


def test_name_alone_is_insufficient_for_a_match(spark, tmp_path):
    # The campuses and the misspelling are synthetic.
    institutions = [
        {
            "unitid": 1,
            "opeid": 100,
            "instnm": "Chain College",
            "zip": "11111",
            "addr": "1 Elm St",
        },
        {
            "unitid": 2,
            "opeid": 200,
            "instnm": "Chain College",
            "zip": "22222",
            "addr": "2 Oak St",
        },
        {"unitid": 3, "opeid": 300, "instnm": "Lone Academy", "zip": "33333"},
    ]
    records = [
        {"instnm": "CHAIN COLLEGE "},
        {"instnm": "Chain College", "zip": "22222-0001"},
        {"instnm": "Chain Colege", "zip": "11111", "addr": "1 Elm St."},
        {"instnm": "Lone Academy"},
        {"instnm": "Lone Academy", "zip": "33333", "unitid": "9"},
        {"instnm": "Renamed", "unitid": "3", "opeid": "3A0"},
    ]
    rows = [
        record | {"row_id": i, "file_path": "a.csv"} for i, record in enumerate(records)
    ]
    folder = write_tables(
        tmp_path, {"institution": institutions, "scorecard_rows": rows}
    )
    result_df = match_unkeyed_records(spark, folder).select(
        "row_id", "status", "matched_opeid"
    )
    assert to_sorted_tuples(result_df) == [
        (0, "review", 200),
        (1, "matched", 200),
        (2, "matched", 100),
        (3, "review", 300),
        (4, "unmatched", None),
        (5, "matched", 300),
    ]


def test_resolves_nearby_same_name_campuses_and_misspelled_names(
    spark, large_scale, tmp_path
):
    # All campuses are synthetic. The chain's 400 campuses are placed in pairs 1.1 km apart.
    def make_location(pair, metres_north):
        latitude = (
            30 + pair * Decimal("0.0731") + round(Decimal(metres_north) / 111_195, 8)
        )
        return {"latitude": latitude, "longitud": -100 + pair * Decimal("0.0417")}

    institutions = [
        {"unitid": 2 * pair + offset, "instnm": "Chain College"}
        | make_location(pair, 1100 * offset)
        for pair in range(200)
        for offset in (0, 1)
    ]
    nearby = [
        {"row_id": 2 * pair, "file_path": "hd.csv", "instnm": "Chain College"}
        | {column: str(degrees) for column, degrees in make_location(pair, 30).items()}
        for pair in range(200)
    ]
    spellings = {
        500: ("Riverside Technical College", "Riverside Technical Colege"),
        501: (
            "Northern Lakeshore Institute of Maritime and Applied Sciences",
            "Nothern Lakeshor Institut of Maritme and Aplied Sciences",
        ),
    }
    address = {"zip": "11111", "city": "Elm"}
    institutions += [
        address | {"unitid": i, "instnm": name} for i, (name, _) in spellings.items()
    ]
    misspelled = [
        address | {"row_id": i, "file_path": "a.csv", "instnm": name}
        for i, (_, name) in spellings.items()
    ]
    tables = {
        "institution": institutions,
        "directory_rows": nearby,
        "scorecard_rows": misspelled,
    }
    result_df = match_unkeyed_records(spark, write_tables(tmp_path, tables))
    assert to_sorted_tuples(result_df.select("row_id", "status", "matched_unitid")) == [
        (record["row_id"], "matched", record["row_id"])
        for record in nearby + misspelled
    ]


CAMPUS_SCHEMA = """unitid long, opeid long, instnm string, addr string, zip string, city string,
    latitude double, longitud double"""


def match_and_verify_with_brute_force(spark, records, campuses):
    """Return each record's match status and unitid, verified against cross-join scoring."""
    rows = [
        record | {"source": "test", "row_id": i} for i, record in enumerate(records)
    ]
    rows = spark.createDataFrame(rows, f"source string, row_id long, {CAMPUS_SCHEMA}")
    institution_df = spark.createDataFrame(campuses, CAMPUS_SCHEMA)
    pairs_df = rows.select(
        "row_id", _normalize_match_attributes().alias("record")
    ).crossJoin(
        institution_df.select("unitid", _normalize_match_attributes().alias("stored"))
    )
    scores = defaultdict(dict)
    for pair in (
        _score_candidates(pairs_df)
        .filter("score > 0")
        .select("row_id", "unitid", "score")
        .collect()
    ):
        scores[pair.row_id][pair.unitid] = pair.score

    def is_correct(result):
        candidate_scores = scores[result.row_id]
        best, second, *_ = *sorted(candidate_scores.values(), reverse=True), 0, 0
        status = (
            "matched"
            if best >= 3 and best > second
            else "review" if best else "unmatched"
        )
        actual = (
            result.status,
            result.score or 0,
            candidate_scores.get(result.matched_unitid, 0),
        )
        return actual == (status, best, best)

    results = match_records(rows, institution_df).orderBy("row_id").collect()
    mismatches = [result for result in results if not is_correct(result)]
    assert (len(results), len(mismatches)) == (len(records), 0), mismatches[:3]
    return [(result.status, result.matched_unitid) for result in results]


def test_matches_misspelled_names_among_colocated_campuses(spark, large_scale):
    # Campuses and misspellings are synthetic. Records are 0 m, 30 m or 2.9 km from the building.
    campuses, records = [], []
    for building in range(12):
        latitude = 30 + 0.731 * building
        longitude = -100 + 0.417 * building
        location = {
            "latitude": latitude + (0, 0.00027, 0.026)[building % 3],
            "longitud": longitude,
        }
        for subject in ("Nursing", "Aviation", "Culinary", "Maritime", "Theology"):
            campus = {"unitid": len(campuses), "instnm": f"{subject} College"}
            campuses.append(campus | {"latitude": latitude, "longitud": longitude})
            records.append(location | {"instnm": f"{subject} Colege"})
    assert match_and_verify_with_brute_force(spark, records, campuses) == [
        ("matched", i) for i in range(60)
    ]


def test_matching_misses_no_candidates_in_large_chains(spark, large_scale):
    # All campuses and misspellings are synthetic. Campus 4 has no zip and campus 5 no latitude.
    chain = {"instnm": "Harbor Academy", "addr": "9 Pier Rd", "city": "Bay"}
    campuses = [
        chain | {"unitid": i, "zip": f"9000{i}", "latitude": 10.0 + i, "longitud": 0.0}
        for i in range(9)
    ]
    campuses[4]["zip"] = campuses[5]["latitude"] = None
    records = [
        chain | {"addr": None, "zip": "99999"},
        chain | {"city": None, "latitude": 50.0, "longitud": 0.0},
    ]
    choices = {
        "opeid": range(1, 9),
        "instnm": ["Chain College", "Chain Colege", "Chain Colleges", "Lone Institute"],
        "addr": [f"{number} Elm St" for number in range(6)],
        "zip": [f"1111{number}" for number in range(6)],
        "city": ["Elm", "Oak", "Ash"],
        "latitude": [40.0, 40.0002, 40.0006, 40.02, 40.03, 41.0],
    }
    unseen_values = {
        "instnm": "Lone Institut",
        "addr": "7 Fir St",
        "zip": "77777",
        "latitude": 45.0,
    }
    rng = random.Random(0)

    def make_random_record(extra_values):
        sampled = {
            c: rng.choice([*values, extra_values.get(c)])
            for c, values in choices.items()
        }
        return {c: value for c, value in sampled.items() if rng.random() < 0.7} | {
            "longitud": -90.0
        }

    campuses += [make_random_record({}) | {"unitid": i} for i in range(9, 300)]
    records += [make_random_record(unseen_values) for _ in range(598)]
    results = match_and_verify_with_brute_force(spark, records, campuses)
    assert results[:2] == [("matched", 4), ("matched", 5)]


def test_matching_broadcasts_only_bounded_tables(spark, monkeypatch):
    write_table, plans = scratch.write_table, []

    def write_and_capture_plan(df, location):
        plans.append(physical_plan(df))
        return write_table(df, location)

    monkeypatch.setattr(scratch, "write_table", write_and_capture_plan)
    # The campuses and the misspelling are synthetic.
    locations = [{"latitude": 10.0 + i, "longitud": 0.0} for i in range(5)]
    campuses = [
        loc | {"unitid": i, "instnm": "Chain College"}
        for i, loc in enumerate(locations)
    ]
    records = [loc | {"instnm": "Chain Colege"} for loc in locations]
    assert match_and_verify_with_brute_force(spark, records, campuses) == [
        ("matched", i) for i in range(5)
    ]
    joins = re.findall(r"Broadcast\w+Join .*", "\n".join(plans))
    assert (
        joins
        and [join for join in joins if not re.search(r"\[(region|_hot_key)#", join)]
        == []
    )
