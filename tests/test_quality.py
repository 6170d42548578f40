import pytest

from quadrangle.quality import (
    redeliveries,
)
from quadrangle.quality.store_rules import (
    StoreConstraintError,
    audit_store_rules,
    validate_store_constraints,
)
from quadrangle.sources.store import Store
from tests.support.compare import to_sorted_tuples
from tests.support.odd_tables import write_tables


def test_resent_file_detection_compares_records_as_multisets(
    spark, large_scale, tmp_path
):
    first = {"unitid": "1"}
    second = {"unitid": "2"}
    shifted = {"opeid": "2"}
    files = {
        "hd2019.csv": [first, second],
        "hd2020.csv": [second, first],
        "hd2021.csv": [first, second, second],
        "hd2022.csv": [first, shifted],
    }
    rows = [
        record | {"file_path": path}
        for path, records in files.items()
        for record in records
    ]
    resent_df = redeliveries.find_resent_files(
        spark, write_tables(tmp_path, {"directory_rows": rows})
    )
    assert to_sorted_tuples(resent_df) == [
        ("directory", "hd2020.csv", 2020, 2, "hd2019.csv", 2019)
    ]


def test_valid_store_has_no_constraint_violations(spark, sample):
    assert {
        row.offending_rows for row in audit_store_rules(spark, sample).collect()
    } == {0}


def test_audit_detects_every_constraint_violation_type(spark, tmp_path):
    # Synthetic rows that deliberately violate the constraints.
    tables = {
        "institution": [
            {"unitid": 1, "opeid": 100, "instnm": "A", "control": 4},
            {"unitid": 2, "opeid": 100, "city": "x" * 31},
            {"unitid": 3, "instnm": "C"},
            {"unitid": 4, "instnm": "D"},
        ],
        "loan": [
            {"loan_id": 1, "opeid": 999, "dbrr5_fed_ug_rt": float("nan")},
            {"loan_id": 1, "dbrr5_fed_ug_rt": float("-inf")},
        ],
    }
    store = Store.open(spark, write_tables(tmp_path, tables))
    assert to_sorted_tuples(
        audit_store_rules(spark, store).filter("offending_rows > 0")
    ) == [
        ("institution", "city", "length", 1),
        ("institution", "control", "domain", 1),
        ("institution", "instnm", "required", 1),
        ("institution", "opeid", "unique", 2),
        ("loan", "dbrr5_fed_ug_rt", "finite", 2),
        ("loan", "loan_id", "unique", 2),
        ("loan", "opeid", "foreign_key", 1),
    ]
    with pytest.raises(
        StoreConstraintError, match="loan.opeid: 1 rows break foreign_key"
    ):
        validate_store_constraints(store)
