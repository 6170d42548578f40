import pytest

from quadrangle.extracts import cleaning, scans
from quadrangle.schema import DIRECTORY, SCORECARD
from quadrangle.sources.store import Store
from tests.support import model
from tests.support.compare import assert_matches_reference_sql, assert_same_rows


@pytest.mark.parametrize(
    "job",
    [
        cleaning.clean_scorecard_rows,
        cleaning.clean_directory_rows,
        cleaning.dedup_keep_first,
    ],
)
def test_staging_table_matches_reference_sql(spark, data, job):
    assert_matches_reference_sql(job(spark, data), data, job.__name__)


def test_strict_scan_reads_complete_files_and_rejects_files_with_missing_columns(
    spark, data, target
):
    files = model.read_archived_files(data, SCORECARD)
    records = [
        record for file in files if not file["lacking"] for record in file["records"]
    ]
    assert_same_rows(scans.csv_scan_strict(spark, data, target), records)
    rejected_df = Store.open(spark, target)["refused_files"].select(
        "file_path", "missing_columns"
    )
    assert dict(rejected_df.collect()) == {
        f["file_path"]: f["lacking"] for f in files if f["lacking"]
    }


def test_lenient_scan_reads_every_file(spark, data):
    records = [
        r
        for file in model.read_archived_files(data, DIRECTORY)
        for r in file["records"]
    ]
    assert_same_rows(scans.csv_scan_lenient(spark, data), records)


def test_manifest_describes_every_file(spark, data):
    expected = [
        {
            "source": extract.name,
            "file_path": file["file_path"],
            "file_year": file["year"],
            "encoding": file["encoding"],
            "byte_count": len(file["content"]),
            "record_count": len(file["records"]),
            "missing_columns": ",".join(file["lacking"]),
            "extra_columns": ",".join(
                sorted({*file["header"]} - {*map(str.upper, extract.columns)})
            ),
        }
        for extract in (SCORECARD, DIRECTORY)
        for file in model.read_archived_files(data, extract)
    ]
    assert_same_rows(scans.extract_manifest(spark, data), expected)
