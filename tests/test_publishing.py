from collections import defaultdict

import pytest

from quadrangle.definitions import load_sql_definition
from quadrangle.plans.dashboard import (
    dashboard_refresh,
    publish_chart_series,
    read_report,
)
from quadrangle.schema import FACT_MEASURES, id_column
from quadrangle.sources.store import Store
from tests.support.compare import (
    assert_matches_reference_sql,
    to_dicts,
    run_sql,
    to_sorted_tuples,
)
from tests.support.numeric import is_plausible_confidence_interval


def test_dashboard_refresh_overwrites_previous_output(
    spark, sample, odd_folder, target
):
    dashboard_refresh(spark, odd_folder, target, years=[1999, 2019])
    assert_matches_reference_sql(
        dashboard_refresh(spark, sample, target), sample, "dashboard_refresh"
    )
    assert read_report(spark, target, "institutions_by_region", 1999).isEmpty()
    with pytest.raises(ValueError, match="per year"):
        read_report(spark, target, "institutions_by_region")


def test_publishes_chart_series_with_intervals_and_preserves_other_reports(
    spark, data, target
):
    Store.open(spark, target).write(
        append={"other": spark.range(2), "chart_series": spark.range(2)}
    ).publish()
    values_by_key = defaultdict(list)
    for report, series, column in (
        ("most_expensive_trend", "in_state_tuition", "in_state_tuition"),
        ("most_expensive_trend", "loan_repayment_rate", "loan_repayment_rate"),
        ("faculty_salary_trend", "faculty_salary", "avg_faculty_salary"),
    ):
        for row in to_dicts(run_sql(data, load_sql_definition(report))):
            if None not in (row["institution_name"], row["year"], row[column]):
                values_by_key[series, row["institution_name"], row["year"]].append(
                    row[column]
                )

    points = to_sorted_tuples(publish_chart_series(spark, data, target))
    assert [point[:3] for point in points] == sorted(values_by_key)
    for *key, count, mean, low, high in points:
        values = values_by_key[tuple(key)]
        assert (count, mean) == (len(values), pytest.approx(sum(values) / len(values)))
        assert (
            is_plausible_confidence_interval(values, low, high)
            if count > 1
            else (low, high) == (None, None)
        )
    assert read_report(spark, target, "other").count() == 2
