from collections import defaultdict

import numpy as np
import pytest

from quadrangle.plans.store_setup import create_tables
from quadrangle.reports import faculty, institutions, maps, repayment, trends, tuition
from tests.support.compare import (
    assert_same_rows,
    physical_plan,
    to_dicts,
    run_sql,
    to_sorted_tuples,
)
from tests.support.numeric import is_plausible_confidence_interval
from tests.support.odd_tables import write_tables

# Maps each report to its sort columns.
REPORTS = {
    institutions.institution_overview: [],
    institutions.institutions_by_control: ["control"],
    institutions.institutions_by_region: ["region"],
    institutions.admissions_and_students: ["adm_rate"],
    tuition.tuition_by_region_class: ["state", "carnegie_classification"],
    tuition.tuition_cube: [],
    repayment.best_loan_repayment: ["institution_name"],
    repayment.worst_loan_repayment: ["institution_name"],
    trends.tuition_repayment_trend: ["year"],
    trends.most_expensive_trend: ["year", "opeid"],
    trends.most_expensive_series: [],
    maps.geo_in_state_tuition: [],
    maps.geo_out_of_state_tuition: [],
    maps.tuition_map_grid: [],
    faculty.faculty_salary_trend: ["year", "institution_name"],
    faculty.faculty_salary_series: [],
}


def test_single_year_report_prunes_partitions_and_columns(spark, sample, target):
    create_tables(spark, sample, target)
    report_df = tuition.tuition_by_region_class(spark, target, year=2021)
    plan_lines = physical_plan(report_df).splitlines()
    (scan,) = [line for line in plan_lines if "FileScan" in line and "fee" in line]
    assert "= 2021)]" in scan.partition("PartitionFilters")[2] and "costt4" not in scan
    assert_same_rows(
        report_df, tuition.tuition_by_region_class(spark, sample, year=2021)
    )


def test_duplicate_keys_fan_out_joins_and_weight_aggregates(spark, tmp_path):
    key = {"opeid": 100, "year": 2020}
    rates = [(2019, 0.25), (2020, 0.75), (2020, 0.0)]
    folder = write_tables(
        tmp_path,
        {
            "institution": [{"unitid": 1, "opeid": 100, "instnm": "A", "control": 1}],
            "tuition": [
                key | {"tuition_id": i, "tuitionfee_in": i * 10_000} for i in range(2)
            ],
            "admission": [key | {"admission_id": i} for i in range(2)],
            "graduation": [key | {"graduation_id": i} for i in range(2)],
            "loan": [
                key | {"year": year, "dbrr5_fed_ug_rt": rate} for year, rate in rates
            ],
        },
    )
    assert (
        institutions.institution_overview(
            spark, folder, 2020, ["00000100", "100"]
        ).count()
        == 8
    )
    assert to_sorted_tuples(
        institutions.institutions_by_control(spark, folder, 2020)
    ) == [("Public", 2)]
    assert (
        to_sorted_tuples(institutions.institutions_by_region(spark, folder, 2020)) == []
    )
    assert repayment.best_loan_repayment(spark, folder, 2020).first()[:2] == ("A", 0.5)
    assert to_sorted_tuples(trends.tuition_repayment_trend(spark, folder)) == [
        (2020, 5000.0, 0.375)
    ]


def test_trend_avoids_join_explosion_on_hot_key(spark):
    hot_key_df = spark.range(1_000_000).selectExpr(
        "1L AS opeid", "2019 AS year", "int(id % 2) AS odd"
    )
    tables = {
        "tuition": hot_key_df.withColumnRenamed("odd", "tuitionfee_in"),
        "loan": hot_key_df.selectExpr("*", "odd / 2 AS dbrr5_fed_ug_rt"),
    }
    assert to_sorted_tuples(trends.tuition_repayment_trend(spark, tables)) == [
        (2019, 0.5, 0.25)
    ]


def test_map_sample_is_representative_and_deterministic(spark, data):
    size = 100
    query = """
        SELECT tuition_id, region, latitude::DOUBLE AS latitude, longitud::DOUBLE AS longitude,
            tuitionfee_in
        FROM tuition JOIN institution USING (opeid)
        WHERE year = 2019 AND latitude IS NOT NULL AND longitud IS NOT NULL"""
    points_by_region = defaultdict(list)
    for point in to_dicts(run_sql(data, query)):
        points_by_region[point["region"]].append(point)
    sample = to_dicts(maps.map_point_sample(spark, data, size=size))
    assert_same_rows(maps.map_point_sample(spark, data, size=size), sample)
    assert {row["region"] for row in sample} == set(points_by_region)
    for region, points in points_by_region.items():
        sampled = [row for row in sample if row["region"] == region]
        assert (
            len({row["tuition_id"] for row in sampled})
            == len(sampled)
            == min(size, len(points))
        )
        assert all(
            row.pop("weight") == len(points) / len(sampled) and row in points
            for row in sampled
        )
        for column in ("tuition_id", "tuitionfee_in"):
            all_values, sample_values = (
                np.array([row[column] or 0 for row in rows])
                for rows in (points, sampled)
            )
            assert (
                max(
                    abs((sample_values < x).mean() - (all_values < x).mean())
                    for x in all_values
                )
                <= 0.2
            )


def test_salary_confidence_bounds_fall_in_bootstrap_tails(spark, data):
    query = """
        SELECT instnm, year, list(avgfacsal) AS salaries
        FROM faculty JOIN institution USING (opeid)
        WHERE year IS NOT NULL AND avgfacsal IS NOT NULL GROUP BY ALL"""
    series = {
        (r["instnm"], r["year"]): r["salaries"] for r in to_dicts(run_sql(data, query))
    }
    bands = faculty.salary_confidence_bands(spark, data).collect()
    assert len(bands) == len(series)
    for name, year, observations, mean, low, high in bands:
        salaries = series[name, year]
        assert (observations, mean) == (len(salaries), pytest.approx(np.mean(salaries)))
        assert (
            is_plausible_confidence_interval(salaries, low, high)
            if observations > 1
            else low is high is None
        )
