from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import expr

from quadrangle.analytics import estimates, figures, outcomes, peers, prices, rankings
from quadrangle.definitions import load_sql_definition
from quadrangle.operators.clustering import k_means
from quadrangle.sources.store import Store
from tests.support import model
from tests.support.compare import (
    assert_matches_reference_sql,
    assert_same_rows,
    to_dicts,
    run_sql,
    to_sorted_tuples,
)
from tests.support.numeric import brute_force_neighbors, k_means_cost, squared_distances

EXACT_JOBS = [
    figures.institution_year_panel,
    prices.tuition_yearly_change,
    prices.tuition_forecast,
    rankings.repayment_leaders_by_region,
    rankings.faculty_salary_peer_rank,
    outcomes.earnings_by_selectivity,
    outcomes.measure_correlations,
    peers.nearest_institutions,
]
REPAYMENT_RATE_COLUMN = "dbrr5_fed_ug_rt"


@pytest.mark.parametrize("analysis", EXACT_JOBS)
def test_exact_analysis_matches_reference_sql(spark, data, analysis):
    assert_matches_reference_sql(analysis(spark, data), data, analysis.__name__)


def get_complete_panel_rows(folder, measures):
    """Return the measure values for each (opeid, year) that has all of ``measures``."""
    panel = defaultdict(dict)
    for row in to_dicts(run_sql(folder, load_sql_definition("yearly_figures"))):
        panel[row["opeid"], row["year"]][row["measure"]] = row["figure"]
    return {
        key: values for key, values in panel.items() if values.keys() >= set(measures)
    }


def build_feature_matrix(folder):
    unitid_by_opeid = {
        row["opeid"]: row["unitid"] for row in model.read_table(folder, "institution")
    }
    panel = get_complete_panel_rows(folder, peers.PROFILE_COLUMNS)
    latest = {
        unitid: panel[o, 2022]
        for o, unitid in unitid_by_opeid.items()
        if (o, 2022) in panel
    }
    ids = sorted(latest)
    values = np.array(
        [
            [latest[unitid][measure] for measure in peers.PROFILE_COLUMNS]
            for unitid in ids
        ]
    )
    if ids:
        stddevs = values.std(axis=0)
        values = (values - values.mean(axis=0)) / np.where(stddevs > 0, stddevs, np.inf)
    return np.array(ids), values


def test_similar_institutions_match_brute_force_neighbors(spark, data):
    neighbors_df = peers.similar_institutions(spark, data).toDF(
        "id", "neighbor_id", "place", "distance"
    )
    assert_same_rows(
        neighbors_df, brute_force_neighbors(*build_feature_matrix(data), k=10)
    )


def test_peer_group_clusters_converge_with_low_cost(spark, data):
    ids, points = build_feature_matrix(data)
    rows = to_sorted_tuples(peers.peer_group_clusters(spark, data))
    assert [unitid for unitid, _, _ in rows] == list(ids)
    if rows:
        _, labels, distances = map(np.array, zip(*rows))
        k = min(8, len(np.unique(points, axis=0)))
        assert set(labels) == set(range(k))
        sq_distances = squared_distances(
            points, np.array([points[labels == c].mean(axis=0) for c in range(k)])
        )
        assert distances**2 == pytest.approx(sq_distances[np.arange(len(rows)), labels])
        assert (sq_distances.argmin(axis=1) == labels).mean() >= 0.98
        assert (distances**2).sum() <= 1.25 * min(
            k_means_cost(points, k, s) for s in range(10)
        )


def test_peer_group_clusters_are_independent_of_partitioning(spark, sample):
    repartitioned = {
        name: df.repartition(5) for name, df in Store.open(spark, sample).items()
    }
    expected_df = peers.peer_group_clusters(spark, sample)
    assert_same_rows(peers.peer_group_clusters(spark, repartitioned), expected_df)


@pytest.mark.parametrize(("spots", "clusters"), [(1, 1), (3, 3), (9, 8)])
def test_k_means_has_no_empty_clusters_when_most_points_are_identical(
    spark, spots, clusters
):
    points_df = spark.range(600).selectExpr(
        "id", f"if(id < {spots}, pow(id, 8), 0) AS x"
    )
    clustered_df = k_means(points_df, ["x"], "id", 8)
    assert to_sorted_tuples(clustered_df.select("cluster").distinct()) == [
        (c,) for c in range(clusters)
    ]


def test_earnings_regression_matches_least_squares_fit_on_prior_years(spark, data):
    features = outcomes.EARNINGS_FEATURES
    label = outcomes.EARNINGS_COLUMN
    panel = get_complete_panel_rows(data, features)

    def build_design_row(values):
        return [1, *(values[feature] for feature in features)]

    training_rows = [
        values for (_, year), values in panel.items() if year < 2022 and label in values
    ]
    design_matrix = np.array(
        [build_design_row(values) for values in training_rows]
    ).reshape(-1, 4)
    scale = design_matrix.max(axis=0, initial=1)
    weights = (
        np.linalg.lstsq(
            design_matrix / scale, [values[label] for values in training_rows]
        )[0]
        / scale
    )
    expected = [
        {
            "opeid": opeid,
            "actual_earnings": values.get(label),
            "predicted_earnings": float(build_design_row(values) @ weights),
        }
        for (opeid, year), values in panel.items()
        if year == 2022
    ]
    assert_same_rows(outcomes.earnings_regression(spark, data), expected)


def test_imputed_rates_cover_expected_rows_and_stay_in_training_range(spark, data):
    loans = model.read_table(data, "loan")
    labeled_loans = [
        loan
        for loan in loans
        if (loan[REPAYMENT_RATE_COLUMN] or 0) > 0 and loan["year"] is not None
    ]
    training_rates = [
        loan[REPAYMENT_RATE_COLUMN] for loan in labeled_loans if loan["year"] < 2022
    ]
    expected_roles = {
        loan["loan_id"]: "imputed"
        for loan in loans
        if loan[REPAYMENT_RATE_COLUMN] is None
    }
    expected_roles |= {
        loan["loan_id"]: "held_out" for loan in labeled_loans if loan["year"] == 2022
    }
    rows = outcomes.impute_missing_repayment(spark, data).collect()
    assert sorted((row.loan_id, row.role) for row in rows) == sorted(
        expected_roles.items()
    )
    assert all(
        min(training_rates) <= row.estimated_rate <= max(training_rates) for row in rows
    )


def test_imputation_beats_group_mean_baseline_without_holdout_leakage(spark, sample):
    baseline_query = f"""
        WITH known AS (FROM loan LEFT JOIN institution USING (opeid) WHERE {REPAYMENT_RATE_COLUMN} > 0)
        SELECT sqrt(avg(pow({REPAYMENT_RATE_COLUMN} - mean, 2)))
        FROM (
            SELECT *, avg({REPAYMENT_RATE_COLUMN}) FILTER (year < 2022) OVER (PARTITION BY control) AS mean
            FROM known)
        WHERE year = 2022"""
    imputed_df = outcomes.impute_missing_repayment(spark, sample)
    rmse = imputed_df.selectExpr(
        "sqrt(avg(pow(actual_rate - estimated_rate, 2)))"
    ).first()[0]
    assert rmse < 0.8 * run_sql(sample, baseline_query)[0][0].as_py()

    tables = dict(Store.open(spark, sample))
    tables["loan"] = tables["loan"].withColumn(
        REPAYMENT_RATE_COLUMN,
        expr(f"if(year = 2022, 0.5, 1) * {REPAYMENT_RATE_COLUMN}"),
    )
    perturbed_df = outcomes.impute_missing_repayment(spark, tables)
    assert_same_rows(perturbed_df.drop("actual_rate"), imputed_df.drop("actual_rate"))


def test_approx_quantiles_are_within_rank_error_bound(spark, data):
    query = """
        SELECT year, control, list(tuitionfee_in ORDER BY tuitionfee_in) AS fees
        FROM tuition LEFT JOIN institution USING (opeid) WHERE tuitionfee_in > 0 GROUP BY ALL"""
    fees_by_group = {
        (r["year"], r["control"]): r["fees"] for r in to_dicts(run_sql(data, query))
    }
    rows = estimates.approx_tuition_quantiles(spark, data).collect()
    assert len({row[:3] for row in rows}) == len(rows) == 5 * len(fees_by_group)
    for year, control, percentile, count, value in rows:
        fees = fees_by_group[year, control]
        rank_errors = [
            abs(rank - count * percentile / 100)
            for rank, fee in enumerate(fees, 1)
            if fee == value
        ]
        assert count == len(fees) and min(rank_errors) <= 0.001 * count + 1


def test_approx_distinct_counts_are_exact_at_low_cardinality(spark, data):
    query = """
        SELECT region, year, count(*) AS tuition_rows, count(DISTINCT opeid) AS approx_opeids
        FROM tuition LEFT JOIN institution USING (opeid)
        WHERE opeid IS NOT NULL AND year IS NOT NULL GROUP BY region, ROLLUP (year)"""
    assert_same_rows(
        estimates.approx_distinct_institutions(spark, data), run_sql(data, query)
    )


def test_high_cardinality_distinct_counts_are_within_tolerance_and_ignore_duplicates(
    spark,
):
    def estimate_counts(tuition_df):
        institution_df = spark.range(0).selectExpr("id AS opeid", "0 AS region")
        tables = {"tuition": tuition_df, "institution": institution_df}
        counts_df = estimates.approx_distinct_institutions(spark, tables)
        return dict(counts_df.select("year", "approx_opeids").collect())

    tuition_df = spark.range(300_000).selectExpr(
        "id % 150001 AS opeid", "int(id % 2) AS year"
    )
    baseline_counts = estimate_counts(tuition_df)
    assert baseline_counts == pytest.approx(
        {0: 150_000, 1: 150_000, None: 150_001}, rel=0.05
    )
    assert (
        estimate_counts(
            tuition_df.union(tuition_df.filter("opeid < 9999")).repartition(5)
        )
        == baseline_counts
    )


@pytest.mark.parametrize(("seed", "count"), [(5, 800), (8, 800), (8, 12_000)])
def test_k_means_avoids_local_optima_on_small_and_large_inputs(spark, seed, count):
    rng = np.random.default_rng(seed)
    centers = rng.normal(size=(8, 4)) * 3
    points = centers[rng.choice(8, count)] + rng.normal(size=(count, 4)) * 0.7
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    points_df = spark.createDataFrame(
        [(i, *p) for i, p in enumerate(points.tolist())], ["id", *"abcd"]
    )
    (cost,) = (
        k_means(points_df, list("abcd"), "id", 8)
        .selectExpr("sum(distance * distance)")
        .first()
    )
    assert cost <= 1.02 * min(
        k_means_cost(points, 8, init_seed) for init_seed in range(10)
    )
