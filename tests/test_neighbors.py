import math

import numpy as np
import pandas as pd
import pytest

from quadrangle.operators.neighbors import knn_join, find_nearest_neighbors
from tests.support.compare import assert_same_rows
from tests.support.numeric import brute_force_neighbors

AXES = ["x", "y", "z"]


def generate_skewed_points():
    """Return IDs and coordinates with duplicates, a dense cluster, distance ties and outliers."""
    rng = np.random.default_rng(0)
    groups = [
        np.full((500, 3), 0.5),
        rng.normal(3, 0.001, (400, 3)),
        rng.integers(0, 6, (400, 3)),
        rng.normal(0, 3, (190, 3)),
        rng.normal(0, 1000, (10, 3)),
    ]
    return rng.permutation(1500) + 2**62, np.concatenate(groups)


def make_points_df(spark, ids, coordinates):
    return spark.createDataFrame(pd.DataFrame(coordinates, columns=AXES).assign(id=ids))


@pytest.mark.parametrize(("k", "max_distance"), [(10, math.inf), (5, 1.0)])
def test_nearest_neighbors_match_brute_force(spark, large_scale, k, max_distance):
    ids, coordinates = generate_skewed_points()
    result_df = find_nearest_neighbors(
        make_points_df(spark, ids, coordinates), AXES, k, max_distance
    )
    assert_same_rows(
        result_df, brute_force_neighbors(ids, coordinates, k, max_distance)
    )


@pytest.mark.parametrize("count", [1, 3])
def test_returns_all_other_points_when_k_exceeds_point_count(spark, count):
    ids = np.arange(count)
    coordinates = np.eye(3)[:count]
    result_df = find_nearest_neighbors(make_points_df(spark, ids, coordinates), AXES, 5)
    assert_same_rows(result_df, brute_force_neighbors(ids, coordinates, 5))


def test_knn_join_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    queries = rng.normal(size=(150, 2)).round(1)
    points = rng.normal(size=(400, 2)).round(1)
    dfs = [
        spark.createDataFrame(
            [(i, *p) for i, p in enumerate(coords.tolist())], ["id", "x", "y"]
        )
        for coords in (queries, points)
    ]
    expected = []
    for query_id, query in enumerate(queries):
        distances = np.linalg.norm(points - query, axis=1).round(9)
        nearest = np.argsort(distances, kind="stable")[:2].tolist()
        expected += [
            {"id": query_id, "neighbor_id": i} for i in nearest if distances[i] <= 0.25
        ]
    result_df = knn_join(*dfs, ["x", "y"], 2, 0.25)
    assert_same_rows(result_df.select("id", "neighbor_id"), expected)
