"""K-means clustering with an initial search whose cost is independent of the table size.

One pass samples a weighted coreset (Bachem et al., "Scalable k-Means Clustering via Lightweight
Coresets", 2018). Ten restarts run to convergence on the coreset, swapping centers to escape local
optima. All ten are then refined together on the full dataset, with one aggregation per iteration,
until they converge again.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    array_position,
    avg,
    col,
    desc,
    expr,
    lit,
    pmod,
    sqrt,
    xxhash64,
)

Point = tuple[float, ...]

_NUM_RESTARTS = 10
_CORESET_SIZE = 4000
# Stop a restart after this many consecutive swaps fail to reduce its cost.
_MAX_FAILED_SWAPS = 4
# A run has converged once an iteration reduces its cost by less than this fraction.
_TOLERANCE = 5e-4
# Maximum fraction of points that may end up closer to another cluster's mean than to their own.
_CENTER_SHIFT_TOLERANCE = 0.01


def k_means(
    points: DataFrame,
    feature_cols: Sequence[str],
    row_key: str,
    k: int,
    *,
    seed: int = 0,
) -> DataFrame:
    """Add each standardized point's zero-based ``cluster`` and ``distance`` to the cluster mean.

    Produces ``k`` clusters, or one per distinct point if there are fewer than ``k``. The best run
    is refined further: empty clusters are reseeded at the point farthest from any center, and
    centers are updated until nearly all points are closest to their own cluster's mean. ``points``
    is scanned many times.
    """
    features = points.select(*feature_cols)
    centers = sorted(map(tuple, features.distinct().take(k + 1)))
    if not centers:
        return points.selectExpr("*", "0 AS cluster", "0D AS distance")
    n_clusters = min(k, len(centers))
    if len(centers) > k:
        coreset, weights = _sample_coreset(points, feature_cols, row_key, seed)
        centers = _select_best_run(features, search_centers(coreset, weights, k, seed))

    while True:
        cluster = _get_nearest_center_index(
            _compute_squared_distances(feature_cols, centers)
        )
        means = [
            row[1:]
            for row in sorted(features.groupBy(cluster).avg(*feature_cols).collect())
        ]
        sq_distances = _compute_squared_distances(feature_cols, means)
        if len(means) < n_clusters:
            means.append(
                tuple(
                    features.orderBy(
                        array_min(sq_distances).desc(), *feature_cols
                    ).first()
                )
            )
        elif (
            points.agg(
                avg((cluster != _get_nearest_center_index(sq_distances)).cast("int"))
            ).first()[0]
            <= _CENTER_SHIFT_TOLERANCE
        ):
            return points.withColumns(
                {"cluster": cluster, "distance": sqrt(sq_distances[cluster])}
            )
        centers = means


def search_centers(
    points: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> np.ndarray:
    """Run weighted k-means on in-memory points and return the ``k`` centers of each restart."""
    rng = np.random.default_rng(seed)

    def add_center(centers: np.ndarray) -> np.ndarray:
        sampling_weights = (
            weights * _find_nearest_centers(points, centers)[1]
            if len(centers)
            else weights
        )
        sampling_weights = sampling_weights if sampling_weights.any() else weights
        return np.vstack(
            [centers, rng.choice(points, p=sampling_weights / sampling_weights.sum())]
        )

    def run_lloyd(centers: np.ndarray) -> tuple[float, np.ndarray]:
        prev_cost = np.inf
        while True:
            totals = _compute_cluster_totals(points, weights, centers)
            if (cost := totals[:, -1].sum()) >= prev_cost * (1 - _TOLERANCE):
                return cost, centers
            prev_cost = cost
            centers = _update_centers(centers, totals)

    def run_restart() -> np.ndarray:
        centers, failed_swaps = points[:0], 0
        while len(centers) < k:
            centers = add_center(centers)
        cost, centers = run_lloyd(centers)
        while failed_swaps < _MAX_FAILED_SWAPS:
            # Add a center to split a high-cost cluster, then drop the one that is cheapest to remove.
            expanded = add_center(centers)
            candidates = (np.delete(expanded, i, axis=0) for i in range(k))
            swap_result = run_lloyd(
                min(
                    candidates,
                    key=lambda candidate: weights
                    @ _find_nearest_centers(points, candidate)[1],
                )
            )
            failed_swaps += 1
            if swap_result[0] < cost * (1 - _TOLERANCE):
                (cost, centers), failed_swaps = swap_result, 0
        return centers

    return np.stack([run_restart() for _ in range(_NUM_RESTARTS)])


def _sample_coreset(
    points: DataFrame, feature_cols: Sequence[str], row_key: str, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a priority sample biased toward outliers, and weights that correct for the bias."""
    importance = 1 + sum(col(name) ** 2 for name in feature_cols) / len(feature_cols)
    uniform = (pmod(xxhash64(row_key, lit(seed)), lit(2**53)) + 1) / 2**53
    prioritized = points.select(
        *feature_cols, importance, (importance / uniform).alias("_priority")
    )
    sample = np.array(
        prioritized.orderBy(desc("_priority")).take(_CORESET_SIZE + 1), float
    ).round(9)
    sample, threshold = sample[:_CORESET_SIZE], sample[_CORESET_SIZE:, -1].sum()
    return sample[:, :-2], np.maximum(1, threshold / sample[:, -2])


def _select_best_run(features: DataFrame, runs: np.ndarray) -> list[Point]:
    prev_costs = np.full(len(runs), np.inf)
    while True:
        totals = _aggregate_run_totals(features, runs)
        costs = totals[..., -1].sum(axis=1)
        if (costs >= prev_costs * (1 - _TOLERANCE)).all():
            # Floating-point sums depend on task completion order, so treat near-equal costs as ties.
            best = np.flatnonzero(costs <= costs.min() * (1 + 1e-9))[0]
            return sorted(map(tuple, runs[best].tolist()))
        prev_costs = costs
        runs = _update_centers(runs, totals)


def _aggregate_run_totals(features: DataFrame, runs: np.ndarray) -> np.ndarray:
    shape = (*runs.shape[:2], runs.shape[2] + 2)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape)
        for batch in batches:
            points = np.column_stack([column.to_numpy() for column in batch.columns])
            totals += [
                _compute_cluster_totals(points, np.ones(len(points)), run)
                for run in runs
            ]
        yield pa.record_batch({"cell": np.arange(totals.size), "total": totals.ravel()})

    cell_totals = (
        features.mapInArrow(aggregate_partition, "cell long, total double")
        .groupBy("cell")
        .sum("total")
    )
    return cell_totals.toArrow().sort_by("cell")[1].to_numpy().reshape(shape)


def _find_nearest_centers(
    points: np.ndarray, centers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest center and the squared distance to it."""
    sq_distances = sum(
        np.subtract.outer(center_coords, point_coords) ** 2
        for center_coords, point_coords in zip(centers.T, points.T)
    )
    return sq_distances.argmin(axis=0), sq_distances.min(axis=0)


def _compute_cluster_totals(
    points: np.ndarray, weights: np.ndarray, centers: np.ndarray
) -> np.ndarray:
    """Return one row per center: weighted coordinate sums, total weight and total cost."""
    labels, sq_distances = _find_nearest_centers(points, centers)
    sums = [
        np.bincount(labels, weights * x, len(centers))
        for x in (*points.T, 1, sq_distances)
    ]
    return np.column_stack(sums)


def _update_centers(centers: np.ndarray, totals: np.ndarray) -> np.ndarray:
    cluster_weights = totals[..., -2:-1]
    return np.divide(
        totals[..., :-2], cluster_weights, out=centers.copy(), where=cluster_weights > 0
    )


def _compute_squared_distances(
    feature_cols: Sequence[str], centers: Sequence[Point]
) -> Column:
    """Return an array column of each point's squared distance to every center."""
    distance_exprs = (
        " + ".join(
            f"pow({name} - {coord!r}D, 2)" for name, coord in zip(feature_cols, center)
        )
        for center in centers
    )
    return expr(f"array({', '.join(distance_exprs)})")


def _get_nearest_center_index(sq_distances: Column) -> Column:
    return (array_position(sq_distances, array_min(sq_distances)) - 1).cast("int")
