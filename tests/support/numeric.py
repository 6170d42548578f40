"""Brute-force reference implementations of the numeric operators."""

import math

import numpy as np


def brute_force_neighbors(ids, coordinates, k, max_distance=math.inf) -> list[dict]:
    pairs = []
    for point_id, point in zip(ids, coordinates):
        distances = np.sqrt(((coordinates - point) ** 2).sum(axis=1))
        order = np.lexsort((ids, distances.round(9)))
        nearest = order[(ids[order] != point_id) & (distances[order] <= max_distance)][
            :k
        ]
        pairs += [
            dict(
                id=int(point_id),
                neighbor_id=int(ids[i]),
                distance=float(distances[i]),
                place=rank,
            )
            for rank, i in enumerate(nearest, start=1)
        ]
    return pairs


def squared_distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centers[None]) ** 2).sum(axis=2)


def k_means_cost(points: np.ndarray, k: int, seed: int) -> float:
    """Run k-means to convergence from random centers and return the sum of squared distances."""
    centers = np.random.default_rng(seed).choice(points, k, replace=False)
    while True:
        labels = squared_distances(points, centers).argmin(axis=1)
        new_centers = np.array(
            [points[labels == cluster].mean(axis=0) for cluster in np.unique(labels)]
        )
        if np.array_equal(new_centers, centers):
            return squared_distances(points, centers).min(axis=1).sum()
        centers = new_centers


def is_plausible_confidence_interval(values, low: float, high: float) -> bool:
    """Check that both bounds lie in the tails of a much larger bootstrap of the mean."""
    distinct, counts = np.unique(values, return_counts=True)
    resample_counts = np.random.default_rng(1).multinomial(
        len(values), counts / len(values), 8000
    )
    means = resample_counts @ distinct / len(values)
    low_min, low_max, high_min, high_max = np.quantile(
        means, [0.005, 0.06, 0.94, 0.995], method="inverted_cdf"
    )
    tolerance = 1e-12 * np.abs(distinct).max()
    return (
        low_min - tolerance <= low <= low_max + tolerance
        and high_min - tolerance <= high <= high_max + tolerance
    )
