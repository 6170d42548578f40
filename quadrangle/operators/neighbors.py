"""Exact k-nearest-neighbor search for low-dimensional data in ``O(n log n)``.

A k-d tree built from a bounded sample partitions the space into regions with equal point counts,
so a dense cluster gets many small regions. The first pass computes a search radius for each point
that is guaranteed to contain enough neighbors. The second replicates the point to every region
within that radius, usually just its own. Within a task, a local k-d tree narrows the search to a
few small blocks.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    ceil,
    col,
    collect_list,
    expr,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    when,
)

from quadrangle.operators.joins import lookup, disable_broadcast
from quadrangle.operators.ordering import top_k_per_group
from quadrangle.sources.scratch import materialize

# A leaf cell id, or (axis, coordinate, id, lower subtree, upper subtree). Point ids break ties.
SplitTree = int | tuple

_REGION_SIZE = 100_000
_SAMPLE_PER_REGION = 32
_MAX_SAMPLE = 2_000_000
_BLOCK_SIZE = 48
# Distances that are equal to this many decimals are ties, broken by the lower id.
_TIE_DECIMALS = 9
_TIE_MARGIN = 2 * 10.0**-_TIE_DECIMALS
_PAIR_SCHEMA = "id bigint, neighbor_id bigint, distance double"


def find_nearest_neighbors(
    points: DataFrame, coord_cols: Sequence[str], k: int, max_distance: float = math.inf
) -> DataFrame:
    """Return the ``k`` nearest neighbors of each point by Euclidean distance, excluding itself.

    ``points`` has a unique bigint ``id`` and the double columns ``coord_cols``; it is read more
    than once. The result has ``id``, ``neighbor_id``, ``distance`` and the 1-based rank ``place``.
    """
    coord_cols = list(coord_cols)
    points = points.select("id", *coord_cols)
    # Among points with identical coordinates, only the k + 1 lowest ids can be nearest neighbors.
    candidates = materialize(top_k_per_group(points, coord_cols, ["id"], k + 1))
    pairs = _search(candidates.drop("place"), coord_cols, k, max_distance)
    return _keep_k_nearest(pairs, k).unionByName(
        _find_colocated_neighbors(points, candidates, coord_cols, k)
    )


def knn_join(
    queries: DataFrame,
    points: DataFrame,
    coord_cols: Sequence[str],
    k: int,
    max_distance: float,
) -> DataFrame:
    """Like ``find_nearest_neighbors``, but find the ``k`` nearest ``points`` to each query."""
    coord_cols = list(coord_cols)
    queries, points = (df.select("id", *coord_cols) for df in (queries, points))
    candidates = materialize(
        top_k_per_group(points, coord_cols, ["id"], k).drop("place")
    )
    assign_regions = _build_region_partitioner(candidates, coord_cols, k)
    region_points = materialize(assign_regions(candidates))
    # Only tables with one row per region are broadcast; the sample bounds their size.
    non_empty_regions = broadcast(region_points.select("region").distinct())

    def find_neighbors(
        queries_pdf: pd.DataFrame, points_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        return (
            _find_neighbors_in_region(queries_pdf, points_pdf, coord_cols, k)
            .groupby("id")
            .head(k)
        )

    def search_regions(region_queries: DataFrame) -> DataFrame:
        """Search each region, salting the queries to bound group size in skewed regions."""
        region_queries = materialize(
            region_queries.join(non_empty_regions, "region", "left_semi")
        )
        salt_counts = region_queries.groupBy("region").agg(
            ceil(F.count("*") / _REGION_SIZE).alias("n")
        )
        query_salt = expr("pmod(xxhash64(id), n)")
        all_salts = expr("explode(sequence(0L, n - 1))")
        salted_queries, salted_points = (
            df.join(broadcast(salt_counts), "region").select(
                *df.columns, salt.alias("party")
            )
            for df, salt in ((region_queries, query_salt), (region_points, all_salts))
        )
        cogrouped = salted_queries.groupBy("region", "party").cogroup(
            salted_points.groupBy("region", "party")
        )
        return cogrouped.applyInPandas(find_neighbors, _PAIR_SCHEMA)

    local_pairs = search_regions(
        assign_regions(queries).withColumn("reach", lit(float(max_distance)))
    )
    radius = when(F.count("*") == k, F.max("distance") + _TIE_MARGIN).alias("reach")
    bounded_queries = queries.join(
        disable_broadcast(local_pairs.groupBy("id").agg(radius)), "id", "left"
    )
    bounded_queries = bounded_queries.withColumn(
        "reach", least("reach", lit(float(max_distance)))
    )
    return _keep_k_nearest(search_regions(assign_regions(bounded_queries)), k)


def _keep_k_nearest(pairs: DataFrame, k: int) -> DataFrame:
    return top_k_per_group(
        pairs, ["id"], [F.round("distance", _TIE_DECIMALS), "neighbor_id"], k
    )


def _find_colocated_neighbors(
    points: DataFrame, candidates: DataFrame, coord_cols: list[str], k: int
) -> DataFrame:
    """Return the neighbors of non-candidate points: the lowest ids with the same coordinates."""
    locations = candidates.groupBy(*coord_cols).agg(
        sort_array(collect_list("id")).alias("lowest")
    )
    return (
        lookup(
            points,
            locations.where(size("lowest") > k),
            coord_cols,
            "inner",
            row_key="id",
        )
        .where(col("id") > array_max("lowest"))
        .select("id", posexplode(F.slice("lowest", 1, k)))
        .selectExpr("id", "col AS neighbor_id", "0D AS distance", "pos + 1 AS place")
    )


def _search(
    points: DataFrame, coord_cols: list[str], k: int, max_distance: float
) -> DataFrame:
    """Return candidate pairs guaranteed to include each point's ``k`` nearest neighbors."""
    assign_regions = _build_region_partitioner(points, coord_cols, k)

    def add_search_radius(points_pdf: pd.DataFrame) -> pd.DataFrame:
        return points_pdf.assign(
            reach=_compute_search_radius(points_pdf, coord_cols, k, max_distance)
        )

    def find_neighbors(
        queries_pdf: pd.DataFrame, points_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        pairs = _find_neighbors_in_region(queries_pdf, points_pdf, coord_cols, k)
        return pairs[pairs["id"] != pairs["neighbor_id"]].groupby("id").head(k)

    assigned_points = assign_regions(points)
    schema = f"{assigned_points.schema.toDDL()}, reach double"
    region_points = materialize(
        assigned_points.groupBy("region").applyInPandas(add_search_radius, schema)
    )
    return (
        assign_regions(region_points.drop("region"))
        .groupBy("region")
        .cogroup(region_points.drop("reach").groupBy("region"))
        .applyInPandas(find_neighbors, _PAIR_SCHEMA)
    )


def _build_region_partitioner(
    points: DataFrame, coord_cols: list[str], k: int
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that assigns each row to the ``region`` of ``points`` that contains it.

    Rows with a ``reach`` column are replicated to every region within that search radius.
    """
    broadcast_tree = points.sparkSession.sparkContext.broadcast(
        _compute_region_splits(points, coord_cols, k)
    )

    def route_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            radii = batch["reach"].to_numpy() if "reach" in batch else None
            if cells := list(
                _iter_cells(broadcast_tree.value, batch, coord_cols, radii)
            ):
                cell_ids, indices = zip(*cells)
                region_ids = np.repeat(cell_ids, list(map(len, indices)))
                yield batch.iloc[np.concatenate(indices)].assign(region=region_ids)

    return lambda df: df.mapInPandas(
        route_batches, f"{df.schema.toDDL()}, region bigint"
    )


def _compute_region_splits(
    points: DataFrame, coord_cols: list[str], k: int
) -> SplitTree:
    """Compute region boundaries from a sample of at most about ``_MAX_SAMPLE`` points."""
    num_points = points.count()
    target_regions = max(
        points.sparkSession.sparkContext.defaultParallelism, num_points // _REGION_SIZE
    )
    samples_per_region = max(_SAMPLE_PER_REGION, k + 1)
    fraction = min(
        2 * target_regions * samples_per_region, _MAX_SAMPLE, num_points
    ) / max(num_points, 1)
    return _build_kd_tree(
        points.sample(fraction, seed=0).toArrow().to_pandas(),
        coord_cols,
        samples_per_region,
    )


def _build_kd_tree(
    points: pd.DataFrame, coord_cols: list[str], min_leaf_size: int
) -> SplitTree:
    """Split at the median of the widest axis while both halves keep ``min_leaf_size`` points."""
    ids = points["id"].to_numpy()
    coords = points[coord_cols].to_numpy()
    cell_ids = count()

    def split(indices: np.ndarray) -> SplitTree:
        if len(indices) < 2 * min_leaf_size:
            return next(cell_ids)
        axis = int(np.ptp(coords[indices], axis=0).argmax())
        lower, upper = np.array_split(
            indices[np.lexsort((ids[indices], coords[indices, axis]))], 2
        )
        split_point = float(coords[upper[0], axis]), int(ids[upper[0]])
        return axis, *split_point, split(lower), split(upper)

    return split(np.arange(len(points)))


def _iter_cells(
    tree: SplitTree,
    points: pd.DataFrame,
    coord_cols: list[str],
    radii: np.ndarray | None = None,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each cell id with the indices of the points in it or, given ``radii``, in range of it.

    The caller may shrink ``radii`` in place between cells to prune those that fall out of range.
    """
    ids = points["id"].to_numpy()
    coords = points[coord_cols].to_numpy()
    stack = [(tree, np.arange(len(points)))]
    while stack:
        node, indices = stack.pop()
        if not len(indices):
            continue
        if isinstance(node, int):
            yield node, indices
            continue
        axis, split_value, split_id, lower, upper = node
        offset = coords[indices, axis] - split_value
        if radii is None:
            in_lower = (offset < 0) | ((offset == 0) & (ids[indices] < split_id))
            in_upper = ~in_lower
        else:
            in_lower = offset <= radii[indices]
            in_upper = -offset <= radii[indices]
        stack += [(lower, indices[in_lower]), (upper, indices[in_upper])]


def _compute_pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance matrix between the ``left`` and ``right`` points."""
    return np.sqrt(sum(np.subtract.outer(a, b) ** 2 for a, b in zip(left.T, right.T)))


def _compute_distances_to_bbox(points: np.ndarray, block: np.ndarray) -> np.ndarray:
    """Return the distance from each point to the bounding box of ``block``."""
    return np.linalg.norm(
        points - points.clip(block.min(axis=0), block.max(axis=0)), axis=1
    )


def _compute_knn_cutoff(distances: np.ndarray, k: int) -> np.ndarray:
    """Return a radius per row that covers ``k + 1`` points (so ``k`` others) and their ties."""
    return np.partition(distances, k)[:, k] + _TIE_MARGIN


def _compute_search_radius(
    points: pd.DataFrame, coord_cols: list[str], k: int, max_distance: float
) -> np.ndarray:
    """Return a radius per point that contains ``k`` other points, capped at ``max_distance``."""
    coords = points[coord_cols].to_numpy()
    radii = np.full(len(points), np.inf)
    tree = _build_kd_tree(points, coord_cols, max(_BLOCK_SIZE, k + 1))
    for _, indices in _iter_cells(tree, points, coord_cols):
        if len(indices) > k:
            radii[indices] = _compute_knn_cutoff(
                _compute_pairwise_distances(coords[indices], coords[indices]), k
            )
    return np.minimum(radii, max_distance)


def _find_neighbors_in_region(
    queries: pd.DataFrame, points: pd.DataFrame, coord_cols: list[str], k: int
) -> pd.DataFrame:
    """Return at least the ``k + 1`` nearest points to each query, limited to its search radius."""
    tree = _build_kd_tree(points, coord_cols, _BLOCK_SIZE)
    block_indices = dict(_iter_cells(tree, points, coord_cols))
    query_ids = queries["id"].to_numpy()
    query_coords = queries[coord_cols].to_numpy()
    point_ids = points["id"].to_numpy()
    point_coords = points[coord_cols].to_numpy()
    radii = queries["reach"].to_numpy(copy=True)

    matches = []
    for block_id, indices in _iter_cells(tree, queries, coord_cols, radii):
        block_coords = point_coords[block_indices[block_id]]
        indices = indices[
            _compute_distances_to_bbox(query_coords[indices], block_coords)
            <= radii[indices] + _TIE_MARGIN
        ]
        distances = _compute_pairwise_distances(query_coords[indices], block_coords)
        can_shrink = (distances <= radii[indices, None]).sum(axis=1) > k + 1
        if can_shrink.any():
            shrink_indices = indices[can_shrink]
            radii[shrink_indices] = np.minimum(
                radii[shrink_indices], _compute_knn_cutoff(distances[can_shrink], k)
            )
        query_idx, point_idx = np.nonzero(distances <= radii[indices, None])
        neighbor_ids = point_ids[block_indices[block_id][point_idx]]
        matches.append(
            (
                query_ids[indices[query_idx]],
                neighbor_ids,
                distances[query_idx, point_idx],
            )
        )
    ids, neighbor_ids, distances = map(np.concatenate, zip(*matches))
    order = np.lexsort((neighbor_ids, distances.round(_TIE_DECIMALS), ids))
    return pd.DataFrame(
        {"id": ids, "neighbor_id": neighbor_ids, "distance": distances}
    ).iloc[order]
