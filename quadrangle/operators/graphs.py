"""Connected components and pointer jumping in a logarithmic number of iterations."""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, greatest, least

from quadrangle.operators.joins import lookup
from quadrangle.sources.scratch import materialize

# Two million edges at Spark's default Arrow batch size.
_BATCHES_IN_MEMORY = 200


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``component``, the minimum connected id.

    The minimum node of each component is omitted from the output. Edges are redirected toward lower
    ids until every component is a star, using union-find within partitions and the large-star and
    small-star operations across partitions (Kiveris et al., "Connected Components in MapReduce and
    Beyond", 2014).
    """
    oriented_edges = edges.select(
        greatest(*edges.columns).alias("high"), least(*edges.columns).alias("low")
    ).where("high <> low")
    while True:
        # Range partitioning colocates adjacent edges but still splits those of a high-degree node.
        partitioned = oriented_edges.distinct().repartitionByRange("low", "high")
        oriented_edges = materialize(
            partitioned.mapInPandas(_contract_edges, "high bigint, low bigint")
        )
        if _is_star_forest(oriented_edges):
            return oriented_edges.toDF("node", "component")
        oriented_edges = _small_star(materialize(_large_star(oriented_edges)))


def _contract_edges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Replace a partition's edges with equivalent stars, working in chunks to bound memory use."""
    batches = iter(batches)
    while edge_arrays := [
        batch.to_numpy() for batch in islice(batches, _BATCHES_IN_MEMORY)
    ]:
        yield _to_star_edges(np.concatenate(edge_arrays))


def _to_star_edges(edges: np.ndarray) -> pd.DataFrame:
    """Connect each node directly to the minimum node reachable through the given edges."""
    nodes, endpoint_indices = np.unique(edges, return_inverse=True)
    roots = union_sets(np.arange(len(nodes)), endpoint_indices.reshape(-1, 2))
    star_edges = pd.DataFrame({"high": nodes, "low": nodes[roots]})
    return star_edges[star_edges["high"] != star_edges["low"]]


def union_sets(roots: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Union the sets of each pair and return the updated ``roots`` (each item's minimum set member)."""
    while True:
        pairs = roots[pairs]
        pairs = pairs[pairs[:, 0] != pairs[:, 1]]
        if not len(pairs):
            return roots
        np.minimum.at(roots, pairs.max(axis=1), pairs.min(axis=1))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, high, low, low, high) AS (node, neighbor)")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if every node with a lower neighbor has exactly one edge."""
    node_stats = (
        _symmetrize_edges(edges).groupBy("node").agg(F.min("neighbor"), count("*"))
    )
    return (
        node_stats.toDF("node", "lowest", "links")
        .where("lowest < node AND links > 1")
        .isEmpty()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher neighbors to the minimum of the node and its neighbors."""
    min_neighbors = edges.groupBy("high").agg(F.min("low")).toDF("low", "lowest")
    joined = lookup(edges, min_neighbors, "low", row_key="high")
    return joined.select("high", coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbors to the minimum among them."""
    min_neighbors = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    joined = lookup(edges, min_neighbors, "high", row_key="low")
    return joined.selectExpr("if(low = lowest, high, low) AS high", "lowest AS low")


def find_terminal_nodes(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its terminal node ``end`` and the number of ``hops`` to reach it.

    ``edges`` has two columns: distinct nodes and their successors. ``end`` and ``hops`` are null
    for paths that enter a cycle. Each iteration doubles the distance covered. If no path terminates
    in an iteration, the remaining paths never will.
    """
    paths = edges.toDF("node", "end").selectExpr("*", "1L AS hops", "false AS ended")
    n_unfinished = None
    while True:
        successor_paths = paths.toDF("end", "onward_end", "onward_hops", "onward_ended")
        extended = lookup(
            paths.where("NOT ended"), successor_paths, "end", row_key="node"
        ).selectExpr(
            "node",
            "coalesce(onward_end, end) AS end",
            "hops + coalesce(onward_hops, 0) AS hops",
            "coalesce(onward_ended, true) AS ended",
        )
        paths = materialize(paths.where("ended").union(extended))
        prev_n_unfinished = n_unfinished
        n_unfinished = paths.where("NOT ended").count()
        if n_unfinished in (0, prev_n_unfinished):
            return paths.selectExpr(
                "node", "if(ended, end, NULL) AS end", "if(ended, hops, NULL) AS hops"
            )
