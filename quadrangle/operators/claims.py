"""Greedy bipartite matching: resolve claims on two unique keys as if processed sequentially."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, min_by

from quadrangle.operators.graphs import connected_components
from quadrangle.operators.joins import lookup
from quadrangle.operators.ordering import add_global_position
from quadrangle.operators.unions import union_by_name
from quadrangle.sources.scratch import materialize, materialize_with_count


def resolve_claims_in_order(
    claims: DataFrame,
    keys: tuple[str, str],
    order_col: str,
    replay_size: int = 1_000_000,
) -> DataFrame:
    """Return the claims granted when each, in ``order_col`` order, acquires its keys if both are free.

    A rejected claim reserves nothing, so a claim's outcome can depend on a chain of earlier claims.
    Each pass grants the claims that are earliest for both of their keys, which usually resolves
    nearly all of them. If most are still pending after a pass, they form long dependency chains.
    These chains are identified and sorted once, then replayed in parallel, ``replay_size`` claims
    per chain at a time. Both strategies are exact.
    """
    pending, n_pending = materialize_with_count(
        claims.groupBy(*keys).agg(F.min(order_col).alias(order_col))
    )
    granted = [pending.limit(0)]
    while prev_n_pending := n_pending:
        granted.append(
            materialize(_get_earliest_for_both_keys(pending, keys, order_col))
        )
        pending, n_pending = materialize_with_count(
            _filter_unblocked_claims(pending, granted[-1], keys, order_col)
        )
        if n_pending > prev_n_pending / 2:
            return union_by_name(
                [
                    *granted,
                    _resolve_chains_sequentially(pending, keys, order_col, replay_size),
                ]
            )
    return union_by_name(granted)


def _filter_unblocked_claims(
    claims: DataFrame, granted: DataFrame, keys: tuple[str, str], order_col: str
) -> DataFrame:
    for key in keys:
        claims = lookup(
            claims, granted.select(key), key, "left_anti", row_key=order_col
        )
    return claims


def _get_earliest_for_both_keys(
    claims: DataFrame, keys: tuple[str, str], order_col: str
) -> DataFrame:
    left_key, right_key = keys
    earliest_by_left = claims.groupBy(left_key).agg(
        min_by(right_key, order_col).alias(right_key), F.min(order_col).alias(order_col)
    )
    earliest_by_right = claims.groupBy(right_key).agg(F.min(order_col).alias(order_col))
    return earliest_by_left.join(
        earliest_by_right.select(order_col), order_col, "left_semi"
    )


def _batch_claim_chains(
    claims: DataFrame, keys: tuple[str, str], order_col: str, replay_size: int
) -> DataFrame:
    """Split each chain (claims connected by shared keys) into turns of ``replay_size`` claims.

    A ``batch`` groups the chains that start in the same range of ``replay_size`` positions, so it
    holds fewer than ``2 * replay_size`` claims per ``turn``.
    """
    edges = []
    for key in keys:
        earliest = claims.groupBy(key).agg(F.min(order_col).alias("first"))
        edges.append(
            lookup(claims, earliest, key, row_key=order_col).select(order_col, "first")
        )
    chains = connected_components(union_by_name(edges)).toDF(order_col, "chain")
    with_chain = claims.join(chains, order_col, "left").withColumn(
        "chain", coalesce("chain", order_col)
    )
    ranked = add_global_position(with_chain, ["chain", order_col])
    chain_starts = ranked.groupBy("chain").agg(F.min("position").alias("start"))
    return lookup(ranked, chain_starts, "chain", row_key=order_col).selectExpr(
        *keys,
        order_col,
        f"(position - start) DIV {replay_size} AS turn",
        f"start DIV {replay_size} AS batch",
    )


def _resolve_chains_sequentially(
    claims: DataFrame, keys: tuple[str, str], order_col: str, replay_size: int
) -> DataFrame:
    def resolve_batch(batch: pa.Table) -> pa.Table:
        batch = batch.select([*keys, order_col]).sort_by(order_col)
        left_ids, right_ids = (
            np.unique_inverse(batch[key].to_numpy())[1].tolist() for key in keys
        )
        taken_left, taken_right, is_granted = (bytearray(len(batch)) for _ in range(3))
        for i, (left, right) in enumerate(zip(left_ids, right_ids)):
            if not (taken_left[left] or taken_right[right]):
                taken_left[left] = taken_right[right] = is_granted[i] = True
        return batch.filter(np.frombuffer(is_granted, bool))

    batched = materialize(_batch_claim_chains(claims, keys, order_col, replay_size))
    granted = batched.select(*keys, order_col).limit(0)
    for turn in range(batched.agg(F.max("turn")).first()[0] + 1):
        eligible = _filter_unblocked_claims(
            batched.filter(col("turn") == turn), granted, keys, order_col
        )
        newly_granted = eligible.groupBy("batch").applyInArrow(
            resolve_batch, granted.schema
        )
        granted = granted.union(materialize(newly_granted))
    return granted
