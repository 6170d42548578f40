"""Balance shards by bytes, tokens and rows simultaneously, using vector bin packing.

Groups of documents are assigned largest first, each to the shard whose residual capacity has the
highest dot product with the group's load (Panigrahy et al., "Heuristics for Vector Bin Packing",
2011). The few heavy groups are packed together on the driver. The rest are hash-partitioned into
bounded batches and packed in parallel, each into its own share of every shard's residual capacity.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    crc32,
    greatest,
    lit,
    octet_length,
    pmod,
    regexp_count,
    struct,
    xxhash64,
)

from quadrangle.llm.columns import WORD_PATTERN, text_or_empty
from quadrangle.operators.joins import lookup
from quadrangle.operators.ordering import first_per_key, add_global_position
from quadrangle.sources.scratch import materialize

# Bytes per record in addition to its text.
RECORD_OVERHEAD = 8

# Load dimensions and their weights, which set the priority when not all can be balanced.
_LOAD_WEIGHTS = {"size": 1.0, "n_tokens": 0.5, "n_rows": 0.1}

# A group above this fraction of shard capacity is heavy, so there are at most 3 * 32 per shard.
_HEAVY_GROUP_THRESHOLD = 1 / 32

_PIECES_PER_SHARD = 16
_GROUP_KEYS = ["group_key", "piece"]


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    group_col: Column | str = "text",
    token_count: Column | None = None,
    groups_per_batch: int = 20_000,
) -> DataFrame:
    """Assign each row to a shard and to a slot within that shard.

    Returns ``doc_id``, ``size``, ``n_tokens``, ``text_crc32``, ``shard`` and ``slot``.

    Rows with the same ``group_col`` value share a shard unless the group exceeds shard capacity, in
    which case it is split by ``doc_id``. ``token_count`` defaults to the word count. Slots number a
    shard's rows from 0, ordered by ``doc_id`` with nulls first. Null text counts as zero bytes,
    null group values form one group, and duplicate rows each get their own slot. The result does
    not depend on how the input is partitioned.
    """
    text = text_or_empty()
    token_count = (
        regexp_count(text, lit(WORD_PATTERN)) if token_count is None else token_count
    )
    df = materialize(
        docs.select(
            "doc_id",
            (octet_length(text).cast("long") + RECORD_OVERHEAD).alias("size"),
            coalesce(token_count.cast("long"), lit(0)).alias("n_tokens"),
            crc32(text.cast("binary")).alias("text_crc32"),
            xxhash64(group_col).alias("group_key"),
        )
    ).withColumn("n_rows", lit(1))
    totals = np.array([total or 0 for total in _aggregate_loads(df, []).first()], float)
    capacity = np.maximum(totals, 1) / n_shards

    df = _split_oversized_groups(df, capacity)
    n_batches = int(totals[-1]) // groups_per_batch + 1
    group_shards = _assign_groups_to_shards(
        materialize(_aggregate_loads(df, _GROUP_KEYS)), capacity, n_shards, n_batches
    )
    df = lookup(df, materialize(group_shards), _GROUP_KEYS, "inner", row_key="doc_id")
    return _assign_slots(df.select("doc_id", "size", "n_tokens", "text_crc32", "shard"))


def write_shards(docs: DataFrame, assignment: DataFrame, location: str) -> None:
    """Write each ``slot`` and its full ``document``, partitioned by shard and sorted by slot.

    Rows with the same ``doc_id`` and ``text`` are written as copies of one of those rows.
    """
    checksum = crc32(text_or_empty().cast("binary")).alias("text_crc32")
    keyed_docs = docs.select(
        struct("doc_id", checksum).alias("key"), struct("*").alias("document")
    )
    keyed_slots = assignment.select(
        struct("doc_id", "text_crc32").alias("key"), "shard", "slot"
    )
    sharded_docs = keyed_slots.join(
        first_per_key(keyed_docs, ["key"], ["key"]), "key"
    ).drop("key")
    sharded_docs.orderBy("shard", "slot").write.parquet(location, partitionBy="shard")


def bin_pack(loads: np.ndarray, residual: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the shard assigned to each load and the updated residual capacity.

    Loads and residual capacity are fractions of a shard's capacity. Ties between loads are broken
    by input order, and ties between shards by lowest index.
    """
    weights = np.array(list(_LOAD_WEIGHTS.values()))
    loads = loads * weights
    residual = residual * weights
    assignments = np.empty(len(loads), np.int32)
    for i in np.argsort(-np.linalg.norm(loads, axis=1), kind="stable"):
        assignments[i] = shard = (residual @ loads[i]).argmax()
        residual[shard] -= loads[i]
    return assignments, residual / weights


def _aggregate_loads(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in _LOAD_WEIGHTS))


def _get_capacity_fraction(capacity: np.ndarray) -> Column:
    """Return the largest fraction of shard capacity that a load uses in any dimension."""
    return greatest(
        *(col(name) / limit for name, limit in zip(_LOAD_WEIGHTS, capacity.tolist()))
    )


def _split_oversized_groups(df: DataFrame, capacity: np.ndarray) -> DataFrame:
    """Split groups that exceed shard capacity into pieces by hashing ``doc_id``.

    There are fewer than three oversized groups per shard, so they are safe to broadcast.
    """
    oversized = (
        _aggregate_loads(df, ["group_key"])
        .filter(_get_capacity_fraction(np.ceil(capacity)) > 1)
        .select(
            "group_key",
            ceil(_get_capacity_fraction(capacity) * _PIECES_PER_SHARD).alias("pieces"),
        )
    )
    piece = pmod(xxhash64("doc_id"), coalesce("pieces", lit(1)))
    return df.join(broadcast(oversized), "group_key", "left").withColumn("piece", piece)


def _assign_groups_to_shards(
    groups: DataFrame, capacity: np.ndarray, n_shards: int, n_batches: int
) -> DataFrame:
    def get_sorted_keys_and_loads(table: pa.Table) -> tuple[pa.Table, np.ndarray]:
        table = table.sort_by([(name, "ascending") for name in _GROUP_KEYS])
        loads = np.column_stack([table[name].to_numpy() for name in _LOAD_WEIGHTS])
        return table.select(_GROUP_KEYS), loads / capacity

    is_heavy = _get_capacity_fraction(capacity) > _HEAVY_GROUP_THRESHOLD
    heavy_groups, heavy_loads = get_sorted_keys_and_loads(
        groups.filter(is_heavy).toArrow()
    )
    heavy_shards, residual = bin_pack(
        heavy_loads, np.ones((n_shards, len(_LOAD_WEIGHTS)))
    )
    residual = np.maximum(residual, 1e-12)
    residual_shares = residual / residual.sum(axis=0)

    def pack_batch(batch_key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        keys, loads = get_sorted_keys_and_loads(table)
        # Rotate the shard order per batch so that small packing imbalances do not accumulate.
        shard_order = np.roll(np.arange(n_shards, dtype=np.int32), batch_key[0].as_py())
        assignments, _ = bin_pack(
            loads, residual_shares[shard_order] * loads.sum(axis=0)
        )
        return keys.append_column("shard", pa.array(shard_order[assignments]))

    schema = "group_key long, piece long, shard int"
    light_groups = groups.filter(~is_heavy).withColumn(
        "batch", pmod(xxhash64(*_GROUP_KEYS), lit(n_batches))
    )
    heavy_groups = heavy_groups.append_column("shard", pa.array(heavy_shards))
    light_assignments = light_groups.groupBy("batch").applyInArrow(pack_batch, schema)
    return light_assignments.union(
        groups.sparkSession.createDataFrame(heavy_groups, schema)
    )


def _assign_slots(df: DataFrame) -> DataFrame:
    """Number each shard's rows using sorted ranges, since a shard is too large for one task."""
    numbered_df = add_global_position(df, ["shard", "doc_id", "text_crc32"])
    shard_offsets = numbered_df.groupBy("shard").agg(F.min("position").alias("first"))
    slot = (col("position") - col("first")).alias("slot")
    return numbered_df.join(broadcast(shard_offsets), "shard").select(*df.columns, slot)
