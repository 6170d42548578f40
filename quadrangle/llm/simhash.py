"""Near-duplicate detection using 64-bit SimHash fingerprints and pigeonhole blocking.

Fingerprints that differ in at most d bits match in all but at most d of their blocks. Each distinct
fingerprint gets one bucket key per combination of blocks. Candidate pairs come from a join on those
keys and are filtered by Hamming distance (Manku et al., "Detecting Near-Duplicates for Web
Crawling", 2007).

Keys span at least 40 bits, so unrelated texts rarely collide even among billions, and the remaining
24 bits bound the bucket size for any corpus. Exact duplicates collapse to one fingerprint. Large
buckets avoid the self-join by probing for each member's possible neighbors instead.
"""

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    lit,
)
from xxhash import xxh64_intdigest

from quadrangle.llm.columns import add_document_key, text_hash
from quadrangle.llm.texts import split_on_word_boundaries
from quadrangle.operators.graphs import connected_components, union_sets
from quadrangle.operators.joins import lookup
from quadrangle.operators.ordering import first_per_key
from quadrangle.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_SEED = 42
_MAX_FREE_BITS = 24
_MAX_SELF_JOIN_BUCKET_SIZE = 16
_PROBE_BATCH_SIZE = 2**20
_BUCKET_KEYS = ["mask", "key"]


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row.

    ``component_id`` is the minimum ``doc_id`` reachable through fingerprints at most
    ``max_distance`` bits apart. Null texts and texts without words have fingerprint 0, so they form
    one group. Rows with null or duplicate ids are grouped by their own text. A group whose ids are
    all null has a null ``component_id``.
    """
    fingerprinted = _assign_root_fingerprints(docs, shingle_words, max_distance)
    component_ids = fingerprinted.groupBy("root").agg(
        F.min("doc_id").alias("component_id")
    )
    grouped = lookup(fingerprinted, component_ids, "root", row_key="doc_id")
    return grouped.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the lowest ``doc_id`` (nulls last) in each near-duplicate group.

    Rows are returned unchanged. If several rows share that id, exactly one is kept.
    """
    fingerprinted = _assign_root_fingerprints(docs, shingle_words, max_distance)
    representatives = first_per_key(
        fingerprinted, ["root"], [asc_nulls_last("doc_id"), "text_hash"]
    )
    # A single key makes the join null-safe and lets the join and deduplication share one shuffle.
    join_key = concat_ws(":", "text_hash", "doc_id").alias("key")
    matched = (
        add_document_key(docs)
        .select(join_key, "row")
        .join(representatives.select(join_key), "key")
    )
    return first_per_key(matched, ["key"], ["key"]).select("row.*")


def _assign_root_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's id, text hash, ``fingerprint`` and ``root`` (its group's minimum fingerprint)."""
    fingerprint = compute_fingerprint("text", shingle_words).alias("fingerprint")
    fingerprinted = materialize(docs.select("doc_id", text_hash(), fingerprint))
    edges = find_near_duplicate_edges(
        fingerprinted.select("fingerprint").distinct(), max_distance
    )
    roots = connected_components(edges).toDF("fingerprint", "root")
    with_roots = lookup(fingerprinted, roots, "fingerprint", row_key="doc_id")
    return materialize(with_roots.withColumn("root", coalesce("root", "fingerprint")))


def compute_fingerprint(
    text: Column | str, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute the SimHash of a text as a signed long.

    A bit is set if it is set in the XXH64 hash of more than half of the shingles. Words are split
    on ASCII whitespace, and only A to Z are lowercased. Every occurrence of a shingle counts, and a
    text shorter than ``shingle_words`` words is treated as a single shingle.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(t.as_py() or "", shingle_words) for t in texts], pa.int64()
        )

    return simhash(text)


def _simhash(text: str, shingle_words: int) -> int:
    bit_counts, n_shingles, words = np.zeros(64, np.int64), 0, []
    for chunk in split_on_word_boundaries(text):
        words = (
            words[max(len(words) - shingle_words + 1, 0) :]
            + chunk.encode().lower().split()
        )
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), ">u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        n_shingles += len(hashes)
    if words and not n_shingles:
        return _simhash(text, len(words))
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "big", signed=True
    )


def build_block_masks(max_distance: int) -> list[int]:
    """Build signed bit masks so that fingerprints within ``max_distance`` match under at least one."""
    if not 0 <= max_distance <= 4:
        raise ValueError("max_distance must be from 0 to 4")
    n_blocks = next(
        n for n in range(1, 65) if max_distance * -(-64 // n) <= _MAX_FREE_BITS
    )
    boundaries = [64 * i // n_blocks for i in range(n_blocks + 1)]
    blocks = [2**high - 2**low for low, high in zip(boundaries, boundaries[1:])]
    masks = [sum(subset) for subset in combinations(blocks, n_blocks - max_distance)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return edges that connect all distinct ``fingerprint`` values within ``max_distance`` bits."""
    bucketed = fingerprints.select(
        "fingerprint",
        explode(lit(build_block_masks(max_distance)).cast("array<long>")).alias("mask"),
    ).withColumn("key", col("fingerprint").bitwiseAND(col("mask")))
    bucket_size = count("*").over(Window.partitionBy(*_BUCKET_KEYS))
    candidates = materialize(
        bucketed.withColumn("members", bucket_size).filter("members > 1")
    )

    is_small = col("members") <= _MAX_SELF_JOIN_BUCKET_SIZE
    left, right = (
        candidates.filter(is_small).select(
            *_BUCKET_KEYS, col("fingerprint").alias(side)
        )
        for side in ("one", "other")
    )
    small_bucket_edges = left.join(right, _BUCKET_KEYS).filter(
        f"one < other AND bit_count(one ^ other) <= {max_distance}"
    )

    def probe_bucket(bucket_key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        return _link_large_bucket(
            table["fingerprint"].to_numpy(), bucket_key[0].as_py(), max_distance
        )

    large_bucket_edges = (
        candidates.filter(~is_small)
        .groupBy(*_BUCKET_KEYS)
        .applyInArrow(probe_bucket, "one long, other long")
    )
    return materialize(
        small_bucket_edges.select("one", "other").union(large_bucket_edges)
    )


def _link_large_bucket(
    fingerprints: np.ndarray, mask: int, max_distance: int
) -> pa.Table:
    """Return at most one edge per fingerprint in a bucket, in near-linear time in the bucket size."""
    bits = np.int64(1) << np.arange(64)
    free_bits = bits[bits & mask == 0].tolist()
    flip_masks = np.array(
        [sum(c) for n in range(max_distance) for c in combinations(free_bits, n + 1)]
    )
    fingerprints, roots = np.sort(fingerprints), np.arange(len(fingerprints))
    masks_per_batch = max(_PROBE_BATCH_SIZE // len(fingerprints), 1)
    for start in range(0, len(flip_masks), masks_per_batch):
        probes = fingerprints ^ flip_masks[start : start + masks_per_batch, None]
        positions = np.searchsorted(fingerprints[:-1], probes)
        flip_idx, source_idx = np.nonzero(fingerprints[positions] == probes)
        roots = union_sets(
            roots, np.column_stack([source_idx, positions[flip_idx, source_idx]])
        )
    non_roots = np.flatnonzero(roots != np.arange(len(fingerprints)))
    return pa.table(
        {"one": fingerprints[roots[non_roots]], "other": fingerprints[non_roots]}
    )
