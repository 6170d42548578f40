import random
from collections import Counter

import pyarrow as pa
import pytest
import xxhash

from quadrangle.llm.queries import near_duplicates, read_table
from quadrangle.llm.simhash import (
    build_block_masks,
    find_near_duplicate_edges,
    drop_near_duplicates,
)
from quadrangle.operators.graphs import connected_components
from tests.llm.corpus import read_texts
from tests.support.compare import physical_plan, to_sorted_tuples


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def brute_force_components(values, max_distance=2):
    """Map each value to the minimum of its connected component, using all-pairs Hamming distance."""
    components = {}
    for root in sorted(values):
        stack = [root]
        while stack:
            if (value := stack.pop()) not in components:
                components[value] = root
                stack += [
                    v
                    for v in values
                    if ((v ^ value) % 2**64).bit_count() <= max_distance
                ]
    return components


def test_near_duplicate_groups_match_brute_force(spark, corpus):
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in read_texts(corpus)]
    components = brute_force_components({value for _, value in fingerprints})
    min_doc_ids = {}
    for doc_id, value in sorted(row for row in fingerprints if row[0] is not None):
        min_doc_ids.setdefault(components[value], doc_id)
    assert Counter(map(tuple, near_duplicates(spark, corpus).collect())) == Counter(
        (doc_id, f"{value:016x}", min_doc_ids.get(components[value]))
        for doc_id, value in fingerprints
    )


def test_deduplication_keeps_one_full_row_per_group(spark, odd_texts):
    docs_df = read_table(spark, odd_texts, "documents")
    deduplicated_df = drop_near_duplicates(docs_df)
    components = brute_force_components(
        {fingerprint(text) for _, text in read_texts(odd_texts)}
    )
    assert deduplicated_df.columns == docs_df.columns
    assert (
        "Exchange" not in physical_plan(deduplicated_df).partition("SortMergeJoin")[0]
    )
    retained_components = [
        components[fingerprint(row.text)] for row in deduplicated_df.collect()
    ]
    assert sorted(retained_components) == sorted(set(components.values()))


def test_skewed_buckets_and_long_chains_preserve_connectivity(spark):
    rng, values, chain_value = random.Random(0), set(), -1
    for _ in range(400):
        chain_value ^= 1 << rng.randrange(63) | 1 << rng.randrange(63)
        values |= {chain_value, rng.getrandbits(16), rng.getrandbits(14) << 49}
    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": sorted(values)}))
    actual = to_sorted_tuples(
        connected_components(find_near_duplicate_edges(fingerprints_df))
    )
    assert actual == sorted(
        pair for pair in brute_force_components(values).items() if pair[0] != pair[1]
    )


@pytest.mark.parametrize("distance", range(5))
def test_fingerprints_within_distance_share_a_wide_blocking_key(distance):
    masks = [mask % 2**64 for mask in build_block_masks(distance)]
    rng = random.Random(0)
    assert min(mask.bit_count() for mask in masks) >= 40
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), distance))
        assert any(mask & flipped_bits == 0 for mask in masks)
