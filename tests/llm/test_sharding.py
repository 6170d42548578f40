import zlib
from collections import Counter, defaultdict

import numpy as np

from quadrangle.llm.queries import balanced_shards
from quadrangle.llm.sharding import assign_shards, bin_pack, write_shards
from tests.llm.corpus import documents, read_texts
from tests.support.compare import to_sorted_tuples


def test_assigns_unique_slots_and_balances_shard_bytes(spark, corpus):
    rows = balanced_shards(spark, corpus).collect()
    texts = read_texts(corpus)
    assert Counter(row[:3] for row in rows) == Counter(
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()))
        for doc_id, text in texts
    )
    slots_by_shard = defaultdict(list)
    shard_sizes = np.zeros(24)
    group_sizes = Counter()
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        shard_sizes[row.shard] += row.size
        group_sizes[row.text_crc32] += row.size
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert np.ptp(shard_sizes) <= 1.01 * max(group_sizes.values(), default=0)


def test_bin_pack_selects_best_fit_for_remaining_capacity():
    remaining_capacity = np.array([[0.5, 0.1, 0.5], [0.45, 0.9, 0.5]])
    assert bin_pack(np.array([[0.2, 0.0, 0.1]]), remaining_capacity)[0].tolist() == [0]
    assert bin_pack(np.array([[0.2, 0.2, 0.1]]), remaining_capacity)[0].tolist() == [1]


def test_batches_balance_bytes_tokens_and_rows_and_split_only_oversized_groups(
    spark, target
):
    rng = np.random.default_rng(0)
    text_shapes = zip(rng.integers(1, 30, 3000), rng.integers(1, 60, 3000))
    texts = [
        f"{n} " + f"{'x' * word_length} " * num_words
        for n, (word_length, num_words) in enumerate(text_shapes)
    ]
    texts += [*texts[:500], *texts[:1] * 200, *["hot copy " * 30] * 2000]
    docs_df = documents(spark, texts)
    assignments_df = assign_shards(docs_df, 8, groups_per_batch=1500)
    assignments_pdf = assignments_df.toArrow().to_pandas()

    shard_loads = (
        assignments_pdf.assign(rows=1)
        .groupby("shard")[["size", "n_tokens", "rows"]]
        .sum()
    )
    assert (shard_loads.max() / shard_loads.mean() < [1.01, 1.03, 1.15]).all()
    shards_per_group = assignments_pdf.groupby("text_crc32")["shard"].nunique()
    assert shards_per_group[shards_per_group > 1].index.tolist() == [
        zlib.crc32(texts[-1].encode())
    ]

    write_shards(
        docs_df, assign_shards(docs_df.repartition(5), 8, groups_per_batch=1500), target
    )
    written_df = spark.read.parquet(target).select("shard", "slot", "document.text")
    assignments = to_sorted_tuples(assignments_df.select("shard", "slot", "doc_id"))
    assert to_sorted_tuples(written_df) == [
        (shard, slot, texts[doc_id]) for shard, slot, doc_id in assignments
    ]
