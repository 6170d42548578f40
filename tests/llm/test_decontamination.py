import re
from collections import Counter, defaultdict
from hashlib import sha256

from quadrangle.llm.decontamination import BenchmarkSearch, build_inverted_index
from quadrangle.llm.queries import benchmark_overlap
from tests.llm.corpus import documents, read, read_texts
from tests.support.compare import to_sorted_tuples


def tokenize(text):
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def compute_expected_overlaps(data_dir):
    ngram_index = defaultdict(set)
    for item_id, text in read(data_dir, "benchmark", "item_id", "text"):
        words = tokenize(text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            ngram_index[words[start : start + 10]].add(item_id)
    ngram_lengths = set(map(len, ngram_index))
    for doc_id, text in read_texts(data_dir):
        words = tokenize(text)
        matched_positions = set()
        matched_item_ids = set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(words[start : start + length]):
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= item_ids - {None}
        digest = sha256(
            ",".join(sorted(map(str, matched_item_ids))).encode()
        ).hexdigest()
        yield doc_id, len(words), len(matched_positions), len(
            matched_item_ids
        ), digest, bool(matched_positions)


def test_overlap_matches_brute_force(spark, corpus):
    rows = benchmark_overlap(spark, corpus).collect()
    assert Counter(row[:6] for row in rows) == Counter(
        compute_expected_overlaps(corpus)
    )


def test_finds_near_matches_from_stored_index_without_broadcast(
    spark, large_scale, target
):
    texts = [
        "a b rare c d",
        "x a b rare x c d",
        "b a rare c d",
        "a b rare x x c d",
        "a b rare x x x c d",
        "a b c d a b c d",
    ]
    docs_df = documents(spark, texts)
    benchmark_df = documents(spark, texts[:1]).toDF("item_id", "text")
    postings = build_inverted_index(docs_df, target)
    search = BenchmarkSearch(
        docs_df, benchmark_df, slop=2, postings=postings, broadcast_bytes=0
    )
    assert to_sorted_tuples(
        search.matches().select("doc_id", "start", "length", "distance")
    ) == [
        (0, 0, 5, 0),
        (1, 1, 5, 1),
        (2, 0, 5, 1),
        (3, 0, 5, 2),
    ]
    report_rows = to_sorted_tuples(search.report().select("doc_id", "n_hit", "n_near"))
    assert report_rows == [
        (0, 5, 0),
        (1, 0, 1),
        (2, 0, 1),
        (3, 0, 1),
        (4, 0, 0),
        (5, 0, 0),
    ]
    assert to_sorted_tuples(search.clean_documents()) == [(4, texts[4]), (5, texts[5])]
