import io
import zlib
from pathlib import Path

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from quadrangle.llm.fragments import resolve_vocabulary_path
from quadrangle.llm.perfect_hash import PerfectHash
from quadrangle.llm.queries import TOKENIZER_FILE, stored_token_ids
from quadrangle.llm.token_files import TokenStore
from quadrangle.llm.token_store import fetch_tokens, write_token_store
from tests.llm.corpus import documents, read_texts
from tests.support.compare import to_sorted_tuples


def encode(texts, tokenizer_file=TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(tokenizer_file))
    tokenizer.encode_special_tokens = True
    return [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


def stored_order(row):
    doc_id, text = row
    return doc_id is not None, doc_id, xxhash.xxh64_intdigest(text.encode(), 42) ^ 2**63


def test_stores_raw_ids_in_key_order_and_supports_key_lookup(spark, corpus, target):
    fetched_rows = to_sorted_tuples(stored_token_ids(spark, corpus, target))
    rows = sorted(read_texts(corpus), key=stored_order)
    expected_ids = []
    entries = {}
    for (doc_id, _), ids in zip(rows, encode(text for _, text in rows)):
        entries.setdefault(doc_id, (len(expected_ids), [*ids, 0]))
        expected_ids += [*ids, 0]

    raw_bytes = b"".join(
        file.read_bytes() for file in sorted(Path(target).glob("shards/*.ids"))
    )
    assert np.frombuffer(raw_bytes, "<u2").tolist() == expected_ids
    keyed_entries = [
        (doc_id, *entries[doc_id]) for doc_id, _ in rows if doc_id is not None
    ]
    assert fetched_rows == [
        (i, offset, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for i, offset, ids in keyed_entries
    ]

    store = TokenStore.open(target)
    assert all(store[doc_id].tolist() == ids for doc_id, _, ids in keyed_entries)
    for missing_key in range(5000, 5200):
        with pytest.raises(KeyError):
            store[missing_key]


def test_handles_alternate_tokenizer_32_bit_ids_and_unknown_keys(spark, target):
    texts = ["Hello,  World", "", "again"]
    tokenizer_file = "word_bpe_49k.json"
    docs_df = documents(spark, texts)
    store = write_token_store(
        docs_df,
        target,
        resolve_vocabulary_path(tokenizer_file),
        end_id=70_000,
        shards=5,
    )
    fetched_rows = to_sorted_tuples(
        fetch_tokens(store, spark.range(-300, 300, 2).toDF("doc_id"))
    )
    assert [
        (row[0], np.frombuffer(row[3], "<u4").tolist()) for row in fetched_rows
    ] == [
        (doc_id, [*encode(texts, tokenizer_file)[doc_id], 70_000]) for doc_id in (0, 2)
    ]
    with pytest.raises(FileExistsError):
        write_token_store(docs_df, target, resolve_vocabulary_path(tokenizer_file))


@pytest.mark.parametrize("count", [0, 1, 64, 50_000])
def test_perfect_hash_is_minimal_and_compact(count):
    keys = np.unique(np.random.default_rng(count).integers(-(2**63), 2**63, count))
    serialized = PerfectHash.build(keys).to_bytes()
    assert sorted(PerfectHash.read(io.BytesIO(serialized)).slots(keys)) == list(
        range(count)
    )
    assert len(serialized) <= 100 + count / 2
