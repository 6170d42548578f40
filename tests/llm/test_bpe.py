import base64
import random
from collections import Counter
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
import regex
import tiktoken

from quadrangle.llm import fragments
from quadrangle.llm.bpe import decode_ids, encode_texts
from quadrangle.llm.fragments import (
    SPLIT_PATTERN,
    FragmentEncoder,
    to_utf8_buffer,
    resolve_vocabulary_path,
)
from quadrangle.llm.merge_replay import Merges, apply_merges
from quadrangle.llm.queries import RANK_FILE, bpe_round_trip
from tests.llm.corpus import documents, read_texts
from tests.support.compare import to_sorted_tuples

BYTE_VOCABULARY = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def library():
    lines = map(
        bytes.split, Path(resolve_vocabulary_path(RANK_FILE)).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def generate_edge_case_texts(count):
    rng = random.Random(0)
    pieces = [
        *"aaAst''   \n\t\r.1é語🙂\x1c\x85\xa0\u1680\u2003\u3000§ᚠ",
        "'ll",
        "'re",
        "the",
    ]
    return ["".join(rng.choices(pieces, k=rng.randrange(30))) for _ in range(count)]


def test_token_ids_match_tiktoken_and_round_trip(spark, corpus, library):
    def compute_digests(text):
        ids = library.encode_ordinary(text)
        joined_ids = ",".join(map(str, ids))
        return (
            len(ids),
            sha256(joined_ids.encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    expected = Counter(
        (doc_id, *compute_digests(text)) for doc_id, text in read_texts(corpus)
    )
    assert Counter(map(tuple, bpe_round_trip(spark, corpus).collect())) == expected


def test_whitespace_edge_cases_and_full_vocabulary_match_tiktoken(spark, library):
    tokens = [token.decode(errors="ignore") for token in library.token_byte_values()]
    texts = [*generate_edge_case_texts(3000), "\n".join(tokens), "".join(tokens)]
    encoded_df = encode_texts(
        documents(spark, texts), Merges.read(resolve_vocabulary_path(RANK_FILE))
    )
    assert to_sorted_tuples(encoded_df) == list(
        enumerate(map(library.encode_ordinary, texts))
    )


def test_unicode_letter_and_digit_splitting_matches_tiktoken(spark, library):
    # Pre-tokenization groups an apostrophe with a preceding symbol, but not with a letter or digit.
    characters = regex.findall(r"[\p{L}\p{N}]", "".join(map(chr, range(0x110000))))
    texts = [
        "'s ".join(characters[start : start + 5000])
        for start in range(0, len(characters), 4999)
    ]
    encoded_df = encode_texts(
        documents(spark, texts), Merges.read(resolve_vocabulary_path(RANK_FILE))
    )
    mismatches = [
        i
        for i, ids in to_sorted_tuples(encoded_df)
        if ids != library.encode_ordinary(texts[i])
    ]
    assert mismatches == []


def test_overlapping_and_dependent_merges_apply_in_rank_order():
    def reference_bpe(word, ranks):
        parts = [bytes([byte]) for byte in word]
        while candidates := [
            (ranks[left + right], pos)
            for pos, (left, right) in enumerate(zip(parts, parts[1:]))
            if left + right in ranks
        ]:
            pos = min(candidates)[1]
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
        return parts

    for rng in map(random.Random, range(100)):
        letters, ranks = b"abcdefgh"[: rng.randint(1, 8)], dict(BYTE_VOCABULARY)
        words = [bytes(rng.choices(letters, k=rng.randint(1, 16))) for _ in range(120)]
        for word in words[:60]:
            ranks.setdefault(b"".join(reference_bpe(word, ranks)[:2]), len(ranks))
        ids = apply_merges(
            Merges.from_ranks(ranks), *to_utf8_buffer(pa.array(words))
        ).to_pylist()
        assert ids == [
            [ranks[part] for part in reference_bpe(word, ranks)] for word in words
        ]


def test_fragmentation_and_cache_eviction_preserve_regex_matches(monkeypatch):
    def match_lengths(texts):
        matches = (regex.findall(SPLIT_PATTERN, text) for text in texts.to_pylist())
        return pa.array(
            [list(map(len, text_matches)) for text_matches in matches],
            pa.list_(pa.int32()),
        )

    monkeypatch.setattr(fragments, "_REMEMBERED_BYTES", 500)
    encoder = FragmentEncoder(match_lengths)
    texts = pa.array(["", *generate_edge_case_texts(4000)])
    for batch in (texts[:1], texts[:30], texts[:2000], texts[1000:], texts[:30]):
        assert encoder(batch) == match_lengths(batch)


def test_decode_returns_null_for_invalid_ids(spark):
    id_lists = [[256, 33], [], [195], None, [97, None], [257], [-1]]
    encoded_df = spark.createDataFrame(
        list(enumerate(id_lists)), "doc_id long, ids array<long>"
    )
    decoded_df = decode_ids(
        encoded_df, Merges.from_ranks(BYTE_VOCABULARY | {b"hi": 256})
    )
    assert [row[2] for row in to_sorted_tuples(decoded_df)] == [
        b"hi!",
        b"",
        b"\xc3",
        None,
        None,
        None,
        None,
    ]


def test_rejects_vocabulary_with_unreachable_token():
    with pytest.raises(ValueError, match="lower rank"):
        Merges.from_ranks(BYTE_VOCABULARY | {b"abc": 256, b"ab": 257})
