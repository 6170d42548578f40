"""Byte-level BPE encoding and decoding of a corpus.

Each task collects the distinct words in its partition, a few megabytes at a time, and applies the
merges to all unseen words in one batch. Only the vocabulary is broadcast, and there is no shuffle.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from quadrangle.llm.columns import text_or_empty
from quadrangle.llm.fragments import (
    SPLIT_PATTERN,
    FragmentEncoder,
    concat_lists,
    iter_text_blocks,
    to_utf8_buffer,
)
from quadrangle.llm.merge_replay import Merges, apply_merges
from quadrangle.llm.sharing import broadcast
from quadrangle.llm.texts import blocks, lengths_to_offsets

_BLOCK_BYTES = 2**21
_IDS_PER_BATCH = 2**18

# Code points of the letters and digits added after Unicode 16. The tokenizer libraries treat them
# as symbols, while ``regex`` already classifies them as letters and digits.
_AFTER_UNICODE_16 = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F
    12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2
    18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF
    1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E
    2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""


def encode_texts(
    docs: DataFrame, merges: Merges, round_trip: bool = False
) -> DataFrame:
    """Tokenize each row's full ``text``, returning ``doc_id`` and ``ids`` without special tokens.

    With ``round_trip``, the same pass also decodes the ids into ``decoded`` bytes. Null text is
    treated as empty and yields no ids. Rows with a null or duplicate ``doc_id`` are still encoded.
    """
    merges_bc = broadcast(docs.sparkSession, merges)
    pattern = build_word_pattern()

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = FragmentEncoder(partial(_encode_fragments, merges_bc.value, pattern))
        for block in iter_text_blocks(batches, _BLOCK_BYTES):
            encoded = pa.record_batch(
                {"doc_id": block["doc_id"], "ids": encoder(block["text"])}
            )
            for batch in _split_batch(encoded):
                yield (
                    _add_decoded_column(batch, merges_bc.value) if round_trip else batch
                )

    texts = docs.select("doc_id", text_or_empty().alias("text"))
    return texts.mapInArrow(
        encode_batches, _build_output_schema(docs, decoded=round_trip)
    )


def decode_ids(encoded: DataFrame, merges: Merges) -> DataFrame:
    """Decode token ids to bytes, returning ``doc_id``, ``ids`` and ``decoded``.

    ``decoded`` is null if ``ids`` is null or contains a null or out-of-vocabulary id.
    """
    merges_bc = broadcast(encoded.sparkSession, merges)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for input_batch in batches:
            yield from (
                _add_decoded_column(batch, merges_bc.value)
                for batch in _split_batch(input_batch)
            )

    ids = encoded.selectExpr("doc_id", "CAST(ids AS array<int>) AS ids")
    return ids.mapInArrow(decode_batches, _build_output_schema(encoded, decoded=True))


def build_word_pattern() -> str:
    """Build ``SPLIT_PATTERN`` for ``regex``, with letters and digits restricted to Unicode 16."""
    escaped = regex.sub(r"\w+", lambda match: rf"\U{match[0]:0>8}", _AFTER_UNICODE_16)
    excluded = "".join(escaped.split())
    restricted = regex.sub(
        r"\\p\{[LN]\}", lambda match: f"[{match[0]}--[{excluded}]]", SPLIT_PATTERN
    )
    return f"(?V1){restricted}"


def _build_output_schema(df: DataFrame, decoded: bool) -> str:
    [(_, id_type)] = df.select("doc_id").dtypes
    return f"doc_id {id_type}, ids array<int>" + (", decoded binary" if decoded else "")


def _encode_fragments(
    merges: Merges, pattern: str, fragments: pa.StringArray
) -> pa.ListArray:
    # ASCII fast path: both patterns give the same matches, and ``SPLIT_PATTERN`` is twice as fast.
    split_ascii = regex.compile(SPLIT_PATTERN).findall
    split_unicode = regex.compile(pattern).findall
    matches = (
        split_ascii(text) if text.isascii() else split_unicode(text)
        for text in fragments.to_pylist()
    )
    words = pa.array(matches, pa.list_(pa.string()))
    dict_encoded = words.values.dictionary_encode()
    ids = apply_merges(merges, *to_utf8_buffer(dict_encoded.dictionary))
    return concat_lists(ids.take(dict_encoded.indices), words.offsets.to_numpy())


def _list_lengths(ids: pa.ListArray) -> np.ndarray:
    return pc.list_value_length(ids).fill_null(0).to_numpy()


def _split_batch(encoded: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    return (
        encoded[row_slice]
        for row_slice in blocks(_list_lengths(encoded["ids"]), _IDS_PER_BATCH)
    )


def _add_decoded_column(encoded: pa.RecordBatch, merges: Merges) -> pa.RecordBatch:
    ids = encoded["ids"]
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    tokens = merges.tokens.take(
        pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(merges.tokens)))
    )
    token_lists = pa.ListArray.from_arrays(
        lengths_to_offsets(_list_lengths(ids)), tokens, mask=ids.is_null()
    )
    return encoded.append_column("decoded", pc.binary_join(token_lists, b""))
