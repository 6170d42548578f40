"""Split texts into passages and compute a fixed-length feature vector for each passage."""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from quadrangle.llm.texts import lengths_to_offsets, iter_slice_batches

PASSAGE_WORDS = 64

# Byte classes whose frequencies are used as style features. All other bytes form one extra class.
_BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n\r\v\f",
    ".,;:",
    "!?",
    "#*$%&^~",
    "|<>=\\",
    "\"'`()[]{}",
    "-_/+@",
)
_N_BYTE_CLASSES = len(_BYTE_CLASSES) + 1
_BYTE_TO_CLASS = np.array(
    [
        next((i + 1 for i, chars in enumerate(_BYTE_CLASSES) if chr(b) in chars), 0)
        for b in range(256)
    ]
)

_WORD_BUCKETS = 128
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Feature layout: byte class frequencies, five more style features, then a hashed bag of words.
N_STYLE_FEATURES = _N_BYTE_CLASSES + 5
N_FEATURES = N_STYLE_FEATURES + _WORD_BUCKETS


def iter_passage_batches(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row index and feature vector of every passage, in order and in small batches.

    Texts are not truncated. Passages have roughly equal length, up to ``PASSAGE_WORDS`` words. A
    text without words yields no passages.
    """
    for row_indices, slices in iter_slice_batches(texts):
        stripped = [text.encode().strip() for text in slices]
        non_empty = [i for i, text in enumerate(stripped) if text]
        if non_empty:
            text_indices, features = _featurize_passages(
                [stripped[i] for i in non_empty]
            )
            yield row_indices[non_empty][text_indices], features


def _featurize_passages(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return each passage's text index and feature vector. Texts must be stripped and non-empty."""
    data = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
    in_word = (data != 0x20) & (data - 0x09 > 4)
    starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
    word_hashes = _hash_words(data * in_word, starts)

    word_offsets = np.searchsorted(
        starts, lengths_to_offsets([len(text) + 1 for text in texts])
    )
    n_words = np.diff(word_offsets)
    n_passages = -(-n_words // PASSAGE_WORDS)
    text_ids = np.arange(len(texts)).repeat(n_words)
    word_positions = np.arange(len(word_hashes)) - word_offsets[text_ids]
    passage_positions = word_positions * n_passages[text_ids] // n_words[text_ids]
    passage_ids = lengths_to_offsets(n_passages)[text_ids] + passage_positions
    passage_sizes = np.bincount(passage_ids)

    def mean_per_passage(values: np.ndarray) -> np.ndarray:
        return np.bincount(passage_ids, values) / passage_sizes

    def compute_sqrt_frequencies(
        passages: np.ndarray, bins: np.ndarray, n_bins: int
    ) -> np.ndarray:
        counts = np.bincount(
            passages * n_bins + bins, minlength=len(passage_sizes) * n_bins
        )
        counts = counts.reshape(len(passage_sizes), n_bins)
        return np.sqrt(counts / counts.sum(axis=1, keepdims=True))

    prev_hashes = np.roll(word_hashes, 1) * (word_positions > 0)
    features = np.column_stack(
        [
            compute_sqrt_frequencies(
                passage_ids.repeat(np.diff(starts, append=len(data))),
                _BYTE_TO_CLASS[data],
                _N_BYTE_CLASSES,
            ),
            np.log(passage_sizes) / np.log(PASSAGE_WORDS),
            np.log(mean_per_passage(ends - starts)) / 4,
            mean_per_passage(word_hashes == prev_hashes),
            mean_per_passage(_is_duplicate(word_hashes, passage_ids)),
            mean_per_passage(
                _is_duplicate(prev_hashes * _HASH_MULTIPLIER + word_hashes, passage_ids)
            ),
            compute_sqrt_frequencies(
                passage_ids,
                (word_hashes >> 32).astype(np.int64) % _WORD_BUCKETS,
                _WORD_BUCKETS,
            ),
        ]
    )
    return np.arange(len(texts)).repeat(n_passages), features.astype(np.float32)


def _hash_words(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hash each word by summing its byte bigram hashes. Bytes between words must be zero."""
    bigrams = (
        (data.astype(np.uint64) << 8 | np.roll(data, -1))
        * (data != 0)
        * _HASH_MULTIPLIER
    )
    return np.add.reduceat((bigrams ^ bigrams >> 29) * _HASH_MULTIPLIER, starts)


def _is_duplicate(hashes: np.ndarray, passage_ids: np.ndarray) -> np.ndarray:
    """Flag all but one occurrence of each hash within a passage."""
    keys = np.sort(passage_ids.astype(np.uint64) << 40 | hashes >> 24)
    return np.append(False, keys[1:] == keys[:-1])
