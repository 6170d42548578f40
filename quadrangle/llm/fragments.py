"""Cache tokenization by text fragment to avoid re-encoding text that repeats in a corpus.

Byte-level BPE pre-tokenizes a text with ``SPLIT_PATTERN`` and encodes each match independently.
Some positions are match boundaries regardless of the surrounding context. Splitting at those gives
fragments, mostly single words, that can be encoded separately and cached.
"""

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quadrangle.llm.texts import blocks

# Pre-tokenization regex used by the byte-level BPE tokenizers of the GPT-2 family.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_REMEMBERED_BYTES = 2**23


def resolve_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def iter_text_blocks(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks of ``size`` bytes of text plus at most one longer text.

    The ``text`` column must not contain nulls.
    """
    for batch in batches:
        for row_slice in blocks(pc.binary_length(batch["text"]).to_numpy(), size):
            yield batch[row_slice]


class FragmentEncoder:
    """Encode texts as lists of token ids, calling ``encode`` only for uncached fragments.

    The cache is bounded in bytes. It keeps the fragments seen first, which include the frequent
    ones.
    """

    def __init__(self, encode: Callable[[pa.StringArray], pa.ListArray]) -> None:
        self._encode = encode
        self._known = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.list_(pa.int32()))

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        fragments, fragment_offsets = split_into_fragments(texts)
        n_cached = len(self._known)
        dict_array = pa.concat_arrays([self._known, fragments]).dictionary_encode()
        token_ids = self._known_ids
        if len(dict_array.dictionary) > n_cached:
            token_ids = pa.concat_arrays(
                [token_ids, self._encode(dict_array.dictionary[n_cached:])]
            )
        n_retained = np.searchsorted(
            to_utf8_buffer(dict_array.dictionary)[1][1:], _REMEMBERED_BYTES
        )
        self._known, self._known_ids = (
            dict_array.dictionary[:n_retained],
            token_ids[:n_retained],
        )
        return concat_lists(
            token_ids.take(dict_array.indices[n_cached:]), fragment_offsets
        )


def concat_lists(lists: pa.ListArray, group_offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive ``group_offsets`` into one list."""
    return pa.ListArray.from_arrays(lists.offsets.take(group_offsets), lists.values)


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``texts`` and the offsets that delimit each text."""
    texts = texts.cast(pa.binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_into_fragments(texts: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
    """Return the fragments of all texts in order, and each text's offset into that array.

    A ``SPLIT_PATTERN`` match always ends between an ASCII letter and an ASCII non-letter, and
    before a space that is followed by a visible character in the same text.
    """
    data, text_offsets = to_utf8_buffer(texts)
    is_letter = (data | 0x20) - ord("a") < 26
    # Non-ASCII whitespace starts with one of the UTF-8 lead bytes C2, E1, E2 or E3.
    is_visible = (data > 0x20) & (data != 0xC2) & (data - 0xE1 > 2)
    is_text_start = np.zeros(len(data) + 1, bool)
    is_text_start[text_offsets] = True
    is_boundary = is_text_start.copy()
    is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_boundary[:-2] |= (data[:-1] == 0x20) & is_visible[1:] & ~is_text_start[1:-1]
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    fragments = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return fragments, np.searchsorted(boundaries, text_offsets)
