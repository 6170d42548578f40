"""Executor-side helpers for splitting long texts into bounded slices and computing array ranges."""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Small enough for the arrays derived from a slice to fit in the CPU cache.
SLICE_CHARS = 2**17

_WHITESPACE_PATTERN = re.compile(r"[\x20\x09-\x0D]")


def split_on_word_boundaries(text: str, size: int = SLICE_CHARS) -> Iterator[str]:
    """Split a text into chunks that end at the first whitespace after ``size`` characters."""
    start = 0
    while len(text) - start > size and (
        match := _WHITESPACE_PATTERN.search(text, start + size)
    ):
        yield text[start : match.end()]
        start = match.end()
    yield text[start:]


def iter_slice_batches(
    texts: pa.Array, size: int = SLICE_CHARS
) -> Iterator[tuple[np.ndarray, list[str]]]:
    """Yield ``(row indices, text slices)`` in batches of about ``size`` characters.

    Null and empty texts produce no slices. Only words longer than ``size`` characters may be split.
    """
    row_indices, slices, batch_chars = [], [], 0
    for row_idx, text in enumerate(texts):
        for chunk in split_on_word_boundaries(text.as_py() or "", size):
            for start in range(0, len(chunk), 2 * size):
                row_indices.append(row_idx)
                slices.append(chunk[start : start + 2 * size])
                batch_chars += len(slices[-1])
                if batch_chars >= size or len(row_indices) >= 1024:
                    yield np.array(row_indices), slices
                    row_indices, slices, batch_chars = [], [], 0
    if row_indices:
        yield np.array(row_indices), slices


def blocks(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into consecutive slices that each total under ``limit``, excluding the last item."""
    block_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    return iter_runs(block_ids)


def iter_runs(values: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive equal values."""
    starts = find_run_starts(values).tolist()
    return map(slice, starts, [*starts[1:], len(values)])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
