"""A minimal perfect hash function that maps n distinct 64-bit keys to slots 0 to n - 1.

Based on Limasset et al., "Fast and scalable minimal perfect hashing for massive key sets" (2017).
Keys are hashed into a bit array. A key without a collision sets its bit, and colliding keys are
rehashed into a smaller array at the next level. A key's slot is the number of set bits before its
own. This takes about 3.3 bits per key and 1.6 probes per lookup on average, regardless of n.
"""

from typing import BinaryIO

import numpy as np

from quadrangle.llm.texts import lengths_to_offsets

_BITS_PER_KEY = 2
_WORD_DTYPE = np.dtype("<u8")


class PerfectHash:
    """A minimal perfect hash, stored as concatenated bit arrays and their sizes in 64-bit words."""

    def __init__(self, level_words: np.ndarray, words: np.ndarray) -> None:
        self._level_words = level_words
        self._words = words
        self._ranks = lengths_to_offsets(np.bitwise_count(words))

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        """Build the hash function for ``keys``. The result does not depend on their order."""
        if len(np.unique(keys)) < len(keys):
            raise ValueError("the keys of a perfect hash must be distinct")
        levels = []
        while len(keys):
            n_bits = 64 * -(-_BITS_PER_KEY * len(keys) // 64)
            bit_positions = _hash_to_bit_position(keys, len(levels), n_bits)
            is_singleton = np.bincount(bit_positions, minlength=n_bits) == 1
            levels.append(
                np.packbits(is_singleton, bitorder="little").view(_WORD_DTYPE)
            )
            keys = keys[~is_singleton[bit_positions]]
        level_words = np.array([len(level) for level in levels], _WORD_DTYPE)
        return cls(level_words, np.concatenate([np.empty(0, _WORD_DTYPE), *levels]))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. An unknown key maps to -1 or to another key's slot."""
        slots = np.full(len(keys), -1)
        unresolved = np.arange(len(keys))
        word_offset = 0
        for level, n_words in enumerate(self._level_words.tolist()):
            if not len(unresolved):
                break
            word, bit = np.divmod(
                _hash_to_bit_position(keys[unresolved], level, 64 * n_words), 64
            )
            prefix_bits = self._words[word_offset + word] << (63 - bit).astype(
                np.uint64
            )
            is_set = prefix_bits >> 63 == 1
            rank = self._ranks[word_offset + word] + np.bitwise_count(prefix_bits) - 1
            slots[unresolved[is_set]] = rank[is_set]
            unresolved = unresolved[~is_set]
            word_offset = word_offset + n_words
        return slots

    def to_bytes(self) -> bytes:
        """Serialize the level count, level sizes and bit arrays as little-endian 64-bit words."""
        n_levels = np.array([len(self._level_words)], _WORD_DTYPE)
        return b"".join(
            part.tobytes() for part in (n_levels, self._level_words, self._words)
        )

    @classmethod
    def read(cls, file: BinaryIO) -> "PerfectHash":
        """Deserialize the output of ``to_bytes``, leaving the file positioned just after it."""

        def read_words(count: int) -> np.ndarray:
            return np.frombuffer(
                file.read(_WORD_DTYPE.itemsize * int(count)), _WORD_DTYPE
            )

        level_words = read_words(read_words(1)[0])
        return cls(level_words, read_words(level_words.sum()))


def _hash_to_bit_position(keys: np.ndarray, level: int, n_bits: int) -> np.ndarray:
    # The constants are the increment and the two multipliers of the SplitMix64 generator.
    mixed = keys.astype(np.uint64) + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)
    mixed = (mixed ^ mixed >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ mixed >> 27) * np.uint64(0x94D049BB133111EB)
    return ((mixed ^ mixed >> 31) % np.uint64(n_bits)).astype(np.int64)
