"""Vectorized byte-pair encoding (BPE) that applies merges in rank order to a batch of words.

All words are concatenated into one linked list of tokens. An inverted index maps each mergeable
pair to its positions. A merge updates only those positions, then indexes the pairs that the new
tokens form with their neighbors, so no word has to be scanned for its best pair. Consecutive
independent merges are applied in one step, with the same result as applying them sequentially.
"""

import base64
import heapq
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa

from quadrangle.llm.texts import iter_runs

# Sentinel for a position that was merged into the preceding token, or for a missing neighbor.
_NONE = -1


@dataclass(frozen=True)
class Merges:
    """A BPE vocabulary in which a token's id is also the rank of the merge that produces it.

    ``parts`` holds the pair each token is merged from, and ``first_use`` holds the lowest rank of
    any merge that takes the token as input.
    """

    tokens: pa.BinaryArray
    byte_ids: np.ndarray
    parts: np.ndarray
    first_use: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray

    @classmethod
    def read(cls, path: str) -> "Merges":
        """Load a rank file in which each line holds a base64-encoded token and its rank."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls.from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in lines}
        )

    @classmethod
    def from_ranks(cls, ranks: dict[bytes, int]) -> "Merges":
        """Build the vocabulary from a token-to-rank mapping.

        Every byte must have a rank, and every longer token must be a merge of two earlier tokens.
        """
        vocab_size = max(ranks.values()) + 1
        tokens = [None] * vocab_size
        parts = np.full((vocab_size, 2), _NONE)
        for token, rank in ranks.items():
            tokens[rank] = token
            if len(token) > 1:
                parts[rank] = _find_last_merge(token, ranks)
        byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
        first_use = np.full(vocab_size, vocab_size)
        merged_ids = np.flatnonzero(parts[:, 0] != _NONE)
        np.minimum.at(first_use, parts[merged_ids].ravel(), merged_ids.repeat(2))
        keys = parts[:, 0] * vocab_size + parts[:, 1]
        order = np.argsort(keys).astype(np.int32)
        return cls(
            pa.array(tokens, pa.binary()),
            byte_ids,
            parts,
            first_use,
            keys[order],
            order,
        )

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each token pair, or -1 if the pair has no merge."""
        keys = left.astype(np.int64) * len(self.tokens) + right
        indices = np.searchsorted(self.pair_keys[:-1], keys)
        return np.where(
            self.pair_keys[indices] == keys, self.pair_ranks[indices], _NONE
        )


def _find_last_merge(token: bytes, ranks: dict[bytes, int]) -> tuple[int, int]:
    """Return the ids of the pair whose merge produces ``token``.

    The pair is the same in every text, because no merge crosses the token's boundaries.
    """
    token_rank = ranks[token]
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        pair_ranks = [
            ranks.get(left + right, token_rank) for left, right in zip(parts, parts[1:])
        ]
        best_idx = pair_ranks.index(min(pair_ranks))
        if pair_ranks[best_idx] >= token_rank:
            raise ValueError(
                f"token {token_rank} does not arise from merges of lower rank"
            )
        parts[best_idx : best_idx + 2] = [parts[best_idx] + parts[best_idx + 1]]
    return ranks[parts[0]], ranks[parts[1]]


def apply_merges(merges: Merges, data: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Return the token ids of each word, given the bytes and offsets of non-empty words."""
    return _MergeState(merges, data, offsets).run()


class _MergeState:
    def __init__(self, merges: Merges, data: np.ndarray, offsets: np.ndarray) -> None:
        self._merges, self._offsets = merges, offsets
        # Each array has a trailing sentinel element, which a missing neighbor (-1) points to.
        self._token = np.append(merges.byte_ids[data], np.int32(_NONE))
        self._next = np.arange(1, len(data) + 2, dtype=np.int32)
        self._previous = self._next - 2
        self._next[offsets[1:] - 1] = self._previous[offsets[:-1]] = _NONE
        self._positions: dict[int, list[np.ndarray]] = {}
        self._pending: list[int] = []
        for start in range(0, len(data), 2**18):
            self._index(np.arange(start, min(start + 2**18, len(data)), dtype=np.int32))

    def run(self) -> pa.ListArray:
        while self._pending:
            self._merge(self._independent_ranks())
        positions = np.flatnonzero(self._token != _NONE)
        return pa.ListArray.from_arrays(
            np.searchsorted(positions, self._offsets), self._token[positions]
        )

    def _index(self, positions: np.ndarray) -> None:
        """Add the pairs starting at ``positions`` to the inverted index, keyed by merge rank."""
        positions = positions[self._next[positions] != _NONE]
        ranks = self._merges.ranks_of(
            self._token[positions], self._token[self._next[positions]]
        )
        mergeable = np.flatnonzero(ranks != _NONE)
        order = mergeable[np.argsort(ranks[mergeable])]
        positions, ranks = positions[order], ranks[order]
        for run in iter_runs(ranks):
            rank = ranks.item(run.start)
            if rank not in self._positions:
                heapq.heappush(self._pending, rank)
            self._positions.setdefault(rank, []).append(positions[run])

    def _independent_ranks(self) -> list[int]:
        """Pop the lowest pending ranks that can be applied together.

        Stops before the first merge that could overlap with them or depend on their output tokens.
        """
        ranks = []
        left_ids = set()
        right_ids = set()
        rank_limit = len(self._merges.tokens)
        while self._pending and (rank := self._pending[0]) < rank_limit:
            left, right = self._merges.parts[rank].tolist()
            if left in right_ids or right in left_ids:
                break
            ranks.append(heapq.heappop(self._pending))
            left_ids.add(left)
            right_ids.add(right)
            rank_limit = min(rank_limit, self._merges.first_use.item(rank))
        return ranks

    def _merge(self, ranks: list[int]) -> None:
        postings = [np.concatenate(self._positions.pop(rank)) for rank in ranks]
        positions = np.concatenate(postings)
        merged_ids = np.array(ranks).repeat(list(map(len, postings)))
        left, right = self._merges.parts[merged_ids].T
        # An index entry is stale if an earlier merge consumed either of its tokens.
        valid = np.flatnonzero(
            (self._token[positions] == left)
            & (self._token[self._next[positions]] == right)
        )
        if not len(valid):
            return
        if (left == right).any():
            valid = valid[np.argsort(positions[valid])]
            valid = valid[self._wins_overlap(positions[valid])]
        positions = positions[valid]
        merged_ids = merged_ids[valid]
        right_positions = self._next[positions]
        successors = self._next[right_positions]
        self._token[positions], self._token[right_positions] = merged_ids, _NONE
        # A predecessor consumed in this step is part of a new token, which is indexed anyway.
        predecessors = self._previous[positions]
        self._next[positions], self._previous[successors] = successors, positions
        self._index(
            np.concatenate(
                [positions, predecessors[self._token[predecessors] != _NONE]]
            )
        )

    def _wins_overlap(self, positions: np.ndarray) -> np.ndarray:
        """Return a mask of the pairs to merge, resolving overlaps from left to right.

        Pairs overlap within a run of identical tokens, so only every other one is merged.
        """
        indices = np.arange(len(positions))
        overlaps = np.append(False, self._next[positions[:-1]] == positions[1:])
        run_start = np.maximum.accumulate(np.where(overlaps, 0, indices))
        return (indices - run_start) % 2 == 0
