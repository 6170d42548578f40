"""Token store file format and single-document lookup by key.

``shards/N.ids``
    Raw little-endian token ids. Read in order of N, the shards hold documents sorted by key.
``index/N.mph``
    The index for keys whose fingerprint modulo the number of index files is N: a minimal perfect
    hash function followed by one ``INDEX_ENTRY_DTYPE`` record per slot.
``store.json``
    The token id dtype and file counts. It is written last, so it also marks the store as complete.

A fingerprint is the XXH64 hash of a key's eight bytes. Fingerprints never collide, so comparing
against the stored fingerprint rejects every key that is not in the store.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash

from quadrangle.llm.perfect_hash import PerfectHash
from quadrangle.sources.folders import resolve_arrow_path

MANIFEST_FILE = "store.json"

# Positions are in tokens: ``offset`` is relative to the shard, ``start`` to the whole store.
INDEX_ENTRY_DTYPE = np.dtype(
    [
        ("fingerprint", "<i8"),
        ("shard", "<i4"),
        ("n_tokens", "<i4"),
        ("offset", "<i8"),
        ("start", "<i8"),
    ]
)


def get_shard_path(shard: int) -> str:
    """Return a shard's path relative to the store root."""
    return f"shards/{shard:07d}.ids"


def get_index_path(bucket: int) -> str:
    """Return an index file's path relative to the store root."""
    return f"index/{bucket:07d}.mph"


@contextmanager
def whole_file(uri: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so failed or retried tasks are safe."""
    filesystem, root = resolve_arrow_path(uri)
    temp_path = f"{root}/{name}.{uuid.uuid4().hex}.draft"
    with filesystem.open_output_stream(temp_path, compression=None) as file:
        yield file
    filesystem.move(temp_path, f"{root}/{name}")


def write_index(uri: str, bucket: int, entries: np.ndarray) -> None:
    """Write a bucket's index file. The entries must have distinct fingerprints."""
    perfect_hash = PerfectHash.build(entries["fingerprint"])
    entries_by_slot = np.empty_like(entries)
    entries_by_slot[perfect_hash.slots(entries["fingerprint"])] = entries
    with whole_file(uri, get_index_path(bucket)) as file:
        file.write(perfect_hash.to_bytes())
        file.write(entries_by_slot.tobytes())


@dataclass(frozen=True)
class TokenStore:
    """Token store reader. ``store[doc_id]`` returns a document's token ids without using Spark."""

    uri: str
    id_type: str
    n_shards: int
    n_buckets: int
    _functions: dict = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    @classmethod
    def open(cls, uri: str) -> "TokenStore":
        """Open the store at a URI or an absolute local path."""
        filesystem, root = resolve_arrow_path(uri)
        with filesystem.open_input_stream(f"{root}/{MANIFEST_FILE}") as file:
            return cls(uri, **json.loads(file.read()))

    def __getitem__(self, key: int) -> np.ndarray:
        """Return a key's token ids, in two reads (entry and ids) once its hash function is cached."""
        digest = xxhash.xxh64_digest(
            int(key).to_bytes(8, "little", signed=True), seed=42
        )
        fingerprint = int.from_bytes(digest, "big", signed=True)
        found_indices, entries = self.locate(
            fingerprint % self.n_buckets, np.array([fingerprint])
        )
        if not len(found_indices):
            raise KeyError(key)
        [token_ids] = self.read(
            int(entries["shard"][0]), entries["offset"], entries["n_tokens"]
        )
        return token_ids

    def locate(
        self, bucket: int, fingerprints: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up fingerprints in a bucket. Return the input indices of the matches and their entries."""
        with self._open(get_index_path(bucket)) as file:
            if bucket not in self._functions:
                self._functions[bucket] = PerfectHash.read(file), file.tell()
            perfect_hash, header_size = self._functions[bucket]
            slots = perfect_hash.slots(fingerprints)
            candidates = np.flatnonzero(slots >= 0)
            if not len(candidates):
                return candidates, np.empty(0, INDEX_ENTRY_DTYPE)
            min_slot = int(slots[candidates].min())
            max_slot = int(slots.max())
            n_bytes = (max_slot - min_slot + 1) * INDEX_ENTRY_DTYPE.itemsize
            byte_offset = header_size + min_slot * INDEX_ENTRY_DTYPE.itemsize
            entries = np.frombuffer(
                file.read_at(n_bytes, byte_offset), INDEX_ENTRY_DTYPE
            )[slots[candidates] - min_slot]
        is_match = entries["fingerprint"] == fingerprints[candidates]
        return candidates[is_match], entries[is_match]

    def read(
        self, shard: int, offsets: np.ndarray, lengths: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the token ids in the given shard ranges, merging contiguous ranges into one array."""
        ends = offsets + lengths
        item_size = np.dtype(self.id_type).itemsize
        gaps = np.flatnonzero(offsets[1:] != ends[:-1])
        starts = offsets[np.append(0, gaps + 1)]
        ends = ends[np.append(gaps, -1)]
        with self._open(get_shard_path(shard)) as file:
            for start, end in zip(starts.tolist(), ends.tolist()):
                raw = file.read_at((end - start) * item_size, start * item_size)
                if len(raw) < (end - start) * item_size:
                    raise EOFError(f"{self.uri}/{get_shard_path(shard)} is cut short")
                yield np.frombuffer(raw, self.id_type)

    def _open(self, name: str) -> pa.NativeFile:
        filesystem, root = resolve_arrow_path(self.uri)
        return filesystem.open_input_file(f"{root}/{name}")
