"""Write a corpus as raw token ids with a minimal perfect hash index, and fetch documents by key.

Texts are shuffled once to range-partition them by key, and each task streams its partition into a
shard. Later stages shuffle only one small index entry per document. See ``token_files`` for the
file format.
"""

import json
from collections.abc import Callable, Iterator
from dataclasses import replace
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, xxhash64
from tokenizers import Tokenizer, pre_tokenizers

from quadrangle.llm.columns import text_hash, text_or_empty
from quadrangle.llm.fragments import FragmentEncoder, iter_text_blocks, to_utf8_buffer
from quadrangle.llm.sharing import broadcast
from quadrangle.llm.texts import blocks, lengths_to_offsets, iter_runs
from quadrangle.llm.token_files import (
    INDEX_ENTRY_DTYPE,
    MANIFEST_FILE,
    TokenStore,
    get_shard_path,
    whole_file,
    write_index,
)
from quadrangle.operators.ordering import first_per_key
from quadrangle.operators.sizing import (
    estimate_size_bytes,
    get_max_partition_bytes,
    get_shuffle_partitions,
)
from quadrangle.sources.folders import Folder
from quadrangle.sources.scratch import materialize

Encoder = Callable[[pa.Array], pa.ListArray]

_BLOCK_BYTES = 2**23
_KEYS_PER_BUCKET = 2**20
_IDS_PER_BATCH = 2**21
_FRAGMENTS_PER_CALL = 500


def write_token_store(
    docs: DataFrame,
    location: str,
    tokenizer_file: str,
    end_id: int = 0,
    shards: int | None = None,
) -> TokenStore:
    """Tokenize each ``text``, append ``end_id``, and store the token ids keyed by integer ``doc_id``.

    Null texts are treated as empty, and special token strings are encoded as ordinary text. Every
    row is written, with null ids first. The index excludes null ids and points to the first row
    written for a duplicate id. Empty input produces a store with no keys. ``location`` must not
    already contain a store and must be accessible through Arrow from every executor.
    """
    spark = docs.sparkSession
    folder = Folder(spark.sparkContext, location)
    if folder.contains("shards") or folder.contains("index"):
        raise FileExistsError(f"{folder.location} already holds a token store")
    for name in ("shards", "index"):
        Folder(spark.sparkContext, f"{folder.location}/{name}").create()

    tokenizer = Tokenizer.from_file(tokenizer_file)
    id_type = "<u2" if max(end_id, *tokenizer.get_vocab().values()) < 2**16 else "<u4"
    # Workers reuse broadcast values across tasks, which preserves the encoder's fragment cache.
    broadcast_encoder = broadcast(spark, _build_encoder(tokenizer))
    uri = folder.uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _write_shard(batches, uri, broadcast_encoder.value, id_type, end_id)

    n_partitions = shards or _get_default_shard_count(docs)
    entries = materialize(
        docs.select(
            col("doc_id").cast("long"), text_hash(), text_or_empty().alias("text")
        )
        .repartitionByRange(n_partitions, "doc_id", "text_hash")
        .sortWithinPartitions("doc_id", "text_hash")
        .mapInArrow(
            write_partition, "doc_id long, shard int, offset long, n_tokens int"
        )
    )
    n_shards, n_buckets = _write_indexes(entries, uri)
    manifest = {"id_type": id_type, "n_shards": n_shards, "n_buckets": n_buckets}
    folder.write_text(MANIFEST_FILE, json.dumps(manifest))
    return TokenStore(uri, **manifest)


def fetch_tokens(store: TokenStore, keys: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``start``, ``n_tokens`` and ``payload`` for each row found in the store.

    ``start`` is the total token count of all preceding documents. ``payload`` holds the document's
    token ids, including the end id, as little-endian unsigned 32-bit integers. Rows with a null or
    unknown ``doc_id`` are dropped.
    """
    lookup_keys = keys.select(col("doc_id").cast("long")).dropna()
    lookup_keys = lookup_keys.withColumn("fingerprint", xxhash64("doc_id"))
    entries = (
        _repartition_by_bucket(lookup_keys, store.n_buckets)
        .sortWithinPartitions("bucket")
        .mapInArrow(
            partial(_lookup_index_entries, replace(store)),
            "doc_id long, shard int, n_tokens int, offset long, start long",
        )
    )
    # Entries are far smaller than their payloads, so Spark must not coalesce partitions by size.
    return (
        entries.repartitionById(max(store.n_shards, 1), "shard")
        .sortWithinPartitions("shard", "offset")
        .mapInArrow(
            partial(_read_payloads, replace(store)),
            "doc_id long, start long, n_tokens int, payload binary",
        )
    )


def _get_default_shard_count(docs: DataFrame) -> int:
    """Return the input split count, capped at the shuffle partitions but at least the default parallelism."""
    spark = docs.sparkSession
    n_splits = min(
        estimate_size_bytes(docs) // get_max_partition_bytes(spark),
        get_shuffle_partitions(spark),
    )
    return max(n_splits, spark.sparkContext.defaultParallelism)


def _build_encoder(tokenizer: Tokenizer) -> Encoder:
    """Build a fragment-caching encoder for plain byte-level tokenizers, or else a full-text encoder."""
    tokenizer.no_truncation()
    tokenizer.no_padding()
    pre_tokenizer = tokenizer.pre_tokenizer
    vocabulary = tokenizer.get_vocab()
    if (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(byte in vocabulary for byte in pre_tokenizer.alphabet())
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    ):
        token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        token_bytes[list(vocabulary.values())] = [len(token) for token in vocabulary]
        return FragmentEncoder(partial(_encode_fragments, tokenizer, token_bytes))
    return partial(_encode_full_texts, tokenizer)


def _encode_text(tokenizer: Tokenizer, text: str | list[str]) -> np.ndarray:
    # This setting is lost when the tokenizer is serialized to an executor.
    tokenizer.encode_special_tokens = True
    [encoding] = tokenizer.encode_batch_fast(
        [text], is_pretokenized=isinstance(text, list), add_special_tokens=False
    )
    return np.array(encoding.ids, np.int32)


def _encode_full_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    return pa.array(
        [_encode_text(tokenizer, text.as_py()) for text in texts], pa.list_(pa.int32())
    )


def _encode_fragments(
    tokenizer: Tokenizer, token_bytes: np.ndarray, fragments: pa.StringArray
) -> pa.ListArray:
    """Encode fragments in batches, using token byte lengths to recover the fragment boundaries."""
    starts = range(0, len(fragments), _FRAGMENTS_PER_CALL)
    batches = (
        fragments[start : start + _FRAGMENTS_PER_CALL].to_pylist() for start in starts
    )
    token_ids = np.concatenate([_encode_text(tokenizer, batch) for batch in batches])
    offsets = np.searchsorted(
        lengths_to_offsets(token_bytes[token_ids]), to_utf8_buffer(fragments)[1]
    )
    return pa.ListArray.from_arrays(offsets, token_ids)


def _write_shard(
    batches: Iterator[pa.RecordBatch],
    uri: str,
    encode: Encoder,
    id_type: str,
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    shard = TaskContext.get().partitionId()
    tokens_written = 0
    with whole_file(uri, get_shard_path(shard)) as file:
        for block in iter_text_blocks(batches, _BLOCK_BYTES):
            token_ids = encode(block["text"])
            lengths = token_ids.value_lengths().to_numpy()
            payload = token_ids.flatten().to_numpy().astype(id_type)
            file.write(np.insert(payload, np.cumsum(lengths), end_id).tobytes())
            offsets = tokens_written + lengths_to_offsets(lengths + 1)
            tokens_written = offsets[-1]
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "shard": np.full(len(block), shard, np.int32),
                    "offset": offsets[:-1],
                    "n_tokens": lengths + 1,
                }
            )


def _write_indexes(entries: DataFrame, uri: str) -> tuple[int, int]:
    """Write the index files and return ``(n_shards, n_buckets)``. Collects one row per shard."""
    spark = entries.sparkSession
    shard_stats = entries.groupBy("shard").agg(F.sum("n_tokens"), count("*")).collect()
    shard_sizes = {shard: n_tokens for shard, n_tokens, _ in shard_stats}
    n_shards = max(shard_sizes, default=-1) + 1
    n_buckets = max(
        n_shards, sum(n_rows for *_, n_rows in shard_stats) // _KEYS_PER_BUCKET + 1
    )
    if not shard_stats:
        write_index(uri, 0, np.empty(0, INDEX_ENTRY_DTYPE))
        return n_shards, n_buckets
    shard_starts = spark.sparkContext.broadcast(
        np.fromiter(
            accumulate((shard_sizes.get(i, 0) for i in range(n_shards)), initial=0),
            np.int64,
        )
    )

    def write_bucket(bucket_key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        table = table.drop_null()
        records = np.empty(len(table), INDEX_ENTRY_DTYPE)
        for name in ("fingerprint", "shard", "n_tokens", "offset"):
            records[name] = table[name].to_numpy()
        records["start"] = shard_starts.value[records["shard"]] + records["offset"]
        write_index(uri, bucket_key[0].as_py(), records)
        return pa.table({"n_keys": [len(records)]})

    deduplicated = first_per_key(entries.dropna(), ["doc_id"], ["shard", "offset"])
    deduplicated = deduplicated.withColumn("fingerprint", xxhash64("doc_id"))
    # Add a placeholder row per bucket so that empty buckets also get an index file.
    placeholders = spark.range(n_buckets).toDF("fingerprint")
    bucketed = _repartition_by_bucket(
        deduplicated.unionByName(placeholders, allowMissingColumns=True), n_buckets
    )
    bucketed.groupBy("bucket").applyInArrow(write_bucket, "n_keys long").agg(
        F.sum("n_keys")
    ).collect()
    return n_shards, n_buckets


def _repartition_by_bucket(df: DataFrame, n_buckets: int) -> DataFrame:
    bucket = pmod("fingerprint", lit(n_buckets)).cast("int")
    return df.withColumn("bucket", bucket).repartitionById(n_buckets, "bucket")


def _lookup_index_entries(
    store: TokenStore, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for bucket_slice in iter_runs(batch["bucket"].to_numpy()):
            keys = batch[bucket_slice]
            found_indices, entries = store.locate(
                keys["bucket"][0].as_py(), keys["fingerprint"].to_numpy()
            )
            columns = {
                name: entries[name].copy() for name in INDEX_ENTRY_DTYPE.names[1:]
            }
            yield pa.record_batch(
                {"doc_id": keys["doc_id"].take(found_indices)} | columns
            )


def _read_payloads(
    store: TokenStore, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard_slice in iter_runs(batch["shard"].to_numpy()):
            for block_slice in blocks(
                batch["n_tokens"][shard_slice].to_numpy(), _IDS_PER_BATCH
            ):
                yield _add_payload_column(store, batch[shard_slice][block_slice])


def _add_payload_column(store: TokenStore, entries: pa.RecordBatch) -> pa.RecordBatch:
    lengths = entries["n_tokens"].to_numpy()
    chunks = store.read(
        entries["shard"][0].as_py(), entries["offset"].to_numpy(), lengths
    )
    token_ids = np.concatenate(list(chunks), dtype="<u4")
    offsets = (lengths_to_offsets(lengths) * token_ids.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(token_ids)]
    payload = pa.Array.from_buffers(pa.binary(), len(entries), buffers)
    return entries.select(["doc_id", "start", "n_tokens"]).append_column(
        "payload", payload
    )
