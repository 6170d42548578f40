"""Queries that run the operators with production settings on a folder of Parquet tables.

Each query returns one row per document, page or example. Large outputs, such as token ids, are
reduced to a digest so that results can be compared across runs or implementations.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
)

from quadrangle.llm.bpe import encode_texts
from quadrangle.llm.decontamination import BenchmarkSearch
from quadrangle.llm.fragments import resolve_vocabulary_path
from quadrangle.llm.html_extraction import extract_main_text
from quadrangle.llm.language import fit_language_model, identify_languages
from quadrangle.llm.merge_replay import Merges
from quadrangle.llm.quality_classifier import (
    MIN_SCORE,
    fit_quality_model,
    score_quality,
)
from quadrangle.llm.quality_rules import BASE_RULES, apply_quality_rules
from quadrangle.llm.sharding import assign_shards
from quadrangle.llm.simhash import near_duplicate_groups
from quadrangle.llm.token_files import TokenStore
from quadrangle.llm.token_store import fetch_tokens, write_token_store
from quadrangle.operators.sizing import repartition_if_small
from quadrangle.sources.folders import literal_path
from quadrangle.sources.scratch import scratch_location

TOKENIZER_FILE = "byte_bpe_50k.json"
RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``folder``."""
    return spark.read.parquet(literal_path(f"{folder}/{name}.parquet"))


def is_held_out() -> Column:
    """Return true for the 25% of documents held out from training, and false for a null id."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training split."""
    docs = _read_documents(spark, folder)
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's counts, whether it fails a base rule, and whether it passes all rules."""
    base_failed = arrays_overlap(
        "failed_rules", lit([rule.name for rule in BASE_RULES])
    )
    return apply_quality_rules(_read_documents(spark, folder)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def stored_token_ids(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents to a token store, then look up each by key for its offset and checksum.

    If ``target`` is not given, the store is written to a scratch location.
    """
    docs = read_table(spark, folder, "documents")
    location = target or scratch_location(spark, "tokens")
    write_result = write_token_store(
        docs, location, resolve_vocabulary_path(TOKENIZER_FILE, tokenizer_dir)
    )
    return fetch_tokens(TokenStore.open(write_result.uri), docs).select(
        "doc_id",
        "start",
        col("n_tokens").cast("long"),
        crc32("payload").alias("ids_crc32"),
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words of each document match a benchmark 10-gram, and which items match.

    ``n_near`` also counts near matches, in which the words are at most one position off.
    """
    items = read_table(spark, folder, "benchmark")
    sorted_item_ids = sort_array(col("item_ids").cast("array<string>"))
    report = BenchmarkSearch(_read_documents(spark, folder), items, slop=1).report()
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join(sorted_item_ids, ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        "n_near",
    )


def balanced_shards(spark: SparkSession, folder: str, n_shards: int = 24) -> DataFrame:
    """Assign each document a shard and slot, co-locating identical texts.

    ``law`` indicates that the shards are balanced by bytes. Bin packing does not guarantee where a
    document would go if a shard were added, so ``grown_shard`` is null.
    """
    return assign_shards(_read_documents(spark, folder), n_shards).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "n_tokens",
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash in hex and the lowest id in its near-duplicate group."""
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return near_duplicate_groups(_read_documents(spark, folder)).withColumn(
        "fingerprint", fingerprint_hex
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's main text, its length, and the path of its container element."""
    pages = repartition_if_small(read_table(spark, folder, "pages"), "page_id")
    return extract_main_text(pages).select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars"), "path"
    )


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded bytes."""
    return encode_with_digests(_read_documents(spark, folder), tokenizer_dir).drop(
        "ids"
    )


def encode_with_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, SHA-256 digests of the ids and decoded bytes, and ``ids``."""
    merges = Merges.read(resolve_vocabulary_path(RANK_FILE, tokenizer_dir))
    return encode_texts(docs, merges, round_trip=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a model fitted on the labels of the training split."""
    labels = read_table(spark, folder, "labels").filter(~is_held_out())
    model = fit_quality_model(read_table(spark, folder, "documents"), labels)
    return score_quality(_read_documents(spark, folder), model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= MIN_SCORE).cast("int").alias("predicted"),
        size("attention").alias("n_passages"),
    )


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_if_small(read_table(spark, folder, "documents"), "doc_id")
