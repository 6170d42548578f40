"""Detect benchmark contamination in training documents using a positional inverted index.

Documents are tokenized once, and the postings (term, document, position) are stored as a table.
Each sliding window of a benchmark item is then run as a phrase query. Its rarest term generates
candidate start positions, the second rarest prunes nearly all false positives, and the long
postings lists of the other terms are read only for the remaining documents. Postings lists are
intersected with equi-joins on document, term and position, so neither a frequent word nor a heavily
duplicated passage causes partition skew.

Only DataFrame operations are used.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    asc_nulls_first,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    greatest,
    least,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    posexplode_outer,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    translate,
    when,
)

from quadrangle.llm.columns import (
    null_safe_filter_join,
    add_document_key,
    text_hash,
    text_or_empty,
    extract_words,
)
from quadrangle.sources.folders import write_table
from quadrangle.sources.scratch import materialize

WINDOW_WORDS = 10

# A table is broadcast only if its measured size is below this threshold.
BROADCAST_THRESHOLD_BYTES = 32 * 2**20

# Every non-alphanumeric ASCII character is a term delimiter. Listing them individually lets the
# regex engine use a bit set, which is twice as fast as testing ranges.
_TERM_PATTERN = (
    "[^"
    + "".join(f"\\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)

# Sentinel term appended after a document's last word. Its position equals the document length.
_END_MARKER = ""

_DOCUMENT_KEY = ["doc_id", "text_hash"]
_MATCH_COLUMNS = [*_DOCUMENT_KEY, "window_id", "start", "length"]


class BenchmarkSearch:
    """Find occurrences of word windows from ``items`` (``item_id``, ``text``) in ``docs``.

    ASCII letters are lowercased, and ASCII punctuation is treated as whitespace. A window is
    ``window_words`` consecutive words of an item, or the whole item if it is shorter. A positive
    ``slop`` also finds near matches: relative to the window's rarest word, each other word may be
    up to ``slop`` positions from its expected position. ``postings`` is a full index from
    ``build_inverted_index``; if omitted, only the words that occur in the items are indexed.

    Null texts are treated as empty. Documents with null or duplicate ids are each evaluated on
    their own text. Items that share an id are treated as one; an item with a null id counts towards
    the matched words but is omitted from ``item_ids``.
    """

    def __init__(
        self,
        docs: DataFrame,
        items: DataFrame,
        window_words: int = WINDOW_WORDS,
        slop: int = 0,
        postings: DataFrame | None = None,
        broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
    ) -> None:
        self._docs = docs
        self._slop = slop
        self._broadcast_bytes = broadcast_bytes
        item_windows = _build_item_windows(items, window_words)
        phrases = item_windows.select("words").distinct()
        windows = materialize(
            phrases.withColumn("window_id", monotonically_increasing_id())
        )
        self._items = (
            item_windows.join(windows, "words")
            .select("window_id", "item_id")
            .distinct()
        )

        terms = windows.select(
            "window_id",
            size("words").alias("length"),
            posexplode("words").alias("offset", "term"),
        )
        self._terms_are_few = self._fits(terms, octet_length("term"))
        if postings is None:
            vocabulary = terms.select(
                explode(array("term", lit(_END_MARKER))).alias("term")
            )
            postings = materialize(self._lists_of(_postings(docs), vocabulary))
        self._postings = postings
        self._terms = materialize(self._by_rarity(terms))
        self._matches = self._search(window_words)

    def matches(self) -> DataFrame:
        """Return one row per item and match location.

        The columns are ``doc_id``, ``item_id``, ``start``, ``length`` and ``distance``. Positions
        are zero-based word offsets. ``distance`` is the largest displacement of any word from its
        expected position, so it is 0 for an exact match.
        """
        item_matches = self._matches.join(self._items, "window_id")
        return item_matches.select(
            "doc_id", "item_id", "start", "length", "distance"
        ).distinct()

    def report(self) -> DataFrame:
        """Return one row of contamination statistics per document.

        The columns are ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` and ``n_near``. ``n_hit``
        is the number of words covered by exact matches, and ``item_ids`` is the sorted list of
        exactly matched items. ``n_near`` is the number of inexact matches.
        """
        exact_matches = self._matches.filter("distance = 0")
        doc_window = Window.partitionBy(*_DOCUMENT_KEY).orderBy("start", "length")
        match_end = when(col("distance") == 0, col("start") + col("length"))
        prev_max_end = F.max(match_end).over(
            doc_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        newly_covered = greatest(match_end - greatest("start", prev_max_end), lit(0))
        hit_counts = (
            self._matches.withColumn("gained", newly_covered)
            .groupBy(*_DOCUMENT_KEY)
            .agg(
                F.sum("gained").alias("n_hit"),
                count_if(col("distance") > 0).alias("n_near"),
            )
        )
        matched_items = (
            exact_matches.select(*_DOCUMENT_KEY, "window_id")
            .distinct()
            .join(self._items, "window_id")
            .groupBy(*_DOCUMENT_KEY)
            .agg(sort_array(collect_set("item_id")).alias("item_ids"))
        )
        doc_lengths = self._postings.filter(col("term") == _END_MARKER)
        doc_lengths, hit_counts, matched_items = (
            df.withColumn("document", struct(*_DOCUMENT_KEY)).drop(*_DOCUMENT_KEY)
            for df in (doc_lengths, hit_counts, matched_items)
        )
        return (
            doc_lengths.join(hit_counts, "document", "left")
            .join(matched_items, "document", "left")
            .select(
                "document.doc_id",
                col("position").cast("long").alias("n_words"),
                coalesce("n_hit", lit(0)).alias("n_hit"),
                coalesce("item_ids", array()).alias("item_ids"),
                coalesce("n_near", lit(0)).alias("n_near"),
            )
        )

    def clean_documents(self) -> DataFrame:
        """Return the original rows of the documents that have no matches."""
        matched_keys = self._documents_of(self._matches)
        return null_safe_filter_join(
            add_document_key(self._docs), matched_keys, "left_anti"
        ).select("row.*")

    def _by_rarity(self, terms: DataFrame) -> DataFrame:
        """Rank the terms of each window by ascending corpus frequency, starting at 1."""
        frequencies = self._lists_of(self._postings, terms).groupBy("term").count()
        rarest_first = Window.partitionBy("window_id").orderBy(
            asc_nulls_first("count"), "offset"
        )
        term_counts = terms.join(self._query_side(frequencies), "term", "left")
        return term_counts.withColumn("rarity", row_number().over(rarest_first)).drop(
            "count"
        )

    def _search(self, window_words: int) -> DataFrame:
        rarest_terms = self._query_side(self._terms.filter("rarity = 1"))
        candidates = self._postings.join(rarest_terms, "term").withColumns(
            {"start": col("position") - col("offset"), "distance": lit(0)}
        )
        pruned_candidates = self._intersect(candidates, self._postings, 2, 2)
        postings = null_safe_filter_join(
            self._postings, self._documents_of(pruned_candidates)
        )
        return self._intersect(pruned_candidates, postings, 3, max(window_words, 3))

    def _intersect(
        self,
        candidates: DataFrame,
        postings: DataFrame,
        first_rank: int,
        last_rank: int,
    ) -> DataFrame:
        """Keep candidates whose terms ranked ``first_rank`` to ``last_rank`` all match by position.

        A window with fewer than ``first_rank`` terms has its most frequent term rechecked.
        """
        min_rank = least(lit(first_rank), "length")
        max_rank = least(lit(last_rank), "length")
        terms = self._terms.filter(col("rarity").between(min_rank, max_rank)).drop(
            "length"
        )
        probes = (
            candidates.select(*_MATCH_COLUMNS, "distance")
            .join(self._query_side(terms), "window_id")
            .withColumn("shift", explode(sequence(lit(-self._slop), lit(self._slop))))
            .select(
                *_MATCH_COLUMNS,
                "rarity",
                "term",
                (col("start") + col("offset") + col("shift")).alias("position"),
                greatest("distance", F.abs("shift")).alias("distance"),
            )
        )
        return materialize(
            null_safe_filter_join(probes, self._lists_of(postings, terms).hint("merge"))
            .groupBy(*_MATCH_COLUMNS, "rarity")
            .agg(F.min("distance").alias("distance"))
            .groupBy(*_MATCH_COLUMNS)
            .agg(F.max("distance").alias("distance"), count("*").alias("found"))
            .filter(col("found") == max_rank - min_rank + 1)
            .drop("found")
        )

    def _lists_of(self, postings: DataFrame, terms: DataFrame) -> DataFrame:
        query_terms = self._query_side(terms.select("term").distinct())
        return postings.join(query_terms, "term", "left_semi")

    def _query_side(self, df: DataFrame) -> DataFrame:
        """Broadcast ``df`` if the query terms fit under the broadcast threshold.

        ``df`` must have at most one row per window term. Larger queries rely on Spark's skew join
        handling instead.
        """
        return broadcast(df) if self._terms_are_few else df

    def _documents_of(self, matches: DataFrame) -> DataFrame:
        doc_keys = matches.select(*_DOCUMENT_KEY).distinct()
        return broadcast(doc_keys) if self._fits(doc_keys, lit(0)) else doc_keys

    def _fits(self, df: DataFrame, text_bytes: Column) -> bool:
        """Return whether the estimated size of ``df`` is below the broadcast threshold.

        Each row counts as its text plus 64 bytes for numeric columns and hash table overhead.
        """
        return (df.agg(F.sum(text_bytes + 64)).first()[0] or 0) < self._broadcast_bytes


def build_inverted_index(docs: DataFrame, location: str) -> DataFrame:
    """Write the postings for all terms, so later benchmark searches need not rescan the texts."""
    return write_table(_postings(docs).sortWithinPartitions("term"), location)


def _postings(docs: DataFrame) -> DataFrame:
    terms = posexplode_outer(array_append(_extract_terms(text_or_empty()), _END_MARKER))
    hashed_docs = docs.select("doc_id", text_hash(), "text")
    return hashed_docs.select(*_DOCUMENT_KEY, terms.alias("position", "term"))


def _extract_terms(text: Column) -> Column:
    # lower() is much faster than translate(), but would also change non-ASCII letters.
    lowercased = when(octet_length(text) == length(text), lower(text)).otherwise(
        translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    )
    return extract_words(lowercased, _TERM_PATTERN)


def _build_item_windows(items: DataFrame, window_words: int) -> DataFrame:
    tokenized_items = items.select(
        "item_id", _extract_terms(text_or_empty()).alias("words")
    )
    window_starts = sequence(lit(1), greatest(size("words") - window_words + 1, lit(1)))
    return (
        tokenized_items.filter(size("words") > 0)
        .withColumn("first", explode(window_starts))
        .select("item_id", F.slice("words", col("first"), window_words).alias("words"))
    )
