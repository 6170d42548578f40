"""Heuristic quality rules, defined as thresholds and compiled into a single projection.

All metrics are computed per row with Spark's built-in string and array functions, so there is no
shuffle and no Python runs on the executors.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    lower,
    ltrim,
    regexp_count,
    regexp_replace,
    rtrim,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    try_divide,
    when,
)

from quadrangle.llm.columns import WORD_PATTERN, bind_once, text_or_empty, extract_words


@dataclass(frozen=True)
class QualityRule:
    """Inclusive ``low`` and ``high`` bounds on a count, or on its ratio to the ``per`` count.

    Texts with fewer than ``min_words`` words are too short to evaluate and pass the rule. A ratio
    with a zero denominator also passes.
    """

    name: str
    count: str
    per: str | None = None
    low: float | None = None
    high: float | None = None
    min_words: int = 0

    def is_broken(self, counts: Column) -> Column:
        """Return whether a struct of counts violates the rule. The result is never null."""
        value = counts[self.count]
        if self.per:
            value = try_divide(value, counts[self.per])
        out_of_range = (value < lit(self.low)) | (value > lit(self.high))
        return coalesce(out_of_range, lit(False)) & (
            counts["n_words"] >= self.min_words
        )


BASE_RULES = (
    QualityRule("too_short", "n_words", low=10),
    QualityRule("repeated_phrases", "n_repeat_words", per="n_words", high=0.2),
)

DEFAULT_RULES = (
    *BASE_RULES,
    QualityRule("too_long", "n_words", high=1_000_000),
    QualityRule("word_length", "word_chars", per="n_words", low=2, high=15),
    QualityRule("symbols", "n_symbols", per="n_words", high=0.1),
    QualityRule("capitals", "n_capitals", per="word_chars", high=0.5),
    QualityRule("stop_words", "n_stop_words", per="n_words", low=0.02, min_words=50),
    QualityRule("repeated_lines", "n_dup_lines", per="n_lines", high=0.5),
    QualityRule("bullet_lines", "n_bullet_lines", per="n_lines", high=0.9),
    QualityRule("cut_off_lines", "n_ellipsis_lines", per="n_lines", high=0.3),
)

# The most common function words in English, German, French and Spanish, one language per line.
STOP_WORDS = tuple("""
    the of and to a in is that for it with as was on be by at this are from have
    der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als
    de la le et les des en un du une que est pour qui dans au sur pas par il
    de la que el en y a los se del las un por con no una su para es al lo
    """.split())

_PHRASE_WORDS = 5


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Evaluate the quality rules on each row.

    Returns ``doc_id``, the counts from ``compute_text_counts``, ``failed_rules`` and a ``kept``
    flag. Null text is treated as empty. Rows with null or duplicate ids are evaluated as usual.
    """
    counts_df = docs.select(
        "doc_id", compute_text_counts(text_or_empty(), stop_words).alias("counts")
    )
    violations = [when(rule.is_broken(col("counts")), rule.name) for rule in rules]
    failed_rules = array_compact(array(*violations).cast("array<string>"))
    return counts_df.select(
        "doc_id",
        "counts.*",
        failed_rules.alias("failed_rules"),
        (size(failed_rules) == 0).alias("kept"),
    )


def compute_text_counts(text: Column, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """Return a struct of the counts that rules can reference.

    Words are delimited by ASCII whitespace. Lines are delimited by line feeds and are counted only
    if they contain a word. ``n_dup_lines`` counts lines that duplicate an earlier line.
    ``n_repeat_words`` counts words covered by a five-word phrase that occurs at least twice.
    """

    def build_counts(words: Column, lines: Column) -> Column:
        metrics = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_capitals": length(regexp_replace(text, r"\P{Lu}+", "")),
            "n_stop_words": size(
                F.filter(words, lambda word: lower(word).isin(*stop_words))
            ),
            "n_repeat_words": bind_once(
                _build_phrases(words), _count_repeated_phrase_words
            ),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_bullet_lines": size(F.filter(lines, _starts_with_bullet)),
            "n_ellipsis_lines": size(F.filter(lines, _ends_in_ellipsis)),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in metrics.items())
        )

    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return bind_once(
        extract_words(text),
        lambda words: bind_once(
            non_blank_lines, lambda lines: build_counts(words, lines)
        ),
    )


def _starts_with_bullet(line: Column) -> Column:
    return substring(ltrim(line, lit(" \t")), 1, 2).isin("- ", "* ", "• ", "‣ ", "◦ ")


def _ends_in_ellipsis(line: Column) -> Column:
    trimmed = rtrim(line, lit(" \t\r"))
    return (line.contains("...") & trimmed.endswith("...")) | (
        line.contains("…") & trimmed.endswith("…")
    )


def _build_phrases(words: Column) -> Column:
    def build_phrase(first_word: Column, start: Column) -> Column:
        # Inside a lambda, slice() would copy the entire word array for every phrase.
        return concat_ws(
            " ", first_word, *(words[start + i] for i in range(1, _PHRASE_WORDS))
        )

    n_phrases = greatest(size(words) - _PHRASE_WORDS + 1, lit(0))
    return transform(F.slice(words, 1, n_phrases), build_phrase)


def _count_repeated_phrase_words(phrases: Column) -> Column:
    """Count the words covered by repeated phrases.

    Sorting makes duplicates adjacent, which keeps the cost at O(n log n) even for very long texts.
    """

    def find_duplicate_positions(sorted_phrases: Column) -> Column:
        def has_duplicate(entry: Column, i: Column) -> Column:
            prev_entry = get(sorted_phrases, i - 1)
            next_entry = get(sorted_phrases, i + 1)
            return (entry["phrase"] == prev_entry["phrase"]) | (
                entry["phrase"] == next_entry["phrase"]
            )

        return sort_array(F.filter(sorted_phrases, has_duplicate)["at"])

    def count_covered_words(positions: Column) -> Column:
        increments = transform(
            positions,
            lambda pos, i: least(pos - get(positions, i - 1), lit(_PHRASE_WORDS)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    indexed_phrases = transform(
        phrases, lambda text, pos: struct(text.alias("phrase"), pos.alias("at"))
    )
    n_covered = bind_once(
        bind_once(sort_array(indexed_phrases), find_duplicate_positions),
        count_covered_words,
    )
    return when(size(array_distinct(phrases)) == size(phrases), 0).otherwise(n_covered)
