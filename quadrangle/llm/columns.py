"""Column expressions shared by the operators: text handling, word splitting and document keys."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    regexp_extract_all,
    struct,
    transform,
    xxhash64,
)

# In Spark regexes, whitespace is the space plus the characters from tab to carriage return.
WORD_PATTERN = r"\S+"


def text_or_empty(text: Column | str = "text") -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def extract_words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Extract all matches of ``pattern``; by default, the words separated by ASCII whitespace."""
    return regexp_extract_all(text, lit(pattern), 0)


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` reads it."""
    return transform(array(value), body)[0]


def text_hash() -> Column:
    """Hash the text to distinguish documents with a duplicate or null ``doc_id``."""
    return xxhash64("text").alias("text_hash")


def add_document_key(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and the input as a ``row`` struct to avoid name collisions."""
    return docs.select("doc_id", text_hash(), struct("*").alias("row"))


def null_safe_filter_join(
    df: DataFrame, other_df: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Semi-join ``df`` on all columns of ``other_df``, or anti-join if ``how`` is ``left_anti``.

    Join keys are compared with null-safe equality.
    """
    renamed = other_df.toDF(*(f"other_{name}" for name in other_df.columns))
    conditions = [
        col(name).eqNullSafe(col(f"other_{name}")) for name in other_df.columns
    ]
    return df.join(renamed, conditions, how)
