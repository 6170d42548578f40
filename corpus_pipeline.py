"""Five-stage pipeline that turns raw documents into training tokens.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. Each stage is fitted on and applied to the
output of the previous one. The first four only filter ``docs`` and preserve any extra columns.
All five accept empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from quadrangle.llm.decontamination import BenchmarkSearch
from quadrangle.llm.language import fit_language_model, filter_by_predicted_language
from quadrangle.llm.quality_classifier import fit_quality_model, filter_by_quality_score
from quadrangle.llm.queries import encode_with_digests, is_held_out, read_table
from quadrangle.llm.simhash import drop_near_duplicates
from quadrangle.operators.sizing import repartition_if_small
from quadrangle.session import build_session
from quadrangle.sources.scratch import materialize


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or has no confident language prediction.

    Rows with a null ``lang`` are classified like any other. Without training data, all rows are
    kept.
    """
    return filter_by_predicted_language(
        docs, fit_language_model(docs.filter(~is_held_out()))
    )


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a quality score below 0.7, which includes those with no words.

    If no document is labeled, all rows are kept.
    """
    labels = read_table(spark, sf_dir, "labels").filter(~is_held_out())
    return filter_by_quality_score(docs, fit_quality_model(docs, labels))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest id in each group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a 10-gram with a benchmark item or contain a shorter item in full.

    Documents with null or empty text never match and are kept.
    """
    return BenchmarkSearch(
        docs, read_table(spark, sf_dir, "benchmark")
    ).clean_documents()


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, with digests of the ids and of the decoded text.

    Null text produces no tokens.
    """
    return encode_with_digests(docs)


STAGES = [
    ("language_id", filter_by_language),
    ("quality_classifier", filter_by_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is materialized as Parquet in the shared checkpoint directory, so losing
    an executor never triggers recomputation of an earlier stage.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, repartition_if_small(docs, "doc_id"), sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "folder", help="holds the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    options = parser.parse_args()
    run(build_session(), options.folder).write.parquet(options.output)
