"""Document quality classifier using attention-based multiple-instance learning.

Labels apply to whole documents and do not identify the low-quality passages, so each document is
modeled as a bag of passages. Each passage is encoded, gated attention weights the encodings, and
their weighted mean is scored. The model is trained on a bounded sample of untruncated labelled
documents. It is only a few kilobytes, and scoring requires no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, octet_length, xxhash64

from quadrangle.llm import attention
from quadrangle.llm.columns import WORD_PATTERN, text_hash
from quadrangle.llm.passages import N_FEATURES, N_STYLE_FEATURES, iter_passage_batches
from quadrangle.llm.texts import lengths_to_offsets, iter_runs

MIN_SCORE = 0.7

# Lower bound on the scale, so standardization does not amplify near-constant style features.
_MIN_FEATURE_SCALE = 0.1


@dataclass(frozen=True)
class QualityModel:
    """Feature standardization parameters and network weights (``None`` if untrained)."""

    center: np.ndarray
    spread: np.ndarray
    weights: attention.Weights | None

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's ``score`` and the ``attention`` weight of each of its passages."""
        bag_sizes = np.zeros(len(texts), np.int64)
        hidden = []
        for row_indices, features in iter_passage_batches(texts):
            np.add.at(bag_sizes, row_indices, 1)
            if self.weights:
                hidden.append(
                    attention.encode(
                        self.weights, (features - self.center) / self.spread
                    )
                )

        has_passages = bag_sizes > 0
        scores = 0.5 * has_passages
        attn_weights = 1 / bag_sizes.repeat(bag_sizes)
        if hidden:
            scores[has_passages], attn_weights = attention.classify(
                self.weights, np.concatenate(hidden), bag_sizes[has_passages]
            )
        attn_lists = pa.ListArray.from_arrays(
            lengths_to_offsets(bag_sizes), attn_weights.astype(np.float32)
        )
        return pa.StructArray.from_arrays(
            [pa.array(scores), attn_lists], ["score", "attention"]
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_documents: int = 10_000,
    max_bytes: int = 32 * 2**20,
) -> QualityModel:
    """Train a quality model on the documents whose ``doc_id`` is labelled 0 or 1 in ``label_col``.

    Documents are sampled in hash order, up to ``max_documents`` untruncated texts and ``max_bytes``
    in total. Other label values, null ids and texts without words are ignored. Multiple labels for
    a document are averaged, and duplicate rows count once.
    """
    targets = (
        labels.filter(col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(avg(col(label_col).cast("double")).alias("target"))
    )
    texts = docs.select("doc_id", text_hash(), "text")
    sort_keys = [xxhash64("doc_id"), "text_hash"]
    sample = (
        texts.filter(
            col("text").rlike(WORD_PATTERN) & (octet_length("text") <= max_bytes)
        )
        .select("doc_id", "text_hash", octet_length("text").alias("size"))
        .distinct()
        .join(targets, "doc_id")
        .orderBy(*sort_keys)
        .limit(max_documents)
        .withColumn("total", F.sum("size").over(Window.orderBy(*sort_keys)))
        .filter(col("total") <= max_bytes)
    )
    examples = (
        texts.join(broadcast(sample), ["doc_id", "text_hash"])
        .select("total", "target", "text")
        .mapInArrow(_featurize_bags, "total long, target double, vectors binary")
        .dropDuplicates(["total"])
        .toArrow()
    )
    sort_indices = examples["total"].to_numpy().argsort()
    buffers = (examples["vectors"][i].as_buffer() for i in sort_indices)
    bags = [
        np.frombuffer(buffer, np.float16).reshape(-1, N_FEATURES) for buffer in buffers
    ]
    return _train_model(bags, examples["target"].to_numpy()[sort_indices])


def quality_of(model: QualityModel, text: Column | str = "text") -> Column:
    """Return a struct of the text's ``score`` (0 to 1) and per-passage ``attention`` weights.

    The full text is scored. Null texts and texts without words score 0. An untrained model scores
    all other texts 0.5.
    """

    @arrow_udf("score double, attention array<float>")
    def predict_quality(texts: pa.Array) -> pa.Array:
        return model.predict(texts)

    return predict_quality(text)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``attention`` per row, even for null or duplicate ids."""
    return docs.select("doc_id", quality_of(model).alias("judged")).select(
        "doc_id", "judged.*"
    )


def filter_by_quality_score(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows that score at least ``min_score``, unchanged.

    If the model is untrained, its scores are uninformative and all rows are kept.
    """
    return (
        docs.filter(quality_of(model)["score"] >= min_score) if model.weights else docs
    )


def _featurize_bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each text with the serialized feature vectors of its passages."""
    for batch in batches:
        bags = [bytearray() for _ in range(len(batch))]
        for row_indices, features in iter_passage_batches(batch["text"]):
            for run in iter_runs(row_indices):
                bags[row_indices[run.start]] += (
                    features[run].astype(np.float16).tobytes()
                )
        yield batch.drop_columns("text").append_column(
            "vectors", pa.array(bags, pa.binary())
        )


def _train_model(bags: list[np.ndarray], targets: np.ndarray) -> QualityModel:
    center = np.zeros(N_FEATURES, np.float32)
    scale = np.ones(N_FEATURES, np.float32)
    if not bags:
        return QualityModel(center, scale, None)
    center[:] = sum(bag.sum(axis=0, dtype=float) for bag in bags) / sum(map(len, bags))
    style_features = np.concatenate(
        [bag[:, :N_STYLE_FEATURES] for bag in bags], dtype=np.float32
    )
    scale[:N_STYLE_FEATURES] = np.maximum(
        style_features.std(axis=0), _MIN_FEATURE_SCALE
    )
    weights = attention.fit(bags, targets, lambda features: (features - center) / scale)
    return QualityModel(center, scale, weights)
