"""Language identification using multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of every labelled text. Each task pre-aggregates its counts, so the data
it shuffles and the data collected to the driver are bounded by languages times buckets, regardless
of corpus size. The log-probability matrix is broadcast, so scoring requires no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from quadrangle.llm.sharing import broadcast
from quadrangle.llm.texts import find_run_starts, iter_slice_batches

UNDETERMINED = "und"

# Together, these limits cap the broadcast matrix at 128 MB.
MAX_LANGUAGES = 256
_BUCKET_BITS = 17

_NUM_BUCKETS = 2**_BUCKET_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model with a log prior and a row of bucket log probabilities per language."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    max_order: int

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the most likely language of each text and its posterior probability."""
        log_likelihoods = np.zeros((len(texts), len(self.languages)))
        has_letter = np.zeros(len(texts), bool)
        for row_indices, slices in iter_slice_batches(texts):
            slice_indices, buckets, counts = _build_sparse_counts(
                slices, self.max_order
            )
            run_starts = find_run_starts(slice_indices)
            scored_rows = row_indices[slice_indices[run_starts]]
            has_letter[scored_rows] = True
            for column, weights in zip(log_likelihoods.T, self.log_probabilities):
                np.add.at(
                    column,
                    scored_rows,
                    np.add.reduceat(weights[buckets] * counts, run_starts),
                )

        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            log_joint = log_likelihoods[has_letter] + self.log_priors
            labels[has_letter] = np.array(self.languages, object)[
                log_joint.argmax(axis=1)
            ]
            scores[has_letter] = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
        columns = [pa.array(labels, pa.string()), pa.array(scores)]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])


def fit_language_model(
    examples: DataFrame, max_order: int = 4, smoothing: float = 0.1
) -> LanguageModel:
    """Train a model on the full ``text`` of every row labelled with a ``lang``.

    Rows with a null in either column are ignored, and duplicate rows are counted each time. An
    empty training set produces a model with no languages.
    """
    labelled = examples.select("lang", "text").dropna()
    docs_per_lang = dict(
        labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(docs_per_lang) > MAX_LANGUAGES:
        raise ValueError(f"lang holds more than {MAX_LANGUAGES} different values")
    languages = tuple(sorted(docs_per_lang))
    shape = (len(languages), _NUM_BUCKETS)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape, np.int64).ravel()
        lang_offsets = {lang: i * _NUM_BUCKETS for i, lang in enumerate(languages)}
        for batch in batches:
            row_offsets = np.array(
                [lang_offsets[lang] for lang in batch["lang"].to_pylist()]
            )
            for row_indices, slices in iter_slice_batches(batch["text"]):
                for slice_indices, buckets in _hash_ngrams(slices, max_order):
                    np.add.at(
                        totals, row_offsets[row_indices][slice_indices] + buckets, 1
                    )
        nonzero_cells = np.flatnonzero(totals)
        yield pa.record_batch({"cell": nonzero_cells, "n": totals[nonzero_cells]})

    cell_counts = (
        labelled.mapInArrow(count_ngrams, "cell long, n long")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros(shape)
    counts.flat[cell_counts[0].to_numpy()] = cell_counts[1].to_numpy()

    # Buckets never observed in training keep a weight of 0, so they favour no language.
    is_observed = counts.any(axis=0)
    smoothed = counts[:, is_observed] + smoothing
    log_probabilities = np.zeros(shape, np.float32)
    log_probabilities[:, is_observed] = np.log(
        smoothed / smoothed.sum(axis=1, keepdims=True)
    )
    doc_counts = np.array([docs_per_lang[lang] for lang in languages], float)
    log_priors = np.log(doc_counts / doc_counts.sum())
    return LanguageModel(languages, log_priors, log_probabilities, max_order)


def language_of(
    spark: SparkSession, model: LanguageModel, text: Column | str = "text"
) -> Column:
    """Return a struct column of ``lang_pred`` and its probability ``score``, using the full text.

    A text that is null or has no letters is labelled ``und`` with score 0, as is every text if the
    model has no languages. Ties are broken alphabetically by language.
    """
    broadcast_model = broadcast(spark, model)

    @arrow_udf("lang_pred string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        return broadcast_model.value.predict(texts)

    return predict_language(text)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` per row, even for null or duplicate ids."""
    prediction = language_of(docs.sparkSession, model).alias("predicted")
    return docs.select("doc_id", prediction).select("doc_id", "predicted.*")


def filter_by_predicted_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: tuple[str, ...] | None = None,
) -> DataFrame:
    """Return the original rows predicted to be in ``languages`` with at least ``min_score``.

    ``languages`` defaults to all of the model's languages. A model with no languages cannot
    classify anything, so all rows are kept.
    """
    if not model.languages:
        return docs
    allowed_langs = [
        lang for lang in languages or model.languages if lang != UNDETERMINED
    ]
    prediction = language_of(docs.sparkSession, model)
    return docs.filter(
        prediction["lang_pred"].isin(allowed_langs) & (prediction["score"] >= min_score)
    )


def _hash_ngrams(
    slices: list[str], max_order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the slice index and hash bucket of every n-gram, for orders 1 to ``max_order``.

    N-grams are taken from lowercased runs of letters, padded with a boundary marker at each end.
    """
    lowercased = [text.lower() for text in slices]
    utf32_bytes = " ".join(["", *lowercased, " " * max_order]).encode("utf-32-le")
    is_letter = np.strings.isalpha(np.frombuffer(utf32_bytes, "<U1"))
    code_points = np.frombuffer(utf32_bytes, "<u4") * is_letter
    slice_indices = np.arange(len(slices), dtype=np.uint32).repeat(
        [len(text) + 1 for text in lowercased]
    )

    n_positions = len(slice_indices)
    hashes = np.full(n_positions, _HASH_MULTIPLIER)
    inner_all_letters = np.ones(n_positions, bool)
    for offset in range(max_order):
        hashes = (
            hashes + code_points[offset : offset + n_positions]
        ) * _HASH_MULTIPLIER
        if offset < 2:
            in_word = is_letter[:n_positions] | is_letter[offset : offset + n_positions]
        else:
            in_word = inner_all_letters = (
                inner_all_letters & is_letter[offset - 1 : offset - 1 + n_positions]
            )
        ngram_starts = np.flatnonzero(in_word)
        yield slice_indices[ngram_starts], hashes[ngram_starts] >> (32 - _BUCKET_BITS)


def _build_sparse_counts(
    slices: list[str], max_order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the slice-by-bucket count matrix as row-major COO arrays: rows, columns and counts."""
    ngrams = _hash_ngrams(slices, max_order)
    cells = np.concatenate(
        [slice_indices << _BUCKET_BITS | buckets for slice_indices, buckets in ngrams]
    )
    cells, counts = np.unique(cells, return_counts=True)
    return (
        cells >> _BUCKET_BITS,
        (cells & (_NUM_BUCKETS - 1)).astype(np.intp),
        counts.astype(float),
    )
