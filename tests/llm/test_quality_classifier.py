"""Tests for the quality classifier. The low-quality text is synthetic."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from quadrangle.llm import attention
from quadrangle.llm.quality_classifier import fit_quality_model, filter_by_quality_score
from quadrangle.llm.queries import quality_scores
from tests.llm.corpus import documents, generate_text, read, read_texts


def test_scores_every_row_and_meets_held_out_accuracy(spark, corpus):
    rows = quality_scores(spark, corpus).collect()
    assert Counter((row.doc_id, row.score == 0) for row in rows) == Counter(
        (doc_id, not text.encode().split()) for doc_id, text in read_texts(corpus)
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    labels = dict(read(corpus, "labels", "doc_id", "quality"))
    is_correct = [
        r.predicted == labels[r.doc_id]
        for r in rows
        if r.held_out and r.doc_id in labels
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct)


def make_text_with_bad_passage(seed, num_passages, bad_index):
    passages = [generate_text(1000 * seed + i, 64) for i in range(num_passages)]
    return " ".join(
        passage.replace(" ", "$$$ ") if i == bad_index else passage
        for i, passage in enumerate(passages)
    )


def test_attention_locates_bad_passage_from_document_labels(spark):
    texts = [
        make_text_with_bad_passage(n, 8, n % 7 if n % 2 else None) for n in range(200)
    ]
    labels_df = spark.range(200).selectExpr("id AS doc_id", "1 - id % 2 AS quality")
    docs_df = documents(spark, texts)
    model = fit_quality_model(docs_df, labels_df, max_documents=120)

    unseen_texts = pa.array(
        [
            make_text_with_bad_passage(500, 20, 19),
            make_text_with_bad_passage(500, 20, None),
        ]
    )
    corrupted_pred, clean_pred = model.predict(unseen_texts).to_pylist()
    assert corrupted_pred["score"] < 0.3 < 0.7 < clean_pred["score"]
    assert np.argmax(corrupted_pred["attention"]) == 19
    refitted_model = fit_quality_model(
        docs_df.repartition(7), labels_df, max_documents=120
    )
    assert refitted_model.predict(unseen_texts) == model.predict(unseen_texts)


def test_empty_training_sample_gives_default_scores_and_keeps_all_rows(spark):
    docs_df = documents(spark, [generate_text(0, 50), None])
    labels_df = spark.range(2).selectExpr("id AS doc_id", "0 AS quality")
    model = fit_quality_model(docs_df, labels_df, max_bytes=10)
    assert model.predict(pa.array(["word", ""])).field("score").to_pylist() == [0.5, 0]
    assert filter_by_quality_score(docs_df, model).count() == 2


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = attention.init_weights(5, rng)
    instances = rng.normal(size=(9, 5))
    bag_sizes = np.array([1, 5, 3])
    labels = np.array([1, 0, 0.5])

    def loss(name, delta):
        perturbed_weights = weights | {name: weights[name] + delta}
        scores, _ = attention.classify(
            perturbed_weights, attention.encode(perturbed_weights, instances), bag_sizes
        )
        return -np.mean(labels * np.log(scores) + (1 - labels) * np.log(1 - scores))

    for name, gradient in attention.compute_gradients(
        weights, instances, bag_sizes, labels
    ).items():
        step = 1e-6 * rng.normal(size=gradient.shape)
        assert loss(name, step) - loss(name, -step) == pytest.approx(
            2 * np.sum(gradient * step), 1e-4
        )
