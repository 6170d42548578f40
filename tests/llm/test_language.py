import math
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from quadrangle.llm.language import fit_language_model, filter_by_predicted_language
from quadrangle.llm.queries import document_languages
from tests.llm.corpus import documents, generate_text, read, read_texts
from tests.support.compare import to_sorted_tuples


def test_predicts_language_for_every_row_containing_letters(spark, corpus):
    rows = document_languages(spark, corpus).collect()
    assert Counter(
        (row.doc_id, row.held_out, row.lang_pred == "und") for row in rows
    ) == Counter(
        (
            i,
            i is not None and zlib.crc32(b"%d" % i) % 4 == 2,
            not any(map(str.isalpha, text)),
        )
        for i, text in read_texts(corpus)
    )
    assert all(0 <= row.score <= 1 for row in rows)
    labels = dict(read(corpus, "documents", "doc_id", "lang"))
    is_correct = [
        r.lang_pred == labels[r.doc_id] for r in rows if r.held_out and labels[r.doc_id]
    ]
    assert sum(is_correct) >= 0.99 * len(is_correct)


def count_ngrams(text):
    words = [f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
    ngrams = (
        w[i : i + n] for w in words for n in range(1, 5) for i in range(len(w) - n + 1)
    )
    return Counter(ngram for ngram in ngrams if ngram != " ")


def test_score_matches_naive_bayes_posterior(spark):
    examples = [
        ("x", "Abba, cab"),
        ("x", "bad"),
        ("y", "dab édda"),
        (None, "ab"),
        ("y", None),
    ]
    model = fit_language_model(
        spark.createDataFrame(examples, ["lang", "text"]), smoothing=2
    )
    counts = {"x": count_ngrams("Abba, cab bad"), "y": count_ngrams("dab édda")}
    vocabulary = counts["x"] + counts["y"]
    joint_probs = {
        lang: prior
        * math.prod(
            ((counts[lang][ngram] + 2) / (counts[lang].total() + 2 * len(vocabulary)))
            ** frequency
            for ngram, frequency in count_ngrams("Ab da-zz").items()
            if ngram in vocabulary
        )
        for lang, prior in (("x", 2 / 3), ("y", 1 / 3))
    }
    best_lang = max(joint_probs, key=joint_probs.get)
    assert model.predict(pa.array(["Ab da-zz"])).to_pylist() == [
        {
            "lang_pred": best_lang,
            "score": pytest.approx(
                joint_probs[best_lang] / sum(joint_probs.values()), rel=1e-5
            ),
        }
    ]


def test_prediction_uses_full_text_and_breaks_ties_by_name(spark):
    examples = [
        ("en", generate_text(0, 99)),
        ("en-too", generate_text(0, 99)),
        ("de", generate_text(0, 99, "de")),
    ]
    model = fit_language_model(spark.createDataFrame(examples, ["lang", "text"]))
    mostly_german = f"{generate_text(1, 30_000)} {generate_text(1, 60_000, 'de')}"
    docs_df = documents(spark, [mostly_german, generate_text(2, 9), "1", None])
    assert to_sorted_tuples(
        filter_by_predicted_language(docs_df, model, languages=("de",)).select("doc_id")
    ) == [(0,)]
    assert to_sorted_tuples(
        filter_by_predicted_language(docs_df, model, languages=("en",)).select("doc_id")
    ) == [(1,)]


def test_untrained_model_predicts_undetermined_and_keeps_all_rows(spark):
    docs_df = documents(spark, ["words", None])
    model = fit_language_model(docs_df.selectExpr("text", "string(NULL) AS lang"))
    assert model.predict(pa.array(["words"])).to_pylist() == [
        {"lang_pred": "und", "score": 0}
    ]
    assert filter_by_predicted_language(docs_df, model).count() == 2
