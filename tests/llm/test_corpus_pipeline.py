from collections import Counter

import pytest

import corpus_pipeline
from quadrangle.llm import queries
from quadrangle.sources import folders, scratch
from tests.llm.corpus import read, read_texts
from tests.llm.test_decontamination import compute_expected_overlaps
from tests.llm.test_simhash import fingerprint, brute_force_components
from tests.support.compare import to_sorted_tuples
from tests.test_retries import fail_first_attempt


def test_each_stage_filters_previous_stage_output(spark, corpus, monkeypatch):
    stage_outputs = []

    def materialize_spy(df):
        stage_outputs.append(scratch.materialize(df))
        return stage_outputs[-1]

    monkeypatch.setattr(corpus_pipeline, "materialize", materialize_spy)
    token_rows = corpus_pipeline.run(spark, corpus).collect()
    stage_dfs = [queries.read_table(spark, corpus, "documents"), *stage_outputs[:-1]]
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs)
    raw, language_filtered, quality_filtered, deduplicated, decontaminated = (
        Counter(df.collect()) for df in stage_dfs
    )
    assert (
        raw >= language_filtered >= quality_filtered >= deduplicated >= decontaminated
    )

    assert not any(
        any(map(str.isalpha, row.text or "")) for row in raw - language_filtered
    )
    labels = dict(read(corpus, "labels", "doc_id", "quality")) | {None: None}
    labelled_rows = [
        row for row in language_filtered if labels.get(row.doc_id) is not None
    ]
    assert sum(
        (row in quality_filtered) == labels[row.doc_id] for row in labelled_rows
    ) >= 0.98 * len(labelled_rows)
    components = brute_force_components(
        {fingerprint(row.text) for row in quality_filtered}
    )
    retained_components = [
        components[fingerprint(row.text)] for row in deduplicated.elements()
    ]
    assert sorted(retained_components) == sorted(set(components.values()))
    contaminated = {
        doc
        for doc, overlap in zip(read_texts(corpus), compute_expected_overlaps(corpus))
        if overlap[-1]
    }
    assert set(decontaminated) == {
        row for row in deduplicated if (row.doc_id, row.text) not in contaminated
    }
    assert Counter(row.doc_id for row in token_rows) == Counter(
        row.doc_id for row in decontaminated
    )
    assert all(len(row.ids) == row.n_tokens > 0 for row in token_rows)


@pytest.mark.parametrize("query", [queries.stored_token_ids, queries.near_duplicates])
def test_task_retries_do_not_change_results(spark, odd_texts, monkeypatch, query):
    expected = to_sorted_tuples(query(spark, odd_texts))
    monkeypatch.setattr(
        scratch,
        "write_table",
        lambda df, path: folders.write_table(fail_first_attempt(df), path),
    )
    assert to_sorted_tuples(query(spark, odd_texts)) == expected
