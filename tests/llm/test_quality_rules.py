import re
from collections import Counter

from quadrangle.llm.quality_rules import QualityRule, apply_quality_rules
from quadrangle.llm.queries import rule_verdicts
from tests.llm.corpus import documents, generate_text, read, read_texts
from tests.support.compare import physical_plan, to_sorted_tuples


def counts(text):
    words = re.findall(r"\S+", text, re.ASCII)
    lines = [line for line in text.split("\n") if re.search(r"\S", line, re.ASCII)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 5 * len(repeated_positions) > len(words),
    )


def test_counts_match_brute_force(spark, corpus):
    rows = rule_verdicts(spark, corpus).collect()
    assert Counter(row[:7] for row in rows) == Counter(
        (i, *counts(t)) for i, t in read_texts(corpus)
    )
    assert not any(row.kept for row in rows if row.base_failed)
    labels = dict(read(corpus, "labels", "doc_id", "quality"))
    labelled_rows = [
        r
        for r in rows
        if r.doc_id is not None and r.doc_id in labels and not r.base_failed
    ]
    assert sum(row.kept == labels[row.doc_id] for row in labelled_rows) >= 0.98 * len(
        labelled_rows
    )


def test_each_rule_flags_only_its_target_case(spark):
    lines = [generate_text(seed, 4) for seed in range(6)]
    cases = {
        "too_short": generate_text(0, 9),
        "repeated_phrases": f"{generate_text(0, 12)} " * 2,
        "word_length": generate_text(0, 20).replace(" ", "o" * 20 + " "),
        "symbols": generate_text(0, 20).replace(" ", "| "),
        "capitals": generate_text(0, 20).upper(),
        "stop_words": " ".join(f"item{n}" for n in range(60)),
        "repeated_lines": "\n".join(generate_text(0, 40).split()),
        "bullet_lines": "\n".join(f" - {line}" for line in lines),
        "cut_off_lines": "... \n".join(lines),
    }
    result_df = apply_quality_rules(
        documents(spark, [*cases.values(), generate_text(0, 10)])
    )
    assert [
        row[1] for row in to_sorted_tuples(result_df.select("doc_id", "failed_rules"))
    ] == [
        *([name] for name in cases),
        [],
    ]


def test_custom_rules_have_inclusive_bounds_and_compile_to_projection(spark):
    docs_df = spark.range(4).selectExpr(
        "id AS doc_id", "repeat('# ', id) || 'a b' AS text"
    )
    result_df = apply_quality_rules(
        docs_df, [QualityRule("marks", "n_symbols", "n_words", 1 / 3, 0.5)]
    )
    assert to_sorted_tuples(result_df.filter("kept").select("doc_id")) == [(1,), (2,)]
    assert not re.search("Exchange|Python|Generate", physical_plan(result_df))
