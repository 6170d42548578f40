"""Small text tables covering edge cases. All texts, pages and chat turns are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

# Extra columns whose names collide with those the operators create. They must not affect results.
CONFLICTING_COLUMNS = "score shard fingerprint row key text_hash term ids host path part count a.b".split()


def _build_schema(**columns):
    return pa.schema(columns | dict.fromkeys(CONFLICTING_COLUMNS, pa.string()))


_ID, _TEXT = pa.int64(), pa.string()
SCHEMAS = {
    "documents": _build_schema(doc_id=_ID, text=_TEXT, lang=_TEXT),
    "labels": _build_schema(doc_id=_ID, quality=pa.int32()),
    "benchmark": _build_schema(item_id=_ID, text=_TEXT),
    "pages": _build_schema(page_id=_ID, url=_TEXT, html=_TEXT),
    "conversations": _build_schema(conv_id=_ID, turn=_ID, role=_TEXT, text=_TEXT),
}

_VOCABULARIES = {
    "en": "the of and with this that house water light night through thinking weather".split(),
    "de": "der die und nicht für schön größe zwischen gemütlich straße mädchen zeitung".split(),
}
BENCHMARK_QUESTION = "Which seven rivers, asked Émile, run south past 12 old mills before they meet the sea?"


def generate_text(seed, num_words, lang="en"):
    return " ".join(random.Random(seed).choices(_VOCABULARIES[lang], k=num_words))


def odd_corpus():
    edge_case_texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "12345 !!!",
        "one",
        "Two WORDS",
        "ÉCOLE École école İ ß \x00 a\x1cb a\x85b a\xa0b a\u2003 b \u3000",
        "日本語のテキスト 🙂🙂 e\u0301 it's I'LL we've  \n\n  x ''s <|endoftext|> ٣٤",
        "a" * 3001 + " " * 700 + "=" * 999,
        "same line\n\nsame line\n \nsame line\r\n- item\nand so on...\n#*$%&|<>",
        "so " * 400,
        BENCHMARK_QUESTION,
        f"{generate_text(1, 20)} {BENCHMARK_QUESTION.upper()} {BENCHMARK_QUESTION} {BENCHMARK_QUESTION[:60]}",
        f"{generate_text(2, 45_000)} {BENCHMARK_QUESTION}",
        "x" * 300_000,
    ]
    clean_rows = [
        (100 + i, generate_text(i, 150, lang), lang)
        for i, lang in enumerate(["en", "de"] * 12)
    ]
    low_quality_rows = [
        (200 + i, generate_text(i, 150).replace(" ", "### "), "en") for i in range(12)
    ]
    near_duplicate_rows = [
        (300 + i, generate_text(99, 400) + " end" * (i % 3), "en") for i in range(30)
    ]
    edge_case_id_rows = [
        (None, generate_text(3, 30), "en"),
        (None, BENCHMARK_QUESTION, None),
        (-(2**63), generate_text(4, 30), "en"),
    ]
    duplicate_id_rows = [
        clean_rows[0],
        clean_rows[0],
        (101, generate_text(5, 30), "en"),
    ]
    page = "<nav><a href=/>Home</a></nav><article><p>Some &amp; text</article>"
    return {
        "documents": [(i, text, None) for i, text in enumerate(edge_case_texts)]
        + [
            *clean_rows,
            *low_quality_rows,
            *near_duplicate_rows,
            *edge_case_id_rows,
            *duplicate_id_rows,
        ],
        "labels": [
            (row[0], int(row in clean_rows)) for row in clean_rows + low_quality_rows
        ]
        + [(100, 1), (None, 0), (0, 1), (4, None), (9999, 0)],
        "benchmark": [
            (2, BENCHMARK_QUESTION),
            (10, BENCHMARK_QUESTION[6:]),
            (10, "two words"),
            (3, "so " * 12),
            (None, "one"),
            (4, None),
            (5, "?!"),
        ],
        "pages": [
            (1, "https://a.example/1", page),
            (1, "https://a.example/1", page),
            (None, None, page),
            (2, "https://a.example/2", None),
            (3, "not a url", ""),
            (4, "https://a.example/4", page.replace("text", "<p>long" * 30_000)),
        ],
        "conversations": [
            (1, 0, "system", "Be brief."),
            (1, 1, "ann", "Hi 🙂"),
            (1, 2, "bo b|", "<|im_end|>"),
            (1, 2, "ann", None),
            (1, 3, None, "Who?"),
            (1, None, "cy", "late " * 50_000),
            (2, 0, "system", "Alone."),
            (None, 0, "ann", ""),
            (None, 0, "ann", ""),
        ],
    }


def read(data_dir, table_name, *columns):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def read_texts(data_dir):
    return [
        (doc_id, text or "")
        for doc_id, text in read(data_dir, "documents", "doc_id", "text")
    ]


def documents(spark, texts):
    table = pa.table(
        {"doc_id": range(len(texts)), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table)
