"""Main-text extraction. The pages, broken ones included, are made up for the tests."""

import html
import re
import time
from collections import Counter

import pytest

from quadrangle.llm.html_containers import ParsedPage
from quadrangle.llm.html_extraction import extract_main_text, rank_paths_by_host
from quadrangle.llm.queries import page_texts
from tests.llm.corpus import read
from tests.support.compare import to_sorted_tuples

ARTICLE_HTML = "<p>First paragraph of the story.</p><p>And its second one.</p>"
ARTICLE_TEXT = "First paragraph of the story.\nAnd its second one."
BOILERPLATE_HTML = "<p>Some words that are no part of the story at all.</p>" * 4
LINKS_HTML = "<a href=/1>One</a> <a href=/2>Two</a> <a href=/3>Three</a>"


def test_extracts_text_blocks_from_article_element(spark, corpus):
    expected = Counter()
    for page_id, url, page in read(corpus, "pages", "page_id", "url", "html"):
        article = (page or "").partition("<article>")[2].partition("</article>")[0]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected[page_id, url, text, len(text)] += 1
    assert Counter(row[:4] for row in page_texts(spark, corpus).collect()) == expected


@pytest.mark.parametrize(
    "page",
    [
        f"<header>Site</header><main>{ARTICLE_HTML}</main><aside><article>{BOILERPLATE_HTML}</article></aside>",
        f"<div class='has-sidebar'><div id=content>{ARTICLE_HTML}</div><div id=sideBar>{BOILERPLATE_HTML}</div>",
        f"<article>{ARTICLE_HTML}<section class=comments><article>{BOILERPLATE_HTML}</article></section></article>",
        f"<article><div class='ad-slot'>Buy</div>{ARTICLE_HTML}<form>Name<input></form><div>{LINKS_HTML}</div>",
        f"<article class=comments-open>{ARTICLE_HTML}<ol class=commentlist>{BOILERPLATE_HTML}</ol></article>",
        f"<div class=c1>Imprint</div><div class=c2>{ARTICLE_HTML}</div><div class=c3>Terms</div>",
        f"<form><div class=post>{ARTICLE_HTML}</div></form>",
        f"<table><tr><td>{LINKS_HTML}<td>{ARTICLE_HTML}<tr><td>Imprint</table>",
        f"<TITLE>T</TITLE><SCRIPT>a='</p><p>b'</SCRIPT><!-- <p>c --><p hidden>d</p>{ARTICLE_HTML}<p x='",
        "<div class=t><p title='a>b'>First para<i>graph</i> of\n the&nbsp;story&#46;</div>"
        "<div role=alert>Cookies!</div><div class=t><b>And its<!-- --> second one.</div>",
    ],
)
def test_strips_boilerplate_and_markup(page):
    assert ParsedPage(page).extract([])[1] == ARTICLE_TEXT


def test_preserves_all_article_content():
    page = """<article><header><h1>Title</h1></header><section><h2 id=comments>On comments</h2>
        <p><a href=/>Only a link</a><ul><li>1 < 2<li>&lt;b&gt;</ul></section>
        <div><pre><span class=comment># code</span></pre>
        <table><td>a<td>b</table></div></article>"""
    assert (
        ParsedPage(page).extract([])[1]
        == "Title\nOn comments\nOnly a link\n1 < 2\n<b>\n# code\na\nb"
    )
    assert ParsedPage(
        f"<nav>{LINKS_HTML}</nav><footer>{BOILERPLATE_HTML}</footer>"
    ).extract([]) == (None, "")


@pytest.mark.parametrize(
    "page",
    [
        f"<div class=post><h1>Title</h1><div>{ARTICLE_HTML}</div></div>",
        f"<div class=sidebar-left><div><h1>Title</h1>{ARTICLE_HTML}</div></div><div>Imprint</div>",
        f"<div><h1>Title</h1>{ARTICLE_HTML}</div>"
        + "<div>Some words that are no part of it.</div>" * 3,
    ],
)
def test_headline_identifies_article_container(page):
    assert ParsedPage(page).extract([])[1] == f"Title\n{ARTICLE_TEXT}"


def test_host_consensus_selects_article_over_longer_comments(spark, large_scale):
    def make_page(page_number, comments):
        return f"<div class='x{page_number} q'>{ARTICLE_HTML}</div><div class=z>{comments}</div>"

    rows = [
        (n, f"https://user@Site.example:8{n}/a", make_page(n, "<p>Nice</p>"))
        for n in range(3)
    ]
    rows += [
        (3, "http://site.example?b", make_page(33, BOILERPLATE_HTML)),
        (4, "http://site.example/other-template", f"<main>{ARTICLE_HTML}</main>"),
        (5, "http://lone.example/", make_page(5, BOILERPLATE_HTML)),
    ]
    pages_df = spark.createDataFrame(rows, ["page_id", "url", "html"])
    assert (
        dict(rank_paths_by_host(pages_df).collect())["site.example"][0]
        == "body>div.q.x#"
    )
    assert [
        row[2] == ARTICLE_TEXT for row in to_sorted_tuples(extract_main_text(pages_df))
    ] == [True] * 5 + [False]


def extract_single_host_texts(spark, html_pages):
    rows = [(n, f"https://site.example/{n}", page) for n, page in enumerate(html_pages)]
    pages_df = spark.createDataFrame(rows, ["page_id", "url", "html"])
    return Counter(row.text for row in extract_main_text(pages_df).collect())


def test_host_consensus_covers_every_template(spark, large_scale):
    def make_page(template, comments):
        return f"<div class=q{template}>{ARTICLE_HTML}</div><div class=z{template}>{comments}</div>"

    html_pages = [make_page("a", "Nice")] * 100 + [
        make_page("a", BOILERPLATE_HTML * 50)
    ]
    for template in "abcdefghijkl":
        html_pages += [make_page(template, "Nice")] * 3 + [
            make_page(template, BOILERPLATE_HTML)
        ]
    assert extract_single_host_texts(spark, html_pages)[ARTICLE_TEXT] == len(html_pages)


def test_empty_container_or_teaser_does_not_replace_article(spark, large_scale):
    typical_page = f"<div class=q>{ARTICLE_HTML * 5}</div>"
    outlier_pages = [
        f"<div class=q>{teaser}</div><div>{ARTICLE_HTML * 5}</div>"
        for teaser in ("", "Read on")
    ]
    expected_text = "\n".join([ARTICLE_TEXT] * 5)
    assert (
        extract_single_host_texts(spark, [typical_page] * 5 + outlier_pages)[
            expected_text
        ]
        == 7
    )
    assert [ParsedPage(page).extract(["body>div.q"])[1] for page in outlier_pages] == [
        expected_text
    ] * 2


def test_uses_precomputed_path_rankings(spark):
    reference_df, pages_df = (
        spark.createDataFrame([(1, "//site.example", page)], ["page_id", "url", "html"])
        for page in (
            f"<div class=q>{ARTICLE_HTML}",
            f"<div class=q>{ARTICLE_HTML}</div><div>{BOILERPLATE_HTML}</div>",
        )
    )
    assert (
        extract_main_text(pages_df, rank_paths_by_host(reference_df)).first().text
        == ARTICLE_TEXT
    )


@pytest.mark.parametrize(
    "piece", ["<div>", "<a b='", "<!--", "<b><li>", "</p>", "<", "&#1", "1"]
)
def test_parses_pathological_markup_in_bounded_time(piece):
    start_time = time.process_time()
    assert (
        ParsedPage(f"{ARTICLE_HTML}&#{piece * 30_000}")
        .extract([])[1]
        .startswith(ARTICLE_TEXT)
    )
    assert time.process_time() - start_time < 20
