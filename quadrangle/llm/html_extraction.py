"""Extract the main text of web pages using per-host voting on container paths.

Scoring a page in isolation is unreliable: its comments may be longer than its article. Each page
therefore votes for the path of its top-scoring container, the votes are aggregated per host, and
a second pass extracts the text using the host's top-ranked paths. Each page's candidates are joined
against the full ranking, so a host may have any number of templates. Only the paths that override
a page's own top choice are joined back to the pages.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bround,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    get,
    least,
    lit,
    lower,
    regexp_extract,
    sha1,
    sort_array,
    struct,
    unhex,
)

from quadrangle.llm.html_containers import MIN_SCORE_RATIO, ParsedPage
from quadrangle.operators.joins import lookup
from quadrangle.operators.ordering import first_per_key
from quadrangle.sources.scratch import materialize

# Captures the host: after an optional scheme and user info, up to a port, path, query or fragment.
_HOST_PATTERN = (
    r"^\s*(?:(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
)
# A container that reaches this fraction of the mean score of the pages voting for its path is
# eligible, however high the other containers on its page score.
_MIN_TYPICAL_SCORE_RATIO = 0.5


def extract_main_text(
    pages: DataFrame, host_paths: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id``, ``url``, the article ``text`` and its container ``path`` for each row.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts and comments are removed.
    Character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are separated by newlines. ``host_paths`` is the output of ``rank_paths_by_host``; by
    default, the ranking is computed from ``pages``.

    Each page uses its host's most voted path among those that score high enough not to be a teaser:
    a minimum fraction of the page's top score or, when ``host_paths`` is omitted, of the mean score
    for that path. A page with no host or no eligible path falls back to its top-scoring container.
    Null HTML and pages without an article produce empty text. Duplicate rows are preserved.
    """
    page_candidates = materialize(_extract_page_candidates(pages))
    if host_paths is None:
        path_ranks = _aggregate_path_votes(page_candidates)
    else:
        path_ranks = host_paths.selectExpr(
            "host", "posexplode(paths) AS (rank, path)", "double(NULL) AS usual"
        )
    path_overrides = materialize(
        _find_path_overrides(page_candidates, materialize(path_ranks))
    )

    @arrow_udf("path string, text string")
    def extract_text(htmls: pa.Array, paths: pa.Array) -> pa.Array:
        results = [
            ParsedPage(h.as_py()).extract([p.as_py()], min_share=0)
            for h, p in zip(htmls, paths)
        ]
        return pa.array(results, pa.struct({"path": pa.string(), "text": pa.string()}))

    keyed_pages = pages.select("page_id", "url", "html", _build_page_key())
    return (
        lookup(keyed_pages, path_overrides, "page", row_key="page_id")
        .select("page_id", "url", extract_text("html", "path").alias("found"))
        .select("page_id", "url", "found.text", "found.path")
    )


def rank_paths_by_host(pages: DataFrame) -> DataFrame:
    """Return each ``host`` with all the ``paths`` its pages vote for, by descending vote count.

    Ties are broken by higher total score, then alphabetically by path.
    """
    ranked_paths = sort_array(collect_list(struct("rank", "path")))
    return (
        _aggregate_path_votes(_extract_page_candidates(pages))
        .groupBy("host")
        .agg(ranked_paths["path"].alias("paths"))
    )


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host name, or an empty string if the URL is null or has no host."""
    return lower(regexp_extract(coalesce(url, lit("")), _HOST_PATTERN, 1))


def _build_page_key() -> Column:
    """Build a join key by hashing the host and HTML, which together determine the extracted text.

    Page ids are unsuitable as a key because they may be null or duplicated.
    """
    return unhex(sha1(concat(extract_host("url"), lit("/"), "html"))).alias("page")


def _extract_page_candidates(pages: DataFrame) -> DataFrame:
    """Return each page's ``host`` and ``candidates``. The first candidate is the page's vote."""

    @arrow_udf("array<struct<path: string, score: double>>")
    def score_candidates(htmls: pa.Array) -> pa.Array:
        results = [
            list(ParsedPage(html.as_py()).candidates().items()) for html in htmls
        ]
        return pa.array(
            results, pa.list_(pa.struct({"path": pa.string(), "score": pa.float64()}))
        )

    return (
        pages.select(_build_page_key(), extract_host("url").alias("host"), "html")
        .filter("host <> ''")
        .select("page", "host", score_candidates("html").alias("candidates"))
    )


def _aggregate_path_votes(page_candidates: DataFrame) -> DataFrame:
    """Aggregate votes by ``host`` and ``path``.

    ``usual`` is the mean score of the pages that voted for the path. A lower ``rank`` is better.
    """
    # Drop null votes after aggregating; filtering earlier would parse every page twice.
    return (
        page_candidates.select("host", get("candidates", 0).alias("vote"))
        .select("host", "vote.*")
        .groupBy("host", "path")
        .agg(
            count("path").alias("votes"),
            F.sum(bround("score").cast("long")).alias("total"),
        )
        .filter("votes > 0")
        .selectExpr(
            "host", "path", "total / votes AS usual", "array(-votes, -total) AS rank"
        )
    )


def _find_path_overrides(
    page_candidates: DataFrame, path_ranks: DataFrame
) -> DataFrame:
    """Return the host's preferred ``path`` for each ``page`` whose own top path differs from it."""
    candidates = page_candidates.selectExpr(
        "page", "host", "get(candidates, 0) AS own", "inline(candidates)"
    ).selectExpr(
        "page", "host", "path", "score", "own.score AS top", "path = own.path AS is_own"
    )
    min_score = least(
        MIN_SCORE_RATIO * col("top"), _MIN_TYPICAL_SCORE_RATIO * col("usual")
    )
    ranked_candidates = lookup(
        candidates, path_ranks, ["host", "path"], "inner", row_key="page"
    )
    eligible_candidates = ranked_candidates.filter(col("score") >= min_score)
    selected_paths = first_per_key(eligible_candidates, ["page"], ["rank", "path"])
    return selected_paths.filter("NOT is_own").select("page", "path")
