"""Extract the main text of web pages, using per-host consensus to select the content container.

Scoring a page in isolation can rank a long notice above a short article. Pages from the same host
share a template, so the container that ranks first on most of them is used for the others too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    get,
    sort_array,
    struct,
    xxhash64,
)

from spanledger.llm.blocks import block_udf
from spanledger.llm.columns import unique_column_name, with_fields
from spanledger.llm.html_page import Page, stable_hash
from spanledger.llm.urls import extract_host
from spanledger.operators.skew import join_summary
from spanledger.session import materialize_as_table

# A consensus path needs a fifth of its host's votes, so a host has at most five, one per template.
_MAX_CONSENSUS_PATHS = 5
_MIN_VOTES = 2


def find_consensus_paths(
    pages: DataFrame, url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Return a struct of consensus ``paths``, ranked by votes, for each hashed ``host`` with any.

    Each page votes for the generalised tag-and-class path of its best container. Votes are
    deduplicated by host, path and text, so duplicate pages and site-wide boilerplate cannot inflate
    a path's count.
    """
    vote_udf = block_udf(_vote_for_paths, "path bigint, text_hash bigint")
    page_votes = pages.filter(extract_host(col(url_col)) != "").select(
        _host_key(url_col).alias("host"), vote_udf(html_col).alias("vote")
    )
    path_counts = materialize_as_table(
        page_votes.filter(col("vote").isNotNull())
        .select("host", "vote.*")
        .distinct()
        .groupBy("host", "path")
        .agg(count("*").alias("votes"))
    )
    host_totals = path_counts.groupBy("host").agg(F.sum("votes").alias("turnout"))
    consensus = join_summary(
        path_counts.filter(col("votes") >= _MIN_VOTES), host_totals, ["host"]
    ).filter(col("votes") * _MAX_CONSENSUS_PATHS >= col("turnout"))
    ranked = sort_array(collect_list(struct("votes", "path")), asc=False)["path"]
    paths = struct(
        *(
            get(ranked, rank).alias(f"rank_{rank}")
            for rank in range(_MAX_CONSENSUS_PATHS)
        )
    )
    return consensus.groupBy("host").agg(paths.alias("paths"))


def extract_main_text(
    pages: DataFrame, url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Add each page's main content as ``text``, and the ``container`` path it was extracted from.

    Uses the host's highest-ranked path from :func:`find_consensus_paths` that exists in the page.
    A page with no such path, or no host, falls back to its own best container. Menus, headers,
    footers, sidebars, notices, ads, forms, scripts, styles and comments are excluded. Character
    references are decoded, whitespace within a block is collapsed to one space, and blocks are
    joined in document order with newlines.

    Null or empty HTML produces empty text. All rows are preserved, including duplicates. Ties
    between paths are broken by hash.
    """
    host_col = unique_column_name(pages, "host")
    paths_col = unique_column_name(pages, "paths")
    consensus = find_consensus_paths(pages, url_col, html_col).toDF(host_col, paths_col)
    joined = join_summary(
        pages.withColumn(host_col, _host_key(url_col)), consensus, [host_col], "left"
    )
    extract_udf = block_udf(_extract_articles, "text string, container string")
    return with_fields(joined, extract_udf(html_col, paths_col)).drop(
        host_col, paths_col
    )


def _host_key(url_col: str) -> Column:
    return xxhash64(extract_host(col(url_col)))


def _vote_for_paths(markups: list[bytes]) -> list[tuple[int, int] | None]:
    votes = []
    for markup in markups:
        page = Page(markup.decode(errors="replace"))
        best_container = page.best()
        # Skip votes for the body: every page has one, so it would override all other templates.
        text = page.text([best_container]) if best_container.parent else ""
        votes.append((best_container.path, stable_hash(text)) if text else None)
    return votes


def _extract_articles(
    markups: list[bytes], winners: list[dict | None]
) -> list[tuple[str, str]]:
    articles = []
    for markup, paths in zip(markups, winners):
        page = Page(markup.decode(errors="replace"))
        containers = page.containers(paths.values() if paths else ())
        articles.append((page.text(containers), containers[0].spelled_path()))
    return articles
