"""Batched search for the next position at which a series reaches a threshold.

A direct join would have two inequalities and no join key, pairing every query with most of the
series. Instead, the series is split into pages of bounded size. Each query searches its own page
first, then falls back to the much shorter series of page maxima to find the next page to search.
"""

from pyspark.sql import DataFrame

from blockmill import scratch
from blockmill.operators.frames import lookup_join, summarise


def find_first_at_least(
    series: DataFrame, queries: DataFrame, page_size: int = 1024
) -> DataFrame:
    """For each query, find the first `position` >= `start` where `value` >= `level`.

    `series` has one `value` per integer `position`, and positions may be sparse. The result has
    one row per distinct query that has a match. Rows with nulls are ignored.
    """
    if page_size < 2:
        raise ValueError("A page must hold at least two positions")
    paged = series.dropna().selectExpr("*", f"position DIV {page_size} AS page")
    points_sql = "collect_list(struct(position, value))"
    pages, page_count = scratch.store_and_observe(
        summarise(paged, ["page"], points=points_sql, top="max(value)"), "count(*)"
    )
    unique_queries = queries.select("start", "level").dropna().distinct()
    results = _search_pages(
        unique_queries.selectExpr("*", f"start DIV {page_size} AS page"), pages
    )
    results, unmatched_count = scratch.store_and_observe(
        results, "count_if(position IS NULL)"
    )
    matched = results.dropna()
    unmatched = results.filter("position IS NULL").drop("position")
    if not (page_count and unmatched_count):
        return matched

    pending = unmatched.selectExpr("*", f"start DIV {page_size} + 1 AS next_page")
    if page_count == 1:
        only_page = pages.select("page").first().page
        routed = pending.selectExpr("*", f"{only_page}L AS page").filter(
            "next_page <= page"
        )
    else:
        maxima = pages.selectExpr("page AS position", "top AS value")
        target_pages = find_first_at_least(
            maxima, pending.selectExpr("next_page AS start", "level"), page_size
        )
        routed = lookup_join(
            pending,
            target_pages.toDF("next_page", "level", "page"),
            ["next_page", "level"],
        )
    return matched.union(_search_pages(routed.dropna(), pages).dropna())


def _search_pages(queries: DataFrame, pages: DataFrame) -> DataFrame:
    matches_sql = (
        "filter(points, point -> point.position >= start AND point.value >= level)"
    )
    return lookup_join(queries, pages, ["page"]).selectExpr(
        "start", "level", f"array_min({matches_sql}.position) AS position"
    )
