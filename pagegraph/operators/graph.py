"""Link-graph operators: cleaning, grouping and degree counts.

Plans stay declarative so Catalyst prunes columns and pushes filters, and
every aggregation has a map-side partial step.  A heavily linked page (one
title may draw a large share of all links) never lands in one task: links are
de-duplicated on the full ``(src, dst)`` pair first, in-link counts aggregate
partially per task, and the existence check on ``dst`` is a shuffled semi join
whose skewed partitions adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagegraph.functions.text import VERTEX_MARKER



def empty_links():
    """An empty ``array<string>`` literal."""
    return F.array().cast("array<string>")


# ---------------------------------------------------------------- dump graphs


def clean_edges(mention_rows: DataFrame, titles: DataFrame) -> DataFrame:
    """Distinct ``(src, dst)`` links between two different existing pages.

    ``mention_rows`` holds normalized ``src``/``dst``; ``titles`` the page
    titles.  Self links go first, then repeats (on the pair, so no single
    target gathers), then links whose target has no page.
    """
    links = mention_rows.select("src", "dst").where(F.col("src") != F.col("dst")).distinct()
    return remove_red_links(links, titles)


def remove_red_links(links: DataFrame, titles: DataFrame) -> DataFrame:
    """Keep the links whose ``dst`` equals some page title byte for byte."""
    return links.join(titles.select(F.col("title").alias("dst")), "dst", "left_semi").select("src", "dst")


def group_sorted(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(title, links)``: each source's targets in ascending binary order, repeats kept."""
    return edges.groupBy(F.col(src).alias("title")).agg(F.sort_array(F.collect_list(dst)).alias("links"))


def attach_links(vertices: DataFrame, grouped: DataFrame) -> DataFrame:
    """Left join: every vertex gets its list, or an empty array when it has none."""
    return vertices.select("title").join(grouped, "title", "left").select(
        "title", F.coalesce("links", empty_links()).alias("links")
    )


def link_graph(mention_rows: DataFrame, titles: DataFrame) -> DataFrame:
    """``(title, links)``: every page with its sorted, distinct, clean out-links."""
    return attach_links(titles, group_sorted(clean_edges(mention_rows, titles)))


def in_degrees(edges: DataFrame, titles: DataFrame) -> DataFrame:
    """``(title, in_links)``: distinct linking pages per page, 0 when none.

    ``edges`` must already be distinct pairs, so a plain count per target is
    the number of distinct sources; it aggregates partially in every task.
    """
    counts = edges.groupBy(F.col("dst").alias("title")).agg(F.count(F.lit(1)).alias("in_links"))
    return titles.select("title").join(counts, "title", "left").select(
        "title", F.coalesce("in_links", F.lit(0)).cast("bigint").alias("in_links")
    )


def graph_edges(graph: DataFrame) -> DataFrame:
    """``(src, dst)`` rows of a ``(title, links)`` graph."""
    return graph.select(F.col("title").alias("src"), F.explode("links").alias("dst"))


# ---------------------------------------------------------------- edge lists


def vertex_titles(edge_rows: DataFrame) -> DataFrame:
    """Distinct declared titles of parsed edge-list rows."""
    return edge_rows.where(F.col("kind") == "vertex").select(F.col("src").alias("title")).distinct()


def link_rows(edge_rows: DataFrame) -> DataFrame:
    """The link rows of a parsed edge list, repeats kept."""
    return edge_rows.where(F.col("kind") == "link").select("src", "dst")


def group_links(edge_rows: DataFrame) -> DataFrame:
    """``(title, links)`` per distinct source of the link rows, targets sorted."""
    return group_sorted(link_rows(edge_rows))


def attach_all_pages(edge_rows: DataFrame) -> DataFrame:
    """``(title, links)`` for every declared vertex, keeping vertices with no links.

    Link rows whose source was never declared give no row; targets are not
    checked.
    """
    vertices = vertex_titles(edge_rows)
    grouped = group_sorted(link_rows(edge_rows).join(vertices.select(F.col("title").alias("src")), "src", "left_semi"))
    return attach_links(vertices, grouped)


# ---------------------------------------------------------------- adjacency


def count_nodes(adjacency: DataFrame) -> DataFrame:
    """``n``: the number of adjacency lines, repeats included."""
    return adjacency.agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def one_row_per_title(adjacency: DataFrame) -> DataFrame:
    """``(title, links)``: the greatest list of each title.

    Arrays compare element by element in binary order with a proper prefix
    smaller, so the choice does not depend on line order.
    """
    return adjacency.groupBy("title").agg(F.max("links").alias("links"))


def out_degrees(kept: DataFrame) -> DataFrame:
    """``(src, dst, out_degree)``: one row per list entry, degree counted before cleaning."""
    return kept.select(
        F.col("title").alias("src"),
        F.size("links").cast("bigint").alias("out_degree"),
        F.explode("links").alias("dst"),
    ).select("src", "dst", "out_degree")


__all__ = [
    "VERTEX_MARKER",
    "clean_edges",
    "remove_red_links",
    "group_sorted",
    "attach_links",
    "link_graph",
    "in_degrees",
    "graph_edges",
    "vertex_titles",
    "link_rows",
    "group_links",
    "attach_all_pages",
    "count_nodes",
    "one_row_per_title",
    "out_degrees",
]
