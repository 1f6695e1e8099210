"""Parsers for the tab-separated text formats of the link graph.

* edge list: ``src<TAB>dst`` per link, ``title<TAB>@@`` (or ``@@<TAB>title``)
  per declared page;
* adjacency: ``title<TAB>link1<TAB>link2...``, or ``title<TAB>`` for a page
  with no links;
* rank state: ``title<TAB>rank<TAB>link1...`` as saved after a ranking step.

Each parser takes a DataFrame with the raw text columns (so it works on a
table or on ``spark.read.text``) and is a pure projection: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagegraph.functions.text import TAB, VERTEX_MARKER, split_first_tab, tab_fields


def read_lines(spark: SparkSession, path: str | list[str], column: str = "line") -> DataFrame:
    """Text files as one ``column`` string per line."""
    return spark.read.text(path).withColumnRenamed("value", column)


def read_edge_list(rows: DataFrame) -> DataFrame:
    """``(kind, src, dst)`` from edge-list rows ``(src, dst)``.

    ``(T, '@@')`` and ``('@@', T)`` declare vertex T (kind ``vertex``, dst
    null); every other row is a ``link``.  Values are compared byte for byte.
    """
    src, dst = F.col("src"), F.col("dst")
    is_marker_dst = dst == VERTEX_MARKER
    is_marker_src = (src == VERTEX_MARKER) & ~is_marker_dst
    vertex = is_marker_dst | is_marker_src
    return rows.select(
        F.when(vertex, F.lit("vertex")).otherwise(F.lit("link")).alias("kind"),
        F.when(is_marker_src, dst).otherwise(src).alias("src"),
        F.when(vertex, F.lit(None).cast("string")).otherwise(dst).alias("dst"),
    )


def edge_rows_from_lines(lines: DataFrame, column: str = "line") -> DataFrame:
    """``(src, dst)`` from edge-list text lines, split at the first tab."""
    head, rest = split_first_tab(column)
    return lines.select(
        F.when(head.isNull(), F.raise_error(F.concat(F.lit("edge line without a tab: "), F.col(column))))
        .otherwise(head)
        .alias("src"),
        rest.alias("dst"),
    )


def read_adjacency(lines: DataFrame, column: str = "line") -> DataFrame:
    """``(title, links)`` per adjacency line, as the ranking job reads it.

    The title is the text before the first tab; the links are the rest split
    on tabs after removing trailing tabs, empty interior fields kept.  A line
    with no tab fails the query with a clear error.
    """
    head, rest = split_first_tab(column)
    title = F.when(head.isNull(), F.raise_error(F.concat(F.lit("adjacency line without a tab: "), F.col(column))))
    return lines.select(title.otherwise(head).alias("title"), tab_fields(rest).alias("links"))


def read_rank_state(rows: DataFrame, column: str = "line", keep: tuple[str, ...] = ("run_id", "iteration")) -> DataFrame:
    """``(*keep, title, rank, links)`` from saved rank-state lines.

    The rank is the second field read as a double (null when it does not
    parse); the links are the remaining fields after dropping trailing tabs.
    """
    head, rest = split_first_tab(column)
    fields = tab_fields(F.coalesce(rest, F.lit("")))
    return rows.select(
        *keep,
        F.coalesce(head, F.col(column)).alias("title"),
        F.try_element_at(fields, F.lit(1)).try_cast("double").alias("rank"),
        F.slice(fields, 2, F.greatest(F.size(fields) - 1, F.lit(0))).alias("links"),
    )


def rank_field(rows: DataFrame, column: str = "line") -> DataFrame:
    """The raw rank field of each rank-state line, for validation."""
    _, rest = split_first_tab(column)
    return F.try_element_at(tab_fields(F.coalesce(rest, F.lit(""))), F.lit(1))


__all__ = [
    "TAB",
    "read_lines",
    "read_edge_list",
    "edge_rows_from_lines",
    "read_adjacency",
    "read_rank_state",
    "rank_field",
]
