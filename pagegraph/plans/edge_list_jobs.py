"""Jobs over edge lists with vertex markers.

An edge list holds ``(src, dst)`` rows: ``(T, '@@')`` or ``('@@', T)`` declares
page T, every other row is a link.  Each public function takes
``(spark, tables_dir)`` and reads ``<tables_dir>/edge_lines.parquet``.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagegraph.functions.text import VERTEX_MARKER
from pagegraph.operators import graph as G
from pagegraph.plans.ranking import prepare_graph, ranks_at, report
from pagegraph.sources.text_formats import read_edge_list as parse_edge_list


def edge_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/edge_lines.parquet").select("src", "dst")


def read_edge_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(kind, src, dst)``: vertex declarations and links."""
    return parse_edge_list(edge_table(spark, tables_dir))


def group_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(title, links)``: each source's targets, sorted, repeats kept."""
    return G.group_links(parse_edge_list(edge_table(spark, tables_dir)))


def attach_all_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(title, links)`` for every declared vertex, an empty list when it has no links."""
    return G.attach_all_pages(parse_edge_list(edge_table(spark, tables_dir)))


def rank_edge_list_of(rows: DataFrame) -> DataFrame:
    """``(iteration, title, rank)`` above 5/N after iterations 1 and 8.

    The graph is :func:`pagegraph.operators.graph.attach_all_pages`: N is the
    number of declared vertices and a list keeps repeated entries.
    """
    inp = prepare_graph(G.attach_all_pages(parse_edge_list(rows)))
    return report(ranks_at(inp), inp.n)


def rank_edge_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rank_edge_list_of(edge_table(spark, tables_dir))


def edge_problems_of(rows: DataFrame) -> DataFrame:
    """``(src, dst, problem, count)`` of an edge list's defects.

    Link rows are counted per distinct row first (a partial aggregate keyed by
    the whole row), so the checks against declared titles see each distinct
    link once; the two existence checks are joins keyed by one end, whose
    skewed keys adaptive execution splits.
    """
    # Parsed once and kept: links, vertices and markers all read this copy.
    parsed = parse_edge_list(rows).persist(StorageLevel.MEMORY_AND_DISK)
    vertices = G.vertex_titles(parsed)
    links = G.link_rows(parsed).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("count"))
    declared_dst = vertices.select(F.col("title").alias("dst"), F.lit(True).alias("_dst_ok"))
    declared_src = vertices.select(F.col("title").alias("src"), F.lit(True).alias("_src_ok"))
    checked = links.join(declared_dst, "dst", "left").join(declared_src, "src", "left")
    problems = F.array(
        F.when(F.col("count") > 1, F.lit("repeated")),
        F.when(F.col("src") == F.col("dst"), F.lit("self_link")),
        F.when(F.col("_dst_ok").isNull(), F.lit("undeclared_target")),
        F.when(F.col("_src_ok").isNull(), F.lit("undeclared_source")),
        F.when(F.col("src").contains(" ") | F.col("dst").contains(" "), F.lit("space_in_title")),
    )
    link_problems = checked.select("src", "dst", "count", F.explode(problems).alias("problem")).where(
        F.col("problem").isNotNull()
    )
    markers = (
        parsed.where(F.col("kind") == "vertex")
        .groupBy(F.col("src"))
        .agg(F.count(F.lit(1)).alias("count"))
        .where(F.col("count") > 1)
        .select("src", F.lit(VERTEX_MARKER).alias("dst"), F.lit("repeated_marker").alias("problem"), "count")
    )
    return link_problems.select("src", "dst", "problem", "count").unionByName(markers)


def validate_edge_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return edge_problems_of(edge_table(spark, tables_dir))
