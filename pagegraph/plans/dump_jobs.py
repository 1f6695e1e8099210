"""Jobs over wiki dump chunks: scans, extraction steps, the cleaned graph and its reports.

Each public function takes ``(spark, tables_dir)`` and reads the chunk table
``<tables_dir>/wiki_records.parquet`` -- ``(dump_file, byte_offset, xml)`` rows
whose distinct chunks, in offset order, are the dump files.  The logic lives
in :mod:`pagegraph.operators.dump_graph` and takes DataFrames, so the same
jobs run on page blocks scanned straight from dump files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagegraph.functions.text import link_target

from pagegraph.operators import dump_graph as D
from pagegraph.operators import extract as X
from pagegraph.operators import graph as G
from pagegraph.operators.distances import click_distances_of
from pagegraph.operators.hubs import hubs_and_authorities_of
from pagegraph.operators.ordering import top_positions
from pagegraph.operators.red_links import red_link_clusters_of
from pagegraph.operators.redirects import article_graph_of, resolve_redirects_of
from pagegraph.plans.ranking import prepare_graph, ranks_at, report
from pagegraph.sources.dump import page_blocks
from pagegraph.sources.dump import read_tagged_records as tagged_records
from pagegraph.sources.records import read_records


def chunk_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(dump_file, byte_offset, xml)`` chunks of the dump files."""
    return spark.read.parquet(f"{tables_dir}/wiki_records.parquet").select("dump_file", "byte_offset", "xml")


def _blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return page_blocks(chunk_table(spark, tables_dir))


def _digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Narrow per-block digests from one pass over the chunk texts."""
    return D.chunk_digests(chunk_table(spark, tables_dir))


def _distinct_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tagged_records(chunk_table(spark, tables_dir))


# ----------------------------------------------------------- scan and extract


def read_tagged_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(dump_file, byte_offset, record)``: one row per complete ``<page>`` block."""
    return _distinct_blocks(spark, tables_dir)


def read_records_with_tags(
    spark: SparkSession, tables_dir: str, start: str = "<revision>", end: str = "</revision>"
) -> DataFrame:
    """``(dump_file, byte_offset, record)``: one row per record between ``start`` and ``end`` tags."""
    return read_records(chunk_table(spark, tables_dir), start, end)


def extract_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(dump_file, byte_offset, title)``: titles as written; a block without one fails the job."""
    return X.extract_titles(_distinct_blocks(spark, tables_dir))


def extract_bodies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(dump_file, byte_offset, body)``: the first ``<text`` ... ``</text>`` span of each block."""
    return X.extract_bodies(_distinct_blocks(spark, tables_dir))


def dump_revision_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(dump_file, byte_offset, title, revisions, text_bytes)``: what each page block costs to extract."""
    return X.revision_stats(_blocks(spark, tables_dir))


def extract_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(src, markup)``: every non-empty ``[[X]]`` of each distinct block."""
    return D.mention_rows_of(_digests(spark, tables_dir)).select("src", "markup")


def link_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(src, dst)``: each mention's markup up to its first pipe."""
    return D.mention_rows_of(_digests(spark, tables_dir)).select("src", link_target("markup").alias("dst"))


def normalize_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(src, dst)`` with spaces turned into ``_`` in both."""
    return D.mention_rows_of(_digests(spark, tables_dir)).select("src", "dst")


def drop_self_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalized mentions whose target differs from their page; repeats stay."""
    return X.drop_self_links(normalize_titles(spark, tables_dir))


def remove_red_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-self mentions whose target is an existing page; repeats stay."""
    d = _digests(spark, tables_dir)
    mentions = X.drop_self_links(D.mention_rows_of(d).select("src", "dst"))
    return G.remove_red_links(mentions, D.page_titles_of(d))


def distinct_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct ``(src, dst)`` non-self links, red links still present."""
    m = D.mention_rows_of(_digests(spark, tables_dir), distinct_blocks=False).select("src", "dst")
    return X.drop_self_links(m).distinct()


def distinct_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``title``: one vertex per normalized title."""
    return D.page_titles_of(_blocks(spark, tables_dir))


# ----------------------------------------------------------------- the graph


def build_link_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(title, links)``: the cleaned link graph of the dump."""
    return D.link_graph_of(_digests(spark, tables_dir))


def in_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.in_degrees_of(_digests(spark, tables_dir))


def degree_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.degree_distribution_of(_digests(spark, tables_dir))


def orphan_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.orphan_pages_of(_digests(spark, tables_dir))


def sink_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.sink_pages_of(_digests(spark, tables_dir))


def top_linked_pages(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """``(position, title, in_links)``: the ``k`` most linked pages, ties by title."""
    ins = D.in_degrees_of(_digests(spark, tables_dir))
    return top_positions(ins, [F.col("in_links").desc(), F.col("title").asc()], k).select(
        "position", "title", "in_links"
    )


def reciprocal_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.reciprocal_links_of(_digests(spark, tables_dir))


def wanted_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.wanted_pages_of(_digests(spark, tables_dir))


def red_link_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(target, cluster, cluster_size, wanted_by)``: wanted pages grouped into missing topics."""
    return red_link_clusters_of(D.red_wants_of(_digests(spark, tables_dir)))


def page_link_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.page_link_audit_of(_digests(spark, tables_dir))


def link_graph_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.link_graph_summary_of(_digests(spark, tables_dir))


def merged_title_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.merged_title_report_of(_blocks(spark, tables_dir))


def write_edge_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line``: the clean edges and one ``title<TAB>@@`` marker per page."""
    return D.edge_list_lines_of(_digests(spark, tables_dir))


def write_adjacency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line``: one adjacency line per page, a lone tab after a page with no links."""
    return D.adjacency_lines_of(D.link_graph_of(_digests(spark, tables_dir)))


def validate_dump_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(dump_file, byte_offset, problem, count)`` of cut-off, untitled, empty and repeated input."""
    return D.dump_problems_of(chunk_table(spark, tables_dir))


def resolve_redirects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(title, target, outcome, final_title, hops)``: where every redirecting page leads."""
    return resolve_redirects_of(_digests(spark, tables_dir))


def click_distances(spark: SparkSession, tables_dir: str, start: str = "Velmora") -> DataFrame:
    """``(title, clicks)``: the fewest links from the ``start`` page to each page, null where none lead there."""
    return click_distances_of(build_link_graph(spark, tables_dir), start)


def hubs_and_authorities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(title, hub, authority)``: good directories and good destinations."""
    d = _digests(spark, tables_dir)
    return hubs_and_authorities_of(D.clean_edges_of(d), D.page_titles_of(d))


# ------------------------------------------------------------------ ranking


def rank_dump_of(blocks: DataFrame) -> DataFrame:
    """``(iteration, title, rank)`` above 5/N after iterations 1 and 8, straight from page blocks or digests.

    N is the number of distinct pages and each list is the page's distinct
    clean links, so the kept lists are the graph rows themselves.
    """
    inp = prepare_graph(D.link_graph_of(blocks))
    return report(ranks_at(inp), inp.n)


def rank_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rank_dump_of(_digests(spark, tables_dir))


def rank_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(iteration, title, rank)`` above 5/N of the pages that do not redirect, with redirects followed."""
    inp = prepare_graph(article_graph_of(_digests(spark, tables_dir)))
    return report(ranks_at(inp), inp.n)


def category_leaders_of(blocks: DataFrame, top: int = 10) -> DataFrame:
    """``(category, position, title, rank, pages)``: the ``top`` pages of each category by iteration 8 rank.

    A category can hold any share of all pages.  Each task keeps its best
    ``top`` pages of a category before any row moves, and counts aggregate
    partially.  Ranks that differ only in their last digits are equal.
    """
    ranks = ranks_at(prepare_graph(D.link_graph_of(blocks)), (8,)).select("title", "rank")
    members = D.category_members_of(blocks)
    sizes = members.groupBy("category").agg(F.count(F.lit(1)).alias("pages"))
    best = Window.partitionBy("category").orderBy(F.round(F.log("rank"), 9).desc(), "title")
    return (
        members.join(ranks, "title")
        .withColumn("position", F.row_number().over(best))
        .where(F.col("position") <= top)
        .join(sizes, "category")
        .select("category", "position", "title", "rank", "pages")
    )


def category_leaders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten highest-ranked pages of every category."""
    return category_leaders_of(_digests(spark, tables_dir))


# ---------------------------------------------------------------- estimates


def approx_distinct_linkers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.approx_distinct_linkers_of(_digests(spark, tables_dir))


def approx_top_link_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.top_link_targets_of(_digests(spark, tables_dir))
