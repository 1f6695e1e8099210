"""Hubs and authorities: pages that link to good pages, and pages that good directories link to."""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagegraph.lineage import cut_lineage, written_table
from pagegraph.operators.rank import HOT_FANOUT, HOT_MIN_LINKS, RankGraph, numbered, shuffle_partitions, vote_totals

ROUNDS = 20
#: Rounds after which scores are scaled down, so that they never overflow.
SCALE_EVERY = 4


def score_flow(edges: DataFrame, hot_min_links: int = HOT_MIN_LINKS) -> RankGraph:
    """Edges ``(src, dst)`` partitioned by source, along which scores flow undivided.

    The edges of a source with very many links are spread over all partitions.
    At most ``HOT_FANOUT`` sources for each partition can have that many.
    """
    parts = shuffle_partitions(edges)
    edges = edges.select("src", "dst", F.lit(1.0).alias("weight"))
    least = max(hot_min_links, math.ceil(edges.count() / (HOT_FANOUT * parts)), 1)
    counts = edges.groupBy(F.col("src").alias("title")).agg(F.count(F.lit(1)).alias("_n"))
    hot = cut_lineage(counts.where(F.col("_n") >= least).select("title"))
    hot_edges = None
    if hot.isEmpty():
        hot = None
    else:
        sources = F.broadcast(hot.select(F.col("title").alias("src")))
        hot_edges = edges.join(sources, "src", "left_semi").repartition(parts, "src", "dst").persist(StorageLevel.MEMORY_AND_DISK)
        edges = edges.join(sources, "src", "left_anti")
    return RankGraph(
        (), edges.select(F.col("src").alias("title")),
        edges.repartition(parts, "src").sortWithinPartitions("src").persist(StorageLevel.MEMORY_AND_DISK),
        hot_edges, hot, parts,
    )


def _scaled(scores: DataFrame, name: str) -> DataFrame:
    """Scores divided by the root of the sum of their squares."""
    norm = math.sqrt(scores.agg(F.sum(F.col(name) * F.col(name))).first()[0] or 1.0)
    return scores.withColumn(name, F.col(name) / norm)


def numbered_links(edges: DataFrame, titles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(src, dst)`` as numbers, and the ``(title, number)`` of every page."""
    pages = numbered(titles.select("title"))
    number = lambda end: pages.select(F.col("title").alias(end), F.col("number").alias(f"_{end}"))
    ends = edges.join(number("dst"), "dst").join(number("src"), "src")
    return written_table(ends.select(F.col("_src").alias("src"), F.col("_dst").alias("dst"))), pages


def hubs_and_authorities_of(
    edges: DataFrame, titles: DataFrame, rounds: int = ROUNDS, hot_min_links: int = HOT_MIN_LINKS
) -> DataFrame:
    """``(title, hub, authority)`` of every title after ``rounds`` rounds over distinct ``(src, dst)`` links.

    All hub scores start at 1.  A round sums up hub scores along the links,
    which gives the authorities, and then authorities against the links, which
    gives the new hub scores.  At the end both have squares that sum to 1;
    scaling in between changes nothing, so only some rounds do it.  Pages
    without links have hub 0, pages that nobody links to authority 0.
    The rounds run on numbers that stand for the titles.
    """
    edges, pages = numbered_links(edges, titles)
    if edges.isEmpty():
        return titles.select("title", F.lit(0.0).alias("hub"), F.lit(0.0).alias("authority"))
    along = score_flow(edges, hot_min_links)
    against = score_flow(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")), hot_min_links)
    hubs = pages.select(F.col("number").alias("title"), F.lit(1.0).alias("rank"))
    kept = []
    for done in range(1, rounds + 1):
        authorities = vote_totals(along, hubs).withColumnRenamed("votes", "rank").persist(StorageLevel.MEMORY_AND_DISK)
        hubs = vote_totals(against, authorities).withColumnRenamed("votes", "rank").persist(StorageLevel.MEMORY_AND_DISK)
        kept += [authorities, hubs]
        if done == rounds:
            authorities = written_table(authorities)
        if done % SCALE_EVERY == 0 or done == rounds:
            hubs = _scaled(written_table(hubs), "rank")
            for scores in kept:
                scores.unpersist()
            kept = []
    authorities = _scaled(authorities, "rank")
    along.release()
    against.release()
    score = lambda scores, name: scores.select(F.col("title").alias("number"), F.col("rank").alias(name))
    return (
        pages.join(score(hubs, "hub"), "number", "left")
        .join(score(authorities, "authority"), "number", "left")
        .select("title", F.coalesce("hub", F.lit(0.0)).alias("hub"), F.coalesce("authority", F.lit(0.0)).alias("authority"))
    )
