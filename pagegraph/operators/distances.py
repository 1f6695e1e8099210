"""How many links lie between a start page and every other page."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagegraph.lineage import cut_lineage
from pagegraph.operators.graph import graph_edges
from pagegraph.operators.rank import shuffle_partitions

#: Steps whose new pages are kept apart before they are put together again.
MERGE_EVERY = 8


def click_distances_of(graph: DataFrame, start: str) -> DataFrame:
    """``(title, clicks)``: the fewest links to follow from ``start`` to each page.

    ``graph`` has one ``(title, links)`` row per page.  Pages out of reach get
    null, and so do all pages when no page is called ``start``.

    The search goes outwards step by step.  Lists stay where they are,
    partitioned by their page; each step sends them only the pages that the step
    before reached first, and unpacks only the lists of those.
    """
    graph = cut_lineage(graph)
    lists = (
        graph.where(F.size("links") > 0)
        .repartition(shuffle_partitions(graph), "title")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    new = cut_lineage(graph.where(F.col("title") == start).select("title", F.lit(0).alias("clicks")))
    reached = new
    clicks = 0
    while not new.isEmpty():
        clicks += 1
        linked = graph_edges(lists.join(new.select("title"), "title")).select(F.col("dst").alias("title")).distinct()
        new = cut_lineage(linked.join(reached, "title", "left_anti").select("title", F.lit(clicks).alias("clicks")))
        reached = reached.unionByName(new)
        if clicks % MERGE_EVERY == 0:
            reached = cut_lineage(reached)
    lists.unpersist()
    return graph.select("title").join(reached, "title", "left")
