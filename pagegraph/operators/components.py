"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagegraph.lineage import observed_state

#: Up to so many links, joins send one side to every task and results stay in few partitions.
SMALL_LINKS = 500_000
FEW_PARTITIONS = 8


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)``: the smallest node that each linked node reaches over links ``(a, b)``.

    Steps take turns: one links the larger neighbours of each node to its
    smallest neighbour, the next one the smaller neighbours.  No link is ever
    lost, and the trees get flat in a number of steps that grows with the
    logarithm of the longest chain, whatever the order of its nodes.  When
    neither kind of step changes a link, every node is linked to its component.
    A node with very many links costs one row for each task in the minimum, and
    the join with it can be split.

    Each step is stored before the next, as both its minimum and its join read
    the links: a plan of several steps would hold each earlier step many times.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low"))
    mark = F.bit_xor(F.xxhash64("node", "low")).alias("mark")
    edges, seen = observed_state(edges.distinct(), mark)
    larger, unchanged = True, 0
    while unchanged < 2:
        small = seen["rows"] <= SMALL_LINKS
        sent = F.broadcast if small else lambda df: df
        packed = (lambda df: df.coalesce(FEW_PARTITIONS)) if small else lambda df: df
        if larger:
            both = edges.unionByName(edges.select(F.col("low").alias("node"), F.col("node").alias("low")))
            least = packed(both.groupBy("node").agg(F.least("node", F.min("low")).alias("_least")))
            moved = both.join(sent(least), "node").where("low > node").select(F.col("low").alias("node"), F.col("_least").alias("low"))
        else:
            least = packed(edges.groupBy("node").agg(F.min("low").alias("_least")))
            moved = edges.join(sent(least), "node").select(
                F.when(F.col("low") == F.col("_least"), F.col("node")).otherwise(F.col("low")).alias("node"), F.col("_least").alias("low")
            )
        before = seen
        edges, seen = observed_state(packed(moved.distinct()), mark)
        unchanged = unchanged + 1 if seen == before else 0
        larger = not larger
    roots = edges.select("low").distinct().select(F.col("low").alias("node"), F.col("low").alias("component"))
    return edges.withColumnRenamed("low", "component").unionByName(roots)
