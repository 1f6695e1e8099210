"""Missing topics: wanted pages that mostly the same pages want.

Two wanted pages belong together when more than half of the pages that want
either want both.  Comparing all wanted pages that some page wants would take
the square of its list, so hopeless pairs are never made:

* wanted pages with exactly the same linking pages are one set from the start;
* sets that belong together differ in size by less than a factor of two;
* they share a page within the first half of each, in an order that puts
  pages with few wanted pages first, so long lists rarely bring sets together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagegraph.lineage import cut_lineage
from pagegraph.operators.components import connected_components
from pagegraph.operators.ordering import positions


def overlapping_sets(members: DataFrame) -> DataFrame:
    """``(a, b)``, ``a < b``: distinct sets of ``members`` (``set, src, n``) with more than half of their union in common.

    ``n`` is the size of the set.  With an overlap of ``o``, that is ``3 o > n_a + n_b``.
    """
    # Different sets of one page never overlap that far, so only larger ones are compared.
    members = cut_lineage(members.where("n > 1"))
    lists = members.groupBy("src").agg(F.count(F.lit(1)).alias("_wants"))
    ordered = positions(members.join(lists, "src"), ["set"], [F.col("_wants"), F.col("src")])
    first = cut_lineage(ordered.where("position <= n - floor(n / 2)").select("src", "set", "n", "position"))
    side = lambda name: first.select("src", F.col("set").alias(name), F.col("n").alias(f"n_{name}"), F.col("position").alias(f"at_{name}"))
    pairs = (
        side("a").join(side("b"), "src")
        .where("a < b AND n_a < 2 * n_b AND n_b < 2 * n_a")
        # From their first common page on, this is the most that two sets can share.
        .where("3 * (1 + least(n_a - at_a, n_b - at_b)) > n_a + n_b")
        .select("a", "b", "n_a", "n_b")
        .distinct()
    )
    shared = pairs.join(members.select(F.col("set").alias("a"), "src"), "a").join(
        members.select(F.col("set").alias("b"), "src"), ["b", "src"]
    )
    return shared.groupBy("a", "b", "n_a", "n_b").agg(F.count(F.lit(1)).alias("o")).where("3 * o > n_a + n_b").select("a", "b")


def red_link_clusters_of(wants: DataFrame) -> DataFrame:
    """``(target, cluster, cluster_size, wanted_by)`` of each wanted page.

    ``wants`` has a row ``(src, target)`` for each page and each title without a
    page that it links to; repeats change nothing.  ``cluster`` is the smallest
    target of the cluster, ``wanted_by`` the number of pages that want any of it.
    """
    wants = cut_lineage(wants.select("src", "target").distinct())
    # Two independent hashes and the size tell sets of linking pages apart.
    sizes = wants.groupBy("target").agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("src")).alias("h"), F.bit_xor(F.xxhash64(F.lit(1), "src")).alias("g")
    )
    sizes = cut_lineage(sizes)
    named = sizes.groupBy("n", "h", "g").agg(F.min("target").alias("set"))
    sets = cut_lineage(sizes.join(named, ["n", "h", "g"]).select("target", "set", "n"))
    members = wants.join(sets.where("target = set"), "target").select("set", "src", "n")
    classes = connected_components(overlapping_sets(members)).select(F.col("node").alias("set"), "component")
    clusters = cut_lineage(sets.join(classes, "set", "left").select("target", F.coalesce("component", "set").alias("cluster")))
    wanted = wants.join(clusters, "target").select("cluster", "src").distinct().groupBy("cluster").agg(F.count(F.lit(1)).alias("wanted_by"))
    size = clusters.groupBy("cluster").agg(F.count(F.lit(1)).alias("cluster_size"))
    return clusters.join(size, "cluster").join(wanted, "cluster").select("target", "cluster", "cluster_size", "wanted_by")
