"""Classes of nodes that share buckets."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagegraph.lineage import packed_state
from pagegraph.operators.components import connected_components

#: Tables of up to this many narrow rows are sent to every task; larger ones are joined by a shuffle.
BROADCAST_ROWS = 500_000


def sent_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast if its checked row count allows it."""
    return F.broadcast(df) if df.count() <= rows else df


def bucket_classes(
    members: DataFrame,
    alike: Callable[[DataFrame], DataFrame],
    close: Callable[[str, str], Column],
    describe: Callable[[DataFrame], DataFrame] | None = None,
    detail: Callable[[DataFrame], DataFrame] | None = None,
    closer: Callable[[str, str], Column] | None = None,
) -> DataFrame:
    """Classes of nodes that share buckets and are alike: ``node, component`` for every linked node.

    ``members`` has columns ``key`` (the bucket), ``node``, ``size`` (compared by
    ``close`` before anything else), ``copies`` and ``indexed``; candidates are
    pairs of one bucket of which at least one is indexed.  ``alike`` takes pairs
    ``a, b`` and returns those that are links.

    A bucket is never expanded into all pairs.  Its most frequent indexed node
    is the pivot.  Every node is compared with the most frequent pivot of its
    buckets, then with those pivots that are still in another class.  Last, only
    nodes that are not in the pivot's class are compared with the members of
    other classes, so no link between two classes is lost.

    ``describe`` may replace ``size`` by something that costs more to find: it
    takes the nodes that share a bucket and returns ``node, size``.  ``detail``
    does the same for the nodes of the last comparison alone: it returns
    ``node, detail``, which ``closer`` compares before a pair is made.
    """
    # Ties go the same way in every bucket, so that buckets of one group mostly share their pivot.
    weight = F.least("copies", F.lit(1 << 22)) * (1 << 40) + F.col("node").bitwiseAND(F.lit((1 << 40) - 1))
    keys = packed_state(
        members.groupBy("key")
        .agg(
            F.max_by(F.when(F.col("indexed"), F.col("node")), F.when(F.col("indexed"), weight)).alias("pivot"),
            F.max(F.when(F.col("indexed"), weight)).alias("weight"),
            F.min("node").alias("low"),
            F.max("node").alias("high"),
        )
        .where("pivot IS NOT NULL AND low < high")
        .select("key", "pivot", "weight")
    )
    shared = packed_state(members.join(sent_if_small(keys), "key"))
    if describe:
        described = describe(shared.select("node").distinct())
        shared = packed_state(shared.drop("size").join(sent_if_small(described), "node"))
    sizes = shared.where("node = pivot").select("key", F.col("size").alias("pivot_size")).distinct()
    first = packed_state(
        shared.where("node != pivot")
        .join(sent_if_small(packed_state(sizes)), "key")
        .where(close("size", "pivot_size"))
        .groupBy(F.col("pivot").alias("a"), F.col("node").alias("b"))
        .agg(F.max("weight").alias("weight"))
    )
    nearest = packed_state(first.groupBy("b").agg(F.max_by("a", "weight").alias("a")).select("a", "b"))
    links = packed_state(alike(nearest))
    classes = connected_components(links)
    class_of = lambda end: sent_if_small(classes.select(F.col("node").alias(end), F.col("component").alias(f"{end}_class")))
    apart = packed_state(
        first.join(class_of("a"), "a", "left")
        .join(class_of("b"), "b", "left")
        .where(F.coalesce("a_class", "a") != F.coalesce("b_class", "b"))
        .join(nearest.select(F.col("a").alias("seen"), "b"), "b")
        .where("a != seen")
        .select("a", "b")
    )
    if not apart.isEmpty():
        links = links.union(packed_state(alike(apart)))
        classes = connected_components(links)
    placed = packed_state(
        shared.join(classes, "node", "left").select(
            "key", "node", "size", "indexed", "pivot", F.coalesce("component", "node").alias("component")
        )
    )
    heads = placed.where("node = pivot").select("key", F.col("component").alias("head")).distinct()
    placed = packed_state(placed.join(sent_if_small(packed_state(heads)), "key"))
    open_keys = packed_state(placed.where("component != head").select("key").distinct())
    if open_keys.isEmpty():
        return classes
    placed = packed_state(placed.join(sent_if_small(open_keys), "key"))
    if detail:
        placed = placed.join(detail(placed.select("node").distinct()), "node")
    else:
        placed, closer = placed.withColumn("detail", F.lit(None)), lambda x, y: F.lit(True)
    strays = placed.where("component != head").select(
        "key", F.col("node").alias("a"), F.col("size").alias("a_size"), F.col("component").alias("a_class"),
        F.col("indexed").alias("a_indexed"), F.col("detail").alias("a_detail"),
    )
    second = packed_state(
        strays.join(placed, "key")
        .where("node != pivot AND a_class != component AND (component = head OR a_class < component)")
        .where("a_indexed OR indexed")
        .where(close("a_size", "size") & closer("a_detail", "detail"))
        .select("a", F.col("node").alias("b"))
        .distinct()
    )
    more = packed_state(alike(second))
    return classes if more.isEmpty() else connected_components(links.union(more))
