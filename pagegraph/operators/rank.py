"""PageRank over a link graph, as synchronous DataFrame steps.

The update is the ranking job's own::

    r0(v)    = 1 / N
    rk+1(v)  = base / N + damping * sum over list entries u -> v of rk(u) / outdeg(u)

where ``outdeg(u)`` counts every entry of u's list (repeats, self links and
titles that are no vertex), votes for titles that are no vertex vanish, and
the rank held by pages without links is lost, never handed back.  ``damping``
defaults to ``0.85`` as a 32-bit float widened to double and ``base`` to the
double ``0.15``, so the two do not add up to one.

Physical plan of one step, chosen so that it holds at any graph size:

* the vertices of a single graph are numbered once, so that no step moves or
  compares titles; ranks get their titles back when the loop has ended;
* the loop-invariant edges are prepared once as ``(src, dst, weight)``, without
  votes for non-vertices, then hash-partitioned by ``src``, sorted and cached;
* the ranks stay hash-partitioned by ``title`` with the same partition count,
  so joining them to the edges needs no exchange;
* votes are summed per target with a map-side partial aggregate, so the one
  shuffle of a step carries at most one row per (task, target) and a target
  linked from a large share of all pages costs no more than any other;
* sources with very long lists (more entries than a few partitions' fair
  share) would overload the task that holds their edges; their edges are
  spread over all partitions instead and meet their ranks through a broadcast
  whose size is bounded by construction (at most ``4 x partitions`` rows);
* the kept lists are written once before the loop, so the cached loop
  relations have short plans; each step's ranks are persisted (which keeps
  their partitioning) and every few steps written to the shared
  checkpoint folder, so plans do not grow with the step count and a lost
  executor costs at most those few steps.

Several independent graphs (saved runs) rank together: every relation then
carries the ``keys`` columns (for example ``run_id``), all joins and
aggregations include them, and titles stay as they are.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagegraph.lineage import checkpoint_dir, cut_lineage, written_table

# The ranking job's constants: damping is the float 0.85f widened to double;
# the base term is the double 0.15; 8 fixed steps; reports keep rank > 5/N
# after steps 1 and 8.
DAMPING = 0.8500000238418579
BASE = 0.15
ITERATIONS = 8
REPORT_FACTOR = 5.0
SNAPSHOTS = (1, 8)

# A source is "hot" when its list holds at least this share of all entries
# divided by the partition count; there can be at most HOT_FANOUT x partitions.
HOT_FANOUT = 4
# ... and never below this many entries, so ordinary pages stay on the fast path.
HOT_MIN_LINKS = 100_000
# Steps between reliable checkpoints of the ranks.
CHECKPOINT_EVERY = 4


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


@dataclass
class RankGraph:
    """Prepared, cached input of the ranking loop.

    ``vertices``: ``keys + (title, teleport, sink)`` partitioned by title, where
    ``teleport`` is ``base / N`` of the vertex's graph and ``sink`` marks an
    empty list.  ``edges``: ``keys + (src, dst, weight)`` for ordinary sources,
    partitioned by src.  ``hot_edges`` / ``hot_sources``: the spread edges of
    sources with very long lists, or None when there are none.  With ``names``
    (``title, name``) all titles above are numbers that stand for those names.
    """

    keys: tuple[str, ...]
    vertices: DataFrame
    edges: DataFrame
    hot_edges: DataFrame | None
    hot_sources: DataFrame | None
    partitions: int
    names: DataFrame | None = None

    def named(self, ranks: DataFrame) -> DataFrame:
        """``ranks`` with the titles that their numbers stand for."""
        if self.names is None:
            return ranks
        return ranks.join(self.names, "title").withColumn("title", F.col("name")).drop("name")

    def release(self) -> None:
        for df in (self.vertices, self.edges, self.hot_edges, self.hot_sources):
            if df is not None:
                df.unpersist()


def weighted_edges(kept: DataFrame, keys: Sequence[str] = (), only: DataFrame | None = None) -> DataFrame:
    """``keys + (src, dst, weight)``: one row per distinct entry pair.

    ``weight`` is (entries of dst in src's list) / outdeg(src); entries whose
    target is no vertex are dropped, after the degree is taken; with ``only``
    (``keys + (dst,)``), so are all other targets.
    """
    keys = list(keys)
    entries = kept.select(
        *keys,
        F.col("title").alias("src"),
        F.size("links").alias("outdeg"),
        F.explode("links").alias("dst"),
    )
    if only is not None:
        entries = entries.join(only, [*keys, "dst"], "left_semi")
    pairs = entries.groupBy(*keys, "src", "dst", "outdeg").agg(F.count(F.lit(1)).alias("cnt"))
    targets = kept.select(*keys, F.col("title").alias("dst"))
    pairs = pairs.join(targets, [*keys, "dst"], "left_semi")
    return pairs.select(*keys, "src", "dst", (F.col("cnt") / F.col("outdeg")).alias("weight"))


def numbered(rows: DataFrame) -> DataFrame:
    """``rows`` with a different ``number`` for each, written so that the numbers never change."""
    return written_table(rows.sortWithinPartitions("title").withColumn("number", F.monotonically_increasing_id()))


def prepare(
    kept: DataFrame,
    n: float | Column,
    *,
    keys: Sequence[str] = (),
    base: float = BASE,
    hot_min_links: int = HOT_MIN_LINKS,
) -> RankGraph:
    """Cache the loop-invariant relations of the ranking loop.

    ``kept`` holds one ``(title, links)`` row per vertex (per ``keys``); ``n`` is
    N, either a number or a column of ``kept`` (one N per graph).
    """
    keys = tuple(keys)
    parts = shuffle_partitions(kept)
    # One reliable write of the kept lists: the loop's plans then start from it
    # instead of from whatever produced the lists (a whole dump extraction,
    # say), and a lost executor never re-runs that production.
    names = None
    if keys:
        kept = cut_lineage(kept)
        edges = weighted_edges(kept, keys)
    else:
        kept = numbered(kept)
        names = kept.select(F.col("number").alias("title"), F.col("title").alias("name"))
        # A repeated entry stays a row of its own; its votes add up like all others.
        edges = (
            kept.select(F.col("number").alias("src"), F.size("links").alias("_n"), F.explode("links").alias("name"))
            .join(names.withColumnRenamed("title", "dst"), "name")
            .select("src", "dst", (F.lit(1.0) / F.col("_n")).alias("weight"))
        )
        kept = kept.withColumn("title", F.col("number"))
    n_col = F.lit(float(n)) if not isinstance(n, Column) else n.cast("double")
    vertices = (
        kept.select(
            *keys,
            "title",
            (F.lit(float(base)) / n_col).alias("teleport"),
            (F.size("links") == 0).alias("sink"),
        )
        .repartition(parts, *keys, "title")
        .sortWithinPartitions(*keys, "title")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    total_entries = kept.agg(F.sum(F.size("links")).alias("t")).first()["t"] or 0
    threshold = max(hot_min_links, math.ceil(total_entries / (HOT_FANOUT * parts)), 1)
    hot_sources = kept.where(F.size("links") >= threshold).select(*keys, "title")
    hot_sources = cut_lineage(hot_sources)
    if hot_sources.isEmpty():
        hot_sources = None
    hot_edges = None
    if hot_sources is not None:
        hot_src = F.broadcast(hot_sources.select(*keys, F.col("title").alias("src")))
        hot_edges = (
            edges.join(hot_src, [*keys, "src"], "left_semi")
            .repartition(parts, *keys, "src", "dst")
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        edges = edges.join(hot_src, [*keys, "src"], "left_anti")
    edges = edges.repartition(parts, *keys, "src").sortWithinPartitions(*keys, "src").persist(StorageLevel.MEMORY_AND_DISK)
    vertices.count()
    edges.count()
    if hot_edges is not None:
        hot_edges.count()
    kept.unpersist()
    return RankGraph(keys, vertices, edges, hot_edges, hot_sources, parts, names)


def initial_ranks(graph: RankGraph, n: float | Column) -> DataFrame:
    """Every vertex at ``1 / N``."""
    n_col = F.lit(float(n)) if not isinstance(n, Column) else n.cast("double")
    return graph.vertices.select(*graph.keys, "title", "teleport", "sink", (F.lit(1.0) / n_col).alias("rank"))


def vote_totals(graph: RankGraph, ranks: DataFrame) -> DataFrame:
    """``keys + (title, votes)``: summed votes per target that receives any."""
    keys = list(graph.keys)
    src_ranks = ranks.select(*keys, F.col("title").alias("src"), "rank")
    contrib = graph.edges.join(src_ranks, [*keys, "src"]).select(
        *keys, "dst", (F.col("rank") * F.col("weight")).alias("vote")
    )
    if graph.hot_edges is not None:
        hot = src_ranks.join(
            F.broadcast(graph.hot_sources.select(*keys, F.col("title").alias("src"))), [*keys, "src"], "left_semi"
        )
        contrib = contrib.unionByName(
            graph.hot_edges.join(F.broadcast(hot), [*keys, "src"]).select(
                *keys, "dst", (F.col("rank") * F.col("weight")).alias("vote")
            )
        )
    return contrib.groupBy(*keys, F.col("dst").alias("title")).agg(F.sum("vote").alias("votes"))


def step(
    graph: RankGraph,
    ranks: DataFrame,
    damping: float = DAMPING,
    extra: Column | None = None,
    active: Column | None = None,
) -> DataFrame:
    """One synchronous update of all ranks.

    ``extra`` is added to every vertex's summed votes before damping (used to
    hand back lost rank); ``active`` limits the update to some rows, the others
    keep their rank (used when graphs resume from different steps).
    """
    keys = list(graph.keys)
    totals = vote_totals(graph, ranks)
    votes = F.coalesce(F.col("votes"), F.lit(0.0))
    if extra is not None:
        votes = votes + extra
    new_rank = F.col("teleport") + F.lit(float(damping)) * votes
    if active is not None:
        new_rank = F.when(active, new_rank).otherwise(F.col("rank"))
    return ranks.join(totals, [*keys, "title"], "left").select(
        *keys, "title", "teleport", "sink", *[c for c in ranks.columns if c not in {*keys, "title", "teleport", "sink", "rank"}], new_rank.alias("rank")
    )


def _keep(df: DataFrame, k: int, every: int, keys: Sequence[str] = ()) -> DataFrame:
    """Materialize step ``k``: persisted, and written out every ``every`` steps.

    A persisted step keeps its hash partitioning by title, so the next step
    joins it to the edges without an exchange; a written one (which forgets
    the partitioning and costs one exchange of the ranks) bounds the
    plan and the work a lost executor can cost to ``every`` steps.
    """
    if every and k % every == 0:
        if not checkpoint_dir(df.sparkSession):
            return cut_lineage(df)
        df = written_table(df).repartition(shuffle_partitions(df), *keys, "title").sortWithinPartitions(*keys, "title")
    # Filled by the next action that reads it -- at the latest the next
    # write, which computes the steps since the last one in one job.
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def run(
    graph: RankGraph,
    start: DataFrame,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
    keep: Iterable[int] = SNAPSHOTS,
    redistribute_sinks: bool = False,
    n: float | None = None,
    active: Callable[[int], Column] | None = None,
    on_step: Callable[[int, DataFrame], None] | None = None,
    checkpoint_every: int = CHECKPOINT_EVERY,
) -> dict[int | str, DataFrame]:
    """Apply ``iterations`` steps from ``start`` and return the kept iterations.

    ``on_step(k, ranks)`` sees each step as it completes (to save it), and
    ``active(k)`` may restrict step k to some rows.  With
    ``redistribute_sinks`` the rank held by link-less vertices at step k is
    shared evenly over all N vertices of step k+1 (single graphs only).  The
    result maps each kept iteration, and ``"last"``, to its ranks.
    """
    keep = set(keep)
    ranks = _keep(start, 0, 1, graph.keys)
    out: dict[int | str, DataFrame] = {}
    if 0 in keep:
        out[0] = ranks
    if on_step is not None:
        on_step(0, ranks)
    stale = [ranks]
    for k in range(1, iterations + 1):
        extra = None
        if redistribute_sinks:
            lost = ranks.where("sink").agg(F.sum("rank").alias("s")).first()["s"] or 0.0
            extra = F.lit(lost / float(n))
        nxt = _keep(step(graph, ranks, damping, extra, active(k) if active else None), k, checkpoint_every, graph.keys)
        if on_step is not None:
            on_step(k, nxt)
        if k in keep:
            out[k] = nxt
        # Once a step is written, no later plan reads the persisted ones.
        if checkpoint_every and k % checkpoint_every == 0:
            _release(df for df in stale if all(df is not v for v in out.values()))
            stale = []
        stale.append(nxt)
        ranks = nxt
    out["last"] = ranks
    return out


def _release(frames: Iterable[DataFrame]) -> None:
    for df in frames:
        df.unpersist()


def _extrapolated(ranks: DataFrame, past: Sequence[str]) -> tuple[float | None, Column]:
    """The largest relative change of the last step, and where the steps in ``past`` and ``rank`` lead.

    Changes of later steps are nearly combinations of the same few vectors,
    each shrinking by its own factor.  The weighted mean of the last ranks
    whose changes cancel best leaves those vectors out.  Only sums of products
    of the changes leave the tasks.
    """
    steps = [F.col(c) for c in [*past, "rank"]]
    moves = [(b - a) / F.col("rank") for a, b in zip(steps, steps[1:])]
    size = len(moves)
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    row = ranks.agg(F.max(F.abs(moves[-1])), *[F.sum(moves[i] * moves[j]) for i, j in pairs]).first()
    products = np.zeros((size, size))
    for (i, j), value in zip(pairs, row[1:]):
        products[i, j] = products[j, i] = value or 0.0
    scale = np.sqrt(products.diagonal())
    if row[0] is None or not np.isfinite(products).all() or not scale.all():
        return row[0], F.col("rank")
    # Changes that cancel exactly leave the products singular; the small diagonal finds their weights.
    weights = np.linalg.solve(products / np.outer(scale, scale) + 1e-13 * np.eye(size), 1 / scale) / scale
    if not np.isfinite(weights).all() or abs(weights.sum()) <= 1e-9 * np.abs(weights).sum():
        return row[0], F.col("rank")
    mean = sum((F.lit(float(w)) * c for w, c in zip(weights / weights.sum(), steps[1:])), F.lit(0.0))
    return row[0], F.when(mean > 0, mean).otherwise(F.col("rank"))


def run_until_converged(
    graph: RankGraph,
    start: DataFrame,
    damping: float = DAMPING,
    tolerance: float = 1e-12,
    max_iterations: int = 10_000,
    check_every: int = CHECKPOINT_EVERY,
) -> tuple[DataFrame, int]:
    """Repeat the step until no rank moves by more than ``tolerance`` relative.

    Each step shrinks the distance to the fixed point by at least the damping
    factor, so when a step moves every rank by less than ``tolerance`` of its
    value, the ranks are within ``tolerance * d / (1 - d)`` of the solution.
    The test runs every ``check_every`` steps, on the last step of each group;
    the steps of a group run in one job.  The next group starts from where the
    steps of this one lead (:func:`_extrapolated`), or from its last ranks when
    that start did not bring the ranks closer.  The test is on a plain step, so
    its bound holds wherever a group started.
    """
    columns = start.columns
    ranks = _keep(start, 0, 1, graph.keys)
    steps = 0
    least = math.inf
    while steps < max_iterations:
        group, past = [ranks], []
        for _ in range(check_every):
            steps += 1
            past.append(f"_was{len(past)}")
            ranks = step(graph, ranks.withColumn(past[-1], F.col("rank")), damping).persist(StorageLevel.MEMORY_AND_DISK)
            group.append(ranks)
        moved, ahead = _extrapolated(ranks, past)
        if moved is None or moved <= tolerance:
            _release(group[:-1])
            return graph.named(ranks.select(columns)), steps
        if moved < least:
            ranks = ranks.withColumn("rank", ahead)
        least = min(least, moved)
        ranks = _keep(ranks.select(columns), 0, 1, graph.keys)
        _release(group)
    raise RuntimeError(f"ranks still move by more than {tolerance} after {max_iterations} steps")


def run_until_report_stable(
    graph: RankGraph, start: DataFrame, n: float, damping: float = DAMPING, factor: float = REPORT_FACTOR
) -> tuple[DataFrame, int]:
    """Repeat the step until the rows above ``factor / n`` are those of the step before.

    Returns the ranks of that step, with the flag ``above``, and its number.
    Each row carries the flag through the next step, so two reports are
    compared without a join.
    """
    ranks = _keep(start.withColumn("above", F.lit(False)), 0, 1, graph.keys)
    steps = 0
    stale = [ranks]
    while True:
        steps += 1
        moved = step(graph, ranks, damping).withColumn("_was", F.col("above")).withColumn(
            "above", F.col("rank") > F.lit(float(factor)) / F.lit(float(n))
        )
        moved = _keep(moved, steps, CHECKPOINT_EVERY, graph.keys)
        settled = steps > 1 and moved.where("above != _was").isEmpty()
        ranks = moved.drop("_was")
        if settled:
            return graph.named(ranks), steps
        if steps % CHECKPOINT_EVERY == 0:
            _release(stale)
            stale = []
        stale.append(moved)


def above_threshold(ranks: DataFrame, n: float | Column, factor: float = REPORT_FACTOR) -> DataFrame:
    """Rows whose rank is strictly above ``factor / N``."""
    n_col = F.lit(float(n)) if not isinstance(n, Column) else n.cast("double")
    return ranks.where(F.col("rank") > F.lit(float(factor)) / n_col)


def report_order(df: DataFrame) -> list[Column]:
    """Rank descending, then title ascending in binary order."""
    return [F.col("rank").desc(), F.col("title").asc()]
