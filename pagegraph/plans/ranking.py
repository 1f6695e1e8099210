"""The ranking job: adjacency text to ranks and the iteration 1 and 8 reports.

``N`` is the number of adjacency lines, repeats included; a title on several
lines keeps its greatest list.  The job's constants are keyword arguments
whose defaults are the job's fixed values (8 steps, damping 0.85 as a float,
base 0.15, threshold 5/N, snapshots 1 and 8).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagegraph.lineage import cut_lineage, written_table
from pagegraph.operators import rank as R
from pagegraph.operators.graph import count_nodes, one_row_per_title


@dataclass
class RankInput:
    """A graph ready to rank: kept lists, N, and the prepared loop relations."""

    kept: DataFrame
    n: int
    graph: R.RankGraph | None

    def release(self) -> None:
        if self.graph is not None:
            self.graph.release()


def prepare_adjacency(adjacency: DataFrame, base: float = R.BASE, hot_min_links: int = R.HOT_MIN_LINKS) -> RankInput:
    """Kept lists (greatest list per title), N = number of lines, cached edges."""
    n = count_nodes(adjacency).first()["n"]
    kept = one_row_per_title(adjacency)
    if n == 0:
        return RankInput(kept, 0, None)
    return RankInput(kept, n, R.prepare(kept, n, base=base, hot_min_links=hot_min_links))


def prepare_graph(graph_rows: DataFrame, base: float = R.BASE, hot_min_links: int = R.HOT_MIN_LINKS) -> RankInput:
    """A ``(title, links)`` graph with unique titles: N = number of vertices."""
    graph_rows = cut_lineage(graph_rows)
    n = graph_rows.count()
    if n == 0:
        return RankInput(graph_rows, 0, None)
    return RankInput(graph_rows, n, R.prepare(graph_rows, n, base=base, hot_min_links=hot_min_links))


def _empty_ranks(df: DataFrame) -> DataFrame:
    return df.sparkSession.createDataFrame([], "iteration int, title string, rank double")


def ranks_at(
    inp: RankInput,
    snapshots: Sequence[int] = R.SNAPSHOTS,
    iterations: int = R.ITERATIONS,
    damping: float = R.DAMPING,
    redistribute_sinks: bool = False,
    on_step=None,
) -> DataFrame:
    """``(iteration, title, rank)`` of every vertex at each snapshot iteration."""
    if max(snapshots, default=0) > iterations:
        raise ValueError(f"snapshots {sorted(snapshots)} lie beyond the last of {iterations} iterations")
    if inp.graph is None:
        return _empty_ranks(inp.kept)
    start = R.initial_ranks(inp.graph, inp.n)
    kept = R.run(
        inp.graph,
        start,
        iterations=iterations,
        damping=damping,
        keep=snapshots,
        redistribute_sinks=redistribute_sinks,
        n=inp.n,
        on_step=on_step and (lambda k, ranks: on_step(k, inp.graph.named(ranks))),
    )
    # Snapshots are written out with their titles, so the result no
    # longer needs the loop's cached relations, which are released here.
    out = None
    for k in sorted(set(snapshots)):
        frame = written_table(inp.graph.named(kept[k]).select("title", "rank"))
        part = frame.select(F.lit(k).cast("int").alias("iteration"), "title", "rank")
        out = part if out is None else out.unionByName(part)
    for frame in kept.values():
        frame.unpersist()
    inp.release()
    return out if out is not None else _empty_ranks(inp.kept)


def report(ranks: DataFrame, n: int, factor: float = R.REPORT_FACTOR) -> DataFrame:
    """Rows of ``ranks`` strictly above ``factor / N``."""
    if n == 0:
        return ranks.limit(0)
    return R.above_threshold(ranks, n, factor)


def rank_report(
    adjacency: DataFrame,
    *,
    iterations: int = R.ITERATIONS,
    damping: float = R.DAMPING,
    base: float = R.BASE,
    factor: float = R.REPORT_FACTOR,
    snapshots: Sequence[int] = R.SNAPSHOTS,
) -> DataFrame:
    """``(iteration, title, rank)`` above ``factor / N`` at each snapshot iteration."""
    inp = prepare_adjacency(adjacency, base=base)
    ranks = ranks_at(inp, snapshots, iterations, damping)
    return report(ranks, inp.n, factor)
