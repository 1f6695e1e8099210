"""Jobs over adjacency text: parsing, the ranking job and its variants.

Each public function takes ``(spark, tables_dir)`` and reads
``<tables_dir>/adjacency_lines.parquet`` (one ``line`` string per row); the
``*_of`` functions hold the logic and take DataFrames, so the same code runs
on text files read with :func:`pagegraph.sources.text_formats.read_lines`.

The ranking job counts N as the number of input lines, keeps the greatest
list of a title that occurs on several lines, and takes the out-degree from
the kept list before any cleaning (see :mod:`pagegraph.operators.rank`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagegraph.functions.text import TAB, rank_text
from pagegraph.lineage import cut_lineage, written_table
from pagegraph.operators import graph as G
from pagegraph.operators import rank as R
from pagegraph.operators.ordering import top_positions
from pagegraph.plans.ranking import RankInput, prepare_adjacency, ranks_at, report
from pagegraph.sources.text_formats import read_adjacency as parse_adjacency

RANK_SCHEMA = "iteration int, title string, rank double"


def adjacency_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``line`` column of ``adjacency_lines``."""
    return spark.read.parquet(f"{tables_dir}/adjacency_lines.parquet").select("line")


def parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_adjacency(adjacency_table(spark, tables_dir))


# ------------------------------------------------------------------ parsing


def read_adjacency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(title, links)`` per line: title before the first tab, links split after trailing tabs go."""
    return parsed(spark, tables_dir)


def count_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``n``: the number of lines, repeated lines and titles counted each time."""
    return G.count_nodes(adjacency_table(spark, tables_dir))


def one_row_per_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(title, links)``: the greatest list of each title."""
    return G.one_row_per_title(parsed(spark, tables_dir))


def out_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(src, dst, out_degree)`` per entry of each kept list."""
    return G.out_degrees(G.one_row_per_title(parsed(spark, tables_dir)))


# ------------------------------------------------------------ start and votes


def _n_lines(adjacency: DataFrame) -> int:
    return G.count_nodes(adjacency).first()["n"]


def init_ranks_of(adjacency: DataFrame) -> DataFrame:
    """``(title, rank)``: every distinct title at ``1/N``, N counting lines."""
    n = _n_lines(adjacency)
    titles = adjacency.select("title").distinct()
    if n == 0:
        return titles.select("title", F.lit(None).cast("double").alias("rank")).limit(0)
    return titles.select("title", F.lit(1.0 / n).alias("rank"))


def scatter_votes_of(adjacency: DataFrame) -> DataFrame:
    """``(src, dst, vote)``: the start rank of each vertex split evenly over its kept list."""
    n = _n_lines(adjacency)
    entries = G.out_degrees(G.one_row_per_title(adjacency))
    if n == 0:
        return entries.select("src", "dst", F.lit(0.0).alias("vote")).limit(0)
    return entries.select("src", "dst", (F.lit(1.0 / n) / F.col("out_degree")).alias("vote"))


def sum_votes_of(adjacency: DataFrame) -> DataFrame:
    """``(dst, votes)``: summed votes per target title, vertex or not (partial aggregation first)."""
    return scatter_votes_of(adjacency).groupBy("dst").agg(F.sum("vote").alias("votes"))


def gather_votes_of(adjacency: DataFrame) -> DataFrame:
    """``(title, votes)``: per vertex, 0.0 when nobody votes for it; votes for non-vertices vanish."""
    totals = sum_votes_of(adjacency).select(F.col("dst").alias("title"), "votes")
    vertices = adjacency.select("title").distinct()
    return vertices.join(totals, "title", "left").select("title", F.coalesce("votes", F.lit(0.0)).alias("votes"))


def init_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return init_ranks_of(parsed(spark, tables_dir))


def scatter_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scatter_votes_of(parsed(spark, tables_dir))


def sum_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sum_votes_of(parsed(spark, tables_dir))


def gather_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gather_votes_of(parsed(spark, tables_dir))


# ------------------------------------------------------------------ ranking


def pagerank_of(
    adjacency: DataFrame,
    snapshots: Sequence[int] = R.SNAPSHOTS,
    iterations: int = R.ITERATIONS,
    damping: float = R.DAMPING,
    base: float = R.BASE,
) -> DataFrame:
    """``(iteration, title, rank)`` of every vertex at each snapshot, no threshold."""
    inp = prepare_adjacency(adjacency, base=base)
    return ranks_at(inp, snapshots, iterations, damping)


def pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vertex's rank after iterations 1 and 8."""
    return pagerank_of(parsed(spark, tables_dir))


def rank_report_of(
    adjacency: DataFrame,
    *,
    iterations: int = R.ITERATIONS,
    damping: float = R.DAMPING,
    base: float = R.BASE,
    factor: float = R.REPORT_FACTOR,
    snapshots: Sequence[int] = R.SNAPSHOTS,
) -> DataFrame:
    """``(iteration, title, rank)`` strictly above ``factor / N`` at each snapshot."""
    inp = prepare_adjacency(adjacency, base=base)
    return report(ranks_at(inp, snapshots, iterations, damping), inp.n, factor)


def rank_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ranking job: pages above 5/N after iterations 1 and 8."""
    return rank_report_of(parsed(spark, tables_dir))


def rank_report_with_parameters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ranking job with 20 steps, damping 0.85, threshold 10/N and snapshots 5 and 20."""
    return rank_report_of(
        parsed(spark, tables_dir), iterations=20, damping=0.85, base=0.15, factor=10.0, snapshots=(5, 20)
    )


def rank_history_of(adjacency: DataFrame, iterations: int = R.ITERATIONS) -> DataFrame:
    """``(iteration, title, rank)`` for every iteration from 0 to ``iterations``."""
    return pagerank_of(adjacency, snapshots=tuple(range(iterations + 1)), iterations=iterations)


def rank_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rank_history_of(parsed(spark, tables_dir))


def rank_mass_by_iteration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(iteration, total_rank)``: how rank leaks away step by step."""
    history = rank_history_of(parsed(spark, tables_dir))
    return history.groupBy("iteration").agg(F.sum("rank").alias("total_rank"))


def top_ranked_pages(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """``(position, title, rank)``: the ``k`` highest iteration-8 ranks, ties by title."""
    last = pagerank_of(parsed(spark, tables_dir), snapshots=(R.ITERATIONS,))
    return top_positions(last.select("title", "rank"), [F.col("rank").desc(), F.col("title").asc()], k).select(
        "position", "title", "rank"
    )


def report_membership_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(title, change, rank_1, rank_8)`` for pages in exactly one of the two reports."""
    inp = prepare_adjacency(parsed(spark, tables_dir))
    if inp.n == 0:
        return parsed(spark, tables_dir).sparkSession.createDataFrame(
            [], "title string, change string, rank_1 double, rank_8 double"
        )
    ranks = ranks_at(inp, (1, 8))
    wide = (
        ranks.groupBy("title")
        .pivot("iteration", [1, 8])
        .agg(F.first("rank"))
        .select("title", F.col("1").alias("rank_1"), F.col("8").alias("rank_8"))
    )
    bar = F.lit(R.REPORT_FACTOR / inp.n)
    in1, in8 = F.col("rank_1") > bar, F.col("rank_8") > bar
    return wide.where(in1 != in8).select(
        "title", F.when(in8, F.lit("entered")).otherwise(F.lit("left")).alias("change"), "rank_1", "rank_8"
    )


def pagerank_until_converged_of(adjacency: DataFrame, tolerance: float = 1e-8) -> DataFrame:
    """``(title, rank, iterations)``: the fixed point of the update.

    The loop stops once a step moves no rank by more than ``tolerance`` of its
    value; since each step shrinks the distance to the fixed point by at least
    the damping factor, the ranks are then within ``tolerance * d / (1 - d)``
    (under 6e-8 for the default) of the solution.
    """
    inp = prepare_adjacency(adjacency)
    if inp.graph is None:
        return adjacency.sparkSession.createDataFrame([], "title string, rank double, iterations int")
    ranks, steps = R.run_until_converged(inp.graph, R.initial_ranks(inp.graph, inp.n), tolerance=tolerance)
    settled = written_table(ranks.select("title", "rank", F.lit(steps).cast("int").alias("iterations")))
    inp.release()
    return settled


def pagerank_until_converged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pagerank_until_converged_of(parsed(spark, tables_dir))


def pagerank_with_sink_redistribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(title, rank)`` after 8 steps that hand the rank of link-less pages back to all N."""
    inp = prepare_adjacency(parsed(spark, tables_dir))
    ranks = ranks_at(inp, (R.ITERATIONS,), redistribute_sinks=True)
    return ranks.select("title", "rank")


def settled_report_of(adjacency: DataFrame) -> tuple[DataFrame, int | None]:
    """``(title, rank, settled_step)`` of the first report that repeats the one before, and that step.

    The step is known even where no page is above the threshold; it is None for an empty graph.
    """
    inp = prepare_adjacency(adjacency)
    if inp.graph is None:
        return adjacency.sparkSession.createDataFrame([], "title string, rank double, settled_step int"), None
    ranks, step = R.run_until_report_stable(inp.graph, R.initial_ranks(inp.graph, inp.n), inp.n)
    settled = cut_lineage(ranks.where("above").select("title", "rank", F.lit(step).cast("int").alias("settled_step")))
    inp.release()
    return settled, step


def rank_until_report_stable(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report above 5/N once a step leaves its titles as they were."""
    return settled_report_of(parsed(spark, tables_dir))[0]


def explain_report_of(adjacency: DataFrame, top: int = 10, iterations: int = R.ITERATIONS) -> DataFrame:
    """``(title, source, contribution, rank)``: what the ``top`` linking pages gave each page of the last report.

    A page can have any number of sources.  Each task keeps the best ``top`` of
    a page before any row moves, so no task gathers all sources of a hub.
    """
    inp = prepare_adjacency(adjacency)
    ranks = ranks_at(inp, (iterations - 1, iterations), iterations)
    reported = report(ranks.where(F.col("iteration") == iterations), inp.n).select(F.col("title").alias("dst"), "rank")
    reported = cut_lineage(reported)
    given = ranks.where(F.col("iteration") == iterations - 1).select(F.col("title").alias("src"), F.col("rank").alias("_given"))
    # Equal contributions can differ in their last digits, as votes are summed in any order.
    best = Window.partitionBy("title").orderBy(F.round(F.log("contribution"), 12).desc(), "source")
    return (
        R.weighted_edges(inp.kept, only=reported.select("dst"))
        .join(given, "src")
        .select(F.col("dst").alias("title"), F.col("src").alias("source"), (F.lit(R.DAMPING) * F.col("weight") * F.col("_given")).alias("contribution"))
        .withColumn("_place", F.row_number().over(best))
        .where(F.col("_place") <= top)
        .join(reported.withColumnRenamed("dst", "title"), "title")
        .select("title", "source", "contribution", "rank")
    )


def explain_rank_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten linking pages that gave each page of the iteration 8 report the most rank."""
    return explain_report_of(parsed(spark, tables_dir))


# ------------------------------------------------------------- text outputs


def state_lines(ranks: DataFrame, kept: DataFrame) -> DataFrame:
    """``(title, rank, line)``: ``title<TAB>rank[<TAB>link...]`` per vertex, no trailing tab."""
    joined = ranks.select("title", "rank").join(kept.select("title", "links"), "title")
    line = F.when(
        F.size("links") > 0, F.concat_ws(TAB, "title", rank_text("rank"), F.array_join("links", TAB))
    ).otherwise(F.concat_ws(TAB, "title", rank_text("rank")))
    return joined.select("title", "rank", line.alias("line"))


def write_rank_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved state after iteration 1: ``(title, rank, line)``."""
    adjacency = parsed(spark, tables_dir)
    inp = prepare_adjacency(adjacency)
    ranks = ranks_at(inp, (1,), iterations=1)
    return state_lines(ranks, inp.kept)


def report_lines(ranks: DataFrame) -> DataFrame:
    """``line``: ``title<TAB>rank`` per report row."""
    return ranks.select(F.concat_ws(TAB, "title", rank_text("rank")).alias("line"))


def result_lines_of(lines: DataFrame, inp: RankInput, reports: DataFrame) -> DataFrame:
    """``(output, line)``: the graph copy, ``num_nodes`` and one report per snapshot."""
    graph = lines.select(F.lit("graph").alias("output"), "line")
    count = lines.sparkSession.createDataFrame([("num_nodes", str(inp.n))], "output string, line string")
    out = graph.unionByName(count)
    for k in sorted({r["iteration"] for r in reports.select("iteration").distinct().collect()}):
        out = out.unionByName(
            report_lines(reports.where(F.col("iteration") == k)).select(
                F.lit(f"iter{k}.out").alias("output"), "line"
            )
        )
    return out


def write_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(output, line)`` of the four published results of a ranking run."""
    lines = adjacency_table(spark, tables_dir)
    inp = prepare_adjacency(parse_adjacency(lines))
    reports = report(ranks_at(inp), inp.n)
    return result_lines_of(lines, inp, reports)


# --------------------------------------------------------------- validation


def adjacency_problems_of(lines: DataFrame) -> DataFrame:
    """``(title, problem, count)`` of defects that change ranking results.

    Counts run over all of a title's lines, repeats included.  Unknown targets
    are found with one anti join of the (distinct) entries against the
    distinct titles, keyed by the entry, so a hub entry is split by adaptive
    execution rather than collected.
    """
    raw = lines.select("line")
    # Parsed once and kept: the four checks below all read this copy.
    adj = raw.select("line", *[c.alias(n) for c, n in zip(_parse_cols(), ("title", "links"))]).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    per_line = adj.select(
        "title",
        "line",
        F.col("line").endswith(TAB).cast("bigint").alias("trailing_tabs"),
        F.size(F.filter("links", lambda x: x == "")).cast("bigint").alias("empty_link"),
        F.size(F.filter("links", lambda x: x == F.col("title"))).cast("bigint").alias("self_link"),
        (F.size("links") - F.size(F.array_distinct("links"))).cast("bigint").alias("repeated_link"),
    )
    sums = per_line.groupBy("title").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("trailing_tabs").alias("trailing_tabs"),
        F.sum("empty_link").alias("empty_link"),
        F.sum("self_link").alias("self_link"),
        F.sum("repeated_link").alias("repeated_link"),
    )
    stacked = sums.select(
        "title",
        F.explode(
            F.array(
                F.struct(F.lit("repeated_title").alias("problem"), F.when(F.col("lines") > 1, F.col("lines")).alias("count")),
                F.struct(F.lit("trailing_tabs").alias("problem"), F.col("trailing_tabs").alias("count")),
                F.struct(F.lit("empty_link").alias("problem"), F.col("empty_link").alias("count")),
                F.struct(F.lit("self_link").alias("problem"), F.col("self_link").alias("count")),
                F.struct(F.lit("repeated_link").alias("problem"), F.col("repeated_link").alias("count")),
            )
        ).alias("p"),
    ).select("title", "p.problem", F.col("p.count").cast("bigint").alias("count"))
    repeated_lines = (
        adj.groupBy("line", "title")
        .agg((F.count(F.lit(1)) - 1).alias("extra"))
        .groupBy("title")
        .agg(F.sum("extra").cast("bigint").alias("count"))
        .select("title", F.lit("repeated_line").alias("problem"), "count")
    )
    titles = adj.select(F.col("title").alias("dst")).distinct()
    unknown = (
        adj.select("title", F.explode("links").alias("dst"))
        .where(F.col("dst") != "")
        .join(titles, "dst", "left_anti")
        .groupBy("title")
        .agg(F.count(F.lit(1)).alias("count"))
        .select("title", F.lit("unknown_target").alias("problem"), "count")
    )
    return stacked.unionByName(repeated_lines).unionByName(unknown).where(F.col("count") > 0)


def _parse_cols():
    from pagegraph.functions.text import split_first_tab, tab_fields

    head, rest = split_first_tab("line")
    title = F.when(head.isNull(), F.raise_error(F.concat(F.lit("adjacency line without a tab: "), F.col("line"))))
    return title.otherwise(head), tab_fields(rest)


def validate_adjacency_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return adjacency_problems_of(adjacency_table(spark, tables_dir))


# -------------------------------------------------------------- estimates


QUANTILES = (0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99)


def approx_rank_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """``(q, rank)``: iteration-8 rank quantiles from Spark's mergeable quantile sketch.

    ``percentile_approx`` keeps a bounded summary per task and merges them, so
    no task sorts all ranks; each answer is an actual rank whose position is
    within ``1/accuracy`` of the requested one.
    """
    last = pagerank_of(parsed(spark, tables_dir), snapshots=(R.ITERATIONS,))
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    est = last.agg(F.percentile_approx("rank", qs, accuracy).alias("ranks"))
    return est.select(
        F.posexplode("ranks").alias("i", "rank")
    ).select(F.element_at(qs, F.col("i") + 1).alias("q"), "rank")


def approx_pagerank_random_walks_of(
    adjacency: DataFrame,
    walks_per_vertex: int = 16,
    iterations: int = R.ITERATIONS,
    damping: float = R.DAMPING,
    base: float = R.BASE,
    seed: int = 7,
) -> DataFrame:
    """``(title, rank)``: Monte Carlo estimate of the iteration-``iterations`` ranks.

    Unrolling the update gives ``r_T = (1/N) [d^T P^T 1 + base * sum_{j<T} d^j P^j 1]``
    where ``P^j 1`` counts length-``j`` paths.  So ``walks_per_vertex`` walkers start
    at every vertex and each step moves to a uniformly drawn entry of the kept
    list (the walk dies at a sink or at an entry that is no vertex); a visit at
    step ``j`` is worth ``base * d^j / (N R)`` (``d^T / (N R)`` at the last step).
    The estimate is unbiased.  Walkers at the same vertex move together: each
    step counts walkers per vertex and joins that one row with the vertex's
    list, so the work of a vertex is bounded by its list length however many
    walkers a hub draws.
    """
    spark = adjacency.sparkSession
    n = _n_lines(adjacency)
    if n == 0:
        return spark.createDataFrame([], "title string, rank double")
    kept = G.one_row_per_title(adjacency)
    r = walks_per_vertex
    # The lists stay in place, partitioned like the walker counts that join them.
    lists = (
        kept.select(F.col("title").alias("at"), "links", F.size("links").alias("deg"))
        .repartition(R.shuffle_partitions(kept), "at")
        .persist()
    )
    vertices = lists.select(F.col("at").alias("title"))
    walkers = lists.select("at", F.lit(r).cast("bigint").alias("walkers"))
    visits = walkers.select("at", F.lit(0).alias("step"), "walkers")
    for j in range(1, iterations + 1):
        here = walkers.join(lists, "at").where(F.col("deg") > 0)
        # Fewer walkers than entries: each walker draws one entry.
        few = here.where(F.col("walkers") <= F.col("deg")).select(
            "links", "deg", F.explode(F.sequence(F.lit(1), F.col("walkers").cast("int"))).alias("_w")
        ).select(
            F.element_at("links", (F.floor(F.rand(seed + j) * F.col("deg")) + 1).cast("int")).alias("to"),
            F.lit(1).cast("bigint").alias("walkers"),
        )
        # More walkers than entries: every entry gets walkers // deg, and the
        # remainder goes to a randomly shifted run of entries -- still W/deg in
        # expectation, with one row per entry instead of one per walker.
        many = (
            here.where(F.col("walkers") > F.col("deg"))
            .select("links", "deg", "walkers", F.floor(F.rand(seed + 1000 + j) * F.col("deg")).alias("_shift"))
            .select("deg", "walkers", "_shift", F.posexplode("links").alias("_pos", "to"))
            .select(
                "to",
                (
                    F.floor(F.col("walkers") / F.col("deg"))
                    + F.when(
                        F.pmod(F.col("_pos") + F.col("_shift"), F.col("deg")) < F.pmod(F.col("walkers"), F.col("deg")),
                        1,
                    ).otherwise(0)
                )
                .cast("bigint")
                .alias("walkers"),
            )
        )
        moved = few.unionByName(many).groupBy(F.col("to").alias("at")).agg(F.sum("walkers").alias("walkers"))
        walkers = cut_lineage(moved.join(vertices.withColumnRenamed("title", "at"), "at", "left_semi"))
        visits = visits.unionByName(walkers.select("at", F.lit(j).alias("step"), "walkers"))
    weight = F.when(
        F.col("step") == iterations, F.pow(F.lit(damping), F.col("step"))
    ).otherwise(F.lit(base) * F.pow(F.lit(damping), F.col("step")))
    est = visits.groupBy("at").agg(F.sum(weight * F.col("walkers")).alias("_w"))
    out = vertices.join(est.withColumnRenamed("at", "title"), "title", "left").select(
        "title", (F.coalesce("_w", F.lit(0.0)) / F.lit(float(n * r))).alias("rank")
    )
    return out


def approx_pagerank_random_walks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_pagerank_random_walks_of(parsed(spark, tables_dir))
