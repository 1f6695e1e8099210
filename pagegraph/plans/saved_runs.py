"""Jobs over saved rank states: report, sort, check, advance and resume ranking runs.

A saved iteration is a set of ``title<TAB>rank<TAB>link...`` lines tagged with
``(run_id, iteration)``.  A run's N is its number of iteration-0 lines and an
iteration is complete when it holds N lines; a run stopped while writing has
an incomplete last iteration, which is ignored and later replaced.

All runs are processed together: every join and aggregation is keyed by
``run_id`` as well, so one large run spreads over the cluster like any single
graph and many small runs share the same stages.  Per-run scalars (N, the
last complete iteration) are small aggregates joined back by ``run_id``;
adaptive execution broadcasts them when they are small and splits skewed
runs when they are not.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagegraph.operators import rank as R
from pagegraph.operators.ordering import positions
from pagegraph.sources.text_formats import read_rank_state as parse_rank_state

KEYS = ("run_id",)


def states_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/rank_states.parquet").select("run_id", "iteration", "line")


def read_rank_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(run_id, iteration, title, rank, links)`` per saved line."""
    return parse_rank_state(states_table(spark, tables_dir))


def saved_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed saved lines with exact repeats removed: a line saved twice is one line."""
    return parse_rank_state(states_table(spark, tables_dir).dropDuplicates())


def run_sizes(states: DataFrame) -> DataFrame:
    """``(run_id, n)``: iteration-0 line count of each run."""
    return states.where(F.col("iteration") == 0).groupBy("run_id").agg(F.count(F.lit(1)).alias("n"))


def complete_iterations(states: DataFrame) -> DataFrame:
    """``(run_id, iteration, n)`` of every complete saved iteration."""
    counts = states.groupBy("run_id", "iteration").agg(F.count(F.lit(1)).alias("lines"))
    return counts.join(run_sizes(states), "run_id").where(F.col("lines") == F.col("n")).drop("lines")


def latest_complete(states: DataFrame) -> DataFrame:
    """``(run_id, k, n)``: each run's highest complete iteration."""
    return complete_iterations(states).groupBy("run_id").agg(
        F.max("iteration").alias("k"), F.first("n").alias("n")
    )


def filter_ranks_of(states: DataFrame, factor: float = R.REPORT_FACTOR) -> DataFrame:
    """Saved ranks strictly above ``factor / N``, every iteration, complete or not."""
    return (
        states.join(run_sizes(states), "run_id")
        .where(F.col("rank") > F.lit(float(factor)) / F.col("n"))
        .select("run_id", "iteration", "title", "rank")
    )


def filter_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filter_ranks_of(saved_states(spark, tables_dir))


def report_saved_iterations_of(states: DataFrame, snapshots=R.SNAPSHOTS, factor: float = R.REPORT_FACTOR) -> DataFrame:
    """The reports of saved iterations: complete snapshots, rank strictly above ``factor / N``."""
    done = complete_iterations(states).where(F.col("iteration").isin(list(snapshots)))
    return (
        states.join(done, ["run_id", "iteration"])
        .where(F.col("rank") > F.lit(float(factor)) / F.col("n"))
        .select("run_id", "iteration", "title", "rank")
    )


def report_saved_iterations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report_saved_iterations_of(saved_states(spark, tables_dir))


def latest_states(states: DataFrame) -> DataFrame:
    """Lines of each run's latest complete iteration, with ``k`` and ``n``."""
    last = latest_complete(states)
    return states.join(last, "run_id").where(F.col("iteration") == F.col("k"))


def sort_ranks_of(states: DataFrame) -> DataFrame:
    """``(run_id, position, title, rank)``: latest complete ranks, highest first, ties by title."""
    latest = latest_states(states).select("run_id", "title", "rank")
    return positions(latest, ["run_id"], [F.col("rank").desc(), F.col("title").asc()]).select(
        "run_id", "position", "title", "rank"
    )


def sort_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sort_ranks_of(saved_states(spark, tables_dir))


def _resume_graph(latest: DataFrame, base: float = R.BASE):
    """Prepared loop relations of every run, and the start ranks from its latest iteration."""
    kept = latest.select("run_id", "title", "links", "n")
    graph = R.prepare(kept, F.col("n"), keys=KEYS, base=base, hot_min_links=R.HOT_MIN_LINKS)
    saved = latest.select("run_id", "title", "rank", "k", "n")
    start = graph.vertices.join(saved, ["run_id", "title"])
    return graph, start


def pagerank_step_of(states: DataFrame, damping: float = R.DAMPING) -> DataFrame:
    """``(run_id, iteration, title, rank)``: one update of each run from its latest complete iteration."""
    graph, start = _resume_graph(latest_states(states))
    nxt = R.step(graph, start, damping)
    return nxt.select("run_id", (F.col("k") + 1).cast("int").alias("iteration"), "title", "rank")


def pagerank_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pagerank_step_of(saved_states(spark, tables_dir))


def resume_ranks(states: DataFrame, iterations: int = R.ITERATIONS, damping: float = R.DAMPING, on_step=None) -> DataFrame:
    """``(run_id, title, rank, k, n)`` after each run is brought to ``iterations`` steps.

    Runs restart from different iterations; step j updates only the runs whose
    last complete iteration is below j, the others keep their ranks.  A run
    already at ``iterations`` keeps its saved ranks; anything saved beyond is left aside.
    """
    states = states.where(F.col("iteration") <= iterations)
    latest = latest_states(states)
    ks = [r["k"] for r in latest_complete(states).select("k").distinct().collect()]
    if not ks or min(ks) >= iterations:
        return latest.select("run_id", "title", "rank", "k", "n")
    graph, start = _resume_graph(latest)
    first = min(ks)
    ranks = start
    for j in range(first + 1, iterations + 1):
        active = F.col("k") < F.lit(j)
        ranks = R._keep(R.step(graph, ranks, damping, active=active), j, R.CHECKPOINT_EVERY, KEYS)
        if on_step is not None:
            on_step(j, ranks)
    return ranks.select("run_id", "title", "rank", "k", "n")


def resume_rank_report_of(states: DataFrame, factor: float = R.REPORT_FACTOR) -> DataFrame:
    """``(run_id, title, rank)``: iteration-8 ranks above ``factor / N`` after resuming."""
    final = resume_ranks(states)
    return final.where(F.col("rank") > F.lit(float(factor)) / F.col("n")).select("run_id", "title", "rank")


def resume_rank_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return resume_rank_report_of(saved_states(spark, tables_dir))


def rank_state_problems_of(rows: DataFrame) -> DataFrame:
    """``(run_id, iteration, lines, expected, complete, total_rank, bad_ranks)`` per saved iteration."""
    parsed = parse_rank_state(rows).persist(StorageLevel.MEMORY_AND_DISK)
    rank = F.col("rank")
    bad = rank.isNull() | F.isnan(rank) | (rank <= 0) | (rank == float("inf"))
    per = parsed.groupBy("run_id", "iteration").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("rank").alias("total_rank"),
        F.count_if(bad).alias("bad_ranks"),
    )
    sizes = run_sizes(parsed).withColumnRenamed("n", "expected")
    return per.join(sizes, "run_id", "left").select(
        "run_id",
        "iteration",
        "lines",
        F.coalesce("expected", F.lit(0)).cast("bigint").alias("expected"),
        (F.col("lines") == F.coalesce("expected", F.lit(0))).alias("complete"),
        "total_rank",
        F.col("bad_ranks").cast("bigint").alias("bad_ranks"),
    )


def validate_rank_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rank_state_problems_of(states_table(spark, tables_dir))
