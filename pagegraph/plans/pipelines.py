"""The jobs as file-to-file pipelines, with their command line.

* ``extract``: dump files (plain, ``.gz`` or ``.bz2``) to ``<out>/edges`` (the
  cleaned edge list with one ``title<TAB>@@`` marker per page) and
  ``<out>/graph`` (adjacency text).
* ``rank``: adjacency text to ``<out>/num_nodes``, every iteration's state in
  ``<out>/temp/iter<k>.out``, the reports ``<out>/iter1.out`` and
  ``<out>/iter8.out`` (``title<TAB>rank``, highest first, ties by title) and a
  copy of the input graph in ``<out>/graph``.
* ``rank-dump``: both at once, with no text between extraction and ranking.
* ``rank-edges``: an edge list with vertex markers to ``<out>/graph``, N and the
  reports.
* ``report``: the iteration 1 and 8 reports of saved rank states, per run.
* ``resume``: stopped runs in a state folder finished to iteration 8, each new
  iteration saved beside the old ones, and the iteration-8 report per run.
* ``quarantine``: cut-off and untitled page blocks of a chunk table to
  ``<out>/quarantine``, then the graph of the remaining blocks to ``<out>/graph``.

Outputs are folders of text part files; a report's part files hold
consecutive runs of the order.  No job overwrites an existing output.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagegraph.functions.text import TAB, rank_text
from pagegraph.lineage import cut_lineage
from pagegraph.operators import dump_graph as D
from pagegraph.operators import graph as G
from pagegraph.operators import rank as R
from pagegraph.operators.extract import extract_titles
from pagegraph.plans.adjacency_jobs import report_lines, state_lines
from pagegraph.plans.ranking import RankInput, prepare_adjacency, prepare_graph, ranks_at, report
from pagegraph.session import get_session
from pagegraph.sources.dump import read_chunk_table, cut_off_blocks, read_dump_files, read_tagged_records
from pagegraph.plans.saved_runs import latest_states, report_saved_iterations_of, resume_ranks
from pagegraph.sources.text_formats import edge_rows_from_lines, read_adjacency, read_lines
from pagegraph.sources.text_formats import read_edge_list as parse_edge_list
from pagegraph.sources.text_formats import read_rank_state as parse_rank_state


class OutputExists(RuntimeError):
    """Raised instead of overwriting an existing output."""


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def refuse_existing(spark: SparkSession, paths: Sequence[str]) -> None:
    """Fail before any work when one of ``paths`` already exists."""
    taken = [p for p in paths if _exists(spark, p)]
    if taken:
        raise OutputExists(f"output already exists: {', '.join(taken)}")


def write_text(df: DataFrame, path: str) -> None:
    """Write the single string column of ``df`` as plain text lines (no quoting), refusing to overwrite."""
    df.write.mode("errorifexists").text(path)


def write_sorted_report(ranks: DataFrame, path: str) -> None:
    """``title<TAB>rank`` lines, rank descending then title, across ordered part files."""
    ordered = ranks.orderBy(*R.report_order(ranks))
    write_text(report_lines(ordered), path)


# ------------------------------------------------------------------ extract


def extract(spark: SparkSession, dump_path: str | list[str], out: str) -> DataFrame:
    """Dump files to ``<out>/edges`` and ``<out>/graph``; returns the graph."""
    refuse_existing(spark, [f"{out}/edges", f"{out}/graph"])
    blocks = read_dump_files(spark, dump_path)
    graph = D.link_graph_of(blocks)
    write_text(D.edge_list_lines_of(blocks), f"{out}/edges")
    write_text(D.adjacency_lines_of(graph.sortWithinPartitions("title")), f"{out}/graph")
    return graph


# --------------------------------------------------------------------- rank


def publish_ranking(
    spark: SparkSession,
    lines: DataFrame | None,
    inp: RankInput,
    out: str,
    *,
    iterations: int = R.ITERATIONS,
    damping: float = R.DAMPING,
    factor: float = R.REPORT_FACTOR,
    snapshots: Sequence[int] = R.SNAPSHOTS,
    save_states: bool = True,
) -> DataFrame:
    """Run the loop on a prepared graph and write N, the states and the reports."""
    spark.createDataFrame([(str(inp.n),)], "line string").coalesce(1).write.mode("errorifexists").text(
        f"{out}/num_nodes"
    )
    if lines is not None:
        write_text(lines, f"{out}/graph")

    def save(k: int, ranks: DataFrame) -> None:
        write_text(state_lines(ranks, inp.kept).select("line"), f"{out}/temp/iter{k}.out")

    ranks = ranks_at(inp, snapshots, iterations, damping, on_step=save if save_states else None)
    reports = report(ranks, inp.n, factor)
    for k in sorted(set(snapshots)):
        write_sorted_report(reports.where(F.col("iteration") == k), f"{out}/iter{k}.out")
    return reports


def rank(
    spark: SparkSession,
    adjacency_path: str | list[str],
    out: str,
    *,
    iterations: int = R.ITERATIONS,
    damping: float = R.DAMPING,
    base: float = R.BASE,
    factor: float = R.REPORT_FACTOR,
    snapshots: Sequence[int] = R.SNAPSHOTS,
) -> DataFrame:
    """Adjacency text to N, saved states, reports and the graph copy; returns the reports."""
    targets = [f"{out}/num_nodes", f"{out}/graph", f"{out}/temp"] + [f"{out}/iter{k}.out" for k in snapshots]
    refuse_existing(spark, targets)
    lines = read_lines(spark, adjacency_path)
    inp = prepare_adjacency(read_adjacency(lines), base=base)
    try:
        return publish_ranking(
            spark, lines, inp, out, iterations=iterations, damping=damping, factor=factor, snapshots=snapshots
        )
    finally:
        inp.release()


def rank_dump(spark: SparkSession, dump_path: str | list[str], out: str) -> DataFrame:
    """Dump files straight to ``<out>/graph``, ``num_nodes``, ``iter1.out`` and ``iter8.out``."""
    refuse_existing(spark, [f"{out}/graph", f"{out}/num_nodes", f"{out}/iter1.out", f"{out}/iter8.out"])
    graph = D.link_graph_of(read_dump_files(spark, dump_path))
    inp = prepare_graph(graph)
    lines = D.adjacency_lines_of(inp.kept)
    try:
        return publish_ranking(spark, lines, inp, out, save_states=False)
    finally:
        inp.release()


def rank_edge_list(spark: SparkSession, edge_path: str | list[str], out: str) -> DataFrame:
    """Edge-list text (``src<TAB>dst``, ``title<TAB>@@`` markers) to graph, N and reports."""
    refuse_existing(spark, [f"{out}/graph", f"{out}/num_nodes", f"{out}/iter1.out", f"{out}/iter8.out"])
    rows = edge_rows_from_lines(read_lines(spark, edge_path))
    inp = prepare_graph(G.attach_all_pages(parse_edge_list(rows)))
    lines = D.adjacency_lines_of(inp.kept)
    try:
        return publish_ranking(spark, lines, inp, out, save_states=False)
    finally:
        inp.release()


# ------------------------------------------------------------- saved runs


def read_state_folder(spark: SparkSession, state_dir: str) -> DataFrame:
    """``(run_id, iteration, line)`` from a state folder laid out as ``run_id=R/iteration=K/``."""
    return spark.read.text(state_dir).select(
        F.col("run_id").cast("bigint"), F.col("iteration").cast("int"), F.col("value").alias("line")
    )


def _write_run_reports(reports: DataFrame, path: str) -> None:
    """``title<TAB>rank`` per run under ``<path>/run_id=R/``, highest first, ties by title.

    The range partitioning puts each run's rows in consecutive tasks in report
    order, and each task writes its part of every run it holds in that order.
    """
    order = [F.col("run_id"), F.col("rank").desc(), F.col("title").asc()]
    ordered = reports.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.select("run_id", F.concat_ws(TAB, "title", rank_text("rank")).alias("line")).write.mode(
        "errorifexists"
    ).partitionBy("run_id").text(path)


def report_saved(spark: SparkSession, states: DataFrame, out: str, snapshots: Sequence[int] = R.SNAPSHOTS) -> DataFrame:
    """Write ``<out>/iter<k>.out/run_id=R/`` for each complete saved snapshot iteration."""
    refuse_existing(spark, [f"{out}/iter{k}.out" for k in snapshots])
    parsed = parse_rank_state(states.dropDuplicates())
    reports = report_saved_iterations_of(parsed, snapshots).persist()
    for k in snapshots:
        _write_run_reports(reports.where(F.col("iteration") == k).drop("iteration"), f"{out}/iter{k}.out")
    return reports


def resume(spark: SparkSession, state_dir: str, report_dir: str, iterations: int = R.ITERATIONS) -> DataFrame:
    """Finish the stopped runs saved in ``state_dir`` and report their last iteration.

    Each new iteration is saved beside the old ones as
    ``<state_dir>/run_id=R/iteration=K/``.  Only the partitions a step writes
    are replaced (dynamic partition overwrite), so complete saved iterations are
    never rewritten while an incomplete one is replaced by its full version.
    """
    refuse_existing(spark, [report_dir])
    # Cut from the folder it rewrites: the loop's plans must not read state_dir.
    states = cut_lineage(parse_rank_state(read_state_folder(spark, state_dir).dropDuplicates()))
    latest = latest_states(states).select("run_id", "title", "links")
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")

    def save(j: int, ranks: DataFrame) -> None:
        fresh = ranks.where(F.col("k") < F.lit(j)).select("run_id", "title", "rank")
        lines = fresh.join(latest, ["run_id", "title"]).select(
            "run_id",
            F.lit(j).alias("iteration"),
            F.when(
                F.size("links") > 0, F.concat_ws(TAB, "title", rank_text("rank"), F.array_join("links", TAB))
            ).otherwise(F.concat_ws(TAB, "title", rank_text("rank"))).alias("line"),
        )
        lines.write.mode("overwrite").partitionBy("run_id", "iteration").text(state_dir)

    try:
        final = resume_ranks(states, iterations=iterations, on_step=save)
        reports = final.where(F.col("rank") > F.lit(R.REPORT_FACTOR) / F.col("n")).select("run_id", "title", "rank")
        _write_run_reports(reports, report_dir)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    return reports


# --------------------------------------------------------------- quarantine


def quarantine(spark: SparkSession, chunks: DataFrame, out: str) -> DataFrame:
    """Set aside cut-off and untitled blocks, then extract the graph of the rest."""
    refuse_existing(spark, [f"{out}/quarantine", f"{out}/graph"])
    blocks = read_tagged_records(chunks)
    titled = extract_titles(blocks, strict=False)
    untitled = blocks.join(titled.where(F.col("title").isNull()).select("dump_file", "byte_offset"), ["dump_file", "byte_offset"], "left_semi")
    bad = cut_off_blocks(chunks).select("dump_file", "byte_offset", F.lit("cut_off").alias("problem"), "record").unionByName(
        untitled.select("dump_file", "byte_offset", F.lit("no_title").alias("problem"), "record")
    )
    bad.write.mode("errorifexists").parquet(f"{out}/quarantine")
    good = blocks.join(untitled.select("dump_file", "byte_offset"), ["dump_file", "byte_offset"], "left_anti")
    # Untitled blocks are gone, so the lenient title never yields null here.
    graph = D.link_graph_of(good, strict=False)
    write_text(D.adjacency_lines_of(graph), f"{out}/graph")
    return graph


# -------------------------------------------------------------- command line


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="pagegraph", description="Wiki link-graph extraction and PageRank on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("extract", "rank", "rank-dump", "rank-edges", "report", "resume", "quarantine"):
        p = sub.add_parser(name)
        p.add_argument("input")
        p.add_argument("output")
        if name == "rank":
            p.add_argument("--iterations", type=int, default=R.ITERATIONS)
            p.add_argument("--damping", type=float, default=R.DAMPING)
            p.add_argument("--base", type=float, default=R.BASE)
            p.add_argument("--factor", type=float, default=R.REPORT_FACTOR)
            p.add_argument("--snapshots", type=int, nargs="+", help="iterations to report; by default 1 and the last")
    args = parser.parse_args(argv)
    spark = get_session("pagegraph-" + args.command)
    if args.command == "extract":
        extract(spark, args.input, args.output)
    elif args.command == "rank":
        rank(
            spark,
            args.input,
            args.output,
            iterations=args.iterations,
            damping=args.damping,
            base=args.base,
            factor=args.factor,
            snapshots=tuple(args.snapshots or sorted({1, args.iterations})),
        )
    elif args.command == "rank-dump":
        rank_dump(spark, args.input, args.output)
    elif args.command == "rank-edges":
        rank_edge_list(spark, args.input, args.output)
    elif args.command == "report":
        report_saved(spark, read_state_folder(spark, args.input), args.output)
    elif args.command == "quarantine":
        quarantine(spark, read_chunk_table(spark, args.input), args.output)
    else:
        resume(spark, args.input, args.output)


if __name__ == "__main__":
    main()
