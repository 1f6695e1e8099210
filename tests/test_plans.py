"""Physical plans: no Python in the plans, pruned scans, a step that keeps edges in place, bounded plans."""

from __future__ import annotations

import pytest
from helpers import adjacency_of
from pyspark.sql import functions as F

from pagegraph.functions.text import first_revision_text, page_body
from pagegraph.operators import dump_graph, hubs
from pagegraph.operators import rank as R
from pagegraph.plans import adjacency_jobs, dump_jobs, edge_list_jobs, saved_runs
from pagegraph.plans.ranking import prepare_adjacency, ranks_at
from pagegraph.sources.dump import boundary_of
from pagegraph.sources.text_formats import read_adjacency


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        dump_jobs.build_link_graph,
        dump_jobs.page_link_audit,
        dump_jobs.wanted_pages,
        adjacency_jobs.validate_adjacency_lines,
        edge_list_jobs.validate_edge_lines,
        saved_runs.sort_ranks,
    ],
)
def test_no_python_in_plans(spark, data_dir, job):
    plan = _plan(job(spark, f"{data_dir}/sf0.001"))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_scans_read_only_needed_columns(spark, data_dir):
    plan = dump_jobs.extract_titles(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "ingested_at" not in plan


def _step_and_graph(spark, lines):
    inp = prepare_adjacency(read_adjacency(adjacency_of(spark, lines)))
    start = R._keep(R.initial_ranks(inp.graph, inp.n), 0, 1)
    return inp, R.step(inp.graph, start)


def _nodes(node):
    yield node
    kids = node.children()
    for i in range(kids.size()):
        yield from _nodes(kids.apply(i))


def test_step_does_not_reshuffle_the_cached_edges(spark):
    lines = [f"P{i}\tP{(i + 1) % 50}\tP{(i * 7) % 50}" for i in range(50)]
    _, nxt = _step_and_graph(spark, lines)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = nxt._jdf.queryExecution().executedPlan()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # An exchange directly above the scan of the cached (src, dst, weight) edges
    # would mean the step moves the edges every time.
    reshuffled = [
        n
        for n in _nodes(plan)
        if n.nodeName().startswith("Exchange")
        and n.children().apply(0).nodeName().startswith("InMemoryTableScan")
        and "weight" in n.children().apply(0).output().toString()
    ]
    assert not reshuffled


def test_plan_does_not_grow_with_steps(spark):
    lines = [f"P{i}\tP{(i + 1) % 30}" for i in range(30)]
    inp = prepare_adjacency(read_adjacency(adjacency_of(spark, lines)))
    short = ranks_at(inp, (R.CHECKPOINT_EVERY,), iterations=R.CHECKPOINT_EVERY)
    long = ranks_at(inp, (4 * R.CHECKPOINT_EVERY,), iterations=4 * R.CHECKPOINT_EVERY)
    def size(df):
        return len(df._jdf.queryExecution().optimizedPlan().toString())

    assert size(long) <= size(short) + 200


@pytest.mark.parametrize("part", [first_revision_text, page_body])
def test_a_page_text_is_searched_once(spark, part):
    # Each further mention of the text would multiply the work of finding the part.
    assert str(part("record")).count("record") == 1


def test_ranking_steps_move_numbers(spark):
    inp = prepare_adjacency(read_adjacency(adjacency_of(spark, ["A\tB\tB\tNobody", "B\tA"])))
    assert inp.graph.edges.dtypes == [("src", "bigint"), ("dst", "bigint"), ("weight", "double")]
    ranks = R.initial_ranks(inp.graph, inp.n)
    assert dict(ranks.dtypes)["title"] == "bigint"
    assert sorted(r.title for r in inp.graph.named(ranks).collect()) == ["A", "B"]


def test_a_page_digest_reads_its_text_once(spark):
    assert str(dump_graph._digest(F.col("record"), True)).count("record") == 1


def test_hub_scores_flow_along_numbers(spark):
    links = spark.createDataFrame([("A", "B"), ("C", "B")], "src string, dst string")
    titles = spark.createDataFrame([("A",), ("B",), ("C",)], "title string")
    numbered, _ = hubs.numbered_links(links, titles)
    assert numbered.dtypes == [("src", "bigint"), ("dst", "bigint")] and numbered.count() == 2


def test_a_chunk_is_split_once_for_its_boundary(spark):
    assert str(boundary_of(F.col("xml"), F.col("byte_offset"))).count("split(") == 1
