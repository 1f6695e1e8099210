"""Page blocks and saved runs in awkward cases, with results worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pagegraph.operators import rank as R
from pagegraph.operators.dump_graph import approx_distinct_linkers_of, dump_problems_of, merged_title_report_of, wanted_pages_of
from pagegraph.plans import dump_jobs
from pagegraph.plans.ranking import prepare_adjacency, ranks_at
from pagegraph.plans.saved_runs import rank_state_problems_of, resume_rank_report_of
from pagegraph.sources.dump import page_blocks, read_tagged_records
from pagegraph.sources.text_formats import read_rank_state

CHUNK = "dump_file string, byte_offset bigint, xml string"


def chunks(spark, *rows):
    return spark.createDataFrame(list(rows), CHUNK)


def test_a_block_runs_on_over_a_gap_in_the_offsets(spark):
    got = read_tagged_records(chunks(spark, ("f", 0, "é<page>a"), ("f", 100, "b"), ("f", 300, "c</page> <page>d</page>"), ("g", 5, "x")))
    assert {tuple(r) for r in got.collect()} == {("f", 2, "<page>abc</page>"), ("f", 309, "<page>d</page>")}


def test_blocks_of_other_tags(spark):
    got = read_tagged_records(chunks(spark, ("f", 0, "<doc.>é</doc.><docx>no</doc.><doc.>"), ("f", 36, "2</doc.>")), tags=("<doc.>", "</doc.>"))
    assert {tuple(r) for r in got.collect()} == {("f", 0, "<doc.>é</doc.>"), ("f", 30, "<doc.>2</doc.>")}


def test_many_pages_in_one_chunk(spark):
    page = "<page><title>é</title></page>"
    got = page_blocks(chunks(spark, ("f", 7, page * 32_000))).selectExpr("count(*)", "count(distinct byte_offset)", "max(byte_offset)")
    assert tuple(got.first()) == (32_000, 32_000, 7 + 31_999 * len(page.encode()))


def test_every_unclosed_page_at_the_end_is_reported(spark):
    text = "<page><title>a</title><text>x</text></page><page>one<page>two"
    got = dump_problems_of(chunks(spark, ("f", 0, text), ("g", 0, "<page>open"), ("g", 10, "<page><title>b</title><text>y</text></page>")))
    assert {tuple(r)[:3] for r in got.collect()} == {("f", 43, "cut_off"), ("f", 52, "cut_off")}


def test_untitled_blocks_and_wanted_pages(spark):
    page = lambda t, body: f"<page><title>{t}</title><text>{body}</text></page>"
    made = page("A b", "[[X]] [[X]] [[B]]") + page("A_b", "[[X]]") + page("B", "[[X]] [[Y]]") + "<page>1</page><page>2</page>"
    table = chunks(spark, ("f", 0, made))
    assert [tuple(r) for r in merged_title_report_of(page_blocks(table)).collect()] == [("A_b", 2, 2)]
    titled = chunks(spark, ("f", 0, made.split("<page>1")[0]))
    assert {tuple(r) for r in wanted_pages_of(page_blocks(titled)).collect()} == {("X", 2, 4), ("Y", 1, 1)}


def test_distinct_linkers_stay_within_five_percent(spark, data_dir):
    table = spark.read.parquet(f"{data_dir}/sf0.1/wiki_records.parquet")
    exact = dump_jobs.drop_self_links(spark, f"{data_dir}/sf0.1").select("src", "dst").distinct().groupBy("dst").count()
    both = approx_distinct_linkers_of(page_blocks(table)).join(exact, F.col("dst") == F.col("target"))
    assert both.where("abs(linkers - count) > 0.05 * count").count() == 0 and both.count() == exact.count()


def test_a_saved_line_without_a_rank_is_a_bad_rank(spark):
    rows = spark.createDataFrame([(1, 0, "a\t0.5\tb"), (1, 0, "b")], "run_id bigint, iteration int, line string")
    assert {r.title: r["rank"] for r in read_rank_state(rows).collect()} == {"a": 0.5, "b": None}
    assert rank_state_problems_of(rows).first()["bad_ranks"] == 1


def test_a_run_saved_beyond_the_report_is_reported_at_its_iteration(spark):
    rows = [(1, k, t, r, []) for k in range(10) for t, r in (("a", 10.0 + k), ("b", 0.1))]
    states = spark.createDataFrame(rows, "run_id bigint, iteration int, title string, rank double, links array<string>")
    assert [tuple(r) for r in resume_rank_report_of(states).collect()] == [(1, "a", 18.0)]


def test_snapshots_and_convergence_are_checked(spark):
    graph = spark.createDataFrame([("a", ["b"]), ("b", ["a"]), ("c", ["a"])], "title string, links array<string>")
    inp = prepare_adjacency(graph)
    with pytest.raises(ValueError, match="beyond"):
        ranks_at(inp, (1, 8), iterations=4)
    with pytest.raises(RuntimeError, match="still move"):
        R.run_until_converged(inp.graph, R.initial_ranks(inp.graph, inp.n), max_iterations=4, check_every=2)
    ranks, _ = R.run_until_converged(inp.graph, R.initial_ranks(inp.graph, inp.n))
    got = {r.title: r["rank"] for r in ranks.collect()}
    # c has no links to it: 0.15 / 3; a = 0.05 + d (b + c), b = 0.05 + d a.
    d = R.DAMPING
    a = (0.05 + d * 0.05 + d * 0.05) / (1 - d * d)
    assert got == pytest.approx({"a": a, "b": 0.05 + d * a, "c": 0.05}, rel=1e-6)
