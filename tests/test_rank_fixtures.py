"""Ranking on small hand-made graphs: the update, N, kept lists, reports and text forms."""

from __future__ import annotations

import pytest
from helpers import adjacency_of, close, rows_by
from pyspark.sql import functions as F

from pagegraph.functions.text import rank_text
from pagegraph.operators import graph as G
from pagegraph.plans import adjacency_jobs as A
from pagegraph.plans.ranking import prepare_adjacency, ranks_at
from pagegraph.sources.text_formats import read_adjacency, read_rank_state


def ranks_of(spark, lines, snapshots=(1, 8)):
    return rows_by(ranks_at(prepare_adjacency(read_adjacency(adjacency_of(spark, lines))), snapshots), "iteration", "title")


def test_uncleaned_lists_count_in_the_degree(spark):
    # A duplicate link, a self loop, an unknown target and a sink.
    ranks = ranks_of(spark, ["A\tB\tB\tGhost\tA", "B\tA", "C\t"])
    expected = {
        "A": (0.404166676601, 0.230657299979),
        "B": (0.191666670640, 0.150832560495),
        "C": (0.050000000000, 0.050000000000),
    }
    assert {t for (_, t) in ranks} == set(expected)
    for title, (r1, r8) in expected.items():
        assert close(ranks[(1, title)]["rank"], r1)
        assert close(ranks[(8, title)]["rank"], r8)


def test_hub_report_changes_leader_between_snapshots(spark):
    lines = [f"L{i:02d}\tHub" for i in range(1, 20)] + ["Hub\tL01"]
    report = A.rank_report_of(read_adjacency(adjacency_of(spark, lines)))
    got = sorted(((r["iteration"], r["title"], r["rank"]) for r in report.collect()), key=lambda x: (x[0], -x[2]))
    assert [(i, t) for i, t, _ in got] == [(1, "Hub"), (8, "L01"), (8, "Hub")]
    assert close(got[0][2], 0.815000022650)
    assert close(got[1][2], 0.514165083654)
    assert close(got[2][2], 0.350835031980)


def test_plain_damping_differs_measurably(spark):
    lines = [f"L{i:02d}\tHub" for i in range(1, 20)] + ["Hub\tL01"]
    adjacency = read_adjacency(adjacency_of(spark, lines))
    exact = A.rank_report_of(adjacency).where("iteration = 8 AND title = 'L01'").first()["rank"]
    plain = A.rank_report_of(adjacency, damping=0.85).where("iteration = 8 AND title = 'L01'").first()["rank"]
    assert close(exact, 0.514165083654) and not close(plain, 0.514165083654)


def test_parameters_default_to_the_fixed_job(spark):
    lines = [f"L{i:02d}\tHub" for i in range(1, 20)] + ["Hub\tL01"]
    adjacency = read_adjacency(adjacency_of(spark, lines))
    a = sorted(A.rank_report_of(adjacency).collect())
    b = sorted(
        A.rank_report_of(
            adjacency, iterations=8, damping=0.8500000238418579, base=0.15, factor=5.0, snapshots=(1, 8)
        ).collect()
    )
    assert a == b


def test_repeated_title_counts_in_n_and_keeps_greatest_list(spark):
    adjacency = read_adjacency(adjacency_of(spark, ["A\tB", "A\tC", "A\tB\tC", "B\t"]))
    assert G.count_nodes(adjacency).first()["n"] == 4
    kept = rows_by(G.one_row_per_title(adjacency), "title")
    assert kept["A"]["links"] == ["C"]  # ["C"] > ["B", "C"] > ["B"]
    two = read_adjacency(adjacency_of(spark, ["A\tB", "A\tC"]))
    assert G.count_nodes(two).first()["n"] == 2
    assert rows_by(G.one_row_per_title(two), "title")["A"]["links"] == ["C"]


def test_trailing_tabs_drop_and_interior_empty_fields_stay(spark):
    adjacency = read_adjacency(adjacency_of(spark, ["A\tB\t\tC\t\t", "D\t", "E\t\t\t"]))
    rows = rows_by(adjacency, "title")
    assert rows["A"]["links"] == ["B", "", "C"]
    assert rows["D"]["links"] == [] and rows["E"]["links"] == []
    degrees = {r["dst"]: r["out_degree"] for r in G.out_degrees(G.one_row_per_title(adjacency)).collect()}
    assert degrees == {"B": 3, "": 3, "C": 3}


def test_line_without_tab_fails_clearly(spark):
    with pytest.raises(Exception, match="without a tab"):
        read_adjacency(adjacency_of(spark, ["A\tB", "lonely"])).collect()


def test_empty_input_gives_no_rows(spark):
    empty = read_adjacency(adjacency_of(spark, []))
    assert G.count_nodes(empty).first()["n"] == 0
    assert A.rank_report_of(empty).count() == 0
    assert A.init_ranks_of(empty).count() == 0


def test_rank_text_uses_shortest_round_trip_digits(spark):
    df = spark.createDataFrame([(0.0001,), (0.0125,), (0.00025,), (1.0,), (0.001,)], "r double")
    assert [r["t"] for r in df.select(rank_text("r").alias("t")).collect()] == [
        "1.0E-4",
        "0.0125",
        "2.5E-4",
        "1.0",
        "0.001",
    ]


def test_state_lines_round_trip(spark):
    lines = ["A\tB\tB\tGhost\tA", "B\tA", "C\t"]
    adjacency = read_adjacency(adjacency_of(spark, lines))
    inp = prepare_adjacency(adjacency)
    state = A.state_lines(ranks_at(inp, (1,)), inp.kept)
    rows = rows_by(state, "title")
    assert rows["C"]["line"].count("\t") == 1  # no trailing tab without links
    back = rows_by(
        read_rank_state(state.select(F.lit(1).alias("run_id"), F.lit(1).alias("iteration"), "line")), "title"
    )
    for title, row in rows.items():
        assert back[title]["rank"] == row["rank"]
    assert back["A"]["links"] == ["B", "B", "Ghost", "A"]


def test_sink_redistribution_keeps_total_rank(spark):
    lines = ["A\tB", "B\tC", "C\t", "D\tA\tC"]
    adjacency = read_adjacency(adjacency_of(spark, lines))
    inp = prepare_adjacency(adjacency)
    ranks = ranks_at(inp, (8,), redistribute_sinks=True)
    total = ranks.agg(F.sum("rank")).first()[0]
    # No repeated titles and no unknown targets: nothing leaks, so the total
    # follows t(k+1) = 0.15 + d * t(k) from t(0) = 1.
    expected = 1.0
    for _ in range(8):
        expected = 0.15 + 0.8500000238418579 * expected
    assert abs(total - expected) < 1e-12


def test_every_rank_is_at_least_the_base_share(spark, data_dir):
    ranks = A.pagerank(spark, f"{data_dir}/sf0.001")
    n = A.count_nodes(spark, f"{data_dir}/sf0.001").first()["n"]
    assert ranks.agg(F.min("rank")).first()[0] >= 0.15 / n - 1e-18
