"""Small made-up tables with the rows of each job worked out by hand."""

from __future__ import annotations

import pytest
from helpers import adjacency_of, chunks_of, close

from pagegraph.operators import dump_graph as D
from pagegraph.operators import graph as G
from pagegraph.plans import adjacency_jobs as A
from pagegraph.plans import dump_jobs, edge_list_jobs, saved_runs
from pagegraph.sources.text_formats import read_adjacency, read_edge_list, read_rank_state

EDGES = [
    ("A", "@@"), ("@@", "B"), ("C", "@@"), ("@@", "C"), ("C", "@@"),
    ("A", "B"), ("A", "a b"), ("A", "B"), ("A", "A"), ("X", "B"), ("B", "é"), ("B", "Z"),
]


def _rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def edges(spark):
    return spark.createDataFrame(EDGES, "src string, dst string")


def test_edge_rows_and_their_lists(edges):
    parsed = read_edge_list(edges)
    vertices = [("vertex", t, None) for t in "ABCCC"]
    assert _rows(parsed) == sorted(vertices + [("link", *e) for e in EDGES[5:]], key=repr)
    assert _rows(G.group_links(parsed)) == [("A", ["A", "B", "B", "a b"]), ("B", ["Z", "é"]), ("X", ["B"])]
    assert _rows(G.attach_all_pages(parsed)) == [("A", ["A", "B", "B", "a b"]), ("B", ["Z", "é"]), ("C", [])]


def test_edge_problems(edges):
    assert _rows(edge_list_jobs.edge_problems_of(edges)) == sorted(
        [
            ("A", "B", "repeated", 2), ("A", "A", "self_link", 1), ("A", "a b", "undeclared_target", 1),
            ("A", "a b", "space_in_title", 1), ("X", "B", "undeclared_source", 1), ("B", "é", "undeclared_target", 1),
            ("B", "Z", "undeclared_target", 1), ("C", "@@", "repeated_marker", 3),
        ],
        key=repr,
    )


def test_votes_of_the_first_step(spark):
    # Four lines, so every title starts at 1/4; A splits it three ways.
    adjacency = read_adjacency(adjacency_of(spark, ["A\tB\tB\tX", "B\tA", "C\t", "C\t"]))
    third = 0.25 / 3
    assert _rows(A.scatter_votes_of(adjacency)) == [("A", "B", third), ("A", "B", third), ("A", "X", third), ("B", "A", 0.25)]
    for votes, want in (
        (A.sum_votes_of(adjacency), {"A": 0.25, "B": 2 * third, "X": third}),
        (A.gather_votes_of(adjacency), {"A": 0.25, "B": 2 * third, "C": 0.0}),
    ):
        got = dict(map(tuple, votes.collect()))
        assert set(got) == set(want) and all(close(got[t], want[t]) for t in want)


def test_saved_ranks_above_the_threshold(spark):
    lines = [(1, 0, f"T{i}\t0.1\t") for i in range(10)] + [(2, 0, "T\t1.0\t"), (2, 1, "T\t5.0")]
    lines += [(1, 1, "T0\t0.5"), (1, 1, "T1\t0.500001\tT0"), (1, 2, "T2\t0.9")]  # 5/N is 0.5 in run 1 and 5 in run 2
    states = read_rank_state(spark.createDataFrame(lines, "run_id long, iteration int, line string"))
    assert _rows(saved_runs.filter_ranks_of(states)) == [(1, 1, "T1", 0.500001), (1, 2, "T2", 0.9)]


def test_ranks_of_a_star(spark, scratch):
    # Eleven pages link to Hub, which links nowhere: it gets 11/12 of all rank once, then only what the base gives.
    spokes = [f"S{i:02}" for i in range(11)]
    first, last = 0.15 / 12 + 0.8500000238418579 * 11 / 12, 0.15 / 12 * (1 + 0.8500000238418579 * 11)
    rows = [("Hub", "@@"), *[(s, "@@") for s in spokes], *[(s, "Hub") for s in spokes]]
    (only,) = edge_list_jobs.rank_edge_list_of(spark.createDataFrame(rows, "src string, dst string")).collect()
    assert only[:2] == (1, "Hub") and close(only.rank, first)
    adjacency_of(spark, ["Hub\t", *[f"{s}\tHub" for s in spokes]]).write.parquet(f"{scratch}/adjacency_lines.parquet")
    (change,) = A.report_membership_changes(spark, scratch).collect()
    assert change[:2] == ("Hub", "left") and close(change.rank_1, first) and close(change.rank_8, last)


def test_adjacency_problems(spark):
    twice = "A\tB\t\tA\tB\t"
    problems = _rows(A.adjacency_problems_of(adjacency_of(spark, [twice, twice, "A\tZ", "B\t"])))
    assert problems == [
        ("A", "empty_link", 2), ("A", "repeated_line", 1), ("A", "repeated_link", 2), ("A", "repeated_title", 3),
        ("A", "self_link", 2), ("A", "trailing_tabs", 2), ("A", "unknown_target", 1), ("B", "trailing_tabs", 1),
    ]


def test_degrees_and_mutual_links(spark, scratch):
    pages = {"A": "[[B]] [[D]] [[B|again]]", "B": "[[A]] [[Nowhere]]", "C": "[[A]] [[C]]", "D": ""}
    chunks = chunks_of(spark, "".join(f"<page><title>{t}</title><text>{body}</text></page>\n" for t, body in pages.items()))
    digests = D.chunk_digests(chunks)
    assert _rows(D.reciprocal_links_of(digests)) == [("A", "B")]
    assert _rows(D.degree_distribution_of(digests)) == [(kind, d, n) for kind in ("in", "out") for d, n in ((0, 1), (1, 2), (2, 1))]
    chunks.write.parquet(f"{scratch}/wiki_records.parquet")
    assert _rows(dump_jobs.top_linked_pages(spark, scratch)) == [(1, "A", 2), (2, "B", 1), (3, "D", 1), (4, "C", 0)]
