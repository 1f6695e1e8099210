"""Every job against its DuckDB reference statement on the smallest generated tables."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from pagegraph.plans import adjacency_jobs, dump_jobs, edge_list_jobs, reference_sql, saved_runs

TABLES = ("wiki_records", "adjacency_lines", "edge_lines", "rank_states")
STREAMED = {"stream_build_link_graph", "stream_in_link_counts", "stream_wanted_pages"}


def _job(name):
    for module in (dump_jobs, adjacency_jobs, edge_list_jobs, saved_runs):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return tuple(_norm(x) for x in v.tolist())
    return v


def _sort_key(row):
    return tuple((0, round(x, 6)) if isinstance(x, float) else (1, str(x)) for x in row)


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-300)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


@pytest.fixture(scope="module")
def duck(data_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/sf0.001/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(set(reference_sql.statements()) - STREAMED))
def test_job_matches_reference(spark, data_dir, duck, name):
    df = _job(name)(spark, f"{data_dir}/sf0.001")
    got = sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_sort_key)
    rel = duck.sql(reference_sql.statements()[name])
    want = sorted((tuple(_norm(x) for x in r) for r in rel.fetchall()), key=_sort_key)
    assert df.columns == rel.columns
    assert len(got) == len(want)
    assert all(_same(x, y) for x, y in zip(got, want))


# Tables with nulls, repeated rows and repeated keys, where present beside the scales.
ODD = [
    "read_tagged_records",
    "build_link_graph",
    "wanted_pages",
    "page_link_audit",
    "link_graph_summary",
    "validate_dump_records",
    "read_adjacency",
    "one_row_per_title",
    "rank_report",
    "validate_adjacency_lines",
    "read_edge_list",
    "attach_all_pages",
    "rank_edge_list",
    "validate_edge_lines",
    "filter_ranks",
    "sort_ranks",
    "pagerank_step",
    "resume_rank_report",
    "validate_rank_states",
]


@pytest.fixture(scope="module")
def odd_duck(data_dir):
    folder = f"{data_dir}/odd"
    if not os.path.isdir(folder):
        pytest.skip("no odd tables beside the scales")
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", ODD)
def test_job_matches_reference_on_odd_rows(spark, data_dir, odd_duck, name):
    df = _job(name)(spark, f"{data_dir}/odd")
    got = sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_sort_key)
    want = sorted((tuple(_norm(x) for x in r) for r in odd_duck.sql(reference_sql.statements()[name]).fetchall()), key=_sort_key)
    assert len(got) == len(want)
    assert all(_same(x, y) for x, y in zip(got, want))
