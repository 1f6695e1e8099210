"""Estimating jobs against exact answers on the generated tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from pagegraph.operators import extract as X
from pagegraph.plans import adjacency_jobs, dump_jobs
from pagegraph.sources.dump import page_blocks


def test_distinct_linkers_within_five_percent(spark, data_dir):
    d = f"{data_dir}/sf0.01"
    est = {r["target"]: r["linkers"] for r in dump_jobs.approx_distinct_linkers(spark, d).collect()}
    m = X.mentions(page_blocks(dump_jobs.chunk_table(spark, d))).where(F.col("src") != F.col("dst"))
    exact = {r["dst"]: r["n"] for r in m.groupBy("dst").agg(F.count_distinct("src").alias("n")).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[t] - exact[t]) <= 0.05 * exact[t] for t in exact)


def test_top_link_targets_are_the_heavy_hitters(spark, data_dir):
    d = f"{data_dir}/sf0.01"
    got = {r["target"]: r["mentions"] for r in dump_jobs.approx_top_link_targets(spark, d).collect()}
    m = X.normalize_titles(page_blocks(dump_jobs.chunk_table(spark, d)))
    counts = {r["dst"]: r["count"] for r in m.groupBy("dst").count().collect()}
    total = sum(counts.values())
    assert {t for t, c in counts.items() if c >= 0.01 * total} <= set(got)
    assert all(counts[t] >= 0.009 * total and abs(got[t] - counts[t]) <= 0.001 * total for t in got)


def test_rank_quantiles_are_ranks_near_their_positions(spark, data_dir):
    d = f"{data_dir}/sf0.01"
    ranks = sorted(r["rank"] for r in adjacency_jobs.pagerank(spark, d).where("iteration = 8").collect())
    v = len(ranks)
    for row in adjacency_jobs.approx_rank_quantiles(spark, d).collect():
        positions = [i for i, r in enumerate(ranks) if abs(r - row["rank"]) <= 1e-9 * r]
        assert positions, row
        assert any(abs(p - row["q"] * v) <= 0.01 * v + 1 for p in positions), row


def test_random_walks_find_the_top_pages(spark, data_dir):
    d = f"{data_dir}/sf0.01"
    exact = {r["title"]: r["rank"] for r in adjacency_jobs.pagerank(spark, d).where("iteration = 8").collect()}
    est = {r["title"]: r["rank"] for r in adjacency_jobs.approx_pagerank_random_walks(spark, d).collect()}
    assert set(est) == set(exact)
    top = sorted(exact, key=exact.get, reverse=True)[:10]
    # Held-out check: the estimate of every top-10 page is within 25% of its exact rank.
    assert all(abs(est[t] - exact[t]) <= 0.25 * exact[t] for t in top)
    assert abs(sum(est.values()) - sum(exact.values())) <= 0.05 * sum(exact.values())
