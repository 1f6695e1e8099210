"""Positions from the range-partitioned sort equal a plain numbering, groups spanning tasks included."""

from __future__ import annotations

from pyspark.sql import functions as F

from pagegraph.operators.ordering import positions, top_positions


def test_positions_match_plain_numbering(spark):
    # One large group that spans every task, a few small ones, and tied values.
    rows = [(1, f"t{i:04d}", float(i % 37)) for i in range(3000)]
    rows += [(g, f"s{i}", float(i % 3)) for g in (2, 3, 4) for i in range(7)]
    df = spark.createDataFrame(rows, "run_id long, title string, rank double")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = positions(df, ["run_id"], [F.col("rank").desc(), F.col("title").asc()]).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    want = {}
    for run in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == run), key=lambda r: (-r[2], r[1]))
        want.update({(run, r[1]): i + 1 for i, r in enumerate(ordered)})
    assert {(r["run_id"], r["title"]): r["position"] for r in got} == want


def test_top_positions_keeps_k_rows_in_order(spark):
    df = spark.createDataFrame([(f"p{i:03d}", i % 10) for i in range(200)], "title string, n long")
    top = top_positions(df, [F.col("n").desc(), F.col("title").asc()], 15).orderBy("position").collect()
    assert [r["position"] for r in top] == list(range(1, 16))
    assert [r["title"] for r in top[:3]] == ["p009", "p019", "p029"]
