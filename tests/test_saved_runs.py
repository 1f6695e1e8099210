"""Saved ranking runs on disk: per-run reports and resuming stopped runs in place."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from pagegraph.plans import pipelines, saved_runs


def _stage(spark, data_dir, state_dir):
    rows = saved_runs.states_table(spark, f"{data_dir}/sf0.001")
    rows.select("run_id", "iteration", F.col("line").alias("value")).write.partitionBy("run_id", "iteration").text(
        state_dir
    )


def _files(state_dir):
    found = {}
    for root, _, names in os.walk(state_dir):
        for name in names:
            if name.startswith("part-"):
                path = os.path.join(root, name)
                found[path] = os.path.getmtime(path)
    return found


def test_resume_in_place_matches_the_query(spark, data_dir, scratch):
    state_dir, report_dir = os.path.join(scratch, "states"), os.path.join(scratch, "reports")
    _stage(spark, data_dir, state_dir)
    states = saved_runs.saved_states(spark, f"{data_dir}/sf0.001")
    complete = {(r["run_id"], r["iteration"]) for r in saved_runs.complete_iterations(states).collect()}
    before = _files(state_dir)
    pipelines.resume(spark, state_dir, report_dir)
    after = _files(state_dir)
    # Complete saved iterations are untouched.
    for path, mtime in before.items():
        run = int(path.split("run_id=")[1].split("/")[0])
        it = int(path.split("iteration=")[1].split("/")[0])
        if (run, it) in complete:
            assert after.get(path) == mtime, path
    # Every run now has all iterations up to 8, each complete.
    saved = pipelines.read_state_folder(spark, state_dir)
    counts = {(r["run_id"], r["iteration"]): r["count"] for r in saved.groupBy("run_id", "iteration").count().collect()}
    sizes = {r["run_id"]: r["n"] for r in saved_runs.run_sizes(states).collect()}
    for run, n in sizes.items():
        assert all(counts.get((run, k)) == n for k in range(9)), run
    got = sorted(
        (r["run_id"], r["value"].split("\t")[0], float(r["value"].split("\t")[1]))
        for r in spark.read.text(report_dir).collect()
    )
    want = sorted(tuple(r) for r in saved_runs.resume_rank_report(spark, f"{data_dir}/sf0.001").collect())
    assert [g[:2] for g in got] == [w[:2] for w in want]
    assert all(abs(g[2] - w[2]) <= 1e-9 * w[2] for g, w in zip(got, want))


def test_report_saved_writes_each_run_in_order(spark, data_dir, scratch):
    rows = saved_runs.states_table(spark, f"{data_dir}/sf0.01")
    out = os.path.join(scratch, "out")
    reports = pipelines.report_saved(spark, rows, out)
    for k in (1, 8):
        for run in {r["run_id"] for r in reports.where(F.col("iteration") == k).collect()}:
            folder = os.path.join(out, f"iter{k}.out", f"run_id={run}")
            lines = []
            for name in sorted(os.listdir(folder)):
                if name.startswith("part-"):
                    with open(os.path.join(folder, name), encoding="utf-8") as fh:
                        lines.extend(x.rstrip("\n") for x in fh)
            keys = [(-float(x.split("\t")[1]), x.split("\t")[0]) for x in lines]
            assert keys == sorted(keys) and len(keys) > 0
