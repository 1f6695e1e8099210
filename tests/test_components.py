"""Connected components against a plain union of sets."""

from __future__ import annotations

import random

import pytest

from pagegraph import lineage
from pagegraph.lineage import PARTITION_ROWS, checkpoint_dir, packed_state
from pagegraph.operators import components


@pytest.mark.parametrize("small_links", [components.SMALL_LINKS, 0])
def test_long_chain_and_random_links(spark, monkeypatch, small_links):
    monkeypatch.setattr(components, "SMALL_LINKS", small_links)
    rng = random.Random(1)
    ids = rng.sample(range(10**6), 1500)
    links = list(zip(ids[:600], ids[1:600])) + [(rng.choice(ids[700:]), rng.choice(ids[700:])) for _ in range(450)]
    group = {node: {node} for link in links for node in link if link[0] != link[1]}
    for a, b in links:
        if a != b and group[a] is not group[b]:
            group[a] |= group[b]
            for node in group[b]:
                group[node] = group[a]
    got = dict(components.connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {node: min(nodes) for node, nodes in group.items()}


def test_few_links_are_written_in_few_parts(spark):
    """The rounds of a small table must not write a file for every partition of the session."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(checkpoint_dir(spark))
    parts = lambda: folder.getFileSystem(spark._jsc.hadoopConfiguration()).getContentSummary(folder).getFileCount()
    settings = {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    old = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        links, before = spark.createDataFrame([(1, 2), (2, 3), (7, 8)], "a long, b long"), parts()
        assert dict(components.connected_components(links).collect()) == {1: 1, 2: 1, 3: 1, 7: 7, 8: 7}
        assert parts() - before < 40
    finally:
        for name, value in old.items():
            spark.conf.set(name, value)


def test_packed_state_keeps_all_rows(spark):
    rows = packed_state(spark.range(2 * PARTITION_ROWS + 1, numPartitions=20))
    assert rows.rdd.getNumPartitions() == 3 and rows.agg({"id": "sum"}).first()[0] == PARTITION_ROWS * (2 * PARTITION_ROWS + 1)
    assert packed_state(spark.range(0)).count() == 0


def test_a_stored_step_holds_one_join(spark, monkeypatch):
    """Plans that repeat earlier steps fill the memory of the driver."""
    joins = []

    def stored(df, *totals):
        joins.append(df._jdf.queryExecution().optimizedPlan().toString().count("Join "))
        return lineage.observed_state(df, *totals)

    monkeypatch.setattr(components, "observed_state", stored)
    links = spark.createDataFrame([(5, 4), (4, 9), (9, 1), (7, 8), (8, 3)], "a long, b long")
    assert {tuple(row) for row in components.connected_components(links).collect()} == {
        (1, 1), (4, 1), (5, 1), (9, 1), (3, 3), (7, 3), (8, 3)
    }
    assert max(joins) == 1
