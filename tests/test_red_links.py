"""Clusters of wanted pages against all pairs, components of shuffled chains, and sizes of revisions."""

from __future__ import annotations

import random
from itertools import combinations

from helpers import chunks_of

from pagegraph.operators.components import connected_components
from pagegraph.operators.extract import revision_stats
from pagegraph.operators.red_links import red_link_clusters_of
from pagegraph.sources.dump import page_blocks


def _clusters(wants: set[tuple[str, str]]) -> set[tuple]:
    by = {}
    for src, target in wants:
        by.setdefault(target, set()).add(src)
    cluster = {t: {t} for t in by}
    for a, b in combinations(by, 2):
        if 2 * len(by[a] & by[b]) > len(by[a] | by[b]) and cluster[a] is not cluster[b]:
            cluster[a] |= cluster[b]
            for t in cluster[b]:
                cluster[t] = cluster[a]
    return {(t, min(c, key=str.encode), len(c), len(set().union(*(by[x] for x in c)))) for t, c in cluster.items()}


def test_clusters_equal_all_pairs(spark):
    rng = random.Random(4)
    wants = {("List", f"L{i}") for i in range(60)} | {("List", ""), ("Other", "")}
    for topic in range(25):
        pages = [f"P{rng.randrange(60)}" for _ in range(rng.randrange(1, 9))]
        for title in range(rng.randrange(1, 6)):
            wants |= {(p, f"T{topic}.{title}") for p in pages if rng.random() < 0.8}
            wants |= {("List", f"T{topic}.{title}")} if rng.random() < 0.5 else set()
    rows = spark.createDataFrame([*wants, *list(wants)[:50]], "src string, target string")
    want = _clusters(wants)
    assert len({r[1] for r in want}) > 10 and max(r[2] for r in want) > 5
    assert set(map(tuple, red_link_clusters_of(rows).collect())) == want


def test_long_chain_with_shuffled_ids(spark):
    nodes = list(range(500))
    random.Random(1).shuffle(nodes)
    links = spark.createDataFrame([*zip(nodes, nodes[1:]), (1000, 1001), (7, 7)], "a long, b long")
    rows = connected_components(links).collect()
    assert sorted(map(tuple, rows)) == [(i, 0) for i in range(500)] + [(1000, 1000), (1001, 1000)]


def test_revision_stats(spark):
    # A made-up dump, one page for each case.
    pages = {
        "two": "<revision><text a=\"b\">é&amp;</text></revision><revision><text>longer text</text></revision>",
        "closed": "<revision><text /></revision><revision><text>x</text></revision>",
        "none": "", "no text": "<revision><comment>x</comment></revision>", "open": "<revision><text>abc</revision>",
        "outside": "<text>abc</text><revision><id>1</id></revision>", "id": "<revision id=\"1\"><text>abc</text></revision>",
    }
    text = "".join(f"<page><title>{t}</title>{body}</page>\n" for t, body in pages.items()) + "<page>untitled</page>"
    chunks = chunks_of(spark, text, [50, 200, 333])
    got = {r.title: (r.revisions, r.text_bytes) for r in revision_stats(page_blocks(chunks.union(chunks))).collect()}
    assert got == {
        "two": (2, 7), "closed": (2, 0), "none": (0, 0), "no text": (1, 0), "open": (1, 0), "outside": (1, 0), "id": (0, 0), None: (0, 0),
    }
