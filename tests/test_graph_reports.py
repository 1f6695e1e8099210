"""Click distances, hubs and authorities, explained and settled reports against plain loops."""

from __future__ import annotations

import math
import random
from collections import Counter

from helpers import adjacency_of, chunks_of, close

from pagegraph.operators import dump_graph as D
from pagegraph.operators import rank as R
from pagegraph.operators.distances import click_distances_of
from pagegraph.operators.hubs import hubs_and_authorities_of
from pagegraph.plans.adjacency_jobs import explain_report_of, pagerank_until_converged_of, settled_report_of
from pagegraph.plans.dump_jobs import category_leaders_of
from pagegraph.sources.text_formats import read_adjacency


def _random_graph(seed: int, n: int, links: int) -> dict[str, list[str]]:
    rng = random.Random(seed)
    names = [f"P{i}" for i in range(n)]
    graph = {name: set() for name in names}
    for _ in range(links):
        a, b = rng.choice(names), names[min(rng.randrange(n), rng.randrange(n))]
        if a != b:
            graph[a].add(b)
    return {name: sorted(out) for name, out in graph.items()}


def test_click_distances(spark):
    graph = _random_graph(1, 60, 80)
    graph |= {f"C{i}": [f"C{i + 1}"] for i in range(8)} | {"C8": [], "Far": ["P0"]}
    graph["P0"] = sorted({*graph["P0"], "C0"})
    rows = spark.createDataFrame(list(graph.items()), "title string, links array<string>")
    want, edge = {"P0": 0}, ["P0"]
    while edge:
        edge = sorted({b for a in edge for b in graph[a]} - set(want))
        want |= {b: max(want.values()) + 1 for b in edge}
    assert want["C8"] == 9 and "Far" not in want
    assert dict(map(tuple, click_distances_of(rows, "P0").collect())) == {t: want.get(t) for t in graph}
    assert {r.clicks for r in click_distances_of(rows, "Nobody").collect()} == {None}


def _hub_scores(graph: dict[str, list[str]], rounds: int) -> tuple[dict[str, float], dict[str, float]]:
    hub = dict.fromkeys(graph, 1.0)
    for _ in range(rounds):
        authority = {a: sum(hub[b] for b in graph if a in graph[b]) for a in graph}
        hub = {a: sum(authority[b] for b in graph[a]) for a in graph}
        for scores in (hub, authority):
            norm = math.sqrt(sum(x * x for x in scores.values()))
            scores.update({t: x / norm for t, x in scores.items()})
    return hub, authority


def test_hubs_and_authorities(spark):
    graph = _random_graph(2, 40, 120)
    titles = spark.createDataFrame([(t,) for t in graph], "title string")
    links = spark.createDataFrame([(a, b) for a, out in graph.items() for b in out], "src string, dst string")
    for rounds, hot in ((20, R.HOT_MIN_LINKS), (3, 5)):  # 5: most links belong to pages with many links
        hub, authority = _hub_scores(graph, rounds)
        rows = hubs_and_authorities_of(links, titles, rounds, hot).collect()
        assert len(rows) == len(graph)
        assert all(close(r.hub, hub[r.title]) and close(r.authority, authority[r.title]) for r in rows)
    alone = hubs_and_authorities_of(links.limit(0), titles).collect()
    assert {(r.hub, r.authority) for r in alone} == {(0.0, 0.0)}


def _ranks(lists: dict[str, list[str]], n: int, steps: int) -> list[dict[str, float]]:
    ranks = [dict.fromkeys(lists, 1 / n)]
    for _ in range(steps):
        new = dict.fromkeys(lists, R.BASE / n)
        for a, out in lists.items():
            for b in out:
                if b in new:
                    new[b] += R.DAMPING * ranks[-1][a] / len(out)
        ranks.append(new)
    return ranks


def _hub_lists() -> dict[str, list[str]]:
    """Made-up lists: a hub with many equal sources, a page that links to itself, repeated and unknown links."""
    lists = _random_graph(3, 40, 60)
    lists |= {f"L{i:02}": ["Hub"] for i in range(30)} | {"Hub": ["Hub", "Hub", "P1", "Unknown"], "Twice": ["P1", "Hub", "Hub"]}
    return lists


def test_explained_report(spark):
    lists = _hub_lists()
    n = len(lists)
    before, last = _ranks(lists, n, 8)[7:]
    want = {}
    for title in (t for t, rank in last.items() if rank > 5 / n):
        given = {a: R.DAMPING * c * before[a] / len(out) for a, out in lists.items() if (c := Counter(out)[title])}
        assert close(sum(given.values()) + R.BASE / n, last[title])
        best = sorted(given, key=lambda a: (-round(given[a], 14), a))[:10]
        want |= {(title, a): (given[a], last[title]) for a in best}
    adjacency = read_adjacency(adjacency_of(spark, ["\t".join([t, *out]) if out else t + "\t" for t, out in lists.items()]))
    explained = explain_report_of(adjacency)
    got = {(r.title, r.source): (r.contribution, r.rank) for r in explained.collect()}
    assert "Hub" in {t for t, _ in want} and set(got) == set(want)
    assert all(close(x, y) for key in want for x, y in zip(got[key], want[key]))
    plan = explained._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in plan  # tasks keep only the best sources of a page


def test_settled_report(spark):
    lists = _hub_lists()
    n = len(lists)
    ranks = _ranks(lists, n, 50)
    reports = [{t for t, rank in r.items() if rank > 5 / n} for r in ranks]
    step = next(k for k in range(2, 50) if reports[k] == reports[k - 1])
    lines = ["\t".join([t, *out]) if out else t + "\t" for t, out in lists.items()]
    settled, at = settled_report_of(read_adjacency(adjacency_of(spark, lines)))
    rows = settled.collect()
    assert at == step and {r.title for r in rows} == reports[step] and {r.settled_step for r in rows} == {step}
    assert all(close(r.rank, ranks[step][r.title]) for r in rows)
    nobody, at = settled_report_of(read_adjacency(adjacency_of(spark, ["A\tB", "B\tA"])))
    assert nobody.count() == 0 and at == 2
    assert settled_report_of(read_adjacency(adjacency_of(spark, [])))[1] is None


def test_category_leaders(spark):
    graph = _random_graph(5, 40, 90) | {f"Z{i:02}": ["P1"] for i in range(15)}
    groups = {t: [c for c in ("All", "Z z", "case") if c == "All" or (c == "Z z") == t.startswith("Z")] for t in graph}
    groups["P1"] += ["Case", "All", ""]  # a repeated link, and one without a name
    text = "".join(
        f"<page><title>{t}</title><text>{' '.join(f'[[{b}]]' for b in [*out, *(f'Category:{c}|x' for c in groups[t])])}</text></page>"
        for t, out in graph.items()
    )
    ranks = _ranks(graph, len(graph), 8)[8]
    want = []
    for category in ("All", "Z z", "case", "Case"):
        members = sorted((t for t in graph if category in groups[t]), key=lambda t: (-round(math.log(ranks[t]), 9), t))
        want += [(category.replace(" ", "_"), i, t, len(members)) for i, t in enumerate(members[:10], 1)]
    leaders = category_leaders_of(D.chunk_digests(chunks_of(spark, text)))
    rows = leaders.collect()
    assert sorted((r.category, r.position, r.title, r.pages) for r in rows) == sorted(want)
    assert all(close(r.rank, ranks[r.title]) for r in rows)
    assert "WindowGroupLimit" in leaders._jdf.queryExecution().optimizedPlan().toString()


def test_ranks_converge_in_fewer_steps_than_the_plain_update(spark):
    lists = _hub_lists()
    n = len(lists)
    ranks = _ranks(lists, n, 300)
    plain = next(k for k in range(1, 300) if all(abs(ranks[k][t] - ranks[k - 1][t]) <= 1e-8 * ranks[k][t] for t in lists))
    lines = ["\t".join([t, *out]) if out else t + "\t" for t, out in lists.items()]
    rows = pagerank_until_converged_of(read_adjacency(adjacency_of(spark, lines))).collect()
    assert len(rows) == n and all(math.isclose(r["rank"], ranks[-1][r.title], rel_tol=1e-7) for r in rows)
    assert {r.iterations for r in rows} < {*range(plain * 3 // 4)}
