"""Random small inputs against plain-Python statements of the same rules."""

from __future__ import annotations

import math
import re

from helpers import adjacency_of
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pagegraph.operators import dump_graph as D
from pagegraph.plans import adjacency_jobs as A
from pagegraph.sources.text_formats import read_adjacency

DAMPING = 0.8500000238418579
TITLES = ["A", "B", "C", "D", "E", "F"]
LINK = re.compile(r"\[\[([^\n\r\x85\u2028\u2029]*?)\]\]")


def brute_ranks(lines, iterations=8):
    """The ranking rules stated directly: N lines, greatest list per title, leaking sinks."""
    n = len(lines)
    kept = {}
    for line in lines:
        title, rest = line.split("\t", 1)
        rest = rest.rstrip("\t")
        links = rest.split("\t") if rest else []
        if title not in kept or links > kept[title]:
            kept[title] = links
    ranks = {t: 1.0 / n for t in kept}
    history = {0: dict(ranks)}
    for k in range(1, iterations + 1):
        votes = dict.fromkeys(kept, 0.0)
        for u, links in kept.items():
            for v in links:
                if v in votes:
                    votes[v] += ranks[u] / len(links)
        ranks = {t: 0.15 / n + DAMPING * votes[t] for t in kept}
        history[k] = dict(ranks)
    return history


adjacency_lines = st.lists(
    st.tuples(
        st.sampled_from(TITLES),
        st.lists(st.sampled_from(TITLES + ["Ghost", ""]), max_size=5),
        st.integers(min_value=0, max_value=2),
    ).map(lambda t: t[0] + "\t" + "\t".join(t[1]) + "\t" * t[2]),
    min_size=1,
    max_size=12,
)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=adjacency_lines)
def test_ranks_match_plain_statement(spark, lines):
    want = brute_ranks(lines)
    got = A.pagerank_of(read_adjacency(adjacency_of(spark, lines)), snapshots=(1, 8)).collect()
    assert len(got) == 2 * len(want[8])
    for r in got:
        assert math.isclose(r["rank"], want[r["iteration"]][r["title"]], rel_tol=1e-12)


def brute_graph(pages):
    titles = {t.replace(" ", "_") for t, _ in pages}
    graph = {t: set() for t in titles}
    for title, body in pages:
        src = title.replace(" ", "_")
        for markup in LINK.findall(body):
            if not markup:
                continue
            dst = markup.split("|", 1)[0].replace(" ", "_")
            if dst != src and dst in titles:
                graph[src].add(dst)
    return {t: sorted(v) for t, v in graph.items()}


page_bodies = st.lists(
    st.tuples(
        st.sampled_from(["A", "B b", "B_b", "C", "c", "D d"]),
        st.lists(
            st.sampled_from(["[[A]]", "[[B b|x]]", "[[C]]", "[[c]]", "[[ A ]]", "[[]]", "[[|y]]", "[[D_d]]", "\n", "[[A", "]]", "text", "[[A\u2028]]", "[[C\x85]]"]),
            max_size=8,
        ).map(" ".join),
    ),
    min_size=1,
    max_size=6,
)
