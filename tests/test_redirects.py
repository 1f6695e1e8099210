"""Redirects: chains, loops, missing ends, section links, and the graph of articles."""

from __future__ import annotations

from helpers import chunks_of, rows_by

from pagegraph.operators import dump_graph as D
from pagegraph.operators.redirects import article_graph_of, resolve_redirects_of


def _digests(spark, pages: list[tuple[str, str]]):
    """Digests of a made-up dump with one block for each title and body."""
    blocks = [f"<page><title>{title}</title><text x=\"y\">{body}</text></page>\n" for title, body in pages]
    ends = [sum(map(len, blocks[: i + 1])) for i in range(len(blocks))]
    return D.chunk_digests(chunks_of(spark, "".join(blocks), ends[::7]))


def test_where_redirects_lead(spark):
    pages = [(f"R{i}", f"#REDIRECT [[R{i + 1}]]") for i in range(37)] + [("R37", "The end. [[R0]]")]
    pages += [
        ("Loop a", "#redirect [[Loop b]]"), ("Loop b", "\n #Redirect [[Loop_a|x]]"), ("Into", "#REDIRECT [[Loop a]]"),
        ("Self", "#REDIRECT[[Self]]"), ("Gone", "#REDIRECT [[No such page]]"), ("Far", "#REDIRECT [[Gone]]"),
        ("Section", "#REDIRECT [[ r37 #Part one]]"), ("Empty", "#REDIRECT [[|x]]"), ("No link", "#REDIRECT [[]] nothing"),
        ("Late", "See #REDIRECT [[R37]]"), ("Two", "#REDIRECT [[R37]]"), ("Two", "#REDIRECT [[Late]]"),
        ("Half", "#REDIRECT [[R37]]"), ("Half", "An article."), ("r37", "#REDIRECT [[Late#x]]"), ("Exact", "#REDIRECT [[r37]]"),
    ]
    got = {t: tuple(r.values())[1:] for t, r in rows_by(resolve_redirects_of(_digests(spark, pages)), "title").items()}
    want = {f"R{i}": (f"R{i + 1}", "article", "R37", 37 - i) for i in range(37)}
    want |= {
        "Loop_a": ("Loop_b", "loop", None, None), "Loop_b": ("Loop_a", "loop", None, None), "Into": ("Loop_a", "loop", None, None),
        "Self": ("Self", "loop", None, None), "Gone": ("No_such_page", "missing", None, None), "Far": ("Gone", "missing", None, None),
        "Section": ("_r37_#Part_one", "article", "R37", 1), "Empty": ("", "missing", None, None),
        "Two": ("Late", "article", "Late", 1), "r37": ("Late#x", "article", "Late", 1), "Exact": ("r37", "article", "Late", 2),
    }
    assert got == want


def test_dump_without_redirects(spark):
    digests = _digests(spark, [("A", "[[B]]"), ("B", "[[a#x]] [[b]]")])
    assert resolve_redirects_of(digests).count() == 0
    assert sorted(map(tuple, article_graph_of(digests).collect())) == [("A", ["B"]), ("B", ["A"])]


def test_links_of_articles_follow_redirects(spark):
    pages = [
        ("A", "[[Old b]] [[B]] [[b#Top]] [[Old a]] [[Loop]] [[Nowhere]] [[C]]"), ("B", "none"), ("C", "[[old b#x|label]] [[Older b]]"),
        ("Old b", "#REDIRECT [[B]]"), ("Older b", "#REDIRECT [[Old b]]"), ("Old a", "#REDIRECT [[A]]"), ("Loop", "#REDIRECT [[Loop]] [[B]]"),
    ]
    got = sorted(map(tuple, article_graph_of(_digests(spark, pages)).collect()))
    assert got == [("A", ["B", "C"]), ("B", []), ("C", ["B"])]
