"""A small hand-made dump: every extraction rule and the ranks it leads to."""

from __future__ import annotations

import pytest
from helpers import chunks_of, close, rows_by
from pyspark.sql import functions as F

from pagegraph.operators import dump_graph as D
from pagegraph.operators import extract as X
from pagegraph.plans.dump_jobs import rank_dump_of
from pagegraph.plans.ranking import prepare_graph, ranks_at
from pagegraph.sources.dump import cut_off_blocks, page_blocks, read_tagged_records

# A made-up dump: pipes, spaces, repeats, a self link, a red link, nesting, a
# link outside the body, a link across lines, a second revision, an empty
# body and a cut-off last page.
SMALL_DUMP = """<mediawiki>
<siteinfo><sitename>Fixture</sitename></siteinfo>
<page><title>Alpha</title><revision><text xml:space="preserve">[[Beta Two]] [[Beta_Two|again]] [[Gamma|g|h]] [[Alpha]] [[Nowhere]]</text></revision></page>
<page><title>Beta Two</title><revision><comment>[[Sink]]</comment><text xml:space="preserve">#REDIRECT [[Gamma]]</text></revision></page>
<page><title>Gamma</title><revision><text xml:space="preserve">[[Alpha]] [[File:x.png|see [[Orphan]] and [[Sink]]]]</text></revision></page>
<page><title>Sink</title><revision><text xml:space="preserve">[[]] [[|x]] [[alpha]] [[Alpha#History]] [[ Alpha ]] [[Gamma|two
lines]]</text></revision></page>
<page><title>Orphan</title><revision><text xml:space="preserve">[[Alpha]]</text></revision><revision><text>[[Gamma]]</text></revision></page>
<page><title>Empty</title><revision><text xml:space="preserve" /></revision></page>
<page><title>Cut</title><revision><text>[[Alpha]]
"""

EXPECTED_LINKS = {
    "Alpha": ["Beta_Two", "Gamma"],
    "Beta_Two": ["Gamma"],
    "Empty": [],
    "Gamma": ["Alpha", "Sink"],
    "Orphan": ["Alpha"],
    "Sink": [],
}
EXPECTED_RANKS = {
    "Alpha": (0.237500005960, 0.103059825158),
    "Beta_Two": (0.095833335320, 0.070082161525),
    "Empty": (0.025000000000, 0.025000000000),
    "Gamma": (0.237500005960, 0.131009131219),
    "Orphan": (0.025000000000, 0.025000000000),
    "Sink": (0.095833335320, 0.081809824562),
}


def _cut_points(text: str) -> list[list[int]]:
    page_starts = [i for i in range(len(text)) if text.startswith("<page>", i)]
    return [
        [],  # the whole file in one chunk
        page_starts,  # one chunk per page block
        [p + 3 for p in page_starts],  # every tag cut in half
        list(range(7, len(text), 23)),  # arbitrary cuts, several per block
    ]


def test_blocks_have_file_offsets_and_skip_the_cut_off_page(spark):
    chunks = chunks_of(spark, SMALL_DUMP, list(range(5, len(SMALL_DUMP), 31)))
    blocks = read_tagged_records(chunks).orderBy("byte_offset").collect()
    raw = SMALL_DUMP.encode("utf-8")
    assert len(blocks) == 6
    for b in blocks:
        start = b["byte_offset"]
        assert raw[start : start + len(b["record"].encode("utf-8"))].decode("utf-8") == b["record"]
        assert b["record"].startswith("<page>") and b["record"].endswith("</page>")
    cut = cut_off_blocks(chunks).collect()
    assert [r["byte_offset"] for r in cut] == [raw.index(b"<page><title>Cut")]


def test_repeated_chunks_change_nothing(spark):
    chunks = chunks_of(spark, SMALL_DUMP, list(range(9, len(SMALL_DUMP), 40)))
    doubled = chunks.unionByName(chunks.where(F.col("byte_offset") % 2 == 0))
    assert read_tagged_records(doubled).count() == 6
    assert X.extract_links(page_blocks(doubled)).count() == X.extract_links(page_blocks(chunks)).count()
    assert D.mention_rows_of(D.chunk_digests(doubled)).count() == X.extract_links(page_blocks(chunks)).count()


def test_mention_rules(spark):
    blocks = page_blocks(chunks_of(spark, SMALL_DUMP))
    links = X.extract_links(blocks).where(F.col("src") == "Sink").select("markup").collect()
    # [[]] is skipped, [[|x]] is kept, the link across two lines is not a link.
    assert sorted(r["markup"] for r in links) == sorted(["|x", "alpha", "Alpha#History", " Alpha "])
    gamma = [r["markup"] for r in X.extract_links(blocks).where(F.col("src") == "Gamma").collect()]
    # Links do not nest: the outer link ends at the first "]]", and the scan goes on after it.
    assert gamma == ["Alpha", "File:x.png|see [[Orphan", "Sink"]
    targets = {(r["src"], r["dst"]) for r in X.link_targets(blocks).collect()}
    assert ("Alpha", "Beta Two") in targets and ("Sink", "") in targets
    normalized = {(r["src"], r["dst"]) for r in X.normalize_titles(blocks).collect()}
    assert ("Alpha", "Beta_Two") in normalized and ("Sink", "_Alpha_") in normalized


def test_audit_and_summary(spark):
    blocks = page_blocks(chunks_of(spark, SMALL_DUMP))
    audit = rows_by(D.page_link_audit_of(blocks), "title")
    assert audit["Alpha"] == {
        "title": "Alpha", "mentions": 5, "piped": 2, "self_links": 1, "red_links": 1, "clean_links": 2
    }
    assert audit["Empty"]["mentions"] == 0
    summary = D.link_graph_summary_of(blocks).first().asDict()
    assert summary["pages"] == 6 and summary["clean_edges"] == 6 and summary["sink_pages"] == 2
    wanted = rows_by(D.wanted_pages_of(blocks), "target")
    assert wanted["Nowhere"]["linking_pages"] == 1 and "" in wanted and "alpha" in wanted


def test_ranks_after_one_and_eight_steps(spark):
    graph = D.link_graph_of(page_blocks(chunks_of(spark, SMALL_DUMP)))
    inp = prepare_graph(graph)
    assert inp.n == 6
    ranks = rows_by(ranks_at(inp, (1, 8)), "iteration", "title")
    for title, (r1, r8) in EXPECTED_RANKS.items():
        assert close(ranks[(1, title)]["rank"], r1), title
        assert close(ranks[(8, title)]["rank"], r8), title
    # No rank exceeds 5/6, so both reports are empty.
    assert rank_dump_of(page_blocks(chunks_of(spark, SMALL_DUMP))).count() == 0


def test_missing_title_fails_clearly(spark):
    bad = "<page><revision><text>[[A]]</text></revision></page>\n"
    with pytest.raises(Exception, match="without <title>"):
        X.extract_titles(page_blocks(chunks_of(spark, bad))).collect()


def test_entities_and_at_sign_titles_stay_as_written(spark):
    text = (
        "<page><title>AT&amp;T</title><text>[[X]]</text></page>"
        "<page><title>X</title><text>[[AT&amp;T]] [[@@]]</text></page>"
        "<page><title>@@</title><text>[[X]]</text></page>"
        "<page><title>A B</title><text>[[X]]</text></page>"
        "<page><title>A_B</title><text>[[@@]]</text></page>"
    )
    graph = {r["title"]: r["links"] for r in D.link_graph_of(page_blocks(chunks_of(spark, text))).collect()}
    assert graph["X"] == ["@@", "AT&amp;T"]
    assert graph["@@"] == ["X"]
    assert graph["A_B"] == ["@@", "X"]
