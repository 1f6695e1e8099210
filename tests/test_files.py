"""Dump files on disk, the file pipelines and the text formats they write."""

from __future__ import annotations

import bz2
import gzip
import os

import pytest
from helpers import chunks_of

from pagegraph.operators import dump_graph as D
from pagegraph.plans import pipelines
from pagegraph.sources.dump import page_blocks, read_dump_files
from pagegraph.sources.text_formats import read_adjacency, read_lines


def _dump(pages: int) -> str:
    # Made-up pages: page i links to the next two and to a missing page.
    body = "".join(
        f"  <page>\n    <title>P {i}</title>\n    <revision><text xml:space=\"preserve\">"
        f"[[P {(i + 1) % pages}]] [[P_{(i + 2) % pages}|x]] [[Missing {i}]]</text></revision>\n  </page>\n"
        for i in range(pages)
    )
    return "<mediawiki>\n  <siteinfo><sitename>made up</sitename></siteinfo>\n" + body + "</mediawiki>\n"


def _write(path: str, text: str, kind: str) -> str:
    data = text.encode("utf-8")
    if kind == "gz":
        path += ".gz"
        with gzip.open(path, "wb") as f:
            f.write(data)
    elif kind == "bz2":
        path += ".bz2"
        with bz2.open(path, "wb") as f:
            f.write(data)
    else:
        with open(path, "wb") as f:
            f.write(data)
    return path


@pytest.mark.parametrize("kind", ["plain", "gz", "bz2"])
def test_dump_files_split_without_losing_or_doubling(spark, scratch, kind):
    text = _dump(2000)
    path = _write(os.path.join(scratch, "dump.xml"), text, kind)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "997")
    try:
        blocks = read_dump_files(spark, path)
        if kind == "plain":
            assert blocks.rdd.getNumPartitions() > 100
        titles = [r["title"] for r in D.page_titles_of(blocks).collect()]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(titles) == 2000 and len(set(titles)) == 2000


def test_files_and_chunks_give_the_same_graph(spark, scratch):
    text = _dump(50)
    path = _write(os.path.join(scratch, "dump.xml"), text, "plain")
    from_files = sorted(map(tuple, D.link_graph_of(read_dump_files(spark, path)).collect()))
    from_chunks = sorted(map(tuple, D.link_graph_of(page_blocks(chunks_of(spark, text, list(range(3, len(text), 97))))).collect()))
    assert from_files == from_chunks
    assert dict(from_files)["P_1"] == ["P_2", "P_3"]


def test_extract_then_rank_writes_all_outputs_and_refuses_overwrite(spark, scratch):
    text = _dump(30)
    dump = _write(os.path.join(scratch, "dump.xml"), text, "plain")
    out = os.path.join(scratch, "out")
    pipelines.extract(spark, dump, out)
    edges = [r["value"] for r in spark.read.text(f"{out}/edges").collect()]
    assert sum(1 for e in edges if e.endswith("\t@@")) == 30
    assert "P_0\tP_1" in edges and not any("\"" in e for e in edges)
    graph_lines = [r["value"] for r in spark.read.text(f"{out}/graph").collect()]
    assert len(graph_lines) == 30 and "P_0\tP_1\tP_2" in graph_lines

    ranked = os.path.join(scratch, "ranked")
    pipelines.rank(spark, f"{out}/graph", ranked)
    assert spark.read.text(f"{ranked}/num_nodes").first()["value"] == "30"
    for k in range(9):
        assert spark.read.text(f"{ranked}/temp/iter{k}.out").count() == 30
    copy = sorted(r["value"] for r in spark.read.text(f"{ranked}/graph").collect())
    assert copy == sorted(graph_lines)
    with pytest.raises(pipelines.OutputExists):
        pipelines.rank(spark, f"{out}/graph", ranked)
    with pytest.raises(pipelines.OutputExists):
        pipelines.extract(spark, dump, out)


def _read_report(spark, path):
    files = sorted(f for f in os.listdir(path) if f.startswith("part-"))
    lines = []
    for f in files:
        with open(os.path.join(path, f), encoding="utf-8") as fh:
            lines.extend(line.rstrip("\n") for line in fh)
    return lines


def test_reports_on_disk_are_ordered_with_ties_by_title(spark, scratch):
    # Hub fixture: twenty pages, all pointing at Hub, Hub pointing back at L01;
    # extra pages tie with each other and are ordered by title.
    lines = [f"L{i:02d}\tHub" for i in range(1, 20)] + ["Hub\tL01"]
    src = os.path.join(scratch, "adj")
    spark.createDataFrame([(x,) for x in lines], "value string").write.text(src)
    out = os.path.join(scratch, "out")
    pipelines.rank(spark, src, out)
    assert [x.split("\t")[0] for x in _read_report(spark, f"{out}/iter8.out")] == ["L01", "Hub"]
    assert [x.split("\t")[0] for x in _read_report(spark, f"{out}/iter1.out")] == ["Hub"]


def test_rank_dump_publishes_graph_and_reports(spark, scratch):
    text = _dump(12) .replace("[[P 0]]", "[[P 0]] [[P_0]]")
    dump = _write(os.path.join(scratch, "dump.xml"), text, "plain")
    out = os.path.join(scratch, "out")
    pipelines.rank_dump(spark, dump, out)
    assert spark.read.text(f"{out}/num_nodes").first()["value"] == "12"
    adjacency = read_adjacency(read_lines(spark, f"{out}/graph"))
    assert adjacency.count() == 12
    with pytest.raises(pipelines.OutputExists):
        pipelines.rank_dump(spark, dump, out)


def test_quarantine_sets_aside_cut_off_and_untitled_blocks(spark, scratch):
    text = (
        "<page><title>A</title><text>[[B]]</text></page>"
        "<page><text>[[A]]</text></page>"
        "<page><title>B</title><text>[[A]]</text></page>"
        "<page><title>C</title><text>[[A]]"
    )
    out = os.path.join(scratch, "out")
    graph = pipelines.quarantine(spark, chunks_of(spark, text, [20, 60]), out)
    assert sorted(map(tuple, graph.collect())) == [("A", ["B"]), ("B", ["A"])]
    problems = sorted(r["problem"] for r in spark.read.parquet(f"{out}/quarantine").collect())
    assert problems == ["cut_off", "no_title"]
