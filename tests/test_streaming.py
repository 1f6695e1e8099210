"""The streamed graph equals the batch graph, whatever the arrival order, repeats and restarts."""

from __future__ import annotations

import os
import re

from helpers import chunks_of
from pyspark.sql import functions as F

from pagegraph.operators import dump_graph as D
from pagegraph.sources.dump import page_blocks
from pagegraph.streaming import dump_stream

# Made-up dump: B arrives after A links to it; C's block is cut across two
# chunks; a chunk is delivered twice.
TEXT = (
    "<mediawiki><siteinfo>x</siteinfo>\n"
    "<page><title>A</title><text>[[B]] [[C]] [[Nope]] [[A]]</text></page>\n"
    "<page><title>C</title><text>[[A]] [[B|b]]</text></page>\n"
    "<page><title>B</title><text>[[A]] [[Nope]]</text></page>\n"
    "</mediawiki>\n"
)


def _land(spark, chunks, landing, order):
    rows = chunks.collect()
    for i in order:
        spark.createDataFrame([rows[i]], chunks.schema).withColumn(
            "ingested_at", F.lit(None).cast("timestamp")
        ).select("dump_file", "byte_offset", "ingested_at", "xml").coalesce(1).write.mode("append").parquet(landing)


def test_stream_matches_batch_with_late_repeated_and_split_chunks(spark, scratch):
    c_start = TEXT.index("<page><title>C")
    cuts = [TEXT.index("<page><title>A"), c_start, c_start + 30, TEXT.index("<page><title>B"), TEXT.index("</mediawiki>")]
    chunks = chunks_of(spark, TEXT, cuts)
    n = chunks.count()
    landing, store = os.path.join(scratch, "landing"), os.path.join(scratch, "store")
    # B first is not needed; deliver A, then the second half of C, the footer,
    # B, the header, a repeat of A, and the first half of C last.
    order = [1, 3, 5, 4, 0, 1, 2]
    assert sorted(set(order)) == list(range(n))
    _land(spark, chunks, landing, order[:3])
    dump_stream.run_dump_stream(spark, landing, store)
    partial = {r["title"]: r["links"] for r in dump_stream.current_graph(spark, store).collect()}
    assert partial["A"] == []  # B and C have not arrived yet
    _land(spark, chunks, landing, order[3:])
    dump_stream.run_dump_stream(spark, landing, store)  # restart from the checkpoint
    streamed = sorted(map(tuple, dump_stream.current_graph(spark, store).collect()))
    batch = sorted(map(tuple, D.link_graph_of(page_blocks(chunks)).collect()))
    assert streamed == batch == [("A", ["B", "C"]), ("B", ["A"]), ("C", ["A", "B"])]
    counts = {r["title"]: r["in_links"] for r in dump_stream.streamed_in_link_counts(spark, store).collect()}
    assert counts == {"A": 2, "B": 2, "C": 1}
    wanted = [tuple(r) for r in dump_stream.streamed_wanted_pages(spark, store).collect()]
    assert wanted == [("Nope", 2, 2)]


def test_page_cut_at_a_gap_between_offsets(spark, scratch):
    chunks = chunks_of(spark, TEXT, [TEXT.index("<page><title>C") + 30]).withColumn(
        "byte_offset", F.when(F.col("byte_offset") > 0, F.col("byte_offset") + 100).otherwise(0)
    )
    landing, store = os.path.join(scratch, "landing"), os.path.join(scratch, "store")
    _land(spark, chunks, landing, [1, 0])
    dump_stream.run_dump_stream(spark, landing, store)
    assert sorted(map(tuple, dump_stream.current_graph(spark, store).collect())) == [("A", ["B", "C"]), ("B", ["A"]), ("C", ["A", "B"])]
    # A batch reads only the buckets of the titles it asks for.
    title = spark.createDataFrame([("A",)], "title string")
    read = dump_stream._stored(spark, store, "pages", dump_stream.PAGE_SCHEMA, title)
    assert read.where("title = 'A'").count() == 1
    assert re.search(r"PartitionFilters: \[[^]]*bucket", read._jdf.queryExecution().executedPlan().toString())


def test_a_link_is_stored_once_when_its_second_page_arrives(spark, scratch):
    # Made-up dump: four pages that all link to each other, one in each batch.
    names = "ABCD"
    pages = [f"<page><title>{a}</title><text>{''.join(f'[[{b}]]' for b in names)}</text></page>" for a in names]
    text = "".join(pages)
    chunks = chunks_of(spark, text, [len(pages[0]) * i for i in range(1, 4)])
    landing, store = os.path.join(scratch, "landing"), os.path.join(scratch, "store")
    _land(spark, chunks, landing, [2, 0, 3, 1])
    dump_stream.run_dump_stream(spark, landing, store)
    stored = spark.read.parquet(f"{store}/links").groupBy("batch").count().collect()
    assert sorted(r["count"] for r in stored) == [2, 4, 6]
    assert {r["title"]: r["in_links"] for r in dump_stream.streamed_in_link_counts(spark, store).collect()} == dict.fromkeys(names, 3)
