"""Records between any two tags of chunked files.

A record starts at the first start tag after the record before it and ends at
the next end tag; further start tags in between belong to it.  Whether a chunk
begins inside a record therefore depends on all text before it.  But an end tag
always leaves the scanner outside, so only the chunks since the last end tag
matter.  Chunks are numbered in the order of their file, those with an end tag
once more, and each is paired with the one before it.  Most records lie in one
chunk and never move; only the parts of records that cross chunks are joined.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagegraph.functions.text import ends_with_partial
from pagegraph.lineage import cut_lineage
from pagegraph.operators.ordering import positions
from pagegraph.sources.dump import BLOCK_KEY, _segment_starts, distinct_chunks

#: Tables of at most so many narrow rows are sent to every task that scans texts.
SENT_ROWS = 1_000_000


def _check(start: str, end: str) -> None:
    """Tags that can overlap would make the place of one depend on where the scan began."""
    for a in (start, end):
        for b in (start, end):
            if not a or (a != b and a in b) or any(a.endswith(b[:k]) for k in range(1, min(len(a), len(b)))) or start == end:
                raise ValueError(f"tags must be two different texts that never overlap: {start!r}, {end!r}")


def _sent(df: DataFrame) -> DataFrame:
    df = cut_lineage(df)
    return F.broadcast(df) if df.count() <= SENT_ROWS else df


def _tag_ends(numbered: DataFrame, most: int) -> DataFrame:
    """``BLOCK_KEY + (ahead,)``: up to ``most`` characters that follow each chunk that may end within a tag."""
    heads = numbered.select("dump_file", F.col("position").alias("_next"), "head")
    todo = numbered.where("partial").select(*BLOCK_KEY, F.col("position").alias("_next"), F.lit("").alias("ahead"))
    done = todo.limit(0).select(*BLOCK_KEY, "ahead")
    while not (todo := cut_lineage(todo)).isEmpty():
        longer = todo.withColumn("_next", F.col("_next") + 1).join(heads, ["dump_file", "_next"], "left").select(
            *BLOCK_KEY, "_next", F.substring(F.concat("ahead", F.coalesce("head", F.lit(""))), 1, most).alias("ahead"), "head"
        )
        # Very short chunks leave some tags open for another round.
        more = F.col("head").isNotNull() & (F.length("ahead") < most)
        longer = cut_lineage(longer)
        done = done.unionByName(longer.where(~more).select(*BLOCK_KEY, "ahead"))
        todo = longer.where(more).drop("head")
    return done


def _from_tag(text: Column, tag: str) -> Column:
    """Characters of ``text`` before its first ``tag``; null without one."""
    at = F.instr(text, tag)
    return F.when(at > 0, at - 1)


def read_records(chunks: DataFrame, start: str, end: str) -> DataFrame:
    """``(dump_file, byte_offset, record)``: every record from a ``start`` tag to an ``end`` tag, both included.

    ``chunks`` has rows ``(dump_file, byte_offset, xml)``; a file's text is its
    distinct chunks in the order of their offsets.  Tags match byte for byte and
    may not be able to overlap.  A record that its file never ends is left out.
    """
    _check(start, end)
    most = max(len(start), len(end)) - 1
    base = distinct_chunks(chunks)
    partial = (ends_with_partial("xml", start) > 0) | (ends_with_partial("xml", end) > 0)
    numbered = positions(
        base.select(*BLOCK_KEY, F.substring("xml", 1, most).alias("head"), partial.alias("partial")), ["dump_file"], [F.col("byte_offset")]
    )
    numbered = cut_lineage(numbered)
    texts = base.join(_sent(_tag_ends(numbered, most)), BLOCK_KEY, "left").withColumn("ahead", F.coalesce("ahead", F.lit("")))
    # Text between end tags.  What follows the last one may hold the beginning of a start tag.
    parts = F.split(F.concat("xml", F.substring("ahead", 1, len(end) - 1)), re.escape(end), -1)
    texts = texts.select(*BLOCK_KEY, "xml", "ahead", parts.alias("parts"))
    ends = F.size("parts") - 1
    # An end tag that the next chunk completes leaves nothing of this chunk behind it.
    used = F.aggregate(F.slice("parts", F.lit(1), ends), F.lit(0), lambda n, part: n + F.length(part) + len(end))
    rest = F.substring("xml", used + 1, F.length("xml"))
    opened = _from_tag(F.concat(rest, F.substring("ahead", 1, len(start) - 1)), start)

    states = texts.select(*BLOCK_KEY, (ends > 0).alias("ends"), opened.isNotNull().alias("opens")).where("ends OR opens")
    states = cut_lineage(states.join(numbered.select(*BLOCK_KEY, "position"), BLOCK_KEY).select("dump_file", F.col("position").alias("at"), "ends", "opens"))
    closing = cut_lineage(positions(states.where("ends"), ["dump_file"], [F.col("at")]))
    before = closing.select("dump_file", (F.col("position") + 1).alias("position"), F.col("at").alias("low"), F.col("opens").alias("low_opens"))
    gaps = closing.select("dump_file", "position", F.col("at").alias("high")).join(before, ["dump_file", "position"], "left").select(
        "dump_file", "high", F.coalesce("low", F.lit(0)).alias("low"), F.coalesce("low_opens", F.lit(False)).alias("low_opens")
    )
    between = gaps.where("NOT low_opens AND high > low + 1").select("dump_file", "high", F.explode(F.sequence(F.col("low") + 1, F.col("high") - 1)).alias("at"))
    first = between.join(states.where("opens AND NOT ends"), ["dump_file", "at"]).groupBy("dump_file", "high").agg(F.min("at").alias("low"))
    crossing = cut_lineage(gaps.where("low_opens").select("dump_file", "high", "low").unionByName(first))

    # Records within a chunk: the first part counts unless a record from before runs on into it.
    offset = _segment_starts(F.transform("parts", lambda p: F.octet_length(p).cast("bigint")), len(end.encode()))
    local = (
        texts.where(ends > 0)
        .select(*BLOCK_KEY, F.posexplode(F.slice(F.arrays_zip(F.col("parts").alias("text"), offset.alias("start")), F.lit(1), ends)).alias("part", "piece"))
        .withColumn("skip", _from_tag(F.col("piece.text"), start))
        .where("skip IS NOT NULL")
    )
    at_key = numbered.select("dump_file", "byte_offset", F.col("position").alias("at"))
    entered = crossing.select("dump_file", F.col("high").alias("at")).join(at_key, ["dump_file", "at"]).select(*BLOCK_KEY, F.lit(0).alias("part"))
    local = local.join(_sent(entered), [*BLOCK_KEY, "part"], "left_anti").select(
        "dump_file",
        (F.col("byte_offset") + F.col("piece.start") + F.octet_length(F.substring("piece.text", F.lit(1), F.col("skip")))).alias("byte_offset"),
        F.concat(F.substring("piece.text", F.col("skip") + 1, F.length("piece.text")), F.lit(end)).alias("record"),
    )

    # Records over several chunks, from their parts.
    needed = crossing.select("dump_file", "low", "high", F.explode(F.sequence("low", "high")).alias("at")).join(at_key, ["dump_file", "at"])
    kind = F.when(F.col("at") == F.col("low"), F.substring(rest, opened + 1, F.length("xml")))
    part = kind.when(F.col("at") == F.col("high"), F.concat(F.col("parts")[0], F.lit(end))).otherwise(F.col("xml"))
    begins = F.when(F.col("at") == F.col("low"), F.col("byte_offset") + F.octet_length("xml") - F.octet_length(part))
    joined = (
        texts.join(_sent(needed), BLOCK_KEY)
        .select("dump_file", "low", "high", "at", begins.alias("begins"), part.alias("text"))
        .groupBy("dump_file", "low", "high")
        .agg(F.min("begins").alias("byte_offset"), F.sort_array(F.collect_list(F.struct("at", "text"))).alias("texts"))
        .select("dump_file", "byte_offset", F.array_join("texts.text", "").alias("record"))
    )
    return local.unionByName(joined)
