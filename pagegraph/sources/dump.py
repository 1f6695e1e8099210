"""Scans of wiki XML dumps into page blocks.

A dump is either stored as files (plain, ``.gz`` or ``.bz2``) or as a table
of chunks ``(dump_file, byte_offset, xml)`` whose distinct rows, joined in
``byte_offset`` order, give each file's text.  Both scans return one row per
complete ``<page>`` ... ``</page>`` block, tags included.

A block runs from an exact ``<page>`` to the first ``</page>`` after it.  Text
between blocks (headers, footers) is skipped, and a block whose ``</page>`` never
comes before the file ends -- or before another ``<page>`` -- is dropped.
"""

from __future__ import annotations

import re

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagegraph.functions.text import PAGE_END, PAGE_START, ends_with_partial, let
from pagegraph.lineage import cut_lineage

BLOCK_KEY = ["dump_file", "byte_offset"]
#: Start and end tag of a block.
PAGE_TAGS = (PAGE_START, PAGE_END)
# Segments whose lengths are summed together, so that finding all offsets of a
# chunk takes time in step with its text.
_GROUP = 256


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("bigint"), lambda acc, x: acc + x)


def _segment_starts(lengths: Column, tag_length: int) -> Column:
    """Where each segment between start tags begins, from the lengths of all segments."""
    groups = lambda sizes: F.transform(
        F.sequence(F.lit(0), F.floor(F.size(sizes) / _GROUP).cast("int")),
        lambda g: _sum(F.slice(sizes, g * _GROUP + 1, F.lit(_GROUP))),
    )

    def start(sizes: Column, sums: Column, i: Column) -> Column:
        group = F.floor(i / _GROUP).cast("int")
        return _sum(F.slice(sums, F.lit(1), group)) + _sum(F.slice(sizes, group * _GROUP + 1, i % _GROUP)) + i * tag_length

    return let(lengths, lambda sizes: let(groups(sizes), lambda sums: F.transform(sizes, lambda _, i: start(sizes, sums, i))))


def _tag_split(text: Column, tags: tuple[str, str] = PAGE_TAGS) -> Column:
    return F.split(text, re.escape(tags[0]))


def _complete_blocks(
    df: DataFrame, text: str, base: str, limit: Column | None = None, tags: tuple[str, str] = PAGE_TAGS
) -> DataFrame:
    """Blocks lying wholly inside ``text``, with their byte offsets.

    ``base`` is the byte offset of the text's first character.  With ``limit``,
    only blocks whose ``<page>`` starts before that character position count.
    """
    start, end = tags
    segs = _tag_split(F.col(text), tags)
    lengths = lambda measure: F.transform(segs, lambda s: measure(s).cast("bigint"))
    # A segment begins after its tag; the block begins with the tag.
    columns = [segs.alias("seg"), _segment_starts(lengths(F.octet_length), len(start.encode())).alias("byte_start")]
    if limit is not None:
        columns.append(_segment_starts(lengths(F.length), len(start)).alias("char_start"))
    exploded = df.select(
        "dump_file",
        F.col(base).alias("_base"),
        *([limit.alias("_limit")] if limit is not None else []),
        F.posexplode(F.arrays_zip(*columns)).alias("_pos", "_block"),
    ).where((F.col("_pos") > 0) & F.col("_block.seg").contains(end))
    if limit is not None:
        exploded = exploded.where(F.col("_block.char_start") - len(start) < F.col("_limit"))
    return exploded.select(
        "dump_file",
        (F.col("_base") + F.col("_block.byte_start") - len(start.encode())).alias("byte_offset"),
        F.concat(F.lit(start), F.substring_index("_block.seg", end, 1), F.lit(end)).alias("record"),
    )


def _carry(
    text: Column, base: Column, tags: tuple[str, str] = PAGE_TAGS, segs: Column | None = None
) -> tuple[Column, Column]:
    """The unresolved tail of a text and its byte offset.

    The tail is the last ``<page>`` block when it has no ``</page>`` yet, else a
    trailing proper prefix of ``<page>`` that the next chunk may complete; null
    when neither applies.  ``segs`` is the text split at its start tags, if that is known.
    """
    start_tag, end_tag = tags
    segs = _tag_split(text, tags) if segs is None else segs
    last = F.element_at(segs, -1)
    open_tail = (F.size(segs) >= 2) & ~last.contains(end_tag)
    partial = ends_with_partial(text, start_tag)
    end = base + F.octet_length(text)
    open_offset = end - F.octet_length(last) - len(start_tag.encode())
    carry = F.when(open_tail, F.concat(F.lit(start_tag), last)).when(
        partial > 0, F.substring(text, F.length(text) - partial + 1, partial)
    )
    offset = F.when(open_tail, open_offset).when(partial > 0, end - partial)
    return carry, offset


def _stitch_spanning(
    boundary: DataFrame, spark: SparkSession, keys: DataFrame | None = None, tags: tuple[str, str] = PAGE_TAGS
) -> tuple[DataFrame | None, DataFrame | None]:
    """Blocks that start in one chunk and end in a later one, and dangling tails.

    ``boundary`` holds, per chunk that matters, its unresolved tail (``carry``)
    and the head text a preceding tail may continue into (``piece``).  Each round
    joins every open tail with the chunk that follows it in the same file -- an
    equi-join on ``(dump_file, byte_offset)``, so no file is ever gathered into
    one task -- and stops when no tail is left open.  Tails that find no
    continuing chunk are returned as ``(dump_file, _at, carry, carry_offset)``.

    Offsets may leave gaps: with ``keys``, the ``(dump_file, byte_offset)`` of
    all chunks, a tail that no chunk follows directly runs on in the next one.
    """
    pieces = boundary.where(F.col("piece").isNotNull()).select(
        "dump_file", F.col("byte_offset").alias("_at"), "piece", "whole", "next_offset"
    )
    state = boundary.where(F.col("carry").isNotNull()).select(
        "dump_file", F.col("next_offset").alias("_at"), "carry", "carry_offset"
    )
    found: list[DataFrame] = []
    dangling: list[DataFrame] = []
    while True:
        state = cut_lineage(state, spark)
        if state.isEmpty():
            break
        if keys is not None:
            state = cut_lineage(_past_gaps(state, keys), spark)
        dangling.append(state.join(pieces.select("dump_file", "_at"), ["dump_file", "_at"], "left_anti"))
        joined = state.join(pieces, ["dump_file", "_at"]).select(
            "dump_file",
            "carry_offset",
            F.length("carry").alias("limit"),
            F.concat("carry", "piece").alias("combined"),
            "whole",
            "next_offset",
        )
        joined = cut_lineage(joined, spark)
        found.append(_complete_blocks(joined, "combined", "carry_offset", limit=F.col("limit"), tags=tags))
        # A tail stays open only while the chunk it ran into holds no tag of its own.
        carry, offset_in = _carry(F.col("combined"), F.col("carry_offset"), tags)
        nxt = joined.where("whole").select(
            "dump_file",
            F.col("next_offset").alias("_at"),
            carry.alias("carry"),
            offset_in.alias("carry_offset"),
            (F.length("combined") - F.length(carry)).alias("_start"),
            "limit",
        )
        state = nxt.where(F.col("carry").isNotNull() & (F.col("_start") < F.col("limit"))).drop("_start", "limit")
    return _union_all(found), _union_all(dangling)


def _past_gaps(state: DataFrame, keys: DataFrame) -> DataFrame:
    """``state`` with each ``_at`` that is no chunk's offset moved on to the next chunk of the file, if any."""
    at = keys.select("dump_file", F.col("byte_offset").alias("_at")).distinct()
    loose = cut_lineage(state.select("dump_file", "_at").distinct().join(at, ["dump_file", "_at"], "left_anti"))
    if loose.isEmpty():
        return state
    later = (
        loose.join(at.withColumnRenamed("_at", "_later"), "dump_file")
        .where(F.col("_later") > F.col("_at"))
        .groupBy("dump_file", "_at")
        .agg(F.min("_later").alias("_later"))
    )
    return state.join(later, ["dump_file", "_at"], "left").withColumn("_at", F.coalesce("_later", "_at")).drop("_later")


def _union_all(frames: list[DataFrame]) -> DataFrame | None:
    if not frames:
        return None
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def _boundary(chunks: DataFrame, tags: tuple[str, str] = PAGE_TAGS) -> DataFrame:
    """Per chunk at a block boundary: its open tail and the head a tail may continue into."""
    return boundary_rows(chunks, tags).dropDuplicates(["dump_file", "byte_offset"])


def boundary_rows(chunks: DataFrame, tags: tuple[str, str] = PAGE_TAGS) -> DataFrame:
    """:func:`_boundary` before repeated chunks are removed (a pure projection and filter)."""
    rows = chunks.select("dump_file", "byte_offset", boundary_of(F.col("xml"), F.col("byte_offset"), tags).alias("_boundary"))
    return rows.select("dump_file", "byte_offset", "_boundary.*").where(F.col("carry").isNotNull() | F.col("piece").isNotNull())


def boundary_of(xml: Column, offset: Column, tags: tuple[str, str] = PAGE_TAGS) -> Column:
    """``next_offset, carry, carry_offset, piece, whole`` of a chunk, for stitching blocks across chunks.

    The chunk is split at its tags once for all five fields.
    """

    def fields(segs: Column) -> Column:
        carry, carry_offset = _carry(xml, offset, tags, segs)
        whole = F.size(segs) == 1
        # A chunk can continue an earlier tail only if it has no tag at all or
        # its text before the first tag holds the last character of an end tag.
        piece = F.when(whole, xml).when(
            F.element_at(segs, 1).contains(tags[1][-1]), F.concat(F.element_at(segs, 1), F.lit(tags[0]))
        )
        return F.struct(
            (offset + F.octet_length(xml)).alias("next_offset"),
            carry.alias("carry"),
            carry_offset.alias("carry_offset"),
            piece.alias("piece"),
            whole.alias("whole"),
        )

    return let(_tag_split(xml, tags), fields)


def stitch(boundary: DataFrame, keys: DataFrame | None = None) -> DataFrame | None:
    """Page blocks ``(dump_file, byte_offset, record)`` that cross chunks, from distinct boundary rows and all chunk keys."""
    spark = boundary.sparkSession
    blocks, _ = _stitch_spanning(cut_lineage(boundary, spark), spark, keys)
    return blocks


def page_blocks(chunks: DataFrame, spanning: bool = True, tags: tuple[str, str] = PAGE_TAGS) -> DataFrame:
    """Page blocks of a chunk table, one row per block per chunk row.

    Repeated chunk rows give repeated block rows with the same
    ``(dump_file, byte_offset)``; callers remove them at the narrowest point
    they can (see :func:`read_tagged_records`).  Blocks that lie inside one
    chunk -- the normal case -- are found map-side with no shuffle.  With
    ``spanning``, blocks cut across chunk boundaries are stitched too; that
    costs one extra narrow scan and touches only the chunks at such boundaries.
    """
    base = chunks.select("dump_file", "byte_offset", "xml")
    local = _complete_blocks(base, "xml", "byte_offset", tags=tags)
    if not spanning:
        return local
    spark = chunks.sparkSession
    spanning_blocks, _ = _stitch_spanning(cut_lineage(_boundary(base, tags), spark), spark, base.select(*BLOCK_KEY), tags)
    if spanning_blocks is None:
        return local
    return local.unionByName(spanning_blocks)


def cut_off_blocks(chunks: DataFrame) -> DataFrame:
    """``(dump_file, byte_offset, record)`` of each ``<page>`` whose file ends before its ``</page>``.

    ``record`` is the block's text up to the end of the file.
    """
    spark = chunks.sparkSession
    base = chunks.select("dump_file", "byte_offset", "xml")
    _, dangling = _stitch_spanning(cut_lineage(_boundary(base), spark), spark, base.select(*BLOCK_KEY))
    unclosed = _unclosed_before_the_last(base)
    if dangling is not None:
        starts = base.select("dump_file", F.col("byte_offset").alias("_at"))
        unclosed = unclosed.unionByName(
            dangling.where(F.col("carry").startswith(PAGE_START))
            .join(starts, ["dump_file", "_at"], "left_anti")
            .select("dump_file", F.col("carry_offset").alias("byte_offset"), F.col("carry").alias("record"))
        )
    return unclosed.dropDuplicates(["dump_file", "byte_offset"])


def _unclosed_before_the_last(chunks: DataFrame) -> DataFrame:
    """Blocks that another ``<page>`` follows and that no ``</page>`` follows in their file."""
    segs = _tag_split(F.col("xml"))
    ends = F.transform(segs, lambda s, i: F.when(s.contains(PAGE_END), i).otherwise(-1))
    # Only the segments after a chunk's last end tag can be unclosed; mostly there are none.
    tail = F.slice(segs, F.greatest(F.array_max(ends), F.lit(0)) + 2, F.size(segs))
    sizes = F.transform(tail, lambda s: F.octet_length(s).cast("bigint"))
    closed = (
        chunks.where(F.col("xml").contains(PAGE_END)).groupBy("dump_file").agg(F.max("byte_offset").alias("_last_end"))
    )
    open_blocks = chunks.select(
        "dump_file",
        F.col("byte_offset").alias("_chunk"),
        (F.col("byte_offset") + F.octet_length("xml") - _sum(sizes) - F.size(tail) * len(PAGE_START)).alias("_from"),
        F.posexplode(F.arrays_zip(tail.alias("seg"), _segment_starts(sizes, len(PAGE_START)).alias("start"))).alias("_pos", "_block"),
    )
    return (
        open_blocks.join(closed, "dump_file", "left")
        .where(F.col("_last_end").isNull() | (F.col("_last_end") <= F.col("_chunk")))
        .select(
            "dump_file",
            (F.col("_from") + F.col("_block.start")).alias("byte_offset"),
            F.concat(F.lit(PAGE_START), F.col("_block.seg")).alias("record"),
        )
    )


# Repeated chunk keys up to this many are broadcast to split off the repeated
# chunks; beyond it, blocks are de-duplicated by a shuffle of the blocks.
BROADCAST_REPEATS_MAX_ROWS = 2_000_000


def distinct_chunks(chunks: DataFrame) -> DataFrame:
    """The chunk table with each ``(dump_file, byte_offset)`` once.

    Only the keys of all chunks are shuffled, to find the repeated ones; when
    there are few (the usual case) they are broadcast, chunks seen once pass
    through map-side, and only the repeated chunks' texts are shuffled to drop
    their copies.  With many repeated keys the whole table is de-duplicated.
    """
    base = chunks.select("dump_file", "byte_offset", "xml")
    repeated = (
        base.groupBy(*BLOCK_KEY).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select(*BLOCK_KEY)
    )
    repeated = repeated.persist(StorageLevel.MEMORY_AND_DISK)
    if repeated.count() > BROADCAST_REPEATS_MAX_ROWS:
        return base.dropDuplicates(BLOCK_KEY)
    keys = F.broadcast(repeated)
    once = base.join(keys, BLOCK_KEY, "left_anti")
    again = base.join(keys, BLOCK_KEY, "left_semi").dropDuplicates(BLOCK_KEY)
    return once.unionByName(again)


def read_tagged_records(chunks: DataFrame, spanning: bool = True, tags: tuple[str, str] = PAGE_TAGS) -> DataFrame:
    """One row per distinct block between ``tags``: ``(dump_file, byte_offset, record)``."""
    return page_blocks(distinct_chunks(chunks), spanning, tags)


def read_dump_files(spark: SparkSession, path: str | list[str], tags: tuple[str, str] = PAGE_TAGS) -> DataFrame:
    """Page blocks of dump files, splittable and compression-aware.

    The text scan cuts the input at every ``<page>`` tag, so each record
    belongs to the file split where its start tag lies: large files split
    across tasks without losing or doubling a block, and ``.gz`` / ``.bz2``
    files are decoded by their codecs.  The header before the first tag and a
    cut-off last block carry no ``</page>`` and are dropped.  File scans have
    no byte offsets, so ``byte_offset`` is null.
    """
    start, end = tags
    raw = spark.read.option("lineSep", start).text(path)
    return raw.where(F.col("value").contains(end)).select(
        F.col("_metadata.file_name").alias("dump_file"),
        F.lit(None).cast("bigint").alias("byte_offset"),
        F.concat(F.lit(start), F.substring_index("value", end, 1), F.lit(end)).alias("record"),
    )


def read_chunk_table(spark: SparkSession, path: str) -> DataFrame:
    """The chunk table ``(dump_file, byte_offset, ingested_at, xml)`` from Parquet."""
    return spark.read.parquet(path)


__all__ = [
    "BLOCK_KEY",
    "page_blocks",
    "read_tagged_records",
    "cut_off_blocks",
    "boundary_of",
    "stitch",
    "read_dump_files",
    "read_chunk_table",
]
