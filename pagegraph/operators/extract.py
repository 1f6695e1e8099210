"""From page blocks to pages and link mentions.

Each function takes page blocks ``(dump_file, byte_offset, record)`` -- from
:mod:`pagegraph.sources.dump` -- and works row by row, so none of them
shuffles.  Blocks may repeat when the chunk table repeats a chunk; the
``dump_file``/``byte_offset`` key travels with every row so that callers can
drop repeats on narrow rows instead of on whole page texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagegraph.functions.text import (
    REVISION_START,
    count_of,
    first_revision_text,
    let,
    link_markups,
    link_target,
    normalize_title,
    page_body,
    page_title,
)

BLOCK_KEY = ["dump_file", "byte_offset"]
MENTION_KEY = ["dump_file", "byte_offset", "pos"]


def extract_titles(blocks: DataFrame, strict: bool = True) -> DataFrame:
    """``(dump_file, byte_offset, title)``: each block's title exactly as written."""
    return blocks.select(*BLOCK_KEY, page_title("record", strict).alias("title"))


def extract_bodies(blocks: DataFrame) -> DataFrame:
    """``(dump_file, byte_offset, body)``: the first revision text of each block."""
    return blocks.select(*BLOCK_KEY, page_body("record").alias("body"))


def pages(blocks: DataFrame, strict: bool = True) -> DataFrame:
    """``(dump_file, byte_offset, raw_title, title, body)`` with ``title`` normalized."""
    return blocks.select(
        *BLOCK_KEY,
        page_title("record", strict).alias("raw_title"),
        page_body("record").alias("body"),
    ).withColumn("title", normalize_title("raw_title"))


def mentions(blocks: DataFrame, strict: bool = True) -> DataFrame:
    """Every non-empty ``[[X]]`` of every body, one row per match.

    Columns: ``dump_file, byte_offset, pos`` (the block key plus the match's
    place in the body), ``src`` (the normalized page title), ``markup`` (X),
    ``dst`` (X up to its first pipe, normalized) and ``piped``.
    """
    pg = pages(blocks, strict)
    return (
        pg.select(*BLOCK_KEY, "title", F.posexplode(link_markups("body")).alias("pos", "markup"))
        .where(F.col("markup") != "")
        .select(
            *MENTION_KEY,
            F.col("title").alias("src"),
            "markup",
            normalize_title(link_target("markup")).alias("dst"),
            F.col("markup").contains("|").alias("piped"),
        )
    )


def distinct_mentions(blocks: DataFrame, strict: bool = True) -> DataFrame:
    """:func:`mentions` with repeats of the same block (repeated chunks) removed.

    The de-duplication runs on the narrow mention rows keyed by block and
    position, never on the page texts.
    """
    return mentions(blocks, strict).dropDuplicates(MENTION_KEY)


def extract_links(blocks: DataFrame) -> DataFrame:
    """``(src, markup)``: one row per mention of each distinct block."""
    return distinct_mentions(blocks).select("src", "markup")


def link_targets(blocks: DataFrame) -> DataFrame:
    """``(src, dst)`` with dst the raw markup up to its first pipe; src normalized."""
    return distinct_mentions(blocks).select("src", link_target("markup").alias("dst"))


def normalize_titles(blocks: DataFrame) -> DataFrame:
    """``(src, dst)`` with every space of both turned into ``_``."""
    return distinct_mentions(blocks).select("src", "dst")


def drop_self_links(mention_pairs: DataFrame) -> DataFrame:
    """Keep rows whose ``dst`` differs from ``src`` byte for byte; repeats stay."""
    return mention_pairs.where(F.col("src") != F.col("dst"))


def revision_stats(blocks: DataFrame) -> DataFrame:
    """``(dump_file, byte_offset, title, revisions, text_bytes)`` of each distinct block.

    ``text_bytes`` is the length of the first revision's text in UTF-8, 0 when it
    has none; a block without a title has a null one.  Repeats are removed
    after the texts have been measured.
    """
    measure = lambda record: F.struct(
        page_title(record, strict=False).alias("title"),
        count_of(record, REVISION_START).alias("revisions"),
        F.coalesce(F.octet_length(first_revision_text(record)), F.lit(0)).cast("bigint").alias("text_bytes"),
    )
    return (
        blocks.select(*BLOCK_KEY, let(F.col("record"), measure).alias("_measured"))
        .dropDuplicates(BLOCK_KEY)
        .select(*BLOCK_KEY, "_measured.*")
    )


def page_titles(blocks: DataFrame, strict: bool = True) -> DataFrame:
    """``title``: one row per distinct normalized page title (the vertices)."""
    return pages(blocks, strict).select("title").distinct()
