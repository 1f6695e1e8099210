"""Phrases of up to four words that occur often, and how firmly their words stick together.

Phrases grow by set-oriented joins.  A relation of occurrences is kept in the
order of pieces and places.  Merging it with itself on adjacent places of a
piece gives the occurrences of groups that are one word longer; they are
grouped and counted, and only occurrences of frequent groups make up the next
relation.  A group can be frequent only if both groups it was merged from are.

Words are told apart by their letters and longer groups by the ids of their two
parts, so no two groups are ever mixed up.  All relations are written to the
shared checkpoint folder; a block of some texts stays one row there, so
merging moves no occurrence to another task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagegraph.lineage import written_table

#: A table of groups of at most so many bytes is sent to every task; larger ones are joined by a shuffle.
SENT_BYTES = 48 << 20
#: Each language's phrases are ranked in so many parts first.
RANK_PARTS = 64

#: What ends a piece, and a pattern that finds words and piece ends.
PIECE_ENDS = list(".,;:!?\n\x0b\x0c\r")
WORD_OR_END = "[^ \t{0}]+|[{0}]".format("".join(PIECE_ENDS))
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _word_places(docs: DataFrame) -> DataFrame:
    """``lang, word, block, place`` of every word and piece end, as written; a text is a block.

    Piece ends take up places, so words of different pieces are never adjacent.
    """
    # The ids are given before the texts are cut, so that each text has one.
    blocks = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.monotonically_increasing_id().alias("block"), "text")
    return blocks.select(
        "lang",
        "block",
        F.posexplode(F.regexp_extract_all("text", F.lit(WORD_OR_END), F.lit(0))).alias("place", "word"),
    )


def _in_blocks(batches):
    """One row ``block, places, groups`` per block, from rows in ascending order of block and place."""

    def rows(parts):
        blocks, places, groups = (np.concatenate([np.asarray(p.column(name)) for p in parts]) for name in ("block", "place", "group"))
        first = np.concatenate([[0], np.flatnonzero(np.diff(blocks)) + 1])
        ends = pa.array(np.append(first, len(blocks)).astype(np.int32))
        lists = [pa.ListArray.from_arrays(ends, pa.array(column)) for column in (places, groups)]
        return pa.RecordBatch.from_arrays([pa.array(blocks[first]), *lists], names=["block", "places", "groups"])

    pending, last = [], None
    for batch in batches:
        if len(batch) == 0:
            continue
        blocks = np.asarray(batch.column("block"))
        if pending and blocks[0] != last:
            yield rows(pending)
            pending = []
        last = blocks[-1]
        # The last block may go on in the next batch.
        open_from = int(np.searchsorted(blocks, last))
        if open_from:
            yield rows([*pending, batch.slice(0, open_from)])
            pending = []
        pending.append(batch.slice(open_from))
    if pending:
        yield rows(pending)


def _merge_adjacent(relation: DataFrame) -> DataFrame:
    """``block, place, left, right``: groups at adjacent places of a piece.

    The places of a row ascend, so the only partner of an occurrence is the next one.
    """
    following = lambda column: F.slice(column, F.lit(2), F.size(column))
    pairs = relation.select(
        "block", "places", "groups", following(F.col("places")).alias("next_places"), following(F.col("groups")).alias("next_groups")
    )
    return (
        pairs.select("block", F.inline(F.arrays_zip("places", "groups", "next_places", "next_groups")))
        .where(F.col("next_places") == F.col("places") + 1)
        .select("block", F.col("places").alias("place"), F.col("groups").alias("left"), F.col("next_groups").alias("right"))
    )


def _frequent_occurrences(occurrences: DataFrame, groups: DataFrame, key: list[str], row_bytes: Column) -> DataFrame:
    """The relation of those ``occurrences`` whose ``key`` is in ``groups``, written in order."""
    groups = groups.select(*key, "group")
    if (groups.agg(F.sum(row_bytes)).first()[0] or 0) <= SENT_BYTES:
        # Occurrences stay in their tasks and in their order.
        found = occurrences.join(F.broadcast(groups), key)
    else:
        found = occurrences.join(groups, key).repartition("block").sortWithinPartitions("block", "place")
    return written_table(
        found.select("block", "place", "group").mapInArrow(_in_blocks, "block long, places array<int>, groups array<long>")
    )


def frequent_phrases(docs: DataFrame, least: int = 30, longest: int = 4) -> tuple[DataFrame, DataFrame]:
    """Phrases of 1 to ``longest`` words with at least ``least`` occurrences, and the number of words of each language.

    ``docs`` has columns ``lang`` and ``text``.  Letters A to Z are folded;
    ``.,;:!?`` and line ends cut a text into pieces, blanks and tabs cut a piece
    into words.  Languages are counted apart; a null one is called ``und``, a
    null text counts as empty, and repeated rows count again.

    The first table has columns ``group, lang, words, a`` (occurrences), ``heads,
    tails`` (occurrences of the first 1, 2, ... words, and of the words after
    them) and ``longer`` (most occurrences of a phrase one word longer that holds
    it); the second ``lang, n``.
    """
    occurrences = _word_places(docs)
    # Letters are folded once for each spelling, not in every place.
    spellings = written_table(
        occurrences.groupBy("lang", "word").agg(F.count(F.lit(1)).alias("a"))
        .where(~F.col("word").isin(PIECE_ENDS))
        .withColumn("folded", F.translate("word", CAPITALS, CAPITALS.lower()))
    )
    sizes = spellings.groupBy("lang").agg(F.sum("a").alias("n"))
    none = F.array().cast("array<long>")
    level = written_table(
        spellings.groupBy("lang", "folded").agg(F.sum("a").alias("a")).where(F.col("a") >= least).select(
            F.monotonically_increasing_id().alias("group"), "lang", F.array("folded").alias("words"), "a",
            none.alias("heads"), none.alias("tails"),
        )
    )
    levels = []
    key, row_bytes = ["lang", "word"], F.octet_length("word") + 64
    named = written_table(
        spellings.join(level.select("lang", F.col("words")[0].alias("folded"), "group"), ["lang", "folded"]).select(*key, "group")
    )
    for _ in range(longest - 1):
        relation = _frequent_occurrences(occurrences, named, key, row_bytes)
        occurrences = _merge_adjacent(relation)
        key, row_bytes = ["left", "right"], F.lit(64)
        pairs = occurrences.groupBy(*key).agg(F.count(F.lit(1)).alias("a")).where(F.col("a") >= least)
        named = written_table(pairs.withColumn("group", F.monotonically_increasing_id()))
        part = lambda side: level.select(F.col("group").alias(side), F.struct("lang", "words", "a", "heads", "tails").alias(f"{side}_part"))
        grown = written_table(
            named.join(part("left"), "left").join(part("right"), "right").select(
                "group", "left_part.lang",
                F.concat("left_part.words", F.slice("right_part.words", -1, 1)).alias("words"), "a",
                F.concat("left_part.heads", F.array("left_part.a")).alias("heads"),
                F.concat(F.array("right_part.a"), "right_part.tails").alias("tails"),
            )
        )
        holders = named.select(F.explode(F.array("left", "right")).alias("group"), "a").groupBy("group").agg(F.max("a").alias("longer"))
        levels.append(level.join(holders, "group", "left"))
        level = grown
    levels.append(level.withColumn("longer", F.lit(None).cast("long")))
    phrases = levels[0]
    for more in levels[1:]:
        phrases = phrases.unionByName(more)
    return phrases, sizes


def phrase_scores(phrases: DataFrame) -> DataFrame:
    """``lang, phrase, a, l, r, score`` of phrases of two words or more.

    ``score`` is how often the phrase occurs, in millionths of the mean of its
    two parts ``l`` and ``r``, at the cut where that is lowest (the first such
    cut).  A phrase that is mostly, in 80 of 100 places, part of a longer one
    is left out.
    """
    # Decimals hold the products of any counts.
    cuts = F.expr(
        """transform(sequence(1, size(heads)), k -> struct(
            (cast(a as decimal(20, 0)) * 2000000) div cast(heads[k - 1] + tails[k - 1] as decimal(20, 0)) as score,
            k as k, heads[k - 1] as l, tails[k - 1] as r))"""
    )
    absorbed = F.expr("cast(longer as decimal(20, 0)) * 100 >= cast(a as decimal(20, 0)) * 80")
    return (
        phrases.where((F.size("words") > 1) & ~F.coalesce(absorbed, F.lit(False)))
        .select("lang", F.array_join("words", " ").alias("phrase"), "a", F.array_min(cuts).alias("cut"))
        .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    )


def best_phrases(scored: DataFrame, top: int = 2000) -> DataFrame:
    """The first ``top`` phrases of each language with their ``rank``: highest score, then most occurrences, then phrase."""
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # A language may have any number of phrases, so parts of it are cut down first.
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANK_PARTS))
    first = scored.withColumn("_part", part).withColumn(
        "_rank", F.row_number().over(Window.partitionBy("lang", "_part").orderBy(*order))
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")
    return first.where(F.col("_rank") <= top).drop("_part", "_rank").withColumn("rank", rank).where(F.col("rank") <= top)
