"""Mixing sources to target weights by pivotal dependent rounding.

A source's target over its size says how many copies of each of its documents
the mix takes on average, mostly a fraction.  Documents meet in pairs: words
move at random from one to the other, fairly, until one of the two is taken
whole or left out; the other meets the next document.  The documents left over
from small groups meet again in larger ones, a reduction tree over tasks, until
each source has one left, which is taken in part.  So a source's words match
its target to within one word, and each document is taken as often as its share
says on average.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagegraph.lineage import cut_lineage
from pagegraph.llm.components import sent_if_small
from pagegraph.operators.ordering import positions

#: Most copies of a document that a mix takes.
MOST_COPIES = 3
#: Documents that meet in one group of the reduction tree, on average.
GROUP = 32
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, most_copies: int = MOST_COPIES) -> DataFrame:
    """``source, source_size, target`` from ``source, size`` rows.

    Sources in order of code points, null last, weigh 1, 2, 3 and so on in
    turn.  Targets share the sum of all sizes by weight; no target exceeds
    ``most_copies`` times its source's size, and the excess is shared again.
    """
    totals = cut_lineage(sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
    placed = positions(totals, [], [F.col("source").isNull(), F.col("source")])
    weighed = cut_lineage(
        placed.select("source", "source_size", ((F.col("position") - 1) % 3 + 1).alias("weight"))
    )
    cap = F.col("source_size") * most_copies
    level, held = 0.0, -1
    while True:
        # A source whose share at the present level exceeds its cap is held at the cap.
        full = F.col("weight") * level > cap
        row = weighed.agg(
            F.sum("source_size").alias("all"),
            F.sum(F.when(full, cap).otherwise(0)).alias("capped"),
            F.sum(F.when(full, 0).otherwise(F.col("weight"))).alias("weights"),
            F.count(F.when(full, 1)).alias("held"),
        ).first()
        if not row["all"] or row["held"] == held or not row["weights"]:
            break
        held, level = row["held"], (row["all"] - row["capped"]) / row["weights"]
    return weighed.select("source", "source_size", F.least(F.col("weight") * F.lit(level), cap.cast("double")).alias("target"))


def _meet(state: Column, other: Column) -> Column:
    """The open document of ``state`` meets ``other``; what is settled joins ``done``."""
    up = F.least(state["open"]["size"] - state["open"]["words"], other["words"])
    down = F.least(state["open"]["words"], other["size"] - other["words"])
    # A fair draw that depends on the two documents alone, so that reruns agree.
    draw = F.pmod(F.xxhash64(state["open"]["draw"], other["draw"]), F.lit(1 << 40)) / float(1 << 40)
    move = F.when(draw * (up + down) < down, up).otherwise(-down)
    settled = lambda d: (d["words"] < 1e-6) | (d["size"] - d["words"] < 1e-6)
    moved = lambda d, words: d.withField("words", words)
    none = F.filter(state["done"], lambda _: F.lit(False))
    nobody = F.when(F.lit(False), other)
    pair = lambda m: F.struct(
        moved(state["open"], state["open"]["words"] + m).alias("a"), moved(other, other["words"] - m).alias("b")
    )
    result = lambda p: F.struct(
        F.when(~settled(p["a"]), p["a"]).when(~settled(p["b"]), p["b"]).otherwise(nobody).alias("open"),
        F.concat(
            state["done"],
            F.when(settled(p["a"]), F.array(p["a"])).otherwise(none),
            F.when(settled(p["b"]), F.array(p["b"])).otherwise(none),
        ).alias("done"),
    )
    met = F.transform(F.transform(F.array(move), pair), result)[0]
    return F.when(state["open"].isNull(), F.struct(other.alias("open"), state["done"].alias("done"))).otherwise(met)


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    most_copies: int = MOST_COPIES,
    group: int = GROUP,
) -> DataFrame:
    """Words that a mix takes of every document: ``<id_col>, size, source_size, target, taken``.

    ``size`` counts the words of the text (null: none), ``source_size`` and
    ``target`` belong to the document's source, and ``taken`` counts repeats.
    """
    sizes = cut_lineage(
        docs.select(
            F.col(id_col).alias("id"), F.col(source_col).alias("source"),
            F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        )
    )
    targets = cut_lineage(source_targets(sizes, most_copies))
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    matched = sizes.alias("d").join(
        sent_if_small(targets).alias("t"), F.col("d.source").eqNullSafe(F.col("t.source"))
    )
    rows = cut_lineage(
        matched.select("id", "d.source", "size", "source_size", "target", share.alias("share"))
        .withColumn("whole", F.floor(F.col("share") + 1e-9) * F.col("size"))
        .withColumn("words", F.greatest(F.col("share") * F.col("size") - F.col("whole"), F.lit(0.0)))
        .withColumn("draw", F.xxhash64("id", "source", "size"))
    )
    document = F.struct("draw", "id", "source", "source_size", "target", "whole", F.col("size").cast("double").alias("size"), "words")
    open_rows = rows.where("words > 1e-6").select(document.alias("d"))
    result = lambda df: df.select(
        F.col("d.id").alias(id_col), F.col("d.size").cast("long").alias("size"), F.col("d.source_size").alias("source_size"),
        F.col("d.target").alias("target"), (F.col("d.whole") + F.round("d.words")).cast("long").alias("taken"),
    )
    parts = [result(rows.where("NOT words > 1e-6").select(document.alias("d")))]
    groups = max(1, -(-sizes.count() // group))
    while True:
        start = F.struct(
            F.when(F.lit(False), F.col("all")[0]).alias("open"), F.filter("all", lambda _: F.lit(False)).alias("done")
        )
        met = cut_lineage(
            # One key of both parts: rows dealt out by source alone would put a whole source in one task.
            open_rows.groupBy(F.struct(F.col("d.source"), F.pmod("d.draw", F.lit(groups)).alias("group")).alias("key"))
            .agg(F.sort_array(F.collect_list("d")).alias("all"))
            .select(F.aggregate("all", start, _meet).alias("met"))
        )
        parts.append(result(met.select(F.explode("met.done").alias("d"))))
        open_rows = met.where("met.open IS NOT NULL").select(F.col("met.open").alias("d"))
        if groups == 1:
            parts.append(result(open_rows))
            break
        groups = -(-groups // group)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """The mix itself: ``docs`` with each row as often as the mix takes it, columns as they were.

    Documents are taken whole: the last one of a source counts if the mix takes
    at least half of its words.  Documents without words are left out.  Rows
    are told apart by all their columns, so ids may be null or shared; of rows
    equal in all columns the mix takes as many as of all of them together.
    """
    keyed = docs.withColumn("_row", F.xxhash64(*docs.columns))
    copies = cut_lineage(
        mix_sources(keyed, "_row", source_col, text_col)
        .groupBy(F.col("_row"))
        .agg(
            F.sum(F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size"))).otherwise(0)).cast("int").alias("_copies"),
            F.count(F.lit(1)).alias("_rows"),
        )
        .where("_copies > 0")
    )
    single = keyed.join(sent_if_small(copies.where("_rows = 1")), "_row")
    repeated = copies.where("_rows > 1")
    if not repeated.isEmpty():
        single = single.unionByName(keyed.join(sent_if_small(repeated), "_row").dropDuplicates(["_row"]))
    return single.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*docs.columns)
