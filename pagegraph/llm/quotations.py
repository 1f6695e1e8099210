"""Conversations rebuilt from messages that quote each other.

Lines that start with ``>`` are quoted; the number of signs is the depth, and
the text of the deeper levels is older.  Every quoted passage and every
passage that a message wrote itself is normalised (letters and digits only,
lower case) and hashed.  A message replies to the latest earlier message whose
own passage it quotes at the lowest depth, and of several that wrote the same
to the latest one whose own quote beside it agrees too, if there is one.
Conversations follow these links, and their messages are put in reply order
without the quotes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagegraph.lineage import cut_lineage
from pagegraph.operators.components import connected_components
from pagegraph.operators.ordering import positions

_MARKS = r"^((?:[ \t]*>)+)[ \t]?"


def passages(text: Column) -> Column:
    """Runs of lines of one quote depth, in order: array of (depth, text). Null counts as empty.

    Blank lines between quoted lines part their passages; depth 0 is the message's own text.
    """
    lines = F.transform(
        F.split(F.coalesce(text, F.lit("")), "\r?\n"),
        lambda line: F.struct(
            F.length(F.regexp_replace(F.regexp_extract(line, _MARKS, 1), "[^>]", "")).alias("depth"),
            F.regexp_replace(line, _MARKS, "").alias("text"),
        ),
    )
    # Each run is closed when the depth changes; the open run travels with the finished ones.
    empty = "CAST(array() AS array<struct<depth: int, text: string>>)"
    closed = F.aggregate(
        lines,
        F.struct(F.expr(empty).alias("done"), F.lit(-1).alias("depth"), F.expr("CAST(array() AS array<string>)").alias("open")),
        lambda state, line: F.when(
            state["depth"] == line["depth"],
            F.struct(
                state["done"].alias("done"), state["depth"].alias("depth"),
                F.concat(state["open"], F.array(line["text"])).alias("open"),
            ),
        ).otherwise(
            F.struct(
                F.concat(state["done"], _close(state)).alias("done"), line["depth"].alias("depth"),
                F.array(line["text"]).alias("open"),
            )
        ),
        lambda state: F.concat(state["done"], _close(state)),
    )
    return F.filter(closed, lambda p: F.trim(p["text"]) != "")


def _close(state: Column) -> Column:
    return F.array(F.struct(state["depth"].alias("depth"), F.array_join(state["open"], "\n").alias("text")))


def normalised(text: Column) -> Column:
    """Letters and digits of a passage in lower case, so that rewrapped quotes still match."""
    return F.lower(F.regexp_replace(text, r"[^\p{L}\p{N}]+", ""))


def _searches(passages: Column) -> Column:
    """What each passage is looked up by: array of (depth, size, agrees, search).

    A passage is looked up by itself, and with the next older passage beside it if there is one.
    """
    sized = F.transform(passages, lambda p: F.struct(p["depth"].alias("depth"), normalised(p["text"]).alias("text")))
    marks = F.filter(
        F.transform(
            sized,
            lambda p: F.struct(p["depth"].alias("depth"), F.length(p["text"]).alias("size"), F.xxhash64(p["text"]).alias("key")),
        ),
        lambda m: m["size"] > 0,
    )

    def looked_up(all_marks: Column) -> Column:
        def both(m: Column, i: Column) -> Column:
            beside = lambda j: F.when(F.get(all_marks, j)["depth"] == m["depth"] + 1, F.get(all_marks, j)["key"])
            older = F.coalesce(beside(i - 1), beside(i + 1))
            row = lambda agrees, search: F.struct(
                m["depth"].alias("depth"), m["size"].alias("size"), F.lit(agrees).alias("agrees"), search.alias("search")
            )
            alone = row(0, F.xxhash64(m["key"], m["size"]))
            return F.when(older.isNull(), F.array(alone)).otherwise(F.array(alone, row(1, F.xxhash64(m["key"], m["size"], older))))

        return F.flatten(F.transform(all_marks, both))

    return F.transform(F.array(marks), looked_up)[0]


def _latest_writers(pieces: DataFrame) -> DataFrame:
    """Quoted ``pieces`` with ``writer``, the (time, id) of the latest earlier message that wrote the same.

    All pieces are dealt out by ranges of search and time, so a passage that
    very many messages wrote spans many tasks.  Each range finds the writers
    within it; the last writer of the ranges before comes from a table of at
    most two rows per range.
    """
    # At one time and id the quote comes first: no message replies to itself.
    order = ["time", "id", "writes"]
    ranged = cut_lineage(
        pieces.withColumn("writes", F.col("depth") == 0)
        .repartitionByRange("search", *order)
        .withColumn("range", F.spark_partition_id())
    )
    own = F.when(F.col("writes"), F.struct("time", "id"))
    before = lambda *keys: Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    edges = ranged.groupBy("range").agg(F.array_distinct(F.array(F.min("search"), F.max("search"))).alias("ends"))
    carried = cut_lineage(
        ranged.join(F.broadcast(edges.select("range", F.explode("ends").alias("search"))), ["range", "search"])
        .groupBy("range", "search")
        .agg(F.max(own).alias("last"))
        .select("range", "search", F.max("last").over(before("search").orderBy("range")).alias("carried"))
        .where("carried IS NOT NULL")
    )
    return (
        ranged.withColumn("near", F.max(own).over(before("range", "search").orderBy(*order)))
        .where(~F.col("writes"))
        .join(F.broadcast(carried), ["range", "search"], "left")
        .withColumn("writer", F.coalesce("near", "carried"))
        .where("writer IS NOT NULL")
    )


def link_quotations(
    messages: DataFrame, id_col: str = "message_id", time_col: str = "sent_at", text_col: str = "text"
) -> DataFrame:
    """``<id_col>, conversation_id, parent_id, depth, position, text`` of every message.

    ``text`` holds what the message wrote itself.  ``parent_id`` is null for
    messages that quote nothing known; ``position`` orders a conversation by
    time and id.  Ids must not be null: such rows are left out, as nothing can
    refer to them.  Of several rows with one id the smallest in order of time and text counts.
    """
    rows = (
        messages.where(F.col(id_col).isNotNull())
        .groupBy(F.col(id_col).alias("id"))
        .agg(F.min(F.struct(F.col(time_col).alias("time"), F.col(text_col).alias("text"))).alias("row"))
        .select("id", "row.time", passages(F.col("row.text")).alias("passages"))
    )
    rows = cut_lineage(rows)
    pieces = rows.select("id", "time", F.explode(_searches(F.col("passages"))).alias("p")).select("id", "time", "p.*")
    parents = cut_lineage(
        _latest_writers(pieces)
        .groupBy("id")
        .agg(F.max(F.struct((-F.col("depth")).alias("depth"), "agrees", "size", "writer")).alias("best"))
        .select("id", F.col("best.writer.id").alias("parent"))
    )
    threads = connected_components(parents.select(F.col("id").alias("a"), F.col("parent").alias("b")))
    # Depth by pointer jumping: each pass doubles the distance to the known ancestor.
    depths = cut_lineage(parents.select("id", "parent", F.lit(1).alias("depth")))
    while True:
        above = depths.select(F.col("id").alias("parent"), F.col("parent").alias("next"), F.col("depth").alias("more"))
        step = cut_lineage(
            depths.join(above, "parent", "left").select(
                "id", F.col("next").alias("parent"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth")
            )
        )
        depths = step
        if step.where("parent IS NOT NULL").isEmpty():
            break
    own = F.array_join(F.transform(F.filter("passages", lambda p: p["depth"] == 0), lambda p: F.trim(p["text"])), "\n")
    linked = (
        rows.select("id", "time", own.alias("text"))
        .join(parents, "id", "left")
        .join(threads.select(F.col("node").alias("id"), "component"), "id", "left")
        .join(depths.select("id", "depth"), "id", "left")
        .select(
            "id", "time", F.coalesce("component", "id").alias("conversation_id"), F.col("parent").alias("parent_id"),
            F.coalesce("depth", F.lit(0)).alias("depth"), "text",
        )
    )
    return positions(linked, ["conversation_id"], [F.col("time"), F.col("id")]).select(
        F.col("id").alias(id_col), "conversation_id", "parent_id", "depth", "position", F.col("time").alias(time_col), "text"
    )
