"""Lines that repeat across documents, up to a few edited characters.

A segment-partition join finds them.  A line is cut into one segment more than
the edits allowed, so at least one segment of it stands unchanged in any line
within that distance.  Every line looks for the segments of lines of its own
length and of slightly shorter ones, at the few places where they can stand.
Lines that share a segment are compared by a banded edit distance whose column
is held in the bits of two numbers.  Short lines may differ by fewer edits, the
shortest by none, so that they do not match loosely; blank lines never count as
repeats.  Only built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagegraph.lineage import cut_lineage, packed_state, written_table
from pagegraph.llm.components import bucket_classes, sent_if_small

MOST_EDITS = 2
#: Two lines may differ by one edit for each so many characters of the shorter one, up to the most edits.
CHARS_PER_EDIT = 20
NOT_BLANK = r"[^\s\p{Z}]"


def _edits_allowed(size: Column, most: int) -> Column:
    """Edits by which a line of ``size`` characters may differ from a line that is no shorter."""
    return F.least(F.lit(most), F.floor(size / CHARS_PER_EDIT).cast("int"))


def _segment_keys(line: Column, size: Column, most: int, top: int) -> tuple[list[Column], list[Column]]:
    """Hashes of the line's own segments, and of the places where segments of other lines can stand.

    They are null where the other line's length does not allow ``most`` edits of at most ``top``.
    """
    own, probes = [], []
    for shorter in range(most + 1):
        length = size - shorter
        short = F.floor(length / (most + 1)).cast("int")
        first_long = (most + 1) - (length - short * (most + 1))
        for i in range(most + 1):
            at = short * i + F.greatest(F.lit(i) - first_long, F.lit(0))
            span = short + F.when(first_long <= i, 1).otherwise(0)
            # The edits before the segment shift it by no more than i, those after it by no more than the rest.
            low, high = max(-i, shorter - (most - i)), min(i, shorter + (most - i))
            for shift in range(low, high + 1):
                key = F.xxhash64(F.lit(i), length, F.substring(line, at + shift + 1, span))
                key = F.when(_edits_allowed(length, top) == most, key)
                (own if shorter == shift == 0 else probes).append(key)
    return own, probes


def _odd_letters(text: Column) -> Column:
    """64 bits that tell which letters (by code modulo 64) occur an odd number of times."""
    letters = F.regexp_extract_all(text, F.lit("(?s)."), F.lit(0))
    bit = lambda c: F.call_function("shiftleft", F.lit(1).cast("long"), F.ascii(c) % 64)
    return F.aggregate(letters, F.lit(0).cast("long"), lambda bits, c: bits.bitwiseXOR(bit(c)))


def within_edits(a: Column, b: Column, most: int, allowed: Column | None = None) -> Column:
    """Whether two texts whose lengths differ by no more than ``most`` are within ``most`` edits.

    ``allowed`` may ask for fewer edits than ``most`` row by row.
    """
    width = 2 * most + 1
    full, top = (1 << width) - 1, 1 << (width - 1)
    left, right = (F.regexp_extract_all(x, F.lit("(?s)."), F.lit(0)) for x in (a, b))
    let = lambda value, body: F.transform(F.array(value), body)[0]
    flip = lambda x: x.bitwiseXOR(F.lit(full))
    any_of = lambda x, *more: x if not more else any_of(x.bitwiseOR(more[0]), *more[1:])

    def masks(chars: Column) -> Column:
        """For each character of ``b`` the rows of the band whose character of ``a`` is equal."""
        return F.transform(
            right,
            lambda y, j: sum(F.when(F.get(chars, j + (t - most)) == y, 1 << t).otherwise(0) for t in range(width)),
        )

    def column(state: Column, same: Column) -> Column:
        up, down = state["up"], state["down"]
        diagonal = any_of((same.bitwiseAND(up) + up).bitwiseXOR(up), same, down)

        def finish(d: Column) -> Column:
            right_up = any_of(down, flip(any_of(d, up).bitwiseAND(F.lit(full))))
            shifted = F.shiftright(d.bitwiseAND(F.lit(full)), 1)
            return F.struct(
                any_of(d.bitwiseAND(up), flip(any_of(shifted, right_up))).bitwiseAND(F.lit(full)).alias("up"),
                shifted.bitwiseAND(right_up).alias("down"),
                (state["distance"] + F.when(d.bitwiseAND(F.lit(top)) == 0, 1).otherwise(0)).alias("distance"),
            )

        return let(diagonal, finish)

    def last(state: Column) -> Column:
        """The column is known ``most`` rows below the length of ``b``; walk back to the end of ``a``."""
        extra = F.char_length(b) + most - F.char_length(a)
        beyond = F.get(F.array(*[F.lit(((1 << e) - 1) << (width - 1 - e)) for e in range(width)]), extra)
        return state["distance"] - F.bit_count(state["up"].bitwiseAND(beyond)) + F.bit_count(state["down"].bitwiseAND(beyond))

    start = F.struct(
        F.lit(full ^ ((1 << most) - 1)).alias("up"), F.lit(0).alias("down"), F.lit(most).alias("distance")
    )
    return let(left, lambda chars: F.aggregate(masks(chars), start, column, last)) <= (F.lit(most) if allowed is None else allowed)


def repeated_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    most_edits: int = MOST_EDITS,
) -> DataFrame:
    """Every line that repeats an earlier one: ``<id_col>, line, first_id, first_line``.

    Lines count from 0.  Equal lines of any length are one class, and so are
    lines within one edit for each ``CHARS_PER_EDIT`` characters, up to
    ``most_edits``, also over a chain of such lines; the first in order of id
    and line stays.  Blank lines are left out.  Rows that share an id are told
    apart by their text; rows equal in both count as one document.  Null ids
    come first.
    """
    return _repeats(docs, id_col, text_col, most_edits).drop("text_hash")


def _repeats(docs: DataFrame, id_col: str, text_col: str, most_edits: int = MOST_EDITS) -> DataFrame:
    """:func:`repeated_lines` with the ``text_hash`` of the row that holds the line."""
    split = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), F.posexplode(F.split(F.col(text_col), "\n")).alias("line", "text"))
    lines = split.withColumns({"node": F.xxhash64("text"), "size": F.char_length("text")}).where(F.col("text").rlike(NOT_BLANK))
    levels = [_segment_keys(F.col("text"), F.col("size"), most, most_edits) for most in range(1, max(most_edits, 1) + 1)]
    own, probes = ([key for level in levels for key in level[side]] for side in (0, 1))
    distinct = cut_lineage(
        # Lines too short for an edit only repeat exactly, which needs no segments.
        lines.where(F.col("size") >= CHARS_PER_EDIT)
        .withColumn("keys", F.array(*own, *probes))
        .groupBy("node", "size")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("keys").alias("keys"))
    )
    members = distinct.select("node", "size", "copies", F.posexplode("keys").alias("at", "key")).where("key IS NOT NULL").select(
        "key", "node", "size", "copies", (F.col("at") < len(own)).alias("indexed")
    )

    texts: list[DataFrame] = []

    def describe(nodes: DataFrame) -> DataFrame:
        """Fetch the texts of lines that share a segment, once for all comparisons."""
        found = lines.select("node", "text").join(sent_if_small(packed_state(nodes)), "node").dropDuplicates(["node"])
        texts.append(written_table(found.withColumn("letters", _odd_letters(F.col("text")))))
        return texts[0].select("node", F.struct(F.char_length("text").alias("chars"), "letters").alias("size"))

    def close(x: str, y: str) -> Column:
        """An edit changes the length by at most one and the letters of odd count by at most two."""
        allowed = _edits_allowed(F.least(f"{x}.chars", f"{y}.chars"), most_edits)
        changed = F.bit_count(F.col(f"{x}.letters").bitwiseXOR(F.col(f"{y}.letters")))
        return (F.abs(F.col(f"{x}.chars") - F.col(f"{y}.chars")) <= allowed) & (changed <= 2 * allowed)

    def alike(pairs: DataFrame) -> DataFrame:
        a, b = (texts[0].select(F.col("node").alias(x), F.col("text").alias(f"{x}_text")) for x in "ab")
        allowed = _edits_allowed(F.least(F.char_length("a_text"), F.char_length("b_text")), most_edits)
        near = within_edits(F.col("a_text"), F.col("b_text"), most_edits, allowed)
        return pairs.join(a, "a").join(b, "b").where(near).select("a", "b")

    classes = bucket_classes(members, alike, close, describe)
    where = lines.select("id", "text_hash", "line", "node").join(sent_if_small(classes), "node", "left").select(
        "id", "text_hash", "line", F.coalesce("component", "node").alias("component")
    )
    first = packed_state(
        where.groupBy("component")
        .agg(F.min(F.struct("id", "line", "text_hash")).alias("first"), F.count(F.lit(1)).alias("places"))
        .where("places > 1")
        .select("component", "first")
    )
    return (
        where.join(sent_if_small(first), "component")
        .where(F.struct("id", "line", "text_hash") != F.col("first"))
        .select(F.col("id").alias(id_col), "text_hash", "line", F.col("first.id").alias("first_id"), F.col("first.line").alias("first_line"))
    )


def line_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``<id_col>, n_lines, n_repeated, repeated`` of every document; ``repeated`` lists line, first id and first line."""
    found = (
        _repeats(docs, id_col, text_col)
        .distinct()
        .groupBy(F.col(id_col).alias("_id"), F.col("text_hash").alias("_text_hash"))
        .agg(F.sort_array(F.collect_list(F.struct("line", "first_id", "first_line"))).alias("repeated"))
    )
    counted = docs.select(id_col, F.xxhash64(text_col).alias("_hash"), F.size(F.split(F.coalesce(F.col(text_col), F.lit("")), "\n")).alias("n_lines"))
    same = F.col(id_col).eqNullSafe(F.col("_id")) & (F.col("_hash") == F.col("_text_hash"))
    return counted.join(found, same, "left").select(
        id_col, "n_lines", F.coalesce(F.size("repeated"), F.lit(0)).alias("n_repeated"),
        F.coalesce("repeated", F.filter("repeated", lambda _: F.lit(False)), F.array().cast(found.schema["repeated"].dataType)).alias("repeated"),
    )


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without repeated lines; a document all of whose lines repeat keeps an empty text."""
    found = packed_state(
        _repeats(docs, id_col, text_col)
        .groupBy(F.col(id_col).alias("_id"), F.col("text_hash").alias("_text_hash"))
        .agg(F.collect_set("line").alias("_repeated"))
    )
    lines = F.split(F.col(text_col), "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.col("_repeated"))
    rest = F.array_join(F.transform(kept, lambda i: F.get(F.col("_lines"), i)), "\n")
    same = F.col(id_col).eqNullSafe(F.col("_id")) & (F.xxhash64(text_col) == F.col("_text_hash"))
    return (
        docs.join(sent_if_small(found), same, "left")
        .withColumn("_lines", F.when(F.col("_repeated").isNotNull(), lines))
        .withColumn(text_col, F.when(F.col("_repeated").isNull(), F.col(text_col)).otherwise(rest))
        .select(*docs.columns)
    )
