"""Document fingerprints by winnowing.

Every run of ``k`` words gets a hash; of each window of ``window`` runs the
smallest hash is selected, the rightmost one of equal ones, with its position.
Two texts that share ``k + window - 1`` words in a row therefore always share a
selected hash.  Each character of a script written without blanks (Chinese,
Japanese, Thai, Lao) counts as a word.  Only built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RUN_WORDS = 3
WINDOW_RUNS = 4
#: Characters of scripts written without blanks.
UNSPACED = r"[\x{0E00}-\x{0EFF}\x{3000}-\x{9FFF}\x{20000}-\x{3FFFF}]"
_LOW = (1 << 31) - 1


def with_fingerprint(
    df: DataFrame, text_col: str, out_col: str, k: int = RUN_WORDS, window: int = WINDOW_RUNS
) -> DataFrame:
    """Add ``out_col``, an array of ``(hash << 32) + (2^31 - 1 - position)`` in text order.

    The smallest such number of a window has the smallest hash at the rightmost
    position.  Texts of fewer than ``k`` words count as one run, texts of fewer
    runs than a window as one window; a text without words has an empty array.
    """
    words, runs = f"_{out_col}_words", f"_{out_col}_runs"
    text = F.col(text_col)
    spaced = F.when(text.rlike(UNSPACED), F.regexp_replace(text, UNSPACED, " $0 ")).otherwise(text)
    # Columns of their own, which Spark keeps apart as each is read more than once per element.
    df = df.withColumn(
        words, F.transform(F.filter(F.split(spaced, r"\s+"), lambda w: w != ""), lambda w: F.hash(w).cast("long"))
    )
    run = lambda i: F.hash(*[F.coalesce(F.get(F.col(words), i + j), F.lit(j)) for j in range(k)]).cast("long")
    df = df.withColumn(
        runs,
        F.when(F.size(words) == 0, F.array().cast("array<bigint>")).otherwise(
            F.transform(
                F.sequence(F.lit(0), F.greatest(F.size(words) - k, F.lit(0))),
                lambda i: F.shiftleft(run(i), 32) + (F.lit(_LOW) - i),
            )
        ),
    )
    selected = F.col(runs)
    if window > 1:
        smallest = F.transform(
            F.sequence(F.lit(0), F.greatest(F.size(runs) - window, F.lit(0))),
            lambda i: F.least(*[F.get(F.col(runs), i + j) for j in range(window)]),
        )
        selected = F.when(F.size(runs) == 0, selected).otherwise(F.array_distinct(smallest))
    return df.withColumn(out_col, selected).drop(words, runs)


def selected_hashes(fingerprint: Column) -> Column:
    """The selected 32-bit hashes without their positions, in text order."""
    return F.transform(fingerprint, lambda x: F.shiftright(x, 32).cast("int"))


def selected_positions(fingerprint: Column) -> Column:
    """The word at which each selected run starts, counted from 0."""
    return F.transform(fingerprint, lambda x: (F.lit(_LOW) - x.bitwiseAND(F.lit((1 << 32) - 1))).cast("int"))


def likeness(a: Column, b: Column) -> Column:
    """Shared part of two sets of selected hashes; 1 if both are empty."""
    both = F.size(F.array_union(a, b))
    return F.when(both == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(a, b)) / both)


def fingerprints_with_edits(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", blocks: int | None = None
) -> DataFrame:
    """Fingerprint of every text, of its edited text, and how alike they are to it and to the next document.

    The edited text has its last quarter of code points replaced by as many (or
    all) from the start of the next document in order of ids; the first follows
    the last.  Rows of one id are ordered by their text.  A null text is empty;
    null ids come first; an empty table gives no rows.  ``positions`` holds the
    word at which each selected run of the text starts, so that a shared hash
    leads to the shared passage.

    Ids are cut into ranges at ids of their own; the document at the start of a
    range is also dealt to the range before it, so that each range finds its
    neighbours without a global sort and every text is shuffled once.
    """
    spark = docs.sparkSession
    blocks = blocks or 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).withColumn(
        "order", F.coalesce(F.col("id").cast("long"), F.lit(-(1 << 63)))
    )
    steps = [i / blocks for i in range(blocks)]
    found = rows.agg(F.min("order").alias("first"), F.percentile_approx("order", steps, 100 * blocks).alias("cuts")).first()
    cuts = sorted({found["first"], *(found["cuts"] or [])} - {None}) or [0]
    starts = F.array(*map(F.lit, cuts))
    block = F.size(F.filter(starts, lambda c: c <= F.col("order"))) - 1
    rows = with_fingerprint(rows, "text", "marks").withColumns(
        {"positions": selected_positions(F.col("marks")), "marks": selected_hashes(F.col("marks"))}
    )
    dealt = (
        rows.withColumn("own", block)
        .withColumn(
            "place",
            F.explode(
                F.when(
                    F.get(starts, F.col("own")) == F.col("order"),
                    F.array(
                        F.struct(F.col("own").alias("block"), F.lit(False).alias("guest")),
                        F.struct(F.pmod(F.col("own") - 1, F.lit(len(cuts))).alias("block"), F.lit(True).alias("guest")),
                    ),
                ).otherwise(F.array(F.struct(F.col("own").alias("block"), F.lit(False).alias("guest"))))
            ),
        )
        .select("id", "text", "order", "marks", "positions", "place.block", "place.guest")
    )
    following = Window.partitionBy("block").orderBy("guest", "order", "text")
    size = F.length("text")
    replaced = F.floor(size / 4).cast("int")
    edited = (
        dealt.withColumns({"next_text": F.lead("text").over(following), "next_marks": F.lead("marks").over(following)})
        .where(~F.col("guest"))
        .select(
            "id", size.cast("long").alias("n_chars"), "marks", "positions", "next_marks",
            F.concat(F.substring("text", F.lit(1), size - replaced), F.substring("next_text", F.lit(1), replaced)).alias("edited"),
        )
    )
    edited = with_fingerprint(edited, "edited", "edited_marks").withColumn(
        "edited_marks", selected_hashes(F.col("edited_marks"))
    )
    text = lambda marks: F.array_join(F.transform(marks, lambda x: F.lpad(F.hex(x.bitwiseAND(F.lit((1 << 32) - 1))), 8, "0")), "")
    return edited.select(
        F.col("id").alias(id_col),
        "n_chars",
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        text(F.col("marks")).alias("fingerprint"),
        text(F.col("edited_marks")).alias("edited_fingerprint"),
        likeness(F.col("marks"), F.col("edited_marks")).alias("near_edited"),
        likeness(F.col("marks"), F.col("next_marks")).alias("near_next"),
        "positions",
    )
