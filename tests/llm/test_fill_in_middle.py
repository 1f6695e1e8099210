"""Fill-in-middle texts against a version that cuts decoded strings."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from pagegraph.llm.fill_in_middle import fill_in_middle, restore_text


def expected(key, text: str) -> tuple:
    digest = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    a, b = sorted(x % (len(text) + 1) for x in h[:2])
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return "plain", len(text), None, None, text
    prefix, middle, suffix = "<P>" + text[:a], "<M>" + text[a:b], "<S>" + text[b:]
    if h[3] % 100 < 20:
        return "spm", len(text), a, b - a, suffix + prefix + middle
    return "psm", len(text), a, b - a, prefix + suffix + middle


def check(docs) -> set[str]:
    made = docs.select("doc_id", "text", fill_in_middle(F.col("text"), F.col("doc_id")).alias("made"))
    rows = made.select("*", restore_text(F.col("made.output"), F.col("made.form")).alias("back")).collect()
    assert len(rows) == docs.count()
    for row in rows:
        assert tuple(row.made) == expected(row.doc_id, row.text or "")
        assert row.back == (row.text or "")
    return {row.made.form for row in rows}


def test_cuts_fall_between_code_points(spark):
    rng = random.Random(5)
    letters = ["a", "<", "P", ">", " ", "\n", "\0", "é", "漢", "😀", "́", "￿"]
    texts = ["".join(rng.choices(letters, k=rng.randrange(40))) for _ in range(400)] + ["a <M> b", "<<P", "<S", "M>"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert check(docs) == {"plain", "psm", "spm"}


def test_odd_and_empty_tables(odd_docs, no_docs):
    check(odd_docs)
    check(no_docs)
