"""Frequent phrases against a version that counts every run of words."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from pagegraph.llm import phrases as P


def expected(rows, least: int, top: int) -> list[tuple]:
    count, size = defaultdict(Counter), Counter()
    fold = {c: c + 32 for c in range(65, 91)}
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", (text or "").translate(fold)):
            words = re.findall("[^ \t]+", piece)
            size[lang] += len(words)
            for n in range(1, 5):
                count[lang].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in count.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = defaultdict(int)
        for p, a in candidates.items():
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    inside[p[i : i + n]] = max(inside[p[i : i + n]], a)
        ranked = []
        for p, a in candidates.items():
            if 100 * inside[p] >= 80 * a:
                continue
            score, k = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(ranked)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, size[lang], -score))
    return sorted(out)


def mined(docs, least: int, top: int) -> list[tuple]:
    phrases, sizes = P.frequent_phrases(docs, least)
    best = P.best_phrases(P.phrase_scores(phrases), top).join(sizes, "lang")
    return sorted(map(tuple, best.select("lang", "rank", "phrase", "a", "l", "r", "n", "score").collect()))


@pytest.mark.parametrize("sent_bytes", [P.SENT_BYTES, -1])
def test_phrases_of_random_texts(spark, monkeypatch, sent_bytes):
    monkeypatch.setattr(P, "SENT_BYTES", sent_bytes)  # -1: groups are joined by a shuffle
    rng = random.Random(3)
    words = ["a", "B", "é", "É", "漢", "the", "of", "x\0y", "\xa0", "new york city", "z z z z", ".", ",", "\n", "\t", " ", "\r\n"]
    rows = [
        (rng.choice(["en", "de", None]), " ".join(rng.choices(words, weights=range(len(words), 0, -1), k=rng.randrange(60))))
        for _ in range(400)
    ]
    rows += [("en", None), (None, ""), ("fr", "one two"), ("en", "new york city. " * 5000)] + [("en", "a B é")] * 50
    docs = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], "lang string, text string, place long").repartition(5)
    want = expected(rows, 12, 40)
    assert len(want) > 100 and mined(docs, 12, 40) == want


def test_empty_table(spark):
    assert mined(spark.createDataFrame([], "lang string, text string"), 2, 5) == []
