"""Records between tags, wherever the chunks are cut, against a scan of the whole text."""

from __future__ import annotations

import random

import pytest
from helpers import chunks_of

from pagegraph.sources.records import read_records


def _scan(text: str, start: str, end: str) -> list[tuple[int, str]]:
    found, at = [], 0
    while (low := text.find(start, at)) >= 0 and (high := text.find(end, low + len(start))) >= 0:
        at = high + len(end)
        found.append((len(text[:low].encode()), text[low:at]))
    return found


def test_records_do_not_depend_on_chunks(spark):
    rng = random.Random(6)
    start, end = "<rev>", "</rev>"
    chunks, want = None, []
    for n in range(14):
        words = rng.choices([start, end, "é", "<rev", "</re", "v>", "漢 ", "<", "\n"], weights=[3, 3, 4, 1, 1, 1, 2, 1, 1], k=60)
        text = "".join(words)
        cuts = sorted(rng.sample(range(1, len(text)), [0, 3, 12, 40, len(text) - 1][n % 5]))
        table = chunks_of(spark, text, cuts, f"f{n}")
        chunks = table if chunks is None else chunks.union(table)
        want += [(f"f{n}", *record) for record in _scan(text, start, end)]
    chunks = chunks.coalesce(4)
    got = sorted(map(tuple, read_records(chunks.union(chunks.limit(50)), start, end).collect()))
    assert len(want) > 60
    assert [r for r in got if r not in want] == [] and got == sorted(want)


def test_tags_that_overlap_are_refused(spark):
    for tags in (("aba", "x"), ("ab", "bc"), ("a", "a"), ("a", "bab"), ("", "x")):
        with pytest.raises(ValueError):
            read_records(chunks_of(spark, "text"), *tags)
