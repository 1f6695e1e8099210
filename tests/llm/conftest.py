"""Tables that hold awkward rows: nulls, empty and long texts, ties, repeated rows and clashing names."""

from __future__ import annotations

import pytest

LONG = "One long line of words that goes on and on. " * 3000
ROWS = [
    (1, "a plain text of a few words that nobody else has written down here", "a", 0),
    (1, "a plain text of a few words that nobody else has written down here", "a", 0),
    (2, "", "a", 1), (3, None, None, 2), (None, "a text without an id, with more than a handful of words", "b", 3),
    (5, LONG, "b", 4), (6, LONG, None, 5), (7, " \n\n\t ", "b", None), (8, "漢字 😀 ▁x", "", 7),
]
SCHEMA = "doc_id long, text string, source string, node int"


@pytest.fixture(scope="session")
def odd_docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
