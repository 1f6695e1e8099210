"""Short license notices in documents, with a bounded number of misspelled letters.

Texts are lower-cased (A-Z) and every run of signs becomes one blank.  A notice
that may hold ``e`` wrong letters is cut into ``e + 1`` pieces: at least one of
them stands unchanged in any match, so exact search for the pieces finds every
candidate place.  Only there the ``regex`` library matches the whole notice with
its bounded number of errors and reports the span.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from pagegraph.llm.words import IS_WORD, LOWER, text_slices, word_spans


@dataclass(frozen=True)
class Notice:
    """A phrase and its label; ``intact`` words must stand as they are, the rest may hold ``errors`` wrong letters."""

    phrase: str
    label: str
    intact: str = ""
    errors: int = 0
    #: Whether exact places of the phrase are counted, as opposed to labels alone.
    counted: bool = True
    pieces: tuple[bytes, ...] = field(init=False)
    pattern: regex.Pattern = field(init=False)

    def __post_init__(self):
        loose = self.phrase[len(self.intact) :]
        cuts = np.linspace(0, len(loose), self.errors + 2).astype(int)
        pieces = [loose[a:b].encode() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        object.__setattr__(self, "pieces", tuple(pieces))
        source = f"(?<![^ ]){regex.escape(self.intact)}(?:{regex.escape(loose)}){{e<={self.errors}}}(?![^ ])"
        object.__setattr__(self, "pattern", regex.compile(source.encode(), regex.BESTMATCH))


# Notices, their labels and the letters that may be wrong in each.
NOTICES = (
    Notice("gnu general public license", "gpl", errors=2),
    Notice("apache license", "apache", errors=1),
    Notice("cc by", "cc-by"),
    Notice("mit license", "mit", intact="mit ", errors=1),
    Notice("bsd license", "bsd", intact="bsd ", errors=1, counted=False),
    Notice("mozilla public license", "mpl", errors=2, counted=False),
    Notice("creative commons attribution", "cc-by", errors=2, counted=False),
)

RESULT = (
    "struct<n_words: bigint, notices: array<struct<label: string, exact: boolean, errors: int, "
    "word: bigint, start: bigint, end: bigint>>>"
)


def find_notices(text: bytes, notices: tuple[Notice, ...] = NOTICES) -> list[tuple[str, bool, int, int, int]]:
    """(label, counted exact place, errors, start, end) in a text of lower-case words with single blanks."""
    found = []
    for notice in notices:
        size, last = len(notice.phrase), len(notice.phrase) + notice.errors
        phrase, offset = notice.phrase.encode(), len(notice.intact)
        exact, loose = set(), {}
        for piece in notice.pieces:
            at = text.find(piece)
            while at >= 0:
                start = at - offset
                if start >= 0 and _stands_alone(text, start, phrase):
                    exact.add(start)
                elif notice.errors:
                    # Widen the place to whole words, so that a match can start and end at blanks.
                    low, high = max(at - last, 0), text.find(b" ", min(at + len(piece) + last, len(text)))
                    low = text.rfind(b" ", 0, low + 1) + 1
                    for m in notice.pattern.finditer(text, low, len(text) if high < 0 else high):
                        loose[m.start()] = min(loose.get(m.start(), (size, 0)), (sum(m.fuzzy_counts), m.end()))
                at = text.find(piece, at + 1)
            offset += len(piece)
        found += [(notice.label, notice.counted, 0, start, start + size) for start in exact]
        # A misspelled match that overlaps a better one is that same place.
        taken = [(start, start + size) for start in exact]
        for (errors, end), start in sorted((value, start) for start, value in loose.items()):
            if not any(start < e and s < end for s, e in taken):
                taken.append((start, end))
                found.append((notice.label, False, errors, start, end))
    return found


def _stands_alone(text: bytes, start: int, phrase: bytes) -> bool:
    """Whether the phrase stands at this place as whole words."""
    end = start + len(phrase)
    return text.startswith(phrase, start) and text[start - 1 : start] in (b"", b" ") and text[end : end + 1] in (b"", b" ")


def license_notices(text: Column, notices: tuple[Notice, ...] = NOTICES) -> Column:
    """Number of words of a text and its license notices, in order of their place.

    ``word`` is the number of words before the notice; ``start`` and ``end``
    are its span in code points of the text as given.  Null counts as empty.
    """
    result = pa.struct(
        [
            ("n_words", pa.int64()),
            (
                "notices",
                pa.list_(
                    pa.struct(
                        [
                            ("label", pa.string()), ("exact", pa.bool_()), ("errors", pa.int32()),
                            ("word", pa.int64()), ("start", pa.int64()), ("end", pa.int64()),
                        ]
                    )
                ),
            ),
        ]
    )

    @arrow_udf(RESULT)
    def scan(column: pa.Array) -> pa.Array:
        rows = []
        for _, _, texts in text_slices(column):
            starts, ends, before = word_spans(texts)
            plain = np.where(IS_WORD[texts.data], LOWER[texts.data], np.uint8(32))
            # Of each run of blanks the first stays.
            keep = np.ones(len(plain), dtype=bool)
            keep[1:] = (plain[1:] != 32) | (plain[:-1] != 32)
            keep[texts.offsets[:-1][texts.offsets[:-1] < len(plain)]] = True
            kept_before = np.concatenate([[0], np.cumsum(keep)])
            letters = plain[keep].tobytes()
            for i in range(len(texts)):
                low, high = texts.offsets[i], texts.offsets[i + 1]
                found = find_notices(letters[kept_before[low] : kept_before[high]], notices)
                row = {"n_words": int(before[i + 1] - before[i]), "notices": []}
                if found:
                    source = np.flatnonzero(keep[low:high])
                    points = np.concatenate([[0], np.cumsum((texts.data[low:high] & 0xC0) != 0x80)])
                    for label, exact, errors, start, end in found:
                        first, last = source[start], source[end - 1] + 1
                        word = int(np.searchsorted(starts, low + first)) - int(before[i])
                        row["notices"].append(
                            {
                                "label": label, "exact": exact, "errors": errors, "word": word,
                                "start": int(points[first]), "end": int(points[last]),
                            }
                        )
                    row["notices"].sort(key=lambda n: (n["start"], n["label"]))
                rows.append(row)
        return pa.array(rows, result)

    return scan(text)
