"""Words of many texts at once, as NumPy arrays over the UTF-8 bytes of an Arrow column.

A word is a run of ASCII digits, ASCII letters and non-ASCII characters; ASCII
letters are folded to lower case.  Texts are handled in slices of bounded size,
so that the arrays of a task do not grow with the batch Spark hands it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)

_byte = np.arange(256)
LOWER = np.where((_byte >= 65) & (_byte <= 90), _byte + 32, _byte).astype(np.uint8)
IS_WORD = ((_byte >= 48) & (_byte <= 57)) | ((LOWER >= 97) & (LOWER <= 122)) | (_byte >= 128)


@dataclass
class Texts:
    """UTF-8 bytes of consecutive texts; text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def text_slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, Texts]]:
    """Cut a string column into runs of whole texts: (first row, end row, texts). Null counts as empty."""
    column = column.fill_null("") if column.null_count else column
    if not pa.types.is_large_string(column.type):
        column = column.cast(pa.large_string())
    if len(column) == 0:
        return
    _, where, data = column.buffers()
    offsets = np.frombuffer(where, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        end = int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1
        end = min(max(end, first + 1), len(column))
        yield first, end, Texts(data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first])
        first = end


def _unspaced(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First bytes of the characters of scripts written without blanks, and the bytes after them.

    These are Chinese characters and kana (U+3000 to U+9FFF, U+20000 on), Thai and Lao.
    """
    following = np.append(data[1:], np.uint8(0))
    three = ((data >= 0xE3) & (data <= 0xE9)) | ((data == 0xE0) & (following >= 0xB8) & (following <= 0xBB))
    four = (data == 0xF0) & (following >= 0xA0)
    first = np.flatnonzero(three | four)
    return first, np.minimum(first + 3 + four[first], len(data))


def word_spans(texts: Texts, characters: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts and ends of all words, and the number of words before each text (one more than texts).

    With ``characters``, each character of a script without blanks is a word of its own.
    """
    size = len(texts.data)
    inside = np.zeros(size + 1, dtype=bool)
    inside[:size] = IS_WORD[texts.data]
    before = np.zeros(size + 1, dtype=bool)
    before[1:] = inside[:-1]
    cut = np.zeros(size + 1, dtype=bool)
    cut[texts.offsets] = True
    if characters:
        for edge in _unspaced(texts.data):
            cut[edge] = True
    starts = np.flatnonzero(inside & (~before | cut))
    ends = np.flatnonzero(before & (~inside | cut))
    return starts, ends, np.searchsorted(starts, texts.offsets)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a public finalizer of multiply and shift steps)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def word_hashes(texts: Texts, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word that depends on its letters alone, not on where it stands."""
    if len(starts) == 0:
        return np.zeros(0, np.uint64)
    # The hash of a word is a sum of byte * base^(position in the word).
    letters = LOWER[texts.data].astype(np.uint64) + np.uint64(1)
    lengths = ends - starts
    of_word = np.repeat(np.arange(len(starts)), lengths)
    within = np.arange(len(of_word)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    powers = np.full(int(lengths.max()), _BASE, dtype=np.uint64)
    powers = np.multiply.accumulate(powers)
    terms = letters[np.repeat(starts, lengths) + within] * powers[within]
    return mix(np.add.reduceat(terms, np.cumsum(lengths) - lengths))
