"""Fill-in-middle training texts: a text is cut in three, and its middle moves to the end.

Cuts are counted in code points, but texts are stored as UTF-8.  The bytes of
many texts are viewed as 64-bit words; shifts and masks mark the last byte of
each code point, eight bytes at a time.  The marks of each word are counted and
summed up, a binary search finds the word that holds a cut, and a
multiplication finds the byte within the word.  No text is decoded.

Marks stand before the three parts.  A text that holds a mark of its own, an
empty text and a share of all others stay plain, so that every output leads
back to its text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from pagegraph.llm.words import text_slices

#: Marks before the prefix, the suffix and the middle of a text.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_EACH_BYTE = np.uint64(0x0101010101010101)
_HIGH_BITS = np.uint64(0x8080808080808080)


class CodePoints:
    """Finds code points in UTF-8 bytes by number, and numbers by place."""

    def __init__(self, data: np.ndarray):
        words = np.zeros(len(data) // 8 + 2, dtype="<u8")
        words.view(np.uint8)[: len(data)] = data
        # A byte begins a code point unless its two highest bits are 1 and 0; a byte before such a one ends a code point.
        begins = ((~words >> np.uint64(7)) | (words >> np.uint64(6))) & _EACH_BYTE
        self.ends = (begins[:-1] >> np.uint64(8)) | (begins[1:] << np.uint64(56))
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.ends), dtype=np.int64)])

    def count_to(self, place: np.ndarray) -> np.ndarray:
        """Number of code points that end before each byte."""
        word, byte = place >> 3, (place & 7).astype(np.uint64)
        below = (np.uint64(1) << (byte * np.uint64(8))) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.ends[word] & below)

    def place_after(self, number: np.ndarray) -> np.ndarray:
        """Byte that follows each given number of code points."""
        word = np.maximum(np.searchsorted(self.before, number) - 1, 0)
        wanted = (number - self.before[word]).astype(np.uint64)
        # Each byte gets the number of ends up to it; its high bit tells whether that is enough.
        so_far = self.ends[word] * _EACH_BYTE
        enough = ((so_far | _HIGH_BITS) - wanted * _EACH_BYTE) & _HIGH_BITS
        return np.where(number == 0, 0, word * 8 + 9 - np.bitwise_count(enough))


CUTS = "n long, first long, second long, first_byte long, second_byte long"


def cut_in_three(text: pa.Array, draw_a: pa.Array, draw_b: pa.Array) -> pa.Array:
    """Code points of each text, and its two cuts in code points and in bytes.

    The cuts are the two draws modulo the number of places, the lower one first.
    """
    draws = [np.asarray(draw_a, dtype=np.int64), np.asarray(draw_b, dtype=np.int64)]
    parts = [np.zeros((5, 0), dtype=np.int64)]
    for first, end, texts in text_slices(text):
        points = CodePoints(texts.data)
        before = points.count_to(texts.offsets)
        n = np.diff(before)
        cuts = np.sort([draw[first:end] % (n + 1) for draw in draws], axis=0)
        parts.append(np.vstack([n, cuts, points.place_after(before[:-1] + cuts) - texts.offsets[:-1]]))
    columns = np.concatenate(parts, axis=1)
    return pa.StructArray.from_arrays(
        [pa.array(c) for c in columns], names=["n", "first", "second", "first_byte", "second_byte"]
    )


def fill_in_middle(text: Column, key: Column, seed: int = 1, plain: int = 10, suffix_first: int = 20) -> Column:
    """``form, n, prefix_chars, middle_chars, output`` of a text, drawn from ``seed`` and ``key``.

    ``plain`` percent of the texts stay as they are (form ``plain``).  Of the
    others, ``suffix_first`` percent begin with the suffix (``spm``) and the
    rest with the prefix (``psm``); the middle always comes last.  Empty texts
    and texts that hold a mark stay plain.  A null text counts as empty, a null
    key as an empty one; rows of equal key and text get equal outputs.
    """
    text = F.coalesce(text, F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    draw = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    cut = arrow_udf(cut_in_three, CUTS)(text, draw[0], draw[1])
    whole = (text == "") | text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    form = (
        F.when(whole | (draw[2] % 100 >= 100 - plain), "plain").when(draw[3] % 100 < suffix_first, "spm").otherwise("psm")
    )
    first, second, data = cut["first_byte"].cast("int"), cut["second_byte"].cast("int"), text.cast("binary")
    prefix = F.concat(F.lit(PREFIX), F.substring(data, F.lit(1), first).cast("string"))
    middle = F.concat(F.lit(MIDDLE), F.substring(data, first + 1, second - first).cast("string"))
    suffix = F.concat(F.lit(SUFFIX), F.substring(data, second + 1, F.octet_length(text)).cast("string"))
    return F.struct(
        form.alias("form"),
        cut["n"].alias("n"),
        F.when(form != "plain", cut["first"]).alias("prefix_chars"),
        F.when(form != "plain", cut["second"] - cut["first"]).alias("middle_chars"),
        F.when(form == "plain", text)
        .when(form == "spm", F.concat(suffix, prefix, middle))
        .otherwise(F.concat(prefix, suffix, middle))
        .alias("output"),
    )


def restore_text(output: Column, form: Column) -> Column:
    """The text that :func:`fill_in_middle` made ``output`` from."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (
        F.when(form == "plain", output)
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(F.concat(parts[1], parts[3], parts[2]))
    )
