"""Encoding texts into the pieces of a SentencePiece vocabulary, and back.

The best segmentation is found by a streaming Viterbi search.  It keeps only
the positions that a piece can still reach across; as soon as all surviving
back pointers lead through one boundary, the ids before it are final and
leave the window.  Texts of any length therefore need bounded memory.

A vocabulary of merge ranks has no probabilities, so a piece of rank ``r``
counts as having a frequency in proportion to ``1 / r``.  Characters without a
piece become byte pieces, and so does a literal block sign (U+2581), which the
vocabulary uses for blanks: decoding always returns the exact text.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

BLANK = "▁"
#: Distinct words whose ids a task remembers, and their greatest length.
REMEMBERED_WORDS = 400_000
REMEMBERED_LENGTH = 64
#: Positions after which the search looks for a common boundary again.
COMMIT_EVERY = 256
#: Ids or characters after which a task hands on what it has made of a batch of texts.
PART_SIZE = 500_000


class PieceCoder:
    """Pieces, their costs and the search over them; small enough to be sent to every task."""

    def __init__(self, pieces: list[str], costs: list[float], ids: list[int], byte_ids: list[int], size: int):
        self.pieces, self.costs, self.ids, self.byte_ids, self.size = pieces, costs, ids, byte_ids, size
        self.longest = max(map(len, pieces), default=1)

    @classmethod
    def from_model(cls, model_file: str) -> PieceCoder:
        """Read the vocabulary of a SentencePiece model that has byte pieces."""
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        plain = [
            i for i in range(size)
            if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))
        ]
        byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        costs = [math.log(2 - model.get_score(i)) for i in plain]
        return cls([model.id_to_piece(i) for i in plain], costs, plain, byte_ids, size)

    def __reduce__(self):
        return PieceCoder, (self.pieces, self.costs, self.ids, self.byte_ids, self.size)

    @cached_property
    def _matcher(self) -> ahocorasick.Automaton:
        matcher = ahocorasick.Automaton()
        for piece, cost, i in zip(self.pieces, self.costs, self.ids, strict=True):
            matcher.add_word(piece, (len(piece), cost, i))
        matcher.make_automaton()
        return matcher

    @cached_property
    def _bytes(self) -> list[bytes]:
        table = [b""] * self.size
        for piece, i in zip(self.pieces, self.ids, strict=True):
            table[i] = piece.replace(BLANK, " ").encode()
        for b, i in enumerate(self.byte_ids):
            table[i] = bytes([b])
        return table

    @cached_property
    def _parts(self) -> re.Pattern:
        """Parts of a text that no piece reaches across: all search paths meet at their borders."""
        crossing = re.compile(f"[^{BLANK}]{BLANK}|.\n|\n.", re.S)
        if any(map(crossing.search, self.pieces)):
            return re.compile(".+", re.S)
        return re.compile(f"\n|{BLANK}*[^{BLANK}\n]+|{BLANK}+")

    @cached_property
    def _known(self) -> dict[str, tuple[int, ...]]:
        return {}

    @cached_property
    def _letters(self) -> frozenset[str]:
        """Characters that are pieces by themselves."""
        return frozenset(piece for piece in self.pieces if len(piece) == 1)

    def search(self, part: str) -> Iterator[int]:
        """Ids of the cheapest pieces of ``part``, yielded as soon as they are final."""
        byte_cost = 2 * math.log(2 + self.size)
        base, cost, back, step = 0, [0.0], [0], [()]
        due = COMMIT_EVERY

        def reach(end: int) -> None:
            """Open all positions up to ``end``, each reached by the bytes of the character before it."""
            while base + len(cost) <= end:
                at = base + len(cost)
                raw = part[at - 1].encode()
                cost.append(cost[-1] + byte_cost * len(raw))
                back.append(at - 1)
                step.append(tuple(self.byte_ids[b] for b in raw))

        def path(start: int, end: int) -> list[int]:
            steps = []
            while end > start:
                steps.append(step[end - base])
                end = back[end - base]
            return list(chain.from_iterable(reversed(steps)))

        for last, (length, price, i) in self._matcher.iter(part):
            end = last + 1
            if base + len(cost) <= end:
                reach(end)
                if end - base > due:
                    # Positions that a later piece can start from; follow them back to where they meet.
                    alive = set(range(max(end - self.longest, base), end))
                    while len(alive) > 1:
                        furthest = max(alive)
                        alive.remove(furthest)
                        alive.add(back[furthest - base])
                    (meet,) = alive
                    if meet > base:
                        yield from path(base, meet)
                        drop = meet - base
                        del cost[:drop], back[:drop], step[:drop]
                        base = meet
                    due = end - base + COMMIT_EVERY
            start = end - length - base
            if start >= 0 and cost[start] + price < cost[end - base]:
                cost[end - base], back[end - base], step[end - base] = cost[start] + price, start + base, (i,)
        reach(len(part))
        yield from path(base, len(part))

    def encode(self, text: str) -> Iterable[int]:
        """Ids of a text; a blank is put before it, as the vocabulary expects. An empty text has none."""
        if not text:
            return ()
        if BLANK in text:
            # Literal block signs stand between parts whose blanks are already marked.
            literal = [self.byte_ids[b] for b in BLANK.encode()]
            parts = [part.replace(" ", BLANK) for part in text.split(BLANK)]
            parts[0] = BLANK + parts[0]
            ids = list(self._encode_marked(parts[0]))
            for part in parts[1:]:
                ids += literal
                ids += self._encode_marked(part)
            return ids
        return self._encode_marked(BLANK + text.replace(" ", BLANK))

    def _encode_marked(self, text: str) -> Iterable[int]:
        known = self._known
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        return chain.from_iterable([known.get(part) or self._encode_part(part) for part in self._parts.findall(text)])

    def _encode_part(self, part: str) -> Iterable[int]:
        if len(part) > REMEMBERED_LENGTH:
            return self.search(part)
        self._known[part] = ids = self._search_word(part)
        return ids

    def _search_word(self, part: str) -> tuple[int, ...]:
        """The same search over a part that is shorter than the window: nothing to commit on the way."""
        if not self._letters.issuperset(part):
            return tuple(self.search(part))
        end = len(part)
        cost, best = [0.0] + [math.inf] * end, [None] * (end + 1)
        for last, step in self._matcher.iter(part):
            through = cost[last + 1 - step[0]] + step[1]
            if through < cost[last + 1]:
                cost[last + 1], best[last + 1] = through, step
        ids = []
        while end:
            length, _, i = best[end]
            ids.append(i)
            end -= length
        return tuple(reversed(ids))

    def decode(self, ids: Iterable[int]) -> str:
        """The text that has these ids."""
        table = self._bytes
        return b"".join([table[i] for i in ids])[1:].decode("utf-8", errors="replace")


def _in_parts(results: Iterable, kind: pa.DataType) -> Iterator[pa.Array]:
    """Arrow arrays of ``results``; a new one begins after ``PART_SIZE`` ids or characters.

    The results of a whole batch take several times the memory of its texts.
    """
    part, size = [], 0
    for result in results:
        part.append(result)
        size += 0 if result is None else len(result)
        if size >= PART_SIZE:
            yield pa.array(part, kind)
            part, size = [], 0
    if part:
        yield pa.array(part, kind)


def encode_pieces(text: Column, coder: PieceCoder) -> Column:
    """Piece ids of a text; null stays null and an empty text has no ids."""

    @arrow_udf("array<int>")
    def encode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            texts = (s.as_py() for s in column)
            ids = (None if x is None else np.fromiter(coder.encode(x), dtype=np.int32) for x in texts)
            yield from _in_parts(ids, pa.list_(pa.int32()))

    # Spark repeats a deterministic function for every column that is made from its result.
    return encode.asNondeterministic()(text)


def decode_pieces(ids: Column, coder: PieceCoder) -> Column:
    """The exact text of piece ids made by :func:`encode_pieces`; null stays null."""

    @arrow_udf("string")
    def decode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            texts = (None if not x.is_valid else coder.decode(x.values.to_numpy().tolist()) for x in column)
            yield from _in_parts(texts, pa.string())

    return decode(ids)
