"""Toxic documents, learned from confirmed examples and unlabelled text.

Nobody marks clean documents reliably, so the classifier never takes a document
for clean.  It learns from texts confirmed as toxic and from a sample of all
other texts, of which a known share (the class prior) is toxic too.  The risk of
the unlabelled texts minus that of the hidden toxic ones among them estimates the
risk of the clean ones; where that estimate falls below zero the fit has begun
to memorise texts, and the step goes the other way (non-negative
positive-unlabelled learning).

A text counts as the set of its words and word beginnings, each with how often
it occurs (up to three times).  Only those more usual in toxic texts get a weight.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from pagegraph.llm.passage_quality import held_out
from pagegraph.llm.words import LOWER, Texts, mix, text_slices, word_spans

#: Most toxic and most other documents that a model learns from.
SAMPLE_TOXIC = 1500
SAMPLE_OTHERS = 3000
#: Word beginnings, by their length in bytes.
BEGINNINGS = (4, 5, 6, 7)
#: Numbers that words and word beginnings are hashed to.
SIGNS = 1 << 20
#: Occurrences that count.
LEVELS = 3
_BASE = np.uint64(0x9E3779B97F4A7C15)


def text_signs(texts: Texts, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Signs of all texts in ascending order of text and sign, and the text of each.

    A sign is ``LEVELS`` times the number of a word or word beginning, plus how
    often it came before in the text.  With ``known``, a table of flags, only
    words and beginnings marked there count.
    """
    starts, ends, before = word_spans(texts)
    if len(starts) == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    letters = LOWER[texts.data]
    # Capital letters with accents are two bytes, the first of which is C3.
    letters[1:][(letters[:-1] == 0xC3) & (letters[1:] >= 0x80) & (letters[1:] <= 0x9E) & (letters[1:] != 0x97)] += 0x20
    text = np.repeat(np.arange(len(texts)), np.diff(before))
    # Horner's rule, one letter of all words at a time; long words end early.
    found_text, found_number = [], []
    length, code = ends - starts, np.zeros(len(starts), np.uint64)
    alive = np.arange(len(starts))
    for size in range(1, int(length.max()) + 1):
        code[alive] = code[alive] * _BASE + letters[starts[alive] + size - 1] + np.uint64(1)
        over = length[alive] == size
        for words, kind in ((alive[over], 0), (alive[~over] if size in BEGINNINGS else alive[:0], 1)):
            number = (mix(code[words] + np.uint64(kind)) % np.uint64(SIGNS)).astype(np.int64)
            keep = known[number] if known is not None else slice(None)
            found_text.append(text[words][keep])
            found_number.append(number[keep])
        alive = alive[~over]
        if len(alive) == 0:
            break
    both = np.sort(np.concatenate(found_text) * SIGNS + np.concatenate(found_number))
    first = np.flatnonzero(np.concatenate([[True], both[1:] != both[:-1]])) if len(both) else np.zeros(0, np.int64)
    times = np.arange(len(both)) - np.repeat(first, np.diff(np.append(first, len(both))))
    both, times = both[times < LEVELS], times[times < LEVELS]
    return both % SIGNS * LEVELS + times, both // SIGNS


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class ToxicityModel:
    """Weights of signs; without any, every text gets the prior."""

    prior: float
    signs: np.ndarray | None = None
    weights: np.ndarray | None = None
    bias: float = 0.0

    @cached_property
    def table(self) -> tuple[np.ndarray, np.ndarray]:
        """Which words and beginnings have a weight, and the weights of all signs."""
        known, weights = np.zeros(SIGNS, dtype=bool), np.zeros(SIGNS * LEVELS, dtype=np.float32)
        known[self.signs // LEVELS] = True
        weights[self.signs] = self.weights
        return known, weights


def choose_signs(signs: list[np.ndarray], toxic: np.ndarray, most: int = 2000, least: float = 3.0) -> np.ndarray:
    """Signs that toxic texts have more often than others by ``least`` standard errors, at most ``most`` of them."""
    count = lambda rows: np.bincount(np.concatenate(rows), minlength=SIGNS * LEVELS) if rows else np.zeros(SIGNS * LEVELS)
    n, m = max(toxic.sum(), 1), max((~toxic).sum(), 1)
    ours = count([s for s, t in zip(signs, toxic) if t])
    others = count([s for s, t in zip(signs, toxic) if not t])
    share = (ours + others) / (n + m)
    surplus = (ours / n - others / m) / np.sqrt(share * (1 - share) * (1 / n + 1 / m) + 1e-9)
    surplus[ours < 3] = 0
    best = np.argsort(-surplus, kind="stable")[:most]
    return np.sort(best[surplus[best] >= least])


def fit_signs(
    signs: list[np.ndarray], toxic: np.ndarray, prior: float, steps: int = 1000, rate: float = 0.05, decay: float = 1e-4
) -> ToxicityModel:
    """Fit weights to the signs of confirmed toxic texts and of unlabelled ones."""
    if not toxic.any() or toxic.all():
        return ToxicityModel(prior)
    chosen = choose_signs(signs, toxic)
    if len(chosen) == 0:
        return ToxicityModel(prior)
    place = np.full(SIGNS * LEVELS, -1)
    place[chosen] = np.arange(len(chosen))
    kept = [place[s][place[s] >= 0] for s in signs]
    text, sign = np.repeat(np.arange(len(kept)), [len(k) for k in kept]), np.concatenate(kept)
    confirmed, other = toxic / toxic.sum() * prior, ~toxic / (~toxic).sum()
    # The last weight is the bias; clean texts are the rule at the start.
    w = np.zeros(len(chosen) + 1)
    w[-1] = np.log(prior / (1 - prior))
    slope, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        z = np.bincount(text, weights=w[sign], minlength=len(kept)) + w[-1]
        p = _sigmoid(z)
        clean_risk = ((other - confirmed) * np.logaddexp(0, z)).sum()
        # Derivatives of the risk of confirmed texts taken as toxic, and of the estimated risk of clean ones.
        pull = -confirmed * (1 - p) + (other - confirmed) * p if clean_risk >= 0 else -(other - confirmed) * p
        g = np.append(np.bincount(sign, weights=pull[text], minlength=len(chosen)), pull.sum())
        g[:-1] += decay * w[:-1]
        slope = 0.9 * slope + 0.1 * g
        square = 0.999 * square + 0.001 * g * g
        w -= rate * (slope / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return ToxicityModel(prior, chosen, w[:-1].astype(np.float32), float(w[-1]))


def score_texts(texts: Texts, model: ToxicityModel) -> np.ndarray:
    """Probability that each text is toxic."""
    if model.signs is None:
        return np.full(len(texts), model.prior)
    known, weights = model.table
    sign, text = text_signs(texts, known)
    return _sigmoid(np.bincount(text, weights=weights[sign], minlength=len(texts)) + model.bias)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    prior: float | None = None,
    sample_toxic: int = SAMPLE_TOXIC,
    sample_others: int = SAMPLE_OTHERS,
) -> ToxicityModel:
    """Learn from ``docs`` (``doc_id, text``) that ``labels`` (``doc_id, toxic``) confirm as toxic, and from other texts.

    Rows that :func:`held_out` names are never learned from.  ``prior`` is the
    share of toxic texts among all, by default that among the labels.  At most
    ``sample_toxic`` confirmed texts and ``sample_others`` texts of any kind
    reach the driver, as signs: the first in an order given by a hash of their
    id.  Of rows with one id, one counts.  Without confirmed texts, every text
    gets the prior.
    """
    known = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").where(~held_out(F.col("doc_id")))
    if prior is None:
        prior = known.agg(F.avg("toxic")).first()[0] or 0.0
    prior = min(max(prior, 0.001), 0.9)
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    ids = docs.select("doc_id").where("doc_id IS NOT NULL")
    confirmed = known.where("toxic = 1").select("doc_id").distinct().join(ids, "doc_id", "left_semi")
    chosen = (
        confirmed.orderBy(*order).limit(sample_toxic).withColumn("toxic", F.lit(True))
        .union(ids.where(~held_out(F.col("doc_id"))).orderBy(*order).limit(sample_others).distinct().withColumn("toxic", F.lit(False)))
    )

    def encode(batches):
        for batch in batches:
            for first, end, texts in text_slices(batch.column("text")):
                sign, text = text_signs(texts)
                rows = np.split(sign.astype(np.int32), np.searchsorted(text, np.arange(1, len(texts))))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(first, end - first),
                        batch.column("toxic").slice(first, end - first),
                        pa.array([row.tobytes() for row in rows], pa.binary()),
                    ],
                    names=["doc_id", "toxic", "signs"],
                )

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, toxic boolean, signs binary"
    # The two limits bound the sample, so it may be broadcast.
    encoded = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").mapInArrow(encode, schema)
    rows = encoded.groupBy("doc_id", "toxic").agg(F.min("signs").alias("signs")).collect()
    rows.sort(key=lambda r: (r["toxic"], r["doc_id"]))
    signs = [np.frombuffer(r["signs"], dtype=np.int32).astype(np.int64) for r in rows]
    return fit_signs(signs, np.array([r["toxic"] for r in rows], dtype=bool), prior)


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Probability that a whole text is toxic; null counts as empty."""

    def score(column: pa.Array) -> pa.Array:
        parts = [score_texts(texts, model) for _, _, texts in text_slices(column)]
        return pa.array(np.concatenate(parts) if parts else [], pa.float64())

    return arrow_udf(score, "double")(text)
