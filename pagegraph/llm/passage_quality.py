"""Document quality by attention over passages (multiple-instance learning).

A document is a bag of passages of 512 bytes.  Each passage is encoded by how
its kinds of characters follow each other and how its words repeat.  A small
network learns, from labels of whole documents alone, which passages deserve
attention (a gated score, normalised over the document) and judges the
attention-weighted passage representation.

Fitting uses a bounded sample of labelled documents; scoring reads every
passage of every document.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from pagegraph.llm.words import Texts, text_slices, word_hashes, word_spans

PASSAGE_BYTES = 512
SAMPLE_DOCUMENTS = 3000


def _kinds() -> np.ndarray:
    """Kind of each byte: letters by case, digits, blanks, line ends and groups of signs."""
    kind = np.full(256, 9, dtype=np.int64)
    groups = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n\r", ".,;:?'\"-()", "!", "|<>[]{}=/\\_", "#$%&*+@^~`"]
    for number, group in enumerate(groups):
        kind[list(group.encode())] = number
    kind[128:192] = 10
    kind[192:] = 11
    return kind


KIND = _kinds()
KINDS = 12
FEATURES = KINDS * KINDS + 5


def passage_features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """One row of features per passage, and the number of passages before each text.

    An empty text has one passage without content.
    """
    sizes = np.diff(texts.offsets)
    passages = np.maximum(-(-sizes // PASSAGE_BYTES), 1)
    before = np.concatenate([[0], np.cumsum(passages)])
    total = int(before[-1])
    text_of = np.repeat(np.arange(len(texts)), sizes)
    at = np.arange(len(text_of))
    passage = before[text_of] + (at - texts.offsets[text_of]) // PASSAGE_BYTES
    kind = KIND[texts.data]
    pair = kind.copy()
    pair[1:] += KINDS * kind[:-1]
    pair[texts.offsets[:-1][sizes > 0]] = KINDS * 3 + kind[texts.offsets[:-1][sizes > 0]]
    counts = np.bincount(passage * KINDS**2 + pair, minlength=total * KINDS**2).reshape(total, -1)
    length = np.maximum(counts.sum(axis=1), 1)

    starts, ends, _ = word_spans(texts)
    hashes = word_hashes(texts, starts, ends)
    of = passage[starts] if len(starts) else np.zeros(0, np.int64)
    words = np.bincount(of, minlength=total)
    share = np.maximum(words, 1)
    repeats = [
        np.bincount(of[lag:][(hashes[lag:] == hashes[:-lag]) & (of[lag:] == of[:-lag])], minlength=total) / share
        for lag in (1, 2)
    ]
    order = np.lexsort((hashes, of))
    h, p = hashes[order], of[order]
    again = np.bincount(p[1:][(h[1:] == h[:-1]) & (p[1:] == p[:-1])], minlength=total) / share
    features = np.column_stack(
        [np.sqrt(counts / length[:, None]), *repeats, again, np.log1p(length) / 6, words * 6 / length]
    )
    return features.astype(np.float32), before


@dataclass
class PassageModel:
    """Weights of the fitted network; ``weights`` is None where nothing could be learned."""

    prior: float
    mean: np.ndarray | None = None
    scale: np.ndarray | None = None
    weights: dict[str, np.ndarray] | None = None

    def score(self, features: np.ndarray, before: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each bag of passages."""
        if self.weights is None:
            return np.full(len(before) - 1, self.prior)
        return _forward(self.weights, (features - self.mean) / self.scale, before)["score"]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _forward(w: dict[str, np.ndarray], x: np.ndarray, before: np.ndarray) -> dict[str, np.ndarray]:
    first, bag = before[:-1], np.repeat(np.arange(len(before) - 1), np.diff(before))
    hidden = np.tanh(x @ w["encode"] + w["encode_bias"])
    content, gate = np.tanh(hidden @ w["content"]), _sigmoid(hidden @ w["gate"])
    energy = (content * gate) @ w["attend"]
    weight = np.exp(energy - np.maximum.reduceat(energy, first)[bag])
    attention = weight / np.add.reduceat(weight, first)[bag]
    pooled = np.add.reduceat(attention[:, None] * hidden, first)
    score = _sigmoid(pooled @ w["judge"] + w["judge_bias"])
    return dict(bag=bag, hidden=hidden, content=content, gate=gate, attention=attention, pooled=pooled, score=score)


def fit_passages(
    features: np.ndarray, before: np.ndarray, labels: np.ndarray, steps: int = 250, width: int = 24, rate: float = 0.01
) -> PassageModel:
    """Fit the network to bags of passages with 0/1 labels (gradient descent with momentum terms).

    Without labels the prior is 0.5, with labels of one kind that kind; then nothing is learned.
    """
    if len(labels) == 0 or labels.min() == labels.max():
        return PassageModel(prior=float(labels[0]) if len(labels) else 0.5)
    mean, scale = features.mean(axis=0), features.std(axis=0) + 0.01
    x, first = (features - mean) / scale, before[:-1]
    rng = np.random.default_rng(7)
    draw = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[0]), shape)
    w = {
        "encode": draw(x.shape[1], width), "encode_bias": np.zeros(width), "content": draw(width, width),
        "gate": draw(width, width), "attend": draw(width), "judge": draw(width), "judge_bias": np.zeros(1),
    }
    w = {name: value.astype(np.float32) for name, value in w.items()}
    slope = {name: np.zeros_like(value) for name, value in w.items()}
    square = {name: np.zeros_like(value) for name, value in w.items()}
    for step in range(1, steps + 1):
        f = _forward(w, x, before)
        bag, hidden, attention = f["bag"], f["hidden"], f["attention"]
        error = (f["score"] - labels) / len(labels)
        pooled = error[:, None] * w["judge"]
        value = (hidden * pooled[bag]).sum(axis=1)
        energy = attention * (value - np.add.reduceat(attention * value, first)[bag])
        mixed = energy[:, None] * w["attend"]
        content = mixed * f["gate"] * (1 - f["content"] ** 2)
        gate = mixed * f["content"] * f["gate"] * (1 - f["gate"])
        inner = attention[:, None] * pooled[bag] + content @ w["content"].T + gate @ w["gate"].T
        inner *= 1 - hidden**2
        change = {
            "encode": x.T @ inner, "encode_bias": inner.sum(axis=0), "content": hidden.T @ content,
            "gate": hidden.T @ gate, "attend": (f["content"] * f["gate"]).T @ energy,
            "judge": f["pooled"].T @ error, "judge_bias": error.sum(keepdims=True),
        }
        for name, g in change.items():
            g = g + 1e-4 * w[name]
            slope[name] = 0.9 * slope[name] + 0.1 * g
            square[name] = 0.999 * square[name] + 0.001 * g * g
            w[name] = w[name] - (
                rate * (slope[name] / (1 - 0.9**step)) / (np.sqrt(square[name] / (1 - 0.999**step)) + 1e-8)
            ).astype(np.float32)
    return PassageModel(float(labels.mean()), mean, scale, w)


def held_out(id_column: Column) -> Column:
    """Rows whose labels are never learned from: crc32 of the id as text, modulo 3, is 1."""
    return F.coalesce(F.crc32(id_column.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
) -> PassageModel:
    """Learn quality from ``labels`` (``doc_id, quality``) of documents that are not held out.

    The sample holds every passage of at most ``sample_documents`` labelled
    documents, the first in an order given by a hash of their id.  Of rows that
    share an id, one text is learned from.
    """
    chosen = (
        labels.where("quality IN (0, 1) AND doc_id IS NOT NULL")
        .where(~held_out(F.col("doc_id")))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample_documents)
    )

    def encode(batches):
        for batch in batches:
            for first, end, texts in text_slices(batch.column("text")):
                features, before = passage_features(texts)
                for i in range(end - first):
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column("doc_id").slice(first + i, 1),
                            batch.column("quality").slice(first + i, 1).cast(pa.int32()),
                            pa.array([features[before[i] : before[i + 1]].tobytes()], pa.binary()),
                        ],
                        names=["doc_id", "quality", "features"],
                    )

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, quality int, features binary"
    # The sample is bounded by sample_documents, so it may be broadcast.
    encoded = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").mapInArrow(encode, schema)
    rows = encoded.groupBy("doc_id", "quality").agg(F.min("features").alias("features")).collect()
    rows.sort(key=lambda r: r["doc_id"])
    bags = [np.frombuffer(r["features"], dtype=np.float32).reshape(-1, FEATURES) for r in rows]
    if not bags:
        return PassageModel(prior=0.5)
    before = np.concatenate([[0], np.cumsum([len(b) for b in bags])])
    return fit_passages(np.concatenate(bags), before, np.array([r["quality"] for r in rows], dtype=np.float32))


def quality_score(text: Column, model: PassageModel) -> Column:
    """Probability that a text is of good quality, from all of its passages; null counts as empty."""

    @arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        parts = [model.score(*passage_features(texts)) for _, _, texts in text_slices(column)]
        return pa.array(np.concatenate(parts).astype(np.float64) if parts else [], pa.float64())

    return score(text)
