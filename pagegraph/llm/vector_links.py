"""Near-duplicate vectors by 8-bit tile products with error bounds.

Vectors of one label are cut into blocks; a task takes two blocks and compares
them as one tile.  Each unit vector ``x`` is rounded to ``s * q`` with 8-bit
``q``; the length of the rest, ``|x - s * q|``, is kept.  For two vectors the
exact cosine then differs from the 8-bit product by at most

    |rest_x| + |rest_y| + |rest_x| * |rest_y|

(the rounded vectors are at most ``1 + |rest|`` long), so only pairs whose
product plus that bound reaches the threshold are computed again in double
precision.  A tile gives back counts and a spanning forest of its links, never
the pairs themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagegraph.lineage import cut_lineage
from pagegraph.operators.components import connected_components

THRESHOLD = 0.93
BLOCK_VECTORS = 2048
_STRIP = 256


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit integers, the scale of each row, and the length of what rounding left over."""
    scale = np.maximum(np.abs(unit).max(axis=1), 1e-300) / 127
    rounded = np.rint(unit / scale[:, None]).astype(np.int8)
    return rounded, scale, np.linalg.norm(unit - rounded * scale[:, None], axis=1)


def tile_links(left: np.ndarray, right: np.ndarray, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (row of ``left``, row of ``right``) with a cosine of ``threshold`` or more, strip by strip."""
    length_l, length_r = np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1)
    ql, sl, el = quantise(left / length_l[:, None])
    qr, sr, er = quantise(right / length_r[:, None])
    # Products of 8-bit numbers are exact in single precision up to 1,000 dimensions, in double far beyond.
    kind = np.float32 if left.shape[1] <= 1000 else np.float64
    qr = qr.astype(kind).T
    for first in range(0, len(left), _STRIP):
        rows = slice(first, first + _STRIP)
        product = (ql[rows].astype(kind) @ qr) * sl[rows, None] * sr
        bound = el[rows, None] + er + el[rows, None] * er + 1e-9
        i, j = np.nonzero(product + bound >= threshold)
        i += first
        sure = np.empty(len(i), dtype=bool)
        for at in range(0, len(i), 1 << 16):
            a, b = i[at : at + (1 << 16)], j[at : at + (1 << 16)]
            exact = np.einsum("ij,ij->i", left[a], right[b]) / (length_l[a] * length_r[b])
            sure[at : at + (1 << 16)] = exact >= threshold
        yield i[sure], j[sure]


def _forest(size: int, links: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Smallest member that each of ``size`` members reaches over the links."""
    root = np.arange(size)
    while True:
        before = root.copy()
        for a, b in links:
            low = np.minimum(root[a], root[b])
            np.minimum.at(root, a, low)
            np.minimum.at(root, b, low)
            np.minimum.at(root, before[a], low)
            np.minimum.at(root, before[b], low)
        root = root[root]
        if (root == before).all():
            return root


def near_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    threshold: float = THRESHOLD,
    block_vectors: int = BLOCK_VECTORS,
) -> DataFrame:
    """Links and components of every vector: ``<id_col>, n_links, component_id, kept``.

    Only vectors of one label (not null) and one length are compared.  Vectors
    that are null, empty or zero, or hold null or non-finite components, link
    with nothing and are their own component.  Equal vectors are compared once
    and counted as often as they occur.
    """
    rows = vectors.select(
        F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("vector")
    )
    usable = (
        F.col("label").isNotNull()
        & F.coalesce(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))
        & F.coalesce(F.exists("vector", lambda x: x != 0), F.lit(False))
    )
    # Two hashes stand for label and vector, so that equal vectors meet without being shuffled.
    keyed = rows.withColumns(
        {
            "usable": usable,
            "k1": F.when(usable, F.xxhash64("label", "vector")),
            "k2": F.when(usable, F.xxhash64("vector", "label", F.lit(1))),
        }
    )
    distinct = cut_lineage(
        keyed.where("usable")
        .groupBy("k1", "k2")
        .agg(F.min("id").alias("node"), F.count(F.lit(1)).alias("copies"), F.first("label").alias("label"),
             F.first("vector").alias("vector"))
        .withColumn("group", F.struct("label", F.size("vector").alias("length")))
    )
    blocks = distinct.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / block_vectors).cast("int").alias("blocks"))
    placed = distinct.join(cut_lineage(blocks), "group").withColumn(
        "block", F.pmod(F.xxhash64("k1", "k2"), F.col("blocks")).cast("int")
    )
    tiles = placed.select(
        "group", "k1", "k2", "copies", "vector", "block",
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"),
    ).withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})

    def compare(tile: pd.DataFrame) -> pd.DataFrame:
        matrix = np.stack(tile["vector"].to_numpy())
        low = np.flatnonzero(tile["block"] == tile["low"])
        same = tile["low"].iloc[0] == tile["high"].iloc[0]
        high = low if same else np.flatnonzero(tile["block"] == tile["high"])
        copies = tile["copies"].to_numpy()
        counts, links = np.zeros(len(tile), dtype=np.int64), []
        if len(low) and len(high):
            for i, j in tile_links(matrix[low], matrix[high], threshold):
                a, b = low[i], high[j]
                a, b = (a[a != b], b[a != b]) if same else (a, b)
                counts += np.bincount(a, copies[b], len(tile)).astype(np.int64)
                if not same:
                    counts += np.bincount(b, copies[a], len(tile)).astype(np.int64)
                if len(a):
                    links.append((a, b))
        root = _forest(len(tile), links) if links else np.arange(len(tile))
        k1, k2 = tile["k1"].to_numpy(), tile["k2"].to_numpy()
        linked = counts > 0
        return pd.DataFrame(
            {"k1": k1[linked], "k2": k2[linked], "links": counts[linked], "r1": k1[root][linked], "r2": k2[root][linked]}
        )

    found = cut_lineage(
        tiles.groupBy("group", "low", "high").applyInPandas(compare, "k1 long, k2 long, links long, r1 long, r2 long")
    )
    counts = found.groupBy("k1", "k2").agg(F.sum("links").alias("links"))
    classes = connected_components(
        found.select(F.struct("k1", "k2").alias("a"), F.struct(F.col("r1").alias("k1"), F.col("r2").alias("k2")).alias("b")).where("a != b")
    ).select("node.k1", "node.k2", "component")
    joined = cut_lineage(
        distinct.select("k1", "k2", "node", "copies")
        .join(counts, ["k1", "k2"], "left")
        .join(classes, ["k1", "k2"], "left")
        .withColumn("component", F.coalesce("component", F.struct("k1", "k2")))
    )
    smallest = cut_lineage(joined.groupBy("component").agg(F.min("node").alias("component_id")))
    results = cut_lineage(
        joined.join(smallest, "component").select(
            "k1", "k2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"
        )
    )
    return (
        keyed.select("id", "k1", "k2")
        .join(results, ["k1", "k2"], "left")
        .select(
            F.col("id").alias(id_col),
            F.coalesce("n_links", F.lit(0)).cast(T.LongType()).alias("n_links"),
            F.coalesce("component_id", "id").alias("component_id"),
            F.coalesce("component_id", "id").eqNullSafe(F.col("id")).alias("kept"),
        )
    )
