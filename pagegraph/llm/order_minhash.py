"""Near-duplicate documents by Order MinHash and banded alignment.

Every five-word run of a text carries its occurrence number, so that repeated
runs differ.  Each of several random orders picks the smallest few runs and
keeps them in text order; texts that agree in one such pick are candidates.
A candidate pair is a near duplicate if its words align with a similarity of
0.8 or more: one minus the edit distance in words over the longer word count.

Buckets are never expanded into all pairs.  A first round aligns each text of a
bucket with one pivot; a second round aligns only texts of a bucket that are
still in different classes.  So no candidate link between two classes is lost,
and a group of n near copies costs about n alignments.

Pairs close to the limit share few five-word runs, hence many picks of only two
runs.  Each Chinese, Japanese, Thai or Lao character counts as a word.

Equal texts are one class from the start (by a 64-bit hash of the text), null
and empty texts included.  Texts without any word are alike only if equal.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagegraph.lineage import cut_lineage, packed_state, written_table
from pagegraph.llm.components import bucket_classes, sent_if_small
from pagegraph.llm.words import Texts, mix, text_slices, word_hashes, word_spans

SIMILARITY = 0.8
SHINGLE_WORDS = 5
SAMPLES = 32
PICKS = 2
#: Texts that are compared meet in tiles of about so many by so many.
LEADERS = 32
PARTNERS = 250
#: Bits that stand for the words of a text where many similar texts have to be told apart.
WORD_BITS = 4096
_FACTOR = 0x9E3779B97F4A7C15


def _occurrences(values: np.ndarray, row: np.ndarray) -> np.ndarray:
    """How often each value stood in the same row before."""
    order = np.lexsort((values, row))
    fresh = np.ones(len(row), dtype=bool)
    fresh[1:] = (values[order][1:] != values[order][:-1]) | (row[order][1:] != row[order][:-1])
    place = np.arange(len(row))
    occurrence = np.empty(len(row), dtype=np.uint64)
    occurrence[order] = (place - np.maximum.accumulate(np.where(fresh, place, 0))).astype(np.uint64)
    return occurrence


def word_bits(texts: Texts, size: int = WORD_BITS) -> np.ndarray:
    """``size`` bits for the words of each text, a repeated word counting anew each time, as 64-bit numbers."""
    starts, ends, before = word_spans(texts, characters=True)
    hashes = word_hashes(texts, starts, ends)
    row = np.repeat(np.arange(len(texts)), np.diff(before))
    present = np.zeros((len(texts), size), dtype=bool)
    present[row, (mix(hashes + _occurrences(hashes, row)) % np.uint64(size)).astype(int)] = True
    return np.packbits(present, axis=1).view(np.int64)


def order_sketch(texts: Texts, k: int = SHINGLE_WORDS, samples: int = SAMPLES, picks: int = PICKS):
    """Word count of each text, its set of words as 256 bits, and a matrix of ``samples`` order-preserving picks.

    Texts of fewer than ``k`` words count as one run of all their words.
    """
    starts, ends, before = word_spans(texts, characters=True)
    hashes = word_hashes(texts, starts, ends)
    counts = np.diff(before)
    runs = np.maximum(counts - k + 1, np.minimum(counts, 1))
    keys = np.zeros((len(texts), samples), dtype=np.int64)
    filled = np.flatnonzero(runs)
    present = np.zeros((len(texts), 256), dtype=bool)
    present[np.repeat(np.arange(len(texts)), counts), (hashes & np.uint64(255)).astype(int)] = True
    bits = np.packbits(present, axis=1).view(np.int64)
    if len(filled) == 0:
        return counts, bits, keys
    size = runs[filled]
    first = np.cumsum(size) - size
    row = np.repeat(np.arange(len(filled)), size)
    at = np.repeat(before[filled], size) + np.arange(len(row)) - first[row]
    last = np.repeat(before[filled + 1], size)
    run = np.zeros(len(row), dtype=np.uint64)
    for step in range(k):
        inside = at + step < last
        word = np.where(inside, hashes[np.minimum(at + step, len(hashes) - 1)], np.uint64(step))
        run = mix(run * np.uint64(31) + word)
    labelled = run ^ mix(_occurrences(run, row) + np.uint64(1))
    top = np.uint64(0xFFFFFFFFFFFFFFFF)
    # Where each labelled run stands, found by its value and text.
    apart = np.uint64(_FACTOR)
    placed = labelled + row.astype(np.uint64) * apart
    order = np.argsort(placed)
    placed, text = placed[order], np.arange(len(filled), dtype=np.uint64) * apart
    for sample in range(samples):
        # An odd factor puts the runs in a new order and can be undone.
        factor = int(mix(np.array([sample + 1], np.uint64))[0]) | 1
        rank = labelled * np.uint64(factor)
        back = np.uint64(pow(factor, -1, 1 << 64))
        chosen = np.empty((len(filled), picks), dtype=np.int64)
        for pick in range(picks):
            lowest = np.minimum.reduceat(rank, first)
            at = np.minimum(np.searchsorted(placed, lowest * back + text), len(order) - 1)
            # A text with fewer runs than picks repeats its first run.
            chosen[:, pick] = np.where(lowest == top, first, order[at])
            rank[chosen[:, pick]] = top
        chosen.sort(axis=1)
        key = np.full(len(filled), sample + 1, dtype=np.uint64)
        for pick in range(picks):
            key = mix(key * np.uint64(31) + run[chosen[:, pick]])
        keys[filled, sample] = key.view(np.int64)
    return counts, bits, keys


def banded_distance(a: list[int], b: list[int], most: int) -> int:
    """Edit distance of two sequences if it is at most ``most``, else some larger number.

    One column of the band of ``2 * most + 1`` diagonals is a pair of integers:
    bit ``i`` tells whether the distance rises or falls from one row to the next.
    """
    if abs(len(a) - len(b)) > most:
        return most + 1
    width = 2 * most + 1
    full, top = (1 << width) - 1, 1 << (width - 1)
    where: dict[int, int] = {}
    for i, x in enumerate(a):
        where[x] = where.get(x, 0) | 1 << (i + most)
    up, down, distance = full ^ ((1 << most) - 1), 0, most
    for j, y in enumerate(b):
        same = where.get(y, 0) >> j & full
        diagonal = (((same & up) + up) ^ up) | same | down
        if not diagonal & top:
            distance += 1
        right_up = (down | ~(diagonal | up)) & full
        right_down = diagonal & up
        shifted = (diagonal & full) >> 1
        up = (right_down | ~(shifted | right_up)) & full
        down = shifted & right_up
    # The last column is known at row len(b) + most; walk back up to row len(a).
    extra = len(b) + most - len(a)
    beyond = ((1 << extra) - 1) << (width - 1 - extra)
    return distance - (up & beyond).bit_count() + (down & beyond).bit_count()


def counted_words(hashes: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Word hashes with their occurrence numbers mixed in, in rising order within each row."""
    labelled = mix(hashes + _occurrences(hashes, row))
    return labelled[np.lexsort((labelled, row))]


def alike(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], similarity: float = SIMILARITY) -> bool:
    """Whether two texts align with at least this similarity; each is its word hashes and its :func:`counted_words`."""
    (left, left_words), (right, right_words) = (a, b) if len(a[0]) <= len(b[0]) else (b, a)
    longest = len(right)
    most = int((1 - similarity) * longest + 1e-9)
    if len(left) == 0 or longest - len(left) > most:
        return False
    # Words that only one side has need an edit each.
    found = np.searchsorted(right_words, left_words)
    common = np.count_nonzero(right_words[np.minimum(found, longest - 1)] == left_words)
    if longest - common > most:
        return False
    return np.array_equal(left, right) or banded_distance(left.tolist(), right.tolist(), most) <= most


def _sketches(docs: DataFrame, id_type: T.DataType, samples: int) -> DataFrame:
    """``id, node, n_words, w0 to w3, keys`` of every row; ``node`` stands for the text."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, texts in text_slices(batch.column("text")):
                counts, bits, keys = order_sketch(texts, samples=samples)
                part = batch.slice(first, end - first)
                lists = pa.ListArray.from_arrays(
                    pa.array(np.arange(0, keys.size + 1, samples), pa.int32()), pa.array(keys.ravel())
                )
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("node"), pa.array(counts.astype(np.int64)), *map(pa.array, bits.T), lists],
                    names=["id", "node", "n_words", "w0", "w1", "w2", "w3", "keys"],
                )

    schema = (
        T.StructType()
        .add("id", id_type)
        .add("node", T.LongType())
        .add("n_words", T.LongType())
        .add("w0", T.LongType())
        .add("w1", T.LongType())
        .add("w2", T.LongType())
        .add("w3", T.LongType())
        .add("keys", T.ArrayType(T.LongType()))
    )
    return docs.mapInArrow(sketch, schema)


def _word_bits(texts: DataFrame) -> DataFrame:
    """``node, bits`` of texts, the bits as :func:`word_bits` gives them."""

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, part in text_slices(batch.column("text")):
                for at in range(0, len(part), 1024):
                    offsets = part.offsets[at : at + 1025]
                    some = Texts(part.data[offsets[0] : offsets[-1]], offsets - offsets[0])
                    found = word_bits(some)
                    lists = pa.ListArray.from_arrays(
                        pa.array(np.arange(0, found.size + 1, found.shape[1]), pa.int32()), pa.array(found.ravel())
                    )
                    nodes = batch.column("node").slice(first + at, len(some))
                    yield pa.RecordBatch.from_arrays([nodes, lists], names=["node", "bits"])

    return texts.select("node", "text").mapInArrow(bits, "node long, bits array<long>")


def _tiles(pairs: DataFrame) -> DataFrame:
    """``node, lead, i, j, partners``: the texts that meet in each tile of ``pairs`` (``a, b``).

    Pairs whose ``b`` has the same smallest partner are one group, and a group is
    cut into tiles of about ``LEADERS`` by ``PARTNERS`` texts.  So a text goes to
    a tile once, however many pairs it has there.  Rows of an ``a`` have no partners.
    """
    leads = packed_state(pairs.groupBy("b").agg(F.min("a").alias("lead")))
    grouped = packed_state(pairs.join(leads, "b"))
    rows = leads.groupBy("lead").agg(F.ceil(F.count(F.lit(1)) / PARTNERS).alias("js"))
    columns = grouped.select("lead", "a").distinct().groupBy("lead").agg(F.ceil(F.count(F.lit(1)) / LEADERS).alias("is"))
    dealt = packed_state(
        grouped.join(rows.join(columns, "lead"), "lead").select(
            "a", "b", "lead", F.pmod(F.xxhash64("a"), "is").alias("i"), F.pmod(F.xxhash64("b"), "js").alias("j")
        )
    )
    tile = ["lead", "i", "j"]
    followers = dealt.groupBy(F.col("b").alias("node"), *tile).agg(F.collect_list("a").alias("partners"))
    leaders = dealt.select(F.col("a").alias("node"), *tile).distinct().withColumn("partners", F.lit(None).cast("array<long>"))
    return followers.unionByName(leaders)


def _aligned(pairs: DataFrame, with_texts: Callable[[DataFrame], DataFrame], similarity: float) -> DataFrame:
    """Those of ``pairs`` (``a, b``) whose texts are alike; ``with_texts`` adds the ``text`` of each ``node``.

    A task holds the words of one tile's leaders and passes its other texts by them.
    """

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, leaders = None, {}
        for batch in batches:
            for first, end, texts in text_slices(batch.column("text")):
                starts, ends, before = word_spans(texts, characters=True)
                words = word_hashes(texts, starts, ends)
                counted = counted_words(words, np.repeat(np.arange(len(texts)), np.diff(before)))
                part = batch.slice(first, end - first)
                columns = [part.column(name).to_pylist() for name in ("node", "lead", "i", "j", "partners")]
                links = []
                for at, (node, *place, partners) in enumerate(zip(*columns)):
                    if place != tile:
                        tile, leaders = place, {}
                    own = words[before[at] : before[at + 1]], counted[before[at] : before[at + 1]]
                    if partners is None:
                        leaders[node] = own[0].copy(), own[1].copy()
                    else:
                        links += [(a, node) for a in partners if alike(leaders[a], own, similarity)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([link[side] for link in links], pa.int64()) for side in (0, 1)], names=["a", "b"]
                )

    return (
        with_texts(_tiles(pairs))
        .select("node", "lead", "i", "j", "partners", "text")
        .repartition("lead", "i", "j")
        .sortWithinPartitions("lead", "i", "j", F.col("partners").isNotNull())
        .mapInArrow(verify, "a long, b long")
    )


def near_duplicate_classes(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    similarity: float = SIMILARITY,
    samples: int = SAMPLES,
) -> DataFrame:
    """Class of every document: ``<id_col>, node, class_id, class_size, kept``.

    ``class_id`` is the smallest id of the class and ``kept`` marks the rows that
    carry it; ``node`` is the hash of the text.  Rows with a null id take part;
    a class of such rows alone has a null ``class_id`` and keeps them.
    """
    rows = docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    ).withColumn("node", F.xxhash64("text"))
    sketches = cut_lineage(_sketches(rows, docs.schema[id_col].dataType, samples))
    nodes = cut_lineage(
        sketches.groupBy("node").agg(
            F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.min(F.struct("n_words", "w0", "w1", "w2", "w3")).alias("words"), F.min("keys").alias("keys"),
        )
    )
    members = nodes.where("words.n_words > 0").select(
        F.explode("keys").alias("key"), "node", F.col("words").alias("size"), "copies", F.lit(True).alias("indexed")
    )

    def with_texts(wanted: DataFrame) -> DataFrame:
        """``wanted`` with the ``text`` of each ``node``, taken from the row with its smallest id."""
        wanted = packed_state(wanted.join(nodes.select("node", "id"), "node"))
        return rows.alias("r").join(
            sent_if_small(wanted).alias("w"), (F.col("r.node") == F.col("w.node")) & F.col("r.id").eqNullSafe(F.col("w.id"))
        ).select("w.*", "r.text")

    def alike_texts(pairs: DataFrame) -> DataFrame:
        return _aligned(pairs, with_texts, similarity)

    def detail(wanted: DataFrame) -> DataFrame:
        bits = _word_bits(with_texts(wanted.distinct())).dropDuplicates(["node"])
        return written_table(bits.join(nodes.select("node", "keys"), "node").select("node", F.struct("bits", "keys").alias("detail")))

    def close(x: str, y: str) -> Column:
        """What the similarity allows at most: an edit adds at most one word and takes at most one away."""
        most = F.greatest(f"{x}.n_words", f"{y}.n_words") * (1 - similarity) + 1e-6
        lacks = lambda p, q: sum(
            F.bit_count(F.col(f"{p}.{w}").bitwiseAND(F.bitwise_not(F.col(f"{q}.{w}")))) for w in ("w0", "w1", "w2", "w3")
        )
        return (F.abs(F.col(f"{x}.n_words") - F.col(f"{y}.n_words")) <= most) & (F.greatest(lacks(x, y), lacks(y, x)) <= most)

    def closer(x: str, y: str) -> Column:
        """The same bound on added and missing words, over all their bits.

        Texts that share several buckets meet in the first of them only; each shared bucket would bring the same pair.
        """
        lacks = lambda p, q: F.aggregate(
            F.zip_with(f"{p}.bits", f"{q}.bits", lambda m, n: F.bit_count(m.bitwiseAND(F.bitwise_not(n)))), F.lit(0), lambda total, n: total + n
        )
        longest = F.greatest("a_size.n_words", "size.n_words")
        first = F.array_min(F.array_intersect(f"{x}.keys", f"{y}.keys"))
        return (F.col("key") == first) & (F.greatest(lacks(x, y), lacks(y, x)) <= longest * (1 - similarity) + 1e-6)

    classes = bucket_classes(members, alike_texts, close, detail=detail, closer=closer)
    classed = packed_state(
        nodes.join(classes, "node", "left").select("node", "id", "copies", F.coalesce("component", "node").alias("class"))
    )
    sizes = packed_state(
        classed.groupBy("class").agg(F.min("id").alias("class_id"), F.sum("copies").alias("class_size"))
    )
    labels = packed_state(classed.join(sizes, "class").select("node", "class_id", "class_size"))
    return sketches.join(labels, "node").select(
        F.col("id").alias(id_col), "node", "class_id", "class_size", F.col("id").eqNullSafe(F.col("class_id")).alias("kept")
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each class, the one with the smallest id; columns as they were."""
    kept = near_duplicate_classes(docs, id_col, text_col).where("kept").select(
        F.col(id_col).alias("_kept_id"), F.col("node").alias("_kept_node")
    )
    node = F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))
    return (
        docs.withColumn("_node", node)
        .join(kept.distinct(), F.col(id_col).eqNullSafe(F.col("_kept_id")) & (F.col("_node") == F.col("_kept_node")))
        .drop("_kept_id", "_kept_node")
        .dropDuplicates([id_col, "_node"])
        .drop("_node")
    )
