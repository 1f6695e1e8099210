"""Line dedup, order MinHash and vector links against brute force."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from pagegraph.llm.line_dedup import drop_repeated_lines, line_report, repeated_lines
from pagegraph.llm.order_minhash import alike, banded_distance, counted_words, drop_near_duplicates, near_duplicate_classes, order_sketch, word_bits
from pagegraph.llm.vector_links import near_vectors
from pagegraph.operators.components import connected_components
from pagegraph.llm.words import text_slices, word_hashes, word_spans


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def classes(n, linked):
    root = list(range(n))
    for _ in range(n):
        for a, b in linked:
            root[a] = root[b] = min(root[a], root[b])
    return root


def edited(rng, items, edits, alphabet):
    items = list(items)
    for _ in range(edits):
        if rng.random() < 0.5:
            items.pop(rng.randrange(len(items)))
        else:
            items.insert(rng.randrange(len(items) + 1), rng.choice(alphabet))
    return items


def test_banded_distance_matches_the_full_table():
    rng = random.Random(1)
    for _ in range(3000):
        a = [rng.randrange(3) for _ in range(rng.randrange(5, 12))]
        b, most = edited(rng, a, rng.randrange(4), [0, 1, 2]), rng.randrange(6)
        assert min(banded_distance(a, b, most), most + 1) == min(distance(a, b), most + 1)


def test_alike_texts_match_the_full_table():
    rng = random.Random(7)
    texts = [[rng.randrange(6) for _ in range(rng.randrange(4, 12))] for _ in range(20)]
    texts += [edited(rng, text, rng.randrange(4), [0, 1, 2]) for text in texts]
    texts += [[], [3]]
    sides = [(a := np.array(text, np.uint64), counted_words(a, np.zeros(len(a), int))) for text in texts]
    for a, x in zip(texts, sides):
        for b, y in zip(texts, sides):
            longest = max(len(a), len(b))
            assert alike(x, y) == (longest > 0 and distance(a, b) <= 0.2 * longest + 1e-9)


def test_word_bits_never_overstate_missing_words():
    draw = random.Random(4)
    texts = [" ".join(draw.choices("abcdefghijklmnop", k=draw.randrange(0, 60))) for _ in range(40)]
    (_, _, cut), = text_slices(pa.array(texts))
    bits = word_bits(cut, 128).tolist()
    for a, x in zip(texts, bits):
        for b, y in zip(texts, bits):
            lacks = sum((m & ~n & (2**64 - 1)).bit_count() for m, n in zip(x, y))
            missing = (Counter(a.split()) - Counter(b.split())).total()
            assert lacks <= missing


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 120)] + [(None, 3)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {**{i: 0 for i in range(21)}, **{i: 100 for i in range(100, 120)}}


def test_repeated_lines_match_brute_force(spark):
    rng = random.Random(3)
    lines = []
    for _ in range(30):
        base = [rng.choice("abcdefgh é") for _ in range(50)]
        lines += ["".join(edited(rng, base, rng.randrange(4), "ab")) for _ in range(5)]
    rng.shuffle(lines)
    linked = [
        (i, j) for i in range(len(lines)) for j in range(i) if distance(lines[i], lines[j]) <= 2
    ]
    root = classes(len(lines), linked)
    docs = spark.createDataFrame([(i, "\n".join(lines[i * 5 : i * 5 + 5])) for i in range(30)], "doc_id long, text string")
    got = {tuple(r) for r in repeated_lines(docs).collect()}
    assert got == {(i // 5, i % 5, r // 5, r % 5) for i, r in enumerate(root) if r != i}
    kept = {r.doc_id: r.text for r in drop_repeated_lines(docs).collect()}
    for d in range(30):
        assert kept[d] == "\n".join(lines[i] for i in range(d * 5, d * 5 + 5) if root[i] == i)


def test_short_lines_repeat_with_fewer_edits(spark):
    rng = random.Random(8)
    lines = ["", " \t", "\u00a0", "}", "}", "a", "b", "", "All rights reserved.", "All rights reserved."]
    for size in (3, 18, 19, 20, 21, 38, 39, 40, 41) * 4:
        base = [rng.choice("abcdefgh é") for _ in range(size - 1)] + ["x"]
        lines += ["".join(edited(rng, base, edits, "ab")) for edits in (0, 0, 1, 2)]
    blank = {i for i, line in enumerate(lines) if not line.strip()}
    near = lambda a, b: distance(a, b) <= min(2, min(len(a), len(b)) // 20)
    linked = [(i, j) for i in range(len(lines)) for j in range(i) if not {i, j} & blank and near(lines[i], lines[j])]
    root = classes(len(lines), linked)
    got = {tuple(r) for r in repeated_lines(spark.createDataFrame([(0, "\n".join(lines))], "doc_id long, text string")).collect()}
    assert got == {(0, i, 0, r) for i, r in enumerate(root) if r != i}


def test_rows_of_one_id_lose_only_their_own_repeated_lines(spark):
    rows = [(1, "seen before\nfirst"), (None, "alone\nseen before"), (None, "other\nunique"), (7, "x\ny"), (7, "z\nx")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = sorted(r.text for r in drop_repeated_lines(docs).collect())
    assert kept == ["alone\nseen before", "first", "other\nunique", "x\ny", "z"]
    found = {(r.doc_id, r.n_repeated) for r in line_report(docs).collect()}
    assert found == {(None, 0), (1, 1), (7, 0), (7, 1)}


def test_near_copies_of_texts_are_one_class(spark):
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdefghij") for _ in range(6)) for _ in range(400)]
    texts, family = [], []
    for f in range(12):
        base = [rng.choice(words) for _ in range(120)]
        for copy in range(6):
            texts.append(" ".join(base if copy < 2 else edited(rng, base, 3, words)))
            family.append(f)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_duplicate_classes(docs).collect()}
    assert got == {i: f * 6 for i, f in enumerate(family)}


@pytest.mark.parametrize("blank", [" ", ""])
def test_recall_of_pairs_down_to_the_limit(blank):
    """Pairs of similarity 0.8 to 1, evenly spread; without blanks each character is a word."""
    rng = random.Random(2)
    words = [chr(0x4E00 + i) for i in range(3000)]
    first, second = [], []
    for pair in range(500):
        base = [rng.choice(words) for _ in range(250)]
        near = list(base)
        for at in rng.sample(range(250), pair // 10):
            near[at] = rng.choice(words)
        first.append(blank.join(base))
        second.append(blank.join(near))
    sketched = []
    for texts in (first, second):
        (_, _, cut), = text_slices(pa.array(texts))
        starts, ends, before = word_spans(cut, characters=True)
        hashes = word_hashes(cut, starts, ends)
        counted = counted_words(hashes, np.repeat(np.arange(len(texts)), np.diff(before)))
        sketched.append((order_sketch(cut)[2], list(zip(np.split(hashes, before[1:-1]), np.split(counted, before[1:-1])))))
    (a_keys, a_words), (b_keys, b_words) = sketched
    assert all(alike(a, b) for a, b in zip(a_words, b_words))
    assert (a_keys == b_keys).any(axis=1).mean() >= 0.9


def test_near_copies_of_a_text_without_blanks(spark):
    rng = random.Random(9)
    base = [chr(0x4E00 + rng.randrange(3000)) for _ in range(400)]
    other = [chr(0x4E00 + rng.randrange(3000)) for _ in range(400)]
    docs = spark.createDataFrame([(1, "".join(base)), (2, "".join([*base[:200], "x", *base[201:]])), (3, "".join(other))], "doc_id long, text string")
    assert {r.doc_id: r.class_id for r in near_duplicate_classes(docs).collect()} == {1: 1, 2: 1, 3: 3}


def test_families_that_share_a_long_passage_stay_apart(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(6))
    passage, texts = [word() for _ in range(150)], []
    for _ in range(10):
        base = passage + [word() for _ in range(60)]
        texts += [" ".join(base), " ".join(base[:-2]), " ".join([word(), *base[1:]])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_duplicate_classes(docs).collect()}
    assert got == {i: i - i % 3 for i in range(len(texts))}


@pytest.mark.parametrize("dims", [3, 40])
def test_vector_links_match_all_pairs(spark, dims):
    rng = np.random.default_rng(dims)
    base = rng.normal(size=(12, dims))
    vectors = np.concatenate([base + rng.normal(size=base.shape) * s for s in (0, 0, 0.1, 0.25, 0.3)])
    labels = [i % 3 for i in range(len(vectors))]
    rows = [(i, v.tolist(), labels[i]) for i, v in enumerate(vectors)]
    n = len(rows)
    rows += [(n, None, 1), (n + 1, [0.0] * dims, 1), (n + 2, [float("nan")] * dims, 1), (n + 3, [None] * dims, 1), (n + 4, base[0].tolist(), None)]
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    near = (unit @ unit.T >= 0.93) & (np.array(labels)[:, None] == labels)
    np.fill_diagonal(near, False)
    root = classes(n, list(zip(*np.nonzero(near), strict=True)))
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors(table, block_vectors=7).collect()}
    assert got == {i: (int(near[i].sum()), root[i]) for i in range(n)} | {i: (0, i) for i in range(n, n + 5)}


def test_awkward_rows(odd_docs, no_docs):
    assert line_report(odd_docs).count() == drop_repeated_lines(odd_docs).count() == odd_docs.count()
    kept = drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    # The two long texts, the repeated row, and null with empty are one class each.
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 2, 5, 7, 8]
    assert line_report(no_docs).count() == drop_near_duplicates(no_docs).count() == drop_repeated_lines(no_docs).count() == 0
