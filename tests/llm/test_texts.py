"""Quality, fingerprints, surrogates, quotations, mixing, pieces and notices on small texts."""

from __future__ import annotations

import hashlib
import os
import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pagegraph.llm.jobs import piece_coder
from pagegraph.llm.license_notices import license_notices
from pagegraph.llm.passage_quality import fit_quality, held_out, quality_score
from pagegraph.llm.pieces import PART_SIZE, _in_parts, decode_pieces, encode_pieces
from pagegraph.llm.quotations import link_quotations
from pagegraph.llm.source_mix import mix_sources, mixed_documents, source_targets
from pagegraph.llm.surrogates import replace_entities
from pagegraph.llm.winnowing import fingerprints_with_edits, selected_hashes, selected_positions, with_fingerprint


def test_quality_on_labels_that_were_held_out(spark, data_dir, odd_docs, no_docs):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet")
    model = fit_quality(docs, labels)
    scored = docs.where(held_out(F.col("doc_id"))).join(labels, "doc_id")
    right = scored.select(((quality_score(F.col("text"), model) >= 0.5) == (F.col("quality") == 1)).cast("int").alias("r"))
    assert right.agg(F.avg("r")).first()[0] >= 0.95
    scores = [r[0] for r in odd_docs.select(quality_score(F.col("text"), model)).collect()]
    assert len(scores) == odd_docs.count() and all(0 <= s <= 1 for s in scores)
    assert fit_quality(no_docs, labels).prior == 0.5


def test_fingerprints_of_edited_texts(spark, odd_docs, no_docs):
    rng = random.Random(2)
    texts = [" ".join(rng.choice(["é", "bb", "ccc", "dd d", "漢"]) for _ in range(rng.randrange(60))) for _ in range(40)]
    texts[7] = texts[3]
    docs = spark.createDataFrame([(i * 3, t) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = {r.doc_id // 3: r for r in fingerprints_with_edits(docs, blocks=5).collect()}
    for i, text in enumerate(texts):
        cut, after = len(text) // 4, texts[(i + 1) % len(texts)]
        edited = text[: len(text) - cut] + after[:cut]
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert rows[i].n_chars == len(text)
    assert rows[3].fingerprint == rows[7].fingerprint
    assert fingerprints_with_edits(odd_docs).count() == odd_docs.count()
    assert fingerprints_with_edits(no_docs).count() == 0


def test_selected_runs_are_the_smallest_of_every_window(spark):
    rng = random.Random(5)
    passage = "one two three four five six"
    texts = [" ".join(rng.choice("abcdefg") for _ in range(rng.randrange(40))) for _ in range(30)] + ["a a a a a a a a a", "", "a", "漢字 a 漢字漢字"]
    texts += [" ".join([*rng.choices("stuvwxyz", k=rng.randrange(30)), passage, *rng.choices("hijklmn", k=rng.randrange(30))]) for _ in range(10)]
    df = with_fingerprint(with_fingerprint(spark.createDataFrame(list(enumerate(texts)), "i int, text string"), "text", "runs", window=1), "text", "marks")
    columns = [selected_hashes(F.col("runs")), selected_hashes(F.col("marks")), selected_positions(F.col("marks"))]
    shared = []
    for i, runs, marks, places in df.select("i", *columns).collect():
        expected = []
        for start in range(max(len(runs) - 3, min(len(runs), 1))):
            window = range(start, min(start + 4, len(runs)))
            chosen = min(window, key=lambda at: (runs[at], -at))
            if chosen not in expected:
                expected.append(chosen)
        assert places == expected and marks == [runs[at] for at in expected], texts[i]
        if passage in texts[i]:
            at = len(texts[i].split(passage)[0].split())
            shared.append({mark for mark, place in zip(marks, places) if at <= place <= at + 3})
    assert len(shared) == 10 and set.intersection(*shared)


def test_texts_without_blanks_have_words(spark):
    rng = random.Random(6)
    text = "".join(chr(rng.randrange(0x4E00, 0x9FA0)) for _ in range(400))
    rows = fingerprints_with_edits(spark.createDataFrame([(1, text), (2, text[:200] + "一" + text[201:]), (3, "x")], "doc_id long, text string")).collect()
    first = next(r for r in rows if r.doc_id == 1)
    assert first.near_next > 0.9 and first.near_edited > 0.5


def test_surrogates_keep_kind_and_identity(spark, odd_docs, no_docs):
    # People, numbers and secrets below are made up for the test.
    texts = [
        "Ask Mrs Anna Berg, +1 (337) 555-9217 or x.b12@mail.example.org, card 4436387346764662.",
        "Mrs Anna Berg at 10.2.3.4: password=e3b3ed3cc854. Write to x.b12@mail.example.org!", "Nothing here.",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in replace_entities(docs, "key").collect()}
    assert rows[2].text == texts[2] and rows[2].entities == []
    for part in ("Berg", "555-9217", "x.b12@", "4436387346764662", "10.2.3.4", "e3b3ed3cc854"):
        assert part not in rows[0].text + rows[1].text
    made = [{e.kind: e.surrogate for e in rows[i].entities} for i in (0, 1)]
    assert made[0]["woman"] == made[1]["woman"] and made[0]["email"] == made[1]["email"]
    assert re.fullmatch(r"\+1 \(\d{3}\) \d{3}-\d{4}", made[0]["phone"])
    for i in (0, 1):
        for e in rows[i].entities:
            assert rows[i].text[e.start : e.start + len(e.surrogate)] == e.surrogate
    assert replace_entities(odd_docs, "key").count() == odd_docs.count() and replace_entities(no_docs, "key").count() == 0


def test_secrets_in_capitals_are_replaced(spark):
    # Made-up secrets.
    secrets = ["HUNTERSEVEN", "9233A8EC" * 4, "ABCDEFAB" * 4, "AKIA" + "QWERTYUI" * 2, "Hunterseven"]
    texts = ["PASSWORD = {}", 'SEE "{}"', "SEE {}", "KEY {}", "Api_Key: '{}'"]
    docs = spark.createDataFrame([(i, t.format(x)) for i, (t, x) in enumerate(zip(texts, secrets))], "doc_id long, text string")
    for r in replace_entities(docs, "key").collect():
        assert secrets[r.doc_id] not in r.text and [e.kind for e in r.entities] == ["secret"]


def test_later_mentions_of_a_name_follow_its_surrogate(spark):
    # Made-up people.
    texts = [
        "Mrs Anna Berg came. Anna Berg sat; Berg's hat, Mrs Berg, Anna. Bergen stays.", "Frau Dr. Lind and Mr Otto Berg: Lind, Otto.",
        "Berg has no title here.",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in replace_entities(docs, "key").collect()}
    anna, berg = rows[0].entities[0].surrogate.split(" ")
    assert rows[0].text == f"Mrs {anna} {berg} came. {anna} {berg} sat; {berg}'s hat, Mrs {berg}, {anna}. Bergen stays."
    lind, otto = (e.surrogate for e in rows[1].entities[:2])
    assert rows[1].text == f"Frau Dr. {lind} and Mr {otto}: {lind}, {otto.split(' ')[0]}."
    assert [e.kind for e in rows[1].entities] == ["person", "man", "person", "man"]
    assert rows[2].text == texts[2] and "Berg " not in rows[0].text and "Lind" not in rows[1].text


def test_surrogates_stay_distinct_when_draws_meet(spark):
    # Made-up codes; few digits, so that many draws meet.
    docs = spark.createDataFrame([(i, f"dial {i:02d} {i * 7 % 100:02d} {i * 13 % 100:02d} now") for i in range(100)], "doc_id long, text string")
    made = [r.text for r in replace_entities(docs, "key").collect()]
    assert len(set(made)) == 100 and not set(made) & {r.text for r in docs.collect()}


def test_quoted_messages_become_conversations(spark):
    # Made-up messages.
    rows = [
        (1, 1, "Shall we meet on Monday?"), (2, 2, "> Shall we meet\n> on Monday?\nYes, at noon."),
        (3, 3, ">> Shall we meet on Monday?\n> Yes, at noon.\nFine."), (4, 4, "Something else"), (5, 5, None), (None, 6, "lost"),
    ]
    got = {r.message_id: r for r in link_quotations(spark.createDataFrame(rows, "message_id long, sent_at long, text string")).collect()}
    assert [(got[i].conversation_id, got[i].parent_id, got[i].depth, got[i].position) for i in (1, 2, 3, 4, 5)] == [
        (1, None, 0, 1), (1, 1, 1, 2), (1, 2, 2, 3), (4, None, 0, 1), (5, None, 0, 1),
    ]
    assert got[3].text == "Fine." and got[5].text == "" and None not in got


def test_quotes_of_a_common_text_find_their_own_writer(spark):
    # Made-up messages: many write the same word, and each reply quotes one of them.
    rows = [(1, "Red?"), (2, "Blue?"), (3, "> Red?\nThanks"), (4, "> Blue?\nThanks"), (5, ">> Red?\n> Thanks\nSure"), (6, "> Thanks\nFine")]
    expected = {1: None, 2: None, 3: 1, 4: 2, 5: 3, 6: 4}
    for i in range(10, 400, 2):
        rows += [(i, "Thanks"), (i + 1, f"> Thanks\nWelcome {i}")]
        expected |= {i: None, i + 1: i}
    messages = spark.createDataFrame([(i, i, text) for i, text in rows], "message_id long, sent_at long, text string")
    # Small partitions stay apart, so that the common text spans several.
    merge = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merge)
    spark.conf.set(merge, "false")
    try:
        got = {r.message_id: r.parent_id for r in link_quotations(messages).collect()}
    finally:
        spark.conf.set(merge, before)
    assert got == expected


def test_mix_meets_its_targets(spark, odd_docs, no_docs):
    rng = random.Random(4)
    rows = [(i, rng.choice(["a", "b", "b", "b", "c", None]), "w " * rng.randrange(50)) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    first, again = (sorted(map(tuple, mix_sources(docs).collect())) for _ in range(2))
    assert first == again and len(first) == 600
    source = {i: s for i, s, _ in rows}
    total, weights = sum(r[1] for r in first), {"a": 1, "b": 2, "c": 3, None: 1}
    size = {s: sum(r[1] for r in first if source[r[0]] == s) for s in weights}
    level, held = 0, set()
    while True:
        level = (total - sum(3 * size[s] for s in held)) / sum(w for s, w in weights.items() if s not in held)
        more = {s for s, w in weights.items() if w * level > 3 * size[s]} | held
        if more == held:
            break
        held = more
    for s, w in weights.items():
        target = min(w * level, 3 * size[s])
        mine = [r for r in first if source[r[0]] == s]
        assert all(abs(r[3] - target) < 1e-6 and r[2] == size[s] and r[4] <= 3 * r[1] for r in mine)
        assert abs(sum(r[4] for r in mine) - target) <= 1
    assert mix_sources(odd_docs).count() == odd_docs.count() and mix_sources(no_docs).count() == 0
    assert mixed_documents(odd_docs).columns == odd_docs.columns


def test_mix_counts_rows_of_one_id_apart(spark):
    rows = [(None, s, f"{s}{i} " + "w " * 9) for s in "abc" for i in range(40)] + [(5, "a", "same " * 10)] * 30
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    targets = {r.source: r.target for r in source_targets(docs.select("source", F.lit(10).alias("size"))).collect()}
    got = {r.source: r["count"] for r in mixed_documents(docs).groupBy("source").count().collect()}
    assert all(abs(got[s] * 10 - targets[s]) <= 10 for s in "abc")


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a vocabulary")
def test_a_text_is_encoded_once_for_all_that_is_made_from_its_ids(spark):
    coder, encoded = piece_coder(), spark.sparkContext.accumulator(0)

    class Counted:
        def encode(self, text):
            encoded.add(1)
            return coder.encode(text)

    texts = spark.createDataFrame([("one text",), ("another text",)], "text string")
    ids = texts.select("text", encode_pieces(F.col("text"), Counted()).alias("ids"))
    rows = ids.select("text", "ids", decode_pieces(F.col("ids"), coder).alias("back")).collect()
    assert all(r["ids"] and r["text"] == r["back"] for r in rows) and encoded.value == 2


def test_pieces_decode_to_the_exact_text(spark, odd_docs):
    coder = piece_coder()
    rows = odd_docs.select("text", encode_pieces(F.col("text"), coder).alias("ids")).withColumn("back", decode_pieces(F.col("ids"), coder))
    assert all(r.text == r.back for r in rows.collect())
    rng = random.Random(1)
    price = dict(zip(coder.ids, coder.costs, strict=True))
    cost = dict(zip(coder.pieces, coder.costs, strict=True))
    for size in (3, 40, 900):
        text = "".join(rng.choice("abcdethe▁") for _ in range(size))
        best = [0.0]
        for end in range(1, size + 1):
            best.append(min(best[s] + cost[text[s:end]] for s in range(max(0, end - coder.longest), end) if text[s:end] in cost))
        assert abs(sum(price[i] for i in coder.search(text)) - best[-1]) < 1e-6


def test_coded_texts_leave_a_task_in_parts_of_bounded_size():
    texts = ["x" * 1000] * 1200 + [None, "", "y" * (2 * PART_SIZE), "z"]
    parts = [part.to_pylist() for part in _in_parts(iter(texts), pa.string())]
    assert [text for part in parts for text in part] == texts
    # Without its last text no part is full.
    assert all(sum(len(text or "") for text in part[:-1]) < PART_SIZE for part in parts) and len(parts) == 4


def test_license_notices_and_their_spans(spark, odd_docs):
    texts = ["See é: MIT\n License, GNU Genral Public License; CC-BY-NC.", "it license apache-license", "admit license", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.n for r in docs.select("doc_id", license_notices(F.col("text")).alias("n")).collect()}
    spans = lambda i: [(n.label, n.exact, n.word, texts[i][n.start : n.end]) for n in found[i].notices]
    assert spans(0) == [("mit", True, 2, "MIT\n License"), ("gpl", False, 4, "GNU Genral Public License"), ("cc-by", True, 8, "CC-BY")]
    assert spans(1) == [("apache", True, 2, "apache-license")] and spans(2) == [] and found[3].n_words == 0
    assert odd_docs.select(license_notices(F.col("text"))).count() == odd_docs.count()
