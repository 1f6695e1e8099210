"""The training-data operators applied to a folder of Parquet tables, each over its whole table."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagegraph.llm.fill_in_middle import fill_in_middle, restore_text
from pagegraph.llm.license_notices import license_notices
from pagegraph.llm.line_dedup import line_report
from pagegraph.llm.order_minhash import near_duplicate_classes
from pagegraph.llm.passage_quality import fit_quality, held_out, quality_score
from pagegraph.llm.phrases import best_phrases, frequent_phrases, phrase_scores
from pagegraph.llm.pieces import PieceCoder, decode_pieces, encode_pieces
from pagegraph.llm.source_mix import mix_sources
from pagegraph.llm.surrogates import replace_entities
from pagegraph.llm.toxicity import fit_toxicity, toxicity_score
from pagegraph.llm.vector_links import near_vectors
from pagegraph.llm.winnowing import fingerprints_with_edits

PIECE_MODEL = "piece_bpe_32k.model"
#: Spark leaves settings whose name holds "secret" out of its logs.
SURROGATE_KEY = "spark.pagegraph.surrogateSecret"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def repeated_document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of every document that repeat an earlier line, up to two edited characters."""
    return line_report(_table(spark, tables_dir, "documents"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document, and how alike it is to an edited text and to the next document."""
    return fingerprints_with_edits(_table(spark, tables_dir, "documents"))


def private_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with surrogates for personal data and secrets.

    The key comes from the session setting ``spark.pagegraph.surrogateSecret``.
    Set it to have the same surrogates in every run; without it each session
    draws a key of its own, so that nobody can work out surrogates by guessing.
    """
    key = spark.conf.get(SURROGATE_KEY, None)
    if not key:
        key = secrets.token_hex(32)
        spark.conf.set(SURROGATE_KEY, key)
    return replace_entities(_table(spark, tables_dir, "documents").select("doc_id", "text"), key)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels that are not held out."""
    docs = _table(spark, tables_dir, "documents")
    model = fit_quality(docs, _table(spark, tables_dir, "labels"))
    return docs.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(F.col("text"), model).alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def linked_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of near-duplicate links and component of every vector."""
    return near_vectors(_table(spark, tables_dir, "embeddings"))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources takes of every document."""
    return mix_sources(_table(spark, tables_dir, "documents"))


def piece_coder(folder: str | None = None) -> PieceCoder:
    """The vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return PieceCoder.from_model(os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECE_MODEL))


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece ids of every document and the text that they decode to."""
    coder = piece_coder()
    encoded = _table(spark, tables_dir, "documents").select("doc_id", encode_pieces(F.col("text"), coder).alias("ids"))
    return encoded.select("doc_id", "ids", decode_pieces(F.col("ids"), coder).alias("decoded"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate class of every document; one document of each class is kept."""
    return near_duplicate_classes(_table(spark, tables_dir, "documents")).drop("node")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices of every document: exact places, their first and last word, and all labels.

    The score is 1 for a text with an exact notice, else the share of right
    letters in its best misspelled one, else 0.
    """
    found = _table(spark, tables_dir, "documents").select("doc_id", license_notices(F.col("text")).alias("found"))
    exact = F.filter("found.notices", lambda n: n["exact"])
    labels = lambda notices: F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda n: n["label"]))), ",")
    right = F.transform("found.notices", lambda n: 1 - n["errors"] / (n["end"] - n["start"]))
    return found.select(
        "doc_id",
        "found.n_words",
        F.size(exact).cast("long").alias("n_base"),
        F.array_min(F.transform(exact, lambda n: n["word"])).alias("first_word"),
        F.array_max(F.transform(exact, lambda n: n["word"])).alias("last_word"),
        labels(exact).alias("base_labels"),
        labels(F.col("found.notices")).alias("labels"),
        F.coalesce(F.array_max(right), F.lit(0.0)).alias("score"),
        F.col("found.notices").alias("notices"),
    )


def fill_in_middle_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as a fill-in-middle text: its form, its cuts, and digests of the output and of the restored text."""
    made = _table(spark, tables_dir, "documents").select("doc_id", fill_in_middle(F.col("text"), F.col("doc_id")).alias("made"))
    return made.select(
        "doc_id",
        *[f"made.{name}" for name in ("n", "form", "prefix_chars", "middle_chars")],
        F.sha2("made.output", 256).alias("output_sha256"),
        F.sha2(restore_text(F.col("made.output"), F.col("made.form")), 256).alias("restored_sha256"),
    )


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from confirmed examples that are not held out."""
    docs = _table(spark, tables_dir, "documents")
    model = fit_toxicity(docs, _table(spark, tables_dir, "labels"))
    return docs.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity_score(F.col("text"), model).alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 firmest phrases of each language of the documents."""
    phrases, sizes = frequent_phrases(_table(spark, tables_dir, "documents"))
    best = best_phrases(phrase_scores(phrases)).join(sizes, "lang")
    return best.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
