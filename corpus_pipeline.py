"""From raw documents to training data: clean, deduplicate, mix and encode a corpus.

Each stage takes the documents that the stage before it kept.  ``run`` applies
all of them to the ``documents`` table of a folder; between stages the
documents are written to the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagegraph.lineage import written_table
from pagegraph.llm.jobs import piece_coder
from pagegraph.llm.line_dedup import drop_repeated_lines
from pagegraph.llm.order_minhash import drop_near_duplicates
from pagegraph.llm.passage_quality import fit_quality, quality_score
from pagegraph.llm.pieces import encode_pieces
from pagegraph.llm.source_mix import mixed_documents


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose passages score 0.5 or more, learned from the ``labels`` table."""
    model = fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(quality_score(F.col("text"), model) >= 0.5)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that an earlier document or line already holds."""
    return drop_repeated_lines(docs).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the target weights of their sources ask for."""
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with the ids of their pieces."""
    return docs.withColumn("piece_ids", encode_pieces(F.col("text"), piece_coder()))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", remove_repeated_lines),
    ("near-duplicate documents", keep_one_of_each_class),
    ("source mix", mix),
    ("piece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = written_table(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
