"""Toxicity scores: accuracy on labels that were held out, and tables that teach nothing."""

from __future__ import annotations

from pyspark.sql import functions as F

from pagegraph.llm.jobs import document_toxicity
from pagegraph.llm.passage_quality import held_out
from pagegraph.llm.toxicity import fit_toxicity, toxicity_score


def test_held_out_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    scored = document_toxicity(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    counts = scored.where("held_out AND toxic IS NOT NULL").agg(
        F.expr("count_if(predicted = 1 AND toxic = 1)").alias("caught"), F.expr("count_if(toxic = 1)").alias("toxic"),
        F.expr("count_if(predicted = 1 AND toxic = 0)").alias("wrong"), F.expr("count_if(toxic = 0)").alias("clean"),
    ).first()
    assert counts.caught >= 0.9 * counts.toxic
    assert counts.wrong <= 0.02 * counts.clean


def test_held_out_labels_change_nothing(spark):
    # Made-up texts; the word "ghastly" stands for an insult.
    rows = [(i, f"word{i} and some more text " + ("ghastly " if i % 5 == 0 else "") + f"end{i % 7}") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.select("doc_id", F.col("text").contains("ghastly").cast("int").alias("toxic"), F.lit(0).alias("text"))
    wrong = labels.withColumn("toxic", F.when(held_out(F.col("doc_id")), 1 - F.col("toxic")).otherwise(F.col("toxic")))
    scores = [
        {r.doc_id: r.score for r in docs.select("doc_id", toxicity_score(F.col("text"), fit_toxicity(docs, x)).alias("score")).collect()}
        for x in (labels, wrong)
    ]
    assert scores[0] == scores[1]
    assert all((score >= 0.7) == (i % 5 == 0) for i, score in scores[0].items())


def test_odd_and_empty_tables(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(1, 1), (1, 1), (2, None), (None, 1), (5, 0), (9, 1)], "doc_id long, toxic int")
    for docs, known in ((odd_docs, labels), (no_docs, labels), (odd_docs, labels.limit(0))):
        model = fit_toxicity(docs, known)
        scores = [r[0] for r in odd_docs.select(toxicity_score(F.col("text"), model)).collect()]
        assert len(scores) == odd_docs.count() and all(0 <= s <= 1 for s in scores)
        assert no_docs.select(toxicity_score(F.col("text"), model)).count() == 0
