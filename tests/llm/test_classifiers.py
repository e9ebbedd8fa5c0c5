"""Held-out accuracy and odd rows of the quality and language classifiers."""

from __future__ import annotations

from pyspark.sql import functions as F

from tablelens.llm.jobs import document_languages, document_quality
from tablelens.llm.language import language, learn_languages
from tablelens.llm.quality import learn_quality, quality_score


def test_quality_of_held_out_documents(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    scores = document_quality(spark, sf001)
    assert scores.count() == spark.read.parquet(f"{sf001}/documents.parquet").count()
    held = scores.filter("held_out").join(labels, "doc_id").agg(F.avg(F.expr("int(predicted = quality)"))).first()
    assert held[0] > 0.97


def test_language_of_held_out_documents(spark, sf001):
    found = document_languages(spark, sf001).join(spark.read.parquet(f"{sf001}/documents.parquet"), "doc_id")
    assert found.filter("held_out").agg(F.avg(F.expr("int(lang_pred = lang)"))).first()[0] > 0.97


def test_odd_rows(spark):
    # Made-up rows: missing, blank and sign-only texts, and a table that teaches nothing.
    df = spark.createDataFrame([(1, None, "en", 1), (2, "", None, None), (3, "12 !!", "en", 0), (4, "hello", "en", 1),
                                (5, "bonjour à tous", "fr", 0), (5, "bonjour à tous", "fr", 0)],
                               "doc_id long, text string, lang string, quality int")
    model = learn_languages(df)
    found = [r[0] for r in df.orderBy("doc_id").select(language(F.col("text"), model)).collect()]
    assert [f.lang_pred for f in found[:3]] == ["und"] * 3 and all(f.lang_pred in ("en", "fr") for f in found[3:])
    scores = df.select(quality_score(F.col("text"), learn_quality(df, df.select("doc_id", "quality")))).collect()
    assert all(0 <= r[0] <= 1 for r in scores)
    nothing = df.limit(0)
    assert df.select(quality_score(F.col("text"), learn_quality(nothing, nothing)).alias("s")).distinct().first().s == 0.5
    assert df.select(language(F.col("text"), learn_languages(nothing)).alias("l")).first().l.lang_pred == "und"
