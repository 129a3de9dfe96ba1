"""Language identification: held-out accuracy and texts that say nothing."""

from __future__ import annotations

from pyspark.sql import functions as F

from pitchlink.llm import language_id
from pitchlink.llm.language_id import fit_language_model, identify_language, keep_identified
from tests.llm.odd_documents import no_documents, odd_documents


def test_held_out_accuracy(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").where("lang is not null")
    held_out = F.xxhash64("doc_id") % 4 == 0
    model = fit_language_model(docs.where(~held_out), "doc_id", "text", "lang")
    told = docs.where(held_out).select("lang", identify_language(docs, F.col("text"), model).alias("told"))
    right, n = told.agg(F.avg((F.col("lang") == F.col("told.lang")).cast("int")), F.count("*")).first()
    assert n > 100 and right > 0.98


def test_unseen_words_fall_back_to_their_characters(spark):
    texts = [("the weather is thoughtful", "en"), ("das Wetter ist schön schlecht", "de")] * 3
    docs = spark.createDataFrame([(i, *t) for i, t in enumerate(texts)], "k int, text string, lang string")
    model = fit_language_model(docs, "k", "text", "lang")
    asked = spark.createDataFrame([("thoughts",), ("schlechter",), ("12 34 !",), (None,), ("",), ("中",)], "text string")
    told = [r[0] for r in asked.select(identify_language(asked, F.col("text"), model)["lang"]).collect()]
    assert told[:5] == ["en", "de", "und", "und", "und"] and told[5] in ("de", "en")


def test_rare_language_keeps_its_words(spark, monkeypatch):
    """Many documents of one language leave room for the words of another with only two."""
    monkeypatch.setattr(language_id, "VOCABULARY", 100)
    common = [(i, " ".join(f"w{(i * 7 + k) % 90}" for k in range(40)), "en") for i in range(60)]
    rare = [(100, "kata jarang dari bahasa kecil", "id"), (101, "kata lain dari sini", "id")]
    docs = spark.createDataFrame(common + rare, "k int, text string, lang string")
    model = fit_language_model(docs, "k", "text", "lang")
    assert {"jarang", "bahasa", "sini"} <= set(model.words) and len(model.words) <= 100


def test_odd_documents(spark):
    docs = odd_documents(spark, ["hello there", "more words", "123"])
    kept = keep_identified(docs)
    assert kept.columns == docs.columns
    dropped = {r["doc_id"] for r in docs.select("doc_id").collect()} - {r["doc_id"] for r in kept.collect()}
    assert dropped == {2, 3, 4, 5, 8}
    assert kept.where("lang IS NULL").count() == 0 < docs.where("lang IS NULL").count()
    assert keep_identified(no_documents(spark)).count() == 0
    assert keep_identified(docs.withColumn("lang", F.lit(None).cast("string"))).count() == kept.count()
