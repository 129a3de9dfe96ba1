"""The corpus pipeline: what each stage removes and that all but the last keep the columns."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.odd_documents import no_documents, odd_documents


def test_stages_in_order(spark, tmp_path):
    item = " ".join(f"question{i}" for i in range(20))
    spark.createDataFrame([("q1", item)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    copy = " ".join(f"word{i}" for i in range(60))
    docs = odd_documents(spark, [copy, copy + " more", item, "made-up password: hunter22hunter", "42"])
    kept = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = stage(spark, docs, str(tmp_path)).cache()
        assert docs.columns == columns
        kept.append({r["text"] for r in docs.select("text").collect()})
    assert {None, "", "42"} & kept[0] == set() and copy in kept[0]
    assert len({copy, copy + " more"} & kept[1]) == 1 and item in kept[1]
    assert kept[1] - kept[2] == {item}
    assert "made-up [secret]" in kept[3] and len(kept[3]) == len(kept[2])
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    assert {r["doc_id"] for r in pieces.collect()} == {r["doc_id"] for r in docs.collect()}


def test_whole_run(spark, data_dir):
    pieces = corpus_pipeline.run(spark, f"{data_dir}/sf0.001")
    documents = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    assert 0 < pieces.select("doc_id").distinct().count() <= documents.count()


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = no_documents(spark)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path))
    assert docs.count() == 0


def test_columns_that_stages_might_use_themselves_come_through(spark, tmp_path):
    spark.createDataFrame([("q", "none of these words")], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    names = ["found", "n_words", "items", "n_hit", "contaminated", "doc", "told", "row", "sketch", "place"]
    texts = ["the cat sat on the mat", "le chat dort sur le lit", "the dog sat on the cat", "le chien dort sur le chat"]
    rows = [(i, text, lang, *range(len(names))) for i, (text, lang) in enumerate(zip(texts, ["en", "fr", None, None]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, " + ", ".join(f"{n} int" for n in names))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
    expected = [(*row[:2], lang, *row[3:]) for row, lang in zip(rows, ["en", "fr", "en", "fr"])]
    assert sorted(map(tuple, docs.collect())) == expected
