"""Quality scores: held-out accuracy and the shrinking of small sites."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from pitchlink.llm import queries
from pitchlink.llm.quality import FEATURES, fit_shape_classifier, score_quality, visible_text
from tests.llm.odd_documents import no_documents, odd_documents


def test_held_out_accuracy(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet").where("quality is not null")
    held_out = F.xxhash64("doc_id") % 4 == 0
    classifier = fit_shape_classifier(docs, labels.where(~held_out), "doc_id", "text", "quality")
    scored = score_quality(spark, docs, classifier, "doc_id", "text", "source", "lang").join(labels.where(held_out), "doc_id")
    counts = scored.groupBy("quality", (F.col("score") >= 0.5).alias("good")).count().collect()
    n = {(r["quality"], r["good"]): r["count"] for r in counts}
    assert n[1, True] / (n[1, True] + n.get((1, False), 0)) > 0.97
    assert n[0, False] / (n[0, False] + n.get((0, True), 0)) > 0.6


def test_sites_with_few_texts_stay_near_the_whole(spark):
    good, bad = "plain words in a row", "### $$$ %%% &&&"
    rows = [("big", bad)] * 200 + [("small", bad)] + [("fine", good)] * 400
    docs = spark.createDataFrame([(i, t, s, "x") for i, (s, t) in enumerate(rows)], "doc_id int, text string, site string, part string")
    coefficients = np.zeros(len(FEATURES) + 1)
    coefficients[0], coefficients[1] = -3, 6  # share of letters
    scored = {r["doc_id"]: r for r in score_quality(spark, docs, coefficients, "doc_id", "text", "site", "part").collect()}
    assert scored[0]["site_score"] < scored[200]["site_score"] < scored[300]["site_score"]
    assert scored[0]["text_score"] == scored[200]["text_score"] and scored[0]["score"] < scored[200]["score"]


def test_small_sections_stay_near_their_host(spark):
    good, bad = "plain words in a row", "### $$$ %%% &&&"
    places = {("poor", "/a/"): [bad] * 200, ("poor", "/b/"): [good], ("fine", "/a/"): [good] * 200, ("fine", "/b/"): [good]}
    rows = [(f"{site}{part}", text, site, part) for (site, part), texts in places.items() for text in texts]
    pages = spark.createDataFrame(rows, "url string, text string, host string, section string")
    coefficients = np.zeros(len(FEATURES) + 1)
    coefficients[0], coefficients[1] = -3, 6  # share of letters
    found = {r["url"]: r["site_score"] for r in score_quality(spark, pages, coefficients, "url", "text", "host", "section").collect()}
    assert abs(found["poor/b/"] - found["poor/a/"]) < abs(found["poor/b/"] - found["fine/b/"])


def test_pages_are_judged_by_host_and_section(spark, data_dir):
    source = f"{data_dir}/sf0.01"
    rows = queries.page_quality(spark, source).collect()
    urls = {r["page_id"]: r["url"] for r in spark.read.parquet(f"{source}/pages.parquet").collect()}
    assert len(rows) == len(urls) and all(0 <= r["score"] <= 1 for r in rows)
    assert all(f"{r['host']}{r['section']}" in urls[r["page_id"]].lower() for r in rows)
    assert len({r["site_score"] for r in rows}) <= len({(r["host"], r["section"]) for r in rows})


def test_reviewed_quality_ranks_documents(spark, data_dir):
    source = f"{data_dir}/sf0.01"
    scores = {r["doc_id"]: r["score"] for r in queries.reviewed_quality(spark, source).collect()}
    labels = spark.read.parquet(f"{source}/labels.parquet").where("quality is not null").collect()
    good, bad = ([scores[r["doc_id"]] for r in labels if r["quality"] == q and r["doc_id"] in scores] for q in (1, 0))
    above = sum((g > b) + (g == b) / 2 for g in good for b in bad)
    assert above >= 0.85 * len(good) * len(bad) > 0


def test_visible_text(spark):
    pages = {
        "<head><title>t</title></head><body><nav>menu</nav><article a='1'>One&amp;lt; <b>two</b><script>x</script></article> ad</body>": "One&lt; two",
        "<p>no<!-- <b> --> article</p>\n<STYLE>p{}</style>": "no article",
        "plain": "plain",
        "": "",
        None: None,
    }
    frame = spark.createDataFrame([(html,) for html in pages], "html string")
    assert [tuple(r) for r in frame.select("html", visible_text(F.col("html"))).collect()] == list(pages.items())


def test_odd_documents(spark):
    docs = odd_documents(spark, ["a text", "another"])
    none = fit_shape_classifier(docs, spark.createDataFrame([], "doc_id long, quality int"), "doc_id", "text", "quality")
    assert not none.any()
    assert score_quality(spark, docs, none, "doc_id", "text", "source", "lang").where("score between 0 and 1").count() == docs.count()
    assert score_quality(spark, no_documents(spark), none, "doc_id", "text", "source", "lang").count() == 0
