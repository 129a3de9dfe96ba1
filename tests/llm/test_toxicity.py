"""Toxicity lexicon: the automaton against edit distance, context and held-out accuracy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pitchlink.llm.toxicity import SHORTEST_MISSPELLED, LexiconAutomaton, ToxicityModel, fit_toxicity_model, score_toxicity
from tests.llm.odd_documents import no_documents, odd_documents
from tests.llm.test_near_duplicates import distance

word = st.text("abc", min_size=1, max_size=8)


@settings(max_examples=500, deadline=None)
@given(st.lists(word, min_size=1, max_size=4, unique=True), word)
def test_automaton_equals_edit_distance(terms, found):
    term, edits = LexiconAutomaton(terms).match(found)
    begins = [t for t in terms if found.startswith(t)]
    near = [t for t in terms if len(t) >= SHORTEST_MISSPELLED and distance(t, found) == 1]
    if begins:
        assert (terms[term], edits) == (max(begins, key=len), 0)
    elif near:
        assert terms[term] in near and edits == 1
    else:
        assert term == -1


def test_quoted_terms_weigh_less():
    model = ToxicityModel(["idiot"], np.array([5.0]))
    plain, quoted, reported, misspelled, none = model.features(
        pa.array(["you idiot go away", 'the word "idiot" is rude', "he said you idiot", "you idiott and idoit", "hello"])
    )
    assert plain[0] > quoted[0] > 0 and plain[0] > reported[0] > 0
    assert none.sum() == 0 and misspelled[0] > 0


def test_held_out_accuracy(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet").where("toxic is not null")
    held_out = F.xxhash64("doc_id") % 4 == 0
    model = fit_toxicity_model(docs, labels.where(~held_out), "doc_id", "text", "toxic")
    told = docs.join(labels.where(held_out), "doc_id").select("toxic", score_toxicity(docs, F.col("text"), model).alias("p"))
    counts = told.groupBy("toxic", (F.col("p") >= 0.3).alias("found")).count().collect()
    n = {(r["toxic"], r["found"]): r["count"] for r in counts}
    assert n[1, True] / (n[1, True] + n.get((1, False), 0)) > 0.85
    assert n.get((0, True), 0) / (n[0, False] + n.get((0, True), 0)) < 0.03


def test_odd_documents(spark):
    docs = odd_documents(spark, ["you moron"] * 8 + ["nice day"] * 8)
    labels = spark.createDataFrame([(i, int(i < 8)) for i in range(16)] + [(None, 1), (3, None), (77, 1)], "doc_id long, toxic int")
    model = fit_toxicity_model(docs, labels, "doc_id", "text", "toxic")
    scores = [r[0] for r in docs.select(score_toxicity(docs, docs["text"], model)).collect()]
    assert len(scores) == docs.count() and all(0 <= s <= 1 for s in scores)
    assert scores[0] > 0.5 > scores[8] and scores[16] == scores[17]
    assert fit_toxicity_model(no_documents(spark), labels, "doc_id", "text", "toxic") is None
    assert docs.select(score_toxicity(docs, docs["text"], None)).distinct().count() == 1
