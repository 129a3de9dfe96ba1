"""Differences between sources against a plain count of every term."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from pitchlink.llm import queries, source_divergence
from pitchlink.llm.source_divergence import ShareTree
from tests.llm.odd_documents import no_documents, odd_documents

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {n: n + 32 for n in range(65, 91)}


def expected(docs, least=30, top=50):
    counts, held = defaultdict(Counter), defaultdict(Counter)
    for doc in docs:
        lang, source = doc["lang"] or "", doc["source"] or ""
        terms = TERM.findall((doc["text"] or "").translate(LOWER))
        counts[lang, source].update(terms)
        held[lang].update(set(terms))
    rows = []
    for lang in {lang for lang, _ in counts}:
        kept = [t for t, n in held[lang].items() if n >= least]
        sources = {s: own for (l, s), own in counts.items() if l == lang}

        def shares(own):
            total = sum(own[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 1_000_000_000 * (own[t] + 5) // total for t in kept}

        whole = shares(sum(sources.values(), Counter()))
        by_source = {s: shares(own) for s, own in sources.items()}
        for source, own in by_source.items():
            pairs = [(sum(abs(own[t] - other[t]) for t in kept), s) for s, other in by_source.items() if s != source]
            terms = [(own[t] - whole[t], t) for t in kept if sources[source][t] and own[t] > whole[t]]
            for part, found in ("pair", pairs), ("term", terms):
                found.sort(key=lambda f: (-f[0], f[1].encode()))
                ranked = found if part == "pair" else found[:top]
                rows += [(lang, source, part, item, value, rank) for rank, (value, item) in enumerate(ranked, 1)]
    return sorted(rows)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_tables(spark, data_dir, monkeypatch, scale):
    source = f"{data_dir}/{scale}"
    docs = spark.read.parquet(f"{source}/documents.parquet").collect()
    found = queries.source_word_divergence(spark, source)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert [kind for _, kind in found.dtypes[4:]] == ["bigint", "int"]
    assert sorted(map(tuple, found.collect())) == expected(docs)


def test_many_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(source_divergence, "BLOCK_TERMS", 6)
    monkeypatch.setattr(source_divergence, "BLOCK_SOURCES", 4)
    rng = np.random.default_rng(5)
    texts = [" ".join(f"w{chr(97 + n)}" for n in rng.zipf(1.3, 30) % 20) for _ in range(80)]
    docs = odd_documents(spark, texts).selectExpr("*", "concat('s', hash(doc_id) % 11) AS s").drop("source").withColumnRenamed("s", "source")
    found = source_divergence.source_divergence(spark, docs, least_documents=4, top_terms=5)
    assert sorted(map(tuple, found.collect())) == expected(docs.collect(), 4, 5)


def test_languages_without_terms(spark):
    docs = spark.createDataFrame([("x", "a", "1 2"), ("x", "b", None), (None, None, "rare")], "lang string, source string, text string")
    assert sorted(map(tuple, source_divergence.source_divergence(spark, docs).collect())) == [
        ("x", "a", "pair", "b", 0, 1),
        ("x", "b", "pair", "a", 0, 1),
    ]
    assert source_divergence.source_divergence(spark, no_documents(spark)).count() == 0


@pytest.mark.parametrize("shape", [(1, 1), (9, 65), (30, 300), (17, 1000)])
def test_tree_equals_direct_comparison(shape):
    rng = np.random.default_rng(shape[0])
    shares = rng.integers(1, 10**9, shape) * (rng.random(shape) < 0.02)
    unused = rng.integers(1, 1000, shape[0])
    whole = np.where(shares > 0, shares, unused[:, None])
    direct = np.abs(whole[:, None] - whole[None]).sum(axis=2)
    assert (np.triu(ShareTree(shares, unused).distances(), 1) == np.triu(direct, 1)).all()
