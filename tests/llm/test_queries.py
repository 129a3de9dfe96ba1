"""Every column of the text queries against plain Python over the whole tables."""

from __future__ import annotations

import hashlib
import math
import os
import re
import struct
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from pitchlink.llm import queries
from pitchlink.llm.secret_scan import BASE_KINDS
from tests.llm.test_secret_scan import plain as plain_secrets

LOWER = {n: n + 32 for n in range(65, 91)}
SPACED = re.compile(r"[^\x20\x09-\x0D]+")
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


@pytest.fixture(scope="module")
def source(data_dir) -> str:
    odd = f"{data_dir}/odd"
    return odd if os.path.isdir(odd) else f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def texts(spark, source) -> dict[int, str | None]:
    return {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{source}/documents.parquet").collect()}


def in_fold(doc_id: int, parts: int, fold: int) -> bool:
    return crc32(str(doc_id).encode()) % parts == fold


def by_id(found, key: str = "doc_id") -> dict:
    rows = found.collect()
    assert len(rows) == len({r[key] for r in rows})
    return {r[key]: r for r in rows}


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_likelihoods(spark, source, texts):
    found = by_id(queries.document_likelihoods(spark, source))
    assert found.keys() == texts.keys()
    tokens = {i: [*SPACED.findall((t or "").translate(LOWER)), None] for i, t in texts.items()}
    seen = Counter(w for i, words in tokens.items() if not in_fold(i, 10, 0) for w in words)
    total = sum(seen.values())
    for i, words in tokens.items():
        row = found[i]
        assert row["held_out"] == in_fold(i, 10, 0) and row["train_tokens"] == total
        assert (row["n_tokens"], row["n_known"]) == (len(words), sum(w in seen for w in words))
        base = sum(math.log10((seen[w] + 0.1) / (total + 0.1 * (len(seen) + 1))) for w in words)
        assert math.isclose(row["base_score"], base, rel_tol=1e-9)
        assert math.isfinite(row["score"]) and row["score"] < 0


def test_packing(spark, source, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in queries.packed_documents(spark, source).collect():
        pieces[row["doc_id"]].append(row)
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    assert pieces.keys() == texts.keys()
    for i, text in texts.items():
        ids, at = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], 0
        for row in sorted(pieces[i], key=lambda r: r["start"]):
            part = ids[at : at + row["length"]]
            assert row["start"] == at and row["doc_tokens"] == len(ids) and row["length"] == len(part) > 0
            assert row["ids_crc32"] == crc32(struct.pack(f"<{len(part)}I", *part))
            at += len(part)
        assert at == len(ids)
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 4096


def test_languages(spark, source, texts):
    found = by_id(queries.document_languages(spark, source))
    told = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{source}/documents.parquet").collect()}
    learned = {lang for i, lang in told.items() if lang is not None and not in_fold(i, 4, 2)}
    assert found.keys() == texts.keys()
    for i, text in texts.items():
        row = found[i]
        assert row["held_out"] == in_fold(i, 4, 2) and 0 <= row["score"] <= 1
        assert row["lang_pred"] in (learned if any(c.isalpha() for c in text or "") else {"und"})
    unseen = [found[i]["lang_pred"] == lang for i, lang in told.items() if lang and found[i]["held_out"] and texts[i]]
    assert sum(unseen) >= 0.9 * len(unseen) > 0


def test_contamination(spark, source, texts):
    words = lambda text: WORD.findall((text or "").translate(LOWER))
    windows = defaultdict(set)
    for row in spark.read.parquet(f"{source}/benchmark.parquet").collect():
        item = words(row["text"])
        for at in range(max(1, len(item) - 12) if item else 0):
            windows[tuple(item[at : at + 13])].add(str(row["item_id"]))
    sizes, some = {len(w) for w in windows}, 0
    found = by_id(queries.benchmark_contamination(spark, source))
    assert found.keys() == texts.keys()
    for i, text in texts.items():
        own, hit, items = words(text), set(), set()
        for size in sizes:
            for at in range(len(own) - size + 1):
                if there := windows.get(tuple(own[at : at + size])):
                    hit.update(range(at, at + size))
                    items |= there
        dirty = bool(hit) and 20 * len(hit) >= len(own)
        assert tuple(found[i])[1:] == (len(own), len(hit), len(items), sha(",".join(sorted(items))), dirty), i
        some += dirty
    assert some


def test_near_duplicates(spark, source, texts):
    found = by_id(queries.near_duplicate_groups(spark, source))
    assert found.keys() == texts.keys()
    kept, groups = defaultdict(int), defaultdict(set)
    for i, row in found.items():
        kept[row["group_id"]] += row["kept"]
        assert row["kept"] == (row["group_id"] == i)
        if (texts[i] or "").strip():
            groups[texts[i]].add(row["group_id"])
    assert set(kept.values()) == {1} and all(len(ids) == 1 for ids in groups.values())


@pytest.mark.parametrize("label, query", [("toxic", queries.document_toxicity), ("quality", queries.document_quality)])
def test_learned_scores(spark, source, texts, label, query):
    found = by_id(query(spark, source))
    assert found.keys() == texts.keys()
    labels = {r["doc_id"]: r[label] for r in spark.read.parquet(f"{source}/labels.parquet").collect()}
    for i, row in found.items():
        assert row["held_out"] == in_fold(i, 4, 2) and 0 <= row["score"] <= 1
        if label == "toxic":
            assert row["predicted"] == int(row["score"] >= 0.3)
    good, bad = ([found[i]["score"] for i, v in labels.items() if v == value and i in found and found[i]["held_out"]] for value in (1, 0))
    above = sum((g > b) + (g == b) / 2 for g in good for b in bad)
    assert above >= 0.8 * len(good) * len(bad) > 0


def test_secrets(spark, source, texts):
    found, some = by_id(queries.secret_spans(spark, source)), 0
    assert found.keys() == texts.keys()
    for i, text in texts.items():
        spans = plain_secrets(text or "")
        listed = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        row = found[i]
        assert tuple(row)[1:4] == tuple(sum(s[0] == kind for s in spans) for kind in BASE_KINDS)
        assert row["base_sha256"] == sha(",".join(listed)) and set(listed) <= set(row["spans"].split(","))
        some += len(spans)
    assert some


def test_urls(spark, source):
    rules = {("net", "/"): "block", ("example.net", "/en/"): "allow", ("example.com", "/de/"): "block", ("org", "/fr/"): "allow"}
    found = by_id(queries.url_verdicts(spark, source), "page_id")
    pages = spark.read.parquet(f"{source}/pages.parquet").collect()
    assert len(found) == len(pages)
    for page in pages:
        rest = (page["url"] or "").partition("://")[2]
        host = re.split("[/?#]", rest, maxsplit=1)[0]
        path = re.split("[?#]", rest[len(host) :], maxsplit=1)[0]
        host = host.translate(LOWER)
        fits = [(h, p) for h, p in rules if f".{host}".endswith(f".{h}") and path.startswith(p)]
        row = found[page["page_id"]]
        assert (row["host"], row["path"]) == (host, path) and row["verdict"] in ("allow", "block")
        best = max(fits, key=lambda f: len(f[0] + f[1]), default=None)
        assert row["rule"] == (best and best[0] + best[1])
        assert best is None or row["verdict"] == rules[best]


def test_neighbours(spark, source):
    rows = spark.read.parquet(f"{source}/embeddings.parquet").collect()
    usable = lambda v: v is not None and all(x is not None and math.isfinite(x) for x in v) and any(v)
    vectors = {r["vec_id"]: np.array(r["embedding"], float) for r in rows if usable(r["embedding"])}
    found = defaultdict(list)
    for row in queries.nearest_embeddings(spark, source).collect():
        found[row["query_id"]].append((row["rank"], row["vec_id"], row["score"]))
    assert found.keys() == {i for i in vectors if i % 20 == 0}
    hits = wanted = 0
    for i, near in found.items():
        alike = {j: float(v @ vectors[i]) for j, v in vectors.items() if j != i and len(v) == len(vectors[i])}
        near.sort()
        assert [rank for rank, _, _ in near] == list(range(1, min(20, len(alike)) + 1))
        assert all(math.isclose(score, alike[j], rel_tol=1e-9, abs_tol=1e-12) for _, j, score in near)
        assert [(-s, j) for _, j, s in near] == sorted((-s, j) for _, j, s in near)
        best = sorted(alike, key=lambda j: (-alike[j], j))[:20]
        hits, wanted = hits + len({j for _, j, _ in near} & set(best)), wanted + len(best)
    assert hits >= 0.9 * wanted > 0
