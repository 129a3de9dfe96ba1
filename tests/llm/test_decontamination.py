"""Benchmark search against comparing every window of every text."""

from __future__ import annotations

import random
import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from pitchlink.llm import decontamination
from pitchlink.llm.decontamination import PassageSearch, contamination, find_benchmark_passages
from tests.llm.odd_documents import no_documents, odd_documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def brute(text, items, window):
    own, hit, names = words(text), set(), set()
    for name, item in items:
        other = words(item)
        size = min(window, len(other))
        for start in range(len(other) - size + 1 if size else 0):
            for at in range(len(own) - size + 1):
                if own[at : at + size] == other[start : start + size]:
                    hit |= set(range(at, at + size))
                    names.add(name)
    return len(own), hit, sorted(names)


text = st.lists(st.sampled_from(["a", "b", "C", "é", "7", "b-a", ".."]), max_size=30).map(" ".join)


@settings(max_examples=200, deadline=None)
@given(st.lists(text, max_size=4), st.lists(text, max_size=4), st.integers(1, 5))
def test_search_equals_brute_force(texts, items, window):
    named = [(str(i), item) for i, item in enumerate(items)]
    search = PassageSearch([(name, words(item)) for name, item in named], window)
    for found, one in zip(search.search_texts(pa.array(texts, pa.string())).to_pylist(), texts):
        hit = {i for span in found["spans"] for i in range(span["start"], span["end"])}
        assert (found["n_words"], hit, found["items"]) == brute(one, named, window)


def test_large_benchmark_takes_several_passes(spark, monkeypatch):
    draw = random.Random(1)
    items = [(i, " ".join(draw.choices("abcdef", k=20))) for i in range(12)]
    docs = odd_documents(spark, [items[0][1], f"x {items[3][1]} y {items[11][1]}", "nothing here", items[5][1].upper()])
    benchmark = spark.createDataFrame([*items, (99, None), (None, "")], "item_id int, text string")
    one = contamination(find_benchmark_passages(spark, docs, benchmark)).collect()
    monkeypatch.setattr(decontamination, "TABLE_WORDS", 50)
    several = contamination(find_benchmark_passages(spark, docs, benchmark)).collect()
    assert sorted(map(str, one)) == sorted(map(str, several))
    named = [(str(i), item) for i, item in items]
    for row in one:
        n_words, hit, names = brute(row["text"] if len(row["text"] or "") < 10_000 else "", named, 13)
        assert (row["n_hit"], row["items"]) == (len(hit), names)
        assert row["contaminated"] == (len(hit) > 0 and 20 * len(hit) >= row["n_words"])


def test_empty_tables(spark):
    benchmark = spark.createDataFrame([], "item_id int, text string")
    assert contamination(find_benchmark_passages(spark, no_documents(spark), benchmark)).count() == 0
    docs = odd_documents(spark, ["some text"])
    assert {r["n_hit"] for r in contamination(find_benchmark_passages(spark, docs, benchmark)).collect()} == {0}
