"""Near duplicates against comparing all pairs of texts. All texts are made up for the test."""

from __future__ import annotations

import random
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pitchlink.llm import near_duplicates
from pitchlink.llm.near_duplicates import drop_near_duplicates, group_near_duplicates, similar
from tests.llm.odd_documents import no_documents, odd_documents


def distance(one, two):
    row = list(range(len(two) + 1))
    for i, a in enumerate(one, 1):
        before, row[0] = row[0], i
        for j, b in enumerate(two, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (a != b))
    return row[-1]


words = st.lists(st.integers(0, 3), max_size=25)


@settings(max_examples=500, deadline=None)
@given(words, words, st.sampled_from([0.5, 0.8, 0.9]))
def test_banded_alignment_equals_edit_distance(one, two, similarity):
    allowed = int(max(len(one), len(two)) * (1 - similarity) + 1e-9)
    assert similar(one, two, similarity) == (distance(one, two) <= allowed)


def edited(draw, words, edits):
    words = list(words)
    for _ in range(edits):
        words[draw.randrange(len(words))] = f"new{draw.random()}"
    return words


@pytest.mark.parametrize("length", [8, 10, 20, 30, 45, 70, 200, 500])
def test_similar_texts_share_a_sketch(length):
    """Scattered edits, each a word changed, added or left out, up to the limit of similarity."""
    draw = random.Random(length)
    for edits in {max(1, int(length * share)) for share in (0.05, 0.1, 0.15, 0.2)}:
        texts = []
        for pair in range(200):
            one = [f"w{pair}x{i}" for i in range(length)]
            two = list(one)
            for at in sorted(draw.sample(range(length), edits), reverse=True):
                kind = draw.choice(["changed", "changed", "added", "left out"])
                two[at : at + (kind != "added")] = [] if kind == "left out" else [f"new{at}"]
            texts += [" ".join(one), " ".join(two)]
        sketches = [set(row["sketches"]) for row in near_duplicates.sketch_texts(pa.array(texts)).to_pylist()]
        found = sum(bool(a & b) for a, b in zip(sketches[::2], sketches[1::2]))
        assert found >= 0.9 * len(texts) / 2, (edits, found)


def test_groups_equal_all_pairs(spark):
    draw = random.Random(5)
    line = "this very common line stands in every one of these texts".split()
    texts = []
    for family in range(12):
        root = [f"w{draw.randrange(400)}" for _ in range(draw.randrange(60, 200))]
        texts += [line + edited(draw, root, draw.randrange(0, 4)) for _ in range(draw.randrange(1, 9))]
    texts += [texts[0]] * 30
    rows = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id int, text string").repartition(5)
    groups = {r["doc_id"]: r["group"] for r in group_near_duplicates(spark, rows).select("doc.doc_id", "group").collect()}
    parent = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if distance(texts[a], texts[b]) <= int(0.2 * max(len(texts[a]), len(texts[b]))):
            old, new = parent[b], parent[a]
            parent = [new if p == old else p for p in parent]
    expected = {frozenset(i for i in range(len(texts)) if parent[i] == p) for p in parent}
    assert expected == {frozenset(i for i in groups if groups[i] == g) for g in groups.values()}


def grouped(spark, texts):
    rows = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id int, text string").repartition(5)
    groups = {r["doc_id"]: r["group"] for r in group_near_duplicates(spark, rows).select("doc.doc_id", "group").collect()}
    return {frozenset(i for i in groups if groups[i] == g) for g in groups.values()}


@pytest.mark.parametrize("block_words", [near_duplicates.BLOCK_WORDS, 4_000])
def test_copies_with_a_passage_of_their_own_join_the_original(spark, monkeypatch, block_words):
    """Each copy is similar to the original alone, which is neither the first nor the last text."""
    monkeypatch.setattr(near_duplicates, "BLOCK_WORDS", block_words)
    draw = random.Random(2)
    original = [f"w{i}" for i in range(100)]
    texts = []
    for copy in range(150):
        at = draw.randrange(101)
        texts.append(original[:at] + [f"own{copy}x{i}" for i in range(18)] + original[at:])
    texts.insert(70, original)
    assert grouped(spark, texts) == {frozenset(range(len(texts)))}


@pytest.mark.parametrize("block_words", [near_duplicates.BLOCK_WORDS, 4_000])
def test_near_copies_are_found_among_pages_of_one_template(spark, monkeypatch, block_words):
    monkeypatch.setattr(near_duplicates, "BLOCK_WORDS", block_words)
    draw = random.Random(3)
    template = [f"t{i}" for i in range(78)]
    texts = []
    for page in range(100):
        own = [f"p{page}x{i}" for i in range(22)]
        texts += [template + own, template + edited(draw, own, 2)]
    order = draw.sample(range(len(texts)), len(texts))
    pairs = {frozenset((order.index(i), order.index(i + 1))) for i in range(0, len(texts), 2)}
    assert grouped(spark, [texts[i] for i in order]) == pairs


def test_odd_documents(spark):
    docs = odd_documents(spark, ["a b", "A b!", "a c"])
    kept = drop_near_duplicates(spark, docs)
    assert kept.columns == docs.columns
    # "a b" is there three times, and the null, empty and blank texts are one group.
    assert kept.count() == docs.count() - 2 - 2
    assert drop_near_duplicates(spark, no_documents(spark)).count() == 0
