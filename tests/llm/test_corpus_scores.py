"""Corpus likelihoods: base scores against plain counting, and what the attention model learns."""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitchlink.llm import corpus_scores, language_model
from pitchlink.llm.corpus_scores import score_corpus
from pitchlink.llm.language_model import CLASSES, CONTEXT_SUBWORDS, GROUPS, MEMBERS, WIDTH, WINDOW, AttentionModel
from pitchlink.llm.subwords import default_tokenizer, subword_encoder
from pitchlink.llm.words import count_words
from tests.llm.odd_documents import no_documents, odd_documents


@pytest.fixture(autouse=True)
def short_training(monkeypatch):
    monkeypatch.setattr(AttentionModel.train, "__defaults__", (40,))


def tokens(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), None]


@pytest.mark.parametrize("frequent", [1_000_000, 20])
def test_base_score_equals_plain_counting(spark, monkeypatch, frequent):
    monkeypatch.setattr(corpus_scores, "FREQUENT", frequent)
    docs = odd_documents(spark, ["The cat. the CAT", "the dog ate", "a dog", "unseen é words", "the the"])
    docs = docs.withColumn("training", F.coalesce(F.col("doc_id") % 4 != 3, F.lit(False)))
    scored = {r["doc_id"]: r for r in score_corpus(spark, docs, "training").collect()}
    rows = docs.collect()
    counts = Counter(t for r in rows if r["training"] for t in tokens(r["text"]))
    total = sum(counts.values())
    for row in rows:
        own, got = tokens(row["text"]), scored[row["doc_id"]]
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in own)
        assert (got["n_tokens"], got["n_known"]) == (len(own), sum(counts[t] > 0 for t in own))
        assert got["train_tokens"] == total and got["base_score"] == pytest.approx(base)
        assert math.isfinite(got["score"]) and got["score"] < 0


def test_probabilities_of_short_texts_add_up_to_one_at_most(spark):
    """Words with and without marks after them share their first subword; only one can come next."""
    words = [w + mark for w in ("cat", "dog", "bird", "unheardof") for mark in ("", ",", ".", "!", ",,")]
    learned = [(0, w, True) for w in words[:12] for _ in range(20)] + [(0, "", True)] * 20
    texts = ["", *words, *(f"{a} {b}" for a in words for b in words)]
    docs = spark.createDataFrame([*learned, *((0, t, False) for t in texts)], "doc_id int, text string, training boolean")
    scored = score_corpus(spark, docs, "training").where("not training")
    assert 0.8 < scored.agg(F.sum(F.pow(F.lit(10.0), "score"))).first()[0] < 1.0001


def test_empty_tables(spark):
    empty = no_documents(spark).withColumn("training", F.lit(True))
    assert score_corpus(spark, empty, "training").count() == 0
    unlearned = odd_documents(spark, ["some text"]).withColumn("training", F.lit(False))
    assert all(math.isfinite(r["score"]) for r in score_corpus(spark, unlearned, "training").collect())


def test_what_follows_a_subword_is_counted_in_every_text(spark, monkeypatch):
    texts = ["", "the cat sat on the mat", *(f"the dog number{i} met a cat" for i in range(40))]
    docs = spark.createDataFrame(list(enumerate(texts)), "key long, text string").repartition(3)
    path = default_tokenizer()
    encoder = subword_encoder(path).tokenizer
    end = encoder.get_vocab_size()
    expected = Counter()
    for text in texts:
        ids = [end, *encoder.encode(text, add_special_tokens=False).ids, end]
        expected.update((a % 50, b % 7) for a, b in zip(ids, ids[1:]))
    ids = np.arange(end + 1)
    counted = language_model.pair_counts(language_model.encode_texts(docs, path), ids % 50, ids % 7)
    assert {(a, b): n for (a, b), n in np.ndenumerate(counted) if n} == expected

    words = count_words(docs, language_model.split_lowered)
    whole = language_model.fit_attention_model(docs, words, len(texts))
    monkeypatch.setattr(language_model, "TRAINING_TEXTS", 1)
    sampled = language_model.fit_attention_model(docs, words, len(texts))
    assert np.array_equal(whole.classes, sampled.classes) and np.array_equal(whole.following, sampled.following)


def test_attention_learns_from_every_text(spark, monkeypatch):
    """Only texts outside the sample that starts the training repeat their first word."""
    monkeypatch.setattr(language_model, "TRAINING_TEXTS", 1)
    fit = lambda texts: language_model.fit_attention_model(texts, count_words(texts, language_model.split_lowered), 60)
    texts = [f"{w} met a dog and the {w}" for w in ("cat", "bird", "horse", "mouse") for _ in range(15)]
    docs = spark.createDataFrame(list(enumerate(texts)), "key long, text string").repartition(3)
    before = []
    train_on_all = language_model.train_on_all

    def noted(model, encoded):
        before.append((replace(model), encoded))
        train_on_all(model, encoded)

    monkeypatch.setattr(language_model, "train_on_all", noted)
    after = fit(docs)
    ids = np.concatenate([np.frombuffer(r["ids"], np.uint16) for r in before[0][1].collect()]).astype(np.int64)
    start, trained = (log_probabilities(m, ids, np.array([0, len(ids)])).mean() for m in (before[0][0], after))
    assert trained > start


def small_model(end=40):
    random = np.random.default_rng(3)
    table = lambda *shape: random.standard_normal(shape).astype(np.float32)
    classes = np.arange(end + 1) % CLASSES
    return AttentionModel(
        end, classes, np.arange(end + 1), np.zeros(end + 1), np.full(end + 1, 0.5), np.ones(CLASSES), table(CONTEXT_SUBWORDS + CLASSES, CLASSES) - 5,
        table(CONTEXT_SUBWORDS + CLASSES, WIDTH), table(CONTEXT_SUBWORDS + CLASSES, WIDTH),
        table(CONTEXT_SUBWORDS + CLASSES, WIDTH), table(WINDOW), table(WIDTH, CLASSES),
    )


def log_probabilities(model, ids, offsets):
    return model.log_probabilities(ids, offsets)[0]


def test_windows_score_each_id_once_and_see_no_later_one():
    model, random = small_model(), np.random.default_rng(1)
    texts = [random.integers(0, 40, n) for n in (0, 1, 31, 32, 33, 200)]
    offsets = np.cumsum([0, *map(len, texts)])
    together = log_probabilities(model, np.concatenate(texts), offsets)
    at = 0
    for text in texts:
        own = together[at : at + len(text) + 1]
        at += len(text) + 1
        assert np.allclose(own, log_probabilities(model, text, np.array([0, len(text)])), atol=1e-4) and (own < 0).all()
        changed = np.append(text[: len(text) // 2], random.integers(0, 40, 50))
        other = log_probabilities(model, changed, np.array([0, len(changed)]))
        assert np.allclose(own[: len(text) // 2], other[: len(text) // 2], atol=1e-4)


def test_next_id_probabilities_add_up_to_one():
    model, start = small_model(), [5, 9, 2]
    total = sum(
        np.exp(log_probabilities(model, np.array([*start, i]), np.array([0, 4]))[3]) for i in range(40)
    ) + np.exp(log_probabilities(model, np.array(start), np.array([0, 3]))[3])
    others = CLASSES - 41  # classes without an id in this small vocabulary
    assert total < 1 + 1e-4 and others > 0


def test_training_learns_to_look_back():
    """Each window repeats one id after a marker; only attention can tell which."""
    random = np.random.default_rng(0)
    windows = random.integers(0, 20, (2000, WINDOW + 1))
    windows[:, 10::11] = windows[:, :1] % 5 + 30
    model = small_model()
    model.following[:] = -np.log(CLASSES)
    for name in ("query", "key", "value", "output"):
        setattr(model, name, getattr(model, name) * 0.3)
    before = log_probabilities(model, windows[:50, 1:].ravel(), np.arange(51) * WINDOW).mean()
    model.train(windows, 200)
    assert log_probabilities(model, windows[:50, 1:].ravel(), np.arange(51) * WINDOW).mean() > before + 0.5


def quiet_model():
    """Its context says little, so that no score reaches a bound."""
    model, random = small_model(), np.random.default_rng(5)
    model.group_output = random.standard_normal((WIDTH, GROUPS)).astype(np.float32)
    for name in ("query", "key", "value", "output", "group_output"):
        setattr(model, name, getattr(model, name) * np.float32(0.3))
    return model


def test_an_id_teaches_only_the_group_of_its_class():
    batch = np.random.default_rng(2).integers(0, MEMBERS, (8, WINDOW + 1))
    taught = quiet_model().slopes(batch)["output"].any(axis=0)
    assert taught[:MEMBERS].all() and not taught[MEMBERS:].any()


@pytest.mark.parametrize("name", language_model.TRAINED)
def test_slopes_tell_how_the_loss_changes(name):
    model, random = quiet_model(), np.random.default_rng(4)
    texts = random.integers(0, 40, (20, WINDOW - 1))
    ends = np.full((len(texts), 1), model.end)
    slope = model.slopes(np.hstack([ends, texts, ends]))[name]
    length, weights, losses = np.linalg.norm(slope), getattr(model, name), []
    for step in (0.05, -0.05):
        setattr(model, name, weights + np.float32(step / length) * slope)
        losses.append(-log_probabilities(model, texts.ravel(), np.arange(len(texts) + 1) * (WINDOW - 1)).mean())
    assert (losses[0] - losses[1]) / 0.1 == pytest.approx(length, rel=0.03)


def test_beginnings_are_worked_out_where_asked():
    model, ids, offsets = quiet_model(), np.random.default_rng(6).integers(0, 40, 150), np.array([0, 0, 70, 150])
    asked = np.arange(153) % 3 == 0
    logs, begun = model.log_probabilities(ids, offsets)
    some_logs, some = model.log_probabilities(ids, offsets, asked)
    assert np.allclose(logs, some_logs) and np.allclose(begun[asked], some[asked]) and (begun < 0).all()
    share = model.begin_share(np.arange(model.end + 1))
    follow = [model.log_probabilities(np.append(ids[:5], i), np.array([0, 6]))[0][5] for i in range(40)]
    last = model.log_probabilities(ids[:5], np.array([0, 5]))[0][5]
    # Each id of this model has a class of its own and begins a word half the time.
    assert np.exp(begun[6]) == pytest.approx(np.exp([*follow, last]) @ share[:41], rel=1e-3)


def test_held_out_texts_are_likelier_than_by_word_frequencies(spark, data_dir, monkeypatch):
    monkeypatch.setattr(AttentionModel.train, "__defaults__", (language_model.STEPS,))
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").withColumn("training", F.xxhash64("doc_id") % 10 != 0)
    scored = score_corpus(spark, docs, "training").where("not training")
    score, base = scored.agg(F.sum("score"), F.sum("base_score")).first()
    assert score > base
