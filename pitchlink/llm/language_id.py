"""Identify the language of a text word by word.

A word seen in training scores by its log frequency in each language. An unseen word falls back to
its character n-grams: the longest length at which any of its n-grams was seen decides, down to
single characters. A word without any known character says nothing.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchlink.llm.words import Words, bounded_sample, count_words, letters_and_digits, slices, split_words, sum_by_text

UNDETERMINED = "und"
#: Labelled documents that a model learns from, at most.
TRAINING_DOCUMENTS = 10_000
#: Words that a model keeps, the most frequent ones of each language and as many of every language.
VOCABULARY = 60_000
LONGEST_GRAM = 5
SMOOTHING = 0.5


def _split(texts: pa.Array) -> Words:
    return split_words(letters_and_digits(pc.utf8_lower(texts)))


def _log_ratios(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Log frequencies per language, less their mean, so that words and n-grams share a scale."""
    logs = np.log((counts + SMOOTHING) / (totals + SMOOTHING * len(counts)))
    return (logs - logs.mean(axis=1, keepdims=True)).astype(np.float32)


@dataclass
class LanguageModel:
    languages: list[str]
    prior: np.ndarray
    #: Row of ``word_scores`` for each word, and of ``gram_scores`` for each n-gram.
    words: dict[str, int]
    word_scores: np.ndarray
    grams: dict[str, int]
    gram_scores: np.ndarray

    def _known_grams(self, word: str) -> list[int]:
        padded = f" {word} "
        for n in range(min(LONGEST_GRAM, len(padded)), 0, -1):
            known = [self.grams[g] for i in range(len(padded) - n + 1) if (g := padded[i : i + n]) in self.grams]
            if known:
                return known
        return []

    def word_evidence(self, words: list[str]) -> np.ndarray:
        """One row of log ratios per distinct word."""
        evidence = np.zeros((len(words), len(self.languages)), np.float32)
        rows = np.array([self.words.get(word, -1) for word in words], np.int64)
        seen = rows >= 0
        evidence[seen] = self.word_scores[rows[seen]]
        unseen = np.flatnonzero(~seen)
        grams = [self._known_grams(words[i]) for i in unseen]
        offsets = np.concatenate([[0], np.cumsum([len(g) for g in grams], dtype=np.int64)])
        flat = np.array([row for g in grams for row in g], np.int64)
        sums = sum_by_text(self.gram_scores[flat], offsets)
        evidence[unseen] = sums / np.maximum(np.diff(offsets), 1)[:, None]
        return evidence

    def predict(self, texts: pa.Array) -> pa.Array:
        languages: list[str] = []
        scores: list[float] = []
        for part in slices(texts):
            words = _split(part)
            lettered = pc.match_substring_regex(words.distinct, r"\p{L}").to_numpy(zero_copy_only=False)
            evidence = np.zeros((len(lettered), len(self.languages)), np.float32)
            evidence[lettered] = self.word_evidence(words.distinct.filter(pa.array(lettered)).to_pylist())
            total = sum_by_text(evidence[words.codes], words.offsets) + self.prior
            total -= total.max(axis=1, keepdims=True)
            share = np.exp(total) / np.exp(total).sum(axis=1, keepdims=True)
            best = share.argmax(axis=1)
            known = sum_by_text(lettered[words.codes], words.offsets) > 0
            languages += [self.languages[b] if k else UNDETERMINED for b, k in zip(best, known)]
            scores += np.where(known, share.max(axis=1), 0.0).tolist()
        return pa.StructArray.from_arrays([pa.array(languages, pa.string()), pa.array(scores)], ["lang", "score"])


def fit_language_model(
    docs: DataFrame, key: str, text: str, lang: str, max_documents: int = TRAINING_DOCUMENTS
) -> LanguageModel | None:
    """Learn from at most ``max_documents`` rows with a language and a text; None if there are none."""
    labelled = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    labelled = labelled.where("lang is not null and text is not null")
    chosen = bounded_sample(labelled.select("key", "lang"), "key", max_documents)
    prior = dict(chosen.groupBy("lang").count().collect())
    if not prior:
        return None
    # The sample's size is bounded, so it may be sent to every executor instead of moving texts.
    sample = labelled.join(F.broadcast(chosen.select("key").distinct()), "key", "left_semi")
    most_frequent = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    counted = count_words(sample, _split, ["lang"]).withColumn("place", most_frequent)
    counts = counted.where(F.col("place") <= max(1, VOCABULARY // len(prior))).select("lang", "word", "n").collect()

    languages = sorted(prior)
    column = {name: i for i, name in enumerate(languages)}
    by_word: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(len(languages)))
    by_gram: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(len(languages)))
    for name, word, n in counts:
        by_word[word][column[name]] += n
    for word, row in by_word.items():
        padded, weight = f" {word} ", np.log1p(row)
        for size in range(1, LONGEST_GRAM + 1):
            for start in range(len(padded) - size + 1):
                by_gram[padded[start : start + size]] += weight
    shares = np.array([prior[name] for name in languages]) / sum(prior.values())
    return LanguageModel(languages, np.log(shares), *_table(by_word), *_table(by_gram))


def _table(counts: dict[str, np.ndarray]) -> tuple[dict[str, int], np.ndarray]:
    rows = np.array(list(counts.values())) if counts else np.zeros((1, 1))
    return {name: i for i, name in enumerate(counts)}, _log_ratios(rows, rows.sum(axis=0))


def identify_language(docs: DataFrame, text: Column, model: LanguageModel | None) -> Column:
    """The language of each text as a struct of ``lang`` and ``score``, its probability.

    Null texts and texts without a letter are ``und`` with the score 0, as is every text where no
    model could be learned. Texts in an unknown script get the most frequent language of training,
    with its share as the score.
    """
    if model is None:
        return F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        return shared.value.predict(texts)

    # Spark would repeat a deterministic function in a filter on its result and where the result is used.
    return predict.asNondeterministic()(text)


def keep_identified(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """Drop the documents whose language cannot be told, null texts and texts without a letter, and fill in
    the language where ``lang`` is null.

    All other columns stay as they are. Where no row has a language to learn from, texts with a letter are
    kept and ``lang`` stays null.
    """
    model = fit_language_model(docs, key, text, lang)
    if model is None:
        return docs.where(docs[text].rlike(r"\p{L}"))
    whole = F.struct(*(docs[c] for c in docs.columns)).alias("doc")
    told = docs.select(whole, identify_language(docs, docs[text], model)["lang"].alias("told")).where(F.col("told") != UNDETERMINED)
    filled = {lang: F.coalesce(F.col("doc")[lang], "told")}
    return told.select(*(filled.get(c, F.col("doc")[c]).alias(c) for c in docs.columns))
