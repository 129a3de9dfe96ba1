"""Score texts for toxicity with a learned lexicon that also catches misspelled terms.

The lexicon holds word beginnings that are far more common in texts labelled toxic, kept in a trie.
A Levenshtein automaton runs over that trie, so one walk along a word finds the terms it equals or
misspells by one letter. Each find is weighed by its context: between quotation marks, or after a
verb of reporting, it speaks of abuse rather than being abuse.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlink.llm.words import Words, bounded_sample, count_words, ragged_take, slices, split_words

#: Labelled documents that a model learns from, at most.
TRAINING_DOCUMENTS = 20_000
#: Labelled texts that must hold a term, and how much more often toxic ones must hold it.
SUPPORT, RATIO = 4, 8.0
SHORTEST_TERM, LONGEST_TERM = 3, 12
#: Shorter terms are one letter away from too many other words.
SHORTEST_MISSPELLED = 5
#: Words on either side of a find that tell quotation from abuse.
CONTEXT = 6
QUOTED_WEIGHT = 0.3
#: Verbs that introduce someone else's words.
REPORTING = (
    "said", "says", "wrote", "called", "quoted", "sagte", "schrieb", "nannte",
    "dit", "écrit", "appelé", "dijo", "escribió", "llamó",
)
QUOTES = "[\"“”„«»]"
FEATURES = ("abuse", "misspelled", "terms")


def _clean(words: pa.Array) -> pa.Array:
    """Words without the punctuation around them."""
    return pc.replace_substring_regex(words, r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", "")


def _split(texts: pa.Array) -> Words:
    return split_words(pc.utf8_lower(texts))


def _split_clean(texts: pa.Array) -> Words:
    words = _split(texts)
    clean = _clean(words.distinct).dictionary_encode()
    return Words(clean.dictionary, clean.indices.to_numpy()[words.codes], words.offsets)


def _split_beginnings(texts: pa.Array) -> Words:
    """The beginnings of each text's different words, as candidates for terms."""
    words = _split_clean(texts)
    size = max(1, len(words.distinct))
    owners, codes = np.divmod(np.unique(words.owners * size + words.codes), size)
    begun = [[w[:n] for n in range(SHORTEST_TERM, min(len(w), LONGEST_TERM) + 1)] for w in words.distinct.to_pylist()]
    encoded = pa.array([b for begins in begun for b in begins], pa.string()).dictionary_encode()
    offsets = np.concatenate([[0], np.cumsum([len(begins) for begins in begun], dtype=np.int64)])
    flat, ends = ragged_take(encoded.indices.to_numpy(), offsets, codes)
    first = np.searchsorted(owners, np.arange(len(texts) + 1))
    return Words(encoded.dictionary, flat, np.concatenate([[0], ends])[first])


class LexiconAutomaton:
    """Levenshtein automaton of distance one over a trie of terms.

    A state is the set of trie nodes that the letters so far can have reached, each with the number
    of edits spent. States are numbered as words reach them, and each keeps its transitions and the terms
    that end there; most words leave the lexicon after two or three letters.
    """

    #: The number of the state that no term can be reached from.
    LEFT = 0

    def __init__(self, terms: Iterable[str]):
        self.children: list[dict[str, int]] = [{}]
        self.term: list[int] = [-1]
        for number, term in enumerate(terms):
            node = 0
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.term.append(-1)
                node = self.children[node][letter]
            self.term[node] = number
        self.depth = [0] * len(self.children)
        for node, below in enumerate(self.children):
            for child in below.values():
                self.depth[child] = self.depth[node] + 1
        self.numbers: dict[frozenset, int] = {}
        self.states: list[frozenset] = []
        self.moves: list[dict[str, int]] = []
        self.exact: list[int] = []
        self.near: list[int] = []
        self._number(frozenset())
        self.start = self._number(self._closed({(0, 0)}))

    def _number(self, state: frozenset) -> int:
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
            self.moves.append({})
            ends = [(self.term[node], node, edits) for node, edits in state if self.term[node] >= 0]
            self.exact.append(max((term for term, _, edits in ends if not edits), default=-1))
            long_enough = (term for term, node, edits in ends if edits and self.depth[node] >= SHORTEST_MISSPELLED)
            self.near.append(min(long_enough, default=-1))
        return self.numbers[state]

    def _closed(self, state: set[tuple[int, int]]) -> frozenset:
        """Add the nodes reached by leaving out a letter of the term, and drop costlier doubles."""
        state |= {(child, 1) for node, edits in state if not edits for child in self.children[node].values()}
        return frozenset((node, edits) for node, edits in state if not edits or (node, 0) not in state)

    def _move(self, state: int, letter: str) -> int:
        reached: set[tuple[int, int]] = set()
        for node, edits in self.states[state]:
            if letter in self.children[node]:
                reached.add((self.children[node][letter], edits))
            if not edits:
                reached.add((node, 1))
                reached |= {(child, 1) for child in self.children[node].values()}
        after = self.moves[state][letter] = self._number(self._closed(reached))
        return after

    def match(self, word: str) -> tuple[int, int]:
        """``(term, edits)`` for the longest term the word begins with, else for a term that the
        whole word misspells by one letter, else ``(-1, 0)``."""
        state, exact = self.start, -1
        for letter in word:
            after = self.moves[state].get(letter)
            state = self._move(state, letter) if after is None else after
            if state == self.LEFT:
                return exact, 0
            if self.exact[state] >= 0:
                exact = self.exact[state]
        if exact >= 0:
            return exact, 0
        near = self.near[state]
        return (near, 1) if near >= 0 else (-1, 0)


@dataclass
class ToxicityModel:
    terms: list[str]
    #: Log of how much more often toxic texts hold each term.
    weights: np.ndarray
    #: Ordinary words that happen to be one letter away from a term.
    ordinary: frozenset[str] = frozenset()
    coefficients: np.ndarray = field(default_factory=lambda: np.zeros(len(FEATURES) + 1))

    def __post_init__(self) -> None:
        self.automaton = LexiconAutomaton(self.terms)

    def features(self, texts: pa.Array) -> np.ndarray:
        """Per text: weight of exact finds, weight of misspelled finds, number of different terms."""
        rows = [np.zeros((0, len(FEATURES)))]
        for part in slices(texts):
            words = _split(part)
            distinct = _clean(words.distinct).to_pylist()
            found = np.array([self.automaton.match(word) for word in distinct] or [(-1, 0)])
            misspelled = found[:, 1] > 0
            for i in np.flatnonzero(misspelled):
                if distinct[i] in self.ordinary:
                    found[i] = -1, 0
            at = np.flatnonzero(found[words.codes, 0] >= 0) if len(words.codes) else np.zeros(0, np.int64)
            terms, edits = found[words.codes[at]].T if len(at) else (at, at)
            owners = np.searchsorted(words.offsets, at, side="right") - 1
            weight = self.weights[terms] * np.where(self._quoted(words, distinct, at, owners), QUOTED_WEIGHT, 1.0)
            out = np.zeros((len(part), len(FEATURES)))
            np.add.at(out[:, 0], owners[edits == 0], weight[edits == 0])
            np.add.at(out[:, 1], owners[edits > 0], weight[edits > 0])
            pairs = np.unique(owners * len(self.terms) + terms) // max(1, len(self.terms))
            np.add.at(out[:, 2], pairs, 1.0)
            rows.append(np.log1p(out))
        return np.concatenate(rows)

    @staticmethod
    def _quoted(words: Words, distinct: list[str], at: np.ndarray, owners: np.ndarray) -> np.ndarray:
        """Whether quotation marks stand on both sides of each place, or a reporting verb before it."""
        if not len(at):
            return np.zeros(0, bool)
        marks = pc.match_substring_regex(words.distinct, QUOTES).to_numpy(zero_copy_only=False)
        verbs = np.isin(np.array(distinct, dtype=object), REPORTING)
        marked = np.concatenate([[0], np.cumsum(marks[words.codes])])
        reported = np.concatenate([[0], np.cumsum(verbs[words.codes])])
        first = np.maximum(at - CONTEXT, words.offsets[owners])
        last = np.minimum(at + CONTEXT + 1, words.offsets[owners + 1])
        quoted = (marked[at + 1] > marked[first]) & (marked[last] > marked[at])
        return quoted | (reported[at] > reported[first])

    def scores(self, texts: pa.Array) -> np.ndarray:
        features = self.features(texts)
        return 1 / (1 + np.exp(-(features @ self.coefficients[1:] + self.coefficients[0])))


def _lexicon(counts: dict[str, list[int]], toxic: int, clean: int) -> tuple[list[str], np.ndarray]:
    """Word beginnings that tell toxic texts apart; of nested ones only the most telling stays."""
    scored = []
    for term, (in_toxic, in_clean) in counts.items():
        share, other = (in_toxic + 0.5) / (toxic + 1), (in_clean + 0.5) / (clean + 1)
        if in_toxic >= SUPPORT and share >= RATIO * other:
            scored.append((in_toxic * math.log(share / other), len(term), term, math.log(share / other)))
    chosen: dict[str, float] = {}
    parts: set[str] = set()  # beginnings of the terms chosen so far
    for _, _, term, weight in sorted(scored, reverse=True):
        begins = {term[:n] for n in range(1, len(term) + 1)}
        if term not in parts and begins.isdisjoint(chosen):
            chosen[term] = weight
            parts |= begins
    return list(chosen), np.array(list(chosen.values()))


def _logistic(features: np.ndarray, labels: np.ndarray, steps: int = 30, ridge: float = 1e-2) -> np.ndarray:
    """Coefficients by Newton's method, the constant first."""
    x = np.column_stack([np.ones(len(features)), features])
    beta = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (labels - p) - ridge * beta
        beta += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(beta)), slope)
    return beta


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, key: str, text: str, label: str, max_documents: int = TRAINING_DOCUMENTS
) -> ToxicityModel | None:
    """Learn from at most ``max_documents`` labelled texts; None unless there are both kinds.

    ``labels`` holds ``key`` and a 0/1 ``label``. Rows where either is null, and texts that are null
    or missing, are left out.
    """
    known = labels.select(F.col(key).alias("key"), F.col(label).cast("int").cast("string").alias("label"))
    chosen = bounded_sample(known.where("key is not null and label in ('0', '1')").distinct(), "key", max_documents)
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).where("text is not null")
    # The sample's size is bounded, so it may be sent to every executor instead of moving texts.
    sample = texts.join(F.broadcast(chosen), "key")
    totals = dict(sample.groupBy("label").count().collect())
    if len(totals) < 2:
        return None
    by_label = [
        F.sum(F.when(F.col("label") == value, F.col("n")).otherwise(0)).alias(name)
        for name, value in (("toxic", "1"), ("clean", "0"))
    ]
    begun = count_words(sample, _split_beginnings, ["label"], once=True).groupBy("word").agg(*by_label)
    telling = begun.where(
        (F.col("toxic") >= SUPPORT) & (F.col("toxic") * totals["0"] >= RATIO / 2 * F.col("clean") * totals["1"])
    )
    # Their number is bounded by the words of the sample.
    found = {r["word"]: [r["toxic"], r["clean"]] for r in telling.collect()}
    terms, weights = _lexicon(found, totals["1"], totals["0"])
    model = ToxicityModel(terms, weights)

    @F.arrow_udf("boolean")
    def near_miss(found: pa.Array) -> pa.Array:
        return pa.array([model.automaton.match(word)[1] > 0 for word in found.to_pylist()], pa.bool_())

    words = count_words(sample, _split_clean, ["label"], once=True).groupBy("word").agg(*by_label)
    near = words.where(near_miss("word"))
    ordinary = near.where(F.col("clean") * totals["1"] * RATIO >= F.col("toxic") * totals["0"]).select("word")
    model.ordinary = frozenset(row["word"] for row in ordinary.collect())

    @F.arrow_udf("array<double>")
    def features(found: pa.Array) -> pa.Array:
        return pa.array(list(model.features(found)), pa.list_(pa.float64()))

    rows = sample.select("label", features("text").alias("features")).collect()
    model.coefficients = _logistic(np.array([r["features"] for r in rows]), np.array([float(r["label"]) for r in rows]))
    return model


def score_toxicity(docs: DataFrame, text: Column, model: ToxicityModel | None) -> Column:
    """Probability that each text is toxic; null texts score like empty ones, and without a model all score 0."""
    if model is None:
        return F.lit(0.0)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.scores(texts))

    return score(text)
