"""Likelihood of each text of a corpus.

The attention model predicts each word from the text before it in two ways, and their probabilities
are mixed. It spells the word out in subwords, which covers any word. Or it predicts only the class of
the first subword, and the word follows by its frequency among the training corpus's words of that
class, which knows even rare words by heart. A spelled word is charged for ending where it does, so the
probabilities of all words that can come next, and of the text's end, add up to one. Plain smoothed frequencies give a base to compare with.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlink.llm.language_model import fit_attention_model, split_lowered
from pitchlink.llm.subwords import default_tokenizer, subword_encoder
from pitchlink.llm.words import count_words, slices, sum_by_text
from pitchlink.sources.store import TableStore

#: Words that make up at least one in so many training words are looked up in memory. There cannot
#: be more of them than this number. The others are joined.
FREQUENT = 1_000_000
ADDED = 0.1
#: Share of known words in the probability of a word; spelling has the rest.
KNOWN_SHARE = 0.7
#: Log10 probability of spelling a word that the tokenizer drops.
DROPPED = -6.0
RARE = "array<struct<word:string,log:float,each:float>>"
SCORES = f"struct<n_tokens:long,n_known:long,base:double,score:double,rare:{RARE}>"


def score_corpus(
    spark: SparkSession,
    docs: DataFrame,
    training: str,
    key: str = "doc_id",
    text: str = "text",
    tokenizer: str | None = None,
) -> DataFrame:
    """Score every text with models learned from the rows where the boolean ``training`` is true.

    Tokens are the words between ASCII white space, A-Z lower-cased, and one end per text; a null
    text is an empty one. Columns: ``key``, ``training``, ``n_tokens``, ``n_known`` (tokens that occur in
    training), ``train_tokens`` and, as log10 probabilities of the whole text, ``base_score`` by smoothed
    token frequencies and ``score`` by the mixed model. Repeated rows are scored each on its own,
    and an empty table gives an empty result.
    """
    path = tokenizer or default_tokenizer()
    store = TableStore.for_run(spark)
    texts = docs.select(docs[key].alias("key"), F.coalesce(docs[text], F.lit("")).alias("text"), docs[training].alias("training"))
    learned = texts.where("training").select("key", "text")
    words = store.save(count_words(learned, split_lowered), "words")
    n_texts = learned.count()
    n_words, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    n_tokens = n_words + n_texts
    smoothed = n_tokens + ADDED * (distinct + (n_texts > 0) + 1)

    frequent = dict(words.where(F.col("n") * FREQUENT >= n_words).collect())
    model = fit_attention_model(learned, words, n_texts, tokenizer=path)
    with np.errstate(divide="ignore"):  # the end of a text never goes on with a word
        begins, goes_on = np.log10(model.begins), np.log10(1 - model.begins)
    shared = spark.sparkContext.broadcast((frequent, model, begins, goes_on))

    def score(found: pa.Array) -> pa.Array:
        counts, attention, begins, goes_on = shared.value
        word_share = np.log10(np.maximum(attention.begin_share(np.arange(attention.end)), 1e-30))
        columns: list[list] = [[], [], [], []]
        rare_words: list[pa.Array] = []
        for part in slices(found):
            split = split_lowered(part)
            n = np.array([counts.get(word, 0) for word in split.distinct.to_pylist()] or [0])[split.codes]
            ids, ends = subword_encoder(path).encode(split)
            # Each text has one more entry in by_id than ids, for its end.
            begin = ends[:-1] + split.owners
            at_end = ends[split.offsets[1:]] + np.arange(len(part))
            asked = np.zeros(len(ids) + len(part), bool)
            asked[begin], asked[at_end] = True, True
            logs = attention.log_probabilities(ids, ends[split.offsets], asked)
            by_id, fresh = (log / np.log(10) for log in logs)
            spelled, each = np.full(len(n), DROPPED), np.full(len(n), -np.log10(max(n_tokens, 1)))
            lengths = np.diff(ends)
            has_ids = np.flatnonzero(lengths)
            start, first = begin[has_ids], ids[ends[:-1][has_ids]]
            # The first id begins a word, the others go on with it, and after them another one begins.
            sums = np.concatenate([[0.0], np.cumsum(np.delete(by_id, at_end) + goes_on[ids])])
            spelled[has_ids] = sums[ends[1:][has_ids]] - sums[ends[:-1][has_ids]] - goes_on[first] + begins[first]
            spelled[has_ids] += fresh[start + lengths[has_ids]] - fresh[start]
            kind = attention.classes[first]
            of_class = by_id[start] - attention.log_share[first] / np.log(10) + word_share[kind] - fresh[start]
            # Log10 probability of one occurrence of a word among those that begin alike.
            each[has_ids] = of_class - np.log10(np.maximum(attention.class_words[kind], 1))
            common = n > 0
            logs = np.where(common, mixed(n, each, spelled), 0.0)
            columns[0] += (split.counts + 1).tolist()
            columns[1] += (sum_by_text(common, split.offsets).astype(np.int64) + (n_texts > 0)).tolist()
            base = np.where(common, np.log10((n + ADDED) / smoothed), 0.0)
            columns[2] += (sum_by_text(base, split.offsets) + np.log10((n_texts + ADDED) / smoothed)).tolist()
            columns[3] += (sum_by_text(logs, split.offsets) + by_id[at_end] - fresh[at_end]).tolist()
            rare = np.flatnonzero(~common)
            words = pa.StructArray.from_arrays(
                [
                    split.distinct.take(pa.array(split.codes[rare])).cast(pa.string()),
                    pa.array(spelled[rare].astype(np.float32)),
                    pa.array(each[rare].astype(np.float32)),
                ],
                ["word", "log", "each"],
            )
            bounds = np.searchsorted(rare, split.offsets).astype(np.int32)
            rare_words.append(pa.ListArray.from_arrays(pa.array(bounds), words))
        kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64()]
        whole = [pa.array(c, k) for c, k in zip(columns, kinds)]
        fields = ["n_tokens", "n_known", "base", "score", "rare"]
        return pa.StructArray.from_arrays([*whole, pa.concat_arrays(rare_words)], fields)

    def mixed(n: np.ndarray, each: np.ndarray, spelled: np.ndarray) -> np.ndarray:
        return np.log10(KNOWN_SHARE * n * 10.0**each + (1 - KNOWN_SHARE) * 10.0**spelled)

    scores = F.arrow_udf(score, SCORES)("text").alias("s")
    scored = store.save(texts.select(F.monotonically_increasing_id().alias("row"), "key", "training", scores), "scored")
    rare = scored.select("row", F.inline("s.rare")).join(words, "word", "left")
    base = F.log10((F.coalesce("n", F.lit(0)) + ADDED) / smoothed)
    # Very long words are too improbable for a double, so unknown words keep to logarithms.
    power = lambda log: F.pow(F.lit(10.0), F.col(log).cast("double"))
    known = F.log10(KNOWN_SHARE * F.col("n") * power("each") + (1 - KNOWN_SHARE) * power("log"))
    log = F.coalesce(known, F.col("log") + float(np.log10(1 - KNOWN_SHARE)))
    rest = rare.groupBy("row").agg(F.sum(base).alias("rest"), F.sum(log).alias("rest_score"), F.count("n").alias("known"))
    return scored.join(rest, "row", "left").select(
        F.col("key").alias(key),
        F.col("training").alias(training),
        "s.n_tokens",
        (F.col("s.n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(n_tokens).cast("long").alias("train_tokens"),
        (F.col("s.base") + F.coalesce("rest", F.lit(0.0))).alias("base_score"),
        (F.col("s.score") + F.coalesce("rest_score", F.lit(0.0))).alias("score"),
    )
