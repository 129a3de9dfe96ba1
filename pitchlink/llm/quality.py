"""Score text quality from the text itself and from where it was found.

A logistic classifier judges each text by its shape. Sites and their sections then get a posterior
share of good texts: a grouped mean of those judgements, shrunk towards the level above. How strongly
it is shrunk follows from how much sites differ, so a site with few texts says little and one with
many speaks for itself. The site's posterior shifts the odds of each of its texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlink.llm.words import bounded_sample, slices, split_words, sum_by_text
from pitchlink.sources.store import TableStore

#: Labelled documents that the classifier learns from, at most.
TRAINING_DOCUMENTS = 20_000
#: Shares are kept this far from 0 and 1, so that their odds stay finite.
MARGIN = 1e-4
FEATURES = ("letters", "capitals", "marks", "letterless", "marked", "repeats", "word length", "log words")


def shape(texts: pa.Array) -> np.ndarray:
    """Features of each text: shares of its characters and words, and two lengths. Empty texts have zeros."""
    rows = [np.zeros((0, len(FEATURES)))]
    for part in slices(texts):
        words = split_words(part)
        count = lambda pattern: pc.count_substring_regex(words.distinct, pattern).to_numpy(zero_copy_only=False)
        length = pc.utf8_length(words.distinct).to_numpy(zero_copy_only=False)
        letters, capitals, marks = count(r"\p{L}"), count(r"\p{Lu}"), count(r"[^\p{L}\p{N}.,]")
        by_word = np.column_stack([length, letters, capitals, marks, letters == 0, marks > 0]).astype(np.float64)
        chars, letters, capitals, marks, letterless, marked = sum_by_text(by_word[words.codes], words.offsets).T
        again = np.zeros(len(words.codes))
        again[1:] = words.codes[1:] == words.codes[:-1]
        again[words.offsets[:-1][words.counts > 0]] = 0  # a text's first word follows nothing
        chars, n = np.maximum(chars, 1), np.maximum(words.counts, 1)
        repeats = sum_by_text(again, words.offsets) / n
        rows.append(
            np.column_stack([
                letters / chars, capitals / np.maximum(letters, 1), marks / chars, letterless / n, marked / n,
                repeats, np.log1p(chars / n), np.log1p(words.counts),
            ])
        )
    return np.concatenate(rows)


def visible_text(html: Column) -> Column:
    """The words of a page's article, or of the whole page if it has none: no tags, scripts, styles or comments."""
    shown = F.regexp_replace(html, r"(?is)<!--.*?-->|<(script|style|head|nav)\b.*?</\1\s*>", " ")
    article = F.regexp_extract(shown, r"(?is)<article\b[^>]*>(.*)</article\s*>", 1)
    text = F.regexp_replace(F.when(article != "", article).otherwise(shown), r"<[^>]*>", " ")
    for name, mark in (("lt", "<"), ("gt", ">"), ("quot", '"'), ("nbsp", " "), ("amp", "&")):
        text = F.replace(text, F.lit(f"&{name};"), F.lit(mark))
    return F.trim(F.regexp_replace(text, r"\s+", " "))


def _fit(features: np.ndarray, labels: np.ndarray, steps: int = 40, ridge: float = 1.0) -> np.ndarray:
    """Logistic coefficients by Newton's method, the constant first."""
    x = np.column_stack([np.ones(len(features)), features])
    beta = np.zeros(x.shape[1])
    penalty = ridge * np.eye(len(beta)) * np.append(0.01, np.ones(len(beta) - 1))
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + penalty
        beta += np.linalg.solve(curve, x.T @ (labels - p) - penalty @ beta)
    return beta


def fit_shape_classifier(
    docs: DataFrame, labels: DataFrame, key: str, text: str, label: str, max_documents: int = TRAINING_DOCUMENTS
) -> np.ndarray:
    """Coefficients learned from at most ``max_documents`` labelled texts; all zero without any."""
    known = labels.select(F.col(key).alias("key"), F.col(label).cast("double").alias("label"))
    chosen = bounded_sample(known.where("key is not null and label in (0, 1)").distinct(), "key", max_documents)

    def features(found: pa.Array) -> pa.Array:
        return pa.array(list(shape(found)), pa.list_(pa.float64()))

    features.__annotations__ = {"found": pa.Array, "return": pa.Array}
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    # The sample's size is bounded, so it may be sent to every executor instead of moving texts.
    sample = texts.join(F.broadcast(chosen), "key")
    rows = sample.select("label", F.arrow_udf(features, "array<double>")("text").alias("features")).collect()
    if not rows:
        return np.zeros(len(FEATURES) + 1)
    return _fit(np.array([r["features"] for r in rows]), np.array([r["label"] for r in rows]))


def _log_odds(share: Column) -> Column:
    kept = F.greatest(F.lit(MARGIN), F.least(F.lit(1 - MARGIN), share))
    return F.log(kept / (1 - kept))


def _posteriors(groups: DataFrame, parent: Column) -> Column:
    """Shares of ``good`` among ``n`` shrunk towards ``parent``, by the method of moments.

    The weight of the parent is that of a number of texts: few if groups differ more than chance
    would make them, many if they do not.
    """
    spread = F.pow(F.col("good") / F.col("n") - parent, 2) * F.col("n")
    chance, differs, n, size = groups.agg(F.sum(parent * (1 - parent)), F.sum(spread), F.sum("n"), F.count("n")).first()
    if not size or not chance:
        return parent
    between = max((differs - chance) / n, 1e-6)
    strength = max(1.0, chance / size / between)
    return (F.col("good") + strength * parent) / (F.col("n") + strength)


def score_quality(
    spark: SparkSession, docs: DataFrame, coefficients: np.ndarray, key: str, text: str, site: str, section: str
) -> DataFrame:
    """One row per row of ``docs``: ``key``, ``text_score`` by the classifier alone, ``site_score`` (the
    posterior of the text's section within its site) and ``score``, all probabilities of a good text.

    Texts without a site or a section form groups of their own. Null texts count as empty ones.
    """

    def judge(found: pa.Array) -> pa.Array:
        features = shape(found)
        return pa.array(1 / (1 + np.exp(-np.clip(features @ coefficients[1:] + coefficients[0], -30, 30))))

    judge.__annotations__ = {"found": pa.Array, "return": pa.Array}
    named = lambda column: F.coalesce(F.concat(F.lit("="), docs[column].cast("string")), F.lit(""))
    judged = TableStore.for_run(spark).save(
        docs.select(
            docs[key].alias("key"),
            named(site).alias("site"),
            named(section).alias("section"),
            F.arrow_udf(judge, "double")(docs[text]).alias("text_score"),
        ),
        "judged",
    )
    counted = F.count(F.lit(1)).alias("n"), F.sum("text_score").alias("good")
    sections = judged.groupBy("site", "section").agg(*counted)
    sites = sections.groupBy("site").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    overall = F.lit(judged.agg(F.coalesce(F.avg("text_score"), F.lit(0.5))).first()[0])
    sites = sites.select("site", _posteriors(sites, overall).alias("above"))
    sections = sections.join(sites, "site")
    sections = sections.select("site", "section", _posteriors(sections, F.col("above")).alias("site_score"))
    odds = _log_odds(F.col("text_score")) + _log_odds(F.col("site_score")) - _log_odds(overall)
    scored = judged.join(sections, ["site", "section"]).withColumn("score", 1 / (1 + F.exp(-odds)))
    return scored.select(F.col("key").alias(key), "text_score", "site_score", "score")
