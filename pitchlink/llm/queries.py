"""The text operators applied to the tables of a source folder.

Each function takes ``(spark, source_dir)``, works on every row of its table and returns one row
per document, page, piece or query hit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlink.llm import (
    centroid_clusters,
    corpus_scores,
    decontamination,
    language_id,
    near_duplicates,
    nearest_neighbours,
    packing,
    quality,
    secret_scan,
    source_divergence,
    token_counts,
    toxicity,
    url_rules,
)

#: Hosts and paths that a crawl of the ``pages`` table allows or blocks before any other rule.
SITE_RULES = (
    url_rules.host_rule("net/", "block"),
    url_rules.host_rule("example.net/en/", "allow"),
    url_rules.host_rule("example.com/de/", "block"),
    url_rules.host_rule("org/fr/", "allow"),
)

#: Documents with this score or more are predicted to be toxic.
TOXIC_SCORE = 0.3
#: Documents with this score or more are kept for training.
GOOD_SCORE = 0.5
#: Longest document, in tokens, that fits one context window.
CONTEXT_TOKENS = 1024


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def _in_fold(parts: int, fold: int) -> Column:
    """Whether the document belongs to a fold by the checksum of its id; a null id counts as ""."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % parts == fold


def document_likelihoods(spark: SparkSession, source_dir: str) -> DataFrame:
    """The log10 probability of each document, learned from nine tenths of them."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    scored = corpus_scores.score_corpus(spark, docs.withColumn("training", ~_in_fold(10, 0)), "training")
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), *scored.columns[2:])


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where the pieces of each tokenized document lie in training sequences of 4096 tokens."""
    pieces = packing.pack_documents(_table(spark, source_dir, "documents"))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely each document is good text, by its shape and by its source and language there.

    Learned from three quarters of the reviewed documents; ``held_out`` marks the rest.
    """
    scored = _judged_documents(spark, source_dir, _table(spark, source_dir, "labels").where(~_in_fold(4, 2)))
    keep = F.col("score") >= GOOD_SCORE
    held_out = _in_fold(4, 2)
    return scored.select("doc_id", held_out.alias("held_out"), "text_score", "site_score", "score", keep.alias("keep"))


def reviewed_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """The score of :func:`document_quality`, learned from every reviewed document."""
    return _judged_documents(spark, source_dir, _table(spark, source_dir, "labels")).select("doc_id", "score")


def _judged_documents(spark: SparkSession, source_dir: str, labels: DataFrame) -> DataFrame:
    docs = _table(spark, source_dir, "documents").select("doc_id", "text", "source", "lang")
    classifier = quality.fit_shape_classifier(docs, labels, "doc_id", "text", "quality")
    return quality.score_quality(spark, docs, classifier, "doc_id", "text", "source", "lang")


def page_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely each web page is good text, by its shape and by its host and section there.

    The classifier is learned from the reviewed documents. A section is the first folder of a path.
    """
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    classifier = quality.fit_shape_classifier(docs, _table(spark, source_dir, "labels"), "doc_id", "text", "quality")
    host, path = url_rules.url_parts(F.col("url"))
    pages = _table(spark, source_dir, "pages").select(
        "page_id", quality.visible_text(F.col("html")).alias("text"), host.alias("host"), F.regexp_extract(path, "^/[^/]*/", 0).alias("section")
    )
    scored = quality.score_quality(spark, pages, classifier, "page_id", "text", "host", "section")
    return scored.join(pages.drop("text"), "page_id").select("page_id", "host", "section", "text_score", "site_score", "score")


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = _table(spark, source_dir, "embeddings")
    return nearest_neighbours.nearest_vectors(vectors, "vec_id", "embedding", F.col("vec_id") % 20 == 0)


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of each document, learned from three quarters of the labelled ones."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text", "lang").withColumn("held_out", _in_fold(4, 2))
    model = language_id.fit_language_model(docs.where("not held_out"), "doc_id", "text", "lang")
    told = docs.select("doc_id", "held_out", language_id.identify_language(docs, docs["text"], model).alias("told"))
    return told.select("doc_id", "held_out", F.col("told.lang").alias("lang_pred"), "told.score")


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from three quarters of the labelled ones."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text").withColumn("held_out", _in_fold(4, 2))
    labels = _table(spark, source_dir, "labels").where(~_in_fold(4, 2))
    model = toxicity.fit_toxicity_model(docs.where("not held_out"), labels, "doc_id", "text", "toxic")
    scored = docs.select("doc_id", "held_out", toxicity.score_toxicity(docs, docs["text"], model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of near duplicates of each document, named by its first document."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    grouped = near_duplicates.group_near_duplicates(spark, docs).select("row", "group", "doc.doc_id")
    first = grouped.where("row = group").select("group", F.col("doc_id").alias("group_id"))
    return grouped.join(first, "group").select("doc_id", "group_id", (F.col("row") == F.col("group")).alias("kept"))


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each document occurs in benchmark items, and in which."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    found = decontamination.find_benchmark_passages(spark, docs, _table(spark, source_dir, "benchmark"))
    return decontamination.contamination(found).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        "contaminated",
    )


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def secret_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and places of the secrets in each document."""
    docs = _table(spark, source_dir, "documents")
    found = docs.select("doc_id", secret_scan.find_secrets(docs["text"]).alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("found", lambda s: s["kind"].isin(*secret_scan.BASE_KINDS))
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in secret_scan.BASE_KINDS),
        F.sha2(_listed(base), 256).alias("base_sha256"),
        _listed(F.col("found")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each page's url may be crawled, by site rules and then by unwanted words."""
    pages = _table(spark, source_dir, "pages").select("page_id", "url")
    judged = url_rules.match_urls(pages, "url", [SITE_RULES, url_rules.UNWANTED])
    site_rule = F.when(F.col("match.tier") == 0, F.col("match.rule"))
    return judged.select(
        "page_id",
        "match.host",
        "match.path",
        site_rule.alias("rule"),
        "match.verdict",
        F.when(F.col("match.tier") > 0, F.col("match.rule")).alias("pattern"),
    )


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context window."""
    docs = _table(spark, source_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    counted = docs.select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), token_counts.count_tokens(docs["text"]).alias("n_tokens")
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def source_word_divergence(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much the sources of each language differ in their words, and the 50 words typical of each."""
    return source_divergence.source_divergence(spark, _table(spark, source_dir, "documents"))


def embedding_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cluster of each embedding among eight, and how tight the clusters are."""
    found = centroid_clusters.cluster_vectors(spark, _table(spark, source_dir, "embeddings"), "vec_id", "embedding")
    return found.withColumn("centroid_sha256", F.sha2(F.array_join("centroid", ","), 256)).drop("centroid")
