"""Turn raw documents into packed training sequences, stage by stage.

Each stage takes ``(spark, docs, source_dir)`` and returns a DataFrame that is stored before the next
stage reads it, so a lost executor repeats one stage at most.

``docs`` needs the columns ``doc_id``, ``text`` and ``lang``; any others come through unchanged, but for
``n_chars``, which follows the text. Null, empty and letterless texts go in the first stage, repeated rows
in the second, and an empty table passes through all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlink.llm.decontamination import drop_contaminated
from pitchlink.llm.language_id import keep_identified
from pitchlink.llm.near_duplicates import drop_near_duplicates
from pitchlink.llm.packing import pack_documents
from pitchlink.llm.secret_scan import redact_secrets
from pitchlink.sources.store import TableStore


def identified_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told, and fill in missing languages."""
    return keep_identified(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(spark, docs)


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more occurs in benchmark items."""
    benchmark = spark.read.parquet(f"{source_dir}/benchmark.parquet")
    return drop_contaminated(spark, docs, benchmark)


def redacted_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace secrets in the texts; every document stays."""
    clean = redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return clean
    return clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def packed_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Pieces of the remaining documents, placed in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("language", identified_documents),
    ("near_duplicates", distinct_documents),
    ("decontamination", uncontaminated_documents),
    ("secrets", redacted_documents),
    ("packing", packed_documents),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the packed pieces."""
    store = TableStore.for_run(spark, "corpus")
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = store.save(stage(spark, docs, source_dir), name)
    return docs
