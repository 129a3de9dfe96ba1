"""Small documents with the oddities that every text operator must take."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, value string, key int, `group` string"


def odd_documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """The texts, and nulls, empty and blank texts, a very long one, a repeated row and extra columns
    whose names operators are likely to use themselves."""
    odd = [None, "", " \n\t ", "a" * 50_000, "one two three. " * 5_000, "\u00a0 \x1c", "é ß 中文 😀"]
    rows = [(i, t, "en" if i % 2 else None, None, None, "r", "v", 1, "g") for i, t in enumerate([*texts, *odd])]
    rows += [rows[0], (None, "no id at all", None, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


def no_documents(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], SCHEMA)
