"""Readers for the delimited and Parquet inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pitchlink.sources.schemas import SCHEMAS


def read_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    fmt: str | None = None,
    header: bool = True,
    sep: str = ",",
) -> DataFrame:
    """Read one table from ``path``.

    ``fmt`` defaults to ``csv`` for paths ending in ``.csv`` and to ``parquet`` otherwise. A
    declared ``schema`` is applied as given; without one, CSV types are inferred from the data
    (one extra pass) and Parquet uses its own footer. CSV has no null marker other than the empty
    field, so a text such as ``NA`` stays a string.
    """
    if fmt is None:
        fmt = "csv" if path.lower().endswith((".csv", ".csv.gz")) else "parquet"
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "csv":
        return (
            reader.option("header", header)
            .option("sep", sep)
            .option("inferSchema", schema is None)
            .csv(path)
        )
    return reader.format(fmt).load(path)


def read_source(spark: SparkSession, source_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read input table ``name`` (``roster``, ``games``, ...) from ``source_dir`` with its declared schema.

    The file is ``{source_dir}/{name}.{fmt}``; it may be a single file or a folder of parts.
    """
    return read_table(spark, f"{source_dir.rstrip('/')}/{name}.{fmt}", SCHEMAS[name], fmt)


def register(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as a session view called ``name`` so SQL can refer to it; returns ``df``."""
    df.createOrReplaceTempView(name)
    return df
