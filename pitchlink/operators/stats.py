"""Grouped statistics used by the reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window


def median_by(df: DataFrame, key: str, value: str, alias: str = "median") -> DataFrame:
    """Exact median of ``value`` per ``key`` (NULL keys form one group), interpolated for even counts.

    ``percentile`` merges per-partition value counts, so its memory grows with the distinct values
    in a group, not with its rows.
    """
    return df.groupBy(key).agg(F.percentile(F.col(value), 0.5).alias(alias))


def histogram(df: DataFrame, value: str, width: int, alias: str = "bin_start") -> DataFrame:
    """Counts ``n`` per bin of ``width``; ``bin_start = width * floor(value / width)``."""
    start = (F.floor(F.col(value) / F.lit(width)) * F.lit(width)).cast("bigint")
    return df.groupBy(start.alias(alias)).agg(F.count(F.lit(1)).alias("n"))


def repeated(df: DataFrame, key: str, alias: str = "c") -> DataFrame:
    """Values of ``key`` on more than one row, with their row count."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(alias)).where(F.col(alias) > 1)


def top_k_with_ties(
    df: DataFrame, partition: Sequence[str], order: Column, k: int, rank_alias: str = "rank"
) -> DataFrame:
    """Rows whose rank within ``partition`` is at most ``k``; ties at the cut are all kept.

    rank = 1 + number of rows in the partition that sort strictly before the row.
    """
    w = Window.partitionBy(*partition).orderBy(order)
    return df.withColumn(rank_alias, F.rank().over(w)).where(F.col(rank_alias) <= k)
