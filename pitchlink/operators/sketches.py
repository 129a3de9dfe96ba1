"""Approximate aggregates with stated error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_median_by(df: DataFrame, key: str, value: str, accuracy: int = 10_000, alias: str = "median") -> DataFrame:
    """An element of each group whose rank is within ``n / accuracy`` of the middle.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so its memory is bounded by
    ``accuracy`` whatever the group size.
    """
    return df.groupBy(key).agg(F.percentile_approx(F.col(value), 0.5, accuracy).alias(alias))


def approx_distinct_by(df: DataFrame, key: str, value: str, rsd: float = 0.01, alias: str = "n") -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL ``value`` per ``key``; ``rsd`` is the relative
    standard deviation (small counts are counted nearly exactly)."""
    return df.groupBy(key).agg(F.approx_count_distinct(F.col(value), rsd).alias(alias))


def top_by_sum(df: DataFrame, key: str, value: str, k: int, alias: str = "total") -> DataFrame:
    """The ``k`` keys with the largest sum of ``value``, ties broken by key.

    Sums are exact: partial aggregation folds each key map-side, so only one row per key and
    partition crosses the shuffle, and the final top-``k`` keeps ``k`` rows per partition. An
    exact count trivially meets any count-error bound a sketch would give.
    """
    totals = df.groupBy(key).agg(F.sum(value).cast("bigint").alias(alias))
    return totals.orderBy(F.desc(alias), F.asc(key)).limit(k)
