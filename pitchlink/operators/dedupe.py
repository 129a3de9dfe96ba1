"""Deduplication and keyed merges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame) -> DataFrame:
    """One copy of each distinct row; NULLs compare equal."""
    return df.distinct()


def latest_by_key(df: DataFrame, key: str | Sequence[str], order: str, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order``.

    A grouped ``max_by`` over a struct of the wanted columns: each task first reduces its own rows to
    one per key, so repeats of a key are not shuffled. Spark sorts the rows of a task for it, as a
    struct has no fixed width. Rows tied on ``order`` must be identical (as for copies delivered twice).
    """
    keys = [key] if isinstance(key, str) else list(key)
    cols = [c for c in (columns or df.columns) if c not in keys]
    packed = F.struct(*[F.col(c) for c in cols])
    return (
        df.groupBy(*keys)
        .agg(F.max_by(packed, F.col(order)).alias("__latest"))
        .select(*keys, *[F.col(f"__latest.{c}").alias(c) for c in cols])
        .select(*(columns or df.columns))
    )


def null_safe_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & left[k].eqNullSafe(right[k])
    return cond
