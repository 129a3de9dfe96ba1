"""Blocking rules for linking two tables that share no key.

A *block* is the set of rows on both sides whose (non-NULL) match keys are equal. Each rule below
decides from per-block aggregates alone which pairs to emit, so the work is one grouped
aggregation per side plus an equi-join of qualifying blocks. No rule forms all pairs of a block
before deciding.

"Exactly one distinct value in the block" is tested as ``min(value) == max(value)``, which Spark
computes with partial (map-side) aggregation and without a distinct-count expansion, so a block
holding a large share of the rows is combined before the shuffle.

Blocks and links number in proportion to the rows, and Spark takes joined and grouped tables for smaller
than they are. So both sides of a join are always shuffled: no list of links is collected on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _not_null(cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def exclude(df: DataFrame, links: DataFrame | None, col: str) -> DataFrame:
    """Rows of ``df`` whose ``col`` does not occur in ``links`` (an anti-join, NULL-safe on the left)."""
    if links is None:
        return df
    return df.join(links.select(col).hint("merge"), col, "left_anti")


def single_valued_blocks(
    df: DataFrame, keys: Sequence[str], value: str, carry: Sequence[str] = ()
) -> DataFrame:
    """Blocks of ``df`` on ``keys`` whose rows carry exactly one distinct non-NULL ``value``.

    Returns ``keys``, ``value`` and ``carry`` columns; carried columns take the block's smallest
    value, which is the value when ``value`` determines them.
    """
    keys = list(keys)
    aggs = [F.min(value).alias(value), F.max(value).alias("__max_value")]
    aggs += [F.min(c).alias(c) for c in carry]
    return (
        df.where(_not_null(keys + [value]))
        .groupBy(*keys)
        .agg(*aggs)
        .where(F.col(value) == F.col("__max_value"))
        .drop("__max_value")
    )


def _keyed_as(
    df: DataFrame, src: Sequence[str], dst: Sequence[str], *rest: str
) -> DataFrame:
    """``df`` projected to its ``src`` key columns named ``dst``, followed by ``rest``."""
    return df.select(*[F.col(s).alias(d) for s, d in zip(src, dst)], *rest)


def one_to_one(
    left: DataFrame,
    right: DataFrame,
    left_keys: Sequence[str],
    right_keys: Sequence[str],
    left_value: str,
    right_value: str,
    right_carry: Sequence[str] = (),
) -> DataFrame:
    """Pairs ``(left_value, right_value, *right_carry)`` from blocks with one value on each side.

    A block whose key is the left value itself needs no aggregation on the left.
    """
    left_keys, right_keys = list(left_keys), list(right_keys)
    if left_keys == [left_value]:
        lhs = left.where(F.col(left_value).isNotNull()).select(left_value).distinct()
    else:
        lhs = single_valued_blocks(left, left_keys, left_value)
    rhs = _keyed_as(
        single_valued_blocks(right, right_keys, right_value, right_carry),
        right_keys,
        left_keys,
        right_value,
        *right_carry,
    )
    return lhs.join(rhs.hint("merge"), left_keys).select(left_value, right_value, *right_carry)


def one_free_left(
    left_all: DataFrame,
    left_free: DataFrame,
    right_free: DataFrame,
    left_keys: Sequence[str],
    right_keys: Sequence[str],
    left_value: str,
    right_value: str,
    right_carry: Sequence[str] = (),
) -> DataFrame:
    """Blocks with exactly one free left value link every left value of the block to every free right value.

    ``left_all`` holds every left row, linked earlier or not; ``left_free`` and ``right_free`` only
    the rows still free. A block qualifies on its free left values alone; it then emits each
    distinct ``(left_value, right_value)`` of the block. The pairs are part of the result, so
    their number is the output size, and each block holds one free left value by construction.
    """
    left_keys, right_keys = list(left_keys), list(right_keys)
    blocks = single_valued_blocks(left_free, left_keys, left_value).select(*left_keys).hint("merge")
    lhs = (
        left_all.where(_not_null(left_keys + [left_value]))
        .join(blocks, left_keys, "left_semi")
        .select(*left_keys, left_value)
        .distinct()
    )
    rhs = (
        _keyed_as(
            right_free.where(_not_null(right_keys + [right_value])),
            right_keys,
            left_keys,
            right_value,
            *right_carry,
        )
        .join(blocks, left_keys, "left_semi")
        .distinct()
    )
    return lhs.join(rhs.hint("merge"), left_keys).select(left_value, right_value, *right_carry)
