"""Compare two versions of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_changes(before: DataFrame, after: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Rows that only one version has, or whose ``values`` differ.

    Both versions have one row per key, and keys hold no nulls. Returns the ``keys``, ``change`` (``added``,
    ``removed`` or ``changed``) and the structs ``before`` and ``after`` of the values, null where the
    version lacks the row. Two nulls are equal.
    """
    versions = [
        frame.select(*keys, F.struct(*values).alias(name)) for name, frame in (("before", before), ("after", after))
    ]
    change = (
        F.when(F.col("before").isNull(), "added")
        .when(F.col("after").isNull(), "removed")
        .when(~F.col("before").eqNullSafe(F.col("after")), "changed")
    )
    joined = versions[0].join(versions[1], list(keys), "full_outer").withColumn("change", change)
    return joined.where(F.col("change").isNotNull()).select(*keys, "change", "before", "after")
