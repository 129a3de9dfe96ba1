"""Stored tables kept at one row per key, merged batch by batch.

A :class:`KeyedTable` is partitioned by a hash bucket of one key column. A merge reads only the
buckets that the batch touches, combines them with the batch, and rewrites just those buckets
with dynamic partition overwrite, so the cost of a merge follows the batch, not the table.
Merges are idempotent: replaying a batch, or merging batches in another order, gives the same
table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlink.operators.dedupe import latest_by_key, null_safe_keys
from pitchlink.sources.store import TableStore, shared_dir

BUCKET = "key_bucket"


class KeyedTable:
    """Table ``name`` in ``store`` with one row per ``keys``.

    ``bucket_on`` names the column hashed into ``buckets`` partitions; it must be determined by
    the key (for events, the game key ``id_odsp`` is part of ``id_event``), so that all rows of a
    key share a bucket.
    """

    def __init__(
        self,
        store: TableStore,
        name: str,
        keys: Sequence[str],
        bucket_on: str | None = None,
        buckets: int = 64,
    ):
        self.store = store
        self.name = name
        self.keys = list(keys)
        self.bucket_on = bucket_on or self.keys[0]
        self.buckets = buckets

    def _bucketed(self, df: DataFrame) -> DataFrame:
        return df.withColumn(BUCKET, F.pmod(F.xxhash64(self.bucket_on), F.lit(self.buckets)).cast("int"))

    def exists(self) -> bool:
        """True once a merge has finished, even one without rows."""
        return self.store.exists(self._schema_table)

    @property
    def _schema_table(self) -> str:
        return f"schemas/{self.name}"

    def _stored(self) -> DataFrame:
        """The stored rows with their bucket. The schema is kept beside the table, which may hold no file."""
        return self.store.load(self.name, self.store.load(self._schema_table).schema)

    def read(self) -> DataFrame:
        """The stored rows, without the bucket column."""
        return self._stored().drop(BUCKET)

    def read_buckets_of(self, batch: DataFrame) -> DataFrame:
        """The stored rows of the buckets that ``batch`` falls into.

        Their numbers, of which there are at most ``buckets``, become literals in the plan, so Spark
        opens only those partitions.
        """
        return self._touched(self._bucketed(batch)).drop(BUCKET)

    def _touched(self, batch: DataFrame) -> DataFrame:
        numbers = [row[0] for row in batch.select(BUCKET).distinct().collect()]
        return self._stored().where(F.col(BUCKET).isin(numbers))

    @property
    def _row_key(self) -> list[str]:
        """The key led by its bucket: rows that lie together by bucket need no further shuffle to be grouped by it."""
        return [BUCKET, *self.keys]

    def _write(self, rows: DataFrame, mode: str = "overwrite") -> None:
        """Write ``rows``, which lie together by bucket, so that files follow the buckets."""
        (
            rows.write.mode(mode)
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BUCKET)
            .parquet(self.store.path(self.name))
        )
        if not self.exists():
            self.store.save(rows.limit(0), self._schema_table)

    def _rewrite(self, merged: DataFrame) -> None:
        """Replace the buckets that ``merged`` was read from, which needs a copy of it first."""
        shared_dir(merged.sparkSession)
        self._write(merged.checkpoint(eager=True))

    def merge_latest(self, batch: DataFrame, order: str) -> None:
        """Keep, per key, the row with the greatest ``order`` among stored and batch rows."""
        rows = batch = self._bucketed(batch)
        write = self._write
        if self.exists():
            rows, write = self._touched(batch).unionByName(batch), self._rewrite
        write(latest_by_key(rows.repartition(BUCKET), self._row_key, order))

    def replace(self, batch: DataFrame) -> None:
        """Replace the stored rows of every key in ``batch`` (NULL-safe) by the batch rows."""
        batch = self._bucketed(batch)
        if not self.exists():
            self._write(batch.hint("rebalance", BUCKET))
            return
        old = self._touched(batch)
        kept = old.join(batch, null_safe_keys(old, batch, self.keys), "left_anti")
        self._rewrite(kept.unionByName(batch.select(*kept.columns)).hint("rebalance", BUCKET))

    def insert_new(self, batch: DataFrame) -> None:
        """Append the batch rows whose key is not stored yet; no stored row is read in full or rewritten.

        Running a batch again appends only what an earlier, broken-off run has not stored.
        """
        batch = self._bucketed(batch)
        if self.exists():
            old = self._touched(batch).select(*self.keys)
            batch = batch.join(old, null_safe_keys(batch, old, self.keys), "left_anti")
        self._write(batch.repartition(BUCKET).dropDuplicates(self._row_key), "append")
