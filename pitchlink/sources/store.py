"""Where a job keeps the tables it builds.

Every table a job stores is a Parquet folder under one root on shared storage. Reading a stored
table back cuts the lineage of the plan that built it, so a lost executor only recomputes work
since the last stored table, and later plans stay short.

The root defaults to a fresh folder under the cluster's shared checkpoint folder,
``spark.checkpoint.dir``. Only a local session with no such setting gets a temporary folder of
its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def shared_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder, which every executor can reach.

    Uses the folder set by ``spark.checkpoint.dir`` or ``setCheckpointDir``. A local session
    without one gets a new temporary folder; a cluster session without one is an error, because
    a machine-local folder would not survive the loss of that machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local") and not sc.master.startswith("local-cluster"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
    return sc.getCheckpointDir()


class TableStore:
    """Named tables stored as Parquet folders under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_run(cls, spark: SparkSession, prefix: str = "pitchlink") -> "TableStore":
        """A store in a new folder of its own under the shared checkpoint folder."""
        return cls(spark, f"{shared_dir(spark)}/{prefix}/{uuid.uuid4().hex}")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def save(
        self,
        df: DataFrame,
        name: str,
        mode: str = "overwrite",
        partition_by: list[str] | None = None,
    ) -> DataFrame:
        """Write ``df`` as table ``name`` and return the stored table.

        ``mode`` is a Spark save mode: ``overwrite`` replaces an earlier table, ``ignore`` keeps
        it (create if not exists), ``error`` refuses to replace it, ``append`` adds rows.
        """
        writer = df.write.mode(mode)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))
        # An unpartitioned table reads back with the schema it was written with, which saves
        # opening a file footer to infer it; partition columns come back last, so those tables
        # are inferred.
        return self.load(name, None if partition_by else df.schema)

    def load(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))

    def exists(self, name: str) -> bool:
        """True when table ``name`` was written completely (its commit marker is present)."""
        try:
            self.spark.read.text(f"{self.path(name)}/_SUCCESS").count()
            return True
        except AnalysisException:
            return False


def save_as_table(df: DataFrame, table: str, mode: str = "overwrite", path: str | None = None) -> DataFrame:
    """Store ``df`` as a catalog table and return it as read from the catalog.

    ``overwrite`` drops and recreates the table; ``ignore`` creates it only if it is absent;
    ``error`` fails if it exists. The format is the session default (Parquet). With a ``path`` the
    files go there instead of the warehouse, where files of a table that another session's catalog
    knew would be in the way.
    """
    writer = df.write.mode(mode)
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(table)
    return df.sparkSession.table(table)
