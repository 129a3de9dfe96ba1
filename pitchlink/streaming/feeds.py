"""Streaming reads of the event feed and a runner for finite (available-now) stream runs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from pitchlink.sources.schemas import MATCH_EVENTS


def event_stream(
    spark: SparkSession, folder: str, glob: str | None = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Match events as a stream of the Parquet files in ``folder`` whose names match ``glob``
    (all files without one).

    New files that appear in the folder are picked up by later runs; the stream's checkpoint
    records which files were read.
    """
    reader = spark.readStream.schema(MATCH_EVENTS)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def source_feed(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The ``match_events`` table of ``source_dir`` read as a stream, be it one file or a folder of parts.

    The braces make the name a pattern, which the file source resolves to the file itself or to the
    files in the folder.
    """
    return event_stream(spark, f"{source_dir.rstrip('/')}/{{match_events.parquet}}", None, max_files_per_trigger)


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, then stop; a later call resumes from ``checkpoint``."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def each_batch(fn: Callable[[DataFrame], None]) -> Callable[[DataFrame, int], None]:
    """Adapt ``fn(batch)`` to ``foreachBatch``; ``fn`` must be idempotent, as a batch may be replayed.

    The batch is cached while ``fn`` runs, which may read it several times.
    """

    def apply(batch: DataFrame, _batch_id: int) -> None:
        batch.persist()
        try:
            fn(batch)
        finally:
            batch.unpersist()

    return apply
