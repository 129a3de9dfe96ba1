"""Keyed merges and streaming jobs: batch order, replays and restarts leave the same result."""

from __future__ import annotations

import re
import shutil
import tempfile
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pitchlink import jobs
from pitchlink.operators.dedupe import latest_by_key
from pitchlink.operators.merge import KeyedTable
from pitchlink.sources.readers import read_source
from pitchlink.sources.store import TableStore
from pitchlink.streaming import jobs as stream_jobs
from pitchlink.streaming.feeds import event_stream, source_feed
from tests.compare import rows_of_spark, same_bag


def new_store(spark) -> TableStore:
    return TableStore(spark, tempfile.mkdtemp(prefix="run-"))


@pytest.fixture(scope="module")
def landing(data_dir):
    """The sf0.001 event table cut into four files, in a folder the stream reads."""
    table = pq.read_table(f"{data_dir}/sf0.001/match_events.parquet")
    folder = Path(tempfile.mkdtemp(prefix="run-")) / "parts"
    folder.mkdir()
    n = table.num_rows
    parts = [table.slice(i * n // 4, (i + 1) * n // 4 - i * n // 4) for i in range(4)]
    return folder, parts


def deliver(folder: Path, parts, which, suffix=""):
    for i in which:
        pq.write_table(parts[i], folder / f"part-{i}{suffix}.parquet")


def test_merge_latest_is_order_free_and_idempotent(spark, data_dir):
    events = read_source(spark, f"{data_dir}/sf0.001", "match_events")
    want = rows_of_spark(latest_by_key(events, "id_event", "ingested_at"))
    a, b = events.randomSplit([0.5, 0.5], seed=7)
    for batches in ([a, b], [b, a], [a, b, a]):
        table = KeyedTable(new_store(spark), "events", ["id_event"], bucket_on="id_odsp", buckets=8)
        for batch in batches:
            table.merge_latest(batch, "ingested_at")
        assert same_bag(rows_of_spark(table.read().select(*events.columns)), want)


def test_replace_handles_null_keys(spark):
    table = KeyedTable(new_store(spark), "t", ["k"], buckets=4)
    table.replace(spark.createDataFrame([(None, 1), ("a", 1)], "k string, v int"))
    table.replace(spark.createDataFrame([(None, 2)], "k string, v int"))
    assert sorted(rows_of_spark(table.read()), key=str) == sorted([(None, 2), ("a", 1)], key=str)


def test_stream_ingest_survives_restart_and_replay(spark, data_dir, landing):
    folder, parts = landing
    src = Path(tempfile.mkdtemp(prefix="run-"))
    deliver(src, parts, [0, 1])
    store = new_store(spark)
    stream_jobs.ingest_distinct(event_stream(spark, str(src), max_files_per_trigger=1), store)
    deliver(src, parts, [2, 3])
    deliver(src, parts, [1], suffix="-again")
    table = stream_jobs.ingest_distinct(event_stream(spark, str(src), max_files_per_trigger=1), store)
    events = read_source(spark, f"{data_dir}/sf0.001", "match_events")
    assert same_bag(rows_of_spark(table.read().select(*events.columns)), rows_of_spark(events.distinct()))


def test_stream_upsert_and_scores_after_restart(spark, data_dir, landing):
    folder, parts = landing
    src = Path(tempfile.mkdtemp(prefix="run-"))
    deliver(src, parts, [3, 2])
    store = new_store(spark)
    stream_jobs.upsert_latest(event_stream(spark, str(src), max_files_per_trigger=1), store)
    stream_jobs.live_game_scores(event_stream(spark, str(src), max_files_per_trigger=1), store)
    deliver(src, parts, [1, 0])
    table = stream_jobs.upsert_latest(event_stream(spark, str(src), max_files_per_trigger=1), store)
    scores = stream_jobs.live_game_scores(event_stream(spark, str(src), max_files_per_trigger=1), store)
    events = read_source(spark, f"{data_dir}/sf0.001", "match_events")
    latest = latest_by_key(events, "id_event", "ingested_at")
    assert same_bag(rows_of_spark(table.read().select(*events.columns)), rows_of_spark(latest))
    want = latest.groupBy("id_odsp", "side").agg(F.count(F.when(F.col("is_goal") == 1, 1)).alias("goals"))
    assert same_bag(rows_of_spark(scores.read()), rows_of_spark(want))


def test_stream_totals_after_restart(spark, data_dir, landing):
    folder, parts = landing
    src = Path(tempfile.mkdtemp(prefix="run-"))
    deliver(src, parts, [0])
    store = new_store(spark)
    stream_jobs.player_goal_totals(event_stream(spark, str(src), max_files_per_trigger=1), store)
    deliver(src, parts, [1, 2, 3])
    table = stream_jobs.player_goal_totals(event_stream(spark, str(src), max_files_per_trigger=1), store)
    events = read_source(spark, f"{data_dir}/sf0.001", "match_events")
    want = events.groupBy("player").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.sum("is_goal").cast("bigint").alias("goals"),
        F.max("ingested_at").alias("last_ingested_at"),
    )
    assert same_bag(rows_of_spark(table.read()), rows_of_spark(want))
    shutil.rmtree(src)


def test_stream_incremental_summary_after_restart(spark, data_dir, landing):
    from pitchlink.plans.football import FootballRun

    folder, parts = landing
    src = Path(tempfile.mkdtemp(prefix="run-"))
    deliver(src, parts, [2, 0])
    run = FootballRun(spark, f"{data_dir}/sf0.001")
    links, games, roster = run.links, run.games, run.roster
    stream_jobs.incremental_summary(event_stream(spark, str(src), max_files_per_trigger=1), games, roster, links, run.store)
    deliver(src, parts, [3, 1])
    table = stream_jobs.incremental_summary(
        event_stream(spark, str(src), max_files_per_trigger=1), games, roster, links, run.store
    )
    assert same_bag(rows_of_spark(table.read().select(*run.summary.columns)), rows_of_spark(run.summary))
    shutil.rmtree(src)


def test_merge_reads_and_writes_only_touched_buckets(spark):
    table = KeyedTable(new_store(spark), "t", ["k"], buckets=16)
    table.merge_latest(spark.range(2000).selectExpr("id % 500 AS k", "id AS v").repartition(20), "v")
    files = set(table.read().inputFiles())
    assert len(files) == 16  # one file per bucket, from however many tasks
    batch = spark.createDataFrame([(7, 9999)], "k long, v long")
    plan = table.read_buckets_of(batch)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^]]*key_bucket#\d+ = \d+\)?]", plan)
    table.merge_latest(batch, "v")
    after = set(table.read().inputFiles())
    assert len(files - after) == 1 and len(after) == 16
    assert table.read().where("k = 7").collect()[0]["v"] == 9999 and table.read().count() == 500


@pytest.mark.parametrize("merge", [KeyedTable.insert_new, lambda table, rows: table.merge_latest(rows, "at")])
def test_first_rows_are_shuffled_once(spark, monkeypatch, capsys, merge):
    rows = spark.range(20).selectExpr("id % 9 AS k", "'x' AS v", "id AS at")
    write = type(rows).write.fget
    monkeypatch.setattr(type(rows), "write", property(lambda df: df.explain() or write(df)))
    merge(KeyedTable(new_store(spark), "t", ["k"]), rows)
    assert capsys.readouterr().out.count("Exchange ") == 1


def test_insert_appends_without_rewriting(spark):
    table = KeyedTable(new_store(spark), "t", ["k"], buckets=2)
    table.insert_new(spark.range(10).selectExpr("id AS k", "0 AS v"))
    before = set(table.read().inputFiles())
    for _ in range(2):
        table.insert_new(spark.range(5, 15).selectExpr("id AS k", "1 AS v"))
    assert before <= set(table.read().inputFiles())
    assert sorted(rows_of_spark(table.read())) == [(k, int(k >= 10)) for k in range(15)]


def test_keyed_table_without_rows_can_be_read(spark):
    table = KeyedTable(new_store(spark), "t", ["k"])
    table.replace(spark.createDataFrame([], "k string, v int"))
    assert table.exists() and table.read().columns == ["k", "v"] and table.read().count() == 0
    table.replace(spark.createDataFrame([("a", 1)], "k string, v int"))
    assert rows_of_spark(table.read()) == [("a", 1)]


def test_stream_of_linked_players_only_gives_no_unmatched(spark, data_dir):
    events = read_source(spark, f"{data_dir}/sf0.001", "match_events")
    everyone = events.where("player is not null").select("player").distinct()
    found = stream_jobs.unmatched_players(source_feed(spark, f"{data_dir}/sf0.001"), everyone, new_store(spark))
    assert found.read().count() == 0


STREAMS = [name for name in dir(jobs) if name.startswith("stream_") and name != "stream_jobs"]


@pytest.fixture(scope="module")
def folder_of_parts(data_dir):
    """The sf0.001 tables with the events as a folder of three files."""
    folder = Path(tempfile.mkdtemp(prefix="run-"))
    for name in ("roster", "games", "link_labels", "event_codes"):
        pq.write_table(pq.read_table(f"{data_dir}/sf0.001/{name}.parquet"), folder / f"{name}.parquet")
    events = pq.read_table(f"{data_dir}/sf0.001/match_events.parquet")
    (folder / "match_events.parquet").mkdir()
    for i in range(3):
        pq.write_table(events.slice(i * 1000, 1000 if i < 2 else None), folder / "match_events.parquet" / f"part-{i}.parquet")
    return str(folder)


@pytest.mark.parametrize("name", STREAMS)
def test_stream_reads_a_folder_of_parts_like_one_file(spark, data_dir, folder_of_parts, name):
    one = rows_of_spark(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    parts = rows_of_spark(getattr(jobs, name)(spark, folder_of_parts))
    assert one and same_bag(one, parts)


def test_upsert_merges_into_the_kept_table(spark, data_dir, folder_of_parts):
    store = new_store(spark)
    first = jobs.upsert_events(spark, f"{data_dir}/sf0.001", store=store).count()
    again = jobs.upsert_events(spark, folder_of_parts, store=store)
    assert again.count() == first
    assert jobs.upsert_events(spark, f"{data_dir}/sf0.01", store=store).count() > first
