"""Structured Streaming jobs over the event feed.

Every job keeps its progress in a checkpoint folder and its result in a stored table, so a
stopped job restarts where it stopped. Sinks that merge into a table do so idempotently: the
stream may replay a batch after a failure, and replaying it leaves the table unchanged.

Running aggregates (totals per player, per team and date, per arrival hour) are kept by Spark's
state store and written out as their latest values; jobs whose state is a stored table (upserts,
live scores, the incremental summary) merge each batch into bucketed tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlink.functions.text import canonical_team
from pitchlink.operators.merge import KeyedTable
from pitchlink.plans import summary as summary_plan
from pitchlink.plans.analytics import late_events
from pitchlink.sources.store import TableStore
from pitchlink.streaming.feeds import each_batch, run_available


class StreamJob:
    """A stream job whose tables and checkpoints live in ``store``."""

    def __init__(self, store: TableStore, name: str):
        self.store = store
        self.name = name

    def checkpoint(self, part: str = "main") -> str:
        return self.store.path(f"_streams/{self.name}/{part}")


def ingest_distinct(events: DataFrame, store: TableStore, name: str = "events") -> KeyedTable:
    """Append each row once: copies within a batch, across batches and across restarts are dropped.

    Rows equal in ``id_event`` and ``ingested_at`` are copies, so that pair is the row key.
    """
    table = KeyedTable(store, name, ["id_event", "ingested_at"], bucket_on="id_odsp")
    writer = events.writeStream.foreachBatch(each_batch(table.insert_new))
    run_available(writer, StreamJob(store, name).checkpoint())
    return table


def upsert_latest(events: DataFrame, store: TableStore, name: str = "events") -> KeyedTable:
    """Keep one row per ``id_event``, its latest arrival; a late correction replaces the stored row."""
    table = KeyedTable(store, name, ["id_event"], bucket_on="id_odsp")
    writer = events.writeStream.foreachBatch(each_batch(lambda b: table.merge_latest(b, "ingested_at")))
    run_available(writer, StreamJob(store, name).checkpoint())
    return table


def _running(aggregated: DataFrame, store: TableStore, name: str, keys: list[str]) -> KeyedTable:
    """Write a streaming aggregate's updated groups into a keyed table."""
    table = KeyedTable(store, name, keys)
    writer = aggregated.writeStream.outputMode("update").foreachBatch(each_batch(table.replace))
    run_available(writer, StreamJob(store, name).checkpoint())
    return table


def player_goal_totals(events: DataFrame, store: TableStore) -> KeyedTable:
    """Running rows, goals and latest arrival per player; the NULL player is one group."""
    agg = events.groupBy("player").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.sum("is_goal").cast("bigint").alias("goals"),
        F.max("ingested_at").alias("last_ingested_at"),
    )
    return _running(agg, store, "player_goal_totals", ["player"])


def team_goals_by_game_date(events: DataFrame, games: DataFrame, store: TableStore) -> KeyedTable:
    """Goals and rows per prepared team and game date; events without a game row are dropped."""
    agg = (
        events.select("id_odsp", canonical_team("event_team").alias("event_team"), "is_goal")
        .join(games.select("id_odsp", "date"), "id_odsp")
        .groupBy("event_team", "date")
        .agg(F.sum("is_goal").cast("bigint").alias("goals"), F.count(F.lit(1)).alias("n_events"))
    )
    return _running(agg, store, "team_goals_by_game_date", ["event_team", "date"])


def goals_by_arrival_hour(events: DataFrame, store: TableStore) -> KeyedTable:
    """Goals and rows per team in aligned one-hour windows of arrival time, late rows included."""
    agg = (
        events.groupBy(F.window("ingested_at", "1 hour").alias("w"), "event_team")
        .agg(F.sum("is_goal").cast("bigint").alias("goals"), F.count(F.lit(1)).alias("n_events"))
        .select(F.col("w.start").alias("window_start"), "event_team", "goals", "n_events")
    )
    return _running(agg, store, "goals_by_arrival_hour", ["window_start", "event_team"])


def unmatched_players(events: DataFrame, links: DataFrame, store: TableStore) -> KeyedTable:
    """Non-NULL players that no link covers, with their first arrival and row count."""
    agg = (
        events.where(F.col("player").isNotNull())
        .join(links.select("player").distinct(), "player", "left_anti")
        .groupBy("player")
        .agg(F.min("ingested_at").alias("first_seen"), F.count(F.lit(1)).alias("n_events"))
    )
    return _running(agg, store, "stream_unmatched_players", ["player"])


def live_game_scores(events: DataFrame, store: TableStore) -> KeyedTable:
    """Goals per game and side, each ``id_event`` counted once in its latest arrival.

    Each batch first updates the table of latest events, then recomputes the scores of the games
    it touched from that table, so a correction that cancels a goal lowers the score.
    """
    latest = KeyedTable(store, "latest_events", ["id_event"], bucket_on="id_odsp")
    scores = KeyedTable(store, "live_game_scores", ["id_odsp", "side"], bucket_on="id_odsp")

    def apply(narrow: DataFrame) -> None:
        latest.merge_latest(narrow, "ingested_at")
        games = narrow.select("id_odsp").distinct()
        fresh = (
            latest.read_buckets_of(games)
            .join(games, "id_odsp", "left_semi")
            .groupBy("id_odsp", "side")
            .agg(F.count(F.when(F.col("is_goal") == 1, 1)).alias("goals"))
        )
        scores.replace(fresh)

    narrow = events.select("id_event", "id_odsp", "side", "is_goal", "ingested_at")
    run_available(narrow.writeStream.foreachBatch(each_batch(apply)), StreamJob(store, "live_game_scores").checkpoint())
    return scores


def incremental_summary(
    events: DataFrame, games: DataFrame, roster: DataFrame, links: DataFrame, store: TableStore
) -> KeyedTable:
    """Keep the player summary current as events arrive, against fixed links and roster.

    The state store keeps running goals per ``(player, event_team, id_odsp)`` of counted events;
    each batch replaces those grain rows in a stored table and recomputes the summary rows of the
    players it touched, for which it reads only their buckets of the stored grain.
    """
    grain_table = KeyedTable(store, "summary_grain", ["player", "event_team", "id_odsp"], bucket_on="player")
    out = KeyedTable(store, "incremental_summary", ["player", "id"], bucket_on="player")
    unscoped = links.where(~F.col("scoped")).select("player", "id", "club")
    scoped = links.where(F.col("scoped")).select("player", "id", "club")
    linked = links.select("player").distinct()
    games_dated = games.select("id_odsp", "date", "season")
    agg = (
        events.where(F.col("player").isNotNull())
        .join(linked, "player", "left_semi")
        .select("player", canonical_team("event_team").alias("event_team"), "id_odsp", "is_goal")
        .join(games_dated.select("id_odsp"), "id_odsp", "left_semi")
        .groupBy("player", "event_team", "id_odsp")
        .agg(F.sum("is_goal").alias("goals"), F.count(F.lit(1)).alias("n_events"))
    )

    def apply(batch: DataFrame) -> None:
        grain_table.replace(batch)
        touched = batch.select("player").distinct()
        counted = summary_plan.counted_grain(
            grain_table.read_buckets_of(touched).join(touched, "player", "left_semi"), games_dated
        )
        career = summary_plan.career_totals(counted, unscoped)
        club = summary_plan.club_totals(counted, scoped)
        out.replace(summary_plan.player_summary(career, club, roster))

    writer = agg.writeStream.outputMode("update").foreachBatch(each_batch(apply))
    run_available(writer, StreamJob(store, "incremental_summary").checkpoint())
    return out


def late_arrivals(events: DataFrame, games: DataFrame, store: TableStore, days: int = 2) -> DataFrame:
    """Event rows arriving ``days`` or more after their game day, appended to a stored table.

    The file sink commits each batch exactly once, so restarts neither lose nor repeat rows.
    """
    flagged = late_events(events, games, days)
    path = store.path("late_arrivals")
    writer = flagged.writeStream.format("parquet").option("path", path).outputMode("append")
    run_available(writer, StreamJob(store, "late_arrivals").checkpoint())
    return store.spark.read.schema(flagged.schema).parquet(path)
