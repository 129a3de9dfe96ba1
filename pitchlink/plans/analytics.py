"""Analytics over the event log and the game list, with or without links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchlink.functions.text import ratio
from pitchlink.operators.dedupe import latest_by_key
from pitchlink.operators.ranks import node_ranks
from pitchlink.operators.stats import top_k_with_ties
from pitchlink.sources.store import TableStore


def codes_for(event_codes: DataFrame, field: str, code_alias: str, label_alias: str) -> DataFrame:
    """The ``code -> label`` rows of one coded field; copies of a row collapse to one."""
    return (
        event_codes.where(F.col("field") == field)
        .select(F.col("code").alias(code_alias), F.col("label").alias(label_alias))
        .dropDuplicates([code_alias])
    )


def game_score_reconciliation(events: DataFrame, games: DataFrame) -> DataFrame:
    """Games with detailed events whose latest goal events disagree with the recorded score.

    Each ``id_event`` counts once, in its latest arrival. Games with no goal events count zero.
    """
    latest = latest_by_key(events, "id_event", "ingested_at", ["id_event", "id_odsp", "side", "is_goal"])
    goals = latest.groupBy("id_odsp").agg(
        F.count(F.when((F.col("side") == 1) & (F.col("is_goal") == 1), 1)).alias("event_home_goals"),
        F.count(F.when((F.col("side") == 2) & (F.col("is_goal") == 1), 1)).alias("event_away_goals"),
    )
    played = games.where(F.col("adv_stats")).select("id_odsp", "fthg", "ftag")
    joined = played.join(goals, "id_odsp", "left").na.fill(0, ["event_home_goals", "event_away_goals"])
    return joined.where(
        (F.col("event_home_goals") != F.col("fthg")) | (F.col("event_away_goals") != F.col("ftag"))
    ).select("id_odsp", "fthg", "ftag", "event_home_goals", "event_away_goals")


def top_scorers_by_league_season(counted: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` event scorers of each league and season, ties at the cut included.

    ``counted`` is the grain of counted events with the game's league and season.
    """
    goals = (
        counted.where(F.col("player").isNotNull())
        .groupBy("league", "season", "player")
        .agg(F.sum("goals").cast("bigint").alias("goals"))
        .where(F.col("goals") > 0)
    )
    return top_k_with_ties(goals, ["league", "season"], F.desc("goals"), top).select(
        "league", "season", "player", "goals", F.col("rank").cast("int").alias("rank")
    )


def assist_pairs(events: DataFrame) -> DataFrame:
    """Goals per (assister, scorer) pair; raw strings, repeated rows count."""
    return (
        events.where((F.col("is_goal") == 1) & F.col("player").isNotNull() & F.col("player2").isNotNull())
        .groupBy(F.col("player2").alias("assister"), F.col("player").alias("scorer"))
        .agg(F.count(F.lit(1)).alias("goals"))
    )


def playmaker_ranks(pairs: DataFrame, store: TableStore) -> DataFrame:
    """``player, score, assists``: players ranked by whom they set up.

    ``pairs`` is the result of :func:`assist_pairs`. A scorer's importance goes to the assisters by their
    share of the goals. Players who set up themselves are left out.
    """
    pairs = store.save(pairs.where("assister != scorer"), "assists")
    scores = node_ranks(pairs, "scorer", "assister", "goals", store)
    assists = pairs.groupBy(F.col("assister").alias("node")).agg(F.sum("goals").alias("assists"))
    ranked = scores.join(assists, "node", "left").fillna(0, ["assists"])
    return ranked.select(F.col("node").alias("player"), "score", "assists")


def shot_conversion_by_player(events: DataFrame, attempt_type: int = 1) -> DataFrame:
    """Attempts, goals and conversion per player over attempt events."""
    return (
        events.where((F.col("event_type") == attempt_type) & F.col("player").isNotNull())
        .groupBy("player")
        .agg(F.count(F.lit(1)).alias("attempts"), F.sum("is_goal").cast("bigint").alias("goals"))
        .withColumn("conversion", ratio("goals", "attempts"))
    )


def goal_minute_distribution(events: DataFrame, width: int = 15) -> DataFrame:
    """Goals per ``width``-minute period of the match, ordered by period."""
    start = (F.floor(F.col("time") / F.lit(width)) * F.lit(width)).cast("int")
    return (
        events.where((F.col("is_goal") == 1) & F.col("time").isNotNull())
        .groupBy(start.alias("bin_start"))
        .agg(F.count(F.lit(1)).alias("goals"))
        .orderBy("bin_start")
    )


def home_away_goals_by_league(games: DataFrame) -> DataFrame:
    """Recorded home and away goals and the share of home wins per league (one row per game key)."""
    return games.groupBy("league").agg(
        F.count(F.lit(1)).alias("n_games"),
        F.sum("fthg").cast("bigint").alias("home_goals"),
        F.sum("ftag").cast("bigint").alias("away_goals"),
        F.avg(F.when(F.col("fthg") > F.col("ftag"), 1.0).otherwise(0.0)).alias("home_win_share"),
    )


def event_mix_by_league(events: DataFrame, games: DataFrame, event_codes: DataFrame) -> DataFrame:
    """Counted events per league and event type, with the type's label and its share of the league."""
    counts = (
        events.select("id_odsp", "event_type")
        .join(games.select("id_odsp", "league"), "id_odsp")
        .groupBy("league", "event_type")
        .agg(F.count(F.lit(1)).alias("n_events"))
    )
    league_total = F.sum("n_events").over(Window.partitionBy("league"))
    labels = codes_for(event_codes, "event_type", "event_type", "label")
    return (
        counts.withColumn("share", F.col("n_events") / league_total)
        .join(labels, "event_type", "left")
        .select("league", "event_type", "label", "n_events", "share")
    )


def club_season_goals(counted: DataFrame) -> DataFrame:
    """Goals and distinct games per prepared team and season; goals per game over team totals."""
    per_game = counted.groupBy("event_team", "season", "id_odsp").agg(F.sum("goals").alias("goals"))
    return (
        per_game.groupBy("event_team", "season")
        .agg(F.sum("goals").cast("bigint").alias("goals"), F.count(F.lit(1)).alias("n_games"))
        .withColumn("goals_per_game", ratio("goals", "n_games"))
    )


def orphan_events(events: DataFrame, games: DataFrame) -> DataFrame:
    """Game keys used by events with no row in the game list; a NULL key forms one row."""
    return (
        events.select("id_odsp", "is_goal")
        .join(games.select("id_odsp"), "id_odsp", "left_anti")
        .groupBy("id_odsp")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.sum("is_goal").cast("bigint").alias("n_goals"))
    )


def late_events(events: DataFrame, games: DataFrame, days: int = 2) -> DataFrame:
    """Event rows that arrived at or after midnight starting the day ``days`` after their game day.

    Times are read in the session time zone.
    """
    joined = events.select("id_event", "id_odsp", "ingested_at").join(
        games.select("id_odsp", "date"), "id_odsp"
    )
    cutoff = F.date_add(F.col("date"), days).cast("timestamp")
    return joined.where(F.col("ingested_at") >= cutoff).select(
        "id_event",
        "id_odsp",
        "date",
        "ingested_at",
        F.datediff(F.to_date("ingested_at"), F.col("date")).alias("days_late"),
    )
