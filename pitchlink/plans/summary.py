"""Roll the linked events up into one summary row per linked player and roster id.

The event log is read once and reduced to a *grain* of one row per
``(player, event_team, id_odsp)`` with its goal and event counts. Partial aggregation combines
rows map-side, so a club or a NULL player holding a large share of the events is reduced before
the shuffle. Everything downstream (match keys, totals, unmatched players) starts from that grain.

Distinct game counts cannot be added across teams, because namesakes may meet in one game, so
career totals are first reduced to one row per ``(player, id, id_odsp)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlink.sources.schemas import RATINGS

# Roster columns carried into the summary, in output order.
PROFILE_COLUMNS = ("club", "height", "value", "wage", "position", "joined", "weight") + tuple(RATINGS)
TOTAL_COLUMNS = ("sum_goals", "num_of_games", "max_date")
SUMMARY_COLUMNS = ("player", "id") + PROFILE_COLUMNS + TOTAL_COLUMNS


def event_grain(prepared_events: DataFrame) -> DataFrame:
    """One row per ``(player, event_team, id_odsp)``: ``goals`` = sum of ``is_goal``, ``n_events`` = rows.

    NULL players and NULL teams form their own groups; repeated event rows each count.
    """
    return prepared_events.groupBy("player", "event_team", "id_odsp").agg(
        F.sum("is_goal").alias("goals"), F.count(F.lit(1)).alias("n_events")
    )


def counted_grain(grain: DataFrame, games: DataFrame) -> DataFrame:
    """Grain rows whose game has a row in ``games`` (one row per key), with the game's date and season."""
    return grain.join(games.select("id_odsp", "date", "season"), "id_odsp")


def career_totals(counted: DataFrame, links: DataFrame) -> DataFrame:
    """Totals over all of a linked player's counted events, whatever the team.

    ``links`` has ``player, id``. Players with no counted event give no row.
    """
    per_game = (
        counted.join(links.select("player", "id"), "player")
        .groupBy("player", "id", "id_odsp")
        .agg(F.sum("goals").alias("goals"), F.max("date").alias("date"))
    )
    return per_game.groupBy("player", "id").agg(
        F.sum("goals").cast("bigint").alias("sum_goals"),
        F.count(F.lit(1)).alias("num_of_games"),
        F.max("date").alias("max_date"),
    )


def club_totals(counted: DataFrame, links: DataFrame) -> DataFrame:
    """Totals over a linked player's counted events for the link's club only.

    ``links`` has ``player, id, club``. The grain already has one row per game and team, so the
    row count is the distinct game count.
    """
    joined = counted.join(
        links.select("player", "id", F.col("club").alias("event_team")), ["player", "event_team"]
    )
    return joined.groupBy("player", "id").agg(
        F.sum("goals").cast("bigint").alias("sum_goals"),
        F.count(F.lit(1)).alias("num_of_games"),
        F.max("date").alias("max_date"),
    )


def player_summary(career: DataFrame, club: DataFrame, prepared_roster: DataFrame) -> DataFrame:
    """Career and club totals together, each joined to its roster row by id: the 46 summary columns."""
    totals = career.unionByName(club)
    profile = prepared_roster.select("id", *PROFILE_COLUMNS)
    return totals.join(profile, "id").select(*SUMMARY_COLUMNS)


def player_season_totals(counted: DataFrame, unscoped: DataFrame, scoped: DataFrame) -> DataFrame:
    """Goals and distinct games per ``(player, id, season)``, for both kinds of link.

    Unscoped links count all of the player's counted events; club-bound links only those for the
    link's club. Summed over seasons, goals equal the summary's.
    """
    career = (
        counted.join(unscoped.select("player", "id"), "player")
        .groupBy("player", "id", "season", "id_odsp")
        .agg(F.sum("goals").alias("goals"))
        .groupBy("player", "id", "season")
        .agg(F.sum("goals").cast("bigint").alias("sum_goals"), F.count(F.lit(1)).alias("num_of_games"))
    )
    club = (
        counted.join(
            scoped.select("player", "id", F.col("club").alias("event_team")), ["player", "event_team"]
        )
        .groupBy("player", "id", "season")
        .agg(F.sum("goals").cast("bigint").alias("sum_goals"), F.count(F.lit(1)).alias("num_of_games"))
    )
    return career.unionByName(club).select("player", "id", "season", "sum_goals", "num_of_games")


def linked_games(counted: DataFrame, unscoped: DataFrame, scoped: DataFrame) -> DataFrame:
    """``player, id, id_odsp, date, goals``: the games behind each summary row, for both kinds of link."""
    career = counted.join(unscoped.select("player", "id"), "player")
    club = counted.join(scoped.select("player", "id", F.col("club").alias("event_team")), ["player", "event_team"])
    columns = ["player", "id", "id_odsp", "date", "goals"]
    rows = career.select(*columns).unionByName(club.select(*columns))
    return rows.groupBy("player", "id", "id_odsp").agg(F.max("date").alias("date"), F.sum("goals").alias("goals"))


def unmatched_players(counted: DataFrame, summary: DataFrame) -> DataFrame:
    """Counted event players absent from the summary: ``player, sum_goals, max_date``.

    The NULL player forms one group and is always kept, because an anti-join never matches NULL.
    """
    per_player = counted.groupBy("player").agg(
        F.sum("goals").cast("bigint").alias("sum_goals"), F.max("date").alias("max_date")
    )
    return per_player.join(summary.select("player"), "player", "left_anti").select(
        "player", "sum_goals", "max_date"
    )
