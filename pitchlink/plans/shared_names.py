"""Event names that several people seem to share."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchlink.plans.transfers import CORNER


def team_spells(prepared_events: DataFrame, games: DataFrame) -> DataFrame:
    """``player, team, season, first, last, goals``: from a player's first to the last game for a team in a season.

    Players without a name, corners and events of unlisted games are left out. Repeated events count each time.
    """
    own = prepared_events.where(F.col("player").isNotNull() & ~F.col("event_type").eqNullSafe(CORNER))
    by_game = own.groupBy("player", F.col("event_team").alias("team"), "id_odsp").agg(F.sum("is_goal").alias("goals"))
    return (
        by_game.join(games.select("id_odsp", "season", "date"), "id_odsp")
        .groupBy("player", "team", "season")
        .agg(F.min("date").alias("first"), F.max("date").alias("last"), F.sum("goals").alias("goals"))
    )


def shared_names(spells: DataFrame, links: DataFrame) -> DataFrame:
    """Players who were with two or more teams on one day, so that the name must stand for several people.

    ``n_people`` is the largest number of teams on one day and ``first_day`` the earliest such day. A player
    who changes teams between two games is with one team at a time. ``n_ids`` counts the roster ids that
    ``links`` has for the name.
    """
    # Spells of one team that share a day count as one, also where seasons overlap.
    earlier = Window.partitionBy("player", "team").orderBy("first", "last", "season").rowsBetween(Window.unboundedPreceding, -1)
    through = F.max("last").over(earlier)
    ends = F.array(
        F.struct(F.greatest(F.col("first"), F.date_add(F.col("through"), 1)).alias("day"), F.lit(1).alias("teams")),
        F.struct(F.date_add("last", 1).alias("day"), F.lit(-1).alias("teams")),
    )
    changes = (
        spells.withColumn("through", through)
        .where(F.col("through").isNull() | (F.col("last") > F.col("through")))
        .select("player", F.inline(ends))
        .groupBy("player", "day")
        .agg(F.sum("teams").alias("teams"))
    )
    present = changes.withColumn("people", F.sum("teams").over(Window.partitionBy("player").orderBy("day")))
    most = present.groupBy("player").agg(
        F.max("people").alias("n_people"), F.min_by("day", F.struct(-F.col("people"), "day")).alias("first_day")
    )
    totals = spells.groupBy("player").agg(F.count_distinct("team").alias("n_teams"), F.sum("goals").cast("bigint").alias("goals"))
    ids = links.groupBy("player").agg(F.count_distinct("id").alias("n_ids"))
    return (
        most.where(F.col("n_people") > 1)
        .join(totals, "player")
        .join(ids, "player", "left")
        .fillna(0, ["n_ids"])
        .select("player", "n_people", "first_day", "n_teams", "goals", "n_ids")
    )
