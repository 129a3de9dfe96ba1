"""Link players season by season, to the roster as it was at the time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlink.functions.text import initial_key
from pitchlink.operators.blocking import single_valued_blocks
from pitchlink.plans.prepare import prepare_roster
from pitchlink.plans.transfers import CORNER
from pitchlink.sources.schemas import RATINGS

SEASON_PROFILE = ("club", "position", "value", "wage", "overall", "potential", *RATINGS)


def season_totals(prepared_events: DataFrame, games: DataFrame) -> DataFrame:
    """``player, club, season, sum_goals, num_of_games`` over each player's events for a team in a season.

    Repeated events count each time, a game once. Players without a name, corners and events of unlisted
    games are left out.
    """
    own = prepared_events.where(F.col("player").isNotNull() & ~F.col("event_type").eqNullSafe(CORNER))
    by_game = own.groupBy("player", F.col("event_team").alias("club"), "id_odsp").agg(F.sum("is_goal").alias("goals"))
    return (
        by_game.join(games.select("id_odsp", "season"), "id_odsp")
        .groupBy("player", "club", "season")
        .agg(F.sum("goals").cast("bigint").alias("sum_goals"), F.count(F.lit(1)).alias("num_of_games"))
    )


def season_summary(totals: DataFrame, snapshots: DataFrame) -> DataFrame:
    """One row per roster id and season that exactly one player of that season fits.

    ``snapshots`` holds the roster of each season as published. A player fits an id of a club that the
    player has events for in that season, if the roster's name is the player's or its short form with an
    initial. The player must fit no other id of the club. Club, money and ratings are those of the season.
    """
    roster = prepare_roster(snapshots.dropDuplicates(["id", "season"]))
    spellings = F.explode(F.array_distinct(F.array("player", initial_key("player"))))
    fits = totals.withColumn("name", spellings).join(roster.select("id", "season", "club", "name"), ["name", "club", "season"])
    one_id = single_valued_blocks(fits, ["player", "club", "season"], "id", ["sum_goals", "num_of_games"])
    one_player = single_valued_blocks(fits, ["id", "season"], "player")
    linked = one_id.drop("club").join(one_player, ["player", "id", "season"])
    profile = roster.select("id", "season", *SEASON_PROFILE)
    return linked.join(profile, ["id", "season"]).select(
        "player", "id", "season", *SEASON_PROFILE, "sum_goals", "num_of_games"
    )
