"""Tell transfers from wrong links by the teams that events and earlier rosters name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlink.functions.text import canonical_club, canonical_team

# Corners name the defender who conceded them, a player of the other team.
CORNER = 2


def transfer_candidates(events: DataFrame, games: DataFrame, snapshots: DataFrame, links: DataFrame) -> DataFrame:
    """The teams of linked players who turn up with another team than an earlier roster named.

    ``links`` has ``player, id``; ``games`` one row per game. A team is ``later_team`` for a link if the
    player has an event for it in a season after a snapshot of the id with another club, and
    ``on_roster`` if any snapshot of the id names it. Every link with a later team gives one row per
    team of the player, with its first and last game and its number of games. A later team on the
    roster suggests a transfer, one that never is suggests a wrong link.

    Only names that occur both as a team in events and as a club in snapshots are compared.
    """
    counted = events.where(F.col("player").isNotNull() & (F.col("event_type") != CORNER))
    by_game = (
        counted.select("player", canonical_team("event_team").alias("event_team"), "id_odsp")
        .distinct()
        .join(games.select("id_odsp", "date", "season"), "id_odsp")
    )
    clubs = snapshots.groupBy("id", canonical_club("club").alias("club")).agg(F.min("season").alias("since"))
    by_team = by_game.join(clubs.select(F.col("club").alias("event_team")).distinct(), "event_team", "left_semi")
    by_team = by_team.groupBy("player", "event_team").agg(
        F.min("date").alias("first_game"),
        F.max("date").alias("last_game"),
        F.count(F.lit(1)).alias("n_games"),
        F.max("season").alias("last_season"),
    )
    clubs = clubs.join(by_game.select(F.col("event_team").alias("club")).distinct(), "club", "left_semi")
    moved = (F.col("club") != F.col("event_team")) & (F.col("since") < F.col("last_season"))
    team = ("event_team", "first_game", "last_game", "n_games")
    judged = (
        by_team.join(links.select("player", "id").distinct(), "player")
        .join(clubs, "id")
        .groupBy("player", "id", *team)
        .agg(F.bool_or(moved).alias("later_team"), F.bool_or(F.col("club") == F.col("event_team")).alias("on_roster"))
    )
    return judged.join(judged.where("later_team").select("player", "id").distinct(), ["player", "id"], "left_semi")
