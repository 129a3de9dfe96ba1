"""League tables as they stood after every match day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TALLIES = ("played", "won", "drawn", "lost", "goals_for", "goals_against", "points")


def _side(games: DataFrame, team: str, scored: str, conceded: str) -> DataFrame:
    return games.select("league", "season", "date", F.col(team).alias("team"), F.col(scored).alias("own"), F.col(conceded).alias("other"))


def league_tables(games: DataFrame) -> DataFrame:
    """One row per league, season, match day and team: the team's tallies up to that day and its position.

    A win is worth three points, a draw one. Points decide the position, then the goal difference, then the
    goals scored; teams equal in all three share it. Teams that have yet to play are listed with zeros.
    ``games`` has one row per game.
    """
    results = _side(games, "ht", "fthg", "ftag").unionByName(_side(games, "at", "ftag", "fthg"))
    won, drawn = F.count_if(F.col("own") > F.col("other")), F.count_if(F.col("own") == F.col("other"))
    days = results.groupBy("league", "season", "date", "team").agg(
        F.count(F.lit(1)).alias("played"),
        won.alias("won"),
        drawn.alias("drawn"),
        F.count_if(F.col("own") < F.col("other")).alias("lost"),
        F.sum("own").alias("goals_for"),
        F.sum("other").alias("goals_against"),
        (3 * won + drawn).alias("points"),
    )
    season = ["league", "season"]
    dates, teams = games.select(*season, "date").distinct(), results.select(*season, "team").distinct()
    so_far = Window.partitionBy(*season, "team").orderBy("date")

    def total(name: str) -> Column:
        return F.coalesce(F.sum(name).over(so_far), F.lit(0)).cast("bigint").alias(name)

    table = (
        dates.join(teams, season)
        .join(days, [*season, "date", "team"], "left")
        .select(*season, "date", "team", *[total(name) for name in TALLIES])
    )
    ahead = F.desc("points"), F.desc(F.col("goals_for") - F.col("goals_against")), F.desc("goals_for")
    position = F.rank().over(Window.partitionBy(*season, "date").orderBy(*ahead))
    return table.select(*season, "date", "team", position.alias("position"), *TALLIES)
