"""Questions about player attributes and scoring, answered from the player summary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlink.functions.text import money_eur, ratio
from pitchlink.plans.analytics import codes_for
from pitchlink.sources.schemas import RATINGS


def rating_goal_correlation(summary: DataFrame, ratings: tuple[str, ...] = tuple(RATINGS)) -> DataFrame:
    """Per rating: rows with the rating, and its Pearson correlation with goals and with goals per game.

    The ratings are unpivoted to ``(rating, x)`` rows, so one grouped aggregation computes every
    rating's moments; a correlation is NULL with fewer than two rows or no variance on either side.
    """
    pairs = F.array(*[F.struct(F.lit(r).alias("rating"), F.col(r).cast("double").alias("x")) for r in ratings])
    long = summary.select(
        F.col("sum_goals").cast("double").alias("g"),
        ratio("sum_goals", "num_of_games").alias("rate"),
        F.explode(pairs).alias("p"),
    ).select("p.rating", "p.x", "g", "rate")
    long = long.where(F.col("x").isNotNull())
    stats = long.groupBy("rating").agg(
        F.count(F.lit(1)).alias("n"),
        F.corr("x", "g").alias("cg"),
        F.corr("x", "rate").alias("cr"),
        F.var_pop("x").alias("vx"),
        F.var_pop("g").alias("vg"),
        F.var_pop("rate").alias("vr"),
    )
    names = summary.sparkSession.createDataFrame([(r,) for r in ratings], "rating string")
    ok = F.col("n") >= 2
    return names.join(stats, "rating", "left").select(
        "rating",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        F.when(ok & (F.col("vx") > 0) & (F.col("vg") > 0), F.col("cg")).alias("corr_goals"),
        F.when(ok & (F.col("vx") > 0) & (F.col("vr") > 0), F.col("cr")).alias("corr_rate"),
    )


def goals_by_rating_band(summary: DataFrame, rating: str = "finishing", width: int = 10) -> DataFrame:
    """Rows, median goals and goals per game per ``width``-point band of ``rating``."""
    band = (F.floor(F.col(rating) / F.lit(width)) * F.lit(width)).cast("int")
    return (
        summary.where(F.col(rating).isNotNull())
        .groupBy(band.alias("band"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.percentile(F.col("sum_goals"), 0.5).alias("median_goals"),
            F.sum("sum_goals").alias("__g"),
            F.sum("num_of_games").alias("__n"),
        )
        .select("band", "n_rows", "median_goals", ratio("__g", "__n").alias("goals_per_game"))
    )


def goals_by_age(summary: DataFrame, roster: DataFrame) -> DataFrame:
    """Rows, goals, games and goals per game per roster age; a NULL age is one group."""
    return (
        summary.select("id", "sum_goals", "num_of_games")
        .join(roster.select("id", "age"), "id")
        .groupBy("age")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.sum("sum_goals").cast("bigint").alias("sum_goals"),
            F.sum("num_of_games").cast("bigint").alias("num_of_games"),
        )
        .withColumn("goals_per_game", ratio("sum_goals", "num_of_games"))
    )


def scoring_rate_by_position(summary: DataFrame, above: int = 10) -> DataFrame:
    """Rows and goals per game (over totals) per position, for rows with more than ``above`` games."""
    return (
        summary.where(F.col("num_of_games") > above)
        .groupBy("position")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            ratio(F.sum("sum_goals"), F.sum("num_of_games")).alias("goals_per_game"),
        )
    )


def goals_by_bodypart_and_foot(
    events: DataFrame, unscoped: DataFrame, roster: DataFrame, event_codes: DataFrame
) -> DataFrame:
    """Goals of players linked for every team, by body part and the player's preferred foot."""
    goals = (
        events.where(F.col("is_goal") == 1)
        .select("player", "bodypart")
        .join(unscoped.select("player", "id"), "player")
        .join(roster.select("id", "preferred_foot"), "id")
        .groupBy("preferred_foot", "bodypart")
        .agg(F.count(F.lit(1)).alias("goals"))
    )
    labels = codes_for(event_codes, "bodypart", "bodypart", "bodypart_label")
    return goals.join(labels, "bodypart", "left").select("preferred_foot", "bodypart", "bodypart_label", "goals")


def club_mismatch_links(grain: DataFrame, unscoped: DataFrame) -> DataFrame:
    """Links valid for every team whose player's events name a team other than the roster club.

    ``grain`` counts rows per player, prepared team and game; games play no part here.
    """
    per_team = grain.where(F.col("event_team").isNotNull()).groupBy("player", "event_team").agg(
        F.sum("n_events").alias("n_events")
    )
    return (
        unscoped.select("player", "id", F.col("club").alias("roster_club"))
        .join(per_team, "player")
        .where(F.col("roster_club").isNull() | (F.col("event_team") != F.col("roster_club")))
        .select("player", "id", "roster_club", "event_team", "n_events")
    )


def roster_money_by_club(prepared_roster: DataFrame, summary: DataFrame) -> DataFrame:
    """Per roster club: players, total value and wage in euros, linked players and their goals,
    and euros of value per summary goal.

    Money is parsed from its text form; unparseable amounts are left out of the sums. A NULL
    club forms its own group. Goals are summed over every summary row of the club's ids.
    """
    goals = summary.groupBy("id").agg(F.sum("sum_goals").cast("bigint").alias("goals"))
    roster = prepared_roster.select(
        "id", "club", money_eur("value").alias("value_eur"), money_eur("wage").alias("wage_eur")
    )
    per_club = roster.join(goals, "id", "left").groupBy("club").agg(
        F.count(F.lit(1)).alias("n_players"),
        F.sum("value_eur").cast("bigint").alias("total_value_eur"),
        F.sum("wage_eur").cast("bigint").alias("total_wage_eur"),
        F.count("goals").alias("linked_players"),
        F.coalesce(F.sum("goals"), F.lit(0)).cast("bigint").alias("summary_goals"),
    )
    return per_club.withColumn("value_per_goal", ratio("total_value_eur", "summary_goals"))

