"""Reports and audits over the player summary.

Thresholds are parameters; all comparisons are strict, as in "more than ten goals".
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlink.functions.text import ratio
from pitchlink.operators.stats import histogram, median_by, repeated


def median_goals_by(summary: DataFrame, key: str, above: int = 10) -> DataFrame:
    """Median ``sum_goals`` per ``key`` among rows with more than ``above`` goals."""
    return median_by(summary.where(F.col("sum_goals") > above), key, "sum_goals", "median_goals")


def median_goals_by_height(summary: DataFrame, above: int = 10) -> DataFrame:
    """Median goals per height, heights ascending as text (``5'10`` before ``5'9``), NULL first."""
    return median_goals_by(summary, "height", above).orderBy(F.asc_nulls_first("height"))


def goals_at_height(summary: DataFrame, height: str = "6'5", above: int = 10) -> DataFrame:
    """The unaggregated ``height, sum_goals`` rows at one height with more than ``above`` goals."""
    return summary.where((F.col("sum_goals") > above) & (F.col("height") == height)).select(
        "height", "sum_goals"
    )


def goals_histogram(summary: DataFrame, height: str = "6'5", above: int = 10, width: int = 5) -> DataFrame:
    """Bins of ``width`` goals over :func:`goals_at_height`, ascending."""
    return histogram(goals_at_height(summary, height, above), "sum_goals", width).orderBy("bin_start")


def top_positions(summary: DataFrame, above: int = 10, top: int = 15) -> DataFrame:
    """The ``top`` positions by median goals, ties broken by position ascending with NULL last."""
    return (
        median_goals_by(summary, "position", above)
        .orderBy(F.desc("median_goals"), F.asc_nulls_last("position"))
        .limit(top)
    )


def goals_per_game(summary: DataFrame, above: int = 10) -> DataFrame:
    """Scoring rate of every row with more than ``above`` games, highest first."""
    return (
        summary.where(F.col("num_of_games") > above)
        .select(
            "player",
            "sum_goals",
            "num_of_games",
            ratio("sum_goals", "num_of_games").alias("goals_per_game"),
        )
        .orderBy(F.desc("goals_per_game"))
    )


def club_goals_per_game(summary: DataFrame, above: int = 10) -> DataFrame:
    """Sum of player rates per roster club (a sum of rates, not club goals over club games)."""
    return (
        summary.where(F.col("num_of_games") > above)
        .groupBy("club")
        .agg(F.sum(ratio("sum_goals", "num_of_games")).alias("goals_per_game"))
        .orderBy(F.desc("goals_per_game"))
    )


def duplicate_ids(summary: DataFrame) -> DataFrame:
    return repeated(summary, "id").orderBy(F.desc("c"))


def duplicate_players(summary: DataFrame) -> DataFrame:
    return repeated(summary, "player").orderBy(F.desc("c"))


def player_lookup(summary: DataFrame, names: Sequence[str] | DataFrame | None = None) -> DataFrame:
    """Full summary rows of the given player names, by player then id.

    ``names`` may be a list of strings or a frame with a ``player`` column; by default the
    players that repeat in the summary. A frame is applied as a semi-join, so it is never
    collected to the driver.
    """
    if names is None:
        names = repeated(summary, "player").select("player")
    if isinstance(names, DataFrame):
        picked = summary.join(names.select("player"), "player", "left_semi")
    else:
        picked = summary.where(F.col("player").isin(list(names)))
    return picked.select(*summary.columns).orderBy("player", "id")


def players_at(summary: DataFrame, positions: Sequence[str]) -> DataFrame:
    """``player, id, position, sum_goals, num_of_games`` of the rows at any of the ``positions``."""
    listed = summary.where(F.col("position").isin(*positions))
    return listed.select("player", "id", "position", "sum_goals", "num_of_games")


def order_unmatched_players(unmatched: DataFrame) -> DataFrame:
    """Most recent first, then most goals first."""
    return unmatched.orderBy(F.desc("max_date"), F.desc("sum_goals"))


def summary_row_count(summary: DataFrame) -> DataFrame:
    return summary.agg(F.count(F.lit(1)).alias("num_of_rows"))


def unmatched_scorer_count(unmatched: DataFrame) -> DataFrame:
    """Distinct non-NULL unmatched players with at least one goal."""
    return unmatched.where(F.col("player").isNotNull() & (F.col("sum_goals") > 0)).agg(
        F.count_distinct("player").alias("num_of_players")
    )


def unmatched_roster(prepared_roster: DataFrame, summary: DataFrame) -> DataFrame:
    """Prepared roster rows whose id is on no summary row."""
    return prepared_roster.join(summary.select("id"), "id", "left_anti").select(*prepared_roster.columns)


def unmatched_roster_count(prepared_roster: DataFrame, summary: DataFrame) -> DataFrame:
    return unmatched_roster(prepared_roster, summary).agg(F.count_distinct("id").alias("num_of_players"))
