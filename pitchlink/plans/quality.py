"""Checks of the inputs against what the linkage relies on, with violating rows set aside.

Each check returns ``(clean, quarantine)``: the rows that pass, and the violating rows with the
first reason that applies. A job stores both, so the linkage can run on clean rows while the
violations stay available for review.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



def _first_reason(*checks: tuple[Column, str]) -> Column:
    out = None
    for cond, reason in checks:
        out = F.when(cond, reason) if out is None else out.when(cond, reason)
    return out


def validate_roster(roster: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Roster rows with a NULL id, a repeated id or a NULL name (first reason, in that order)."""
    repeated = (
        roster.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("__n"))
        .where(F.col("__n") > 1)
        .select("id", F.lit(True).alias("__repeated"))
    )
    tagged = roster.join(repeated, "id", "left").withColumn(
        "reason",
        _first_reason(
            (F.col("id").isNull(), "null_id"),
            (F.col("__repeated").isNotNull(), "repeated_id"),
            (F.col("name").isNull(), "null_name"),
        ),
    )
    clean = tagged.where(F.col("reason").isNull()).select(*roster.columns)
    bad = tagged.where(F.col("reason").isNotNull()).select(*roster.columns, "reason")
    return clean, bad


def validate_games(games: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Game rows, copies collapsed, with a NULL key, a key shared by differing rows, or a NULL date."""
    distinct = games.distinct()
    conflicting = (
        distinct.where(F.col("id_odsp").isNotNull())
        .groupBy("id_odsp")
        .agg(F.count(F.lit(1)).alias("__n"))
        .where(F.col("__n") > 1)
        .select("id_odsp", F.lit(True).alias("__conflict"))
    )
    tagged = distinct.join(conflicting, "id_odsp", "left").withColumn(
        "reason",
        _first_reason(
            (F.col("id_odsp").isNull(), "null_id"),
            (F.col("__conflict").isNotNull(), "conflicting_id"),
            (F.col("date").isNull(), "null_date"),
        ),
    )
    clean = tagged.where(F.col("reason").isNull()).select(*games.columns)
    bad = tagged.where(F.col("reason").isNotNull()).select(*games.columns, "reason")
    return clean, bad


def validate_events(events: DataFrame, event_codes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Event rows with no game key, a goal flag other than 0 or 1, or an unknown event type.

    Events naming a game that the game list lacks are not violations here.
    """
    known = (
        event_codes.where(F.col("field") == "event_type")
        .select(F.col("code").alias("event_type"))
        .distinct()
        .withColumn("__known", F.lit(True))
    )
    tagged = events.join(known, "event_type", "left").withColumn(
        "reason",
        _first_reason(
            (F.col("id_odsp").isNull(), "null_game"),
            (F.col("is_goal").isNull() | ~F.col("is_goal").isin(0, 1), "bad_goal_flag"),
            (F.col("__known").isNull(), "unknown_event_type"),
        ),
    )
    clean = tagged.where(F.col("reason").isNull()).select(*events.columns)
    bad = tagged.where(F.col("reason").isNotNull()).select(*events.columns, "reason")
    return clean, bad
