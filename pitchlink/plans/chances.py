"""How likely shots were to be goals, and how players score against that."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlink.operators.dedupe import latest_by_key
from pitchlink.operators.learn import category_probabilities

SHOT = 1
#: What is known before a shot's outcome.
CIRCUMSTANCES = ("location", "bodypart", "assist_method", "situation", "fast_break")


def shots(events: DataFrame) -> DataFrame:
    """One row per shot in its latest arrival: ``id_event, id_odsp, player, is_goal`` and the
    circumstances as text, ``none`` where they are null."""
    columns = ["id_event", "id_odsp", "player", "is_goal", "event_type", *CIRCUMSTANCES]
    latest = latest_by_key(events, "id_event", "ingested_at", columns).where(F.col("event_type") == SHOT)
    told = [F.coalesce(F.col(c).cast("string"), F.lit("none")).alias(c) for c in CIRCUMSTANCES]
    return latest.select("id_event", "id_odsp", "player", "is_goal", *told)


def expected_goals(known: DataFrame, scored: DataFrame) -> DataFrame:
    """``id_event, player, is_goal, goal_probability`` of the shots ``scored``, learned from those ``known``.

    Both come from :func:`shots`. Shots in equal circumstances get equal probabilities. If the known shots
    hold no goal, or nothing else, that is expected of every shot; if there are none, half a goal each.
    """
    counts = known.groupBy(*CIRCUMSTANCES).agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("is_goal") == 1).alias("goals"))
    n, goals = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("goals"), F.lit(0))).first()
    if 0 < goals < n:
        chances = category_probabilities(counts, scored, CIRCUMSTANCES, "n", "goals")
        scored = scored.join(chances, list(CIRCUMSTANCES))
    else:
        scored = scored.withColumn("probability", F.lit(goals / n if n else 0.5))
    return scored.select("id_event", "player", "is_goal", F.col("probability").alias("goal_probability"))


def goals_against_chances(scored: DataFrame) -> DataFrame:
    """Per named player: ``shots``, ``goals``, ``expected_goals`` and ``goals_above_expected``."""
    totals = scored.where(F.col("player").isNotNull()).groupBy("player").agg(
        F.count(F.lit(1)).alias("shots"),
        F.count_if(F.col("is_goal") == 1).alias("goals"),
        F.sum("goal_probability").alias("expected_goals"),
    )
    return totals.withColumn("goals_above_expected", F.col("goals") - F.col("expected_goals"))
