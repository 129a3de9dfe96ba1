"""Time on the pitch, from substitutions and dismissals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlink.operators.dedupe import latest_by_key

SECOND_YELLOW, RED = 5, 6
FULL_TIME = 90


def player_appearances(events: DataFrame) -> DataFrame:
    """One row per game and player named in it: the minutes from coming on to going off, and the goals.

    A player starts the game unless an event brings them on, and ends it unless they are taken off or sent
    off. Added time does not count. Each ``id_event`` counts once, in its latest arrival.
    """
    columns = ["id_event", "id_odsp", "time", "event_type", "player", "player2", "player_in", "player_out", "is_goal"]
    latest = latest_by_key(events, "id_event", "ingested_at", columns)
    minute, never = F.col("time"), F.lit(None).cast("int")

    def named(role: str, on=never, off=never, goal=F.lit(0)):
        return F.struct(F.col(role).alias("player"), on.alias("came_on"), off.alias("went_off"), goal.alias("goal"))

    sent_off = F.when(F.col("event_type").isin(SECOND_YELLOW, RED), minute)
    scored = F.when(F.col("is_goal") == 1, 1).otherwise(0)
    roles = F.array(
        named("player", off=sent_off, goal=scored), named("player2"), named("player_in", on=minute), named("player_out", off=minute)
    )
    within = lambda minute, otherwise: F.least(F.coalesce(minute, F.lit(otherwise)), F.lit(FULL_TIME))
    return (
        latest.select("id_odsp", F.inline(roles))
        .where(F.col("player").isNotNull())
        .groupBy("id_odsp", "player")
        .agg(
            within(F.min("came_on"), 0).alias("from_minute"),
            within(F.max("went_off"), FULL_TIME).alias("to_minute"),
            F.sum("goal").alias("goals"),
        )
        .withColumn("minutes", F.greatest(F.col("to_minute") - F.col("from_minute"), F.lit(0)))
        .select("id_odsp", "player", "from_minute", "to_minute", "minutes", "goals")
    )


def scoring_per_90(appearances: DataFrame) -> DataFrame:
    """Minutes, goals and goals per 90 minutes of each player; null for players without a minute."""
    totals = appearances.groupBy("player").agg(F.sum("minutes").alias("minutes"), F.sum("goals").alias("goals"))
    return totals.withColumn("goals_per_90", F.try_divide(F.col("goals") * FULL_TIME, F.col("minutes")))
