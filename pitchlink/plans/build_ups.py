"""Event sequences that come before goals more often than before missed shots."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchlink.operators.dedupe import latest_by_key
from pitchlink.plans.chances import SHOT


#: Events before a shot that make up its build-up.
STEPS = 5


def shot_build_ups(events: DataFrame) -> DataFrame:
    """``goal, steps``: each shot with the events before it in its game, as ``+`` for the shooting side or
    ``-`` for the other, and the event's type. Events count in their latest arrival."""
    columns = ["id_event", "id_odsp", "sort_order", "side", "event_type", "is_goal"]
    latest = latest_by_key(events, "id_event", "ingested_at", columns)
    # A game is a few hundred events, so each one's predecessors lie within one sorted partition.
    earlier = Window.partitionBy("id_odsp").orderBy("sort_order", "id_event").rowsBetween(-STEPS, -1)
    shots = latest.withColumn("before", F.collect_list(F.struct("side", "event_type")).over(earlier)).where(
        F.col("event_type") == SHOT
    )
    sign = lambda event: F.when(event["side"] == F.col("side"), "+").otherwise("-")
    written = F.transform("before", lambda event: F.concat(sign(event), event["event_type"].cast("string")))
    return shots.select((F.col("is_goal") == 1).alias("goal"), written.alias("steps"))


def goal_patterns(told: DataFrame, support: float = 0.01, longest: int = 3) -> DataFrame:
    """``pattern, n_goals, n_misses, lift`` of the patterns that favour goals.

    ``told`` comes from :func:`shot_build_ups`. A pattern is one to ``longest`` events of a build-up in their
    order, with gaps allowed. It counts once per shot and must precede the share ``support`` of all shots.
    ``lift`` compares its share of goals with its share of misses, and is null without a miss. Without goals
    or without misses there are no rows.
    """
    chosen = [places for size in range(1, longest + 1) for places in combinations(range(STEPS), size)]
    patterns = F.array(
        *(F.when(F.size("steps") > places[-1], F.concat_ws(" ", *(F.get("steps", F.lit(i)) for i in places))) for places in chosen)
    )
    found = told.select("goal", F.explode(F.array_distinct(F.array_compact(patterns))).alias("pattern"))
    counted = found.groupBy("pattern").agg(
        F.count_if("goal").alias("n_goals"), F.count_if(~F.col("goal")).alias("n_misses")
    )
    totals = told.agg(F.count_if("goal").alias("goals"), F.count_if(~F.col("goal")).alias("misses"))
    goals, misses = totals.first()
    if not goals or not misses:
        return counted.withColumn("lift", F.lit(None).cast("double")).where("false")
    frequent = F.col("n_goals") + F.col("n_misses") >= support * (goals + misses)
    favours_goals = F.col("n_goals") * F.lit(misses) > F.col("n_misses") * F.lit(goals)
    lift = F.try_divide(F.col("n_goals") / F.lit(goals), F.col("n_misses") / F.lit(misses))
    return counted.where(frequent & favours_goals).withColumn("lift", lift)
