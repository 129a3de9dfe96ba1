"""Forecast goals of a coming season from what is known before it."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchlink.sources.schemas import RATINGS

HISTORY = ("seasons_before", "goals_before", "games_before", "goals_last", "games_last")
FEATURES = ("age", "overall", "potential", *RATINGS, *HISTORY)


def season_profiles(snapshots: DataFrame, summary: DataFrame) -> DataFrame:
    """Per roster id and season: ratings, age, position, goals and games of earlier seasons, and ``sum_goals``.

    ``summary`` is the season summary; ``sum_goals`` is null where it has no row. A missing rating is -1,
    which sets players without a profile apart, and a missing position a category of its own.
    """
    rows = snapshots.dropDuplicates(["id", "season"]).join(
        summary.select("id", "season", "sum_goals", "num_of_games"), ["id", "season"], "left"
    )
    by_season = Window.partitionBy("id").orderBy("season")
    before, last = by_season.rangeBetween(Window.unboundedPreceding, -1), by_season.rangeBetween(-1, -1)
    history = {
        "seasons_before": F.count("sum_goals").over(before),
        "goals_before": F.sum("sum_goals").over(before),
        "games_before": F.sum("num_of_games").over(before),
        "goals_last": F.sum("sum_goals").over(last),
        "games_last": F.sum("num_of_games").over(last),
    }
    known = rows.withColumns(history).fillna(0, list(HISTORY)).fillna(-1, [c for c in FEATURES if c not in HISTORY])
    return known.fillna("", ["position"]).select("id", "season", "position", *FEATURES, "sum_goals")


def goal_forecast(profiles: DataFrame, season: int, trees: int = 60) -> DataFrame:
    """``id, expected_goals`` for every id listed in ``season``, learned from the seasons before it.

    A forest averages the goals of similar players, so a forecast is never negative and never beyond what
    was seen. Without any earlier season there is nothing to expect, and every forecast is 0.
    """
    coming = profiles.where(F.col("season") == season)
    seen = profiles.where((F.col("season") < season) & F.col("sum_goals").isNotNull())
    if seen.isEmpty():
        return coming.select("id", F.lit(0.0).alias("expected_goals"))
    stages = [
        StringIndexer(inputCol="position", outputCol="position_code", handleInvalid="keep", stringOrderType="alphabetAsc"),
        VectorAssembler(inputCols=["position_code", *FEATURES], outputCol="features"),
        # Each split may use every feature: most of them say nothing about goals.
        RandomForestRegressor(
            labelCol="sum_goals",
            predictionCol="expected_goals",
            numTrees=trees,
            maxDepth=5,
            minInstancesPerNode=50,
            maxBins=64,
            featureSubsetStrategy="all",
            seed=1,
        ),
    ]
    return Pipeline(stages=stages).fit(seen).transform(coming).select("id", "expected_goals")
