"""Series of consecutive games."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def scoring_streaks(games: DataFrame) -> DataFrame:
    """The longest series of consecutive games with a goal of each ``(player, id)``, all if several tie.

    ``games`` has ``player, id, id_odsp, date, goals``, one row per game that counts for the link. Games of
    one day are in order of their key.
    """
    in_order = Window.partitionBy("player", "id").orderBy("date", "id_odsp")
    # All games of a series have seen the same number of games without a goal.
    blanks = F.count_if(F.col("goals") <= 0).over(in_order)
    first, last = F.min(F.struct("date", "id_odsp")), F.max(F.struct("date", "id_odsp"))
    series = (
        games.withColumn("blanks", blanks)
        .where("goals > 0")
        .groupBy("player", "id", "blanks")
        .agg(first.alias("first"), last.alias("last"), F.count(F.lit(1)).alias("n_games"), F.sum("goals").alias("goals"))
    )
    longest = F.rank().over(Window.partitionBy("player", "id").orderBy(F.desc("n_games")))
    return series.withColumn("place", longest).where("place = 1").select(
        "player",
        "id",
        F.col("first.id_odsp").alias("first_game"),
        F.col("last.id_odsp").alias("last_game"),
        F.col("first.date").alias("first_date"),
        F.col("last.date").alias("last_date"),
        "n_games",
        F.col("goals").cast("bigint").alias("goals"),
    )
