"""Publish a game's final score once no more rows of it arrive, then forget the game.

A game is open from its first row until a quiet time has passed since its last one, by the arrival times
in the stream. Only the rows of open games are kept as state. When a game closes, its score goes to the
published table, its rows leave the state, and whatever arrives for it later goes to a table of late rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchlink.operators.dedupe import latest_by_key
from pitchlink.operators.merge import KeyedTable
from pitchlink.sources.store import TableStore
from pitchlink.streaming.feeds import run_available

SCORE_COLUMNS = ("id_odsp", "closed_at", "home_goals", "away_goals")


def closing_times(rows: DataFrame, quiet: str) -> DataFrame:
    """``id_odsp, closed_at``: for each game its last arrival before the first gap longer than ``quiet``,
    plus ``quiet``."""
    following = F.lead("ingested_at").over(Window.partitionBy("id_odsp").orderBy("ingested_at"))
    closes = F.col("ingested_at") + F.expr(f"INTERVAL {quiet}")
    arrivals = rows.select("id_odsp", "ingested_at").distinct()
    last = arrivals.withColumns({"following": following, "closed_at": closes}).where(
        F.col("following").isNull() | (F.col("following") > F.col("closed_at"))
    )
    return last.groupBy("id_odsp").agg(F.min("closed_at").alias("closed_at"))


def scores_at_close(rows: DataFrame, closed: DataFrame) -> DataFrame:
    """The score of each closed game from its rows up to ``closed_at``, each event in its latest arrival."""
    counted = rows.join(closed, "id_odsp").where(F.col("ingested_at") <= F.col("closed_at"))
    columns = ["id_odsp", "closed_at", "id_event", "side", "is_goal"]
    latest = latest_by_key(counted, ["id_odsp", "id_event"], "ingested_at", columns)
    goals = lambda side: F.count_if((F.col("is_goal") == 1) & (F.col("side") == side))
    return latest.groupBy("id_odsp", "closed_at").agg(goals(1).alias("home_goals"), goals(2).alias("away_goals"))


class FinalScores:
    """The stream's tables in ``store``: ``final_scores``, ``late_game_rows`` and the rows of open games.

    The state has two places. A batch reads the one that the batch before it wrote and writes the other, so
    a batch that is run again after a failure starts from the same state and publishes nothing twice. Rows
    count by their arrival time, in whatever order a batch holds them.
    """

    def __init__(self, store: TableStore, quiet: str = "6 HOURS"):
        self.store, self.quiet = store, quiet
        self.published = KeyedTable(store, "final_scores", ["id_odsp"])
        self.late = KeyedTable(store, "late_game_rows", ["id_event", "ingested_at"], bucket_on="id_odsp")

    def _state(self, batch_id: int) -> str:
        return f"open_games_{batch_id % 2}"

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Take one batch into the tables."""
        rows = batch
        if batch_id:
            rows = rows.unionByName(self.store.load(self._state(batch_id - 1), batch.schema))
        rows = self.store.save(rows.dropDuplicates(["id_event", "ingested_at"]), "current_games")
        # The newest row overall is the newest of a batch or a row of a game that is still open.
        newest = rows.agg(F.max("ingested_at")).first()[0]
        waiting = rows
        if self.published.exists():
            waiting = rows.join(self.published.read().select("id_odsp"), "id_odsp", "left_anti")
        closed = closing_times(waiting, self.quiet).where(F.col("closed_at") < F.lit(newest))
        self.published.insert_new(self.store.save(scores_at_close(waiting, closed), "closing_games"))
        ended = self.published.read().select("id_odsp", "closed_at")
        late = rows.join(ended, "id_odsp").where(F.col("ingested_at") > F.col("closed_at"))
        self.late.insert_new(late.select(*batch.columns))
        self.store.save(rows.join(ended, "id_odsp", "left_anti").select(*batch.columns), self._state(batch_id))

    def run(self, events: DataFrame) -> DataFrame:
        """Process what has arrived since the last run and return all published scores."""
        run_available(events.writeStream.foreachBatch(self.apply), self.store.path("_streams/final_scores/main"))
        return self.published.read().select(*SCORE_COLUMNS)
