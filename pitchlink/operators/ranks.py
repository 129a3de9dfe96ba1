"""Importance of the nodes of a weighted graph."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlink.sources.store import TableStore


#: Steps that one stored table takes.
STEPS = 10


def node_ranks(
    edges: DataFrame, giver: str, taker: str, weight: str, store: TableStore, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """``node, score``: each node keeps a base score and gets the rest from the nodes that give to it.

    A node hands on ``damping`` of its score, dealt out by the ``weight`` of its edges; one that gives to
    nobody deals it out to all nodes alike. The scores add up to 1. Each pair of nodes has one edge.

    What is dealt out to all alike only scales the scores, so the steps leave it out and the end divides by
    the total. Scores then only rise, by a share that shrinks with ``damping`` in each step, until a round
    of steps adds less than ``tolerance`` of the total. Each round is stored, which cuts its lineage.
    Steps join by shuffle: sent to every executor, the scores would pass through the driver each time.
    """
    given = edges.groupBy(giver).agg(F.sum(weight).alias("given"))
    shares = edges.join(given, giver).select(
        F.col(giver).alias("node"), F.col(taker).alias("taker"), (damping * F.col(weight) / F.col("given")).alias("share")
    )
    shares = store.save(shares, "rank_shares")
    nodes = edges.select(F.explode(F.array(giver, taker)).alias("node")).distinct()
    base = ranks = store.save(nodes.withColumn("score", F.lit(1.0)), "rank_nodes")
    total = 0.0
    for round_number in count(1):
        for _ in range(STEPS):
            handed = shares.hint("merge").join(ranks, "node").select(F.col("taker").alias("node"), (F.col("share") * F.col("score")).alias("score"))
            ranks = base.unionByName(handed).groupBy("node").agg(F.sum("score").alias("score"))
        ranks = store.save(ranks, f"ranks_{round_number}")
        before, total = total, ranks.agg(F.sum("score")).first()[0] or 0.0
        if total - before <= tolerance * total:
            return ranks.select("node", (F.col("score") / total).alias("score"))
