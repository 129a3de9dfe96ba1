"""Connected components of an undirected graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlink.sources.store import TableStore


def connected_components(edges: DataFrame, left: str, right: str, store: TableStore, name: str = "components") -> DataFrame:
    """``(node, component)`` for every node of the edge table, labelled by its smallest member.

    Each step points every node's neighbours at the smallest of them, first the larger neighbours
    and then the smaller ones, so that paths shrink to stars: the number of steps grows with the
    logarithm of the longest path. Smallest neighbours are grouped minima, combined before the
    shuffle, so a node with very many edges is no bottleneck. The loop ends by itself, when a step
    changes nothing. Each step is stored, and a lost executor only repeats the current one.

    Both columns must be comparable with each other. Edges with a null end are left out.
    """
    ends = F.greatest(left, right).alias("node"), F.least(left, right).alias("component")
    both = edges.where(F.col(left).isNotNull() & F.col(right).isNotNull())
    links = store.save(both.select(*ends).distinct(), f"{name}_0")
    before, step = None, 0
    while (state := _fingerprint(links)) != before:
        before, step = state, step + 1
        links = store.save(_point_smaller(_point_larger(links)), f"{name}_{step}")
    roots = links.select(F.col("component").alias("node"), "component").distinct()
    return links.where("node != component").union(roots).distinct()


def _fingerprint(links: DataFrame) -> tuple:
    hashed = F.xxhash64("node", "component")
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(hashed), F.sum(hashed.bitwiseAND(0xFFFFFFFF))).first())


def _point_larger(links: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to its smallest neighbour or itself."""
    back = links.select(F.col("component").alias("node"), F.col("node").alias("component"))
    around = links.union(back)
    smallest = around.groupBy("node").agg(F.least(F.min("component"), F.first("node")).alias("smallest"))
    larger = around.where("component >= node").join(smallest, "node")
    return larger.select(F.col("component").alias("node"), F.col("smallest").alias("component")).distinct()


def _point_smaller(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("node").agg(F.min("component").alias("smallest"))
    smaller = links.join(smallest, "node").select(F.col("component").alias("node"), F.col("smallest").alias("component"))
    return smaller.union(smallest.select("node", F.col("smallest").alias("component"))).distinct()
