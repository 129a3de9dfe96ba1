"""Connected components of a bipartite graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlink.operators.components import connected_components
from pitchlink.sources.store import TableStore


def bipartite_components(
    edges: DataFrame, left: str, right: str, store: TableStore
) -> tuple[DataFrame, DataFrame]:
    """Label every node of the edge table ``(left, right)`` with the smallest ``right`` value in
    its connected component.

    The two columns may differ in type and share values: nodes are told apart by side. The number
    of steps grows with the logarithm of the longest path (see :func:`connected_components`).

    Returns ``(left, label)`` and ``(right, label)`` frames.
    """
    node = lambda side: F.concat(F.lit(f"{side} "), F.col(side).cast("string"))
    e = store.save(
        edges.select(left, right, node(left).alias("__left"), node(right).alias("__right")).distinct(), "component_edges"
    )
    found = connected_components(e, "__left", "__right", store, "component_step")
    found = store.save(found.withColumnsRenamed({"node": "__node", "component": "__component"}), "component_nodes")

    def members(side: str, tagged: str) -> DataFrame:
        nodes = e.select(side, F.col(tagged).alias("__node")).distinct()
        return nodes.join(found, "__node").select(side, "__component")

    rights = members(right, "__right")
    labels = rights.groupBy("__component").agg(F.min(right).alias("label"))
    return (
        members(left, "__left").join(labels, "__component").select(left, "label"),
        rights.join(labels, "__component").select(right, "label"),
    )


def component_sizes(edges: DataFrame, right_labels: DataFrame, left: str, right: str) -> DataFrame:
    """Per component, labelled ``min_id``: distinct left nodes, distinct right nodes and edges."""
    per_edge = edges.select(left, right).distinct().join(right_labels, right)
    return per_edge.groupBy(F.col("label").alias("min_id")).agg(
        F.count_distinct(left).alias(f"n_{left}s"),
        F.count_distinct(right).alias(f"n_{right}s"),
        F.count(F.lit(1)).alias("n_edges"),
    )
