"""Approximate nearest neighbours with a permutation index.

Vectors are dealt into blocks, and each block has its own index: a few of its vectors serve as
pivots, every vector is represented by the order of the pivots nearest to it, and each pivot has an
inverted file of the vectors that name it. A query ranks the vectors that share its pivots by the
footrule distance of the two orders and computes exact inner products for the closest ones only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors per block and queries that visit a block together.
BLOCK_VECTORS, BLOCK_QUERIES = 16_384, 1024
#: Pivots of a block, and how many of them represent a vector.
PIVOTS, NEAREST_PIVOTS = 128, 48
#: Share of a block that is ranked by inner product, and the least number of vectors.
RERANKED, LEAST_RERANKED = 0.25, 200


class PermutationIndex:
    """Index over the different vectors of a block; equal vectors are kept together with their ids."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.lexsort((ids, *vectors.T[::-1]))
        ids, vectors = ids[order], vectors[order]
        first = np.flatnonzero(np.concatenate([[True], (vectors[1:] != vectors[:-1]).any(axis=1)]))
        self.ids, self.vectors, self.ends = ids, vectors[first], np.append(first, len(ids))
        norms = np.linalg.norm(self.vectors, axis=1, keepdims=True)
        # Vectors are in value order, so the pivots are drawn by a fixed shuffle instead.
        chosen = np.random.default_rng(0).permutation(len(self.vectors))[:PIVOTS]
        self.pivots = (self.vectors / norms)[chosen]
        self.depth = min(NEAREST_PIVOTS, len(self.pivots))
        nearest = self._nearest_pivots(self.vectors).ravel()
        by_pivot = np.argsort(nearest, kind="stable")
        ends = np.searchsorted(nearest[by_pivot], np.arange(len(self.pivots) + 1))
        owners, ranks = np.divmod(by_pivot, self.depth)
        self.files = [(owners[a:b], ranks[a:b]) for a, b in zip(ends[:-1], ends[1:])]

    def _nearest_pivots(self, vectors: np.ndarray) -> np.ndarray:
        return np.argsort(-(vectors @ self.pivots.T), axis=1, kind="stable")[:, : self.depth]

    def search(self, own: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each query its id, the ids of the ``k`` nearest vectors found and their inner products."""
        size = min(len(self.vectors), max(LEAST_RERANKED, 4 * k, int(RERANKED * len(self.vectors))))
        for query_id, query, order in zip(own, queries, self._nearest_pivots(queries)):
            agreement = self._agreement(order)
            close = np.argpartition(agreement, len(agreement) - size)[-size:]
            yield query_id, *self._rerank(query_id, query, close, k)

    def _agreement(self, order: np.ndarray) -> np.ndarray:
        """How well each vector's order of pivots agrees with a query's.

        The larger this sum over the pivots that both name, the smaller the footrule distance.
        """
        files = [self.files[pivot] for pivot in order]
        rank = np.repeat(np.arange(len(order)), [len(owners) for owners, _ in files])
        weights = self.depth - np.maximum(np.concatenate([ranks for _, ranks in files]), rank)
        return np.bincount(np.concatenate([owners for owners, _ in files]), weights, len(self.vectors))

    def _rerank(self, query_id: int, query: np.ndarray, close: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        products = np.einsum("ij,j->i", self.vectors[close], query)
        # One more than k, as the query itself may be among them.
        least = np.partition(products, -min(k + 1, len(close)))[-min(k + 1, len(close))]
        best = products >= least
        copies = [self.ids[self.ends[v] : self.ends[v + 1]][: k + 1] for v in close[best]]
        found, scores = np.concatenate(copies), np.repeat(products[best], [len(ids) for ids in copies])
        other = found != query_id
        found, scores = found[other], scores[other]
        nearest = np.lexsort((found, -scores))[:k]
        return found[nearest], scores[nearest]


def _search_block(vectors: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    columns = ["query_id", "vec_id", "score"]
    if vectors.empty or queries.empty:
        return pd.DataFrame({c: pd.Series(dtype="float64" if c == "score" else "int64") for c in columns})
    index = PermutationIndex(vectors["id"].to_numpy(), np.stack(vectors["vector"]).astype(np.float64))
    found = index.search(queries["id"].to_numpy(), np.stack(queries["vector"]).astype(np.float64), k)
    return pd.concat([pd.DataFrame({"query_id": q, "vec_id": ids, "score": scores}) for q, ids, scores in found])


def nearest_vectors(vectors: DataFrame, key: str, vector: str, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the largest inner product found for each row where ``is_query`` holds.

    Columns: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the inner product in double
    precision; ties go to the smaller id. A query does not find its own id. Rows take no part if the id
    or the vector is null, or if the vector is zero or holds a null or non-finite component. Vectors
    meet only vectors of their own length. Copies of a vector are found as separate rows.

    Every query visits every block, in batches, so both sides of a task stay small.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = vectors.where(F.col(key).isNotNull() & F.col(vector).isNotNull())
    rows = usable.where(finite & F.exists(vector, lambda x: x != 0)).select(
        F.col(key).cast("long").alias("id"),
        F.col(vector).alias("vector"),
        F.size(vector).alias("width"),
        is_query.alias("asks"),
    )
    n_rows, n_queries = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    blocks, batches = -(-n_rows // BLOCK_VECTORS) or 1, -(-n_queries // BLOCK_QUERIES) or 1
    dealt = lambda parts: F.pmod(F.xxhash64("id"), F.lit(parts))
    each = lambda parts: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long")))
    indexed = rows.select("id", "vector", "width", dealt(blocks).alias("block"), each(batches).alias("batch"))
    asked = rows.where("asks").select(
        "id", "vector", "width", each(blocks).alias("block"), dealt(batches).alias("batch")
    )

    def search(found: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        return _search_block(found, queries, k)

    place = ["width", "block", "batch"]
    met = indexed.groupBy(*place).cogroup(asked.groupBy(*place))
    hits = met.applyInPandas(search, "query_id long, vec_id long, score double")
    nearest_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = hits.withColumn("rank", F.row_number().over(nearest_first))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
