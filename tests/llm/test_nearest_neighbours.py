"""Permutation index against exact search."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from pitchlink.llm import nearest_neighbours
from pitchlink.llm.nearest_neighbours import nearest_vectors


def exact(rows, queries, k):
    ids = np.array([i for i, _ in rows])
    vectors = np.array([v for _, v in rows], np.float64)
    found = {}
    for q in queries:
        scores = vectors @ vectors[ids == q][0]
        order = [i for i in np.lexsort((ids, -np.round(scores, 12))) if ids[i] != q]
        found[q] = ids[order[:k]].tolist()
    return found


def answers(found):
    out: dict[int, list[int]] = {}
    for row in found.orderBy("query_id", "rank").collect():
        out.setdefault(row["query_id"], []).append(row["vec_id"])
        assert row["rank"] == len(out[row["query_id"]])
    return out


def test_recall(spark, data_dir, monkeypatch):
    monkeypatch.setattr(nearest_neighbours, "BLOCK_QUERIES", 30)
    table = spark.read.parquet(f"{data_dir}/sf0.1/embeddings.parquet")
    found = answers(nearest_vectors(table, "vec_id", "embedding", F.col("vec_id") % 20 == 0))
    truth = exact([(r["vec_id"], r["embedding"]) for r in table.collect()], list(found), 20)
    assert len(found) == 100 and all(len(ids) == 20 for ids in found.values())
    assert np.mean([len(set(found[q]) & set(truth[q])) / 20 for q in found]) >= 0.9


def test_ties_copies_and_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    good = [(i, [1.0, float(i // 10)]) for i in range(60)] + [(100 + i, [0.5, 0.5]) for i in range(40)]
    odd = [(200, None), (220, [0.0, 0.0]), (240, [1.0, None]), (260, [nan, 1.0]), (280, [1.0, inf]), (None, [9.0, 9.0]), (300, [])]
    rows = spark.createDataFrame([(*r, "x") for r in good + odd], "vec_id long, embedding array<double>, id string")
    found = answers(nearest_vectors(rows, "vec_id", "embedding", F.col("vec_id") % 20 == 0, k=15))
    assert found == exact(good, [i for i, _ in good if i % 20 == 0], 15)
    assert nearest_vectors(rows.limit(0), "vec_id", "embedding", F.lit(True)).count() == 0
    alone = rows.where("vec_id = 1")
    assert nearest_vectors(alone, "vec_id", "embedding", F.lit(True)).count() == 0
