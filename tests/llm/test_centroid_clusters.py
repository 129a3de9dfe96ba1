"""Clusters against a plain run over every vector and centroid."""

from __future__ import annotations

import math
from hashlib import sha256

import numpy as np
import pytest

from pitchlink.llm import queries
from pitchlink.llm.centroid_clusters import Assigner, Cells, cluster_vectors


def expected(rows, width=64, clusters=8, rounds=10):
    """``(id, cluster, distance, cluster inertia, inertia, centroid)`` of each row ``(id, vector)``."""
    kept = [(i, v) for i, v in rows if v is not None and len(v) == width and all(x is not None and math.isfinite(x) for x in v)]
    ids = [i for i, _ in kept]
    vectors = np.array([[math.floor(1024 * x) for x in v] for _, v in kept], np.int64).reshape(len(kept), width)
    order = sorted(range(len(kept)), key=lambda n: (sha256(f"3:{ids[n]}".encode()).hexdigest(), vectors[n].tolist()))
    centroids = vectors[order[:clusters]].copy()
    for step in range(rounds + 1):
        distances = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
        nearest = distances.argmin(axis=1) if len(kept) else np.zeros(0, int)
        if step < rounds:
            for c in range(len(centroids)):
                if (nearest == c).any():
                    centroids[c] = vectors[nearest == c].sum(axis=0) // (nearest == c).sum()
    own = distances[np.arange(len(kept)), nearest] if len(kept) else np.zeros(0, int)
    return sorted(
        (i, int(c), int(d), int(own[nearest == c].sum()), int(own.sum()), centroids[c].tolist()) for i, c, d in zip(ids, nearest, own)
    )


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_tables(spark, data_dir, scale):
    source = f"{data_dir}/{scale}"
    rows = [(row["vec_id"], row["embedding"]) for row in spark.read.parquet(f"{source}/embeddings.parquet").collect()]
    found = queries.embedding_clusters(spark, source)
    assert found.dtypes == [
        ("vec_id", "bigint"),
        ("cluster", "int"),
        ("distance", "bigint"),
        ("cluster_inertia", "bigint"),
        ("inertia", "bigint"),
        ("centroid_sha256", "string"),
    ]
    digest = lambda centroid: sha256(",".join(map(str, centroid)).encode()).hexdigest()
    assert sorted(map(tuple, found.collect())) == [(*row[:-1], digest(row[-1])) for row in expected(rows)]


def test_odd_vectors_ties_and_few_rows(spark):
    good = [(i, [float(i % 3), -float(i % 2)]) for i in range(40)] + [(7, [1.0, -1.0]), (90, [1e5, -3.0])]
    odd = [(200, None), (201, [1.0]), (202, [1.0, None]), (203, [math.nan, 1.0]), (204, [1.0, math.inf]), (205, [])]
    schema = "id long, v array<double>, key string, cluster string, cells int, components int"
    table = spark.createDataFrame([(*row, "k", "c", 1, 2) for row in good + odd], schema)
    run = lambda rows: sorted(map(tuple, cluster_vectors(spark, rows, "id", "v", width=2).collect()))
    assert run(table) == expected(good, 2)
    assert run(table.where("id in (1, 2, 3)")) == expected([good[1], good[2], good[3]], 2)
    assert run(table.where("id > 199")) == []


def test_bounds_hold_and_spare_distances():
    rng = np.random.default_rng(3)
    vectors = np.vstack([rng.normal(m, 60, (500, 16)) for m in (-300, 0, 300)]).astype(np.int64)
    vectors[0, 0] = 90_000
    cells = Cells.spanning(vectors.min(axis=0), vectors.max(axis=0), vectors.mean(axis=0), vectors.std(axis=0))
    filed = cells.of(vectors)
    column = np.arange(16)
    assert (cells.low[column, filed] <= vectors).all() and (vectors <= cells.high[column, filed]).all()
    assigner = Assigner(cells, vectors[[1, 600, 1200]])
    assert (assigner.nearest(filed, vectors) == assigner.distances(vectors).argmin(axis=1)).all()
    assert assigner.fetched < 0.1 * assigner.seen
