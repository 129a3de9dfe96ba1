"""Cluster vectors around centroids, sparing most distances with a vector approximation file.

Each component of a vector is also stored as the number of a cell that holds it, one byte instead of
a whole number. For a set of centroids, lookup tables give the least and the greatest squared
difference of each cell, so the cells alone put the distance to each centroid between two bounds.
Where the bounds of the nearest centroid lie below all others, the vector belongs to it. Only vectors
whose bounds overlap are fetched whole and compared exactly.

Components are whole numbers, so sums, means and distances are exact, and a run can be repeated.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlink.sources.store import TableStore

#: Vectors whose bounds are worked out at a time.
SLICE = 4096
#: Cells of a component, as many as a byte can tell apart. The outer ones reach to the extremes.
CELLS = 256
#: Standard deviations from the mean that the inner cells span.
SPAN = 4.0
#: Components may not be larger, or squared distances would not fit 64 bits.
LARGEST = 1 << 27


@dataclass
class Cells:
    """Edges of the cells of each component: cell ``c`` holds whole numbers from ``low[:, c]`` to ``high[:, c]``."""

    low: np.ndarray
    high: np.ndarray

    @classmethod
    def spanning(cls, least: np.ndarray, greatest: np.ndarray, mean: np.ndarray, deviation: np.ndarray) -> Cells:
        begin = np.maximum(least, np.floor(mean - SPAN * deviation)).astype(np.int64)
        end = np.minimum(greatest, np.ceil(mean + SPAN * deviation)).astype(np.int64)
        inner = begin[:, None] + (end - begin + 1)[:, None] * np.arange(1, CELLS) // CELLS
        return cls(np.hstack([least[:, None], inner]), np.hstack([inner - 1, greatest[:, None]]))

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """The cell of each component."""
        found = [np.searchsorted(self.low[d, 1:], vectors[:, d], side="right") for d in range(vectors.shape[1])]
        return np.stack(found, axis=1).astype(np.uint8)

    def squares(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest squared difference to each centroid: one table per component, a row per cell."""
        below, above = self.low[:, :, None] - centroids.T[:, None], self.high[:, :, None] - centroids.T[:, None]
        inside = (below <= 0) & (above >= 0)
        return np.where(inside, 0, np.minimum(below**2, above**2)), np.maximum(below**2, above**2)


class Assigner:
    """Finds the nearest of some centroids; ties go to the first."""

    def __init__(self, cells: Cells, centroids: np.ndarray):
        self.centroids = centroids
        self.least, self.greatest = cells.squares(centroids)
        #: Vectors that were compared exactly, of all.
        self.fetched, self.seen = 0, 0

    def nearest(self, cells: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        clusters = np.zeros(len(cells), np.int64)
        for start in range(0, len(cells), SLICE):
            part = cells[start : start + SLICE]
            lower = sum(table[part[:, d]] for d, table in enumerate(self.least))
            upper = sum(table[part[:, d]] for d, table in enumerate(self.greatest))
            best = upper.argmin(axis=1)
            possible = (lower <= upper.min(axis=1, keepdims=True)).sum(axis=1)
            unsure = np.flatnonzero(possible > 1)
            best[unsure] = self.distances(vectors[start + unsure]).argmin(axis=1)
            clusters[start : start + SLICE] = best
            self.fetched, self.seen = self.fetched + len(unsure), self.seen + len(part)
        return clusters

    def distances(self, vectors: np.ndarray) -> np.ndarray:
        return np.stack([((vectors - centroid) ** 2).sum(axis=1) for centroid in self.centroids], axis=1)


def _unpacked(batch: pa.RecordBatch, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Cells and components of a batch, a row per vector, without copying either."""
    column = batch["components"]
    components = column.flatten().to_numpy().reshape(len(batch), width)
    packed = batch["cells"]
    first = np.frombuffer(packed.buffers()[1], np.int32)[packed.offset] if len(packed) else 0
    data = packed.buffers()[2]
    cells = np.frombuffer(data, np.uint8, len(packed) * width, first) if len(packed) else np.zeros(0, np.uint8)
    return cells.reshape(len(batch), width), components


def _whole_components(vectors: DataFrame, vector: str, width: int, scale: int) -> DataFrame:
    """Column ``components``: whole numbers, of the vectors that have ``width`` finite components."""
    finite = F.forall("__v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = vectors.withColumn("__v", F.col(vector).cast("array<double>")).where((F.size("__v") == width) & finite)
    in_range = F.forall("__v", lambda x: F.abs(x * scale) < LARGEST)
    checked = F.when(in_range, F.transform("__v", lambda x: F.floor(x * scale).cast("int"))).otherwise(
        F.raise_error(F.lit(f"components times {scale} must lie within {LARGEST}"))
    )
    return rows.withColumn("components", checked)


def _moments(rows: DataFrame, width: int) -> tuple[np.ndarray, ...] | None:
    """Least, greatest, mean and standard deviation of each component; None without rows."""

    def partial(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                values = batch["components"].flatten().to_numpy().reshape(len(batch), width).astype(np.float64)
                found = [values.min(axis=0), values.max(axis=0), values.sum(axis=0), (values**2).sum(axis=0)]
                columns = [np.arange(width), *found, np.full(width, float(len(batch)))]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["d", "low", "high", "s", "q", "n"])

    sums = rows.select("components").mapInArrow(partial, "d long, low double, high double, s double, q double, n double")
    by_component = sums.groupBy("d").agg(F.min("low"), F.max("high"), F.sum("s"), F.sum("q"), F.sum("n")).collect()
    if not by_component:
        return None
    low, high, total, squares, n = np.array(sorted(map(tuple, by_component))).T[1:]
    mean = total / n
    return low.astype(np.int64), high.astype(np.int64), mean, np.sqrt(np.maximum(squares / n - mean**2, 0))


def _next_centroids(rows: DataFrame, cells: Cells, centroids: np.ndarray) -> np.ndarray:
    """Means, rounded down, of the vectors nearest to each centroid; a centroid without vectors stays."""
    count, width = centroids.shape

    def partial(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        assigner, sums = Assigner(cells, centroids), np.zeros((count, width + 1), np.int64)
        for batch in batches:
            own_cells, vectors = _unpacked(batch, width)
            nearest = assigner.nearest(own_cells, vectors)
            for cluster in np.unique(nearest):
                members = nearest == cluster
                sums[cluster] += np.append(vectors[members].sum(axis=0, dtype=np.int64), members.sum())
        place = np.arange(sums.size)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(sums.ravel())], ["place", "total"])

    partials = rows.select("cells", "components").mapInArrow(partial, "place long, total long")
    added = partials.groupBy("place").agg(F.sum(F.col("total").cast("decimal(38,0)")))
    sums = np.zeros(count * (width + 1), object)
    for place, total in added.collect():
        sums[place] = int(total)
    sums = sums.reshape(count, width + 1)
    means = [row[:-1] // row[-1] if row[-1] else old for row, old in zip(sums, centroids)]
    return np.array(means).astype(np.int64)


def _seeds(rows: DataFrame, key: str, clusters: int, seed: int) -> np.ndarray:
    """Vectors with the smallest hashes of ``seed:key``; equal hashes take the smaller vector first."""
    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    chosen = rows.select(hashed.alias("hash"), "components").orderBy("hash", "components").limit(clusters)
    return np.array([row["components"] for row in chosen.collect()], np.int64)


def cluster_vectors(
    spark: SparkSession,
    vectors: DataFrame,
    key: str,
    vector: str,
    clusters: int = 8,
    rounds: int = 10,
    width: int = 64,
    scale: int = 1024,
    seed: int = 3,
    store: TableStore | None = None,
) -> DataFrame:
    """The cluster of each vector: ``key``, ``cluster``, ``distance``, ``cluster_inertia``, ``inertia``
    and ``centroid`` (the centroid's components).

    Components are multiplied by ``scale`` and rounded down. The first centroids are vectors drawn by a
    hash of their key; each of ``rounds`` then moves every centroid to the mean of its vectors, rounded
    down. ``distance`` is squared, and the inertias add it up over the cluster and over all vectors.

    Vectors of another length than ``width``, null ones and those with a null or non-finite component are
    left out. Repeated rows count each time. With fewer vectors than ``clusters``, there are as many
    clusters as vectors, and an empty table gives no rows. Components whose scaled value exceeds
    ``LARGEST`` raise an error, as their distances do not fit the result.
    """
    store = store or TableStore.for_run(spark)
    kind = vectors.schema[key].dataType.simpleString()
    rows = store.save(_whole_components(vectors, vector, width, scale).select(F.col(key).alias("key"), "components"), "components")
    moments = _moments(rows, width)
    result = f"key {kind}, cluster int, distance long"
    if moments is None:
        assigned, centroids = spark.createDataFrame([], result), np.zeros((0, width), np.int64)
    else:
        cells = Cells.spanning(*moments)

        @F.arrow_udf("binary")
        def approximate(components: pa.Array) -> pa.Array:
            found = cells.of(components.flatten().to_numpy().reshape(len(components), width))
            return pa.array([row.tobytes() for row in found], pa.binary())

        filed = store.save(rows.withColumn("cells", approximate("components")), "approximations")
        centroids = _seeds(rows, "key", clusters, seed)
        for _ in range(rounds):
            centroids = _next_centroids(filed, cells, centroids)

        def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            assigner = Assigner(cells, centroids)
            for batch in batches:
                own_cells, components = _unpacked(batch, width)
                nearest = assigner.nearest(own_cells, components)
                distance = ((components - centroids[nearest]) ** 2).sum(axis=1)
                columns = [batch["key"], pa.array(nearest, pa.int32()), pa.array(distance, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["key", "cluster", "distance"])

        assigned = store.save(filed.mapInArrow(assign, result), "assigned")
    inertia = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    known = [(c, inertia[c], sum(inertia.values()), centroids[c].tolist()) for c in sorted(inertia)]
    of_cluster = spark.createDataFrame(known, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    joined = assigned.join(F.broadcast(of_cluster), "cluster")  # one row per cluster
    return joined.select(F.col("key").alias(key), "cluster", "distance", "cluster_inertia", "inertia", "centroid")
