"""K-means over integer vectors with exact assignments, filtered by an n-simplex projection.

Distances from a vector to a few pivots are computed once and kept.  They place
the vector as the apex of a simplex over the pivots, in as many coordinates as
there are pivots.  Between two apexes, the Euclidean distance is a lower bound
of the distance in the full space, and the distance to the apex mirrored at the
base is an upper bound.  A centroid whose lower bound lies above another's
upper bound can't be the nearest one; the others are compared on the full
vectors, in integers.

Vectors stay in the tasks.  Centroids, pivots and the cluster figures, all of
them bounded by the number of clusters, pass through the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.llm.tables import stored

PIVOTS = 12
#: Vectors compared at a time; bounds a task's memory.
BLOCK = 8_192


@dataclass(frozen=True)
class Simplex:
    """Pivots and the coordinates of the simplex they span: the first lies at the origin."""

    pivots: np.ndarray
    base: np.ndarray

    @classmethod
    def over(cls, points: np.ndarray, count: int = PIVOTS) -> Simplex:
        """A simplex over up to ``count`` of the points, each far off the plane through those before it."""
        offsets = (points - points[0]).astype(np.float64)
        chosen, rest = [0], offsets.copy()
        reach = 0.0
        while len(chosen) < count:
            heights = np.linalg.norm(rest, axis=1)
            far = int(heights.argmax())
            reach = reach or float(heights[far])
            if heights[far] <= reach / 100:
                break
            direction = rest[far] / heights[far]
            rest -= np.outer(rest @ direction, direction)
            rest[far] = 0
            chosen.append(far)
        sides = offsets[chosen[1:]]
        base = np.linalg.cholesky(sides @ sides.T) if len(sides) else np.zeros((0, 0))
        return cls(points[chosen], base)

    def distances(self, vectors: np.ndarray) -> np.ndarray:
        """Squared distances from every vector to every pivot."""
        return np.stack([squared_distances(vectors, pivot) for pivot in self.pivots], axis=1)

    def apexes(self, squared: np.ndarray) -> np.ndarray:
        """Apex coordinates for squared distances to the pivots; the last is the height over the base."""
        squared = squared.astype(np.float64)
        lengths = (self.base**2).sum(axis=1)
        flat = np.linalg.solve(self.base, (squared[:, :1] + lengths - squared[:, 1:]).T / 2).T
        height = np.sqrt(np.maximum(squared[:, 0] - (flat**2).sum(axis=1), 0))
        return np.column_stack((flat, height))


def squared_distances(vectors: np.ndarray, centre: np.ndarray) -> np.ndarray:
    difference = vectors - centre
    return np.einsum("ij,ij->i", difference, difference)


def nearest(vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of, and squared distance to, the nearest centroid of every vector; ties go to the smaller number.

    ``centres`` are the centroids' apexes.
    """
    flat = ((apexes[:, None, :-1] - centres[None, :, :-1]) ** 2).sum(axis=2)
    lower = np.sqrt(flat + (apexes[:, -1:] - centres[:, -1]) ** 2)
    upper = np.sqrt(flat + (apexes[:, -1:] + centres[:, -1]) ** 2).min(axis=1, keepdims=True)
    # Bounds are rounded numbers; the margin keeps every centroid that might be nearest.
    possible = lower <= upper + 1e-6 * (1 + upper + np.abs(apexes).max(axis=1, keepdims=True))
    cluster = np.full(len(vectors), -1, dtype=np.int64)
    best = np.full(len(vectors), np.iinfo(np.int64).max, dtype=np.int64)
    for number, centroid in enumerate(centroids):
        rows = np.flatnonzero(possible[:, number])
        distance = squared_distances(vectors[rows], centroid)
        closer = distance < best[rows]
        best[rows[closer]], cluster[rows[closer]] = distance[closer], number
    return cluster, best


def _rows(column: pa.ListArray, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK):
            yield batch.slice(start, BLOCK)


def _lists(rows: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    offsets = np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(rows.ravel(), type=kind))


def _with_apexes(simplex: Simplex, width: int):
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _blocks(batches):
            apexes = simplex.apexes(simplex.distances(_rows(batch["vector"], width)))
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["vector"], _lists(apexes, pa.float64())], names=["vec_id", "vector", "apex"]
            )

    return place


def _assigned(simplex: Simplex, centroids: np.ndarray):
    centres = simplex.apexes(simplex.distances(centroids))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _blocks(batches):
            vectors = _rows(batch["vector"], centroids.shape[1])
            cluster, distance = nearest(vectors, _rows(batch["apex"], len(simplex.pivots)), centroids, centres)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], pa.array(cluster, pa.int32()), pa.array(distance)], names=["vec_id", "cluster", "distance"]
            )

    return assign


def _summed(simplex: Simplex, centroids: np.ndarray):
    """One row per cluster and task: its number of vectors and their sums."""
    centres = simplex.apexes(simplex.distances(centroids))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(len(centroids), dtype=np.int64), np.zeros(centroids.shape, dtype=np.int64)
        for batch in _blocks(batches):
            vectors = _rows(batch["vector"], centroids.shape[1])
            cluster, _ = nearest(vectors, _rows(batch["apex"], len(simplex.pivots)), centroids, centres)
            counts += np.bincount(cluster, minlength=len(centroids))
            for number in np.unique(cluster):
                sums[number] += vectors[cluster == number].sum(axis=0)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used, pa.int32()), _lists(np.column_stack((counts, sums))[used], pa.int64())], names=["cluster", "sums"]
        )

    return add


def integer_vectors(vectors: DataFrame, width: int, scale: int = 256) -> DataFrame:
    """``vec_id`` and ``vector``: floor(scale * component) of every row with ``width`` finite components.

    Other rows are left out.  Components are held within a range in which every
    squared distance fits into a long.
    """
    limit = math.isqrt(2**61 // width) // 2
    x = F.col("embedding")
    bad = F.exists(x, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == F.lit(float("inf"))))
    whole = F.transform(x, lambda c: F.greatest(F.least(F.floor(c.cast("double") * scale), F.lit(limit)), F.lit(-limit)).cast("long"))
    return vectors.where((F.size(x) == width) & ~bad).select(F.col("vec_id").cast("long"), whole.alias("vector"))


def first_centroids(vectors: DataFrame, clusters: int, salt: int = 2) -> DataFrame:
    """The ``clusters`` vectors whose salted ids have the smallest hashes, in that order."""
    order = F.sha2(F.concat_ws(":", F.lit(str(salt)), F.col("vec_id").cast("string")).cast("binary"), 256)
    return vectors.orderBy(order, "vector").limit(clusters)


def cluster_vectors(vectors: DataFrame, width: int, clusters: int = 40, rounds: int = 5, salt: int = 2) -> tuple[DataFrame, np.ndarray]:
    """``vec_id``, ``cluster`` and squared ``distance`` of every vector, and the final centroids.

    ``vectors`` has ``vec_id`` and ``vector``, ``width`` integers each.  Every
    round assigns all vectors to the nearest centroid, ties to the smaller
    number, and moves each centroid that has vectors to the floor of their mean.
    With fewer vectors than ``clusters`` there are as many centroids as vectors;
    an empty table gives an empty result.  Repeated rows count as often as they occur.
    """
    centroids = np.array([r.vector for r in first_centroids(vectors, clusters, salt).collect()], dtype=np.int64).reshape(-1, width)
    empty = "vec_id long, cluster int, distance long"
    if not len(centroids):
        return vectors.sparkSession.createDataFrame([], empty), centroids
    simplex = Simplex.over(centroids)
    placed = vectors.select("vec_id", "vector").mapInArrow(
        _with_apexes(simplex, width), "vec_id long, vector array<long>, apex array<double>"
    )
    placed = stored(placed, "vectors-with-apexes")
    for _ in range(rounds):
        parts = placed.select("vector", "apex").mapInArrow(_summed(simplex, centroids), "cluster int, sums array<long>")
        sums = parts.select("cluster", F.posexplode("sums")).groupBy("cluster", "pos").agg(F.sum(F.col("col").cast("decimal(38,0)")).alias("sum"))
        totals = {(r.cluster, r.pos): int(r["sum"]) for r in sums.collect()}
        moved = {number for number, _ in totals}
        centroids = np.array(
            [
                [totals[i, j + 1] // totals[i, 0] for j in range(width)] if i in moved else centroids[i]
                for i in range(len(centroids))
            ],
            dtype=np.int64,
        )
    return stored(placed.mapInArrow(_assigned(simplex, centroids), empty), "clusters"), centroids


def with_inertia(assigned: DataFrame) -> DataFrame:
    """``assigned`` with the distance summed over each row's cluster and over all rows."""
    sums = {r.cluster: int(r["sum"]) for r in assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("sum")).collect()}
    values = [sums.get(i, 0) for i in range(max(sums, default=0) + 1)]
    return assigned.withColumns(
        {"cluster_inertia": per_cluster(F.col("cluster"), values).cast("long"), "inertia": F.lit(sum(values)).cast("long")}
    )


def per_cluster(cluster: Column, values: list) -> Column:
    """The value of a row's cluster from a list with one value for each cluster."""
    return F.element_at(F.array(*[F.lit(v) for v in values]), cluster + 1)
