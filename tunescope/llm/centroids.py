"""Exact clustering of integer vectors around centroids, with candidates filtered by n-simplex projection."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunescope.workspace import new_run_dir

#: Vectors whose distances to the others are cached for every vector.
PIVOTS = 16
#: Largest magnitude of a component; squared distances of 64 such components fit in 64 bits.
LARGEST = 1 << 27


def _squares(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Exact squared distances of each row of ``points`` from each row of ``others``."""
    return np.stack([np.einsum("ij,ij->i", d, d) for d in (points - o for o in others)], axis=1)


class Simplex:
    """Pivots as a simplex; the distances of a vector to them fix its apex.

    The apex has a coordinate for each edge from the first pivot, and a height above all pivots.
    Two vectors are at least as far apart as their apexes, and at most as far as if one of the
    apexes were on the other side of the pivots.
    """

    def __init__(self, pivots: np.ndarray):
        chosen, base = [0], np.zeros((1, 0))
        squares = _squares(pivots, pivots).astype(float)
        for i in range(1, len(pivots)):
            apex = self._apexes(base, squares[i : i + 1, chosen])[0]
            if apex[-1] ** 2 > 1e-6 * squares.max():  # else it lies among the pivots before it
                base = np.block([[base, np.zeros((len(base), 1))], [apex[None]]])
                chosen.append(i)
        self.pivots, self.base = pivots[chosen], base

    @staticmethod
    def _apexes(base: np.ndarray, squares: np.ndarray) -> np.ndarray:
        own = np.einsum("ij,ij->i", base, base)[1:]
        right = (squares[:, :1] + own - squares[:, 1:]) / 2
        at = np.linalg.solve(base[1:], right.T).T if len(own) else np.zeros((len(squares), 0))
        height = np.sqrt(np.maximum(0, squares[:, 0] - np.einsum("ij,ij->i", at, at)))
        return np.concatenate([at, height[:, None]], axis=1)

    def apexes(self, points: np.ndarray) -> np.ndarray:
        return self._apexes(self.base, _squares(points, self.pivots).astype(float))


def candidates(apexes: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Which of the ``centres`` may be the nearest to each vector, both given by their apexes.

    A centre is out if its lower bound is above another one's upper bound.
    """
    flat = np.stack([np.einsum("ij,ij->i", d, d) for d in (apexes[:, :-1] - c[:-1] for c in centres)], axis=1)
    high, other = apexes[:, -1:], centres[:, -1]
    lower, upper = flat + (high - other) ** 2, flat + (high + other) ** 2
    slack = 1e-6 * (1 + upper.max(axis=1))  # for rounding
    return lower <= (upper.min(axis=1) + slack)[:, None]


def nearest(points: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The number of the nearest centroid for each vector; ties go to the smaller number."""
    open_ = candidates(apexes, centres)
    best = open_.argmax(axis=1)
    unclear = np.flatnonzero(open_.sum(axis=1) > 1)
    least = np.full(len(unclear), np.iinfo(np.int64).max)
    for c in range(len(centroids)):
        at = np.flatnonzero(open_[unclear, c])
        apart = points[unclear[at]] - centroids[c]
        found = np.einsum("ij,ij->i", apart, apart)
        closer = found < least[at]
        least[at[closer]], best[unclear[at[closer]]] = found[closer], c
    return best


def _matrix(column: pa.Array, rows: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def cluster_vectors(points: DataFrame, starts: np.ndarray, rounds: int) -> tuple[DataFrame, np.ndarray]:
    """Assign vectors to the nearest centroid and move centroids to the mean, ``rounds`` times.

    ``points`` has ``id`` and ``vector`` (integers, all of one length and below ``LARGEST`` in
    magnitude); ``starts`` has a row for each first centroid. A mean is rounded down in each
    component; a centroid without vectors stays. Vectors are then assigned once more.

    Returns ``id``, ``cluster`` and ``distance`` (squared), a row for each row of ``points``, and
    the final centroids. All results are exact. Without ``starts``, there are no rows.

    Each vector's apex over the pivots is stored with it once. In a round, tasks add up the
    vectors of each cluster, and only these sums reach the driver.
    """
    spark, path = points.sparkSession, new_run_dir(points.sparkSession, "clusters")
    schema = "id long, cluster int, distance long"
    if not len(starts):
        return spark.createDataFrame([], schema), starts
    width = starts.shape[1]
    some = points.orderBy(F.xxhash64("vector")).limit(PIVOTS).collect()
    simplex = Simplex(np.concatenate([starts, np.array([r["vector"] for r in some], np.int64).reshape(-1, width)])[:PIVOTS])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vectors = _matrix(batch.column(1), batch.num_rows)
                if np.abs(vectors).max() >= LARGEST:
                    raise ValueError("a component is too large for exact distances in 64 bits")
                apexes = pa.array(list(simplex.apexes(vectors)), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([*batch.columns, apexes], ["id", "vector", "apex"])

    points.select(F.col("id").cast("long").alias("id"), F.col("vector").cast("array<long>").alias("vector")).mapInArrow(
        project, "id long, vector array<long>, apex array<double>"
    ).write.parquet(f"{path}/points")
    stored = spark.read.schema("id long, vector array<long>, apex array<double>").parquet(f"{path}/points")
    centroids = starts
    for _ in range(rounds):
        moved = _moved(stored, centroids, simplex)
        if (moved == centroids).all():  # further rounds would change nothing
            break
        centroids = moved

    def assign(batches: Iterator[pa.RecordBatch], centres=simplex.apexes(centroids)) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vectors = _matrix(batch.column(1), batch.num_rows)
                cluster = nearest(vectors, _matrix(batch.column(2), batch.num_rows), centroids, centres)
                apart = vectors - centroids[cluster]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(cluster, pa.int32()), pa.array(np.einsum("ij,ij->i", apart, apart))],
                    ["id", "cluster", "distance"],
                )

    stored.mapInArrow(assign, schema).write.parquet(f"{path}/assigned")
    return spark.read.schema(schema).parquet(f"{path}/assigned"), centroids


def _moved(stored: DataFrame, centroids: np.ndarray, simplex: Simplex) -> np.ndarray:
    """The centroids after one round."""
    centres, (clusters, width) = simplex.apexes(centroids), centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((clusters, width), np.int64), np.zeros(clusters, np.int64)
        for batch in batches:
            if batch.num_rows:
                vectors = _matrix(batch.column(0), batch.num_rows)
                cluster = nearest(vectors, _matrix(batch.column(1), batch.num_rows), centroids, centres)
                counts += np.bincount(cluster, minlength=clusters)
                for c in range(clusters):
                    sums[c] += vectors[cluster == c].sum(axis=0)
        place = np.arange(clusters * width)
        yield pa.RecordBatch.from_arrays(
            [pa.array(place), pa.array(sums.ravel()), pa.array(np.repeat(counts, width))], ["place", "total", "n"]
        )

    parts = stored.select("vector", "apex").mapInArrow(add_up, "place long, total long, n long")
    found = parts.groupBy("place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).toArrow()
    moved = centroids.flatten()
    place, total, n = (found.column(c).to_numpy() for c in ("place", "total", "n"))
    filled = n > 0
    moved[place[filled]] = total[filled] // n[filled]
    return moved.reshape(centroids.shape)
