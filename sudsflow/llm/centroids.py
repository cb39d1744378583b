"""Clusters around centroids, with most distances ruled out by a few cached ones.

The distances of a vector to n pivots place it as the apex over a simplex of the pivots: n
coordinates, the last its height. Between two apexes lies at least the Euclidean distance of their coordinates and
at most the same with one height turned to the other side. The pivots never change, so the apex of
each vector is computed once and stored. In each round a centroid is compared exactly, in whole numbers, only with vectors
for which its least distance is not above the greatest distance of some other centroid.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sudsflow.session import new_work_dir

#: Components become whole multiples of 1 / SCALE.
SCALE = 256
#: Greatest whole component; larger ones are taken as this, so that squared distances fit 64 bits.
GREATEST = 1 << 24
PIVOTS = 16
#: Vectors compared in one step.
STEP = 2048
#: Part of the squared lengths by which rounding may move a bound.
SLACK = 1e-6


class Simplex:
    """Pivots picked from some vectors, each the farthest from the space of those before."""

    def __init__(self, vectors: np.ndarray, pivots: int = PIVOTS):
        self.pivots = vectors[:1]
        while len(self.pivots) < min(pivots, len(vectors)):
            self.base = self._base()
            heights = self.apexes(vectors)[:, -1]
            if heights.max() <= 1e-3 * np.sqrt(self._squares(vectors).max()):
                break
            self.pivots = np.concatenate([self.pivots, vectors[[heights.argmax()]]])
        self.base = self._base()

    def _squares(self, vectors: np.ndarray) -> np.ndarray:
        """Squared distances of the vectors to the pivots."""
        return np.stack([((vectors - pivot) ** 2).sum(1) for pivot in self.pivots], 1).astype(np.float64)

    def _base(self) -> np.ndarray:
        """Coordinates of the pivots but the first, which is the origin, from their mutual distances."""
        squares = self._squares(self.pivots)
        return np.linalg.cholesky((squares[1:, :1] + squares[:1, 1:] - squares[1:, 1:]) / 2)

    def apexes(self, vectors: np.ndarray) -> np.ndarray:
        """Coordinates of the vectors, from their distances to the pivots."""
        squares = self._squares(vectors)
        inside = np.linalg.solve(self.base, ((squares[:, :1] + (self.base**2).sum(1) - squares[:, 1:]) / 2).T).T
        height = np.sqrt(np.maximum(squares[:, 0] - (inside**2).sum(1), 0))
        return np.column_stack([inside, height])


def nearest(vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, simplex: Simplex) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each vector, the smaller of equals, and its squared distance."""
    others = simplex.apexes(centroids)
    numbers, distances = np.empty(len(vectors), np.int64), np.empty(len(vectors), np.int64)
    for begin in range(0, len(vectors), STEP):
        part, apex = vectors[begin : begin + STEP], apexes[begin : begin + STEP]
        lengths = (apex**2).sum(1)[:, None] + (others**2).sum(1)
        low = lengths - 2 * apex @ others.T
        high = low + 4 * apex[:, -1:] * others[:, -1]
        slack = SLACK * lengths
        row, column = np.nonzero(low - slack <= (high + slack).min(1, keepdims=True))
        exact = np.full(low.shape, np.iinfo(np.int64).max)
        exact[row, column] = ((part[row] - centroids[column]) ** 2).sum(1)
        numbers[begin : begin + STEP] = exact.argmin(1)
        distances[begin : begin + STEP] = exact.min(1)
    return numbers, distances


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def whole_vectors(vectors: DataFrame, vec_id: str, embedding: str, dimensions: int) -> DataFrame:
    """``vec_id`` and ``vector`` in whole numbers, of the rows with so many components, all of them finite."""
    value = F.col(embedding).cast("array<double>")
    rows = vectors.select(F.col(vec_id).alias("vec_id"), value.alias("vector")).where(F.size("vector") == dimensions)
    finite = rows.where(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    bounded = lambda x: F.greatest(F.lit(-float(GREATEST)), F.least(F.lit(float(GREATEST)), x * SCALE))
    return finite.select("vec_id", F.transform("vector", lambda x: F.floor(bounded(x)).cast("int")).alias("vector"))


def cluster_vectors(
    vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", dimensions: int = 64, clusters: int = 40, rounds: int = 5, seed: int = 2, pivots: int = PIVOTS
) -> tuple[DataFrame, list[list[int]]]:
    """``vec_id``, ``cluster`` and squared ``distance`` of each vector, and the centroids.

    The first centroids are the vectors whose ids have the smallest hashes; a vector without id comes last. Equal vectors
    share a cluster, and centroids may be equal. With fewer vectors than clusters each vector starts one. Rows
    with another number of components, or any that is NULL or not finite, are left out, so an empty table
    gives an empty result. Components beyond ``GREATEST`` count as that. Other columns are ignored.
    """
    spark = vectors.sparkSession
    folder = new_work_dir(spark, "clusters")
    whole = whole_vectors(vectors, vec_id, embedding, dimensions)
    kind = whole.schema["vec_id"].dataType.simpleString()
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = whole.orderBy(order.asc_nulls_last(), "vector").limit(clusters).collect()
    centroids = np.array([row["vector"] for row in first], np.int64).reshape(-1, dimensions)
    if not len(centroids):
        return spark.createDataFrame([], f"vec_id {kind}, cluster int, distance long"), []
    simplex = Simplex(centroids, pivots)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apexes = simplex.apexes(_matrix(batch.column(1), np.int64))
            ends = np.arange(0, apexes.size + 1, apexes.shape[1], np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(ends, apexes.ravel())], ["vec_id", "vector", "apex"])

    whole.mapInArrow(place, f"vec_id {kind}, vector array<int>, apex array<double>").write.parquet(f"{folder}/placed")
    placed = spark.read.parquet(f"{folder}/placed")
    for _ in range(rounds):
        centroids = _moved(placed, centroids, simplex)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number, distance = nearest(_matrix(batch.column(1), np.int64), _matrix(batch.column(2), np.float64), centroids, simplex)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(number.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    placed.mapInArrow(assign, f"vec_id {kind}, cluster int, distance long").write.parquet(f"{folder}/assigned")
    return spark.read.parquet(f"{folder}/assigned"), centroids.tolist()


def _moved(placed: DataFrame, centroids: np.ndarray, simplex: Simplex) -> np.ndarray:
    """Each centroid moved to the mean of its vectors, rounded down; those without vectors stay."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(centroids.shape, np.int64), np.zeros(len(centroids), np.int64)
        for batch in batches:
            vectors = _matrix(batch.column(0), np.int64)
            number, _ = nearest(vectors, _matrix(batch.column(1), np.float64), centroids, simplex)
            for found in np.unique(number):
                sums[found] += vectors[number == found].sum(0)
            counts += np.bincount(number, minlength=len(centroids))
        used = np.flatnonzero(counts)
        columns = [used, counts[used], *sums[used].T]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    names = ["cluster", "n", *(f"x{i}" for i in range(centroids.shape[1]))]
    parts = placed.select("vector", "apex").mapInArrow(add, ", ".join(f"{name} long" for name in names))
    moved = centroids.copy()
    for cluster, count, *total in parts.groupBy("cluster").agg(*(F.sum(name).alias(name) for name in names[1:])).collect():
        moved[cluster] = [x // count for x in total]
    return moved
