"""Centroid clustering in exact integers, with Ptolemaic lower bounds.

Distances from every vector to a few fixed pivots are stored once. Ptolemy's
inequality turns them, for each pair of pivots, into a lower bound on the
distance to any centroid; only centroids that the bound cannot rule out are
compared component by component. Bounds are rounded down, so the result is the
same as without them. Each round reads the stored integer vectors, keeps one
sum per cluster in every task and adds those up in Spark.
"""

from __future__ import annotations

import hashlib
import posixpath
import uuid
from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltmart.llm.texts import read_table
from voltmart.llm.vectors import scaled, usable
from voltmart.session import shared_root

DIMS = 64
CLUSTERS = 8
ROUNDS = 10
SCALE = 1024
SEED = 3
PIVOTS = 4
#: Largest integer component for which every squared distance stays exact in a double.
LARGEST = 1 << 21
#: Relative error allowed for in stored pivot distances and in the bounds made from them.
ROUNDING = 1e-5


def _distances(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    return np.sqrt(((vectors[:, None, :] - points[None, :, :]) ** 2).sum(axis=2))


class Centroids:
    """Current centroids with what the bounds need: their distances to the pivots."""

    def __init__(self, points: np.ndarray, pivots: np.ndarray):
        self.points = points
        to_pivot, between = _distances(points, pivots), _distances(pivots, pivots)
        self.pairs = [(p, s, between[p, s]) for p, s in combinations(range(len(pivots)), 2) if between[p, s] > 0]
        self.to_pivot = to_pivot

    def bounds(self, cached: np.ndarray) -> np.ndarray:
        """A value no greater than the distance of each vector to each centroid."""
        low = np.zeros((len(cached), len(self.points)))
        for p, s, apart in self.pairs:
            one = cached[:, p, None] * self.to_pivot[None, :, s]
            two = cached[:, s, None] * self.to_pivot[None, :, p]
            np.maximum(low, (np.abs(one - two) - ROUNDING * (one + two)) / apart, out=low)
        return low

    def nearest(self, vectors: np.ndarray, cached: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest centroid (the smaller one of a tie) and the squared distance."""
        bounds = self.bounds(cached)
        best = bounds.argmin(axis=1)
        distance = ((vectors - self.points[best]) ** 2).sum(axis=1)
        bounds *= bounds * (1 - ROUNDING)
        for k, point in enumerate(self.points):
            left = np.flatnonzero((bounds[:, k] <= distance) & (best != k))
            found = ((vectors[left] - point) ** 2).sum(axis=1)
            closer = (found < distance[left]) | ((found == distance[left]) & (k < best[left]))
            best[left[closer]], distance[left[closer]] = k, found[closer]
        return best, distance.astype(np.int64)


def _vectors(batch: pa.RecordBatch, dims: int) -> tuple[np.ndarray, np.ndarray]:
    """Integer vectors and pivot distances of stored rows."""
    vectors = np.frombuffer(b"".join(batch.column("vector").to_pylist()), np.int32).reshape(-1, dims)
    pivots = np.frombuffer(b"".join(batch.column("pivot").to_pylist()), np.float32)
    return vectors.astype(np.float64), pivots.astype(np.float64).reshape(len(vectors), len(pivots) // max(1, len(vectors)))


def _totals(stored: DataFrame, centroids: Centroids) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Size and summed squared distance of each cluster, and the exact sums of its components."""
    clusters, dims = centroids.points.shape

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Per cluster: number of vectors, squared distance, components.
        sums = np.zeros((clusters, 2 + dims), np.int64)
        for batch in batches:
            vectors, cached = _vectors(batch, dims)
            best, distance = centroids.nearest(vectors, cached)
            for k in np.unique(best):
                mine = best == k
                sums[k] += [mine.sum(), distance[mine].sum(), *vectors[mine].astype(np.int64).sum(axis=0)]
        place = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(sums.ravel()[place])], names=["place", "value"])

    parts = stored.select("vector", "pivot").mapInArrow(run, "place long, value long")
    total = np.zeros(clusters * (2 + dims), np.int64)
    for row in parts.groupBy("place").agg(F.sum("value").alias("value")).collect():
        total[row["place"]] = row["value"]
    total = total.reshape(clusters, 2 + dims)
    return total[:, 0], total[:, 1], total[:, 2:]


def cluster_vectors(rows: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, scale: int = SCALE, dims: int = DIMS, seed: int = SEED) -> DataFrame:
    """k-means over the columns ``vec_id`` and ``embedding``, exact and the same on every run.

    Components become floor(``scale`` * x). The first centroids are the vectors
    with the smallest SHA-256 of ``seed:vec_id`` (fewer vectors than clusters:
    all of them); each round moves every centroid to the floored mean of its
    vectors, and one that has none stays. Returns vec_id, cluster, distance
    (squared), cluster_inertia, inertia and centroid_sha256.

    Vectors that are null, of another length than ``dims``, or with a null or
    non-finite component are left out. Repeated rows each count; a row without
    vec_id is clustered but starts no cluster unless the others run out. An
    empty table gives no rows. Other columns are ignored.
    """
    spark = rows.sparkSession
    schema = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"

    def integers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, values = usable(batch.column("embedding"), dims)
            packed = [v.tobytes() for v in scaled(values, scale, LARGEST).astype(np.int32)]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id").take(pa.array(at)), pa.array(packed, pa.binary())], names=["vec_id", "vector"])

    whole = rows.select(F.col("vec_id").cast("long"), "embedding").mapInArrow(integers, "vec_id long, vector binary")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = whole.orderBy(order.asc_nulls_last(), "vector").limit(clusters).collect()
    if not first:
        return spark.createDataFrame([], schema)
    points = np.array([np.frombuffer(r["vector"], np.int32) for r in first], np.float64)
    pivots = points[:PIVOTS]

    def with_pivots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in integers(batches):
            vectors = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.int32).reshape(-1, dims).astype(np.float64)
            cached = [d.tobytes() for d in _distances(vectors, pivots).astype(np.float32)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cached, pa.binary())], names=["vec_id", "vector", "pivot"])

    path = posixpath.join(shared_root(spark), "vector_clusters", uuid.uuid4().hex)
    prepared = rows.select(F.col("vec_id").cast("long"), "embedding").mapInArrow(with_pivots, "vec_id long, vector binary, pivot binary")
    prepared.write.parquet(path)
    stored = spark.read.parquet(path)

    for _ in range(rounds):
        moved = points.copy()
        count, _, sums = _totals(stored, Centroids(points, pivots))
        moved[count > 0] = sums[count > 0] // count[count > 0, None]
        if (moved == points).all():
            break
        points = moved

    final = Centroids(points, pivots)
    _, spread, _ = _totals(stored, final)
    digests = [hashlib.sha256(",".join(str(int(x)) for x in p).encode()).hexdigest() for p in points]

    def labelled(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, distance = final.nearest(*_vectors(batch, dims))
            columns = [
                batch.column("vec_id"), pa.array(best.astype(np.int32)), pa.array(distance),
                pa.array(spread[best]), pa.array(np.full(len(best), spread.sum())),
                pa.array([digests[k] for k in best], pa.string()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in schema.split(", ")])

    return stored.mapInArrow(labelled, schema)


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster, distance and centroid of every vector of ``embeddings``."""
    return cluster_vectors(read_table(spark, data_dir, "embeddings"))
