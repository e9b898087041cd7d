"""Centroid clustering of vectors in exact integers, with a table of distances to fixed pivots.

Components become whole numbers, so that sums, centroids and distances are exact and do not depend on how
rows are dealt out. Every vector's distances to a few pivots are stored once. In each round, the difference
between a vector's and a centroid's distance to a pivot is a lower bound of the distance between the two;
only centroids whose bound does not exceed the best distance found get an exact distance.

A round is one pass over the stored table; tasks return sums for each cluster, never vectors.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from postweave.llm.staging import staged

FINE = (1 << 31) - 1


def _matrix(column: pa.Array, width: int, kind=np.int64) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False).reshape(len(column), width)


def to_integers(vectors: np.ndarray, scale: int) -> np.ndarray:
    """``floor(scale * x)`` of every component, held to a range in which squared distances fit 64 bits."""
    limit = math.isqrt((1 << 62) // max(1, vectors.shape[1])) // 2
    with np.errstate(over="ignore"):
        return np.clip(np.floor(vectors * float(scale)), -limit, limit).astype(np.int64)


def _distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    apart = points - centre
    return np.einsum("ij,ij->i", apart, apart)


def nearest(points: np.ndarray, table: np.ndarray, centroids: np.ndarray, pivots: np.ndarray
            ) -> tuple[np.ndarray, np.ndarray]:
    """Number of, and squared distance to, the nearest centroid; the smaller number of equally near ones.

    ``table`` has the distances of ``points`` to the pivots.
    """
    marks = np.sqrt(np.stack([_distances(centroids, p) for p in pivots], 1).astype(float))
    bound = np.zeros((len(points), len(centroids)))
    for column, mark in zip(table.T, marks.T):
        np.maximum(bound, np.abs(column[:, None] - mark), out=bound)
    cluster = np.argmin(bound, axis=1)
    best = np.empty(len(points), np.int64)
    for c, centre in enumerate(centroids):
        mine = np.flatnonzero(cluster == c)
        best[mine] = _distances(points[mine], centre)
    first = cluster.copy()
    for c, centre in enumerate(centroids):
        # The margin covers the rounding of the bounds.
        left = np.flatnonzero((first != c) & (bound[:, c] <= np.sqrt(best.astype(float)) + 1e-5))
        far = _distances(points[left], centre)
        closer = (far < best[left]) | ((far == best[left]) & (c < cluster[left]))
        best[left[closer]], cluster[left[closer]] = far[closer], c
    return cluster, best


def _assigned(batches, dims, centroids, pivots):
    for batch in batches:
        if batch.num_rows:
            points = _matrix(batch.column("point"), dims)
            yield batch, points, *nearest(points, _matrix(batch.column("far"), len(pivots), float), centroids, pivots)


def _sums(stored: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> dict[int, tuple[int, int, list[int]]]:
    """Vectors, summed distance and summed components of every cluster that has vectors."""
    count, dims = centroids.shape

    def run(batches):
        sums = np.zeros((count, 3 + dims), np.int64)
        for _, points, cluster, distance in _assigned(batches, dims, centroids, pivots):
            np.add.at(sums, cluster, np.column_stack([np.ones_like(distance), distance >> 31, distance & FINE, points]))
        held = np.flatnonzero(sums[:, 0])
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(list(sums[held]), pa.list_(pa.int64()))], ["cluster", "sums"])

    parts = stored.select("point", "far").mapInArrow(run, "cluster long, sums array<long>")
    total = parts.groupBy("cluster").agg(F.array(*[F.sum(F.col("sums")[i]) for i in range(3 + dims)]).alias("sums"))
    return {row.cluster: (row.sums[0], (row.sums[1] << 31) + row.sums[2], row.sums[3:]) for row in total.collect()}


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, dims: int = 64, scale: int = 1024,
                    seed: int = 3, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``(vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256)`` of every usable vector.

    Usable vectors have ``dims`` components, none null or non-finite; others get no row. Clusters start at the
    vectors whose hash of ``seed`` and id is least, equal ones by their components, and null ids last. Fewer
    vectors than clusters make fewer clusters. ``distance`` is squared; sums of it end at the largest long.
    Repeated rows and ids stay repeated. Only the centroids and their sums reach the driver.
    """
    value = F.col(vector_col)
    usable = vectors.where((F.size(value) == dims) & F.forall(value, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
                           ).select(F.col(id_col).alias("vec_id"), value.alias("vector"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    start = usable.orderBy(F.asc_nulls_last(order), "vector").limit(clusters).collect()
    centroids = to_integers(np.array([r.vector for r in start], float).reshape(-1, dims), scale)
    pivots = centroids
    kind = vectors.schema[id_col].dataType.simpleString()

    def store(batches):
        for batch in batches:
            points = to_integers(_matrix(batch.column(1), dims, float), scale)
            far = np.sqrt(np.stack([_distances(points, p) for p in pivots], 1).astype(float)) if len(points) else points
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(list(points.astype(np.int32)), pa.list_(pa.int32())), pa.array(list(far), pa.list_(pa.float64()))],
                ["vec_id", "point", "far"])

    stored = staged(usable.mapInArrow(store, f"vec_id {kind}, point array<int>, far array<double>"), "pivot-table")
    for _ in range(rounds if len(centroids) else 0):
        centroids = centroids.copy()
        for cluster, (count, _, sums) in _sums(stored, centroids, pivots).items():
            centroids[cluster] = [s // count for s in sums]
    inertia = {c: distance for c, (_, distance, _) in _sums(stored, centroids, pivots).items()} if len(centroids) else {}
    most = (1 << 63) - 1
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    own = np.array([min(most, inertia.get(c, 0)) for c in range(len(centroids))], np.int64)
    whole = min(most, sum(inertia.values()))

    def label(batches):
        for batch, _, cluster, distance in _assigned(batches, dims, centroids, pivots):
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(cluster, pa.int32()), pa.array(distance), pa.array(own[cluster]),
                 pa.array(np.full(len(cluster), whole)), pa.array([digests[c] for c in cluster])],
                ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"])

    return stored.mapInArrow(label, f"vec_id {kind}, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
