"""Vectors dealt to their nearest centroids by Orchard's search.

Every centroid keeps the others in order of distance.  A vector walks along the
list of the nearest centroid it knows.  When it meets a closer one, it goes on
along that one's list, and it stops where centroids are more than twice as far
from the current one as the vector itself, because none of them can be closer.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ledgerline.llm.vectors import as_matrix

#: Components from this size on are left out: squared distances would not fit 64 bits.
LARGEST = 1 << 27
#: Vectors that walk the lists at the same time.
PIECE_ROWS = 8192


def squared(difference: np.ndarray) -> np.ndarray:
    """Squared length of each vector, exactly."""
    return np.einsum("...i,...i->...", difference, difference)


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each vector's nearest centroid (ties: the smaller number) and the squared distance to it."""
    apart = np.stack([squared(centroids - c) for c in centroids])
    lists = np.argsort(apart, axis=1, kind="stable")
    current = np.zeros(len(vectors), np.int64)
    distance = squared(vectors - centroids[0])
    place = np.zeros(len(vectors), np.int64)
    visited = np.zeros((len(vectors), len(centroids)), bool)
    visited[:, 0] = True
    walking = np.arange(len(vectors))
    while len(walking):
        walking = walking[place[walking] < len(centroids)]
        other = lists[current[walking], place[walking]]
        # More than twice as far, in squares; equally far ones may still tie.
        near = (apart[current[walking], other] - 1) // 4 < distance[walking]
        walking, other = walking[near], other[near]
        place[walking] += 1
        new = ~visited[walking, other]
        met, other = walking[new], other[new]
        visited[met, other] = True
        found = squared(vectors[met] - centroids[other])
        closer = (found < distance[met]) | ((found == distance[met]) & (other < current[met]))
        met = met[closer]
        current[met], distance[met], place[met] = other[closer], found[closer], 0
    return current, distance


def whole_vectors(rows: DataFrame, vec_id: str, vector: str, dimensions: int, scale: int) -> DataFrame:
    """``vec_id`` and ``vector`` as ``floor(scale * x)`` of the rows that take part."""
    good = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST / scale))
    return (rows.select(F.col(vec_id).alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
            .filter((F.size("vector") == dimensions) & good)
            .withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("int"))))


def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Parts of the batches with their vectors as a matrix of 64-bit numbers."""
    for batch in batches:
        for start in range(0, batch.num_rows, PIECE_ROWS):
            part = batch.slice(start, PIECE_ROWS)
            yield part, as_matrix(part.column("vector")).astype(np.int64)


def moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the floor of its vectors' mean; one without vectors stays."""

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, sizes = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for _, matrix in pieces(batches):
            nearest, _ = nearest_centroids(matrix, centroids)
            np.add.at(sums, nearest, matrix)
            sizes += np.bincount(nearest, minlength=len(centroids))
        used = np.flatnonzero(sizes)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sizes[used]), pa.array(list(sums[used]), pa.list_(pa.int64()))],
                                         names=["cluster", "size", "total"])

    whole = [F.sum(F.col("total")[i].cast("decimal(38,0)")) for i in range(centroids.shape[1])]
    result = centroids.copy()
    for cluster, size, *total in (vectors.mapInArrow(totals, "cluster long, size long, total array<long>")
                                  .groupBy("cluster").agg(F.sum("size"), *whole).collect()):
        result[cluster] = [int(x) // size for x in total]
    return result


def cluster_vectors(rows: DataFrame, count: int = 40, rounds: int = 5, dimensions: int = 64, scale: int = 256,
                    seed: int = 2, vec_id: str = "vec_id", vector: str = "vector") -> DataFrame:
    """``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256`` of every vector that takes part.

    Components become whole numbers, ``floor(scale * x)``, so all sums and
    distances are exact and do not depend on how rows are partitioned.  Left
    out are vectors that are null, have another number of ``dimensions``, or hold a null, NaN, infinity or
    number of 2**27 / ``scale`` and more.  Clustering starts from the ``count`` vectors whose
    ids have the smallest hashes with ``seed`` (fewer vectors: all of them; rows without an id
    last; ties: smaller vector), and repeated rows count each.  Distances are squared;
    inertia is their sum over a cluster and over all.  Other columns are
    dropped, and an empty table gives an empty result.  Only the centroids and
    one row of sums for each of them reach Spark's driver."""
    vectors = whole_vectors(rows, vec_id, vector, dimensions, scale)
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    start = vectors.orderBy(key.asc_nulls_last(), "vector").limit(count).collect()
    centroids = np.array([r["vector"] for r in start], np.int64).reshape(-1, dimensions)
    for _ in range(rounds if start else 0):
        centroids = moved(vectors, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, matrix in pieces(batches):
            cluster, distance = nearest_centroids(matrix, centroids)
            yield pa.RecordBatch.from_arrays([part.column("vec_id"), pa.array(cluster, pa.int32()), pa.array(distance)],
                                             names=["vec_id", "cluster", "distance"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    assigned = vectors.mapInArrow(assign, f"vec_id {kind}, cluster int, distance long").checkpoint()
    inertia = {r["cluster"]: r["inertia"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    known = rows.sparkSession.createDataFrame(
        [(i, inertia.get(i, 0), sum(inertia.values()), digest) for i, digest in enumerate(digests)],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(known), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
