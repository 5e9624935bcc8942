"""Exact search for the largest inner products with a KD-tree in each shard.

Median splits put neighbouring vectors into leaves with tight bounding boxes.
The largest inner product that a box allows tells which leaf to visit next and
when to stop.  A first round visits only the best leaf of each shard.  Its
count-th best score over all shards is then known to every shard before the
full search begins, so most shards can stop early.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ledgerline.llm.vectors import as_matrix, best_of_each, keep_best, usable_vectors

SHARD_VECTORS = 16384
LEAF_VECTORS = 256
QUERY_BLOCK = 1024
RESULT = "query_id long, vec_id long, score long"


def kd_order(vectors: np.ndarray, rows: np.ndarray | None = None) -> list[np.ndarray]:
    """Rows of each leaf: halves at the median of the widest dimension until they fit."""
    rows = np.arange(len(vectors)) if rows is None else rows
    if len(rows) <= LEAF_VECTORS:
        return [rows]
    own = vectors[rows]
    widest = int(np.argmax(own.max(axis=0) - own.min(axis=0)))
    order = rows[np.argpartition(own[:, widest], len(rows) // 2)]
    return kd_order(vectors, order[:len(rows) // 2]) + kd_order(vectors, order[len(rows) // 2:])


def search_shard(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, names: np.ndarray, least: np.ndarray,
                 count: int, first_only: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Best scores and ids of each query in one shard; ``least`` is a score that each query is known to reach.

    All vectors are whole numbers.  They are multiplied as doubles where those are exact, else as integers."""
    largest = max(float(np.abs(vectors).max()), float(np.abs(queries).max()), 1.0)
    if largest**2 * vectors.shape[1] < 2**53:
        vectors, queries, lowest = vectors.astype(np.float64), queries.astype(np.float64), -2.0**60
    else:
        lowest = np.iinfo(np.int64).min + 1
    leaves = kd_order(vectors)
    low = np.stack([vectors[x].min(axis=0) for x in leaves])
    high = np.stack([vectors[x].max(axis=0) for x in leaves])
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    visits = np.argsort(-bounds, axis=1)
    scores = np.full((len(queries), count), lowest, queries.dtype)
    best = np.full((len(queries), count), np.iinfo(np.int64).max)
    least = np.maximum(least.astype(queries.dtype), lowest)
    active = np.arange(len(queries))
    for turn in range(1 if first_only else len(leaves)):
        leaf = visits[active, turn]
        # An equal score may still win by its smaller id.
        hopeful = bounds[active, leaf] >= np.maximum(least[active], scores[active, -1])
        active, leaf = active[hopeful], leaf[hopeful]
        if not len(active):
            break
        by_leaf = np.argsort(leaf, kind="stable")
        for group in np.split(by_leaf, np.flatnonzero(np.diff(leaf[by_leaf])) + 1):
            who, rows = active[group], leaves[leaf[group[0]]]
            own = queries[who] @ vectors[rows].T
            own[names[who][:, None] == ids[rows][None, :]] = lowest
            scores[who], best[who] = keep_best(
                np.hstack([scores[who], own]), np.hstack([best[who], np.broadcast_to(ids[rows], own.shape)]), count)
    best[scores == lowest] = np.iinfo(np.int64).max
    return scores, best


def largest_products(rows: DataFrame, queries: DataFrame, count: int = 5, scale: int = 256, vec_id: str = "vec_id",
                     vector: str = "vector") -> DataFrame:
    """``query_id, rank, vec_id, score``: for each of ``queries`` the ``rows`` with the largest inner products.

    Components are first turned into ``floor(scale * x)``, so scores are exact
    whole numbers.  A query never finds rows with its own id; ties go to the
    smaller id.  Vectors that are null or hold a null, NaN or infinity take no
    part.  Queries meet the shards in blocks of 1024, so no task holds all of
    them."""

    def whole(found: DataFrame) -> DataFrame:
        return usable_vectors(found, vec_id, vector).withColumn(
            "vector", F.transform("vector", lambda x: F.floor(x * scale).cast("long")))

    rows, queries = whole(rows), whole(queries)
    shards = max(1, -(-rows.count() // SHARD_VECTORS))
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    dealt = (rows.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))
    asked = (queries.withColumn("block", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).cast("int"))
             .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))))

    def search(first_only: bool):
        def apply(stored: pa.Table, asked: pa.Table) -> pa.Table:
            empty = pa.table({c: pa.array([], pa.int64()) for c in ("query_id", "vec_id", "score")})
            if not stored.num_rows or not asked.num_rows:
                return empty
            names = asked.column("vec_id").to_numpy()
            scores, best = search_shard(as_matrix(stored.column("vector")), stored.column("vec_id").to_numpy(),
                                        as_matrix(asked.column("vector")), names, asked.column("least").to_numpy(),
                                        count, first_only)
            real = best != np.iinfo(np.int64).max
            return pa.table({"query_id": np.repeat(names, real.sum(axis=1)), "vec_id": best[real],
                             "score": scores[real].astype(np.int64)})
        return apply

    def found(asked: DataFrame, first_only: bool) -> DataFrame:
        cell = ["shard", "block"]
        return dealt.groupBy(*cell).cogroup(asked.groupBy(*cell)).applyInArrow(search(first_only), RESULT)

    lowest = F.lit(-(2**62))
    known = (best_of_each(found(asked.withColumn("least", lowest), True), count).filter(F.col("rank") == count)
             .select(F.col("query_id").alias("vec_id"), F.col("score").alias("least")))
    asked = asked.join(known, "vec_id", "left").withColumn("least", F.coalesce("least", lowest))
    return best_of_each(found(asked, False), count)
