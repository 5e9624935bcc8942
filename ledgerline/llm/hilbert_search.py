"""Approximate nearest neighbours along shifted Hilbert curves.

Every vector is projected to a few dimensions and placed on a Hilbert curve,
which keeps near points at near positions.  Several curves, each with its own
random projection and shift, make up for neighbours that one curve tears apart.
Each curve is cut into blocks with equally many vectors.  A query is compared
with the blocks around its own position on every curve, and the finds are
merged and ranked by their exact cosine.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ledgerline.llm.vectors import as_matrix, best_of_each, usable_vectors

CURVES = 8
DIMENSIONS = 8
BITS = 7
BLOCKS = 24
#: Blocks on either side of a query's own that it is compared with.
REACH = 2
#: Vectors that one task compares at once; fuller blocks are split.
TASK_VECTORS = 16384
#: More than rounding can change a cosine.
MARGIN = 1e-9


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of each row of grid coordinates (0 to 2**bits - 1)."""
    x = cells.astype(np.int64).T.copy()
    n = len(x)
    q = 1 << (bits - 1)
    while q > 1:
        low = q - 1
        for i in range(n):
            high = (x[i] & q) != 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(high, low, swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    q = 1 << (bits - 1)
    while q > 1:
        turn ^= np.where(x[n - 1] & q, q - 1, 0)
        q >>= 1
    x ^= turn
    key = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for i in range(n):
            key = key << 1 | (x[i] >> b & 1)
    return key


def curve_keys(vectors: np.ndarray, curve: int, seed: int = 3) -> np.ndarray:
    """Position of each vector's direction on one of the curves."""
    rng = np.random.default_rng([seed, curve])
    width = vectors.shape[1]
    plane = np.linalg.qr(rng.normal(size=(width, min(DIMENSIONS, width))))[0]
    shift = rng.uniform(0, 0.5, plane.shape[1])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    spread = (unit @ plane) * np.sqrt(width) / 3  # about -1 to 1 for vectors in all directions
    cells = np.clip((spread + 1 + shift) / 2.5, 0, 1 - 1e-9) * (1 << BITS)
    return hilbert_keys(cells.astype(np.int64), BITS)


def nearest_by_curves(rows: DataFrame, queries: DataFrame, count: int = 5, vec_id: str = "vec_id",
                      vector: str = "vector", curves: int = CURVES, blocks: int = BLOCKS,
                      reach: int = REACH) -> DataFrame:
    """``query_id, rank, vec_id, score``: the nearest ``rows`` found for each of ``queries`` by cosine.

    A query never finds rows with its own id.  ``queries`` has the columns of
    ``rows``.  Vectors that are null, zero or hold a null, NaN or infinity take no part.
    Ties go to the smaller id; a query with fewer candidates gets them all.
    Block limits are quantiles over all rows, so the share of rows that a query
    meets is the same at any size."""

    def positive(found: DataFrame) -> DataFrame:
        return found.filter(F.exists("vector", lambda x: x != 0))

    def positions(batches):
        for batch in batches:
            matrix = as_matrix(batch.column("vector"))
            matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
            for curve in range(curves if len(matrix) else 0):
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(np.full(len(matrix), curve, np.int32)), pa.array(curve_keys(matrix, curve))],
                    names=[*batch.schema.names, "curve", "position"])

    kind = "vec_id long, vector array<double>, curve int, position long"
    placed = positive(usable_vectors(rows, vec_id, vector)).mapInArrow(positions, kind)
    shares = F.array(*(F.lit(i / blocks) for i in range(1, blocks)))
    limits = placed.groupBy("curve").agg(F.percentile_approx("position", shares, 10_000).alias("limits"),
                                         F.count("*").alias("n")).collect()
    if not limits:
        return best_of_each(rows.sparkSession.createDataFrame([], "query_id long, vec_id long, score double"), count)
    # Bounded: one list of block limits for each curve.
    by_curve = F.create_map(*(x for r in limits for x in (F.lit(r["curve"]), F.array(*map(F.lit, r["limits"])))))
    block = F.size(F.filter(by_curve[F.col("curve")], lambda x: x < F.col("position")))
    placed = placed.withColumn("block", block)
    fill = {(r["curve"], r["block"]): r["count"] for r in placed.groupBy("curve", "block").count().collect()}
    splits = F.create_map(*(x for (c, b), n in fill.items() for x in (F.lit(c * blocks + b), F.lit(-(-n // TASK_VECTORS)))))
    key = F.col("curve") * blocks + F.col("block")
    placed = placed.withColumn("split", F.pmod(F.xxhash64("vec_id"), splits[key]).cast("int"))

    asked = (positive(usable_vectors(queries, vec_id, vector)).mapInArrow(positions, kind).withColumn("home", block)
             .withColumn("block", F.explode(F.sequence(F.greatest(F.lit(0), F.col("home") - reach),
                                                       F.least(F.lit(blocks - 1), F.col("home") + reach))))
             .withColumn("split", F.explode(F.sequence(F.lit(0), F.coalesce(splits[key], F.lit(1)) - 1))))

    def compare(near: pa.Table, asked: pa.Table) -> pa.Table:
        if not near.num_rows or not asked.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()),
                             "score": pa.array([], pa.float64())})
        order = np.argsort(near.column("vec_id").to_numpy(), kind="stable")
        vectors = as_matrix(near.column("vector"))[order]
        ids = near.column("vec_id").to_numpy()[order]
        # Of equal vectors only the smallest ids can be among the nearest, one more than asked for as a query skips itself.
        _, same = np.unique(vectors, axis=0, return_inverse=True)
        by_vector = np.argsort(same, kind="stable")
        heads = np.flatnonzero(np.concatenate([[True], np.diff(same[by_vector]) > 0]))
        copy = np.arange(len(ids)) - np.repeat(heads, np.diff([*heads, len(ids)]))
        kept = by_vector[copy <= count]
        vectors, ids = vectors[kept], ids[kept]
        lengths = np.sqrt((vectors * vectors).sum(axis=1))
        found = []
        for part in range(0, asked.num_rows, 256):
            own = asked.slice(part, 256)
            wanted, names = as_matrix(own.column("vector")), own.column("vec_id").to_numpy()
            rough = wanted @ (vectors / lengths[:, None]).T
            rough[names[:, None] == ids[None, :]] = -np.inf
            # A product of matrices may round equal scores apart, so all within a margin of the last place are scored exactly.
            last = min(count, len(ids)) - 1
            least = -np.partition(-rough, last, axis=1)[:, last]
            query, near_by = np.nonzero((rough >= least[:, None] - MARGIN) & np.isfinite(rough))
            exact = np.empty(len(query))
            for i in range(0, len(query), TASK_VECTORS):
                q, v = query[i:i + TASK_VECTORS], near_by[i:i + TASK_VECTORS]
                exact[i:i + TASK_VECTORS] = (vectors[v] * wanted[q]).sum(axis=1) / (
                    lengths[v] * np.sqrt((wanted * wanted).sum(axis=1))[q])
            order = np.lexsort((ids[near_by], -exact, query))
            best = order[np.arange(len(order)) - np.searchsorted(query, query[order]) < count]
            found.append((names[query[best]], ids[near_by[best]], exact[best]))
        return pa.table({k: np.concatenate(v) for k, v in zip(("query_id", "vec_id", "score"), zip(*found, strict=True), strict=True)})

    cell = ["curve", "block", "split"]
    found = (placed.select(*cell, "vec_id", "vector").groupBy(*cell)
             .cogroup(asked.select(*cell, "vec_id", "vector").groupBy(*cell))
             .applyInArrow(compare, "query_id long, vec_id long, score double"))
    return best_of_each(found.distinct(), count)
