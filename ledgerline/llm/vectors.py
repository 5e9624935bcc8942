"""Rows that vector searches can use."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F


def usable_vectors(rows: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """``vec_id`` and ``vector`` (array of double) of the rows that can take part in a search.

    Left out are null ids and vectors, empty ones, those holding a null, NaN or
    infinity, and those of another length than most."""
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    found = (rows.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
             .dropna().filter((F.size("vector") > 0) & ~bad))
    usual = found.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return found.filter(F.size("vector") == (usual["length"] if usual else 0))


def as_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long vectors as the rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def best_of_each(found: DataFrame, count: int) -> DataFrame:
    """The ``count`` best rows of each ``query_id``, ranked from 1: highest score, then smallest ``vec_id``."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))


def keep_best(scores: np.ndarray, ids: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` best scores of every row with their ids, best first, ties to the smaller id."""
    if scores.shape[1] > 4 * count:
        # Only scores that reach the count-th largest can stay; ties there are kept until ids decide.
        least = -np.partition(-scores, count - 1, axis=1)[:, count - 1]
        width = max(count, int((scores >= least[:, None]).sum(axis=1).max()))
        if width < scores.shape[1] // 2:
            likely = np.argpartition(-scores, width - 1, axis=1)[:, :width]
            scores, ids = np.take_along_axis(scores, likely, 1), np.take_along_axis(ids, likely, 1)
    order = np.lexsort((ids, -scores), axis=1)[:, :count]
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)
