"""Uniform shuffle of a table into shards of exact size.

Rows lie in source partitions, and shards consist of target blocks of known
size.  How many rows each source sends to each block follows the multivariate
hypergeometric distribution, exactly as in one shuffle of the whole table.
After drawing this communication matrix, each source orders its rows at
random, hands them out by the matrix, and each block orders what it receives
at random again.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import DataFrame, Window, functions as F

#: Rows in a source partition or target block, as long as neither number exceeds ``MOST_PARTS``.
PART_ROWS = 20_000
MOST_PARTS = 1024
#: From this many rows on, numpy draws no hypergeometric numbers.
NUMPY_ROWS = 10**9


def drawn(rng: np.random.Generator, wanted: int, others: int, sample: int) -> int:
    """How many of ``sample`` rows, taken from ``wanted`` and ``others``, are wanted ones, for any number of rows.

    The hypergeometric probabilities follow from their ratios, outwards from the
    likeliest number; beyond 40 standard deviations nothing is left that a double could hold."""
    total = wanted + others
    likeliest = (sample + 1) * (wanted + 1) // (total + 2)
    spread = 40 * int(1 + (sample * (wanted / total) * (others / total)) ** 0.5)
    found = np.arange(max(0, sample - others, likeliest - spread), min(sample, wanted, likeliest + spread) + 1)
    k = found[:-1].astype(float)
    steps = np.log((wanted - k) * (sample - k)) - np.log((k + 1) * (others - sample + k + 1))
    weights = np.concatenate([[0.0], np.cumsum(steps)])
    chances = np.cumsum(np.exp(weights - weights.max()))
    return int(found[np.searchsorted(chances, rng.random() * chances[-1], "right")])


def communication_matrix(sources: np.ndarray, blocks: np.ndarray, seed: int | np.random.Generator) -> np.ndarray:
    """Rows that each source sends to each block, drawn with both margins fixed.

    The blocks are halved, and each source's rows dealt to the halves, until
    numpy can draw the rest at once, which it does below a billion rows."""
    rng = np.random.default_rng(seed)
    if len(blocks) == 1:
        return sources[:, None].copy()
    if blocks.sum() >= NUMPY_ROWS:
        half = len(blocks) // 2
        left, right = int(blocks[:half].sum()), int(blocks[half:].sum())
        first = np.zeros(len(sources), np.int64)
        for i, rows in enumerate(sources.tolist()):
            first[i] = drawn(rng, left, right, rows)
            left, right = left - int(first[i]), right - rows + int(first[i])
        return np.hstack([communication_matrix(first, blocks[:half], rng), communication_matrix(sources - first, blocks[half:], rng)])
    room = blocks.copy()
    sent = np.zeros((len(sources), len(blocks)), np.int64)
    for i, rows in enumerate(sources):
        sent[i] = rng.multivariate_hypergeometric(room, rows, method="marginals")
        room -= sent[i]
    return sent


def shard_rows(rows: DataFrame, shards: int = 16, seed: int = 0, part_rows: int = PART_ROWS) -> DataFrame:
    """``rows`` with their ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard).

    Shards differ by one row at most, and every arrangement of rows is equally
    likely up to the quality of the hashes.  The order is a function of ``seed``
    and the rows' contents, so a task that runs again, on another executor,
    gives the same shards.  Rows may hold nulls and repeat; columns named like an
    output are replaced.  An empty table gives an empty result.  Only the matrix
    (at most 1024 sources by 1024 blocks and ``shards`` more) is built on the
    driver."""
    rows = rows.drop("shard", "slot")
    columns = [F.col(f"`{c}`") for c in rows.columns]
    total = rows.count()
    count = int(min(max(1, -(-total // part_rows)), MOST_PARTS))
    source = F.pmod(F.xxhash64(F.lit(seed), *columns), F.lit(count)).cast("int")
    per_shard = -(-count // shards)

    sizes = np.zeros(count, np.int64)
    for part, n in rows.groupBy(source.alias("part")).count().collect():
        sizes[part] = n
    in_shard = np.array([len(range(s, total, shards)) for s in range(shards)])
    blocks = np.array([len(range(b, n, per_shard)) for n in in_shard for b in range(per_shard)])
    ends = np.cumsum(communication_matrix(sizes, blocks, seed), axis=1)
    first_slot = np.concatenate([np.cumsum([0, *b[:-1]]) for b in blocks.reshape(shards, per_shard)])

    spark = rows.sparkSession
    plan = spark.range(1).select(F.posexplode(F.from_json(F.lit(json.dumps(ends.tolist())), "array<array<long>>"))
                                 .alias("_source", "_ends"))
    starts = spark.range(1).select(F.posexplode(F.from_json(F.lit(json.dumps(first_slot.tolist())), "array<long>"))
                                   .alias("_block", "_first_slot"))
    local = Window.partitionBy("_source").orderBy(F.xxhash64(F.lit(seed + 1), *columns))
    again = Window.partitionBy("_block").orderBy(F.xxhash64(F.lit(seed + 2), *columns))
    return (rows.withColumn("_source", source).withColumn("_place", F.row_number().over(local))
            .join(F.broadcast(plan), "_source")
            .withColumn("_block", F.size(F.filter("_ends", lambda end: end < F.col("_place")))).drop("_ends", "_place")
            .withColumn("_order", F.row_number().over(again)).join(F.broadcast(starts), "_block")
            .select(*columns, F.floor(F.col("_block") / per_shard).cast("int").alias("shard"),
                    (F.col("_first_slot") + F.col("_order") - 1).cast("long").alias("slot")))
