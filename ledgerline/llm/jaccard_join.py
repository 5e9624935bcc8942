"""Near-duplicate groups: a self-join of documents on the Jaccard similarity of their word shingles.

Two documents can only be similar if they share one of the rarest shingles of
each (the first fifth or so, at a similarity of 0.8).  So Spark first counts
shingles and drops every document whose rarest ones occur nowhere else.  The
few that remain meet at each rare shingle they share.  There, short sketches of the
sets rule out nearly all pairs that are not similar.  The others connect sets to
blocks, and a signature tree finds the links within each block.  Equal sets count as
one throughout, so copies cost nothing after the first step.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField

from ledgerline.llm.batches import text_pieces, with_computed
from ledgerline.llm.components import connected_components
from ledgerline.llm.shingles import mixed, shingle_sets
from ledgerline.llm.signature_tree import SignatureTree

#: Share of all shingle hashes, lowest first, whose occurrences are counted.
COUNTED = 1 / 3
COUNTED_BELOW = int(COUNTED * 2**63)
#: Shingles that one task compares at once; larger blocks are cut into parts that are compared in pairs.
TASK_SHINGLES = 4_000_000
#: Sets around one shingle that a task compares by their sketches; more are cut into parts likewise.
TASK_SETS = 20_000
#: Size of the bitmap that selects texts to be read again.
FILTER_BITS = 1 << 26


def fingerprint(shingles: np.ndarray) -> int:
    """One number for a whole set."""
    total = mixed(shingles.astype(np.uint64)).sum(dtype=np.uint64)
    return int(mixed(np.array([total + np.uint64(len(shingles))]))[0] >> np.uint64(1))


def prefix_length(size: int, percent: int) -> int:
    """So many of a set's shingles, in any fixed order, include one of each similar set's."""
    return size - -(-percent * size // 100) + 1


def head_length(shingles: np.ndarray, percent: int) -> int:
    """Shingles to look up: all counted ones, and the lowest others if the prefix needs more."""
    return max(int(np.searchsorted(shingles, COUNTED_BELOW)), prefix_length(len(shingles), percent))


def sketch(shingles: np.ndarray) -> bytes:
    """For each value of the shingles' lowest bits, whether an odd number of them has it.

    Two sets differ in at least as many shingles as their sketches do in bits.  There are at
    least as many bits as shingles.  The XOR of a sketch's halves is the sketch with half the bits."""
    bits = max(256, 1 << int(len(shingles)).bit_length())
    odd = np.bincount(shingles & (bits - 1), minlength=bits) & 1
    return np.packbits(odd.astype(bool), bitorder="little").tobytes()


def likely_parts(sketches: list[bytes], sizes: np.ndarray, percent: int) -> np.ndarray:
    """A number for each set, equal for those that pairs connect whose sketches allow a similarity of ``percent``.

    The sets come by rising size."""
    part = np.arange(len(sizes))
    widths = np.array([len(x) // 8 for x in sketches])
    stops = np.searchsorted(sizes, sizes * 100 // percent, "right")
    for width in np.unique(widths):
        own = np.flatnonzero(widths == width)
        start = own[0]
        maps = np.stack([np.bitwise_xor.reduce(np.frombuffer(x, "<u8").reshape(-1, width), axis=0)
                         for x in sketches[start:stops[own[-1]]]])
        for i in own:
            others = np.flatnonzero(part[i + 1:stops[i]] != part[i]) + i + 1
            if len(others):
                differ = np.bitwise_count(maps[others - start] ^ maps[i - start]).sum(axis=1, dtype=np.int64)
                near = others[(100 + percent) * differ <= (100 - percent) * (sizes[others] + sizes[i])]
                if len(near):
                    part[np.isin(part, part[near])] = part[i]
    return part


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 5,
                          percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest id that can be reached over pairs of texts
    with at least ``percent`` % of their shingles in common, the row's own id
    included.  No pair is missed and there is no cap on partners.  Null and empty
    texts have no shingles and stand alone.  Repeated rows give repeated results;
    a row without an id keeps a null component.  Other columns are ignored."""
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    def summary(piece: pa.RecordBatch) -> list:
        sets = shingle_sets(piece.column("text"), width)
        return [pa.array([len(s) for s in sets], pa.int64()),
                pa.array([fingerprint(s) if len(s) else None for s in sets], pa.int64())]

    documents = with_computed(rows, "text", ["doc_id"], [StructField("n_shingles", LongType()),
                                                         StructField("node", LongType())], summary).checkpoint()
    distinct = documents.dropna().groupBy("node", "n_shingles").agg(F.min("doc_id").alias("doc_id"))

    candidates, shared = rarely_unique(rows, distinct, width, percent)
    sets = candidate_sets(rows, candidates, width, percent).checkpoint()
    links = block_links(sets, blocks(sets, shared, percent), percent)
    members = connected_components(links)
    least = (members.join(distinct, "node").groupBy("component").agg(F.min("doc_id").alias("least"))
             .join(members, "component").select("node", "least"))
    alone = distinct.select("node", F.col("doc_id").alias("own"))
    return (documents.join(alone.join(least, "node", "left"), "node", "left")
            .select("doc_id", "n_shingles", F.coalesce("least", "own", "doc_id").alias("component_id")))


def rarely_unique(rows: DataFrame, distinct: DataFrame, width: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """Sets that may have a similar partner, with the number of their shared shingles that
    can show it (``slots``); and the shingles that several sets have, with their counts."""

    def heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_pieces(batch, "text"):
                sets = [s for s in shingle_sets(piece.column("text"), width) if len(s)]
                found = [s[:head_length(s, percent)] for s in sets]
                if found:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(found)),
                         pa.array(np.repeat([fingerprint(s) for s in sets], [len(x) for x in found]))],
                        names=["shingle", "node"])

    counted = (rows.mapInArrow(heads, "shingle long, node long").groupBy("shingle")
               .agg(F.min("node").alias("node"), F.max("node").alias("last"), F.count("*").alias("n"))
               .withColumn("shared", F.col("node") != F.col("last"))
               .filter(F.col("shared") | (F.col("shingle") < COUNTED_BELOW)))
    # One row for each shared shingle, and one for each set with the number of shingles that only it has.
    summed = (counted.groupBy("shared", F.when(F.col("shared"), F.col("shingle")).otherwise(F.col("node")).alias("key"))
              .agg(F.count("*").alias("own"), F.max("n").alias("n")).checkpoint())
    own = summed.filter(~F.col("shared")).select(F.col("key").alias("node"), "own")
    prefix = F.expr(f"n_shingles - ceil({percent} * n_shingles / 100.0) + 1").cast("long")
    candidates = (distinct.join(own, "node", "left")
                  .withColumn("slots", prefix - F.coalesce("own", F.lit(0))).filter("slots > 0")
                  .select("doc_id", "node", "slots"))
    return candidates, summed.filter("shared").select(F.col("key").alias("shingle"), "n")


def candidate_sets(rows: DataFrame, candidates: DataFrame, width: int, percent: int) -> DataFrame:
    """``node, slots, head, sketch, shingles`` of the candidates, computed again from one text of each."""

    def compute(piece: pa.RecordBatch) -> list:
        sets = shingle_sets(piece.column("text"), width)
        return [pa.array([fingerprint(s) if len(s) else None for s in sets], pa.int64()),
                pa.array([head_length(s, percent) for s in sets], pa.int32()),
                pa.array([sketch(s) for s in sets], pa.binary()),
                pa.array([s.astype("<i8").tobytes() for s in sets], pa.binary())]

    chosen = (likely_rows(rows, candidates.select("doc_id"))
              .join(candidates.withColumnRenamed("node", "wanted"), "doc_id"))
    fields = [StructField("node", LongType()), StructField("head", IntegerType()),
              StructField("sketch", BinaryType()), StructField("shingles", BinaryType())]
    return (with_computed(chosen, "text", ["wanted", "slots"], fields, compute)
            .filter("node = wanted").drop("wanted").dropDuplicates(["node"]))


def likely_rows(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """The ``rows`` whose ``doc_id`` is in ``wanted``, and some others that share a hash with one.

    This spares most texts the shuffle of the exact join that follows.  What is
    broadcast is a bitmap of fixed size: at most ``FILTER_BITS`` bits in words of 64."""
    place = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    word, bit = (place / 64).cast("long"), (place % 64).cast("int")
    bitmap = wanted.groupBy(word.alias("_word")).agg(F.bit_or(F.expr(
        f"shiftleft(1L, cast(pmod(xxhash64(doc_id), {FILTER_BITS}) % 64 as int))")).alias("_bits"))
    return (rows.withColumn("_word", word).join(F.broadcast(bitmap), "_word")
            .filter(F.getbit("_bits", bit) == 1).drop("_word", "_bits"))


def blocks(sets: DataFrame, shared: DataFrame, percent: int) -> DataFrame:
    """``node, component``: sets connected by pairs that share a shingle among the rarest of each and that
    may be similar by their sketches."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            heads = [np.frombuffer(s, "<i8")[:n] for s, n in
                     zip(batch.column("shingles").to_pylist(), batch.column("head").to_pylist(), strict=True)]
            sizes = [len(x) for x in heads]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(batch.column(c).to_numpy(), sizes)) for c in ("node", "slots")]
                + [pa.array(np.concatenate([np.zeros(0, np.int64), *heads]))], names=["node", "slots", "shingle"])

    rarest = F.sort_array(F.collect_list(F.struct((F.col("shingle") >= COUNTED_BELOW).alias("later"), "n", "shingle")))
    prefixes = (sets.select("node", "slots", "head", "shingles")
                .mapInArrow(spread, "node long, slots long, shingle long").join(shared, "shingle")
                .groupBy("node", "slots").agg(rarest.alias("rarest"))
                .select("node", F.explode(F.slice("rarest", F.lit(1), F.col("slots").cast("int"))).alias("x"))
                .select("node", F.col("x.shingle").alias("shingle")))
    prefixes = prefixes.checkpoint()
    # Shingles that the same sets have are looked at once.
    meetings = (prefixes.groupBy("shingle").agg(F.count("*").alias("n"), F.min("node").alias("first"), F.max("node").alias("last"),
                                                F.bit_xor(F.xxhash64("node")).alias("x"),
                                                F.bit_xor(F.xxhash64("node", F.lit(1))).alias("y"))
                .filter("n > 1").groupBy("n", "first", "last", "x", "y").agg(F.min("shingle").alias("shingle"))
                .select("shingle", F.ceil(F.col("n") / TASK_SETS).cast("int").alias("parts"), "n").checkpoint())
    batches = (meetings.agg(F.sum("n")).first()[0] or 0) // TASK_SETS + 1

    def connect(cell: pa.Table) -> pa.Table:
        shingle, size, node = (cell.column(c).to_numpy() for c in ("shingle", "size", "node"))
        order = np.lexsort((size, shingle))
        shingle, size, node = shingle[order], size[order], node[order]
        sketches = cell.column("sketch").take(pa.array(order)).to_pylist()
        ends = [*np.flatnonzero(shingle[1:] != shingle[:-1]) + 1, len(shingle)]
        first = np.empty_like(node)
        for a, b in zip([0, *ends], ends, strict=False):
            first[a:b] = node[a:b][likely_parts(sketches[a:b], size[a:b], percent)]
        linked = node != first
        return pa.table({"a": node[linked], "b": first[linked]})

    met = (prefixes.join(meetings.drop("n"), "shingle")
           .join(sets.select("node", "sketch", (F.length("shingles") / 8).cast("long").alias("size")), "node")
           .withColumn("batch", F.pmod(F.xxhash64("shingle"), F.lit(batches))))
    return connected_components(in_parts(met).select("batch", "low", "high", "shingle", "node", "size", "sketch")
                                .groupBy("batch", "low", "high").applyInArrow(connect, "a long, b long"))


def in_parts(placed: DataFrame) -> DataFrame:
    """Each row once for every pair (``low, high``) of its group's ``parts`` that holds its ``node``."""
    own = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    return (placed.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")))


def block_links(sets: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """``a, b``: each set and the smallest that similar pairs of its block connect it with."""

    def link(cell: pa.Table) -> pa.Table:
        nodes = cell.column("node").to_numpy()
        part = SignatureTree([np.frombuffer(s, "<i8") for s in cell.column("shingles").to_pylist()], percent).find()
        least = np.full(len(nodes), np.iinfo(np.int64).max)
        np.minimum.at(least, part, nodes)
        linked = nodes != least[part]
        return pa.table({"a": nodes[linked], "b": least[part][linked]})

    placed = sets.select("node", "shingles").join(members, "node")
    parts = (placed.groupBy("component").agg(F.sum(F.length("shingles") / 8).alias("total"))
             .select("component", F.ceil(F.col("total") / TASK_SHINGLES).cast("int").alias("parts")))
    cells = in_parts(placed.join(parts, "component"))
    return cells.select("component", "low", "high", "node", "shingles").groupBy("component", "low", "high").applyInArrow(
        link, "a long, b long")
