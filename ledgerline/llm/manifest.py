"""A Merkle manifest of a table: one root for all rows, and a proof for each.

Rows are leaves in the order of their group and key.  A node is the hash of
``fanout`` consecutive nodes below it.  Aligned blocks of leaves are hashed where
they lie.  Then the blocks go up together in a butterfly exchange: in each
round, aligned groups of ``fanout`` subtrees swap their roots, and every block
hashes the common ancestor for itself.  After the last round each block holds
the root and all hashes its proofs need from above, without a way back down.
The groups' roots are joined to one root in the same way.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

#: Leaves in a block: the largest power of the fanout up to this.
BLOCK_LEAVES = 16384
HEX = 64
#: From the leaf up: a node's place among the nodes hashed together, and the others of them.
PROOF = "array<struct<place:int,others:array<string>>>"


def row_digest(*columns: str) -> Column:
    """Hash of a row's values, each written as its UTF-8 size, a colon and its text, or ``-`` if null."""
    parts = []
    for name in columns:
        value = F.col(name).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def run_digest(digest: Column, place: Column, others: Column) -> Column:
    """Hash of a node at ``place`` and the ``others`` of its run, in order."""
    return F.sha2(F.concat_ws("", F.slice(others, F.lit(1), place), digest, F.slice(others, place + 1, F.size(others))), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to; only the manifest's own leaf leads to its root."""
    return F.aggregate(proof, leaf, lambda digest, step: run_digest(digest, step["place"], step["others"]))


def placed(rows: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """``rows`` with their ``place`` (from 0) in each ``tree`` and the ``leaves`` of that tree.

    Rows are sorted over all tasks, so a tree of any size and any number of equal
    rows spread.  The sorted rows are stored, because the bounds of the sort are sampled."""
    rows = (rows.withColumn("_copy", F.monotonically_increasing_id()).repartitionByRange(tree, *order, "_copy")
            .sortWithinPartitions(tree, *order, "_copy").drop("_copy")
            .withColumn("_at", F.monotonically_increasing_id()).withColumn("_part", F.shiftright("_at", 33)).checkpoint())
    own, before = Window.partitionBy(tree), Window.partitionBy(tree).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (rows.groupBy(tree, "_part").agg(F.min("_at").alias("_first"), F.count("*").alias("_size"))
             .select(tree, "_part", (F.coalesce(F.sum("_size").over(before), F.lit(0)) - F.col("_first")).alias("_shift"),
                     F.sum("_size").over(own).alias("leaves")))
    return rows.join(parts, [tree, "_part"]).withColumn("place", F.col("_at") + F.col("_shift")).drop("_at", "_part", "_shift")


def exchanged(nodes: DataFrame, fanout: int) -> DataFrame:
    """``tree, place, root, proof`` of ``nodes`` (``tree, place, leaves, digest``, ``leaves`` being the tree's nodes).

    Before a round each node holds the root of the ``width`` nodes around it.  It
    asks one node of every other subtree of its run, which are as many as nodes
    ask it.  A round moves a few hashes for each node and is stored, so lost executors repeat one round at most."""
    nodes = nodes.select("tree", "place", "leaves", "digest", F.array().cast(PROOF).alias("proof"))
    most = nodes.agg(F.max("leaves")).first()[0] or 0
    width = 1
    while width < most:
        own = F.floor(F.col("place") / width)
        first = own - own % fanout
        last = F.least(first + fanout - 1, F.floor((F.col("leaves") - 1) / width))
        partners = F.array_remove(F.sequence(first, last), own)
        asked = nodes.select("tree", "place", "leaves", F.explode(partners).alias("subtree")).withColumn(
            "asked", F.col("subtree") * width
            + F.col("place") % width % F.least(F.lit(width), F.col("leaves") - F.col("subtree") * width))
        told = nodes.select("tree", F.col("place").alias("asked"), F.col("digest").alias("other"))
        answers = (asked.join(told, ["tree", "asked"]).groupBy("tree", "place")
                   .agg(F.array_sort(F.collect_list(F.struct("subtree", "other")))["other"].alias("others")))
        step = F.struct((own % fanout).cast("int").alias("place"),
                        F.coalesce("others", F.array().cast("array<string>")).alias("others"))
        grows = F.col("leaves") > width
        nodes = (nodes.join(answers, ["tree", "place"], "left").withColumn("_step", step)
                 .select("tree", "place", "leaves",
                         F.when(grows, run_digest(F.col("digest"), F.col("_step.place"), F.col("_step.others")))
                         .otherwise(F.col("digest")).alias("digest"),
                         F.when(grows, F.array_append("proof", F.col("_step"))).otherwise(F.col("proof")).alias("proof"))
                 .checkpoint())
        width *= fanout
    return nodes.select("tree", "place", F.col("digest").alias("root"), "proof")


def levels(leaves: list[bytes], fanout: int, height: int | None) -> list[list[bytes]]:
    """Hashes of a block from its leaves up to its root: ``height`` levels above them, or until one node remains."""
    found = [leaves]
    while len(found) <= height if height is not None else len(found[-1]) > 1:
        below = found[-1]
        found.append([hashlib.sha256(b"".join(below[i:i + fanout])).hexdigest().encode()
                      for i in range(0, len(below), fanout)])
    return found


def lower_proofs(found: list[list[bytes]], fanout: int, above: list[dict]) -> pa.Array:
    """The proof of every leaf of a block: its runs within the block, then the runs ``above``, which all leaves share."""
    count, height = len(found[0]), len(found) - 1
    digests = np.array([d for level in found[:-1] for d in level] + [o.encode() for s in above for o in s["others"]], f"S{HEX}")
    member = np.zeros((count, height + len(above), fanout), np.int64)
    real = np.zeros(member.shape, bool)
    place = np.zeros(member.shape[:2], np.int32)
    before = 0
    for k, level in enumerate(found[:-1]):
        own = np.arange(count) // fanout**k
        place[:, k] = own % fanout
        run = (own - place[:, k])[:, None] + np.arange(fanout)
        member[:, k], real[:, k] = before + run, (run < len(level)) & (run != own[:, None])
        before += len(level)
    for k, step in enumerate(above, height):
        place[:, k] = step["place"]
        member[:, k, :len(step["others"])] = before + np.arange(len(step["others"]))
        real[:, k, :len(step["others"])] = True
        before += len(step["others"])
    others = np.ascontiguousarray(digests[member[real]])
    texts = pa.LargeStringArray.from_buffers(len(others), pa.py_buffer(np.arange(len(others) + 1) * HEX), pa.py_buffer(others))
    ends = np.concatenate([[0], np.cumsum(real.sum(axis=2).ravel())]).astype(np.int32)
    steps = pa.StructArray.from_arrays([pa.array(place.ravel()), pa.ListArray.from_arrays(pa.array(ends), texts.cast(pa.string()))],
                                       names=["place", "others"])
    return pa.ListArray.from_arrays(pa.array((np.arange(count + 1) * (height + len(above))).astype(np.int32)), steps)


def build_manifest(rows: DataFrame, leaf: str, group: str, order: str, fanout: int = 2,
                   block_leaves: int = BLOCK_LEAVES) -> DataFrame:
    """``rows`` with the ``subroot`` of their group, the ``root`` of the table and their ``proof``.

    ``leaf`` holds each row's hash as 64 hex digits.  Within a group, rows stand by
    ``order``, nulls first, and rows that share it by ``leaf``; groups stand by their
    text, bytewise, null first.  Runs of ``fanout`` nodes are hashed together, the last run as it
    is, until one node remains; a lone leaf is its group's subroot.  Repeated rows
    are leaves of their own.  Columns named like an output are replaced; an empty
    table gives an empty result."""
    height = 0
    while fanout ** (height + 1) <= block_leaves:
        height += 1
    size = fanout**height
    kept = [c for c in rows.columns if c not in ("subroot", "root", "proof")]
    tree = F.coalesce(F.concat(F.lit("="), F.col(f"`{group}`").cast("string")), F.lit(""))
    leaves = placed(rows.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), tree.alias("tree"),
                                F.col(f"`{order}`").alias("key"), F.col(f"`{leaf}`").alias("leaf")), "tree", ["key", "leaf"])
    leaves = leaves.drop("key").withColumn("block", F.floor(F.col("place") / size))

    def block_levels(block: pa.Table) -> list[list[bytes]]:
        """Levels of one block, whose rows are first put in order."""
        alone = block.column("leaves")[0].as_py() <= size
        return levels([x.encode() for x in block.column("leaf").to_pylist()], fanout, None if alone else height)

    def block_root(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        count = -(-block.column("leaves")[0].as_py() // size)
        return pa.table({"tree": block.column("tree")[:1], "place": block.column("block")[:1], "leaves": [count],
                         "digest": [block_levels(block)[-1][0].decode()]})

    blocks = exchanged(leaves.select("tree", "block", "place", "leaves", "leaf").groupBy("tree", "block").applyInArrow(
        block_root, "tree string, place long, leaves long, digest string").checkpoint(), fanout)
    groups = blocks.filter("place = 0").select(F.lit("").alias("tree"), F.col("tree").alias("own"), F.col("root").alias("digest"))
    groups = placed(groups, "tree", ["own"])
    tops = (exchanged(groups, fanout).join(groups.select("place", "own"), "place")
            .select(F.col("own").alias("tree"), F.col("root").alias("top"), F.col("proof").alias("last_steps")))
    blocks = blocks.join(tops, "tree").select("tree", F.col("place").alias("block"), F.col("root").alias("subroot"),
                                              F.col("top").alias("root"), F.concat("proof", "last_steps").alias("above"))
    schema = leaves.select("row", F.lit("").alias("subroot"), F.lit("").alias("root"), F.array().cast(PROOF).alias("proof")).schema

    def with_proofs(block: pa.Table, upper: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        proofs = lower_proofs(block_levels(block), fanout, upper.column("above")[0].as_py())
        same = {c: pa.array([upper.column(c)[0].as_py()] * block.num_rows) for c in ("subroot", "root")}
        return pa.table({"row": block.column("row"), **same, "proof": proofs})

    proven = (leaves.groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block")).applyInArrow(with_proofs, schema))
    return proven.select("row.*", "subroot", "root", "proof")
