"""Training sequences of near-equal length, packed by Karmarkar-Karp differencing.

Documents are tokenized and cut into pieces of at most a sequence's length.
Pieces that fill a sequence stay alone.  The rest are balanced over as few
sequences as can hold them: differencing keeps merging the two partial
partitions with the largest imbalances, the fullest sequence of one on the
emptiest of the other.  Whenever a sequence exceeds its capacity, the group is
partitioned again with one sequence more.
"""

from __future__ import annotations

import base64
import functools
import heapq
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, functions as F

from ledgerline.llm.batches import text_pieces

#: Split pattern and text-like special token of the byte-level vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
#: Runs of white space (by Unicode) that the pattern might not get through.
LONG_BLANKS = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{100000,}")
#: Sequences that are balanced together.
GROUP_SEQUENCES = 256
#: Pieces shorter than this are first joined to bundles of less than twice this length.
BUNDLE_TOKENS = 64


@functools.cache
def tokenizer(ranks: str, pattern: str = PATTERN) -> tiktoken.Encoding:
    """Byte-level tokenizer of a file with a base64 token and its id on each line."""
    with open(ranks, "rb") as lines:
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(ranks, pat_str=pattern, mergeable_ranks=table, special_tokens={END_OF_TEXT: len(table)})


def token_ids(text: str, ranks: str) -> list[int]:
    """Token ids of a whole text.

    ``PATTERN`` makes one token group of a run of white space but for its last
    character, which belongs to what follows.  It has to go back from the run's end for that
    and gives up on very long ones, so these are taken out and grouped the same way here."""
    ids, start = [], 0
    for run in LONG_BLANKS.finditer(text):
        stop = run.end() if run.end() == len(text) else run.end() - 1
        ids += tokenizer(ranks).encode(text[start:run.start()], allowed_special="all")
        ids += tokenizer(ranks, r"\s+").encode(text[run.start():stop])
        start = stop
    return ids + tokenizer(ranks).encode(text[start:] if start else text, allowed_special="all")


def token_pieces(docs: DataFrame, ranks: str, doc_id: str = "doc_id", text: str = "text", capacity: int = 2048,
                 longest_rest: int = 512, end_id: int = 1) -> DataFrame:
    """``doc_id, start, length, ids, doc_tokens`` for every piece of every document.

    ``ids`` holds the piece's token ids as little-endian 32-bit integers.  Each
    document ends with ``end_id``; a null or empty text is that id alone.  Pieces
    are ``capacity`` long; what then remains of a document is cut into pieces of
    at most ``longest_rest``, which balance more evenly than long ones.  Every
    token lies in one piece.  ``ranks`` must be readable on every worker."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_pieces(batch, "text"):
                rows = []
                for own, content in zip(piece.column("doc_id"), piece.column("text").to_pylist(), strict=True):
                    ids = np.array([*token_ids(content or "", ranks), end_id], "<u4")
                    full = len(ids) // capacity * capacity
                    cuts = [*range(0, full, capacity), *range(full, len(ids), longest_rest), len(ids)]
                    rows += [(own, a, b - a, ids[a:b].tobytes(), len(ids)) for a, b in zip(cuts, cuts[1:], strict=False)]
                kinds = (piece.schema.field("doc_id").type, pa.int64(), pa.int64(), pa.binary(), pa.int64())
                columns = list(zip(*rows, strict=True)) or [()] * len(kinds)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x.as_py() for x in columns[0]], kinds[0]),
                     *(pa.array(c, k) for c, k in zip(columns[1:], kinds[1:], strict=True))],
                    names=["doc_id", "start", "length", "ids", "doc_tokens"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(cut, f"doc_id {kind}, start long, length long, ids binary, doc_tokens long")


def balanced(lengths: np.ndarray, count: int) -> np.ndarray:
    """Which of ``count`` sequences each piece goes to: multiway largest differencing."""
    heap = []
    for i, length in enumerate(lengths):
        sums = np.zeros(count, np.int64)
        sums[0] = length
        heap.append((-int(length), i, sums, i))
    heapq.heapify(heap)
    merges: list[tuple] = []
    while len(heap) > 1:
        _, age, one, left = heapq.heappop(heap)
        _, _, other, right = heapq.heappop(heap)
        sums = one + other[::-1]
        fullest = np.argsort(-sums, kind="stable")
        sums = sums[fullest] - sums[fullest[-1]]
        merges.append((fullest, left, right))
        heapq.heappush(heap, (-int(sums[0]), age, sums, len(lengths) + len(merges) - 1))
    # From the last merge back: the places of each merged part within the whole.
    places: dict[int, np.ndarray] = {len(lengths) + len(merges) - 1: np.arange(count)}
    for k in range(len(merges) - 1, -1, -1):
        fullest, left, right = merges[k]
        own = np.empty(count, np.int64)
        own[fullest] = places.pop(len(lengths) + k)
        places[left], places[right] = own, own[::-1]
    return np.array([places[i][0] for i in range(len(lengths))], np.int64)


def packed(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence of each piece and its offset there; no sequence exceeds ``capacity``."""
    sequence = np.empty(len(lengths), np.int64)
    full = lengths >= capacity
    rest = np.flatnonzero(~full)
    count = max(1, -(-int(lengths[rest].sum()) // capacity))
    # What is balanced: each longer piece, and bundles of short ones.
    bundle = max(1, min(BUNDLE_TOKENS, capacity // 4))
    short = lengths[rest] < bundle
    item = np.cumsum(~short) - 1
    before = np.cumsum(lengths[rest[short]]) - lengths[rest[short]]
    item[short] = (~short).sum() + np.unique(before // bundle, return_inverse=True)[1]
    items = np.bincount(item, lengths[rest]).astype(np.int64) if len(rest) else item
    while len(rest):
        where = balanced(items, count)
        if np.bincount(where, items).max() <= capacity:
            sequence[rest] = where[item]
            break
        count += 1
    sequence[full] = count + np.arange(full.sum())
    order = np.argsort(sequence, kind="stable")
    before = np.cumsum(lengths[order]) - lengths[order]
    new = np.concatenate([[True], np.diff(sequence[order]) > 0])
    offset = np.empty(len(lengths), np.int64)
    offset[order] = before - before[new][np.cumsum(new) - 1]
    return sequence, offset


def pack_sequences(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Every row of ``pieces`` with its ``sequence_id`` and ``offset``.

    ``pieces`` needs ``doc_id``, ``start`` and a ``length`` of 1 to ``capacity``;
    other columns are kept, but ``sequence_id`` and ``offset`` are replaced.  Rows are dealt
    by a hash into groups of about 256 sequences, each balanced by one task, so
    a document of any length spreads over many, and so do documents without an
    id.  ``pieces`` is read twice."""
    pieces = pieces.drop("sequence_id", "offset")
    rest = pieces.agg(F.sum(F.when(F.col("length") < capacity, F.col("length")))).first()[0] or 0
    groups = max(1, round(rest / (capacity * GROUP_SEQUENCES)))

    def pack(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([(c, "ascending") for c in ("doc_id", "start", "length")])
        sequence, offset = packed(rows.column("length").to_numpy().astype(np.int64), capacity)
        first = rows.column("packing_group")[0].as_py() << 32
        return (rows.drop_columns("packing_group").append_column("sequence_id", pa.array(first | sequence))
                .append_column("offset", pa.array(offset)))

    schema = pieces.select("*", F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).schema
    return (pieces.withColumn("packing_group", F.pmod(F.xxhash64(*pieces.columns), F.lit(groups)))
            .groupBy("packing_group").applyInArrow(pack, schema))
