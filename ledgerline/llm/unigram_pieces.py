"""Unigram segmentation into SentencePiece pieces, and back.

A text becomes the sequence of pieces with the largest sum of log scores
(Viterbi).  Candidate pieces are found in a double-array trie over bytes.  Bytes
that no piece covers become byte pieces, so decoding gives the exact text.  The
marker that pieces use for a blank stands for a blank in the trie itself; a
marker character in a text is therefore encoded by its bytes and survives.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructField, StructType

from ledgerline.llm.batches import with_computed

MARKER = "▁"
#: A line break, or a word with the blanks before it; no piece reaches from one chunk into the next.
CHUNK = re.compile(r"\n| *[^ \n]+| +")
#: How much lower than the rarest piece a byte piece scores.
BYTE_PENALTY = 10.0
#: Cells (chunks by bytes) of one Viterbi table.
TABLE_CELLS = 1 << 19
#: Bytes of chunks and their ids that a task remembers; it starts anew beyond that.
KNOWN_BYTES = 32 << 20
#: A blank after another character begins a chunk; texts are encoded in parts of this many characters.
BREAK = re.compile(r"(?<=[^ \n]) ")
PART_LENGTH = 1 << 18


@dataclass
class PieceModel:
    """Bytes and log scores of all pieces, with the trie: a child by byte c of node s is at ``base[s] + c`` if its ``check`` is s."""

    contents: list[bytes]
    byte_ids: np.ndarray
    byte_score: float
    base: np.ndarray
    check: np.ndarray
    piece: np.ndarray
    score: np.ndarray
    #: Ids of chunks segmented before, as little-endian 32-bit integers, and about how many bytes they take.
    known: dict[str, bytes] = field(default_factory=dict)
    known_bytes: int = 0

    def segment(self, chunks: list[bytes]) -> list[np.ndarray]:
        """Best piece ids of each chunk."""
        lengths = np.array([len(c) for c in chunks])
        order = np.argsort(lengths, kind="stable")
        result: list[np.ndarray] = [np.zeros(0, np.int32)] * len(chunks)
        start = 0
        while start < len(order):
            stop = start + 1
            while stop < len(order) and (stop - start + 1) * lengths[order[stop]] <= TABLE_CELLS:
                stop += 1
            part = order[start:stop]
            for i, ids in zip(part, self._viterbi([chunks[i] for i in part], lengths[part]), strict=True):
                result[i] = ids
            start = stop
        return result

    def _viterbi(self, chunks: list[bytes], lengths: np.ndarray) -> list[np.ndarray]:
        width = int(lengths[-1])  # chunks come in order of length
        text = np.frombuffer(b"".join(c.ljust(width, b"\0") for c in chunks), np.uint8).reshape(-1, width).T.astype(np.int64)
        best = np.full((width + 1, len(chunks)), -np.inf)
        best[0] = 0
        last = np.zeros((width + 1, len(chunks)), np.int32)
        size = np.ones((width + 1, len(chunks)), np.int32)
        for i in range(width):
            rows = np.arange(np.searchsorted(lengths, i, "right"), len(chunks))
            fallback = best[i, rows] + self.byte_score
            better = fallback > best[i + 1, rows]
            best[i + 1, rows[better]] = fallback[better]
            last[i + 1, rows[better]] = self.byte_ids[text[i, rows[better]]]
            size[i + 1, rows[better]] = 1
            node = np.zeros(len(rows), np.int64)
            for j in range(i, width):
                child = self.base[node] + text[j, rows]
                alive = (self.check[child] == node) & (lengths[rows] > j)
                rows, node = rows[alive], child[alive]
                if not len(rows):
                    break
                total = best[i, rows] + self.score[node]
                better = total > best[j + 1, rows]
                at = rows[better]
                best[j + 1, at], last[j + 1, at], size[j + 1, at] = total[better], self.piece[node[better]], j + 1 - i
        # Walk back from each chunk's end, all chunks at once.
        place, columns = lengths.copy(), []
        while (place > 0).any():
            here = np.where(place > 0, last[place, np.arange(len(chunks))], -1)
            columns.append(here)
            place = np.maximum(place - size[place, np.arange(len(chunks))], 0)
        table = np.array(columns[::-1], np.int32).reshape(-1, len(chunks)).T
        return [row[row >= 0] for row in table]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Piece ids of each whole text as little-endian 32-bit integers; a null text has none."""
        found = [bytearray() for _ in texts]
        waiting, length = [], 0
        for text, ids in zip(texts, found, strict=True):
            for part in parts(f" {text}") if text else ():
                waiting.append((ids, CHUNK.findall(part)))
                length += len(part)
                if length >= PART_LENGTH:
                    self._append_ids(waiting)
                    waiting, length = [], 0
        self._append_ids(waiting)
        return [bytes(x) for x in found]

    def _append_ids(self, found: list[tuple[bytearray, list[str]]]) -> None:
        """Append the ids of each list of chunks; chunks not met before are segmented together."""
        if self.known_bytes > KNOWN_BYTES:
            self.known, self.known_bytes = {}, 0
        new = list({c for _, chunks in found for c in chunks if c not in self.known})
        for chunk, own in zip(new, self.segment([c.encode() for c in new]), strict=True):
            self.known[chunk] = own.astype("<i4").tobytes()
            self.known_bytes += 200 + len(chunk) + 4 * len(own)
        for ids, chunks in found:
            ids += b"".join(map(self.known.__getitem__, chunks))

    def decode(self, ids: np.ndarray) -> str:
        """The text of piece ids, without the blank that encoding puts first."""
        return b"".join(map(self.contents.__getitem__, ids.tolist())).decode("utf-8", "replace").removeprefix(" ")


def parts(text: str) -> Iterator[str]:
    """``text`` in parts of about ``PART_LENGTH`` characters that begin where a chunk does."""
    start = 0
    while start < len(text):
        next_chunk = BREAK.search(text, start + PART_LENGTH)
        stop = next_chunk.start() if next_chunk else len(text)
        yield text[start:stop]
        start = stop


def double_array(keys: list[tuple[bytes, int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``base``, ``check`` and each node's piece id (or -1) of a trie over ``keys``."""
    children: list[dict[int, int]] = [{}]
    ends = [-1]
    for key, number in keys:
        node = 0
        for byte in key:
            if byte not in children[node]:
                children[node][byte] = len(children)
                children.append({})
                ends.append(-1)
            node = children[node][byte]
        ends[node] = number
    room = 8 * len(children) + 1024
    base, check, piece = np.zeros(room, np.int64), np.full(room, -1, np.int64), np.full(room, -1, np.int64)
    taken = bytearray(room)
    start = 1  # slots before it are full but for gaps that rarely fit
    waiting = [(0, 0)]
    while waiting:
        node, slot = waiting.pop()
        piece[slot] = ends[node]
        own = children[node]
        if not own:
            continue
        at = start
        while any(taken[at + byte] for byte in own):
            at += 1
        if at - start > 100:
            start = at
        base[slot] = at
        for byte, child in own.items():
            taken[at + byte] = 1
            check[at + byte] = slot
            waiting.append((child, at + byte))
    used = len(taken.rstrip(b"\0")) + 256
    base, check, piece = base[:used], check[:used], piece[:used]
    return base, check, piece


def load_pieces(model_file: str) -> PieceModel:
    """Pieces of a SentencePiece model file with byte pieces.

    Unigram files hold log scores.  Files of merged pairs hold ranks instead
    (0, -1, -2 and so on); these become log scores by Zipf's law."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    contents = [b"" if model.is_control(i) or model.is_unknown(i) else
                bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else
                model.id_to_piece(i).replace(MARKER, " ").encode() for i in ids]
    byte_ids = np.zeros(256, np.int32)
    for i in ids:
        if model.is_byte(i):
            byte_ids[contents[i][0]] = i
    normal = [i for i in ids if contents[i] and not model.is_byte(i) and CHUNK.fullmatch(contents[i].decode())]
    scores = np.array([model.get_score(i) for i in ids])
    if (scores[normal] == np.round(scores[normal])).all():
        scores = -np.log(2 - np.minimum(scores, 0)) - np.log(np.log(len(normal) + 2))
    base, check, piece = double_array([(contents[i], i) for i in normal])
    return PieceModel(contents, byte_ids, float(scores[normal].min()) - BYTE_PENALTY, base, check, piece,
                      np.where(piece >= 0, scores[piece], -np.inf))


def encode_pieces(docs: DataFrame, model: PieceModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns (default: all) with the ``piece_ids`` of every whole text and ``round_trip``.

    A null or empty text has no pieces.  ``round_trip`` tells whether the ids decode to
    exactly that text (a null one counts as empty); it is checked where the text was
    encoded, so a worker holds one model.  Columns of these names are replaced; repeated rows are
    encoded alike, and an empty table gives an empty result."""

    def compute(piece: pa.RecordBatch) -> list[pa.Array]:
        texts = piece.column(text).to_pylist()
        ids = [np.frombuffer(x, "<i4") for x in model.encode(texts)]
        same = [model.decode(x) == (t or "") for x, t in zip(ids, texts, strict=True)]
        ends = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
        flat = np.concatenate([np.zeros(0, np.int32), *ids]).astype(np.int32)
        return [pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)), pa.array(same, pa.bool_())]

    fields = [StructField("piece_ids", ArrayType(IntegerType())), StructField("round_trip", BooleanType())]
    return with_computed(docs, text, docs.columns if keep is None else keep, fields, compute)


def decode_pieces(rows: DataFrame, model: PieceModel, ids: str = "piece_ids") -> DataFrame:
    """``rows`` with the ``decoded`` text of their piece ids; null ids give null."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [model.decode(x.values.to_numpy()) if x.is_valid else None for x in batch.column(ids)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, "decoded"])

    rows = rows.drop("decoded")
    return rows.mapInArrow(apply, StructType([*rows.schema, StructField("decoded", StringType())]))
