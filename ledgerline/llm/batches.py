"""Arrow batches as numpy arrays, in pieces of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

PIECE_BYTES = 1 << 20


def text_pieces(batch: pa.RecordBatch, column: str, piece_bytes: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of ``batch`` with at most ``piece_bytes`` of text each;
    a longer text makes a slice of its own, whole."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        before = int(ends[start - 1]) if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + piece_bytes, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def utf8_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and the offset of each text (one more than texts); null counts as empty."""
    texts = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or ends[0] == ends[-1]:
        return np.zeros(0, np.uint8), ends - ends[0]
    return np.frombuffer(data, np.uint8)[ends[0]:ends[-1]], ends - ends[0]


def with_computed(df: DataFrame, text: str, keep: Iterable[str], fields: list[StructField],
                  compute: Callable[[pa.RecordBatch], list]) -> DataFrame:
    """``keep`` columns of ``df`` and the columns ``compute`` makes from each piece of rows.

    A computed column replaces an input column of the same name."""
    made = {f.name for f in fields}
    keep = [c for c in dict.fromkeys(keep) if c not in made]
    read = list(dict.fromkeys([*keep, text]))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_pieces(batch, text):
                columns = [piece.column(c) for c in keep] + [
                    x if isinstance(x, pa.Array) else pa.array(x) for x in compute(piece)]
                yield pa.RecordBatch.from_arrays(columns, names=[*keep, *(f.name for f in fields)])

    schema = StructType([*(df.schema[c] for c in keep), *fields])
    return df.select(*read).mapInArrow(apply, schema)


def filtered(df: DataFrame, text: str, keep: Callable[[pa.RecordBatch], np.ndarray]) -> DataFrame:
    """The rows of ``df``, columns unchanged, for which ``keep`` is true."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_pieces(batch, text):
                yield piece.filter(pa.array(keep(piece), pa.bool_()))

    return df.mapInArrow(apply, df.schema)
