"""Quality scores: kernel ridge regression on document statistics.

Random Fourier features approximate a Gaussian kernel over a text's statistics
(character classes, words, repetition).  Every partition sums its share of the
ridge regression's normal equations, so the driver only ever holds matrices of
the feature count.  An isotonic fit on out-of-fold scores then turns ridge
scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField

from ledgerline.llm.batches import filtered, utf8_bytes, with_computed

FEATURES = 256
KERNEL_WIDTH = 4.0
RIDGE = 1e-3
FOLDS = 4
CALIBRATION_BINS = 1000

#: Bytes whose share of a text is a statistic of its own.
BYTE_CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "stop": b".,;:'",
    "exclaim": b"!?",
    "bar": b"|",
    "symbol": b"#$%&*@^~=+<>{}[]\\/_",
    "line": b"\n",
}
STATISTICS = [*BYTE_CLASSES, "length", "word_length", "distinct_words", "distinct_lines", "line_length", "top_word",
              "distinct_halves"]


def text_statistics(column: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` for each text; null counts as empty."""
    data, ends = utf8_bytes(column)
    size = np.maximum(np.diff(ends), 1)
    shares = []
    for members in BYTE_CLASSES.values():
        table = np.zeros(256, np.int64)
        table[list(members)] = 1
        total = np.concatenate([[0], np.cumsum(table[data])])
        shares.append((total[ends[1:]] - total[ends[:-1]]) / size)
    rest = np.zeros((len(size), len(STATISTICS) - len(shares)))
    for i, text in enumerate(column.to_pylist()):
        words, lines = (text or "").split(), (text or "").split("\n")
        counts: dict[str, int] = {}
        for word in words:
            counts[word] = counts.get(word, 0) + 1
        n = max(len(words), 1)
        half = len(words) // 2
        rest[i] = (np.log1p(size[i]), min(size[i] / n, 50), len(counts) / n, len(set(lines)) / len(lines),
                   np.log1p(size[i] / len(lines)), max(counts.values(), default=0) / n,
                   len(set(words[:half]) & set(words[half:])) / n)
    return np.column_stack([*shares, rest])


def document_statistics(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns (default: all but the text) and ``statistics`` of every whole text."""
    field = StructField("statistics", ArrayType(DoubleType()))
    return with_computed(docs, text, [c for c in docs.columns if c != text] if keep is None else keep, [field],
                         lambda piece: [as_lists(text_statistics(piece.column(text)))])


def as_lists(rows: np.ndarray) -> pa.Array:
    ends = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1])
    return pa.ListArray.from_arrays(ends, pa.array(rows.ravel()))


@dataclass(frozen=True)
class QualityModel:
    """A fitted scorer: standardisation, Fourier features, ridge weights and calibration curve."""

    mean: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    curve: tuple[np.ndarray, np.ndarray]

    def features(self, statistics: np.ndarray) -> np.ndarray:
        standard = np.clip((statistics - self.mean) / self.scale, -8, 8)
        waves = np.cos(standard @ self.frequencies + self.phases) * np.sqrt(2 / len(self.phases))
        return np.column_stack([waves, np.ones(len(waves))])

    def score(self, statistics: np.ndarray) -> np.ndarray:
        """Probability that each text is of good quality."""
        return np.clip(np.interp(self.features(statistics) @ self.weights, *self.curve), 0, 1)


def isotonic(scores: np.ndarray, positives: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pool adjacent violators over scores in rising order: mean score and rate of each pooled block."""
    blocks: list[list[float]] = []
    for score, good, n in zip(scores, positives, counts, strict=True):
        blocks.append([score * n, good, n])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last, strict=True)]
    pooled = np.array(blocks)
    return pooled[:, 0] / pooled[:, 2], pooled[:, 1] / pooled[:, 2]


def fit_quality(labelled: DataFrame, label: str = "quality", seed: int = 7) -> QualityModel:
    """Fit on rows of ``statistics`` and a 0/1 ``label``; rows with a null in either are left out.

    Uses all labelled rows.  What reaches the driver is bounded by the number of
    features and calibration bins.  Without any labelled row every text scores 0.5."""
    rows = labelled.select("statistics", F.col(label).cast("double").alias("label")).dropna()
    width = len(STATISTICS)
    sums = rows.agg(F.count("*"), *(f(F.col("statistics")[i]) for i in range(width) for f in (F.avg, F.stddev_pop)))
    n, *moments = sums.first()
    rng = np.random.default_rng(seed)
    mean, scale = np.array([x or 0.0 for x in moments]).reshape(-1, 2).T if n else (np.zeros(width), np.ones(width))
    model = QualityModel(mean, np.where(scale > 1e-9, scale, 1.0), rng.normal(size=(width, FEATURES)) / KERNEL_WIDTH,
                         rng.uniform(0, 2 * np.pi, FEATURES), np.zeros(FEATURES + 1), (np.zeros(1), np.full(1, 0.5)))
    if not n:
        return model

    def arrays(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        statistics = batch.column("statistics").flatten().to_numpy().reshape(-1, width)
        fold = (np.abs(statistics).sum(axis=1) * 1e6).astype(np.int64) % FOLDS  # equal texts share a fold
        return model.features(statistics), batch.column("label").to_numpy(), fold

    def normal_equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FOLDS, FEATURES + 1, FEATURES + 2))
        for batch in batches:
            x, y, fold = arrays(batch)
            for k in range(FOLDS):
                own = x[fold == k]
                total[k] += own.T @ np.column_stack([own, y[fold == k]])
        flat = total.reshape(-1, FEATURES + 2)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), as_lists(flat)], names=["row", "sums"])

    def added(rows: pa.Table) -> pa.Table:
        sums = rows.column("sums").combine_chunks().flatten().to_numpy().reshape(-1, FEATURES + 2).sum(axis=0)
        return pa.table({"row": rows.column("row").slice(0, 1), "sums": as_lists(sums[None, :])})

    shape = "row long, sums array<double>"
    summed = rows.mapInArrow(normal_equations, shape).groupBy("row").applyInArrow(added, shape).toArrow().sort_by("row")
    parts = summed.column("sums").combine_chunks().flatten().to_numpy().reshape(FOLDS, FEATURES + 1, FEATURES + 2)

    def solved(part: np.ndarray) -> np.ndarray:
        gram, target = part[:, :-1], part[:, -1]
        return np.linalg.solve(gram + RIDGE * max(gram[-1, -1], 1) * np.eye(len(gram)), target)

    held_out = np.stack([solved(parts.sum(axis=0) - parts[k]) for k in range(FOLDS)])

    def binned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y, fold = arrays(batch)
            scores = np.clip(np.einsum("ij,ij->i", x, held_out[fold]), -1, 2)
            place = ((scores + 1) / 3 * CALIBRATION_BINS).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(scores), pa.array(y)],
                                             names=["bin", "score", "label"])

    bins = (rows.mapInArrow(binned, "bin long, score double, label double").groupBy("bin")
            .agg(F.avg("score").alias("score"), F.sum("label").alias("good"), F.count("*").alias("n"))
            .orderBy("bin").toArrow())
    curve = isotonic(*(bins.column(c).to_numpy() for c in ("score", "good", "n")))
    return QualityModel(model.mean, model.scale, model.frequencies, model.phases, solved(parts.sum(axis=0)), curve)


def score_quality(statistics: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """Every row of a :func:`document_statistics` frame with its ``score`` (0 to 1) and ``predicted`` (0 or 1).

    Columns of those names are replaced; empty and null texts are scored like any other."""
    others = [c for c in statistics.columns if c not in ("statistics", "score", "predicted")]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("statistics").flatten().to_numpy().reshape(-1, len(STATISTICS))
            score = model.score(rows)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in others), pa.array(score), pa.array((score >= threshold).astype(np.int32))],
                names=[*others, "score", "predicted"])

    schema = statistics.select(*others, F.lit(0.0).alias("score"), F.lit(0).alias("predicted")).schema
    return statistics.select(*others, "statistics").mapInArrow(apply, schema)


def keep_good(docs: DataFrame, model: QualityModel, text: str = "text", threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` that score at least ``threshold``; columns unchanged."""
    return filtered(docs, text, lambda piece: model.score(text_statistics(piece.column(text))) >= threshold)
