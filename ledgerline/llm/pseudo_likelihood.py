"""Document scores from a masked language model.

A small network predicts each word from two words on either side.  The sum of
the log-probabilities it gives to the actual words, the pseudo-likelihood, tells
how usual a text is for the corpus.  The vocabulary is every word of the corpus,
held as a table of counts.  As neighbours, the most frequent words have weights of
their own, as many words as the square root of the corpus's length, so the network
grows with the corpus; the others share the weights of their class.  It predicts
the few most frequent words themselves and the class of any other word, whose
probability is that of its class here times its share of the class's
occurrences in the corpus.  Every task trains on masked words of its own documents, and
the tasks' networks are averaged after each round.  Over all rounds, each word
of the corpus is masked once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import BinaryType, DoubleType, LongType, StructField

from ledgerline.llm.batches import text_pieces, with_computed
from ledgerline.llm.shingles import word_hashes

#: Words that the network predicts one by one, and classes of all others.
FREQUENT, CLASSES = 96, 32
OUTPUTS = FREQUENT + CLASSES
#: So many of the most frequent words have their counts sent to every task; the counts of all others are joined.
COMMON = 1 << 16
REACH = 2
EMBEDDING, HIDDEN = 8, 24
#: Training rounds; each masks another word of every so many.
ROUNDS = 3
STEP, BATCH = 0.01, 2048
#: The two layers' weights.  They are kept below those of the words, in rows of the same width.
INNER, OUTER = (2 * REACH * EMBEDDING + 1, HIDDEN), (HIDDEN + 1, OUTPUTS)
INNER_ROWS, OUTER_ROWS = INNER[0] * INNER[1] // EMBEDDING, OUTER[0] * OUTER[1] // EMBEDDING


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word, n``: hash and number of occurrences of every word of all whole texts."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_pieces(batch, "text", 8 << 20):
                words, n = np.unique(word_hashes(piece.column("text"))[0].view(np.int64), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(n)], names=["word", "n"])

    return (docs.select(F.col(text).alias("text")).mapInArrow(tally, "word long, n long").groupBy("word")
            .agg(F.sum("n").alias("n")))


class Vocabulary:
    """Codes of all words: the place of a word with weights of its own, else its class by hash behind them.

    Also the logarithms of the common words' counts and of the classes' sizes."""

    def __init__(self, counts: DataFrame) -> None:
        sizes = np.zeros(CLASSES)
        for row in counts.groupBy(F.expr(f"word & {CLASSES - 1}").alias("part")).agg(F.sum("n").alias("n")).collect():
            sizes[row["part"]] = row["n"]
        self.own = max(FREQUENT, int(sizes.sum() ** 0.5))
        top = counts.orderBy(F.desc("n"), "word").limit(max(COMMON, self.own)).toArrow()
        words, n = top.column("word").to_numpy(), top.column("n").to_numpy()
        part = words & (CLASSES - 1)
        np.subtract.at(sizes, part[:FREQUENT], n[:FREQUENT])
        self.sizes = np.log(np.maximum(sizes, 1))
        #: What the network predicts for each code.
        self.outputs = np.concatenate([np.arange(FREQUENT), FREQUENT + part[FREQUENT:self.own],
                                       np.zeros(max(0, self.own - max(len(words), FREQUENT)), np.int64),
                                       np.arange(FREQUENT, OUTPUTS)]).astype(np.uint8)
        place = np.arange(len(words))
        order = np.argsort(words)
        self.common, self.logs = words[order], np.log(n)[order]
        self.codes = np.where(place < self.own, place, self.own + part)[order].astype(np.int32)

    def encode(self, column: pa.Array) -> list[pa.Array]:
        """For each text: the codes of its words, the summed logarithms of the words' shares of their classes, and
        the words whose counts that sum still lacks."""
        words, first = word_hashes(column)
        words = words.view(np.int64)
        part = words & (CLASSES - 1)
        codes, logs, lacking = (self.own + part).astype(np.int32), -self.sizes[part], np.ones(len(words), bool)
        if len(self.common):
            at = np.minimum(np.searchsorted(self.common, words), len(self.common) - 1)
            lacking = self.common[at] != words
            codes = np.where(lacking, codes, self.codes[at])
            logs += np.where(lacking, 0.0, self.logs[at])
        total = np.concatenate([[0.0], np.cumsum(np.where(codes < FREQUENT, 0.0, logs))])
        ends = np.concatenate([[0], np.cumsum(lacking)])[first]
        others = words[lacking]
        spans = list(zip(first[:-1], first[1:], strict=True))
        return [pa.array([codes[a:b].tobytes() for a, b in spans], pa.binary()), pa.array(total[first[1:]] - total[first[:-1]]),
                pa.array([others[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.binary())]


def joined_logs(texts: DataFrame, counts: DataFrame) -> DataFrame:
    """``row, joined``: the summed logarithms of the counts of each text's ``others``."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_pieces(batch, "others"):
                words = piece.column("others").to_pylist()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(piece.column("row").to_numpy(), [len(w) // 8 for w in words])),
                     pa.array(np.frombuffer(b"".join(words), np.int64))], names=["row", "word"])

    return (texts.select("row", "others").mapInArrow(spread, "row long, word long").join(counts, "word")
            .groupBy("row").agg(F.sum(F.log("n")).alias("joined")))


def windows(texts: list[bytes], outside: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of the neighbours of every word (left to right; ``outside`` before and after a text) and of the
    word, and the number of words of each text."""
    edge = np.full(REACH, outside, np.int32).tobytes()
    joined = np.frombuffer(edge + edge.join(texts) + edge, np.int32)
    sizes = np.array([len(t) // 4 for t in texts], np.int64)
    at = np.arange(sizes.sum()) + REACH * np.repeat(np.arange(1, len(texts) + 1), sizes)
    near = np.stack([joined[at + d] for d in (*range(-REACH, 0), *range(1, REACH + 1))], axis=1)
    return near, joined[at], sizes


def masked(sizes: np.ndarray, turn: int, rounds: int) -> np.ndarray:
    """Mixed indices of the words masked in round ``turn``: in texts of ``sizes`` words, every ``rounds``-th of each."""
    place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return np.random.default_rng(turn).permutation(np.flatnonzero(place % rounds == turn))


class Network:
    """Weights of the neighbours, one hidden layer, and a log-probability for each output.

    ``outputs`` holds the output of each code; one more code stands for places outside a text."""

    def __init__(self, outputs: np.ndarray, rows: np.ndarray | None = None, targets: int = 0) -> None:
        self.outputs, self.outside = outputs, len(outputs)
        self.targets = targets  # number of words it was trained to predict
        size = (self.outside + 1 + INNER_ROWS + OUTER_ROWS, EMBEDDING)
        self.rows = (np.random.default_rng(5).normal(0, 0.1, size) if rows is None else rows).astype(np.float32)
        self.embedding, inner, outer = np.split(self.rows, [self.outside + 1, self.outside + 1 + INNER_ROWS])
        self.inner, self.outer = inner.reshape(INNER), outer.reshape(OUTER)

    def forward(self, near: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        seen = self.embedding[near].reshape(len(near), -1)
        hidden = np.tanh(seen @ self.inner[:-1] + self.inner[-1])
        told = hidden @ self.outer[:-1]
        told += self.outer[-1]
        return seen, hidden, told

    def log_probabilities(self, near: np.ndarray, words: np.ndarray) -> np.ndarray:
        result = np.empty(len(words))
        for i in range(0, len(words), BATCH):
            told = self.forward(near[i:i + BATCH])[2]
            told -= told.max(axis=1, keepdims=True)
            own = told[np.arange(len(told)), self.outputs[words[i:i + BATCH]]]
            result[i:i + BATCH] = own - np.log(np.exp(told, out=told) @ np.ones(OUTPUTS, np.float32))
        return result

    def gradient(self, near: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the rows of weights that these words depend on, and the slope of each."""
        seen, hidden, error = self.forward(near)
        error -= error.max(axis=1, keepdims=True)
        np.exp(error, out=error)
        error *= 1 / (len(words) * (error @ np.ones((OUTPUTS, 1), np.float32)))
        error[np.arange(len(words)), self.outputs[words]] -= np.float32(1 / len(words))
        back = error @ self.outer[:-1].T * (1 - hidden**2)
        known, which = np.unique(near, return_inverse=True)
        cell = which.reshape(-1, 1) * EMBEDDING + np.arange(EMBEDDING)
        embedding = np.bincount(cell.ravel(), (back @ self.inner[:-1].T).ravel(), len(known) * EMBEDDING)
        slopes = [embedding, np.vstack([seen.T @ back, back.sum(axis=0)]), np.vstack([hidden.T @ error, error.sum(axis=0)])]
        return (np.concatenate([known, np.arange(self.outside + 1, len(self.rows))]),
                np.concatenate([x.reshape(-1, EMBEDDING) for x in slopes]).astype(np.float32))


def train(texts: DataFrame, outputs: np.ndarray, rounds: int = ROUNDS) -> Network:
    """Fit the network on a ``codes`` column; every word of the corpus is masked in one of the rounds.

    Each task returns the rows of weights that its words changed, and Spark averages each row over the tasks
    by the number of words behind it."""
    network = Network(outputs)
    weights = [f"w{i}" for i in range(EMBEDDING)]
    for turn in range(rounds):
        start = network.rows

        def learn(batches: Iterator[pa.RecordBatch], start: np.ndarray = start, turn: int = turn) -> Iterator[pa.RecordBatch]:
            own = Network(outputs, start)
            mean, square = np.zeros_like(start), np.zeros_like(start)
            steps, seen = np.zeros(len(start), np.int64), np.zeros(len(start), np.int64)
            for batch in batches:
                for piece in text_pieces(batch, "codes"):
                    near, words, sizes = windows(piece.column("codes").to_pylist(), own.outside)
                    chosen = masked(sizes, turn, rounds)
                    for i in range(0, len(chosen), BATCH):
                        part = chosen[i:i + BATCH]
                        at, slope = own.gradient(near[part], words[part])
                        steps[at] += 1
                        seen[at] += len(part)
                        mean[at] = 0.9 * mean[at] + 0.1 * slope
                        square[at] = 0.99 * square[at] + 0.01 * slope**2
                        done = steps[at, None]
                        own.rows[at] -= (STEP / (1 + turn) * (mean[at] / (1 - 0.9**done))
                                         / (np.sqrt(square[at] / (1 - 0.99**done)) + 1e-6))
            changed = np.flatnonzero(seen)
            total = own.rows[changed].astype(float) * seen[changed, None]
            yield pa.RecordBatch.from_arrays([pa.array(changed), pa.array(seen[changed]), *map(pa.array, total.T.copy())],
                                             names=["place", "seen", *weights])

        summed = (texts.select("codes").mapInArrow(learn, f"place long, seen long, {', '.join(f'{w} double' for w in weights)}")
                  .groupBy("place").agg(F.sum("seen").alias("seen"), *((F.sum(w) / F.sum("seen")).alias(w) for w in weights))
                  .orderBy("place").toArrow())
        if summed.num_rows:  # short texts may have no word for a later round
            rows = start.copy()
            rows[summed.column("place").to_numpy()] = np.stack([summed.column(w).to_numpy() for w in weights], axis=1)
            network = Network(outputs, rows, network.targets + summed.column("seen")[-1].as_py())
    return network


def score_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_words, log_likelihood, mean_log_likelihood`` of every whole text.

    The vocabulary and the network are fitted on ``docs`` itself.  A text without
    words, or a null one, has a likelihood of 0 and no mean."""
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    counts = word_counts(rows).checkpoint()
    vocabulary = Vocabulary(counts)
    fields = [StructField("codes", BinaryType()), StructField("shares", DoubleType()), StructField("others", BinaryType())]
    texts = with_computed(rows.withColumn("row", F.monotonically_increasing_id()), "text", ["row", "doc_id"], fields,
                          lambda piece: vocabulary.encode(piece.column("text"))).checkpoint()
    network = train(texts, vocabulary.outputs)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_pieces(batch, "codes"):
                near, words, sizes = windows(piece.column("codes").to_pylist(), network.outside)
                total = np.concatenate([[0], np.cumsum(network.log_probabilities(near, words))])
                ends = np.cumsum(sizes)
                score = np.where(sizes > 0, total[ends] - total[ends - sizes] + piece.column("shares").to_numpy(), 0.0)
                yield pa.RecordBatch.from_arrays([piece.column("row"), piece.column("doc_id"), pa.array(sizes), pa.array(score)],
                                                 names=["row", "doc_id", "n_words", "known"])

    schema = texts.select("row", "doc_id").schema.add(StructField("n_words", LongType())).add(
        StructField("known", DoubleType()))
    scored = texts.select("row", "doc_id", "codes", "shares").mapInArrow(apply, schema)
    return (scored.join(joined_logs(texts, counts), "row", "left")
            .select("doc_id", "n_words", (F.col("known") + F.coalesce("joined", F.lit(0.0))).alias("log_likelihood"))
            .withColumn("mean_log_likelihood", F.try_divide("log_likelihood", "n_words")))
