"""Language identification by rank-order n-gram profiles.

A profile lists a language's most frequent letter n-grams (one to three
characters, words padded with a blank), most frequent first.  A document gets
the language whose profile its own ranking is least "out of place" with: the
sum, over the document's n-grams, of how far each stands from its place in the
profile, where an n-gram that the profile lacks counts as a full profile length.
"""

from __future__ import annotations

import functools
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.types import DoubleType, StringType, StructField

from ledgerline.llm.batches import filtered, text_pieces, with_computed

UNDETERMINED = "und"
PROFILE_LENGTH = 400
BLANK = 1
FLUSH_NGRAMS = 1 << 21


@functools.cache
def letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((unicodedata.category(chr(c))[0] == "L" for c in range(0x110000)), bool, 0x110000)


def ngrams(text: str) -> np.ndarray:
    """All n-grams of a text's lower-case words as integers: 21 bits for each character."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    letter = letters()[codes]
    kept = letter.copy()
    kept[1:] |= letter[:-1]
    kept[0] = True
    codes = np.where(letter, codes, BLANK)[kept]
    codes = codes[1:] if len(codes) > 1 and codes[1] == BLANK else codes
    pairs = codes[:-1] << 21 | codes[1:]
    return np.concatenate([codes[codes != BLANK], pairs, (pairs[:-1] << 21 | codes[2:])[codes[1:-1] != BLANK]])


def ranked(text: str, length: int) -> np.ndarray:
    """A text's ``length`` most frequent n-grams, most frequent first, ties by n-gram."""
    found, counts = np.unique(ngrams(text), return_counts=True)
    return found[np.argsort(-counts, kind="stable")[:length]]


def ngram_counts(docs: DataFrame, text: str, lang: str) -> DataFrame:
    """Number of each n-gram per language over whole texts: ``lang, ngram, n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}

        def merged(language: str) -> tuple[np.ndarray, np.ndarray]:
            found, place = np.unique(np.concatenate([x for x, _ in held[language]]), return_inverse=True)
            counts = np.bincount(place, np.concatenate([n for _, n in held[language]]), len(found))
            return found, counts.astype(np.int64)

        def rows(language: str) -> pa.RecordBatch:
            found, counts = merged(language)
            return pa.RecordBatch.from_arrays(
                [pa.array([language] * len(found), pa.string()), pa.array(found), pa.array(counts)],
                names=["lang", "ngram", "n"])

        for batch in batches:
            for piece in text_pieces(batch, text):
                langs = np.array(piece.column(lang).to_pylist(), dtype=object)
                texts = piece.column(text)
                for language in dict.fromkeys(langs):
                    joined = "\n".join(texts[int(i)].as_py() for i in np.flatnonzero(langs == language))
                    held.setdefault(language, []).append(np.unique(ngrams(joined), return_counts=True))
                    if sum(len(x) for x, _ in held[language]) > FLUSH_NGRAMS:
                        held[language] = [merged(language)]
                        if len(held[language][0][0]) > FLUSH_NGRAMS // 2:
                            yield rows(language)
                            del held[language]
        for language in held:
            yield rows(language)

    rows = docs.select(F.col(lang).alias(lang), F.col(text).alias(text)).dropna()
    return (rows.mapInArrow(count, "lang string, ngram long, n long")
            .groupBy("lang", "ngram").agg(F.sum("n").alias("n")))


@dataclass(frozen=True)
class LanguageProfiles:
    """Ranks of the profiled n-grams: ``ranks[i, j]`` is the place of ``ngrams[i]`` in the profile of ``langs[j]``."""

    langs: list[str]
    ngrams: np.ndarray
    ranks: np.ndarray
    length: int

    def predict(self, text: str | None) -> tuple[str, float]:
        """The nearest language and how near it is (0 to 1); ``und`` and 0 without a letter."""
        own = ranked(text or "", self.length)
        if not len(own) or not self.langs:
            return UNDETERMINED, 0.0
        at = np.minimum(np.searchsorted(self.ngrams, own), len(self.ngrams) - 1)
        known = self.ngrams[at] == own
        places = np.arange(len(own))[:, None]
        away = np.where(known[:, None], np.abs(self.ranks[at] - places), self.length)
        away = np.minimum(away, self.length).sum(axis=0)
        best = int(np.argmin(away))
        return self.langs[best], float(1 - away[best] / (self.length * len(own)))


def fit_profiles(docs: DataFrame, text: str = "text", lang: str = "lang",
                 length: int = PROFILE_LENGTH) -> LanguageProfiles:
    """Profiles of every language in ``lang``, counted over all rows with a text and a language.

    Only the profiles themselves (``length`` n-grams for each language) reach the driver."""
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "ngram")
    top = (ngram_counts(docs, text, lang).withColumn("place", F.row_number().over(order) - 1)
           .filter(F.col("place") < length).select("lang", "ngram", "place").toArrow().to_pydict())
    langs = sorted(set(top["lang"]))
    found = np.unique(np.array(top["ngram"], np.int64))
    ranks = np.full((len(found), len(langs)), length, np.int64)
    column = {name: j for j, name in enumerate(langs)}
    ranks[np.searchsorted(found, np.array(top["ngram"], np.int64)), [column[x] for x in top["lang"]]] = top["place"]
    return LanguageProfiles(langs, found, ranks, length)


def identify_languages(docs: DataFrame, profiles: LanguageProfiles, text: str = "text",
                       keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns (default: all but the text), ``lang_pred`` and ``score`` of every row.

    The whole text is ranked.  A null text, or one without a letter, gets ``und``
    with score 0; ties go to the language first in alphabetical order.  Input
    columns named like an output are replaced; repeated rows give repeated results."""

    def compute(piece: pa.RecordBatch) -> list:
        found = [profiles.predict(x) for x in piece.column(text).to_pylist()]
        return [pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())]

    fields = [StructField("lang_pred", StringType()), StructField("score", DoubleType())]
    return with_computed(docs, text, [c for c in docs.columns if c != text] if keep is None else keep,
                         fields, compute)


def keep_identified(docs: DataFrame, profiles: LanguageProfiles, text: str = "text",
                    least_score: float = 0.0) -> DataFrame:
    """The rows of ``docs`` in a profiled language, nearer to it than ``least_score``; columns unchanged."""

    def keep(piece: pa.RecordBatch) -> np.ndarray:
        found = [profiles.predict(x) for x in piece.column(text).to_pylist()]
        return np.array([name != UNDETERMINED and score > least_score for name, score in found], bool)

    return filtered(docs, text, keep)
