"""Hashed word shingles of whole texts."""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa

from ledgerline.llm.batches import utf8_bytes

#: White space that separates words: blank, and tab to carriage return.
SEPARATORS = b" \t\n\v\f\r"
#: Odd multiplier of word and shingle hashes, and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
BYTE_VALUES = np.random.default_rng(11).integers(0, 1 << 63, 256, dtype=np.uint64)


@functools.lru_cache(maxsize=2)
def powers(base: int, count: int) -> np.ndarray:
    """``base`` to the powers 0 to ``count`` - 1, modulo 2**64."""
    factors = np.full(count, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over the whole word."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, A-Z lower-cased, and the index of each text's first word (one more than texts)."""
    data, ends = utf8_bytes(column)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(ends), np.int64)
    table = np.ones(256, bool)
    table[list(SEPARATORS)] = False
    in_word = table[data]
    first = np.zeros(len(data) + 1, bool)
    first[ends] = True
    begins = np.flatnonzero(in_word & (first[:-1] | ~np.concatenate([[False], in_word[:-1]])))
    stops = np.flatnonzero(in_word & (first[1:] | ~np.concatenate([in_word[1:], [False]]))) + 1
    # A word's hash is a polynomial in its bytes: a difference of running sums, moved to the word's start.
    values = BYTE_VALUES.copy()
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    count = 1 << int(len(data)).bit_length()
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * powers(BASE, count)[:len(data)], out=sums[1:])
    return mixed((sums[stops] - sums[begins]) * powers(INVERSE, count)[begins]), np.searchsorted(begins, ends)


def shingle_sets(column: pa.Array, width: int = 5) -> list[np.ndarray]:
    """Each text's distinct shingles of ``width`` words as rising non-negative integers.

    A text of fewer words is one shingle; one without words has none."""
    words, first = word_hashes(column)
    own = np.diff(first)
    count = np.where(own > 0, np.maximum(own - width + 1, 1), 0)
    starts = np.concatenate([[0], np.cumsum(count)])
    at = np.repeat(first[:-1] - starts[:-1], count) + np.arange(starts[-1])
    size = np.repeat(np.minimum(own, width), count)
    found = np.zeros(len(at), np.uint64)
    whole = bool((own[own > 0] >= width).all())
    for i in range(width):
        if whole:
            found = found * np.uint64(BASE) + words[at + i]
        else:
            more = size > i
            found[more] = found[more] * np.uint64(BASE) + words[at[more] + i]
    found = (mixed(found) >> np.uint64(1)).astype(np.int64)
    sets = []
    for a, b in zip(starts[:-1], starts[1:], strict=True):
        own_shingles = np.sort(found[a:b])
        new = np.empty(b - a, bool)
        new[:1] = True
        np.not_equal(own_shingles[1:], own_shingles[:-1], out=new[1:])
        sets.append(own_shingles[new])
    return sets
