"""Set similarity links through a tree of signatures."""

from __future__ import annotations

import numpy as np

LEAF = 32
FANOUT = 8
BITMAP_BITS = 1 << 29


class SignatureTree:
    """Links sets whose Jaccard similarity reaches ``percent``.

    Leaves hold up to 32 sets of neighbouring sizes, inner nodes eight nodes.
    Each node keeps the OR of its sets' token bitmaps and the range of their
    sizes.  Two nodes are compared further only if the tokens that both bitmaps
    hold could make a similar pair, and if they are not all connected already.
    Bitmaps hold only tokens that two sets share.  If those tokens outnumber the
    bits, several share a bit; the bound then allows for the tokens so hidden,
    and pairs within it are compared token by token."""

    def __init__(self, sets: list[np.ndarray], percent: int) -> None:
        self.percent = percent
        self.order = np.argsort([len(s) for s in sets], kind="stable")
        self.sets = [sets[i] for i in self.order]
        self.sizes = np.array([len(s) for s in self.sets])
        _, place, times = np.unique(np.concatenate(self.sets), return_inverse=True, return_counts=True)
        owner = np.repeat(np.arange(len(sets)), self.sizes)
        dense = np.cumsum(times > 1) - 1
        shared = times[place] > 1
        owner, token = owner[shared], dense[place[shared]]
        bits = int(min(max(dense[-1] + 1, 1), max(1024, BITMAP_BITS // len(sets))))
        self.exact = bits > dense[-1]
        words = -(-bits // 64)
        bit = token % bits
        key = owner * words + bit // 64
        by_key = np.argsort(key, kind="stable")
        maps = np.zeros(len(sets) * words, np.uint64)
        if len(key):
            key, value = key[by_key], np.uint64(1) << (bit[by_key] % 64).astype(np.uint64)
            heads = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
            maps[key[heads]] = np.bitwise_or.reduceat(value, heads)
        self.maps = maps.reshape(len(sets), words)
        self.hidden = np.bincount(owner, minlength=len(sets)) - np.bitwise_count(self.maps).sum(axis=1, dtype=np.int64)
        self.part = np.arange(len(sets))  # the connected part that each set is in so far
        self.levels = [self.joined(self.maps, self.sizes, self.sizes, self.hidden, LEAF)]
        while len(self.levels[-1][0]) > 1:
            self.levels.append(self.joined(*self.levels[-1], FANOUT))

    @staticmethod
    def joined(maps: np.ndarray, least: np.ndarray, most: np.ndarray, hidden: np.ndarray, each: int) -> tuple:
        heads = np.arange(0, len(maps), each)
        return (np.bitwise_or.reduceat(maps, heads, axis=0), np.minimum.reduceat(least, heads),
                np.maximum.reduceat(most, heads), np.maximum.reduceat(hidden, heads))

    def find(self) -> np.ndarray:
        """A number for each of the given sets, equal for those that similar pairs connect."""
        self.compare(len(self.levels) - 1, 0, 0)
        found = np.empty_like(self.part)
        found[self.order] = self.part
        return found

    def members(self, level: int, node: int) -> slice:
        width = LEAF * FANOUT**level
        return slice(node * width, min((node + 1) * width, len(self.sets)))

    def compare(self, level: int, a: int, b: int) -> None:
        if a != b:
            maps, least, most, hidden = self.levels[level]
            overlap = min(int(np.bitwise_count(maps[a] & maps[b]).sum()) + min(hidden[a], hidden[b]), most[a], most[b])
            if (100 + self.percent) * overlap < self.percent * (least[a] + least[b]):
                return
            part = self.part[self.members(level, a)]
            if (part == part[0]).all() and (self.part[self.members(level, b)] == part[0]).all():
                return
        if not level:
            self.compare_sets(self.members(0, a), self.members(0, b))
            return
        below = len(self.levels[level - 1][0])
        children = [range(x * FANOUT, min((x + 1) * FANOUT, below)) for x in (a, b)]
        if a == b:
            for x in children[0]:
                self.compare(level - 1, x, x)
        for x in children[0]:
            for y in children[1]:
                if a != b or x < y:
                    self.compare(level - 1, x, y)

    def compare_sets(self, a: slice, b: slice) -> None:
        overlap = np.bitwise_count(self.maps[a, None] & self.maps[None, b]).sum(axis=2, dtype=np.int64)
        hidden = np.minimum(self.hidden[a, None], self.hidden[None, b])
        needed = self.percent * (self.sizes[a, None] + self.sizes[None, b])
        possible = (100 + self.percent) * (overlap + hidden) >= needed
        if a == b:
            possible = np.triu(possible, 1)
        while True:
            possible &= self.part[a, None] != self.part[None, b]
            open_pairs = np.flatnonzero(possible)
            if not len(open_pairs):
                return
            for pair in open_pairs:
                i, j = np.unravel_index(pair, possible.shape)
                possible[i, j] = False
                x, y = a.start + i, b.start + j
                common = overlap[i, j]
                if not self.exact:
                    common = len(np.intersect1d(self.sets[x], self.sets[y], assume_unique=True))
                if (100 + self.percent) * common >= needed[i, j]:
                    self.part[self.part == self.part[y]] = self.part[x]
                    break
