"""Hashes of the words, passages and word shingles of many texts at once.

A word's hash is a polynomial over its bytes modulo 2**64. Prefix sums over
the whole buffer give every word's value without a Python loop: the sum
between two positions, divided by the base to the first position, no longer
depends on where the word stands. A final mixing step spreads the bits.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

BASE = 0x9E3779B97F4A7C15 | 1
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


@lru_cache(maxsize=1)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    with np.errstate(over="ignore"):
        steps = np.full(length, BASE, np.uint64)
        back = np.full(length, pow(BASE, -1, 1 << 64), np.uint64)
        steps[0] = back[0] = 1
        return np.cumprod(steps), np.cumprod(back)


def powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = _powers(((length >> 20) + 1) << 20)
    return up[:length], down[:length]


def byte_codes(fold_case: bool) -> np.ndarray:
    codes = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
    if fold_case:
        codes[ord("A"):ord("Z") + 1] = codes[ord("a"):ord("z") + 1]
    return codes


FOLDED, EXACT = byte_codes(True), byte_codes(False)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Words:
    """Where the words of a buffer of texts start and end, and their hashes.

    ``first[i]:first[i + 1]`` are the words of text i. Words are separated by
    ASCII white space and by the ends of texts. With ``cuts``, a word also
    ends before every position that it marks.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, fold_case: bool = True,
                 space: np.ndarray = SPACE, cuts: np.ndarray | None = None):
        solid = ~space[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        if cuts is not None:
            edge[:-1] |= cuts
        before, after = edge[:-1].copy(), edge[1:].copy()
        before[1:] |= ~solid[:-1]
        after[:-1] |= ~solid[1:]
        self.start = np.flatnonzero(solid & before)
        self.end = np.flatnonzero(solid & after) + 1
        self.first = np.searchsorted(self.start, offsets)
        up, self._down = powers(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((FOLDED if fold_case else EXACT)[data] * up[:-1], out=self._sums[1:])
        self.hash = self.span(self.start, self.end)

    def span(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the bytes between the given positions."""
        return mix((self._sums[end] - self._sums[start]) * self._down[start])


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, first): the ``width``-word shingles of each text, repeats included.

    A text of fewer words has one shingle of all of them; one without words has none.
    """
    n = np.diff(words.first)
    count = np.where(n >= width, n - width + 1, np.minimum(n, 1))
    first = np.concatenate([[0], np.cumsum(count)])
    at = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], count)
    end = np.repeat(words.first[1:], count)
    total = np.zeros(len(at), np.uint64)
    padded = np.concatenate([words.hash, np.zeros(width, np.uint64)])
    for k in range(width):
        factor = np.uint64(pow(BASE, k + 1, 1 << 64))
        total += np.where(at + k < end, padded[at + k], np.uint64(0)) * factor
    return mix(total), first


def minhashes(values: np.ndarray, first: np.ndarray, count: int) -> np.ndarray:
    """``count`` 32-bit minimum hashes for each non-empty row of a ragged array."""
    rng = np.random.default_rng(11)
    factor = rng.integers(1, 1 << 63, count, dtype=np.uint64) | np.uint64(1)
    shift = rng.integers(0, 1 << 63, count, dtype=np.uint64)
    starts = first[:-1][np.diff(first) > 0]
    out = np.empty((len(starts), count), np.uint32)
    if len(starts):
        for k in range(count):
            out[:, k] = np.minimum.reduceat(values * factor[k] + shift[k], starts) >> np.uint64(32)
    return out
