"""Token ids of many texts, each distinct word tokenized once a process.

Words repeat, so a worker keeps the ids of every word it has met, by the
word's 64-bit hash, and copies them for later texts. The memory is bounded: it
is emptied when full.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from tally.llm.hashing import Words


class KnownIds:
    """``encode`` turns new words into ids; ``ids_of`` looks up all words of a buffer."""

    def __init__(self, encode: Callable[[list[str]], list], max_words: int = 500_000):
        self.encode, self.max_words = encode, max_words
        self._clear()

    def _clear(self) -> None:
        self.hashes = np.zeros(0, np.uint64)  # sorted
        self.start, self.count = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(1 << 16, np.int32)
        self.used = 0

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        found = self.encode(words)
        count = np.fromiter(map(len, found), np.int64, len(found))
        new = np.fromiter((i for ids in found for i in ids), np.int32, int(count.sum()))
        if self.used + len(new) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(len(self.ids) + len(new), np.int32)])
        self.ids[self.used:self.used + len(new)] = new
        at = np.searchsorted(self.hashes, hashes)
        self.start = np.insert(self.start, at, self.used + np.cumsum(count) - count)
        self.count = np.insert(self.count, at, count)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.used += len(new)

    def ids_of(self, words: Words, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all words in order, number of ids of each word)."""
        if len(self.hashes) > self.max_words:
            self._clear()
        hashes, example, which = np.unique(words.hash, return_index=True, return_inverse=True)
        at = np.searchsorted(self.hashes, hashes)
        new = np.ones(len(hashes), bool)
        inside = at < len(self.hashes)
        new[inside] = self.hashes[at[inside]] != hashes[inside]
        if new.any():
            body = memoryview(data)
            spans = zip(words.start[example[new]].tolist(), words.end[example[new]].tolist())
            self._learn(hashes[new], [str(body[a:b], "utf-8") for a, b in spans])
            at = np.searchsorted(self.hashes, hashes)
        start, count = self.start[at][which], self.count[at][which]
        before = np.cumsum(count) - count
        return self.ids[np.arange(int(count.sum())) + np.repeat(start - before, count)], count
