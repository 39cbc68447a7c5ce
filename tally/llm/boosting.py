"""Gradient-boosted decision trees on small tables of integer features.

The training table is a bounded sample; the trees are a few kilobytes, go to
every task with its code, and score arrays of any length.
"""

from __future__ import annotations

import numpy as np

Tree = tuple[np.ndarray, np.ndarray, np.ndarray]


def _grow(x: np.ndarray, gradient: np.ndarray, weight: np.ndarray, depth: int, bins: int) -> Tree:
    """A complete binary tree in heap order: feature, threshold (left when <=), value."""
    feature = np.zeros(2 ** depth - 1, np.int64)
    threshold = np.full(2 ** depth - 1, bins, np.int64)
    node = np.zeros(len(x), np.int64)
    for level in range(depth):
        first, width = 2 ** level - 1, 2 ** level
        best = np.full(width, 1e-9)
        for f in range(x.shape[1]):
            cell = (node - first) * bins + x[:, f]
            g = np.bincount(cell, gradient, width * bins).reshape(width, bins).cumsum(1)
            h = np.bincount(cell, weight, width * bins).reshape(width, bins).cumsum(1)
            total_g, total_h = g[:, -1:], h[:, -1:]
            gain = (g ** 2 / (h + 1) + (total_g - g) ** 2 / (total_h - h + 1)
                    - total_g ** 2 / (total_h + 1))
            cut = gain.argmax(1)
            value = gain[np.arange(width), cut]
            better = value > best
            best[better] = value[better]
            feature[first:first + width][better] = f
            threshold[first:first + width][better] = cut[better]
        node = 2 * node + 1 + (x[np.arange(len(x)), feature[node]] > threshold[node])
    leaf = node - (2 ** depth - 1)
    size = 2 ** depth
    return feature, threshold, np.bincount(leaf, gradient, size) / (np.bincount(leaf, weight, size) + 1)


class BoostedTrees:
    """Binary classifier with logistic loss; features are integers from 0 to ``bins - 1``."""

    def __init__(self, x: np.ndarray, y: np.ndarray, rounds: int = 40, depth: int = 3,
                 rate: float = 0.3, bins: int = 32):
        self.bins, self.depth, self.rate, self.trees = bins, depth, rate, []
        share = min(max(float(y.mean()), 1e-3), 1 - 1e-3)
        self.start = float(np.log(share / (1 - share)))
        x = np.clip(x, 0, bins - 1)
        score = np.full(len(x), self.start)
        for _ in range(rounds):
            p = 1 / (1 + np.exp(-score))
            self.trees.append(_grow(x, y - p, p * (1 - p), depth, bins))
            score += rate * self._apply(self.trees[-1], x)

    def _apply(self, tree: Tree, x: np.ndarray) -> np.ndarray:
        feature, threshold, value = tree
        node = np.zeros(len(x), np.int64)
        for _ in range(self.depth):
            node = 2 * node + 1 + (x[np.arange(len(x)), feature[node]] > threshold[node])
        return value[node - (2 ** self.depth - 1)]

    def probability(self, x: np.ndarray) -> np.ndarray:
        x = np.clip(x, 0, self.bins - 1)
        score = self.start + self.rate * sum(self._apply(t, x) for t in self.trees)
        return 1 / (1 + np.exp(-score))
