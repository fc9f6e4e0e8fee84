"""Gradient-boosted trees for yes-or-no questions over binned features."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Trees(NamedTuple):
    """Complete binary trees of one depth: split feature and bin of each inner node, value of each leaf."""

    start: float
    features: np.ndarray
    bins: np.ndarray
    values: np.ndarray

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        """The log-odds of "yes" for each row of binned features."""
        out = np.full(len(x), self.start)
        rows = np.arange(len(x))
        inner = self.features.shape[1]
        for feature, split, value in zip(self.features, self.bins, self.values, strict=True):
            node = np.zeros(len(x), dtype=np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > split[node])
            out += value[node - inner]
        return out


def fit_trees(x: np.ndarray, yes: np.ndarray, trees: int = 50, depth: int = 4, rate: float = 0.25, ridge: float = 2.0) -> Trees:
    """Fit trees to binned features (small integers) by Newton steps on the logistic loss."""
    n, width = x.shape
    bins = int(x.max()) + 1
    start = float(np.log((yes.sum() + 1) / ((~yes).sum() + 1)))
    inner = 2**depth - 1
    out = Trees(start, np.zeros((trees, inner), np.int64), np.zeros((trees, inner), np.int64), np.zeros((trees, inner + 1)))
    odds = np.full(n, start)
    gain = lambda g, h: g * g / (h + ridge)
    for t in range(trees):
        p = 1 / (1 + np.exp(-odds))
        slope, curve = yes - p, p * (1 - p)
        node = np.zeros(n, dtype=np.int64)
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            place = (node - first) * bins
            sums = np.stack([[np.bincount(place + x[:, f], w, count * bins) for f in range(width)] for w in (slope, curve)])
            left = sums.reshape(2, width, count, bins).cumsum(axis=3)
            every = left[..., -1:]
            better = (gain(*left) + gain(*(every - left)) - gain(*every)).transpose(1, 0, 2).reshape(count, -1)
            best = better.argmax(axis=1)
            out.features[t, first : first + count], out.bins[t, first : first + count] = np.divmod(best, bins)
            node = 2 * node + 1 + (x[np.arange(n), out.features[t, node]] > out.bins[t, node])
        leaf = node - inner
        out.values[t] = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + ridge)
        odds += out.values[t, leaf]
    return out
