"""Gradient-boosted trees on binned features, in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64


@dataclass(frozen=True)
class Forest:
    """Complete binary trees of one depth, flattened into arrays.

    The children of node i are 2i+1 and 2i+2. ``feature`` and ``threshold``
    have a row for each tree and a column for each inner node; ``value`` a
    column for each leaf.
    """

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    base: float

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Walks all rows down each tree at once, one level at a time."""
        rows, total = np.arange(len(features)), np.full(len(features), self.base)
        inner = self.feature.shape[1]
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(features), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (features[rows, feature[node]] > threshold[node])
            total += value[node - inner]
        return 1 / (1 + np.exp(-total))


def train(features: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15,
          least_weight: float = 3.0, penalty: float = 1.0) -> Forest:
    """Fit log loss. Each split is the best one over histograms of gradients.

    Without rows, or with one label only, the forest gives one probability.
    """
    n, width = features.shape
    share = (labels.sum() + 0.5) / (n + 1)
    base = float(np.log(share / (1 - share)))
    inner = 2 ** depth - 1
    forest = Forest(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)), base)
    if not n or labels.min() == labels.max():
        return forest
    edges = [np.unique(np.quantile(features[:, j], np.linspace(0, 1, BINS)[1:-1])) for j in range(width)]
    binned = np.stack([np.searchsorted(e, features[:, j], side="left") for j, e in enumerate(edges)], 1)
    score = np.full(n, base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-score))
        gradient, weight = labels - p, p * (1 - p)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            first, count = 2 ** level - 1, 2 ** level
            place = node - first
            sums = np.empty((2, count, width, BINS))
            for j in range(width):
                at = place * BINS + binned[:, j]
                sums[0, :, j] = np.bincount(at, gradient, count * BINS).reshape(count, BINS)
                sums[1, :, j] = np.bincount(at, weight, count * BINS).reshape(count, BINS)
            left = sums.cumsum(3)
            right = left[..., -1:] - left
            gain = (left[0] ** 2 / (left[1] + penalty) + right[0] ** 2 / (right[1] + penalty)
                    - left[0][..., -1:] ** 2 / (left[1][..., -1:] + penalty))
            gain[(left[1] < least_weight) | (right[1] < least_weight)] = 0
            best = gain.reshape(count, -1).argmax(1)
            feature, cut = best // BINS, best % BINS
            useful = gain.reshape(count, -1)[np.arange(count), best] > 1e-9
            for i in np.flatnonzero(useful):
                forest.feature[t, first + i] = feature[i]
                forest.threshold[t, first + i] = edges[feature[i]][cut[i]]
            goes_right = useful[place] & (binned[np.arange(n), feature[place]] > cut[place])
            node = 2 * node + 1 + goes_right
        leaf = node - inner
        value = rate * np.bincount(leaf, gradient, inner + 1) / (np.bincount(leaf, weight, inner + 1) + penalty)
        forest.value[t] = value
        score += value[leaf]
    return forest
