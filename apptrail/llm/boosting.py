"""Gradient-boosted decision trees for two classes, small enough to train on one machine."""

from __future__ import annotations

import numpy as np


class BoostedTrees:
    """Trees of equal depth, each fitted to what the ones before it leave unexplained."""

    def __init__(self, rounds: int = 60, depth: int = 4, rate: float = 0.3, bins: int = 32):
        self.rounds, self.depth, self.rate, self.bins = rounds, depth, rate, bins
        self.trees: list[tuple[list[np.ndarray], list[np.ndarray], np.ndarray]] = []

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        cuts = [np.unique(np.quantile(column, np.linspace(0, 1, self.bins + 1)[1:-1])) for column in x.T]
        binned = np.stack([np.searchsorted(c, column) for c, column in zip(cuts, x.T)], axis=1)
        total = np.zeros(len(y))
        for _ in range(self.rounds):
            p = 1 / (1 + np.exp(-total))
            slope, curve, node = p - y, p * (1 - p), np.zeros(len(y), np.int64)
            features, limits = [], []
            for level in range(self.depth):
                feature, cut = self.best_splits(binned, slope, curve, node, 1 << level)
                features.append(feature)
                limits.append(np.array([cuts[f][c] if c < len(cuts[f]) else np.inf for f, c in zip(feature, cut)]))
                node = 2 * node + (binned[np.arange(len(y)), feature[node]] > cut[node])
            leaves = 1 << self.depth
            values = -self.rate * np.bincount(node, slope, leaves) / (np.bincount(node, curve, leaves) + 1)
            self.trees.append((features, limits, values))
            total += values[node]
        return self

    def best_splits(self, binned, slope, curve, node, nodes) -> tuple[np.ndarray, np.ndarray]:
        best, feature, cut = np.full(nodes, -np.inf), np.zeros(nodes, np.int64), np.full(nodes, self.bins)
        for f in range(binned.shape[1]):
            at = node * self.bins + binned[:, f]
            left_slope = np.bincount(at, slope, nodes * self.bins).reshape(nodes, -1).cumsum(axis=1)
            left_curve = np.bincount(at, curve, nodes * self.bins).reshape(nodes, -1).cumsum(axis=1)
            right_slope, right_curve = left_slope[:, -1:] - left_slope, left_curve[:, -1:] - left_curve
            gain = left_slope**2 / (left_curve + 1) + right_slope**2 / (right_curve + 1)
            top = gain.argmax(axis=1)
            better = gain[np.arange(nodes), top] > best + 1e-12
            best[better], feature[better], cut[better] = gain[np.arange(nodes), top][better], f, top[better]
        return feature, cut

    def predict(self, x: np.ndarray) -> np.ndarray:
        """The probability of class 1 for each row."""
        total, rows = np.zeros(len(x)), np.arange(len(x))
        for features, limits, values in self.trees:
            node = np.zeros(len(x), np.int64)
            for feature, limit in zip(features, limits):
                node = 2 * node + (x[rows, feature[node]] > limit[node])
            total += values[node]
        return 1 / (1 + np.exp(-total))
