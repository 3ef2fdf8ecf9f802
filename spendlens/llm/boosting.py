"""Gradient-boosted trees of fixed depth for a few numeric features."""

from __future__ import annotations

import numpy as np

DEPTH = 3
BINS = 32


class BoostedTrees:
    """Log-odds of label 1 as a sum of small complete trees."""

    def __init__(self, start: float, features: np.ndarray, thresholds: np.ndarray, leaves: np.ndarray):
        self.start, self.features, self.thresholds, self.leaves = start, features, thresholds, leaves

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.start)
        rows = np.arange(len(x))
        for features, thresholds, leaves in zip(self.features, self.thresholds, self.leaves, strict=True):
            node = np.zeros(len(x), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (x[rows, features[node]] > thresholds[node])
            total += leaves[node - (2**DEPTH - 1)]
        return total


def fit(x: np.ndarray, y: np.ndarray, weight: np.ndarray, trees: int = 40, rate: float = 0.3, ridge: float = 1.0) -> BoostedTrees:
    """Second-order boosting on histograms of the binned features."""
    share = np.clip((weight * y).sum() / max(weight.sum(), 1e-9), 0.01, 0.99)
    start = float(np.log(share / (1 - share)))
    inner = 2**DEPTH - 1
    all_features, all_thresholds, all_leaves = [], [], []
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) if len(c) else c for c in x.T]
    bins = np.stack([np.searchsorted(q, c, side="left") for q, c in zip(cuts, x.T, strict=True)], axis=1)
    score = np.full(len(x), start)
    for _ in range(trees if len(set(y.tolist())) == 2 else 0):
        p = 1 / (1 + np.exp(-score))
        g, h = weight * (y - p), weight * p * (1 - p)
        features, thresholds = np.zeros(inner, np.int64), np.full(inner, np.inf)
        node = np.zeros(len(x), np.int64)
        for level in range(DEPTH):
            first = 2**level - 1
            for at in range(first, 2 * first + 1):
                mine = np.flatnonzero(node == at)
                total_g, total_h = g[mine].sum(), h[mine].sum()
                best = 1e-6
                for f, q in enumerate(cuts):
                    left_g = np.cumsum(np.bincount(bins[mine, f], g[mine], len(q) + 1))[:-1]
                    left_h = np.cumsum(np.bincount(bins[mine, f], h[mine], len(q) + 1))[:-1]
                    gain = left_g**2 / (left_h + ridge) + (total_g - left_g) ** 2 / (total_h - left_h + ridge) - total_g**2 / (total_h + ridge)
                    if len(gain) and gain.max() > best:
                        best, features[at], thresholds[at] = gain.max(), f, q[gain.argmax()]
            node = 2 * node + 1 + (x[np.arange(len(x)), features[node]] > thresholds[node])
        leaf = node - inner
        leaves = rate * np.bincount(leaf, g, 2**DEPTH) / (np.bincount(leaf, h, 2**DEPTH) + ridge)
        score += leaves[leaf]
        all_features.append(features)
        all_thresholds.append(thresholds)
        all_leaves.append(leaves)
    return BoostedTrees(start, np.array(all_features), np.array(all_thresholds), np.array(all_leaves))
