"""Gradient-boosted trees over binned features, as flat arrays for vectorised scoring."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Boosted:
    """Complete trees of one depth. Row t of each array is tree t, its nodes numbered from the root down, level by level."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of features."""
        total, every = np.full(len(rows), self.base), np.arange(len(rows))
        inner = self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            at = np.zeros(len(rows), np.int64)
            while inner and len(at) and at[0] < inner:
                at = 2 * at + 1 + (rows[every, feature[at]] > threshold[at])
            total += leaf[at - inner]
        return 1 / (1 + np.exp(-total))


def bin_edges(rows: np.ndarray, bins: int) -> list[np.ndarray]:
    """For each feature, at most ``bins`` - 1 thresholds at its quantiles."""
    steps = np.linspace(0, 1, bins + 1)[1:-1]
    return [np.unique(np.quantile(column, steps, method="lower")) for column in rows.T]


def fit(
    rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, bins: int = 64, ridge: float = 1.0
) -> Boosted:
    """Trees that minimise the logistic loss, each split chosen from histograms of gradients.

    With labels of one class only, or without rows, the scores are constant.
    """
    inner = 2**depth - 1
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    base = float(np.log(share / (1 - share)))
    if len(np.unique(labels)) < 2:
        return Boosted(base, np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, inner + 1)))
    edges = bin_edges(rows, bins)
    binned = np.stack([np.searchsorted(e, c) for e, c in zip(edges, rows.T)])
    total = np.full(len(rows), base)
    feature, threshold, leaf = np.zeros((trees, inner), int), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1))
    for t in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, bend = labels - chance, chance * (1 - chance)
        at = np.zeros(len(rows), np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            best = np.full(width, 1e-6)
            cut = np.full(width, bins)
            which = np.zeros(width, int)
            for f, column in enumerate(binned):
                cell = (at - first) * bins + column
                g = np.bincount(cell, slope, width * bins).reshape(width, bins).cumsum(axis=1)
                h = np.bincount(cell, bend, width * bins).reshape(width, bins).cumsum(axis=1)
                gain = g**2 / (h + ridge) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + ridge) - g[:, -1:] ** 2 / (h[:, -1:] + ridge)
                gain = gain[:, : len(edges[f])]
                if not gain.shape[1]:
                    continue
                top = gain.argmax(axis=1)
                better = gain[np.arange(width), top] > best
                best[better] = gain[np.arange(width), top][better]
                cut[better], which[better] = top[better], f
            feature[t, first : first + width] = which
            for node in np.flatnonzero(cut < bins):
                threshold[t, first + node] = edges[which[node]][cut[node]]
            at = 2 * at + 1 + (binned[which[at - first], np.arange(len(rows))] > cut[at - first])
        g, h = np.bincount(at - inner, slope, inner + 1), np.bincount(at - inner, bend, inner + 1)
        leaf[t] = rate * g / (h + ridge)
        total += leaf[t][at - inner]
    return Boosted(base, feature, threshold, leaf)
