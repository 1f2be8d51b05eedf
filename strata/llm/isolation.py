"""Isolation forests: how many random splits it takes until a row stands alone."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

EULER = 0.5772156649


def _further(rows: np.ndarray) -> np.ndarray:
    """Mean number of splits that part one of so many rows from the others, were they split on."""
    n = np.maximum(rows, 2).astype(float)
    return np.where(rows > 1, 2 * (np.log(n - 1) + EULER) - 2 * (n - 1) / n, 0)


@dataclass(frozen=True)
class Forest:
    """Complete trees of one depth, a row of each array being one tree, its nodes numbered level by level.

    A node has the range ``low`` to ``high`` that its training rows span in the
    feature that it splits at ``cut``, and their number ``size``.
    """

    feature: np.ndarray
    low: np.ndarray
    high: np.ndarray
    cut: np.ndarray
    size: np.ndarray

    def path_lengths(self, rows: np.ndarray) -> np.ndarray:
        """Mean number of splits over all trees until each row is alone.

        A row is alone where no more than one training row is left, or where it
        lies outside of the range that they span.
        """
        total, every = np.zeros(len(rows)), np.arange(len(rows))
        inner = self.feature.shape[1]
        depth = (inner + 1).bit_length() - 1
        for feature, low, high, cut, size in zip(self.feature, self.low, self.high, self.cut, self.size):
            at, length = np.zeros(len(rows), np.int64), np.full(len(rows), -1.0)
            for level in range(depth):
                value = rows[every, feature[at]]
                length[(length < 0) & ((value < low[at]) | (value > high[at]) | (size[at] <= 1))] = level
                at = 2 * at + 1 + (value > cut[at])
            total += np.where(length < 0, depth + _further(size[at]), length)
        return total / max(1, len(self.feature))


def fit(rows: np.ndarray, trees: int = 100, sample: int = 256, depth: int = 8, seed: int = 0) -> Forest:
    """Trees that each part their own random ``sample`` of ``rows`` by random features and cuts; without rows there are none."""
    random = np.random.default_rng(seed)
    trees, inner = trees if len(rows) else 0, 2**depth - 1
    feature = random.integers(max(1, rows.shape[1]), size=(trees, inner))
    low, high, cut = (np.zeros((trees, inner)) for _ in range(3))
    size = np.zeros((trees, 2 * inner + 1), np.int64)
    for t in range(trees):
        here = [rows[random.choice(len(rows), min(sample, len(rows)), replace=False)]]
        for node in range(inner):
            values = here[node][:, feature[t, node]]
            if len(values):
                low[t, node], high[t, node] = values.min(), values.max()
                cut[t, node] = random.uniform(low[t, node], high[t, node])
            above = values > cut[t, node]
            here += [here[node][~above], here[node][above]]
        size[t] = [len(left) for left in here]
    return Forest(feature, low, high, cut, size)
