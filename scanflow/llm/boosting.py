"""Gradient-boosted trees for yes-or-no questions, in numpy.

All nodes of one tree level ask the same question, so a tree is a short list of questions and a table
with a value for each combination of answers.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    features: np.ndarray    # (trees, depth)
    thresholds: np.ndarray  # (trees, depth)
    values: np.ndarray      # (trees, 2 ** depth)
    intercept: float

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """Log-odds of yes for every row."""
        total = np.full(len(rows), self.intercept)
        for features, thresholds, values in zip(self.features, self.thresholds, self.values):
            total += values[(rows[:, features] > thresholds) @ (1 << np.arange(len(features)))]
        return total


def fit_trees(rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, bins: int = 24,
              rate: float = 0.25) -> BoostedTrees:
    """Fit trees to 0/1 ``labels``; thresholds are quantiles of each feature."""
    borders = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[:-1])) for column in rows.T]
    binned = [np.searchsorted(b, column, side="left") for b, column in zip(borders, rows.T)]
    share = np.clip(labels.mean(), 0.01, 0.99)
    margin = np.full(len(rows), np.log(share / (1 - share)))
    model = BoostedTrees(np.zeros((trees, depth), int), np.zeros((trees, depth)), np.zeros((trees, 1 << depth)), margin[0])
    for tree in range(trees):
        p = 1 / (1 + np.exp(-margin))
        gradient, weight = labels - p, p * (1 - p)
        leaf = np.zeros(len(rows), dtype=int)
        for level in range(depth):
            best = (-1.0, 0, 0)
            for feature, column in enumerate(binned):
                width = len(borders[feature]) + 1
                g, w = (np.bincount(leaf * width + column, s, (1 << level) * width).reshape(-1, width).cumsum(1)
                        for s in (gradient, weight))
                gains = (g ** 2 / (w + 1) + (g[:, -1:] - g) ** 2 / (w[:, -1:] - w + 1)).sum(0)[:-1]
                if len(gains) and gains.max() > best[0]:
                    best = (gains.max(), feature, int(gains.argmax()))
            _, feature, cut = best
            model.features[tree, level], model.thresholds[tree, level] = feature, borders[feature][cut]
            leaf += (binned[feature] > cut).astype(int) << level
        size = 1 << depth
        model.values[tree] = rate * np.bincount(leaf, gradient, size) / (np.bincount(leaf, weight, size) + 1)
        margin += model.values[tree][leaf]
    return model
