"""Gradient-boosted decision trees for yes-or-no questions, trained in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

DEPTH = 3
BINS = 16


@dataclass(frozen=True)
class BoostedTrees:
    """Trees of equal depth: for each inner node a feature and a limit, for each leaf a value."""

    features: np.ndarray
    limits: np.ndarray
    leaves: np.ndarray
    base: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Probability of yes for each row."""
        total = np.full(len(rows), self.base)
        every = np.arange(len(rows))
        for features, limits, leaves in zip(self.features, self.limits, self.leaves, strict=True):
            node = np.zeros(len(rows), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (rows[every, features[node]] > limits[node])
            total += leaves[node - (2**DEPTH - 1)]
        return 1 / (1 + np.exp(-total))


def train_trees(rows: np.ndarray, answers: np.ndarray, trees: int = 40, rate: float = 0.3) -> BoostedTrees:
    """Fit trees to the logistic loss, each split chosen among the features' quantiles."""
    limits = np.quantile(rows, np.linspace(0, 1, BINS + 1)[:-1], axis=0)
    above = rows[None] > limits[:, None]
    base = float(np.log((answers.mean() + 1e-3) / (1 - answers.mean() + 1e-3)))
    total = np.full(len(rows), base)
    inner = 2**DEPTH - 1
    made = []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, curve = answers - p, p * (1 - p) + 1e-6
        node = np.zeros(len(rows), np.int64)
        features, chosen = np.zeros(inner, np.int64), np.full(inner, np.inf)
        for at in range(inner):
            here = node == at
            side = above[:, here]
            gain = lambda s, c: s**2 / (c + 1.0)
            right, weight = np.einsum("bif,i->bf", side, slope[here]), np.einsum("bif,i->bf", side, curve[here])
            value = gain(right, weight) + gain(slope[here].sum() - right, curve[here].sum() - weight)
            best = np.unravel_index(value.argmax(), value.shape)
            features[at], chosen[at] = best[1], limits[best]
            node[here] = 2 * at + 1 + side[best[0], :, best[1]]
        leaf = node - inner
        leaves = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + 1.0)
        total += leaves[leaf]
        made.append((features, chosen, leaves))
    return BoostedTrees(*map(np.stack, zip(*made, strict=True)), base)
