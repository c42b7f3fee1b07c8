"""Gradient-boosted trees for a yes-or-no target, in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 32


@dataclass
class BoostedTrees:
    """Complete binary trees of one depth; a node sends rows with a larger bin to the right."""

    edges: np.ndarray        # bin limits for each feature
    features: np.ndarray     # tree x inner node
    limits: np.ndarray
    values: np.ndarray       # tree x leaf

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        binned = _binned(rows, self.edges)
        index, total = np.arange(len(rows)), np.zeros(len(rows))
        for features, limits, values in zip(self.features, self.limits, self.values):
            node = np.zeros(len(rows), np.int64)
            while len(node) and node[0] < len(features):
                node = 2 * node + 1 + (binned[index, features[node]] > limits[node])
            total += values[node - len(features)]
        return 1 / (1 + np.exp(-total))


def _binned(rows: np.ndarray, edges: np.ndarray) -> np.ndarray:
    return np.stack([np.searchsorted(e, column, side="left") for e, column in zip(edges, rows.T)], axis=1)


def fit(rows: np.ndarray, target: np.ndarray, trees: int = 40, depth: int = 4, rate: float = 0.35,
        penalty: float = 2.0) -> BoostedTrees:
    """Each tree fits the remaining error of those before it by second-order logistic loss."""
    edges = np.quantile(rows, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T
    for e, column in zip(edges, rows.T):  # rare flags would fall between the quantiles
        if e[0] == e[-1] and column.min() < column.max():
            e[:] = (column.min() + column.max()) / 2
    binned = _binned(rows, edges)
    width, inner = rows.shape[1], 2 ** depth - 1
    cells = binned + np.arange(width) * BINS
    total = np.zeros(len(rows))
    features, limits = np.zeros((trees, inner), np.int64), np.full((trees, inner), BINS)
    values = np.zeros((trees, inner + 1))
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, curve = target - chance, chance * (1 - chance)
        node = np.zeros(len(rows), np.int64)
        for at in range(inner):
            own = np.flatnonzero(node == at)
            if len(own) > 1:
                flat = cells[own].ravel()
                g, h = (np.bincount(flat, np.repeat(x[own], width), width * BINS).reshape(width, BINS).cumsum(axis=1)
                        for x in (slope, curve))
                all_g, all_h = g[:, -1:], h[:, -1:]
                gain = g ** 2 / (h + penalty) + (all_g - g) ** 2 / (all_h - h + penalty) - all_g ** 2 / (all_h + penalty)
                best = np.unravel_index(np.argmax(gain), gain.shape)
                if gain[best] > 1e-6:
                    features[tree, at], limits[tree, at] = best
            node[own] = 2 * at + 1 + (binned[own, features[tree, at]] > limits[tree, at])
        leaf = node - inner
        values[tree] = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + penalty)
        total += values[tree][leaf]
    return BoostedTrees(edges, features, limits, values)
