"""Histogram gradient-boosted trees for a yes-or-no label, held as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    """Complete binary trees, one per row. The children of node ``k`` are ``2k + 1`` (value up to the cut) and ``2k + 2``."""

    start: float
    feature: np.ndarray
    cut: np.ndarray
    leaf: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of ``x``."""
        total, rows = np.full(len(x), self.start), np.arange(len(x))
        for feature, cut, leaf in zip(self.feature, self.cut, self.leaf):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < len(feature):
                node = 2 * node + 1 + (x[rows, feature[node]] > cut[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit_boosted_trees(
    x: np.ndarray, y: np.ndarray, n_trees: int = 80, depth: int = 4, rate: float = 0.15, n_bins: int = 64, l2: float = 1.0, min_weight: float = 2.0
) -> BoostedTrees:
    """Fit on rows ``x`` with labels ``y`` of 0 and 1. Without rows, every score is 0.5."""
    n, width = x.shape
    inner = 2**depth - 1
    share = (y.sum() + 1) / (n + 2)
    start = float(np.log(share / (1 - share)))
    cuts = [np.unique(np.quantile(x[:, k], np.linspace(0, 1, n_bins + 1)[1:-1])) if n else np.zeros(1) for k in range(width)]
    bins = np.column_stack([np.searchsorted(c, x[:, k]) for k, c in enumerate(cuts)]) if n else np.zeros((0, width), np.int64)
    total = np.full(n, start)
    trees = []
    for _ in range(n_trees if n else 0):
        p = 1 / (1 + np.exp(-total))
        gradient, weight = y - p, p * (1 - p)
        feature, cut, node = np.zeros(inner, np.int64), np.full(inner, np.inf), np.zeros(n, np.int64)
        for level in range(depth):
            first, n_nodes = 2**level - 1, 2**level
            best = np.full(n_nodes, 1e-6)
            where = (node - first) * n_bins
            splits = np.full((n_nodes, 2), -1)
            for k in range(width):
                g, h = (np.bincount(where + bins[:, k], v, n_nodes * n_bins).reshape(n_nodes, n_bins) for v in (gradient, weight))
                gl, hl = g.cumsum(1), h.cumsum(1)
                ga, ha = gl[:, -1:], hl[:, -1:]
                gain = gl**2 / (hl + l2) + (ga - gl) ** 2 / (ha - hl + l2) - ga**2 / (ha + l2)
                gain[(hl < min_weight) | (ha - hl < min_weight)] = 0
                at = gain.argmax(1)
                better = gain[np.arange(n_nodes), at] > best
                best[better], splits[better] = gain[np.arange(n_nodes), at][better], np.column_stack([np.full(n_nodes, k), at])[better]
            for j in np.flatnonzero(splits[:, 0] >= 0):
                k, at = splits[j]
                feature[first + j], cut[first + j] = k, cuts[k][at]
            node = 2 * node + 1 + (x[np.arange(n), feature[node]] > cut[node])
        leaves = node - inner
        g, h = (np.bincount(leaves, v, inner + 1) for v in (gradient, weight))
        leaf = rate * g / (h + l2)
        total += leaf[leaves]
        trees.append((feature, cut, leaf))
    if not trees:
        trees = [(np.zeros(inner, np.int64), np.full(inner, np.inf), np.zeros(inner + 1))]
    return BoostedTrees(start, *map(np.array, zip(*trees)))
