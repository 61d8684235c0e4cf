"""Gradient-boosted regression trees for two classes, and isotonic calibration of their scores."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    """Complete binary trees of one depth. Node ``k`` has the children ``2k + 1`` and ``2k + 2``; a
    row goes left if its feature is at most the node's threshold."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    start: float

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 3,
            rate: float = 0.1, bins: int = 32, ridge: float = 1.0) -> BoostedTrees:
        """Newton boosting of the logistic loss, with splits at quantiles of each feature."""
        rows, width = x.shape
        edges = [np.unique(np.quantile(x[:, j], np.linspace(0, 1, bins + 1)[1:-1]))
                 for j in range(width)]
        binned = np.stack([np.searchsorted(e, x[:, j]) for j, e in enumerate(edges)], axis=1)
        flat = binned + np.arange(width) * bins
        inner, leaves = 2**depth - 1, 2**depth
        feature = np.zeros((trees, inner), dtype=np.int64)
        threshold = np.full((trees, inner), np.inf)
        leaf = np.zeros((trees, leaves))
        rate_of_ones = np.clip(y.mean(), 1e-6, 1 - 1e-6)
        start = float(np.log(rate_of_ones / (1 - rate_of_ones)))
        score = np.full(rows, start)
        for t in range(trees):
            p = 1 / (1 + np.exp(-score))
            slope, bend = y - p, np.maximum(p * (1 - p), 1e-9)
            node = np.zeros(rows, dtype=np.int64)
            for k in range(inner):
                here = np.flatnonzero(node == k)
                right = np.zeros(len(here), dtype=bool)
                if len(here):
                    cells = flat[here].ravel()
                    g, h = (np.bincount(cells, np.repeat(v[here], width), width * bins)
                            .reshape(width, bins).cumsum(axis=1) for v in (slope, bend))
                    total_g, total_h = g[0, -1], h[0, -1]
                    gain = (g**2 / (h + ridge) + (total_g - g)**2 / (total_h - h + ridge)
                            - total_g**2 / (total_h + ridge))
                    gain[(h < 1) | (total_h - h < 1)] = 0
                    j, b = np.unravel_index(np.argmax(gain), gain.shape)
                    if gain[j, b] > 1e-6 and b < len(edges[j]):
                        feature[t, k], threshold[t, k] = j, edges[j][b]
                        right = x[here, j] > edges[j][b]
                node[here] = 2 * k + 1 + right
            node -= inner
            g, h = np.bincount(node, slope, leaves), np.bincount(node, bend, leaves)
            leaf[t] = rate * g / (h + ridge)
            score += leaf[t][node]
        return cls(feature, threshold, leaf, start)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of class 1 for every row."""
        total = np.full(len(x), self.start)
        every = np.arange(len(x))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(x), dtype=np.int64)
            while len(x) and node[0] < len(feature):
                node = 2 * node + 1 + (x[every, feature[node]] > threshold[node])
            total += leaf[node - len(feature)]
        return total


@dataclass
class IsotonicCalibration:
    """Non-decreasing step function from scores to rates of class 1, joined by lines."""

    score: np.ndarray
    rate: np.ndarray

    @classmethod
    def fit(cls, score: np.ndarray, y: np.ndarray) -> IsotonicCalibration:
        """Pool neighbouring scores until their rates rise."""
        if not len(score):
            return cls(np.array([0.0]), np.array([0.5]))
        order = np.argsort(score, kind="stable")
        sums: list[list[float]] = []
        for s, v in zip(score[order], y[order].astype(float)):
            sums.append([v, 1.0, s])
            while len(sums) > 1 and sums[-2][0] * sums[-1][1] >= sums[-1][0] * sums[-2][1]:
                v2, n2, s2 = sums.pop()
                last = sums[-1]
                last[2] = (last[2] * last[1] + s2 * n2) / (last[1] + n2)
                last[0] += v2
                last[1] += n2
        ones, n, at = (np.array(c) for c in zip(*sums))
        return cls(at, ones / n)

    def __call__(self, score: np.ndarray) -> np.ndarray:
        return np.interp(score, self.score, self.rate)
