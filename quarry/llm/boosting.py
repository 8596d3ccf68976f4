"""Gradient boosting of shallow decision trees for a yes-or-no target, with calibrated probabilities."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


@dataclass
class BoostedTrees:
    """Complete binary trees: node ``i`` goes on to ``2i + 1``, or to ``2i + 2`` if its feature exceeds its limit."""

    depth: int = 3
    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=list)
    scale: float = 1.0
    shift: float = 0.0

    def _leaf(self, x: np.ndarray, feature: np.ndarray, limit: np.ndarray) -> np.ndarray:
        node = np.zeros(len(x), np.int64)
        for _ in range(self.depth):
            node = 2 * node + 1 + (x[np.arange(len(x)), feature[node]] > limit[node])
        return node - len(feature)

    def margin(self, x: np.ndarray) -> np.ndarray:
        return sum((leaf[self._leaf(x, feature, limit)] for feature, limit, leaf in self.trees), np.zeros(len(x)))

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.scale * self.margin(x) + self.shift)))

    def fit(self, x: np.ndarray, y: np.ndarray, rounds: int = 40, rate: float = 0.3) -> BoostedTrees:
        """Fit on three quarters of the rows, and the calibration (a logistic curve over the margin) on the rest."""
        apart = np.arange(len(x)) % 4 == 3
        self._grow(x[~apart], y[~apart], rounds, rate)
        margin, truth = self.margin(x[apart]), y[apart]
        for _ in range(50):  # Newton steps; the added 1e-3 keeps separable data finite
            p = 1 / (1 + np.exp(-(self.scale * margin + self.shift)))
            w = p * (1 - p)
            grad = np.array([((p - truth) * margin).sum() + 1e-3 * (self.scale - 1), (p - truth).sum() + 1e-3 * self.shift])
            hess = np.array([[(w * margin * margin).sum(), (w * margin).sum()], [(w * margin).sum(), w.sum()]]) + np.eye(2)
            self.scale, self.shift = np.array([self.scale, self.shift]) - np.linalg.solve(hess, grad)
        return self

    def _grow(self, x: np.ndarray, y: np.ndarray, rounds: int, rate: float) -> None:
        limits = [np.unique(np.quantile(c, np.linspace(0, 1, 17)[:-1], method="lower")) for c in x.T]
        inner = 2**self.depth - 1
        for _ in range(rounds):
            p = 1 / (1 + np.exp(-self.margin(x)))
            grad, hess = y - p, p * (1 - p)
            feature, limit, node = np.zeros(inner, np.int64), np.full(inner, np.inf), np.zeros(len(x), np.int64)
            for i in range(inner):
                rows = node == i
                g, h = grad[rows], hess[rows]
                best = g.sum() ** 2 / (h.sum() + 1) + 1e-6
                for f, cuts in enumerate(limits):
                    for cut in cuts:
                        right = x[rows, f] > cut
                        gain = g[right].sum() ** 2 / (h[right].sum() + 1) + g[~right].sum() ** 2 / (h[~right].sum() + 1)
                        if gain > best:
                            best, feature[i], limit[i] = gain, f, cut
                node[rows] = 2 * i + 1 + (x[rows, feature[i]] > limit[i])
            leaf = node - inner
            sums = lambda v: np.bincount(leaf, v, inner + 1)
            self.trees.append((feature, limit, rate * sums(grad) / (sums(hess) + 1)))
