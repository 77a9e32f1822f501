"""Training rows that fit into the memory of one task."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


class LocalRows:
    """Rows in memory, for the same trainers that work on distributed blocks."""

    def __init__(self, x: np.ndarray, y: np.ndarray):
        self.x, self.y, self.n_rows = x, y, len(y)

    def _terms(self, weights: Sequence[float]) -> tuple[float, np.ndarray, np.ndarray]:
        with np.errstate(over="ignore", invalid="ignore"):
            m = self.x @ np.asarray(weights, np.float64)
            e = np.exp(-np.abs(m))
            p = np.where(m >= 0, 1.0, e) / (1.0 + e)
            return float(np.sum(np.maximum(m, 0.0) + np.log1p(e) - self.y * m)), self.x.T @ (p - self.y), p

    def loss_and_gradient(self, weights: Sequence[float]) -> tuple[int, float, np.ndarray]:
        loss, gradient, _ = self._terms(weights)
        return self.n_rows, loss, gradient

    def newton_terms(self, weights: Sequence[float]) -> tuple[int, float, np.ndarray, np.ndarray]:
        loss, gradient, p = self._terms(weights)
        return self.n_rows, loss, gradient, (self.x * (p * (1.0 - p))[:, None]).T @ self.x
