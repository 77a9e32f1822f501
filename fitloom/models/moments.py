"""Second moments of features and label, and ridge regression solved from them.

Moments of disjoint sets of rows add up, so a model for every union of such
sets (all rows but one fold, say) costs no further pass over the data.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Moments:
    """Number of rows, means, and scatter about the means; the label comes last."""

    n: int
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, x: np.ndarray, y: np.ndarray) -> Moments:
        z = np.column_stack([x, y])
        mean = z.mean(0) if len(z) else np.zeros(z.shape[1])
        return cls(len(z), mean, (z - mean).T @ (z - mean))

    def __add__(self, other: Moments) -> Moments:
        n = self.n + other.n
        if not self.n or not other.n:
            return self if self.n else other
        apart = other.mean - self.mean
        return Moments(n, self.mean + apart * (other.n / n),
                       self.scatter + other.scatter + np.outer(apart, apart) * (self.n * other.n / n))


def solve_ridge(m: Moments, reg: float = 0.4) -> tuple[np.ndarray, float, float | None]:
    """Weights, intercept and R squared over the rows of ``m``.

    With population moments the weights solve ``(Cov(x) + D) w = Cov(x, y)``,
    ``D = diag(reg * Var(x_j) / sd(y))``.  A constant feature weighs 0; a
    constant label gives weights of 0, that label as intercept and no R squared.
    """
    cov = m.scatter / m.n
    spread, sd = np.sqrt(np.diag(cov)[:-1]), float(np.sqrt(cov[-1, -1]))
    # A constant's scatter may be off zero by rounding.
    varies = spread > 1e-12 * np.maximum(np.abs(m.mean[:-1]), 1e-300)
    w = np.zeros(len(spread))
    if sd <= 1e-12 * abs(m.mean[-1]) or sd == 0:
        return w, float(m.mean[-1]), None
    s = spread[varies]
    xx, xy = cov[:-1, :-1][np.ix_(varies, varies)] / np.outer(s, s), cov[:-1, -1][varies] / s
    scaled = np.linalg.solve(xx + reg / sd * np.eye(len(s)), xy) if len(s) else s
    w[varies] = scaled / s
    left = cov[-1, -1] - 2 * scaled @ xy + scaled @ xx @ scaled
    return w, float(m.mean[-1] - w @ m.mean[:-1]), float(1 - left / cov[-1, -1])
