"""Linear models over very many features, without a matrix of features by features.

Both solvers keep a few vectors on the driver and read the cached blocks once
per step.  Features are scaled to equal length first, so that their units do not
slow the search down.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Sequence

import numpy as np

from fitloom.models.blocks import FeatureBlocks
from fitloom.models.linear import LinearModel


def _inverse_root(squares: np.ndarray) -> np.ndarray:
    """``1 / sqrt``, and 1 for features that are zero everywhere."""
    return 1.0 / np.sqrt(np.where(squares > 0, squares, 1.0))


def _direction(g: np.ndarray, steps: Sequence[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The gradient times the inverse Hessian that the last steps and gradient changes imply."""
    q, factors = g.copy(), []
    for moved, changed in reversed(steps):
        a = (moved @ q) / (moved @ changed)
        q -= a * changed
        factors.append(a)
    if steps:
        moved, changed = steps[-1]
        q *= (moved @ changed) / (changed @ changed)
    for (moved, changed), a in zip(steps, reversed(factors), strict=True):
        q += (a - (changed @ q) / (moved @ changed)) * moved
    return q


def limited_memory(rows: FeatureBlocks, algorithm: str, max_iter: int = 1000, tol: float = 1e-8, memory: int = 50) -> LinearModel:
    """Unpenalized logistic regression without intercept by L-BFGS.

    Stops when the gradient is ``tol`` times the first one, or no step lowers the loss any more.
    """
    if rows.n_rows == 0:
        raise ValueError("no training rows")
    scale = _inverse_root(rows.total(lambda x, y: (x * x).sum(axis=0)))
    u = np.zeros(rows.width)
    n, loss, g = rows.loss_and_gradient(u)
    g *= scale
    first, steps, history = float(np.linalg.norm(g)), deque(maxlen=memory), [loss]
    while len(history) <= max_iter and float(np.linalg.norm(g)) > tol * first:
        down = _direction(g, steps)
        t = 1.0 if steps else 2.0 / max(first, 1.0)
        while True:
            tried = u - t * down
            _, new_loss, new_g = rows.loss_and_gradient(scale * tried)
            if new_loss <= loss - 1e-4 * t * float(g @ down) or t < 1e-10:
                break
            t /= 2.0
        if not new_loss < loss:
            break
        new_g *= scale
        moved, changed = tried - u, new_g - g
        if moved @ changed > 1e-14 * (changed @ changed):
            steps.append((moved, changed))
        u, loss, g = tried, new_loss, new_g
        history.append(loss)
    return LinearModel(algorithm=algorithm, features=rows.features, weights=(scale * u).tolist(), n_train=n, loss_history=history)


def conjugate_gradients(rows: FeatureBlocks, algorithm: str, reg: float, max_iter: int = 1000, tol: float = 1e-10) -> LinearModel:
    """Ridge regression with intercept: solves ``(Cov(x) + D) w = Cov(x, y)`` without forming ``Cov(x)``.

    ``D = diag(reg * Var(x_j) / sd(y))``.  Standard errors take the inverse matrix and stay unknown.
    """
    n, d = rows.n_rows, rows.width
    if n == 0:
        raise ValueError("no training rows")
    sums = rows.total(lambda x, y: np.concatenate([x.sum(axis=0), [y.sum()]]))
    mean, mean_y = sums[:d] / n, sums[d] / n
    # Centred first: differences of large sums of squares would lose their digits.
    sums = rows.total(lambda x, y: np.concatenate(
        [((x - mean) ** 2).sum(axis=0), (x - mean).T @ (y - mean_y), [((y - mean_y) ** 2).sum()]])) / n
    variance, with_y, variance_y = sums[:d], sums[d:-1], float(sums[-1])
    penalty = reg * variance / np.sqrt(variance_y) if variance_y > 0 else np.zeros(d)
    scale = _inverse_root(variance + penalty)

    def times(v: np.ndarray) -> np.ndarray:
        w = scale * v
        return scale * (rows.total(lambda x, y: (x - mean).T @ ((x - mean) @ w)) / n + penalty * w)

    v, left = np.zeros(d), scale * with_y
    way, size = left.copy(), float(left @ left)
    stop = tol * tol * size
    for _ in range(max_iter):
        if size <= stop:
            break
        product = times(way)
        step = size / float(way @ product)
        v += step * way
        left -= step * product
        size, before = float(left @ left), size
        way = left + size / before * way
    w = scale * v
    missed = float(rows.total(lambda x, y: np.array([(((x - mean) @ w - (y - mean_y)) ** 2).sum()]))[0])
    return LinearModel(algorithm=algorithm, features=rows.features, weights=w.tolist(), intercept=float(mean_y - mean @ w), n_train=n,
                       r2_train=1.0 - missed / (n * variance_y) if variance_y > 0 else None)
