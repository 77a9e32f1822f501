"""Logistic regression by full-batch gradient descent and by AdaGrad.

With ``fraction`` below 1 every step sees a batch of its own, drawn by a hash of
step and row key, so a repeated fit draws the same batches.

Both start from zero weights without an intercept and share one loop: a
distributed pass yields the summed loss and gradient at the current
weights, and a per-coordinate update rule on the driver (O(d) state)
produces the next weights.  The loop stops after ``max_iter`` passes or
once ``||w_new - w|| < tol * max(||w_new||, 1)``.

Gradient descent (the defaults are the classic settings):
``eta = step / sqrt(t)``, ``w <- (1 - eta * reg) * w - eta * g / n``.
Its history records ``L(w) / n + reg / 2 * ||w||^2`` at the weights the
pass was evaluated at.

AdaGrad (diagonal composite mirror descent with an L2 penalty):
``G <- G + g^2``, ``s = delta + sqrt(G)``,
``w <- (s * w - step * g) / (s + step * reg)``; its history records
``L(w) + reg / 2 * ||w||^2``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from fitloom.models.blocks import FeatureBlocks
from fitloom.models.linear import LinearModel

SGD = "logit-sgd"
ADAGRAD = "logit-adagrad"


@dataclass
class GradientSettings:
    step: float
    reg: float
    max_iter: int = 200
    tol: float = 1e-8
    delta: float = 1e-8
    #: Share of the rows in each step's batch; below 1, every step draws its own.
    fraction: float = 1.0
    seed: int = 42


# The classic settings.
SGD_SETTINGS = GradientSettings(step=8.5, reg=4.0)
ADAGRAD_SETTINGS = GradientSettings(step=0.01, reg=2.3)


def _converged(w_old: np.ndarray, w_new: np.ndarray, tol: float) -> bool:
    return float(np.linalg.norm(w_new - w_old)) < tol * max(float(np.linalg.norm(w_new)), 1.0)


def fit_logistic(
    train: DataFrame,
    features: Sequence[str],
    method: str = SGD,
    settings: GradientSettings | None = None,
    label: str = "label",
    key: str | None = None,
    array: str | None = None,
) -> LinearModel:
    """Fit by ``method`` (``logit-sgd`` or ``logit-adagrad``) on ``train``; ``key`` identifies rows when batches are drawn.

    ``array`` names a column that holds all features, which is faster to fill than a column each.
    """
    if settings and settings.fraction < 1 and not key:
        raise ValueError("drawing batches takes a key column")
    with FeatureBlocks(train, features, label, key=key, array=array) as blocks:
        return descend(blocks, features, method, settings)


def descend(rows, features: Sequence[str], method: str = SGD, settings: GradientSettings | None = None) -> LinearModel:
    """Fit by ``method`` on ``rows``, which know their number and their loss and gradient at any weights."""
    if method == SGD:
        cfg = settings or SGD_SETTINGS
    elif method == ADAGRAD:
        cfg = settings or ADAGRAD_SETTINGS
    else:
        raise ValueError(f"unknown gradient method {method!r}")
    d = len(features)
    w = np.zeros(d)
    acc = np.zeros(d)
    history: list[float] = []
    n = rows.n_rows
    if n == 0:
        raise ValueError("no training rows")
    for t in range(1, cfg.max_iter + 1):
        if cfg.fraction < 1:
            n, loss, g = rows.sampled_gradient(w, f"{cfg.seed}:{t}:", 100 * cfg.fraction)
            if not n:  # an empty batch changes nothing
                history.append(float("nan"))
                continue
        else:
            _, loss, g = rows.loss_and_gradient(w)
        norm2 = float(w @ w)
        if method == SGD:
            history.append(loss / n + cfg.reg / 2.0 * norm2)
            eta = cfg.step / np.sqrt(t)
            w_new = (1.0 - eta * cfg.reg) * w - eta * g / n
        else:
            history.append(loss + cfg.reg / 2.0 * norm2)
            acc = acc + g * g
            s = cfg.delta + np.sqrt(acc)
            w_new = (s * w - cfg.step * g) / (s + cfg.step * cfg.reg)
        done = _converged(w, w_new, cfg.tol)
        w = w_new
        if done:
            break
    # Summed loss at the final weights (for the AIC), from the cached rows.
    _, final_loss, _ = rows.loss_and_gradient(w)
    return LinearModel(
        algorithm=method,
        features=list(features),
        weights=w.tolist(),
        intercept=None,
        n_train=rows.n_rows,
        loss_history=history,
        extra={"train_loss": final_loss},
    )
