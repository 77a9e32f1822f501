"""Unpenalized two-class logistic regression without intercept, to its optimum.

The default solver is Newton's method (iteratively reweighted least
squares) on cached feature blocks: each pass returns the summed loss,
gradient and d x d Hessian per partition, the driver solves one d x d
system and backtracks when a step does not lower the loss.  Convergence is
quadratic, so the exact optimum is reached in a few dozen passes even on
badly scaled features, where first-order or quasi-Newton methods stall.
``solver="limited-memory"`` takes L-BFGS steps on the same blocks and holds no
d x d matrix; it is the default above ``MAX_NEWTON`` features.
``solver="spark-ml"`` uses Spark ML's L-BFGS.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.models.blocks import FeatureBlocks
from fitloom.models.linear import LinearModel
from fitloom.models.wide import limited_memory

LBFGS = "logit-lbfgs"
#: Features up to which a d x d matrix per task (8 MB) is cheaper than more passes.
MAX_NEWTON = 1024


def newton(rows, features: Sequence[str], max_iter: int = 100, tol: float = 1e-10) -> LinearModel:
    """Fit on ``rows``, which know their number and their loss, gradient and Hessian at any weights."""
    d = len(features)
    w = np.zeros(d)
    history: list[float] = []
    if rows.n_rows == 0:
        raise ValueError("no training rows")
    n, loss, g, h = rows.newton_terms(w)
    for _ in range(max_iter):
        history.append(loss)
        try:
            step = np.linalg.solve(h, g)
        except np.linalg.LinAlgError:
            step = np.linalg.lstsq(h, g, rcond=None)[0]
        t = 1.0
        while True:
            w_try = w - t * step
            n, loss_try, g_try, h_try = rows.newton_terms(w_try)
            if loss_try <= loss + 1e-12 * abs(loss) or t < 1e-6:
                break
            t /= 2.0
        moved = float(np.linalg.norm(w_try - w))
        w, loss, g, h = w_try, loss_try, g_try, h_try
        if moved <= tol * max(float(np.linalg.norm(w)), 1.0):
            break
    return LinearModel(algorithm=LBFGS, features=list(features), weights=w.tolist(), intercept=None,
                       n_train=n, loss_history=history)


def _spark_ml(train: DataFrame, features: Sequence[str], label: str, max_iter: int, tol: float) -> LinearModel:
    assembler = VectorAssembler(inputCols=list(features), outputCol="_features", handleInvalid="error")
    data = assembler.transform(
        train.select(*[F.col(f"`{c}`") for c in features], F.col(label).cast("double").alias("_label"))
    )
    data = data.select("_features", "_label").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        lr = LogisticRegression(featuresCol="_features", labelCol="_label", family="binomial", fitIntercept=False,
                                regParam=0.0, elasticNetParam=0.0, maxIter=max_iter, tol=tol, standardization=True)
        fitted = lr.fit(data)
        history = list(fitted.summary.objectiveHistory)
    finally:
        data.unpersist()
    return LinearModel(algorithm=LBFGS, features=list(features),
                       weights=[float(v) for v in fitted.coefficients.toArray()], intercept=None,
                       loss_history=history)


def fit_lbfgs(
    train: DataFrame,
    features: Sequence[str],
    label: str = "label",
    solver: str | None = None,
    max_iter: int | None = None,
    tol: float | None = None,
    array: str | None = None,
) -> LinearModel:
    """Fit ``label ~ features`` without intercept or penalty to the optimum.

    ``array`` names a column that holds all features, for data too wide for a column each.
    """
    solver = solver or ("newton" if len(features) <= MAX_NEWTON else "limited-memory")
    if solver in ("newton", "limited-memory"):
        with FeatureBlocks(train, features, label, array=array) as blocks:
            if solver == "newton":
                return newton(blocks, features, max_iter or 100, tol if tol is not None else 1e-10)
            return limited_memory(blocks, LBFGS, max_iter or 1000, tol if tol is not None else 1e-8)
    if solver == "spark-ml":
        return _spark_ml(train, features, label, max_iter or 100, tol if tol is not None else 1e-6)
    raise ValueError(f"unknown solver {solver!r}")
