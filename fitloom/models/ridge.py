"""Ridge regression with an intercept, solved from the normal equations.

With population moments over the training rows the weights solve
``(Cov(x) + D) w = Cov(x, y)`` with ``D = diag(reg * Var(x_j) / sd(y))``
and ``b = mean(y) - w . mean(x)``; this is Spark ML's ``LinearRegression``
with standardisation and the normal-equation solver, which builds the
Gram matrix in one distributed aggregation and solves the d x d system on
the driver.  Coefficient standard errors, ``sqrt(diag(A^-1) * RSS /
(n - d - 1))`` with ``A = Z'Z + n diag(D, 0)``, and training R squared
come from the same fit's summary.  The normal equations hold a d x d matrix; above
4096 features they are solved by conjugate gradients instead, which gives the
same weights without standard errors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.errors import UnsupportedOperationException
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.models.blocks import FeatureBlocks
from fitloom.models.linear import LinearModel
from fitloom.models.wide import conjugate_gradients

RIDGE = "linear-ridge"
MAX_FEATURES = 4096


def fit_ridge(
    train: DataFrame,
    features: Sequence[str],
    label: str = "label",
    reg: float = 0.4,
    max_iter: int = 100,
    tol: float = 1e-10,
    array: str | None = None,
) -> LinearModel:
    """Fit ridge regression with intercept; keeps standard errors and training R squared.

    ``array`` names a column that holds all features, for data too wide for a column each.
    """
    if array or len(features) > MAX_FEATURES:
        with FeatureBlocks(train, features, label, array=array) as blocks:
            return conjugate_gradients(blocks, RIDGE, reg, max(max_iter, 1000), tol)
    assembler = VectorAssembler(inputCols=list(features), outputCol="_features", handleInvalid="error")
    data = assembler.transform(train.select(*[F.col(f"`{c}`") for c in features], F.col(label).cast("double").alias("_label")))
    data = data.select("_features", "_label").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if data.isEmpty():
            raise ValueError("no training rows")
        lr = LinearRegression(
            featuresCol="_features",
            labelCol="_label",
            fitIntercept=True,
            regParam=reg,
            elasticNetParam=0.0,
            maxIter=max_iter,
            tol=tol,
            standardization=True,
            solver="normal",
        )
        fitted = lr.fit(data)
        summary = fitted.summary
        try:
            se = list(summary.coefficientStandardErrors)
        except UnsupportedOperationException as e:
            raise ValueError("the features are linearly dependent, so coefficients have no standard errors") from e
        r2 = float(summary.r2)
        n = int(summary.numInstances)
    finally:
        data.unpersist()
    d = len(features)
    return LinearModel(
        algorithm=RIDGE,
        features=list(features),
        weights=[float(v) for v in fitted.coefficients.toArray()],
        intercept=float(fitted.intercept),
        n_train=n,
        std_errors=[float(v) for v in se[:d]],
        intercept_std_error=float(se[d]),
        r2_train=r2,
    )
