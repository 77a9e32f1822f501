"""Solvers for very many features against the exact ones.  All rows but the landed mail are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from fitloom.models.blocks import FeatureBlocks
from fitloom.models.lbfgs import LBFGS, fit_lbfgs
from fitloom.models.ridge import RIDGE, fit_ridge
from fitloom.models.wide import conjugate_gradients
from fitloom.plans.experiment import FEATURES
from fitloom.sources.mail import BINARY, labeled_rows
from fitloom.sources.tables import read_table


def _columns(spark, width, n=400):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(n, width)) * 10.0 ** rng.integers(-3, 4, width) + rng.normal(size=width)
    y = (rng.random(n) < 0.5).astype(float)
    names = [f"f{j}" for j in range(width)]
    return spark.createDataFrame([(*map(float, r), float(v)) for r, v in zip(x, y, strict=True)], [*names, "label"]), names


def test_limited_memory_reaches_the_newton_optimum_of_made_up_rows(spark):
    rows, names = _columns(spark, 20)
    exact, got = fit_lbfgs(rows, names, solver="newton"), fit_lbfgs(rows, names, solver="limited-memory")
    assert np.allclose(got.weights, exact.weights, rtol=1e-4, atol=1e-9) and got.algorithm == LBFGS
    assert got.loss_history == sorted(got.loss_history, reverse=True)


def test_limited_memory_reaches_the_newton_optimum_of_landed_mail(spark, sf0001):
    rows = labeled_rows(read_table(spark, sf0001, "mail_rows"), domain=BINARY)
    exact, got = fit_lbfgs(rows, FEATURES, solver="newton"), fit_lbfgs(rows, FEATURES, solver="limited-memory")
    assert np.allclose(got.weights, exact.weights, rtol=1e-4, atol=1e-6)


def test_conjugate_gradients_give_the_closed_form(spark):
    rows, names = _columns(spark, 20)
    exact = fit_ridge(rows, names)
    with FeatureBlocks(rows, names) as blocks:
        got = conjugate_gradients(blocks, RIDGE, 0.4)
    assert np.allclose(got.weights, exact.weights, rtol=1e-6) and np.isclose(got.intercept, exact.intercept, rtol=1e-6)
    assert np.isclose(got.r2_train, exact.r2_train) and got.std_errors is None and got.n_train == 400


def test_ten_thousand_features_in_one_column(spark):
    width = 10_000
    rows = spark.range(60).select(
        F.expr(f"transform(sequence(0, {width - 1}), j -> double(pmod(xxhash64(id, j), 1000)) / 1000 - 0.5)").alias("x"),
        (F.col("id") % 2).alias("label"))
    names = [f"f{j}" for j in range(width)]
    model = fit_lbfgs(rows, names, array="x", max_iter=20)
    assert len(model.weights) == width and model.loss_history[-1] < 0.01 * model.loss_history[0]
    ridge = fit_ridge(rows, names, array="x")
    assert len(ridge.weights) == width and 0.9 < ridge.r2_train <= 1
    with pytest.raises(Exception, match="9999 features expected"):
        fit_ridge(rows, names[:-1], array="x")


@pytest.mark.parametrize("fit", [fit_lbfgs, fit_ridge])
def test_no_rows(spark, fit):
    rows = spark.createDataFrame([], "x array<double>, label double")
    with pytest.raises(ValueError, match="no training rows"):
        fit(rows, ["a"] * 5000, array="x")
