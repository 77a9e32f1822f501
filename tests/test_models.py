import math

import numpy as np
import pyarrow as pa
import pytest

from fitloom.models import blocks
from fitloom.models.blocks import FeatureBlocks
from fitloom.models.gradient import ADAGRAD, SGD, GradientSettings, fit_logistic
from fitloom.models.lbfgs import fit_lbfgs
from fitloom.models.ridge import fit_ridge
from fitloom.operators.stats import column_stats
from fitloom.sources.mail import BINARY, FEATURES, labeled_rows
from fitloom.sources.tables import read_table

TINY = [(1.0, 2.0, 1.0), (2.0, 0.0, 0.0), (0.0, 1.0, 1.0), (3.0, 1.0, 0.0)]


@pytest.fixture()
def tiny(spark):
    return spark.createDataFrame(TINY, "x1 double, x2 double, label double")


def test_column_stats_tiny(spark, tiny):
    rows = {r.feature: r for r in column_stats(tiny, ["x1", "x2"]).collect()}
    assert math.isclose(rows["x1"].mean, 1.5) and math.isclose(rows["x2"].mean, 1.0)
    assert math.isclose(rows["x1"].variance, 1.666667, rel_tol=1e-6)
    assert math.isclose(rows["x2"].variance, 0.666667, rel_tol=1e-6)
    one = column_stats(tiny.limit(1), ["x1"]).first()
    assert one.n_rows == 1 and one.variance == 0.0


def test_one_gradient_descent_step(tiny):
    m = fit_logistic(tiny, ["x1", "x2"], SGD, GradientSettings(step=8.5, reg=4.0, max_iter=1))
    assert np.allclose(m.weights, [-4.25, 2.125])


def test_one_adagrad_step(tiny):
    m = fit_logistic(tiny, ["x1", "x2"], ADAGRAD, GradientSettings(step=0.01, reg=2.3, max_iter=1))
    assert np.allclose(m.weights, [-0.009886, 0.009775], atol=1e-6)


def _numpy_loop(x, y, method, step, reg, iters, tol=1e-8):
    w = np.zeros(x.shape[1])
    acc = np.zeros_like(w)
    hist = []
    n = len(y)
    for t in range(1, iters + 1):
        m = x @ w
        p = 0.5 * (1 + np.tanh(m / 2))
        loss = np.sum(np.logaddexp(0, m) - y * m)
        g = x.T @ (p - y)
        if method == SGD:
            hist.append(loss / n + reg / 2 * w @ w)
            eta = step / np.sqrt(t)
            new = (1 - eta * reg) * w - eta * g / n
        else:
            hist.append(loss + reg / 2 * w @ w)
            acc += g * g
            s = 1e-8 + np.sqrt(acc)
            new = (s * w - step * g) / (s + step * reg)
        done = np.linalg.norm(new - w) < tol * max(np.linalg.norm(new), 1)
        w = new
        if done:
            break
    return w, hist


@pytest.mark.parametrize("method,step,reg", [(SGD, 1.0, 0.01), (ADAGRAD, 0.01, 2.3), (SGD, 8.5, 4.0)])
def test_trainers_match_numpy(spark, method, step, reg):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(300, 4)) * [1, 2, 0.5, 3]
    y = (x @ [0.5, -0.2, 1.0, 0.1] + rng.normal(size=300) > 0).astype(float)
    df = spark.createDataFrame([(*map(float, r), float(t)) for r, t in zip(x, y)], "a double, b double, c double, d double, label double")
    m = fit_logistic(df, ["a", "b", "c", "d"], method, GradientSettings(step=step, reg=reg, max_iter=25))
    w, hist = _numpy_loop(x, y, method, step, reg, 25)
    assert np.allclose(m.weights, w, rtol=1e-9, atol=1e-12)
    assert np.allclose(m.loss_history, hist, rtol=1e-9)


def test_newton_reaches_optimum(spark):
    rng = np.random.default_rng(11)
    x = rng.normal(size=(400, 3)) * [1, 50, 0.01]
    y = (x @ [0.7, 0.01, 40] + rng.logistic(size=400) > 0).astype(float)
    df = spark.createDataFrame([(*map(float, r), float(t)) for r, t in zip(x, y)], "a double, b double, c double, label double")
    m = fit_lbfgs(df, ["a", "b", "c"])
    w = np.zeros(3)
    for _ in range(60):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x, x.T @ (p - y))
    assert np.allclose(m.weights, w, rtol=1e-6)


def test_ridge_matches_closed_form(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(200, 3)) * [1, 10, 0.1]
    y = x @ [1.0, -0.3, 5.0] + 2.0 + rng.normal(size=200)
    df = spark.createDataFrame([(*map(float, r), float(t)) for r, t in zip(x, y)], "a double, b double, c double, label double")
    m = fit_ridge(df, ["a", "b", "c"])
    n = len(y)
    mx, my = x.mean(0), y.mean()
    cov = (x - mx).T @ (x - mx) / n
    d = np.diag(0.4 * x.var(0) / y.std())
    w = np.linalg.solve(cov + d, (x - mx).T @ (y - my) / n)
    b = my - w @ mx
    assert np.allclose(m.weights, w, rtol=1e-9) and math.isclose(m.intercept, b, rel_tol=1e-9)
    z = np.hstack([x, np.ones((n, 1))])
    a = z.T @ z + n * np.diag(np.append(np.diag(d), 0.0))
    rss = np.sum((z @ np.append(w, b) - y) ** 2)
    se = np.sqrt(np.diag(np.linalg.inv(a)) * rss / (n - 4))
    assert np.allclose(m.std_errors, se[:3], rtol=1e-8)
    assert math.isclose(m.r2_train, 1 - rss / np.sum((y - my) ** 2), rel_tol=1e-9)


def test_partial_sums_are_combined_before_they_reach_the_caller(spark, monkeypatch):
    rng = np.random.default_rng(3)
    x, y = rng.normal(size=(90, 2)), rng.integers(0, 2, 90)
    rows = [(float(a), float(b), float(c)) for (a, b), c in zip(x, y)]
    df = spark.createDataFrame(rows, "a double, b double, label double").repartition(9)
    w = np.array([0.4, -0.2])
    with FeatureBlocks(df, ["a", "b"], partition_bytes=1) as packed:
        assert packed.partitions > 4
        gradient, newton = packed.loss_and_gradient(w), packed.newton_terms(w)
        monkeypatch.setattr(blocks, "FAN_IN", 2)  # several levels
        for one, other in ((gradient, packed.loss_and_gradient(w)), (newton, packed.newton_terms(w))):
            assert one[0] == other[0] == 90
            for a, b in zip(one[1:], other[1:]):
                np.testing.assert_allclose(a, b, rtol=1e-12)
    p = 1 / (1 + np.exp(-x @ w))
    np.testing.assert_allclose(gradient[2], x.T @ (p - y), rtol=1e-9)
    np.testing.assert_allclose(newton[3], (x * (p * (1 - p))[:, None]).T @ x, rtol=1e-9)


def test_cached_partitions_stay_small_and_exact(spark, monkeypatch):
    """Spark may hand a task its whole partition at once, so large ones are dealt out; features come back as they were."""
    monkeypatch.setattr(blocks, "MOST_BYTES", 100_000)
    rows = spark.range(0, 60_000, 1, 8).selectExpr("double(id % 700) / 100 as a", "double(xxhash64(id)) / 3 as b", "double(id % 2) as label")
    with FeatureBlocks(rows, ["a", "b"]) as packed:
        assert packed.partitions >= 10
        total = packed.total(lambda x, y: np.array([x[:, 0].sum(), (x[:, 1] > 0).sum(), len(y)]))
    want = rows.selectExpr("sum(a)", "sum(int(b > 0))", "count(*)").first()
    np.testing.assert_allclose(total, [float(v) for v in want], rtol=1e-12)
    few = np.tile([0.1, -0.0, np.nan, 7.0], (500, 1))
    codes, table = blocks._encode(few)
    assert len(codes) == few.size and np.frombuffer(table)[np.frombuffer(codes, np.uint8)].tobytes() == few.tobytes()


def _block(x):
    stored = {name: pa.py_buffer(value) for name, (value,) in blocks._pack_features(x).items()}
    return blocks.Block(*x.shape, *(stored[c] for c in ("zb", "cb", "ub", "mb", "xb", "tb")), pa.py_buffer(np.zeros(len(x)).tobytes()), None), stored


def test_short_decimals_are_stored_in_few_bytes_and_come_back_exactly():
    rng = np.random.default_rng(8)
    x = np.where(rng.random((3000, 20)) < 0.3, rng.integers(1, 900, (3000, 20)) / 100, 0.0)  # made-up word rates
    x[:, 3], x[:, 4], x[:, 5] = rng.normal(size=3000), rng.integers(0, 40_000, 3000) / 1000, np.nan
    x[7, 6], x[8, 7], x[9, 8] = -0.0, 1e300, -3.25
    block, stored = _block(x)
    assert sum(s.size for s in stored.values()) < 2 * x.size  # plain numbers take 8 bytes each
    assert block.features().tobytes() == x.tobytes()
    assert block.features(np.array([9, 7])).tobytes() == x[[9, 7]].tobytes()
    assert np.concatenate([part for part, _ in block.pieces()]).tobytes() == x.tobytes()
    for other in (rng.normal(size=(40, 3)), rng.integers(1, 9, (40, 3)) / 8, np.zeros((5, 2)), np.array([[np.inf, -np.inf]])):
        assert _block(other)[0].features().tobytes() == other.tobytes()


def test_landed_mail_is_fitted_alike_from_one_column_and_from_many(spark, sf0001):
    mail = read_table(spark, sf0001, "mail_rows")
    settings = GradientSettings(step=0.01, reg=2.3, max_iter=5)
    many = fit_logistic(labeled_rows(mail, BINARY), FEATURES, ADAGRAD, settings)
    one = fit_logistic(labeled_rows(mail, BINARY, array="x"), FEATURES, ADAGRAD, settings, array="x")
    assert one.n_train == many.n_train > 0
    np.testing.assert_allclose(one.weights, many.weights, rtol=1e-9)
