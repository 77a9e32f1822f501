"""Cross-validation and backtests against separate fits of every training set."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from fitloom.models.joint import JointRows
from fitloom.models.moments import Moments, solve_ridge
from fitloom.models.ridge import fit_ridge
from fitloom.plans import selection_jobs
from fitloom.sources.mail import FEATURES


def newton(x, y, penalty):
    w = np.zeros(x.shape[1])
    for _ in range(60):
        p = 1 / (1 + np.exp(-x @ w))
        w = w - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(w)), x.T @ (p - y) + penalty * w)
    return w


def auc(score, y):
    pos, neg = score[y == 1], score[y == 0]
    if not len(pos) or not len(neg):
        return None
    return float(((pos[:, None] > neg).sum() + (pos[:, None] == neg).sum() / 2) / (len(pos) * len(neg)))


def test_cross_validation_equals_separate_fits(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(400, 3)) * [1, 5, 0.2] + [0, 100, 0]
    y = (x @ [1.0, 0.1, -2.0] - 10 + rng.normal(size=400) > 0).astype(float)
    fold = rng.integers(0, 5, 400)
    fold[fold == 4] = np.where(y[fold == 4] == 1, 4, 0)  # the last fold has one class only
    rows = spark.createDataFrame([(*map(float, a), float(b), int(k)) for a, b, k in zip(x, y, fold)], "`a.b` double, b double, c double, label double, fold int")
    table, model = selection_jobs.cross_validate(rows, ["a.b", "b", "c"], "fold", 5)
    got = {(r.algorithm, r.penalty): r for r in table.collect()}
    want = {}
    for kind, penalty in selection_jobs.CANDIDATES:
        areas = []
        for k in range(5):
            out, own = fold != k, fold == k
            if kind == "logit":
                score = x[own] @ newton(x[out], y[out], penalty)
            else:
                w, b, _ = solve_ridge(Moments.of(x[out], y[out]), penalty)
                score = x[own] @ w + b
            areas.append(auc(score, y[own]))
        assert areas[4] is None
        want[kind, penalty] = np.mean(areas[:4])
    assert {k: r.mean_auc for k, r in got.items()} == pytest.approx(want, abs=1e-9)
    (chosen,) = [k for k, r in got.items() if r.chosen]
    assert want[chosen] == pytest.approx(max(want.values()))
    whole = newton(x, y, chosen[1]) if chosen[0] == "logit" else solve_ridge(Moments.of(x, y), chosen[1])[0]
    assert model.features == ["a.b", "b", "c"] and model.weights == pytest.approx(list(whole), rel=1e-6)


def test_models_of_folds_start_from_those_of_all_rows(spark, monkeypatch):
    rng = np.random.default_rng(12)
    x = rng.normal(size=(600, 3))
    y = (x @ [3.0, -2.0, 1.0] + rng.normal(size=600) > 0).astype(float)
    rows = spark.createDataFrame([(*map(float, a), float(b), float(b) if i % 5 else None, None) for i, (a, b) in enumerate(zip(x, y))],
                                 "a double, b double, c double, every double, most double, none double")
    passes, sums = [], JointRows._sums
    monkeypatch.setattr(JointRows, "_sums", lambda self, *a: passes.append(1) or sums(self, *a))
    with JointRows(rows, ["a", "b", "c"], ["every", "most", "none"]) as joint:
        whole, _ = joint.fit_logistic([("every", 0.23)])
        before = len(passes)
        models = [("most", 0.23), ("none", 0.23)]
        near, n = joint.fit_logistic(models, start=np.vstack([whole, whole]))
        warm = len(passes) - before
        cold, _ = joint.fit_logistic(models)
    assert warm < len(passes) - before - warm and list(n) == [480, 0]
    np.testing.assert_allclose(near, cold, rtol=1e-9)
    assert near[0] == pytest.approx(newton(x[np.arange(600) % 5 > 0], y[np.arange(600) % 5 > 0], 0.23)) and not near[1].any()


def test_moments_add_up_and_solve_ridge(spark):
    rng = np.random.default_rng(9)
    x, y = rng.normal(size=(90, 3)) + 50, rng.normal(size=90)
    x[:, 1] = 7.1  # constant
    parts = [Moments.of(x[i::4], y[i::4]) for i in range(4)] + [Moments.of(x[:0], y[:0])]
    w, b, r2 = solve_ridge(sum(parts[1:], parts[0]))
    assert w[1] == 0
    frame = spark.createDataFrame([(float(a), float(c), float(t)) for (a, _, c), t in zip(x, y)], "a double, c double, label double")
    spark_ml = fit_ridge(frame, ["a", "c"])
    assert [w[0], w[2], b, r2] == pytest.approx([*spark_ml.weights, spark_ml.intercept, spark_ml.r2_train], rel=1e-6)
    w, b, r2 = solve_ridge(Moments.of(x, np.full(90, 0.3)))
    assert (w == 0).all() and b == pytest.approx(0.3) and r2 is None


@pytest.fixture(scope="module")
def mailbox():
    """Messages and verdicts made up for the test."""
    rng = np.random.default_rng(10)
    start = dt.datetime(2026, 1, 31, 20, tzinfo=dt.timezone.utc)
    messages, verdicts = [], []
    for i in range(300):
        x = np.zeros(57)
        x[:3] = rng.normal(size=3)
        at = start + dt.timedelta(hours=7 * i)
        messages.append((i, "m", at, [float(v) for v in x]))
        for j in range(int(rng.integers(0, 4))):
            value = int(x[0] + 0.5 * rng.normal() > 0) if rng.random() < 0.9 else None
            verdicts.append((len(verdicts), i, at + dt.timedelta(days=float(rng.exponential(12))), value, "user"))
    messages += [messages[5], (900, "m", start, None), (901, "m", start, [1.0] * 56), (902, "m", start, [None, float("nan"), float("inf")] + [1.0] * 54)]
    verdicts += [(9000, 902, start + dt.timedelta(hours=1), 1, "user"), (9001, 901, start, 1, "user")]
    return messages, verdicts


def backtest(spark, messages, verdicts):
    inbox = spark.createDataFrame(messages, "msg_id long, mailbox string, arrived_at timestamp, features array<double>")
    return selection_jobs.monthly_backtest(inbox, spark.createDataFrame(verdicts, "verdict_id long, msg_id long, verdict_at timestamp, verdict int, source string"))


def test_backtest_uses_only_what_was_known(spark, mailbox):
    messages, verdicts = mailbox
    table, weights = backtest(spark, messages, verdicts)
    features = {m[0]: np.nan_to_num(np.array([v or 0.0 for v in m[3]]), posinf=0.0) for m in messages if m[3] and len(m[3]) == 57}
    arrived = {m[0]: m[2] for m in messages}
    latest = lambda i, before: max(((v[2], v[0], v[3]) for v in verdicts if v[1] == i and v[2] < before), default=(0, 0, None))[2]
    far = dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc)
    rows = table.orderBy("month").collect()
    assert [r.month for r in rows] == [dt.date(2026, m, 1) for m in (1, 2, 3, 4)]
    for r in rows:
        start = dt.datetime(r.month.year, r.month.month, 1, tzinfo=dt.timezone.utc)
        train = [(features[i], y) for i in features if arrived[i] < start and (y := latest(i, start)) is not None]
        test = [(features[i], y) for i in features if (arrived[i].year, arrived[i].month) == (r.month.year, r.month.month) and (y := latest(i, far)) is not None]
        assert (r.train_rows, r.test_rows) == (len(train), len(test))
        if not train:
            assert r.hit_rate is None and r.auc is None
            continue
        w = newton(*map(np.array, zip(*train)), 2.3)
        x, y = map(np.array, zip(*test))
        assert (r.hit_rate, r.auc) == pytest.approx((float(((x @ w > 0) == y).mean()), auc(x @ w, y)))
        kept = [k.weight for k in weights.where(F.col("month") == r.month).orderBy("position").collect()]
        assert kept == pytest.approx(list(w), abs=1e-8) and len(kept) == len(FEATURES)


def test_a_later_verdict_changes_no_earlier_training(spark, mailbox):
    messages, verdicts = mailbox
    late = [(9100 + i, i, dt.datetime(2026, 4, 2, tzinfo=dt.timezone.utc), 1, "admin") for i in range(0, 300, 3)]
    before, after = (backtest(spark, messages, v)[1].where("month <= '2026-04-01'").collect() for v in (verdicts, verdicts + late))
    assert [r[:3] for r in sorted(before)] == [r[:3] for r in sorted(after)] and before
    assert [r.weight for r in sorted(before)] == pytest.approx([r.weight for r in sorted(after)], abs=1e-9)
