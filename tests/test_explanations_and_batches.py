import hashlib
import re

import numpy as np
import pytest

from fitloom.models.gradient import SGD, GradientSettings, fit_logistic
from fitloom.plans import inbox_jobs, model_jobs
from fitloom.sources.mail import FEATURES


def test_explanations_follow_the_contributions(spark, scratch):
    x = lambda **v: [float(v.get(c, 0.0)) for c in FEATURES]
    inbox = [(1, x(w00=1, w01=2, w02=1, w03=5)), (1, x(w00=1, w01=2, w02=1, w03=5)), (2, x(w05=9)), (3, x(w01=1, w04=1)), (4, None), (5, x()[:-1])]
    spark.createDataFrame(inbox, "msg_id bigint, features array<double>").write.parquet(f"{scratch}/inbox_rows.parquet")
    weights = {0: 2.0, 1: 1.0, 2: 2.0, 3: 1.0, 4: -0.5, 5: -1.0}
    spark.createDataFrame([(2, "s", "logit", p, "n", w, None) for p, w in weights.items()],
                          "set_id int, set_name string, algorithm string, position int, feature string, weight double, intercept double"
                          ).write.parquet(f"{scratch}/weight_sets.parquet")
    spark.createDataFrame([(p, c) for p, c in enumerate(FEATURES) if p != 2], "position int, name string").write.parquet(f"{scratch}/feature_catalog.parquet")
    got = sorted(map(tuple, inbox_jobs.explain_flagged_messages(spark, scratch).collect()))
    assert got == [(1, 1, 3, "w03", 5.0, 5.0), (1, 2, 0, "w00", 1.0, 2.0), (1, 3, 1, "w01", 2.0, 2.0), (3, 1, 1, "w01", 1.0, 1.0)]


@pytest.mark.parametrize("job", ["predict_probability", "hit_rate", "roc_auc", "evaluate_binary", "score_all_weight_sets", "explain_flagged_messages"])
def test_no_vector_is_shuffled(spark, sf0001, job):
    frame = getattr(inbox_jobs, job)(spark, sf0001)
    plan = frame._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    moved = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert all("features" not in columns and columns.count("#") < 12 for columns in moved)


def test_batches_are_drawn_by_step_and_key(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(200, 2))
    y = (x[:, 0] > 0).astype(float)
    rows = spark.createDataFrame([(i, *map(float, a), float(b)) for i, (a, b) in enumerate(zip(x, y))], "row_id long, a double, b double, label double")
    fit = lambda fraction: fit_logistic(rows, ["a", "b"], SGD, GradientSettings(0.5, 0.1, 8, fraction=fraction), key="row_id").weights
    w = np.zeros(2)
    for t in range(1, 9):
        own = [i for i in range(200) if int(hashlib.md5(f"42:{t}:{i}".encode()).hexdigest()[:8], 16) % 100 < 10]
        eta = 0.5 / np.sqrt(t)
        w = (1 - eta * 0.1) * w - eta * x[own].T @ (1 / (1 + np.exp(-x[own] @ w)) - y[own]) / len(own)
    assert fit(0.1) == pytest.approx(list(w), rel=1e-9)
    assert fit(0.1) == pytest.approx(fit(0.1), rel=1e-12)
    left_out = int(np.setdiff1d(np.arange(200), [i for i in range(200) if int(hashlib.md5(f"42:1:{i}".encode()).hexdigest()[:8], 16) % 100 < 10])[0])
    empty = fit_logistic(rows.where(f"row_id = {left_out}"), ["a", "b"], SGD, GradientSettings(0.5, 0.1, 1, fraction=0.1), key="row_id")
    assert empty.weights == [0.0, 0.0]
    whole = fit_logistic(rows, ["a", "b"], SGD, GradientSettings(0.5, 0.1, 8)).weights
    assert fit(1.0) == pytest.approx(whole, rel=1e-12)


def test_minibatch_job_keeps_its_history(spark, sf0001, scratch):
    weights = model_jobs.fit_logit_minibatch(spark, sf0001, folder=f"{scratch}/model").collect()
    assert [r.feature for r in sorted(weights)] == FEATURES and any(r.weight for r in weights)
    assert spark.read.parquet(f"{scratch}/model/loss_history").count() == 200
