import math
import random

import pytest
from pyspark.sql import functions as F

from fitloom.operators.metrics import approx_auc, compat_auc, exact_auc, hit_counts, rmse
from fitloom.operators.scoring import threshold_class
from fitloom.plans.evaluation import binary_summary


def brute_auc(pairs):
    pos = [s for y, s in pairs if y == 1]
    neg = [s for y, s in pairs if y == 0]
    if not pos or not neg:
        return None
    total = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return total / (len(pos) * len(neg))


def frame(spark, rows):
    return spark.createDataFrame(rows, "observed double, predicted double")


def test_rmse(spark):
    r = rmse(frame(spark, [(1.0, 2.0), (2.0, 2.0), (3.0, 5.0)])).first()
    assert r.n_rows == 3 and math.isclose(r.rmse, 1.290994, rel_tol=1e-6)


def test_empty_metrics_are_null(spark):
    empty = frame(spark, [])
    assert rmse(empty).first().rmse is None
    h = hit_counts(empty.withColumn("c", threshold_class(F.col("predicted"))), "observed", "c").first()
    assert (h.n_correct, h.n_incorrect, h.hit_rate) == (0, 0, None)
    a = exact_auc(empty, "predicted", "observed").first()
    assert a.auc is None and a.n_pos == 0


@pytest.mark.parametrize(
    "rows,correct,auc,compat",
    [
        ([(1.0, 1.0)] * 3 + [(1.0, 0.0)] + [(0.0, 1.0)] * 2 + [(0.0, 0.0)] * 4, 7, 0.708333, 0.7),
        ([(1.0, 0.9), (1.0, 0.5), (0.0, 0.5), (0.0, 0.2), (1.0, 0.2)], 3, 0.666667, None),
        ([(1.0, 0.45), (0.0, 0.1), (1.0, 0.5), (0.0, 0.3)], 2, 1.0, 0.0),
    ],
)
def test_hit_rate_and_auc_fixtures(spark, rows, correct, auc, compat):
    df = frame(spark, rows)
    s = binary_summary(df, "predicted", "observed", threshold=0.5).first()
    assert s.n_correct == correct and s.n_incorrect == len(rows) - correct
    assert math.isclose(s.auc, auc, rel_tol=1e-6)
    if compat is not None:
        classes = df.withColumn("c", threshold_class(F.col("predicted")))
        assert math.isclose(compat_auc(classes, "observed", "c").first().auc_swapped, compat, abs_tol=1e-9)


def test_nan_score_is_class_zero(spark):
    df = spark.createDataFrame([(0.0, float("nan"))], "observed double, predicted double")
    s = binary_summary(df, "predicted", "observed").first()
    assert s.n_correct == 1


def test_exact_auc_matches_brute_force_with_ties_and_buckets(spark):
    rng = random.Random(7)
    pairs = [(rng.randint(0, 1), round(rng.random(), 2)) for _ in range(600)]
    df = spark.createDataFrame([(float(y), s) for y, s in pairs], "label double, score double")
    want = brute_auc(pairs)
    for nb in (1, 3, 16, 64):
        got = exact_auc(df, "score", "label", n_buckets=nb).first().auc
        assert math.isclose(got, want, rel_tol=1e-12)
    # Unchanged by a strictly increasing transform of the scores.
    t = df.withColumn("score", F.exp(F.col("score") * 3.0) - 7.0)
    assert math.isclose(exact_auc(t, "score", "label").first().auc, want, rel_tol=1e-12)
    assert abs(approx_auc(df, "score", "label").first().auc - want) / want < 0.002


def test_grouped_auc_matches_brute_force(spark):
    rng = random.Random(3)
    rows = [(g, float(rng.randint(0, 1)), rng.random()) for g in ("hot",) * 400 + ("a", "b", "c") * 30]
    df = spark.createDataFrame(rows, "g string, label double, score double")
    got = {r.g: r.auc for r in exact_auc(df, "score", "label", by=["g"], n_buckets=8).collect()}
    for g in ("hot", "a", "b", "c"):
        want = brute_auc([(int(y), s) for gg, y, s in rows if gg == g])
        assert math.isclose(got[g], want, rel_tol=1e-12)


def test_one_class_auc_is_null(spark):
    df = spark.createDataFrame([(1.0, 0.3), (1.0, 0.8)], "label double, score double")
    assert exact_auc(df, "score", "label").first().auc is None
