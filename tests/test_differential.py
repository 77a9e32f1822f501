"""Differential checks against Spark's own implementations of the same computations."""

import math
import warnings

import numpy as np
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.classification import LogisticRegressionWithSGD
from pyspark.mllib.regression import LabeledPoint
from pyspark.sql import functions as F

from fitloom.models.gradient import SGD, GradientSettings, fit_logistic
from fitloom.operators.metrics import exact_auc


def _data(spark, n=300, seed=4):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 3)) * [1.0, 0.5, 2.0]
    y = (x @ [1.0, -2.0, 0.3] + rng.normal(size=n) > 0).astype(float)
    rows = [(*map(float, r), float(t)) for r, t in zip(x, y)]
    return rows, spark.createDataFrame(rows, "a double, b double, c double, label double")


def test_gradient_descent_matches_mllib(spark):
    rows, df = _data(spark)
    for step, reg, iters in [(1.0, 0.01, 30), (8.5, 4.0, 12)]:
        ours = fit_logistic(df, ["a", "b", "c"], SGD, GradientSettings(step=step, reg=reg, max_iter=iters))
        rdd = spark.sparkContext.parallelize([LabeledPoint(r[3], r[:3]) for r in rows], 4)
        with warnings.catch_warnings():
            warnings.simplefilter("ignore")
            theirs = LogisticRegressionWithSGD.train(
                rdd, iterations=iters, step=step, miniBatchFraction=1.0, initialWeights=[0.0, 0.0, 0.0],
                regParam=reg, regType="l2", intercept=False, convergenceTol=1e-8,
            )
        assert np.allclose(ours.weights, theirs.weights.toArray(), rtol=1e-9, atol=0.0)


def test_exact_auc_matches_unbinned_evaluator(spark):
    rng = np.random.default_rng(9)
    rows = [(float(rng.integers(0, 2)), float(round(rng.random(), 3))) for _ in range(2000)]
    df = spark.createDataFrame(rows, "label double, score double")
    ours = exact_auc(df, "score", "label").first().auc
    vec = df.select("label", array_to_vector(F.array(F.lit(0.0) - F.col("score"), F.col("score"))).alias("raw"))
    theirs = BinaryClassificationEvaluator(rawPredictionCol="raw", labelCol="label", numBins=0).evaluate(vec)
    assert math.isclose(ours, theirs, rel_tol=1e-12)
