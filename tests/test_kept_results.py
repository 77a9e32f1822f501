"""What jobs keep: label tables over several merges, fitted models; and edge cases of the metrics."""

import glob
import os

from pyspark.sql import functions as F

from fitloom.operators.metrics import compat_auc, exact_auc, threshold_table
from fitloom.plans import inbox_jobs, model_jobs

VERDICTS = "verdict_id long, msg_id long, verdict_at timestamp, verdict int"


def _verdicts(spark, rows):
    return spark.createDataFrame([(i, m, None, v) for i, m, _, v in rows], VERDICTS).drop("verdict_at").join(
        spark.createDataFrame([(i, t) for i, _, t, _ in rows], "verdict_id long, t string"), "verdict_id"
    ).select("verdict_id", "msg_id", F.col("t").cast("timestamp").alias("verdict_at"), "verdict")


def test_later_merges_into_one_label_table(spark, scratch):
    inbox = spark.range(10, 16).withColumnRenamed("id", "msg_id")
    day1 = [(1, 10, "2026-01-01 08:00:00", 1), (2, 11, "2026-01-01 09:00:00", 1), (3, 12, "2026-01-02 09:00:00", 0)]
    day2 = [(4, 10, "2026-01-03 08:00:00", 0), (5, 11, "2026-01-03 09:00:00", None), (6, 13, "2026-01-04 09:00:00", 1)]
    table, once = os.path.join(scratch, "labels"), os.path.join(scratch, "once")
    labels = lambda df: sorted((r.msg_id, r.label) for r in df.collect())
    assert labels(inbox_jobs.merge_verdicts_by_day(spark, _verdicts(spark, day1), inbox, table)) == [(10, 1), (11, 1), (12, 0)]
    both = _verdicts(spark, day1 + day2)
    want = [(10, 0), (12, 0), (13, 1)]
    assert labels(inbox_jobs.merge_verdicts_by_day(spark, both, inbox, table)) == want
    assert labels(inbox_jobs.merge_verdicts_by_day(spark, both, inbox, table)) == want
    assert labels(inbox_jobs.merge_verdicts_by_day(spark, both, inbox, once)) == want
    assert not glob.glob(os.path.join(table, "_staging", "*"))


def test_experiment_keeps_its_model_and_quarantine(spark, sf0001, scratch):
    folder = os.path.join(scratch, "run")
    model_jobs._experiment(spark, sf0001, "linear-sgd", folder=folder)
    kept = spark.read.parquet(f"{folder}/coefficients")
    assert kept.count() == 58 and kept.where("std_error is null").count() == 0
    assert spark.read.parquet(f"{folder}/quarantine").count() > 0


def test_score_on_a_threshold_is_not_above_it(spark):
    df = spark.createDataFrame([(0.07, 1), (0.29, 0), (0.0, 0), (1.0, 1)], "probability double, label int")
    for r in threshold_table(df).collect():
        assert r.true_pos == sum(p > r.threshold for p in (0.07, 1.0))
        assert r.false_pos == sum(p > r.threshold for p in (0.29, 0.0))


def test_ties_are_counted_before_the_shuffle(spark):
    scores = spark.range(1000).selectExpr("0.5D as score", "cast(id % 2 as int) as label")
    frame = exact_auc(scores)
    assert frame.first().auc == 0.5
    plan = frame._jdf.queryExecution().executedPlan().toString()
    below = plan.splitlines()[max(i for i, x in enumerate(plan.splitlines()) if "Exchange" in x) + 1 :]
    assert any("partial_sum" in x for x in below)


def test_swapped_area_from_counts(spark):
    # Labels as scores, classes as labels: positives 1, 1, 0 against negatives 0, 1.
    df = spark.createDataFrame([(1, 1), (1, 1), (0, 1), (0, 0), (1, 0)], "observed int, predicted int")
    assert abs(compat_auc(df).first()[0] - (2 * (1 + 0.5) + 0.5) / 6) < 1e-12
    assert compat_auc(df.where("predicted = 1")).first()[0] == 1.0 and compat_auc(df.limit(0)).first()[0] == 0.0
