import datetime as dt
import os

import pytest
from fitloom.plans.report import ReportExists, read_report, render_evaluation, render_stats, write_report


def test_evaluation_report_lines(spark):
    ev = spark.createDataFrame([("m1", 10, 2, 7, 3, 70.0, None)],
                               "set_name string, eval_rows bigint, n_variables int, n_correct bigint, "
                               "n_incorrect bigint, hit_rate_pct double, auc double")
    coef = spark.createDataFrame([(1, "a_rather_long_feature_name", 0.0123456789), (0, "w00", -2.0)],
                                 "position int, feature string, weight double")
    lines = [r.line for r in render_evaluation(ev, coef, ["n_correct", "n_incorrect", "hit_rate_pct", "auc"])
             .orderBy("line_no").collect()]
    assert lines == [
        "Model evaluation, summary of the run.",
        "Model: m1",
        "evaluation set size:   10",
        "number of variables:   2",
        "n_correct -> 7.00000000e+00",
        "n_incorrect -> 3.00000000e+00",
        "hit_rate_pct -> 7.00000000e+01",
        "auc -> null",
        "variable name          coefficient",
        "w00                  | -2.00000000e+00",
        "a_rather_long_featur | 1.23456789e-02",
    ]


def test_stats_report_lines(spark):
    stats = spark.createDataFrame([(0, "a", 3, 1.0, 2.0), (1, "b", 3, 0.5, None)],
                                  "position int, feature string, n_rows bigint, mean double, variance double")
    lines = [r.line for r in render_stats(stats).orderBy("line_no").collect()]
    assert lines == ["number of observations: 3", "column means", "\ta: 1.00000000e+00", "\tb: 5.00000000e-01",
                     "column variances", "\ta: 2.00000000e+00", "\tb: null"]


def test_write_report_round_trip(spark, scratch):
    lines = spark.createDataFrame([(i, f"line {i}") for i in range(1, 40)], "line_no int, line string")
    target = os.path.join(scratch, "deep", "folder", "report")
    assert write_report(lines, None) is False
    assert write_report(lines, target)
    back = [(r.line_no, r.line) for r in read_report(spark, target).orderBy("line_no").collect()]
    assert back == [(i, f"line {i}") for i in range(1, 40)]
    with pytest.raises(ReportExists):
        write_report(lines, target)
    assert write_report(lines.limit(3), target, overwrite=True)
    assert read_report(spark, target).count() == 3


def _v(spark, rows):
    return spark.createDataFrame(rows, "verdict_id bigint, msg_id bigint, verdict_at timestamp, verdict int")
