import math
import os

import pytest

from fitloom.plans.experiment import run_experiment
from fitloom.plans.report import bounded_lines
from fitloom.sources.labeled_csv import read_labeled_csv_file
from fitloom.sources.tables import read_table


def _write(path, text):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_dirty_csv_file(spark, scratch):
    path = os.path.join(scratch, "dirty.csv")
    # A made-up upload with awkward names and dirty cells.
    _write(path, "a.b,c;,y\n1.5,abc,1\n 2 ,1e3,0\n,inf,1\n")
    names, df = read_labeled_csv_file(spark, path)
    assert names == ["a.b", "c;"]
    rows = [tuple(r) for r in df.collect()]
    assert rows == [(1.5, 0.0, 1.0), (2.0, 1000.0, 0.0), (0.0, 0.0, 1.0)]


@pytest.mark.parametrize("bad", ["spam", ""])
def test_unreadable_label_fails_the_read(spark, scratch, bad):
    path = os.path.join(scratch, f"bad{len(bad)}.csv")
    _write(path, f"a,y\n1,1\n2,{bad}\n")
    _, df = read_labeled_csv_file(spark, path)
    with pytest.raises(Exception):
        df.collect()


def test_csv_round_trip(spark, scratch):
    src = spark.createDataFrame([(0.5, 2.0, 1.0), (1e-3, 0.0, 0.0)], "x1 double, x2 double, y double")
    out = os.path.join(scratch, "rt")
    src.coalesce(1).write.option("header", True).csv(out)
    names, df = read_labeled_csv_file(spark, out)
    assert names == ["x1", "x2"]
    assert sorted(tuple(r) for r in df.collect()) == sorted([(0.5, 2.0, 1.0), (1e-3, 0.0, 0.0)])


def test_compat_reports(spark, sf0001, scratch):
    mail = read_table(spark, sf0001, "mail_rows")
    ridge = run_experiment(spark, mail, "linear-sgd", compat=True, report_path=os.path.join(scratch, "r"))
    lines = bounded_lines(ridge.report)
    assert any(line.startswith("RMSE -> ") for line in lines) and any(line.startswith("R2 -> ") for line in lines)
    coef = [line for line in lines if " | " in line]
    assert len(coef) == 57 and all(len(line.split(" | ")[1]) <= 15 for line in coef)
    lb = run_experiment(spark, mail, "logit-lbgfs", compat=True)
    e = lb.evaluation.first()
    assert e.n_correct + e.n_incorrect == e.holdout_rows
    assert 0.0 <= e.auc <= 1.0
    assert any(line.startswith("True positives:  -> ") for line in bounded_lines(lb.report))
    default = run_experiment(spark, mail, "logit-lbfgs").evaluation.first()
    assert default.holdout_rows == e.holdout_rows and math.isclose(default.hit_rate, e.hit_rate)
