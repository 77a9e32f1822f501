"""Experiments over many data sets: against single runs, hand-made files and both ways of training."""

import pytest
from pyspark.sql import functions as F

from fitloom.plans import dataset_experiments as de
from fitloom.plans.experiment import run_experiment
from fitloom.plans.report import ReportExists
from fitloom.sources import csv_datasets
from fitloom.sources.tables import read_table

FIGURES = ["holdout_rows", "n_variables", "n_correct", "n_incorrect", "hit_rate", "auc", "aic", "rmse", "r2_train"]


def by_key(frame, key):
    return {(r[key], r.algorithm): r.asDict() for r in frame.collect()}


def test_each_file_equals_a_run_of_its_own(spark, sf0001, scratch):
    got = by_key(de.experiment_by_dataset(spark, sf0001, f"{scratch}/runs"), "source_file")
    mail = read_table(spark, sf0001, "mail_rows")
    files = [r[0] for r in mail.select("source_file").distinct().collect()]
    assert set(got) == {(f, a) for f in files for a in de.ALGORITHMS}
    for algorithm in ("logit-lbfgs", "linear-ridge"):  # the others are compared below, on fewer rows
        alone = run_experiment(spark, mail, algorithm, dataset=files[0]).evaluation.first().asDict()
        row = got[files[0], algorithm]
        assert {k: row[k] for k in alone} == pytest.approx(alone, rel=1e-6)
        assert all(row[k] is None for k in FIGURES if k not in alone)
    report = spark.read.text(f"{scratch}/runs/reports").where(F.col("algorithm") == "linear-ridge")
    assert {r.value.split("|")[0].strip() for r in report.collect()} >= {"w00", "cap_total", "variable name          coefficient"}
    with pytest.raises(ReportExists):
        de.experiment_by_dataset(spark, sf0001, f"{scratch}/runs")


def test_large_data_sets_give_the_same_figures(spark):
    """A data set trained by distributed passes has the figures of one trained in a task."""
    rows = spark.range(400).select(
        F.lit("d").alias("dataset"), F.lit(3).alias("width"),
        F.array(F.sin("id"), F.cos(F.col("id") * 3), F.lit(2.0)).alias("x"),
        F.when(F.col("id") % 50 == 7, 2.0).when(F.col("id") % 50 == 8, None).otherwise((F.sin("id") + F.sin(F.col("id") * 7) > 0).cast("double")).alias("y"),
        (F.col("id") % 3 > 0).alias("train"))
    small, large = (by_key(de.evaluate_datasets(rows, n), "dataset") for n in (10_000, 100))
    assert set(small) == set(large) and len(small) == 4
    for key, row in small.items():
        for name, value in row.items():
            known = value is not None and name not in ("dataset", "algorithm")
            assert large[key][name] == (pytest.approx(value, rel=1e-6, abs=1e-9) if known else value), (key, name)


FILE = ''' "price, net" ,a.b,c;d,a.b,"say ""hi""",y
1,2,3,4,5,1

1,2,3,4,1
"1,5", 2 ,1e1,NaN,"3",0
x,1,1,1,1, 1.0\r
1,1,1,1,1,yes'''


def lines(spark, **files):
    rows = [(name, i, line) for name, text in files.items() for i, line in enumerate(text.split("\n"), 1)]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


def test_quoted_fields_and_quarantine(spark):
    table = lines(spark, f=FILE)
    heads = csv_datasets.headers(table)
    assert heads.first().features == ["price, net", "a.b", "c;d", "a.b", 'say "hi"']
    rows = csv_datasets.numeric_rows(table, heads)
    assert {r.line_no: (r.x, r.y) for r in rows.where("y is not null").collect()} == {
        2: ([1, 2, 3, 4, 5], 1), 5: ([0, 2, 10, 0, 3], 0), 6: ([0, 1, 1, 1, 1], 1)}
    assert {(r.line_no, r.reason) for r in csv_datasets.quarantine(rows).collect()} == {(4, "field_count"), (7, "bad_label")}


def test_csv_files_with_special_cases(spark, scratch):
    constant = "a,b,y\n" + "\n".join(f"{i % 7},3,1" for i in range(60))
    lines(spark, empty="only,a header", useless="a,y\n1,no\n2,", constant=constant, wide=FILE).write.parquet(f"{scratch}/csv_datasets.parquet")
    got = by_key(de.experiment_csv_files(spark, scratch), "file_name")
    assert len(got) == 16
    for name in ("empty", "useless"):
        for algorithm in de.ALGORITHMS:
            row = got[name, algorithm]
            assert (row["holdout_rows"], row["n_variables"]) == (0, 1)
            assert all(row[k] is None for k in FIGURES[2:])
    ridge = got["constant", "linear-ridge"]
    assert ridge["r2_train"] is None and ridge["rmse"] == pytest.approx(0, abs=1e-12) and ridge["features"] == ["a", "b"]
    assert got["constant", "logit-adagrad"]["auc"] is None and got["constant", "logit-adagrad"]["hit_rate"] == 1.0


def test_renamed_columns_change_nothing_else(spark, sf0001, scratch):
    table = read_table(spark, sf0001, "csv_datasets")
    renamed = table.withColumn("line", F.when(F.col("line_no") == 1, F.expr("array_join(transform(split(regexp_replace(line, '\"[^\"]*\"', 'q'), ','), (n, i) -> 'c' || i), ',')")).otherwise(F.col("line")))
    renamed.write.parquet(f"{scratch}/csv_datasets.parquet")
    got, want = by_key(de.experiment_csv_files(spark, scratch), "file_name"), by_key(de.experiment_csv_files(spark, sf0001), "file_name")
    assert set(got) == set(want)
    for key in want:
        known = {k: v for k, v in want[key].items() if k in FIGURES and v is not None}
        assert {k: v for k, v in got[key].items() if k in FIGURES and v is not None} == pytest.approx(known, rel=1e-9)
        assert got[key]["features"] == [f"c{i}" for i in range(want[key]["n_variables"])]
