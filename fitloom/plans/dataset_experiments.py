"""Every algorithm on every data set of a table: fitted, evaluated and reported in one run.

Data sets may number thousands and differ in width.  Spark deals them out, and
a task trains all models of the data sets it receives.  One that would burden a
task is trained by distributed passes instead; both ways share the trainers.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.models.blocks import FeatureBlocks
from fitloom.models.gradient import ADAGRAD, SGD, descend
from fitloom.models.joint import JointRows
from fitloom.models.lbfgs import LBFGS, newton
from fitloom.models.local import LocalRows
from fitloom.models.moments import Moments, solve_ridge
from fitloom.models.ridge import RIDGE
from fitloom.operators.metrics import rmse
from fitloom.operators.split import split_bucket
from fitloom.plans.evaluation import binary_summary
from fitloom.plans.experiment import THRESHOLDS
from fitloom.plans.report import ReportExists, _exists, evaluation_lines
from fitloom.sources import csv_datasets
from fitloom.sources.mail import FEATURES, label_quarantine, with_numbers
from fitloom.sources.tables import checkpointed, new_work_dir, read_table

ALGORITHMS = (SGD, LBFGS, ADAGRAD, RIDGE)
#: Feature cells of a data set that one task takes at most (32 MB); larger ones are trained by distributed passes.
TASK_CELLS = 4_000_000

FIGURES = ("holdout_rows bigint, n_variables int, n_correct bigint, n_incorrect bigint, hit_rate double, auc double, "
           "aic double, rmse double, r2_train double")
RESULT = f"dataset string, algorithm string, {FIGURES}, weights array<double>, intercept double, loss_history array<double>"
_NAMES = [part.split()[0] for part in RESULT.split(", ")]


def _row(dataset: str, algorithm: str, **figures) -> tuple:
    given = {"dataset": dataset, "algorithm": algorithm, **figures}
    return tuple(given.get(name) for name in _NAMES)


def area_under_curve(score: np.ndarray, label: np.ndarray) -> float | None:
    """Exact area under the ROC curve; ties count one half, None without both classes."""
    _, at = np.unique(score, return_inverse=True)
    pos, neg = np.bincount(at, label), np.bincount(at, 1 - label)
    if not pos.sum() or not neg.sum():
        return None
    return float(pos @ (np.cumsum(neg) - neg / 2) / (pos.sum() * neg.sum()))


def _fit(algorithm: str, rows, names: list[str]):
    return newton(rows, names) if algorithm == LBFGS else descend(rows, names, algorithm)


def in_one_task(dataset: str, width: int, x: np.ndarray, y: np.ndarray, train: np.ndarray, algorithms: Sequence[str] = ALGORITHMS) -> list[tuple]:
    """Result rows of one data set: features ``x``, finite labels ``y``, and which rows train."""
    out, names = [], [str(i) for i in range(width)]
    two = np.isin(y, (0.0, 1.0))
    for algorithm in algorithms:
        own = np.ones_like(two) if algorithm == RIDGE else two
        test = own & ~train
        figures = {"holdout_rows": int(test.sum()), "n_variables": width}
        if not (own & train).any():
            out.append(_row(dataset, algorithm, **figures))
            continue
        if algorithm == RIDGE:
            w, b, figures["r2_train"] = solve_ridge(Moments.of(x[own & train], y[own & train]))
            figures["rmse"] = float(np.sqrt(np.mean((x[test] @ w + b - y[test]) ** 2))) if test.any() else None
            out.append(_row(dataset, algorithm, **figures, weights=w.tolist(), intercept=b))
            continue
        rows = LocalRows(x[own & train], y[own & train])
        model = _fit(algorithm, rows, names)
        with np.errstate(over="ignore", invalid="ignore"):
            score = 1.0 / (1.0 + np.exp(-(x[test] @ np.array(model.weights))))
        correct = int(((score > THRESHOLDS[algorithm]) == (y[test] == 1)).sum())
        figures |= {"n_correct": correct, "n_incorrect": len(score) - correct,
                    "hit_rate": correct / len(score) if len(score) else None, "auc": area_under_curve(score, y[test])}
        if algorithm == ADAGRAD:
            figures["aic"] = 2.0 * width + 2.0 * model.extra["train_loss"]
        out.append(_row(dataset, algorithm, **figures, weights=model.weights, loss_history=model.loss_history))
    return out


def in_many_tasks(dataset: str, width: int, rows: DataFrame) -> list[tuple]:
    """The same rows for a data set of any size: ``rows`` has ``x``, ``y`` and ``train``."""
    names = [f"x{i}" for i in range(width)]
    wide = rows.where("y is not null").select("train", "y", *[F.get("x", F.lit(i)).alias(c) for i, c in enumerate(names)])
    two, out = wide.where("y in (0, 1)"), []
    with FeatureBlocks(two.where("train"), names, "y") as blocks:
        for algorithm in ALGORITHMS[:3]:
            model = _fit(algorithm, blocks, names) if blocks.n_rows else None
            tested = two.where("not train").select(F.col("y").alias("label"), (model.probability() if model else F.lit(None).cast("double")).alias("probability"))
            if not model:
                out.append(_row(dataset, algorithm, holdout_rows=tested.count(), n_variables=width))
                continue
            s = binary_summary(tested, threshold=THRESHOLDS[algorithm]).first()
            loss = model.extra.get("train_loss")
            out.append(_row(dataset, algorithm, holdout_rows=s.n_rows, n_variables=width, n_correct=s.n_correct, n_incorrect=s.n_incorrect,
                            hit_rate=s.hit_rate, auc=s.auc, aic=2.0 * width + 2.0 * loss if algorithm == ADAGRAD else None,
                            weights=model.weights, loss_history=model.loss_history))
    with JointRows(wide.where("train"), names, ["y"]) as joint:
        (m,) = joint.moments(["y"])
    w, b, r2 = solve_ridge(m) if m.n else (None, None, None)
    tested = wide.where("not train")
    if m.n:
        at = sum((F.col(c) * F.lit(float(v)) for c, v in zip(names, w, strict=True)), F.lit(float(b)))
        r = rmse(tested.select(F.col("y").alias("observed"), at.alias("predicted"))).first()
        out.append(_row(dataset, RIDGE, holdout_rows=r.n_rows, n_variables=width, rmse=r.rmse, r2_train=r2, weights=w.tolist(), intercept=b))
    else:
        out.append(_row(dataset, RIDGE, holdout_rows=tested.count(), n_variables=width))
    return out


def evaluate_datasets(rows: DataFrame, task_cells: int = TASK_CELLS) -> DataFrame:
    """Four result rows, one per algorithm, for every ``dataset`` of ``rows``.

    ``rows`` has ``dataset, width``, the features ``x`` as an array of that width, the
    label ``y`` (null where unusable) and ``train``, false for holdout rows.
    Classifiers use labels of 0 and 1, ridge regression all.  Without training
    rows only the counts are known.
    """
    spark = rows.sparkSession
    rows = checkpointed(rows.withColumn("x", F.when(F.col("y").isNotNull(), F.col("x"))))
    sizes = rows.groupBy("dataset").agg(F.max("width").alias("width"), F.count("y").alias("n"))
    large = checkpointed(sizes.where(F.col("n") * F.col("width") > task_cells))

    def run(keys: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        width = int(pdf["width"].iloc[0])
        own = pdf[pdf["y"].notna()]
        x = np.stack(own["x"]).astype(np.float64) if len(own) else np.zeros((0, width))
        found = in_one_task(keys[0], width, x, own["y"].to_numpy(np.float64), own["train"].to_numpy(bool))
        return pd.DataFrame(found, columns=_NAMES).astype(object)

    small = rows.join(large.select("dataset"), "dataset", "left_anti")
    results = small.groupBy("dataset").applyInPandas(run, RESULT)
    # Each of these holds over ``task_cells`` cells, so there are few beside the size of the table.
    for r in large.orderBy("dataset").toLocalIterator():
        found = in_many_tasks(r.dataset, r.width, rows.where(F.col("dataset") == r.dataset))
        results = results.union(spark.createDataFrame(found, RESULT))
    return results


def _keep(results: DataFrame, names: DataFrame, folder: str, overwrite: bool) -> DataFrame:
    """Store results with named weights and one text report per data set and algorithm; the stored results."""
    spark = results.sparkSession
    mode = "overwrite" if overwrite else "errorifexists"
    results.join(names, "dataset", "left").write.mode(mode).parquet(f"{folder}/results")
    stored = spark.read.parquet(f"{folder}/results")
    lines = stored.select("dataset", "algorithm", F.posexplode(evaluation_lines("features")).alias("n", "line"))
    (lines.repartition("dataset", "algorithm").sortWithinPartitions("dataset", "algorithm", "n").select("dataset", "algorithm", "line")
     .write.mode(mode).partitionBy("dataset", "algorithm").text(f"{folder}/reports"))
    return stored


def _new_folder(spark: SparkSession, folder: str | None, overwrite: bool) -> str:
    """The folder to write to; one that holds reports is refused before anything is trained."""
    folder = folder or new_work_dir(spark, "dataset-experiments")
    if not overwrite and _exists(spark, f"{folder}/reports"):
        raise ReportExists(f"{folder} has reports; pass overwrite=True to replace them")
    return folder


def experiment_by_dataset(spark: SparkSession, data_dir: str, folder: str | None = None, overwrite: bool = False) -> DataFrame:
    """Evaluation of each algorithm on each landed file.

    ``folder`` (by default a new one under the shared folder) receives the
    quarantined rows, results with named weights and text reports.
    """
    folder = _new_folder(spark, folder, overwrite)
    mail = read_table(spark, data_dir, "mail_rows")
    label_quarantine(mail).write.mode("overwrite" if overwrite else "errorifexists").parquet(f"{folder}/quarantine")
    rows = with_numbers(mail).select(F.col("source_file").alias("dataset"), F.lit(len(FEATURES)).alias("width"), "x", "y",
                                     (split_bucket("row_id") < 70).alias("train"))
    names = mail.select(F.col("source_file").alias("dataset")).distinct().withColumn("features", F.lit(FEATURES))
    stored = _keep(evaluate_datasets(rows), names, folder, overwrite)
    return stored.withColumnRenamed("dataset", "source_file").drop("features", "weights", "intercept", "loss_history")


def experiment_csv_files(spark: SparkSession, data_dir: str, folder: str | None = None, overwrite: bool = False) -> DataFrame:
    """Evaluation of each algorithm on each whole labeled CSV file, whatever its columns.

    ``folder`` receives the same as in :func:`experiment_by_dataset`, with the files' own feature names.
    """
    folder = _new_folder(spark, folder, overwrite)
    lines = read_table(spark, data_dir, "csv_datasets")
    heads = checkpointed(csv_datasets.headers(lines))
    rows = csv_datasets.numeric_rows(lines, heads)
    csv_datasets.quarantine(rows).write.mode("overwrite" if overwrite else "errorifexists").parquet(f"{folder}/quarantine")
    usable = rows.select(F.col("file_name").alias("dataset"), "width", "x", "y", (split_bucket("line_no") < 70).alias("train"))
    names = heads.select(F.col("file_name").alias("dataset"), "features")
    stored = _keep(evaluate_datasets(usable), names, folder, overwrite)
    figures = [part.split()[0] for part in FIGURES.split(", ")]
    return stored.select(F.col("dataset").alias("file_name"), "algorithm", "features", *figures)
