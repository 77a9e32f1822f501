"""Model fitting, experiment runs and requested runs over landed rows."""

from __future__ import annotations

import json
import os
import warnings
from dataclasses import replace
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.errors import AnalysisException, IllegalArgumentException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.draws import key_numbers
from fitloom.models.gradient import ADAGRAD, SGD, SGD_SETTINGS, fit_logistic
from fitloom.models.lbfgs import LBFGS, fit_lbfgs
from fitloom.models.linear import LinearModel
from fitloom.models.ridge import RIDGE, fit_ridge
from fitloom.operators.split import split_bucket
from fitloom.plans.dataset_experiments import _NAMES, RESULT, TASK_CELLS, _row, in_one_task
from fitloom.plans.experiment import aic, run_experiment
from fitloom.plans.report import _exists, evaluation_lines, write_small
from fitloom.sources.mail import BINARY, FEATURES, FINITE, labeled_rows, with_numbers
from fitloom.sources.tables import checkpointed, new_work_dir, read_table


def _training_rows(spark: SparkSession, data_dir: str, domain: str, seed: int = 42, train_percent: int = 70, array: str | None = None) -> DataFrame:
    lab = labeled_rows(read_table(spark, data_dir, "mail_rows"), domain, array=array)
    return lab.where(split_bucket("row_id", seed) < train_percent)


def _weights_frame(spark: SparkSession, model: LinearModel) -> DataFrame:
    return spark.createDataFrame(
        [(p, n, float(w)) for p, (n, w) in enumerate(zip(model.features, model.weights))],
        "position int, feature string, weight double",
    )


def fit_logit_sgd(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Weights of L2 logistic regression by full-batch gradient descent (classic settings: step 8.5, penalty 4, 200 iterations).

    Named weights and the loss history are kept as tables in ``folder`` (by default a new one under the shared folder).
    """
    model = fit_logistic(_training_rows(spark, data_dir, BINARY, array="x"), FEATURES, SGD, array="x")
    save_model(spark, model, folder or new_work_dir(spark, "fit"))
    return _weights_frame(spark, model)


def fit_logit_minibatch(spark: SparkSession, data_dir: str, fraction: float = 0.1, folder: str | None = None) -> DataFrame:
    """Weights of the gradient descent of :func:`fit_logit_sgd` on a fresh, repeatable batch of the rows in each step."""
    settings = replace(SGD_SETTINGS, fraction=fraction)
    model = fit_logistic(_training_rows(spark, data_dir, BINARY, array="x"), FEATURES, SGD, settings, key="row_id", array="x")
    save_model(spark, model, folder or new_work_dir(spark, "fit"))
    return _weights_frame(spark, model)


def fit_logit_adagrad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights of L2 logistic regression by AdaGrad (classic settings: step 0.01, penalty 2.3, 200 iterations)."""
    return _weights_frame(spark, fit_logistic(_training_rows(spark, data_dir, BINARY, array="x"), FEATURES, ADAGRAD, array="x"))


def fit_logit_lbfgs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights of unpenalized logistic regression without intercept, at the optimum."""
    return _weights_frame(spark, fit_lbfgs(_training_rows(spark, data_dir, BINARY, array="x"), FEATURES, array="x"))


def fit_linear_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge coefficients with standard errors, intercept last (position 57)."""
    model = fit_ridge(_training_rows(spark, data_dir, FINITE), FEATURES)
    return model.coefficients(spark)


def sgd_loss_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-iteration objective of the gradient-descent fit."""
    return fit_logistic(_training_rows(spark, data_dir, BINARY, array="x"), FEATURES, SGD, array="x").history(spark)


def adagrad_loss_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-iteration objective of the AdaGrad fit."""
    return fit_logistic(_training_rows(spark, data_dir, BINARY, array="x"), FEATURES, ADAGRAD, array="x").history(spark)


def model_fit_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fit figure of each algorithm's model summary."""
    binary = _training_rows(spark, data_dir, BINARY, array="x")
    ada = fit_logistic(binary, FEATURES, ADAGRAD, array="x")
    ridge = fit_ridge(_training_rows(spark, data_dir, FINITE), FEATURES)
    d = float(len(FEATURES))
    rows = [
        ("logit-sgd", "n_features", d),
        ("logit-lbfgs", "n_features", d),
        ("logit-adagrad", "aic", aic(binary, ada)),
        ("linear-ridge", "r2_train", ridge.r2_train),
    ]
    return spark.createDataFrame(rows, "algorithm string, fit_metric string, fit_value double")


def save_model(spark: SparkSession, model: LinearModel, folder: str) -> None:
    """Write a model's named weights, and its loss history if it has one, as tables in ``folder``."""
    model.coefficients(spark).write.parquet(f"{folder}/coefficients")
    if model.loss_history:
        model.history(spark).write.parquet(f"{folder}/loss_history")


def _experiment(spark: SparkSession, data_dir: str, algorithm: str, dataset: str | None = None,
                report_path: str | None = None, overwrite: bool = False, folder: str | None = None) -> DataFrame:
    """Run an experiment and keep what it produces under a folder of its own.

    ``quarantine`` holds the rows without a usable label, ``coefficients`` the
    named weights (with standard errors, for ridge), ``loss_history`` the
    objective per iteration where the algorithm has one.
    """
    mail, folder = read_table(spark, data_dir, "mail_rows"), folder or new_work_dir(spark, "experiment")
    result = run_experiment(spark, mail, algorithm, dataset=dataset, report_path=report_path, overwrite=overwrite,
                            quarantine_path=f"{folder}/quarantine")
    save_model(spark, result.model, folder)
    return result.evaluation


def experiment_logit_sgd(spark: SparkSession, data_dir: str, dataset: str | None = None, report_path: str | None = None,
                          overwrite: bool = False) -> DataFrame:
    """End-to-end gradient-descent experiment over landed rows (all files unless ``dataset``)."""
    return _experiment(spark, data_dir, "logit-sgd", dataset, report_path, overwrite)


def experiment_logit_lbfgs(spark: SparkSession, data_dir: str, dataset: str | None = None, report_path: str | None = None,
                          overwrite: bool = False) -> DataFrame:
    """End-to-end unpenalized logistic experiment."""
    return _experiment(spark, data_dir, "logit-lbfgs", dataset, report_path, overwrite)


def experiment_logit_adagrad(spark: SparkSession, data_dir: str, dataset: str | None = None, report_path: str | None = None,
                          overwrite: bool = False) -> DataFrame:
    """End-to-end AdaGrad experiment, with AIC."""
    return _experiment(spark, data_dir, "logit-adagrad", dataset, report_path, overwrite)


def experiment_linear_ridge(spark: SparkSession, data_dir: str, dataset: str | None = None, report_path: str | None = None,
                          overwrite: bool = False) -> DataFrame:
    """End-to-end ridge experiment (the option named ``linear-sgd``)."""
    return _experiment(spark, data_dir, "linear-sgd", dataset, report_path, overwrite)


# ---------------------------------------------------------------------------
# Requested runs.


def validate_requests(requests: DataFrame) -> DataFrame:
    """Accept or reject each run request: dataset suffix, algorithm name, training share."""
    raw = F.col("algorithm")
    name = F.lower(F.trim(raw))
    mapped = (
        F.when(raw.isNull(), F.lit("logit-sgd"))
        .when(name == "logit-sgd", F.lit("logit-sgd"))
        .when(name.isin("logit-lbgfs", "logit-lbfgs"), F.lit("logit-lbfgs"))
        .when(name == "logit-adagrad", F.lit("logit-adagrad"))
        .when(name.isin("linear-sgd", "linear-ridge"), F.lit("linear-ridge"))
    )
    share = F.col("train_share")
    reason = (
        F.when(~F.coalesce(F.col("dataset").endswith(".csv"), F.lit(False)), F.lit("bad_dataset"))
        .when(mapped.isNull(), F.lit("unknown_algorithm"))
        .when(~F.coalesce((share > 0) & (share < 1), F.lit(False)), F.lit("bad_share"))
    )
    return requests.select(
        "request_id",
        reason.isNull().alias("accepted"),
        mapped.alias("algorithm"),
        reason.alias("reason"),
        F.coalesce(F.col("split_seed"), F.lit(42)).cast("int").alias("split_seed"),
    )


def validate_run_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation of every requested run."""
    return validate_requests(read_table(spark, data_dir, "run_requests"))


RUN = "request_id bigint, algorithm string, holdout_rows bigint, auc double, rmse double, error string"
#: Requests whose runs are trained together; a stop loses no more than these.
TOGETHER = 500
_BINARY_FIGURES = ["n_correct", "n_incorrect", "hit_rate", "auc"]
REPORTED = {SGD: _BINARY_FIGURES, LBFGS: _BINARY_FIGURES, ADAGRAD: [*_BINARY_FIGURES, "aic"], RIDGE: ["rmse", "r2_train"]}


def train_requests(asked: DataFrame, mail: DataFrame) -> DataFrame:
    """Evaluation and weights, or an ``error``, of each request in ``asked``, whose data sets each fit into a task.

    A task receives a data set once and trains all runs that ask for it.
    """
    own = mail.join(F.broadcast(asked.select(F.col("dataset").alias("source_file")).distinct()), "source_file", "left_semi")
    rows = with_numbers(own).where("y is not null").select(F.col("source_file").alias("dataset"), F.col("row_id").cast("string").alias("key"), "x", "y")

    def run(key: tuple, data: pd.DataFrame, runs: pd.DataFrame) -> pd.DataFrame:
        x = np.stack(data["x"]).astype(np.float64) if len(data) else np.zeros((0, len(FEATURES)))
        y, keys, found = data["y"].to_numpy(np.float64), np.array([k.encode() for k in data["key"]], "S"), []
        for r in runs.itertuples():
            error = "ValueError: no training rows"
            try:
                train = key_numbers(f"{r.split_seed}:".encode(), keys) % 100 < r.train_percent if len(data) else np.zeros(0, bool)
                (result,) = in_one_task(key[0], len(FEATURES), x, y, train, [r.algorithm])
                error = error if result[_NAMES.index("weights")] is None else None
            except ValueError as problem:  # the request's own fault
                result, error = _row(key[0], r.algorithm), f"{type(problem).__name__}: {problem}"[:1000]
            found.append((r.request_id, error, *result))
        return pd.DataFrame(found, columns=["request_id", "error", *_NAMES]).astype(object)

    return rows.groupBy("dataset").cogroup(asked.groupBy("dataset")).applyInPandas(run, f"request_id bigint, error string, {RESULT}")


def run_requests(spark: SparkSession, requests: DataFrame, mail: DataFrame, base_dir: str) -> DataFrame:
    """Run every accepted request; write its report (when it names one) under ``base_dir/request_<id>``.

    Each finished run leaves a one-row completion record (its evaluation
    figures, or what is wrong with the request) under ``base_dir/_done``.  A run that
    fails does not keep the others from running.  On a restart, requests with a record
    are skipped, so finished runs are not redone; a run interrupted before
    its record is written is simply run again, and its report is replaced.
    Runs on data sets that fit into a task are trained side by side, ``TOGETHER`` at
    a time; those on larger ones follow one after another, each as distributed jobs.
    Returns one row per accepted request with its evaluation figures.
    """
    checked = validate_requests(requests).join(
        requests.select("request_id", "dataset", "train_share", "evaluation_file"), "request_id"
    )
    done_dir = os.path.join(base_dir, "_done")
    write_small(spark, os.path.join(done_dir, "request_none"), "run.json", [])

    def report_folder(r) -> str | None:
        return os.path.join(base_dir, f"request_{r.request_id}", r.evaluation_file) if r.evaluation_file else None

    def record(r, figures: dict, error: str | None) -> None:
        known = {"request_id": r.request_id, "algorithm": r.algorithm, "error": error} | {k: figures.get(k) for k in ("holdout_rows", "auc", "rmse")}
        write_small(spark, os.path.join(done_dir, f"request_{r.request_id}"), "run.json", [json.dumps(known)])

    # One partition of requests at a time comes to the driver.
    waiting = (r for r in checked.where("accepted").orderBy("request_id").toLocalIterator()
               if not _exists(spark, os.path.join(done_dir, f"request_{r.request_id}", "run.json")))
    while some := list(islice(waiting, TOGETHER)):
        asked = spark.createDataFrame(
            [(r.request_id, r.algorithm, r.dataset, int(r.split_seed), int(round(float(r.train_share) * 100))) for r in some],
            "request_id bigint, algorithm string, dataset string, split_seed int, train_percent int")
        sizes = mail.groupBy(F.col("source_file").alias("dataset")).count().where(F.col("count") * len(FEATURES) > TASK_CELLS)
        large = {r.dataset for r in sizes.join(F.broadcast(asked.select("dataset").distinct()), "dataset", "left_semi").collect()}
        by_id = {r.request_id: r for r in some}
        trained = train_requests(asked.where(~F.col("dataset").isin(*large)) if large else asked, mail)
        lines = evaluation_lines("features", REPORTED)
        for t in checkpointed(trained.withColumn("features", F.lit(FEATURES)).withColumn("lines", lines).drop("features", "weights", "loss_history")).toLocalIterator():
            r = by_id[t.request_id]
            if report_folder(r) and not t.error:
                write_small(spark, report_folder(r), "part-00000.txt", t.lines)
            record(r, {} if t.error else t.asDict(), t.error)
        for r in (r for r in some if r.dataset in large):
            try:
                res = run_experiment(
                    spark, mail, r.algorithm, dataset=r.dataset, seed=int(r.split_seed),
                    train_percent=int(round(float(r.train_share) * 100)), report_path=report_folder(r), overwrite=True,
                )
                record(r, res.evaluation.first().asDict(), None)
            except (ValueError, AnalysisException, IllegalArgumentException) as problem:  # the request's own fault
                record(r, {}, f"{type(problem).__name__}: {problem}"[:1000])
            except Exception as problem:  # perhaps a lost executor: no record, so that the next start tries again
                warnings.warn(f"request {r.request_id} did not finish: {problem}"[:1000], stacklevel=2)
    return spark.read.schema(RUN).json(os.path.join(done_dir, "request_*"))


def run_requested_experiments(spark: SparkSession, data_dir: str, base_dir: str | None = None) -> DataFrame:
    """Run all accepted requests against the landed rows, resuming after a stop."""
    base = base_dir or new_work_dir(spark, "runs")
    return run_requests(spark, read_table(spark, data_dir, "run_requests"), read_table(spark, data_dir, "mail_rows"), base)


VALIDATE_RUN_REQUESTS_SQL = """
WITH m AS (SELECT request_id, dataset, train_share, split_seed,
                  CASE WHEN algorithm IS NULL THEN 'logit-sgd'
                       WHEN lower(trim(algorithm)) = 'logit-sgd' THEN 'logit-sgd'
                       WHEN lower(trim(algorithm)) IN ('logit-lbgfs', 'logit-lbfgs') THEN 'logit-lbfgs'
                       WHEN lower(trim(algorithm)) = 'logit-adagrad' THEN 'logit-adagrad'
                       WHEN lower(trim(algorithm)) IN ('linear-sgd', 'linear-ridge') THEN 'linear-ridge' END AS algorithm
           FROM run_requests),
r AS (SELECT *, CASE WHEN NOT coalesce(suffix(dataset, '.csv'), false) THEN 'bad_dataset'
                     WHEN algorithm IS NULL THEN 'unknown_algorithm'
                     WHEN NOT coalesce(train_share > 0 AND train_share < 1, false) THEN 'bad_share' END AS reason FROM m)
SELECT request_id, reason IS NULL AS accepted, algorithm, reason, coalesce(split_seed, 42)::INTEGER AS split_seed FROM r
"""
