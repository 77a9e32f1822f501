"""One experiment run: read labeled rows, split, fit, score the holdout, evaluate, report.

Algorithms (names as accepted in run requests):

* ``logit-sgd``      L2 logistic regression by full-batch gradient descent
                     (step 8.5, penalty 4, 200 iterations); class 1 when the
                     score exceeds 1e-10 (the classic setting).
* ``logit-lbfgs``    unpenalized logistic regression to its optimum
                     (the legacy spelling ``logit-lbgfs`` is accepted).
* ``logit-adagrad``  L2 logistic regression by AdaGrad (step 0.01, penalty
                     2.3); its fit figure is the AIC ``2d + 2 L(w)``.
* ``linear-ridge``   ridge regression with intercept (``linear-sgd`` is an
                     alias); reports holdout RMSE and training R squared.

Rows whose label is unusable are quarantined (returned, and written when
a folder is given).  The split is keyed on ``row_id``, so it is the same on
every run.  The report is written only when a path is given and never
replaces an existing one unless asked.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.models.gradient import ADAGRAD, SGD, fit_logistic
from fitloom.models.lbfgs import LBFGS, fit_lbfgs
from fitloom.models.linear import LinearModel
from fitloom.models.ridge import RIDGE, fit_ridge
from fitloom.operators.metrics import compat_auc, hit_counts, rmse
from fitloom.operators.scoring import threshold_class
from fitloom.operators.objectives import loss_and_gradient
from fitloom.operators.split import split_bucket
from fitloom.plans.evaluation import binary_summary
from fitloom.plans.report import refuse_existing, render_evaluation, write_report
from fitloom.sources.mail import BINARY, FEATURES, FINITE, label_quarantine, labeled_rows

ALIASES = {
    "logit-sgd": SGD,
    "logit-lbgfs": LBFGS,
    "logit-lbfgs": LBFGS,
    "logit-adagrad": ADAGRAD,
    "linear-sgd": RIDGE,
    "linear-ridge": RIDGE,
}

# Class threshold per algorithm: the gradient-descent model thresholds its
# probability at 1e-10, the others at 0.5.
THRESHOLDS = {SGD: 1e-10, LBFGS: 0.5, ADAGRAD: 0.5}


def canonical_algorithm(name: str | None) -> str | None:
    """Canonical algorithm for a requested name (null means ``logit-sgd``); None if unknown."""
    if name is None:
        return SGD
    return ALIASES.get(name.strip().lower())


@dataclass
class ExperimentResult:
    algorithm: str
    model: LinearModel
    evaluation: DataFrame
    quarantine: DataFrame
    report: DataFrame
    report_written: bool


# Metric names in the legacy report format.
COMPAT_LABELS = {
    "n_correct": "True positives: ",
    "n_incorrect": "False positives: ",
    "hit_rate": "Hit rate (%): ",
    "auc": "Area under ROC curve: ",
    "rmse": "RMSE",
    "r2_train": "R2",
}


def _compat_binary(holdout: DataFrame, model: LinearModel, algo: str) -> dict:
    """The legacy evaluation: hard classes (or AdaGrad's p / (1 + p)) and the swapped-role area."""
    p = model.probability()
    if algo == ADAGRAD:
        predicted = p / (F.lit(1.0) + p)
    else:
        predicted = threshold_class(p, THRESHOLDS[algo]).cast("double")
    rows = holdout.select(F.col("label").alias("observed"), predicted.alias("predicted"))
    rows = rows.withColumn("cls", threshold_class(F.col("predicted"), 0.5))
    counts = hit_counts(rows, "observed", "cls").first()
    area = compat_auc(rows, "observed", "cls").first()["auc_swapped"]
    n = int(counts["n_correct"]) + int(counts["n_incorrect"])
    return {
        "holdout_rows": n,
        "n_variables": model.n_variables,
        "n_correct": int(counts["n_correct"]),
        "n_incorrect": int(counts["n_incorrect"]),
        "hit_rate": counts["hit_rate"],
        "auc": area,
    }


def fit_model(train: DataFrame, algorithm: str, array: str | None = None) -> LinearModel:
    """Fit ``algorithm``; ``array`` names a column with all features, for logistic regression."""
    if algorithm in (SGD, ADAGRAD):
        return fit_logistic(train, FEATURES, algorithm, array=array)
    if algorithm == LBFGS:
        return fit_lbfgs(train, FEATURES, array=array)
    if algorithm == RIDGE:
        return fit_ridge(train, FEATURES)
    raise ValueError(f"unknown algorithm {algorithm!r}")


def aic(train: DataFrame, model: LinearModel) -> float:
    """``2d + 2 L(w)`` with the summed logistic loss over the training rows.

    Trainers that already evaluated the loss at their final weights record
    it; otherwise one pass over ``train`` computes it.
    """
    loss = model.extra.get("train_loss")
    if loss is None:
        loss = loss_and_gradient(train, model.features, model.weights).select("loss").first()["loss"]
    return 2.0 * model.n_variables + 2.0 * float(loss)


def run_experiment(
    spark: SparkSession,
    mail: DataFrame,
    algorithm: str | None = "logit-sgd",
    dataset: str | None = None,
    seed: int = 42,
    train_percent: int = 70,
    report_path: str | None = None,
    overwrite: bool = False,
    quarantine_path: str | None = None,
    compat: bool = False,
) -> ExperimentResult:
    """Run one experiment over landed rows (optionally one ``source_file``).

    With ``compat=True`` the evaluation reproduces the legacy report's
    numbers: gradient-descent and L-BFGS models are evaluated on hard
    classes with the area computed with score and label roles swapped,
    AdaGrad scores are ``p / (1 + p)``, the linear model reports standard
    errors as its coefficients, AdaGrad's AIC is 0.0, and the report uses
    the legacy metric names and number text.
    """
    algo = canonical_algorithm(algorithm)
    if algo is None:
        raise ValueError(f"unknown algorithm {algorithm!r}")
    refuse_existing(spark, report_path, overwrite)  # before anything is trained
    rows = mail if dataset is None else mail.where(F.col("source_file") == dataset)
    domain = FINITE if algo == RIDGE else BINARY
    quarantine = label_quarantine(rows, domain)
    if quarantine_path:
        quarantine.write.mode("overwrite").parquet(quarantine_path)
    labeled = labeled_rows(rows, domain).withColumn("_bucket", split_bucket("row_id", seed))
    array = None if algo == RIDGE else "x"
    train = labeled_rows(rows, domain, array=array).where(split_bucket("row_id", seed) < train_percent)
    holdout = labeled.where(F.col("_bucket") >= train_percent)
    model = fit_model(train, algo, array)

    if algo == RIDGE:
        pred = holdout.select(F.col("label").alias("observed"), model.margin().alias("predicted"))
        r = rmse(pred).first()
        values = {
            "holdout_rows": int(r["n_rows"]),
            "n_variables": model.n_variables,
            "rmse": r["rmse"],
            "r2_train": model.r2_train,
        }
        schema = "holdout_rows bigint, n_variables int, rmse double, r2_train double"
        metrics = ["rmse", "r2_train"]
    elif compat:
        values = _compat_binary(holdout, model, algo)
        schema = "holdout_rows bigint, n_variables int, n_correct bigint, n_incorrect bigint, hit_rate double, auc double"
        metrics = ["n_correct", "n_incorrect", "hit_rate", "auc"]
    else:
        scored = holdout.select("label", model.probability().alias("probability"))
        s = binary_summary(scored, threshold=THRESHOLDS[algo]).first()
        values = {
            "holdout_rows": int(s["n_rows"]),
            "n_variables": model.n_variables,
            "n_correct": int(s["n_correct"]),
            "n_incorrect": int(s["n_incorrect"]),
            "hit_rate": s["hit_rate"],
            "auc": s["auc"],
        }
        schema = "holdout_rows bigint, n_variables int, n_correct bigint, n_incorrect bigint, hit_rate double, auc double"
        metrics = ["n_correct", "n_incorrect", "hit_rate", "auc"]
        if algo == ADAGRAD:
            values["aic"] = aic(train, model)
            schema += ", aic double"
            metrics.append("aic")
    evaluation = spark.createDataFrame([tuple(values.values())], schema)
    shown = model.weights
    if compat and algo == RIDGE and model.std_errors:
        shown = model.std_errors
    coefficients = spark.createDataFrame(
        [(p, n, float(w)) for p, (n, w) in enumerate(zip(model.features, shown))],
        "position int, feature string, weight double",
    )
    report_eval = evaluation.withColumn("model", F.lit(algo))
    if compat:
        report_eval = report_eval.withColumn("hit_rate", F.col("hit_rate") * 100.0) if algo != RIDGE else report_eval
        metrics = ["rmse", "r2_train"] if algo == RIDGE else ["n_correct", "n_incorrect", "hit_rate", "auc"]
    report = render_evaluation(
        report_eval, coefficients, metrics, model_col="model", size_col="holdout_rows",
        labels=COMPAT_LABELS if compat else None, compat=compat,
    )
    written = write_report(report, report_path, overwrite)
    return ExperimentResult(algo, model, evaluation, quarantine, report, written)
