"""Choosing a model by cross-validation, and backtests of regular retraining."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.time import utc_date, utc_month
from fitloom.models.joint import JointRows
from fitloom.models.linear import LinearModel
from fitloom.models.moments import Moments, solve_ridge
from fitloom.models.ridge import RIDGE
from fitloom.operators.metrics import exact_auc
from fitloom.plans.model_jobs import save_model
from fitloom.sources.inbox import distinct_messages, scorable
from fitloom.sources.mail import BINARY, FEATURES, labeled_rows
from fitloom.sources.tables import collect_bounded, new_work_dir, read_table

LOGIT = "logit"
CANDIDATES = tuple((LOGIT, p) for p in (0.23, 2.3, 23.0)) + tuple((RIDGE, p) for p in (0.04, 0.4, 4.0))


def cross_validate(rows: DataFrame, features: list[str], fold: str, folds: int, candidates=CANDIDATES) -> tuple[DataFrame, LinearModel | None]:
    """Mean AUC of each candidate over the folds, and the best one fitted to all rows.

    ``rows`` has ``label`` (0 or 1) and the column ``fold`` (0, 1, ...).  All
    logistic fits of all folds share their passes; ridge models come from the
    moments of the folds, each training set being the sum of the others.  The
    table has ``algorithm, penalty, mean_auc, chosen``; folds without both
    classes are left out of the mean.  Without rows no model is returned.
    """
    outside = [F.when(F.col(fold) != k, F.col("label")).alias(f"outside_{k}") for k in range(folds)]
    inside = [F.when(F.col(fold) == k, F.col("label")).alias(f"inside_{k}") for k in range(folds)]
    columns = [f"outside_{k}" for k in range(folds)], [f"inside_{k}" for k in range(folds)]
    spark = rows.sparkSession
    with JointRows(rows.select(*[F.col(f"`{c}`") for c in features], *outside, *inside, F.col("label").alias("every")),
                   features, [*columns[0], *columns[1], "every"]) as joint:
        fits = [(c, k) for c in candidates for k in range(folds)]
        logit = [(f"outside_{k}", penalty) for (kind, penalty), k in fits if kind == LOGIT]
        # Models of all rows come first: those that lack a fold lie near them.
        penalties = sorted({penalty for _, penalty in logit})
        whole = dict(zip(penalties, joint.fit_logistic([("every", p) for p in penalties])[0])) if logit else {}
        weights = iter(joint.fit_logistic(logit, start=np.array([whole[p] for _, p in logit]))[0]) if logit else iter(())
        parts = joint.moments(columns[1])
        models = []
        for (kind, penalty), k in fits:
            others = sum((p for i, p in enumerate(parts) if i != k), Moments(0, parts[k].mean, parts[k].scatter))
            if kind == LOGIT:
                models.append((f"inside_{k}", next(weights), 0.0))
            else:
                w, b, _ = solve_ridge(others, penalty) if others.n else ([0.0] * len(features), 0.0, None)
                models.append((f"inside_{k}", w, b))
        areas = {r.model: r.auc for r in exact_auc(joint.scores(models), "score", "label", by=["model"]).collect()}
        table = []
        for i, (kind, penalty) in enumerate(candidates):
            known = [a for k in range(folds) if (a := areas.get(i * folds + k)) is not None]
            table.append((kind, penalty, sum(known) / len(known) if known else None))
        best = max(range(len(table)), key=lambda i: (table[i][2] if table[i][2] is not None else -1.0, -i))
        kind, penalty, _ = table[best]
        total = sum(parts[1:], parts[0])
        model = None
        if total.n:
            w, b, r2 = (whole[penalty], None, None) if kind == LOGIT else solve_ridge(total, penalty)
            model = LinearModel(kind, list(features), [float(v) for v in w], b, n_train=total.n, r2_train=r2, extra={"penalty": penalty})
    result = [(*row, i == best) for i, row in enumerate(table)]
    return spark.createDataFrame(result, "algorithm string, penalty double, mean_auc double, chosen boolean"), model


def select_model(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Choose among logistic and ridge models by five-fold cross-validation on the landed rows.

    The chosen model is refitted to all rows; its named weights are kept as a
    table in ``folder`` (by default a new one under the shared folder).
    """
    digest = F.md5(F.concat(F.lit("42:"), F.col("row_id").cast("string")))
    fold = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % 5).cast("int")
    rows = labeled_rows(read_table(spark, data_dir, "mail_rows"), BINARY).withColumn("fold", fold)
    table, model = cross_validate(rows, FEATURES, "fold", 5)
    if model:
        save_model(spark, model, folder or new_work_dir(spark, "selection"))
    return table


def monthly_backtest(inbox: DataFrame, verdicts: DataFrame, penalty: float = 2.3) -> tuple[DataFrame, DataFrame]:
    """What a scorer retrained at the start of each month would have achieved in it, and its weights.

    For a month, training rows are the messages that arrived before it, with
    the latest verdict given before it; test rows are its own messages with
    their latest verdict of all.  Each month is a label column of the same
    cached rows, so all fits share their passes.
    """
    spark = inbox.sparkSession
    months = [r.month for r in collect_bounded(inbox.select(utc_month("arrived_at").alias("month")).distinct().orderBy("month"), 1200, "list of months")]
    verdict = F.struct("verdict_at", "verdict_id", "verdict")
    known = verdicts.groupBy("msg_id").agg(
        F.max(verdict)["verdict"].alias("last"),
        *[F.max(F.when(utc_date("verdict_at") < F.lit(m), verdict))["verdict"].alias(f"known_{i}") for i, m in enumerate(months)])
    clean = lambda x: F.when(F.abs(x) < float("inf"), x).otherwise(0.0)
    messages = distinct_messages(inbox).where(scorable(F.col("features"), len(FEATURES))).join(known, "msg_id")
    label = lambda c, when: F.when(F.col(c).isin(0, 1) & when, F.col(c).cast("double"))
    arrived = utc_month("arrived_at")
    rows = messages.select(
        *[clean(F.get("features", F.lit(i))).alias(c) for i, c in enumerate(FEATURES)],
        *[label(f"known_{i}", arrived < F.lit(m)).alias(f"train_{i}") for i, m in enumerate(months)],
        *[label("last", arrived == F.lit(m)).alias(f"test_{i}") for i, m in enumerate(months)])
    results, coefficients = [], []
    if months:
        names = [[f"{part}_{i}" for i in range(len(months))] for part in ("train", "test")]
        with JointRows(rows, FEATURES, [*names[0], *names[1]]) as joint:
            weights, trained = joint.fit_logistic([(c, penalty) for c in names[0]])
            scored = joint.scores([(c, w, 0.0) for c, w in zip(names[1], weights, strict=True)])
            found = {r.model: r for r in exact_auc(scored, "score", "label", by=["model"], threshold=0.0).collect()}
        for i, month in enumerate(months):
            tested = found[i].n_pos + found[i].n_neg if i in found else 0
            valid = bool(trained[i] and tested)
            results.append((month, int(trained[i]), tested, found[i].n_correct / tested if valid else None, found[i].auc if valid else None))
            if trained[i]:
                coefficients += [(month, p, c, float(w)) for p, (c, w) in enumerate(zip(FEATURES, weights[i], strict=True))]
    return (spark.createDataFrame(results, "month date, train_rows bigint, test_rows bigint, hit_rate double, auc double"),
            spark.createDataFrame(coefficients, "month date, position int, feature string, weight double"))


def backtest_monthly_retrain(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Hit rate and AUC of a monthly retrained scorer, each month judged with what was known before it.

    Every month's weights are kept as a table in ``folder`` (by default a new one under the shared folder).
    """
    table, weights = monthly_backtest(read_table(spark, data_dir, "inbox_rows"), read_table(spark, data_dir, "verdicts"))
    weights.write.parquet(f"{folder or new_work_dir(spark, 'backtest')}/weights")
    return table
