import os

import numpy as np
from pyspark.sql import functions as F

from fitloom.plans import inbox_jobs, mail_jobs, model_jobs
from fitloom.plans.model_jobs import run_requests
from fitloom.plans.report import read_report
from fitloom.sources.mail import FEATURES, FINITE, labeled_rows
from fitloom.sources.tables import read_table


def test_feature_quantiles_within_rank_tolerance(spark, sf001):
    got = mail_jobs.approx_feature_quantiles(spark, sf001).collect()
    pdf = labeled_rows(read_table(spark, sf001, "mail_rows"), FINITE).select(*FEATURES).toPandas()
    n = len(pdf)
    for r in got:
        col = np.sort(pdf[r.feature].to_numpy())
        lo = np.searchsorted(col, r.value, side="left")
        hi = np.searchsorted(col, r.value, side="right")
        target = r.q * n
        # Some rank held by the returned value lies within 0.001 n of q n.
        assert lo - 0.001 * n - 1 <= target <= hi + 0.001 * n + 1, (r.feature, r.q)


def test_distinct_mailboxes_within_five_percent(spark, sf001):
    got = {r.day: r for r in inbox_jobs.approx_distinct_mailboxes(spark, sf001).collect()}
    inbox = read_table(spark, sf001, "inbox_rows")
    exact = inbox.groupBy(F.to_date("arrived_at").alias("day")).agg(
        F.count_distinct(F.lower(F.trim("mailbox"))).alias("k"), F.count(F.lit(1)).alias("n")
    ).collect()
    for r in exact:
        assert got[r.day].n_messages == r.n
        assert abs(got[r.day].n_mailboxes - r.k) <= 0.05 * r.k


def test_histogram_auc_close_to_exact(spark, sf001):
    exact = inbox_jobs.roc_auc(spark, sf001).first()
    approx = inbox_jobs.approx_roc_auc(spark, sf001).first()
    assert (approx.n_pos, approx.n_neg) == (exact.n_pos, exact.n_neg)
    assert abs(approx.auc - exact.auc) <= 0.002 * exact.auc


def test_requested_runs_resume_without_redoing(spark, sf0001, scratch):
    mail = read_table(spark, sf0001, "mail_rows")
    files = [r.source_file for r in mail.select("source_file").distinct().collect()]
    # Made-up run requests: three ridge runs, an unknown algorithm and a file without rows.
    requests = spark.createDataFrame(
        [(1, None, files[0], "linear-ridge", "rep/one.txt", 7, 0.7),
         (2, None, files[0], "LINEAR-SGD ", None, None, 0.7),
         (3, None, files[0], "svm", "rep/three.txt", 1, 0.7),
         (4, None, "no/such/file.csv", "linear-ridge", "rep/one.txt", 1, 0.7),
         (5, None, files[0], "linear-ridge", "rep/one.txt", 1, 0.7)],
        "request_id bigint, requested_at timestamp, dataset string, algorithm string, "
        "evaluation_file string, split_seed int, train_share double",
    )
    base = os.path.join(scratch, "runs")
    first = sorted(tuple(r) for r in run_requests(spark, requests, mail, base).collect())
    assert [(r[0], r[5] is None) for r in first] == [(1, True), (2, True), (4, False), (5, True)]
    assert os.path.isdir(os.path.join(base, "request_5", "rep", "one.txt"))
    assert os.path.isdir(os.path.join(base, "request_1", "rep", "one.txt"))
    stamp = os.path.getmtime(os.path.join(base, "_done", "request_1"))
    again = sorted(tuple(r) for r in run_requests(spark, requests, mail, base).collect())
    assert again == first
    assert os.path.getmtime(os.path.join(base, "_done", "request_1")) == stamp


def test_requested_runs_are_trained_together(spark, sf0001, scratch, monkeypatch):
    """Side by side, runs give the figures and reports that they give one after another."""
    mail = read_table(spark, sf0001, "mail_rows")
    file = mail.first().source_file
    # Made-up run requests.
    requests = spark.createDataFrame([(i, file, a, "out.txt", 7, 0.7) for i, a in enumerate(["logit-lbfgs", "linear-ridge"])],
                                     "request_id bigint, dataset string, algorithm string, evaluation_file string, split_seed int, train_share double")
    found = []
    for cells in (0, model_jobs.TASK_CELLS):
        monkeypatch.setattr(model_jobs, "TASK_CELLS", cells)
        if cells:
            monkeypatch.setattr(model_jobs, "run_experiment", None)
        runs = sorted(map(tuple, run_requests(spark, requests, mail, f"{scratch}/{cells}").collect()))
        reports = [[x.line for x in read_report(spark, f"{scratch}/{cells}/request_{i}/out.txt").orderBy("line_no").collect()] for i in (0, 1)]
        found.append((runs, reports))
    (a, reports_a), (b, reports_b) = found
    for x, y in zip(a, b, strict=True):
        assert x[:3] == y[:3] and x[5] is y[5] is None
        np.testing.assert_allclose([v or 0 for v in x[3:5]], [v or 0 for v in y[3:5]], rtol=1e-6)
    for x, y in zip(reports_a, reports_b, strict=True):
        assert [line[:20] for line in x] == [line[:20] for line in y] and len(x) > 57
