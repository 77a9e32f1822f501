"""Jobs over landed labeled rows (``mail_rows``).

Each job takes ``(spark, data_dir)`` and returns a DataFrame.  Where the
result can be stated in SQL, a DuckDB query computing the same rows sits
beside the job as a module constant; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fitloom.functions.time import utc_date
from fitloom.functions.text import normalize_mailbox
from fitloom.operators import stats as ops_stats
from fitloom.operators.metrics import rmse as rmse_metric
from fitloom.operators.objectives import gradient_rows, loss_and_gradient
from fitloom.operators.scoring import load_weight_set
from fitloom.operators.split import split_bucket, split_part
from fitloom.sources import mail as mail_src
from fitloom.sources.mail import BINARY, FEATURES, FINITE
from fitloom.sources.tables import checkpointed, read_table

# ---------------------------------------------------------------------------
# DuckDB building blocks for the reference queries.

NUMBER_RE_SQL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def _num_sql(cell: str) -> str:
    """DuckDB: trimmed text as a finite double, else NULL."""
    t = f"trim({cell})"
    v = f"TRY_CAST({t} AS DOUBLE)"
    return f"(CASE WHEN regexp_full_match({t}, '{NUMBER_RE_SQL}') AND isfinite({v}) THEN {v} END)"


def _feat_sql(cell: str) -> str:
    return f"coalesce({_num_sql(cell)}, 0.0)"


_FEATURE_SELECT = ", ".join(f"{_feat_sql(c)} AS {c}" for c in FEATURES)
_BUCKET_SQL = "(('0x' || substr(md5('42:' || CAST(row_id AS VARCHAR)), 1, 8))::BIGINT % 100)"

LABELED_FINITE_SQL = (
    f"SELECT row_id, mailbox, source_file, {_num_sql('label')} AS label, {_FEATURE_SELECT} "
    f"FROM mail_rows WHERE {_num_sql('label')} IS NOT NULL"
)
LABELED_BINARY_SQL = (
    f"SELECT row_id, mailbox, source_file, {_num_sql('label')} AS label, {_FEATURE_SELECT} "
    f"FROM mail_rows WHERE {_num_sql('label')} IN (0.0, 1.0)"
)


def _unpivot(select_per_feature: str) -> str:
    """UNION ALL of a per-feature SELECT template over positions and names."""
    return " UNION ALL ".join(
        select_per_feature.format(p=p, c=c) for p, c in enumerate(FEATURES)
    )


# ---------------------------------------------------------------------------
# Reading and profiling.


def _mail(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "mail_rows")


def read_labeled_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric labeled table: row_id, label and the 57 features as an array."""
    lab = mail_src.labeled_rows(_mail(spark, data_dir), FINITE)
    return mail_src.with_feature_array(lab).select("row_id", "label", "features")


def label_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows whose label a strict reader refuses, with the reason."""
    return mail_src.label_quarantine(_mail(spark, data_dir), FINITE)


LABEL_QUARANTINE_SQL = f"""
SELECT row_id, source_file, line_no, label AS raw_label,
       CASE WHEN label IS NULL THEN 'null' WHEN trim(label) = '' THEN 'empty' ELSE 'not_numeric' END AS reason
FROM mail_rows WHERE {_num_sql('label')} IS NULL
"""


def coerce_cell_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature column: cells, nulls, unparsable cells and cells read as 0.0."""
    return mail_src.coerce_cell_report(_mail(spark, data_dir))


COERCE_CELL_REPORT_SQL = _unpivot(
    "SELECT {p} AS position, '{c}' AS feature, count(*)::BIGINT AS n_cells, "
    "count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS n_null, "
    "count(*) FILTER (WHERE {c} IS NOT NULL AND " + _num_sql("{c}") + " IS NULL)::BIGINT AS n_unparsable, "
    "count(*) FILTER (WHERE " + _feat_sql("{c}") + " = 0.0)::BIGINT AS n_zero FROM mail_rows"
)


def train_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Part of every distinct row_id under the keyed 70/30 split (seed 42)."""
    ids = _mail(spark, data_dir).select("row_id").distinct()
    return ids.select("row_id", split_bucket("row_id", 42).alias("bucket"), split_part("row_id", 42, 70).alias("part"))


TRAIN_HOLDOUT_SPLIT_SQL = f"""
SELECT row_id, {_BUCKET_SQL}::INTEGER AS bucket,
       CASE WHEN {_BUCKET_SQL} < 70 THEN 'train' ELSE 'holdout' END AS part
FROM (SELECT DISTINCT row_id FROM mail_rows)
"""


def split_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per part and class with the class share of each part."""
    lab = _mail(spark, data_dir).where(mail_src.usable_label(BINARY)).select(
        split_part("row_id").alias("part"), mail_src.label_value().alias("label")
    )
    counts = lab.groupBy("part", "label").agg(F.count(F.lit(1)).alias("n_rows"))
    # At most four rows: the per-part total is a tiny window.
    per_part = Window.partitionBy("part")
    return counts.select("part", "label", "n_rows", (F.col("n_rows") / F.sum("n_rows").over(per_part)).alias("share"))


SPLIT_CLASS_BALANCE_SQL = f"""
WITH l AS (SELECT CASE WHEN {_BUCKET_SQL} < 70 THEN 'train' ELSE 'holdout' END AS part, label FROM ({LABELED_BINARY_SQL})),
c AS (SELECT part, label, count(*)::BIGINT AS n_rows FROM l GROUP BY part, label)
SELECT part, label, n_rows, n_rows / sum(n_rows) OVER (PARTITION BY part) AS share FROM c
"""


def column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, mean and sample variance of every feature over labeled rows."""
    return ops_stats.column_stats(mail_src.labeled_rows(_mail(spark, data_dir), FINITE))


COLUMN_STATS_SQL = f"WITH t AS ({LABELED_FINITE_SQL}) " + _unpivot(
    "SELECT {p} AS position, '{c}' AS feature, count(*)::BIGINT AS n_rows, avg({c}) AS mean, "
    "CASE WHEN count(*) = 1 THEN 0.0 ELSE var_samp({c}) END AS variance FROM t"
)


def feature_label_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of each feature with the 0/1 label, ranked by magnitude."""
    return ops_stats.label_correlation(mail_src.labeled_rows(_mail(spark, data_dir), BINARY))


def nonzero_rate_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature and class: share of non-zero values and their mean."""
    return ops_stats.nonzero_rate_by_class(mail_src.labeled_rows(_mail(spark, data_dir), BINARY))


NONZERO_RATE_BY_CLASS_SQL = f"WITH t AS ({LABELED_BINARY_SQL}) " + _unpivot(
    "SELECT {p} AS position, label, count(*)::BIGINT AS n_rows, "
    "count(*) FILTER (WHERE {c} <> 0) / count(*) AS nonzero_share, "
    "avg({c}) FILTER (WHERE {c} <> 0) AS mean_nonzero FROM t GROUP BY label"
)


def duplicate_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row ids landed more than once and whether their copies agree."""
    return mail_src.duplicate_rows_report(_mail(spark, data_dir))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and 99th percentile of every coerced feature."""
    return ops_stats.approx_quantiles(mail_src.labeled_rows(_mail(spark, data_dir), FINITE))


def column_stats_report(spark: SparkSession, data_dir: str, report_path: str | None = None, overwrite: bool = False) -> DataFrame:
    """Column statistics, rendered and written as a text report.

    The report goes to ``report_path``, or to a fresh folder under the
    shared state folder when none is given; the statistics are returned.
    """
    from fitloom.plans.report import render_stats, write_report
    from fitloom.sources.tables import new_work_dir

    stats = checkpointed(column_stats(spark, data_dir))
    write_report(render_stats(stats), report_path or new_work_dir(spark, "stats-report"), overwrite)
    return stats


def render_stats_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The statistics report as numbered lines."""
    from fitloom.plans.report import render_stats

    return render_stats(column_stats(spark, data_dir))


# ---------------------------------------------------------------------------
# Mailboxes and arrival.


def top_spam_mailboxes(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The ``top`` normalized mailboxes with the most spam rows."""
    lab = _mail(spark, data_dir).where(mail_src.usable_label(BINARY)).select(
        normalize_mailbox("mailbox").alias("mailbox"), mail_src.label_value().alias("y")
    )
    per = lab.groupBy("mailbox").agg(
        F.count_if(F.col("y") == 1.0).alias("n_spam"), F.count(F.lit(1)).alias("n_rows")
    )
    # A top-k report: the limit is the feature.  Spark plans it as a per-partition
    # top-k followed by a merge of ``top`` rows per partition.
    ranked = per.orderBy(F.col("n_spam").desc(), F.col("mailbox").asc()).limit(top)
    order = Window.orderBy(F.col("n_spam").desc(), F.col("mailbox").asc())
    return ranked.select(F.row_number().over(order).cast("int").alias("rank"), "mailbox", "n_spam", "n_rows")


TOP_SPAM_MAILBOXES_SQL = f"""
WITH t AS (SELECT lower(trim(mailbox)) AS mailbox, label FROM ({LABELED_BINARY_SQL})),
p AS (SELECT mailbox, count(*) FILTER (WHERE label = 1)::BIGINT AS n_spam, count(*)::BIGINT AS n_rows FROM t GROUP BY mailbox)
SELECT * FROM (SELECT row_number() OVER (ORDER BY n_spam DESC, mailbox ASC)::INTEGER AS rank, mailbox, n_spam, n_rows FROM p)
WHERE rank <= 20
"""


def class_balance_by_mailbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spam share and row share of each normalized mailbox."""
    lab = _mail(spark, data_dir).where(mail_src.usable_label(BINARY)).select(
        normalize_mailbox("mailbox").alias("mailbox"), mail_src.label_value().alias("y")
    )
    per = lab.groupBy("mailbox").agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("y") == 1.0).alias("n_spam"))
    per = checkpointed(per)
    # The grand total comes from the per-mailbox counts (one number), not a second scan.
    total = per.agg(F.sum("n_rows")).first()[0] or 0
    return per.select(
        "mailbox", "n_rows", "n_spam",
        (F.col("n_spam") / F.col("n_rows")).alias("spam_rate"),
        (F.col("n_rows") / F.lit(float(total))).alias("row_share"),
    )


CLASS_BALANCE_BY_MAILBOX_SQL = f"""
WITH t AS (SELECT lower(trim(mailbox)) AS mailbox, label FROM ({LABELED_BINARY_SQL}))
SELECT mailbox, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE label = 1)::BIGINT AS n_spam,
       count(*) FILTER (WHERE label = 1) / count(*) AS spam_rate,
       count(*) / (SELECT count(*) FROM t) AS row_share
FROM t GROUP BY mailbox
"""


def late_rows_by_day(spark: SparkSession, data_dir: str, late_days: int = 3) -> DataFrame:
    """Per UTC send day: rows, rows landed more than ``late_days`` late, largest delay in hours."""
    m = _mail(spark, data_dir)
    delay_s = F.unix_micros("loaded_at") - F.unix_micros("sent_at")
    return m.groupBy(utc_date("sent_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(delay_s > F.lit(late_days * 86400 * 1_000_000)).alias("n_late"),
        (F.max(delay_s) / F.lit(3600.0 * 1_000_000)).alias("max_delay_hours"),
    )


LATE_ROWS_BY_DAY_SQL = """
SELECT CAST(sent_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE loaded_at - sent_at > INTERVAL 3 DAY)::BIGINT AS n_late,
       max(epoch_us(loaded_at) - epoch_us(sent_at)) / 3600e6 AS max_delay_hours
FROM mail_rows GROUP BY 1
"""


# ---------------------------------------------------------------------------
# Objectives and linear predictions at registered weights.


def logistic_loss(spark: SparkSession, data_dir: str, set_id: int = 1) -> DataFrame:
    """Summed logistic loss of the 0/1-labeled rows at weight set ``set_id``."""
    ws = load_weight_set(read_table(spark, data_dir, "weight_sets"), set_id)
    lab = mail_src.labeled_rows(_mail(spark, data_dir), BINARY)
    return loss_and_gradient(lab, FEATURES, ws.dense(), ws.intercept or 0.0).select("n_rows", "loss")


def logistic_gradient(spark: SparkSession, data_dir: str, set_id: int = 1) -> DataFrame:
    """Summed logistic gradient per feature at weight set ``set_id``."""
    ws = load_weight_set(read_table(spark, data_dir, "weight_sets"), set_id)
    lab = mail_src.labeled_rows(_mail(spark, data_dir), BINARY)
    wide = loss_and_gradient(lab, FEATURES, ws.dense(), ws.intercept or 0.0)
    return gradient_rows(wide, FEATURES)


def _linear_predictions(spark: SparkSession, data_dir: str, set_id: int) -> tuple[DataFrame, object]:
    ws = load_weight_set(read_table(spark, data_dir, "weight_sets"), set_id)
    lab = mail_src.labeled_rows(_mail(spark, data_dir), FINITE)
    return lab.select("row_id", F.col("label").alias("observed"), ws.margin(FEATURES).alias("predicted")), ws


def rmse(spark: SparkSession, data_dir: str, set_id: int = 4) -> DataFrame:
    """RMSE of weight set ``set_id`` used as a linear predictor of the label."""
    pred, _ = _linear_predictions(spark, data_dir, set_id)
    return rmse_metric(pred)


def predict_linear(spark: SparkSession, data_dir: str, set_id: int = 4) -> DataFrame:
    """w . x + b for every distinct labeled row, beside its observed label."""
    pred, _ = _linear_predictions(spark, data_dir, set_id)
    return pred.dropDuplicates(["row_id"])


def evaluate_linear(spark: SparkSession, data_dir: str, set_id: int = 4) -> DataFrame:
    """Holdout size, variable count and RMSE of weight set ``set_id``."""
    pred, ws = _linear_predictions(spark, data_dir, set_id)
    holdout = pred.where(split_bucket("row_id") >= 70)
    return rmse_metric(holdout).select(
        F.col("n_rows").alias("eval_rows"), F.lit(ws.n_variables).cast("int").alias("n_variables"), "rmse"
    )


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file (an experiment dataset): rows, usable 0/1 labels, spam, quarantined and copied rows.

    Run requests name one landed file as their dataset; this shows what a
    run on each file would train and evaluate on.
    """
    m = _mail(spark, data_dir).select("source_file", "row_id", "label")
    lab = mail_src.label_value()
    per_file = m.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(lab.isin(0.0, 1.0)).alias("n_binary"),
        F.count_if(lab == 1.0).alias("n_spam"),
        F.count_if(lab.isNull()).alias("n_quarantined"),
        F.count_distinct("row_id").alias("n_ids"),
    )
    return per_file.select(
        "source_file", "n_rows", "n_binary", "n_spam", "n_quarantined",
        (F.col("n_rows") - F.col("n_ids")).alias("n_copies"),
    )


DATASET_PROFILE_SQL = f"""
SELECT source_file, count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE {_num_sql('label')} IN (0.0, 1.0))::BIGINT AS n_binary,
       count(*) FILTER (WHERE {_num_sql('label')} = 1.0)::BIGINT AS n_spam,
       count(*) FILTER (WHERE {_num_sql('label')} IS NULL)::BIGINT AS n_quarantined,
       (count(*) - count(DISTINCT row_id))::BIGINT AS n_copies
FROM mail_rows GROUP BY source_file
"""


# ---------------------------------------------------------------------------
# More DuckDB reference queries.


def _weighted_margin_sql(set_id: int) -> str:
    """DuckDB: w . x + b of weight set ``set_id`` over the coerced feature columns."""
    terms = " + ".join(
        f"coalesce((SELECT weight FROM weight_sets WHERE set_id = {set_id} AND position = {p}), 0) * {c}"
        for p, c in enumerate(FEATURES)
    )
    return f"({terms} + coalesce((SELECT max(intercept) FROM weight_sets WHERE set_id = {set_id}), 0))"


LOGISTIC_LOSS_SQL = f"""
WITH t AS ({LABELED_BINARY_SQL}), m AS (SELECT label AS y, {_weighted_margin_sql(1)} AS m FROM t)
SELECT count(*)::BIGINT AS n_rows, sum(greatest(m, 0) + ln(1 + exp(-abs(m))) - y * m) AS loss FROM m
"""

LOGISTIC_GRADIENT_SQL = f"""
WITH t AS ({LABELED_BINARY_SQL}), r AS (SELECT *, 1 / (1 + exp(-{_weighted_margin_sql(1)})) - label AS r FROM t)
""" + " UNION ALL ".join(
    f"SELECT {p} AS position, '{c}' AS feature, sum(r * {c}) AS gradient FROM r" for p, c in enumerate(FEATURES)
)

_LINEAR_SQL = f"""
WITH t AS ({LABELED_FINITE_SQL}), p AS (SELECT row_id, label AS observed, {_weighted_margin_sql(4)} AS predicted FROM t)"""

RMSE_SQL = _LINEAR_SQL + """
SELECT count(*)::BIGINT AS n_rows, sqrt(avg(power(predicted - observed, 2))) AS rmse FROM p"""

PREDICT_LINEAR_SQL = _LINEAR_SQL + """
SELECT row_id, any_value(observed) AS observed, any_value(predicted) AS predicted FROM p GROUP BY row_id"""

EVALUATE_LINEAR_SQL = _LINEAR_SQL + f"""
SELECT count(*)::BIGINT AS eval_rows, (SELECT count(*) FROM weight_sets WHERE set_id = 4)::INTEGER AS n_variables,
       sqrt(avg(power(predicted - observed, 2))) AS rmse
FROM p WHERE {_BUCKET_SQL} >= 70"""

READ_LABELED_CSV_SQL = f"""
SELECT row_id, label, [{', '.join(FEATURES)}] AS features FROM ({LABELED_FINITE_SQL})"""

STREAM_INGEST_MAIL_ROWS_SQL = f"""
WITH one AS (SELECT * FROM mail_rows QUALIFY row_number() OVER (PARTITION BY row_id) = 1)
SELECT row_id, mailbox, sent_at, {_num_sql('label')} AS label, [{', '.join(_feat_sql(c) for c in FEATURES)}] AS features
FROM one WHERE {_num_sql('label')} IS NOT NULL"""

STREAM_COLUMN_STATS_SQL = f"""WITH t AS (SELECT * FROM ({LABELED_FINITE_SQL}) QUALIFY row_number() OVER (PARTITION BY row_id) = 1) """ + _unpivot(
    "SELECT {p} AS position, '{c}' AS feature, count(*)::BIGINT AS n_rows, avg({c}) AS mean, "
    "CASE WHEN count(*) = 1 THEN 0.0 ELSE var_samp({c}) END AS variance FROM t"
)

FEATURE_LABEL_CORRELATION_SQL = f"""
WITH t AS ({LABELED_BINARY_SQL}), c AS (""" + " UNION ALL ".join(
    f"SELECT {p} AS position, '{c}' AS feature, corr({c}, label) AS correlation FROM t" for p, c in enumerate(FEATURES)
) + """), k AS (SELECT CASE WHEN isnan(correlation) THEN NULL ELSE correlation END AS correlation, position, feature FROM c)
SELECT position, feature, correlation,
       CASE WHEN correlation IS NOT NULL THEN (rank() OVER (ORDER BY abs(correlation) DESC NULLS LAST))::INTEGER END AS rank
FROM k"""

DUPLICATE_ROWS_REPORT_SQL = """
SELECT row_id, count(*)::INTEGER AS copies, count(DISTINCT m) = 1 AS identical, min(source_file) AS source_file
FROM (SELECT row_id, source_file, m FROM mail_rows m) GROUP BY row_id HAVING count(*) > 1
"""
