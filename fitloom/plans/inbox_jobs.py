"""Jobs over incoming messages, their verdicts and the registered weight sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fitloom.functions.text import normalize_mailbox
from fitloom.functions.time import utc_date, utc_month
from fitloom.models.lbfgs import fit_lbfgs
from fitloom.operators import verdicts as ops_verdicts
from fitloom.operators.metrics import (
    approx_auc,
    calibration_bins as calibration_table,
    compat_auc,
    exact_auc,
    hit_counts,
    threshold_table,
)
from fitloom.operators.scoring import load_weight_set, logistic_sets, score_messages, score_with_sets, threshold_class
from fitloom.operators.split import split_bucket
from fitloom.plans.evaluation import (
    binary_summary,
    labeled_messages,
    latest_labels,
    message_features,
    scored_labeled,
)
from fitloom.plans.report import read_report, render_evaluation, write_report
from fitloom.sources import inbox as inbox_src
from fitloom.sources.mail import FEATURES, FINITE, labeled_rows
from fitloom.sources.tables import checkpointed, collect_bounded, new_work_dir, read_table


def _inbox(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "inbox_rows")


def _verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "verdicts")


def _weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weight_sets")


# ---------------------------------------------------------------------------
# Vectors and scoring.


def inbox_vector_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per message: vector status, null and NaN element counts, copies."""
    return inbox_src.vector_check(_inbox(spark, data_dir))


def predict_probability(spark: SparkSession, data_dir: str, set_id: int = 2) -> DataFrame:
    """Probability of every message under weight set ``set_id`` (null when unscorable)."""
    ws = load_weight_set(_weights(spark, data_dir), set_id)
    return score_messages(inbox_src.feature_columns(_inbox(spark, data_dir), keep=["msg_id"]), ws).dropDuplicates(["msg_id"])


def predict_class(spark: SparkSession, data_dir: str, set_id: int = 1, threshold: float = 0.5) -> DataFrame:
    """Hard class of every message under weight set ``set_id`` (null when unscorable)."""
    probs = predict_probability(spark, data_dir, set_id)
    return probs.select("msg_id", threshold_class(F.col("probability"), threshold).alias("class"))


def score_all_weight_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of every message under every logistic weight set."""
    sets = logistic_sets(_weights(spark, data_dir))
    return score_with_sets(inbox_src.feature_columns(_inbox(spark, data_dir), keep=["msg_id"]), sets, once="msg_id")


def batch_score_inbox(spark: SparkSession, data_dir: str, set_id: int = 2, out_dir: str | None = None) -> DataFrame:
    """Score each scorable message once; write the scores table and quarantine unscorable vectors.

    Writes ``scores`` (one row per msg_id, whatever the input copies) and
    ``quarantine`` (msg_id with the reason ``null``, ``short`` or ``long``)
    as Parquet under ``out_dir`` (a fresh folder under the shared state
    folder when not given) and returns the written scores.
    """
    import os

    out = out_dir or new_work_dir(spark, "batch-scores")
    ws = load_weight_set(_weights(spark, data_dir), set_id)
    msgs = inbox_src.distinct_messages(_inbox(spark, data_dir))
    status = inbox_src.vector_status(F.col("features"))
    msgs.where(status != "ok").select("msg_id", "mailbox", "arrived_at", status.alias("reason")).write.mode(
        "overwrite"
    ).parquet(os.path.join(out, "quarantine"))
    spread = inbox_src.feature_columns(msgs, keep=["msg_id", "mailbox", "arrived_at"]).where(F.col("scored"))
    scores = spread.select("msg_id", "mailbox", "arrived_at", ws.probability(FEATURES).alias("probability")).withColumn(
        "class", threshold_class(F.col("probability"))
    )
    scores.write.mode("overwrite").parquet(os.path.join(out, "scores"))
    return spark.read.parquet(os.path.join(out, "scores"))


def explain_flagged_messages(spark: SparkSession, data_dir: str, set_id: int = 2, top: int = 3) -> DataFrame:
    """For each message that weight set ``set_id`` flags as spam, the ``top`` features that spoke most for it.

    A feature's contribution is its weight times its value; only positive ones
    are listed, the largest first, ties by position.  They are ranked inside
    the message's own row, so only the short lists are shuffled to drop copies.
    """
    ws = load_weight_set(_weights(spark, data_dir), set_id)
    catalog = collect_bounded(read_table(spark, data_dir, "feature_catalog").select("position", "name"), 100_000, "feature catalog")
    names = {r.position: r.name for r in catalog}
    rows = inbox_src.feature_columns(_inbox(spark, data_dir), keep=["msg_id"]).where("scored")
    flagged = rows.where(threshold_class(ws.probability(FEATURES)) == 1)
    parts = F.array(*[
        F.struct((-F.col(FEATURES[p]) * F.lit(w)).alias("less"), F.lit(p).alias("position"), F.lit(names.get(p)).cast("string").alias("feature"),
                 F.col(FEATURES[p]).alias("value"))
        for p, w in sorted(ws.weights.items())])
    best = F.slice(F.sort_array(F.filter(parts, lambda x: x["less"] < 0)), 1, top)
    lists = flagged.select("msg_id", best.alias("best")).dropDuplicates(["msg_id"])
    return lists.select("msg_id", F.posexplode("best").alias("i", "x")).select(
        "msg_id", (F.col("i") + 1).alias("rank"), "x.position", "x.feature", "x.value", (-F.col("x.less")).alias("contribution"))


# ---------------------------------------------------------------------------
# Evaluation against verdicts.


def hit_rate(spark: SparkSession, data_dir: str, set_id: int = 2) -> DataFrame:
    """Share of labeled messages whose class under ``set_id`` matches the latest verdict."""
    ws = load_weight_set(_weights(spark, data_dir), set_id)
    rows = scored_labeled(_inbox(spark, data_dir), _verdicts(spark, data_dir), ws)
    return hit_counts(rows.withColumn("class", threshold_class(F.col("probability"))), "label", "class")


def roc_auc(spark: SparkSession, data_dir: str, set_id: int = 2) -> DataFrame:
    """Exact AUC of ``set_id`` scores against the latest verdicts."""
    ws = load_weight_set(_weights(spark, data_dir), set_id)
    rows = scored_labeled(_inbox(spark, data_dir), _verdicts(spark, data_dir), ws)
    return exact_auc(rows, "probability", "label")


def approx_roc_auc(spark: SparkSession, data_dir: str, set_id: int = 2) -> DataFrame:
    """AUC of ``set_id`` scores from a fixed-size score histogram."""
    ws = load_weight_set(_weights(spark, data_dir), set_id)
    rows = scored_labeled(_inbox(spark, data_dir), _verdicts(spark, data_dir), ws)
    return approx_auc(rows, "probability", "label")


def evaluate_binary(spark: SparkSession, data_dir: str, set_id: int = 2) -> DataFrame:
    """One-row evaluation: set name, size, variables, counts, hit rate in percent, AUC."""
    ws = load_weight_set(_weights(spark, data_dir), set_id)
    rows = scored_labeled(_inbox(spark, data_dir), _verdicts(spark, data_dir), ws)
    s = binary_summary(rows, threshold=0.5)
    return s.select(
        F.lit(ws.set_name).alias("set_name"),
        F.col("n_rows").alias("eval_rows"),
        F.lit(ws.n_variables).cast("int").alias("n_variables"),
        "n_correct",
        "n_incorrect",
        F.when(F.col("n_rows") > 0, 100.0 * F.col("n_correct") / F.col("n_rows")).alias("hit_rate_pct"),
        "auc",
    )


def evaluate_binary_compat(spark: SparkSession, data_dir: str, set_id: int = 2) -> DataFrame:
    """The legacy report's numbers: hard classes, and the AUC with roles swapped."""
    ws = load_weight_set(_weights(spark, data_dir), set_id)
    rows = scored_labeled(_inbox(spark, data_dir), _verdicts(spark, data_dir), ws)
    rows = rows.withColumn("class", threshold_class(F.col("probability"))).persist()
    counts = hit_counts(rows, "label", "class").first()
    swapped = compat_auc(rows, "label", "class").first()["auc_swapped"]
    n = int(counts["n_correct"]) + int(counts["n_incorrect"])
    rows.unpersist()
    return spark.createDataFrame(
        [(n, int(counts["n_correct"]), int(counts["n_incorrect"]),
          100.0 * counts["n_correct"] / n if n else None, swapped)],
        "eval_rows bigint, n_correct bigint, n_incorrect bigint, hit_rate_pct double, auc_swapped double",
    )


def compare_weight_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC and hit rate of every logistic weight set on labeled messages, best first."""
    weights = _weights(spark, data_dir)
    sets = logistic_sets(weights)
    msgs = inbox_src.feature_columns(_inbox(spark, data_dir), keep=["msg_id"]).where("scored")
    per_set = score_with_sets(msgs, sets, once="msg_id").join(latest_labels(_verdicts(spark, data_dir)), "msg_id")
    a = exact_auc(per_set, "probability", "label", by=["set_id"], threshold=0.5)
    names = spark.createDataFrame([(s.set_id, s.set_name) for s in sets], "set_id int, set_name string")
    n = F.col("n_pos") + F.col("n_neg")
    out = a.join(F.broadcast(names), "set_id").select(
        "set_id", "set_name", n.alias("eval_rows"), "auc", F.when(n > 0, F.col("n_correct") / n).alias("hit_rate")
    )
    # One row per weight set: a tiny, bounded window.
    return out.withColumn("rank", F.rank().over(Window.orderBy(F.col("auc").desc_nulls_last())).cast("int"))


def auc_by_mailbox(spark: SparkSession, data_dir: str, set_id: int = 2) -> DataFrame:
    """Per normalized mailbox: class counts and AUC of ``set_id`` scores."""
    ws = load_weight_set(_weights(spark, data_dir), set_id)
    rows = scored_labeled(_inbox(spark, data_dir), _verdicts(spark, data_dir), ws)
    rows = rows.withColumn("mailbox", normalize_mailbox("mailbox"))
    return exact_auc(rows, "probability", "label", by=["mailbox"])


def hit_rate_by_mailbox_day(spark: SparkSession, data_dir: str, set_id: int = 2) -> DataFrame:
    """Per normalized mailbox and UTC arrival day: rows, correct rows and hit rate."""
    ws = load_weight_set(_weights(spark, data_dir), set_id)
    rows = scored_labeled(_inbox(spark, data_dir), _verdicts(spark, data_dir), ws)
    rows = rows.select(
        normalize_mailbox("mailbox").alias("mailbox"),
        utc_date("arrived_at").alias("day"),
        "label",
        threshold_class(F.col("probability")).alias("class"),
    )
    h = hit_counts(rows, "label", "class", by=["mailbox", "day"])
    return h.select("mailbox", "day", (F.col("n_correct") + F.col("n_incorrect")).alias("n_rows"), "n_correct", "hit_rate")


def roc_curve(spark: SparkSession, data_dir: str, set_id: int = 2, steps: int = 100) -> DataFrame:
    """True and false positives, rates and precision of ``set_id`` at thresholds 0, 0.01, ..., 1."""
    ws = load_weight_set(_weights(spark, data_dir), set_id)
    rows = scored_labeled(_inbox(spark, data_dir), _verdicts(spark, data_dir), ws)
    return threshold_table(rows, "probability", "label", steps)


def calibration_bins(spark: SparkSession, data_dir: str, set_id: int = 2) -> DataFrame:
    """Observed spam rate against mean probability in ten probability bins."""
    ws = load_weight_set(_weights(spark, data_dir), set_id)
    rows = scored_labeled(_inbox(spark, data_dir), _verdicts(spark, data_dir), ws)
    return calibration_table(rows, "probability", "label")


def score_drift_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per logistic set and UTC arrival day: scored messages, mean score, flagged share."""
    sets = logistic_sets(_weights(spark, data_dir))
    msgs = inbox_src.feature_columns(_inbox(spark, data_dir), keep=["msg_id", "arrived_at"]).where("scored")
    per_set = score_with_sets(msgs, sets, keep=["msg_id", "arrived_at"], once="msg_id")
    return per_set.groupBy("set_id", utc_date("arrived_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.avg("probability").alias("mean_probability"),
        F.avg(F.when(F.col("probability") > 0.5, 1.0).otherwise(0.0)).alias("flagged_share"),
    )


def feature_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly feature means of incoming messages against the labeled baseline."""
    from fitloom.operators.stats import _stack

    base = labeled_rows(read_table(spark, data_dir, "mail_rows"), FINITE)
    base_aggs = []
    for c in FEATURES:
        base_aggs += [F.avg(F.col(c)).alias(f"{c}__bm"), F.stddev_pop(F.col(c)).alias(f"{c}__bs")]
    base_long = _stack(base.agg(*base_aggs), FEATURES, ["bm", "bs"])
    msgs = message_features(_inbox(spark, data_dir)).where(F.col("scored"))
    month = utc_month("arrived_at").alias("month")
    monthly = msgs.groupBy(month).agg(*[F.avg(F.col(c)).alias(f"{c}__im") for c in FEATURES])
    inbox_long = _stack(monthly, FEATURES, ["im"], keep=["month"])
    # The baseline holds one row per feature (bounded by the width): broadcast it.
    joined = inbox_long.join(F.broadcast(base_long.select("position", "bm", "bs")), "position")
    return joined.select(
        F.col("position").cast("int"),
        "month",
        F.col("im").alias("inbox_mean"),
        F.col("bm").alias("base_mean"),
        F.when(F.col("bs") > 0, (F.col("im") - F.col("bm")) / F.col("bs")).alias("shift"),
    )


def approx_distinct_mailboxes(spark: SparkSession, data_dir: str, lg_size: int = 14) -> DataFrame:
    """Per UTC arrival day: exact message count and the number of distinct normalized mailboxes.

    One HyperLogLog sketch per day, merged map-side: exact for small days,
    within about 1% for large ones.
    """
    inbox = _inbox(spark, data_dir).select(utc_date("arrived_at").alias("day"), normalize_mailbox("mailbox").alias("m"))
    return inbox.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.hll_sketch_estimate(F.hll_sketch_agg("m", F.lit(lg_size))).cast("double").alias("n_mailboxes"),
    )


# ---------------------------------------------------------------------------
# Verdicts.


def latest_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current verdict per message with its history counts."""
    return ops_verdicts.latest_verdicts(_verdicts(spark, data_dir))


def verdict_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages with conflicting verdicts."""
    return ops_verdicts.verdict_disagreement(_verdicts(spark, data_dir))


def orphan_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts about messages that never arrived."""
    return ops_verdicts.orphan_verdicts(_verdicts(spark, data_dir), _inbox(spark, data_dir))


def refit_lbfgs_on_verdicts(spark: SparkSession, data_dir: str, seed: int = 42, folder: str | None = None) -> DataFrame:
    """Refit the unpenalized scorer on verdict-labeled messages; holdout AUC.

    The fitted weights are kept, with positions and feature names, as the
    table ``coefficients`` in ``folder`` (by default a new one under the shared folder).
    """
    rows = labeled_messages(_inbox(spark, data_dir), _verdicts(spark, data_dir), keep=["msg_id"])
    rows = rows.withColumn("_bucket", split_bucket("msg_id", seed)).persist()
    try:
        train = rows.where(F.col("_bucket") < 70)
        holdout = rows.where(F.col("_bucket") >= 70)
        model = fit_lbfgs(train, FEATURES)
        model.coefficients(spark).write.parquet(f"{folder or new_work_dir(spark, 'refit')}/coefficients")
        n_train = train.count()
        a = exact_auc(holdout.select("label", model.probability().alias("p")), "p", "label").first()
    finally:
        rows.unpersist()
    return spark.createDataFrame(
        [(n_train, int(a["n_pos"]) + int(a["n_neg"]), a["auc"])],
        "train_rows bigint, holdout_rows bigint, holdout_auc double",
    )


def weight_set_diff(spark: SparkSession, data_dir: str, a: int = 1, b: int = 6) -> DataFrame:
    """Two weight sets side by side, per feature position; a position that a set lacks is flagged, not taken as 0."""
    one = lambda i, name: _weights(spark, data_dir).where(F.col("set_id") == i).select(
        "position", F.col("weight").alias(name), F.lit(True).alias(f"has_{name}"))
    catalog = read_table(spark, data_dir, "feature_catalog").select("position", F.col("name").alias("feature"))
    both = catalog.join(one(a, "weight_a"), "position", "full").join(one(b, "weight_b"), "position", "full")
    no_a, no_b = F.col("has_weight_a").isNull(), F.col("has_weight_b").isNull()
    return both.select(
        F.col("position").cast("int"), "feature", "weight_a", "weight_b", (F.col("weight_b") - F.col("weight_a")).alias("diff"),
        F.when(no_a & no_b, "both").when(no_a, "a").when(no_b, "b").alias("missing"),
    )


WEIGHT_SET_DIFF_SQL = """
WITH a AS (SELECT position, weight FROM weight_sets WHERE set_id = 1), b AS (SELECT position, weight FROM weight_sets WHERE set_id = 6),
p AS (SELECT position FROM feature_catalog UNION SELECT position FROM a UNION SELECT position FROM b)
SELECT p.position::INTEGER AS position, c.name AS feature, a.weight AS weight_a, b.weight AS weight_b, b.weight - a.weight AS diff,
       CASE WHEN a.position IS NULL AND b.position IS NULL THEN 'both' WHEN a.position IS NULL THEN 'a' WHEN b.position IS NULL THEN 'b' END AS missing
FROM p LEFT JOIN feature_catalog c USING (position) LEFT JOIN a USING (position) LEFT JOIN b USING (position)
"""


# ---------------------------------------------------------------------------
# Reports.


def render_report(spark: SparkSession, data_dir: str, set_id: int = 2) -> DataFrame:
    """The binary evaluation of ``set_id`` and its weights as numbered report lines."""
    ws = load_weight_set(_weights(spark, data_dir), set_id)
    evaluation = evaluate_binary(spark, data_dir, set_id)
    coefficients = spark.createDataFrame(
        [(p, ws.names[p], float(w)) for p, w in sorted(ws.weights.items())],
        "position int, feature string, weight double",
    )
    return render_evaluation(evaluation, coefficients, ["n_correct", "n_incorrect", "hit_rate_pct", "auc"])


def write_report_job(spark: SparkSession, data_dir: str, path: str | None = None, overwrite: bool = False) -> DataFrame:
    """Write the rendered report to a text folder and read its lines back."""
    target = path or new_work_dir(spark, "report")
    write_report(render_report(spark, data_dir), target, overwrite)
    return read_report(spark, target)


# ---------------------------------------------------------------------------
# Stored label table.


def merge_verdicts_by_day(spark: SparkSession, verdicts: DataFrame, inbox: DataFrame, table: str) -> DataFrame:
    """Merge verdicts into the stored label table in batches of one UTC verdict day.

    Every day's batch (the latest record per message among that day's
    verdicts) is stored as its own partition ``table/days/day=D``; the
    partitions present are the record of applied days.  All pending days
    are computed in one distributed job and written with dynamic partition
    overwrite, so re-applying a day replaces it with the same rows.  The
    days are then folded into the stored table in one merge: because a
    merge keeps the greater record per message, folding the days together
    gives exactly the table of applying them one by one in day order, and
    re-applying any day changes nothing.
    """
    import os
    import uuid

    from fitloom.operators import label_table

    known = inbox.select("msg_id").distinct()
    relevant = verdicts.join(known, "msg_id", "left_semi")
    per_day = relevant.groupBy(utc_date("verdict_at").alias("day"), "msg_id").agg(
        F.max(F.struct("verdict_at", "verdict_id", "verdict")).alias(label_table.RECORD)
    )
    days_dir = os.path.join(table, "days")
    prev = spark.conf.get("spark.sql.sources.partitionOverwriteMode", "static")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        per_day.write.mode("overwrite").partitionBy("day").parquet(days_dir)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", prev)
    applied = spark.read.parquet(days_dir)
    label_table.merge_records(spark, table, label_table.latest_records_of(applied), f"days-{uuid.uuid4().hex}")
    return label_table.read_labels(spark, table)


def upsert_verdict_labels(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """The label table after merging every day's verdicts in day order."""
    target = table or new_work_dir(spark, "labels")
    return merge_verdicts_by_day(spark, _verdicts(spark, data_dir), _inbox(spark, data_dir), target)


# ---------------------------------------------------------------------------
# DuckDB reference queries (the tests compare the jobs with them).

_MSGS_SQL = """
msgs AS (SELECT msg_id, any_value(mailbox) AS mailbox, any_value(arrived_at) AS arrived_at,
                any_value(features) AS features FROM inbox_rows GROUP BY msg_id)"""


def _scores_sql(set_id: int) -> str:
    """CTEs ``msgs``, ``w{set_id}`` and ``sc``: every message with its probability (null when unscorable)."""
    w = f"w{set_id}"
    return f"""{_MSGS_SQL},
{w} AS (SELECT position, weight, intercept FROM weight_sets WHERE set_id = {set_id}),
sc AS (SELECT m.msg_id, m.mailbox, m.arrived_at,
  CASE WHEN m.features IS NOT NULL AND len(m.features) = 57 THEN
    1 / (1 + exp(-((SELECT sum(x.weight * coalesce(CASE WHEN isnan(m.features[x.position + 1]) THEN 0
                                                         ELSE m.features[x.position + 1] END, 0)) FROM {w} x)
                   + coalesce((SELECT max(intercept) FROM {w}), 0))))
  END AS probability
  FROM msgs m)"""


_LABELS_SQL = """
lv AS (SELECT msg_id, verdict, verdict_at FROM (
         SELECT msg_id, verdict, verdict_at,
                row_number() OVER (PARTITION BY msg_id ORDER BY verdict_at DESC, verdict_id DESC) AS rn
         FROM verdicts) WHERE rn = 1 AND verdict IS NOT NULL)"""


def _eval_sql(set_id: int) -> str:
    return f"""WITH {_scores_sql(set_id)}, {_LABELS_SQL},
ev AS (SELECT sc.*, CAST(lv.verdict AS DOUBLE) AS label FROM sc JOIN lv USING (msg_id) WHERE sc.probability IS NOT NULL)"""


_AUC_TAIL_SQL = """
g AS (SELECT probability AS s, sum(label) AS pos, sum(1 - label) AS neg FROM ev GROUP BY 1),
r AS (SELECT s, pos, neg, coalesce(sum(neg) OVER (ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
             AS below FROM g)"""

INBOX_VECTOR_CHECK_SQL = """
SELECT msg_id,
       CASE WHEN any_value(features) IS NULL THEN 'null' WHEN len(any_value(features)) < 57 THEN 'short'
            WHEN len(any_value(features)) > 57 THEN 'long' ELSE 'ok' END AS status,
       coalesce(len(list_filter(any_value(features), lambda x: x IS NULL)), 0)::INTEGER AS n_null_elements,
       coalesce(len(list_filter(any_value(features), lambda x: isnan(x))), 0)::INTEGER AS n_nan_elements,
       count(*)::INTEGER AS n_copies
FROM inbox_rows GROUP BY msg_id
"""

LATEST_VERDICTS_SQL = """
WITH r AS (SELECT msg_id, verdict, verdict_at,
                  row_number() OVER (PARTITION BY msg_id ORDER BY verdict_at DESC, verdict_id DESC) AS rn,
                  count(*) OVER (PARTITION BY msg_id) AS n,
                  count(DISTINCT verdict) OVER (PARTITION BY msg_id) AS k
           FROM verdicts)
SELECT msg_id, verdict, verdict_at, n::INTEGER AS n_verdicts, k::INTEGER AS n_distinct_values FROM r WHERE rn = 1
"""

VERDICT_DISAGREEMENT_SQL = """
SELECT msg_id, count(*) FILTER (WHERE verdict = 1)::INTEGER AS n_spam, count(*) FILTER (WHERE verdict = 0)::INTEGER AS n_ham,
       list_sort(list_distinct(list(lower(trim(source))))) AS sources
FROM verdicts WHERE verdict IS NOT NULL GROUP BY msg_id
HAVING count(*) FILTER (WHERE verdict = 1) > 0 AND count(*) FILTER (WHERE verdict = 0) > 0
"""

ORPHAN_VERDICTS_SQL = """
SELECT verdict_id, msg_id, verdict_at FROM verdicts v
WHERE NOT EXISTS (SELECT 1 FROM inbox_rows i WHERE i.msg_id = v.msg_id)
"""

PREDICT_PROBABILITY_SQL = f"WITH {_scores_sql(2)} SELECT msg_id, probability FROM sc"

PREDICT_CLASS_SQL = f"""WITH {_scores_sql(1)}
SELECT msg_id, CASE WHEN probability IS NULL THEN NULL WHEN probability > 0.5 THEN 1 ELSE 0 END AS class FROM sc"""

SCORE_ALL_WEIGHT_SETS_SQL = " UNION ALL ".join(
    f"(WITH {_scores_sql(s)} SELECT msg_id, {s} AS set_id, probability FROM sc)" for s in (1, 2, 3, 5, 6)
)

BATCH_SCORE_INBOX_SQL = f"""WITH {_scores_sql(2)}
SELECT msg_id, mailbox, arrived_at, probability, CASE WHEN probability > 0.5 THEN 1 ELSE 0 END AS class
FROM sc WHERE probability IS NOT NULL"""

STREAM_SCORE_INBOX_SQL = f"""WITH {_scores_sql(2)}
SELECT msg_id, mailbox, arrived_at, probability,
       CASE WHEN probability IS NULL THEN NULL WHEN probability > 0.5 THEN 1 ELSE 0 END AS class FROM sc"""

HIT_RATE_SQL = f"""{_eval_sql(2)}
SELECT count(*) FILTER (WHERE (probability > 0.5) = (label = 1))::BIGINT AS n_correct,
       count(*) FILTER (WHERE (probability > 0.5) <> (label = 1))::BIGINT AS n_incorrect,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE (probability > 0.5) = (label = 1)) / count(*) END AS hit_rate
FROM ev"""

ROC_AUC_SQL = f"""{_eval_sql(2)}, {_AUC_TAIL_SQL}
SELECT coalesce(sum(pos), 0)::BIGINT AS n_pos, coalesce(sum(neg), 0)::BIGINT AS n_neg,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + neg / 2)) / (sum(pos) * sum(neg)) END AS auc
FROM r"""

EVALUATE_BINARY_SQL = f"""{_eval_sql(2)}, {_AUC_TAIL_SQL},
a AS (SELECT CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + neg / 2)) / (sum(pos) * sum(neg)) END AS auc FROM r),
c AS (SELECT count(*)::BIGINT AS eval_rows,
             count(*) FILTER (WHERE (probability > 0.5) = (label = 1))::BIGINT AS n_correct FROM ev)
SELECT (SELECT set_name FROM weight_sets WHERE set_id = 2 LIMIT 1) AS set_name, eval_rows,
       (SELECT count(*) FROM weight_sets WHERE set_id = 2)::INTEGER AS n_variables,
       n_correct, eval_rows - n_correct AS n_incorrect,
       CASE WHEN eval_rows > 0 THEN 100.0 * n_correct / eval_rows END AS hit_rate_pct, a.auc
FROM c, a"""

CALIBRATION_BINS_SQL = f"""{_eval_sql(2)}
SELECT least(floor(10 * probability), 9)::INTEGER AS bin, count(*)::BIGINT AS n_rows,
       avg(probability) AS mean_probability, avg(label) AS observed_rate
FROM ev GROUP BY 1"""

HIT_RATE_BY_MAILBOX_DAY_SQL = f"""{_eval_sql(2)}
SELECT lower(trim(mailbox)) AS mailbox, CAST(arrived_at AS DATE) AS day, count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE (probability > 0.5) = (label = 1))::BIGINT AS n_correct,
       count(*) FILTER (WHERE (probability > 0.5) = (label = 1)) / count(*) AS hit_rate
FROM ev GROUP BY 1, 2"""

AUC_BY_MAILBOX_SQL = f"""{_eval_sql(2)},
g AS (SELECT lower(trim(mailbox)) AS mailbox, probability AS s, sum(label) AS pos, sum(1 - label) AS neg FROM ev GROUP BY 1, 2),
r AS (SELECT mailbox, s, pos, neg,
             coalesce(sum(neg) OVER (PARTITION BY mailbox ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
      FROM g)
SELECT mailbox, sum(pos)::BIGINT AS n_pos, sum(neg)::BIGINT AS n_neg,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + neg / 2)) / (sum(pos) * sum(neg)) END AS auc
FROM r GROUP BY mailbox"""

SCORE_DRIFT_BY_DAY_SQL = " UNION ALL ".join(
    f"""(WITH {_scores_sql(s)}
SELECT {s} AS set_id, CAST(arrived_at AS DATE) AS day, count(*)::BIGINT AS n_scored, avg(probability) AS mean_probability,
       avg(CASE WHEN probability > 0.5 THEN 1.0 ELSE 0.0 END) AS flagged_share
FROM sc WHERE probability IS NOT NULL GROUP BY 2)"""
    for s in (1, 2, 3, 5, 6)
)

STREAM_HOURLY_HIT_RATE_SQL = f"""{_eval_sql(2)}
SELECT date_trunc('hour', arrived_at) AS hour, count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE (probability > 0.5) = (label = 1))::BIGINT AS n_correct,
       count(*) FILTER (WHERE (probability > 0.5) = (label = 1)) / count(*) AS hit_rate
FROM ev GROUP BY 1"""

CURRENT_LABELS_SQL = f"""WITH {_MSGS_SQL}, {_LABELS_SQL}
SELECT lv.msg_id, lv.verdict::INTEGER AS label, lv.verdict_at AS labeled_at FROM lv JOIN msgs USING (msg_id)"""

FEATURE_DRIFT_BY_MONTH_SQL = """
WITH base AS (""" + __import__("fitloom.plans.mail_jobs", fromlist=["LABELED_FINITE_SQL"]).LABELED_FINITE_SQL + """),
msgs AS (SELECT msg_id, any_value(arrived_at) AS arrived_at, any_value(features) AS features FROM inbox_rows GROUP BY msg_id),
ok AS (SELECT * FROM msgs WHERE features IS NOT NULL AND len(features) = 57),
long AS (SELECT date_trunc('month', CAST(arrived_at AS DATE))::DATE AS month, p.i AS position,
                coalesce(CASE WHEN isnan(features[p.i + 1]) THEN 0 ELSE features[p.i + 1] END, 0) AS x
         FROM ok, range(57) p(i)),
im AS (SELECT position, month, avg(x) AS inbox_mean FROM long GROUP BY 1, 2),
bm AS (""" + " UNION ALL ".join(
    f"SELECT {p} AS position, avg({c}) AS base_mean, stddev_pop({c}) AS base_sd FROM base" for p, c in enumerate(FEATURES)
) + """)
SELECT im.position::INTEGER AS position, month, inbox_mean, base_mean,
       CASE WHEN base_sd > 0 THEN (inbox_mean - base_mean) / base_sd END AS shift
FROM im JOIN bm USING (position)
"""

ROC_CURVE_SQL = f"""{_eval_sql(2)},
t AS (SELECT range / 100.0 AS threshold FROM range(101)),
tot AS (SELECT sum(label) AS P, sum(1 - label) AS N FROM ev)
SELECT t.threshold,
       count(ev.msg_id) FILTER (WHERE ev.label = 1)::BIGINT AS true_pos,
       count(ev.msg_id) FILTER (WHERE ev.label = 0)::BIGINT AS false_pos,
       CASE WHEN any_value(tot.P) > 0 THEN count(ev.msg_id) FILTER (WHERE ev.label = 1) / any_value(tot.P) END AS tpr,
       CASE WHEN any_value(tot.N) > 0 THEN count(ev.msg_id) FILTER (WHERE ev.label = 0) / any_value(tot.N) END AS fpr,
       CASE WHEN count(ev.msg_id) > 0 THEN count(ev.msg_id) FILTER (WHERE ev.label = 1) / count(ev.msg_id) END AS precision
FROM t CROSS JOIN tot LEFT JOIN ev ON ev.probability > t.threshold
GROUP BY t.threshold
"""
