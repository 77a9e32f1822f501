"""Verdicts: later feedback on incoming messages, collapsed into labels.

A message's label is its latest verdict (greatest ``verdict_at``, ties
broken by the greatest ``verdict_id``); a null latest verdict means the
message is unlabeled.  "Latest" is a ``max`` over a struct, so it is a
hash aggregation with map-side combine, not a sort or a window: a
message with very many verdicts is reduced inside each map task first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.functions.text import normalize_mailbox


def _latest_struct():
    return F.max(F.struct("verdict_at", "verdict_id", "verdict"))


def latest_verdicts(verdicts: DataFrame) -> DataFrame:
    """Per message: latest verdict and its time, all verdict rows, distinct non-null values."""
    return verdicts.groupBy("msg_id").agg(
        _latest_struct().alias("last"),
        F.count(F.lit(1)).cast("int").alias("n_verdicts"),
        # At most two values (0 and 1) per message, so the distinct set stays tiny.
        F.size(F.collect_set("verdict")).cast("int").alias("n_distinct_values"),
    ).select(
        "msg_id",
        F.col("last.verdict").alias("verdict"),
        F.col("last.verdict_at").alias("verdict_at"),
        "n_verdicts",
        "n_distinct_values",
    )


def current_labels(verdicts: DataFrame, inbox: DataFrame) -> DataFrame:
    """Labels of inbox messages: ``msg_id``, ``label`` and ``labeled_at``.

    Verdicts of messages missing from ``inbox`` are ignored; messages whose
    latest verdict is null are left out.
    """
    latest = verdicts.groupBy("msg_id").agg(_latest_struct().alias("last"))
    known = inbox.select("msg_id").distinct()
    return (
        latest.join(known, "msg_id", "left_semi")
        .where(F.col("last.verdict").isNotNull())
        .select("msg_id", F.col("last.verdict").cast("int").alias("label"), F.col("last.verdict_at").alias("labeled_at"))
    )


def verdict_disagreement(verdicts: DataFrame) -> DataFrame:
    """Messages with both a spam and a not-spam verdict, with counts and sources."""
    v = verdicts.where(F.col("verdict").isNotNull())
    return (
        v.groupBy("msg_id")
        .agg(
            F.count_if(F.col("verdict") == 1).cast("int").alias("n_spam"),
            F.count_if(F.col("verdict") == 0).cast("int").alias("n_ham"),
            F.array_sort(F.collect_set(normalize_mailbox("source"))).alias("sources"),
        )
        .where((F.col("n_spam") > 0) & (F.col("n_ham") > 0))
    )


def orphan_verdicts(verdicts: DataFrame, inbox: DataFrame) -> DataFrame:
    """Verdicts whose message is not among the incoming messages."""
    return verdicts.join(inbox.select("msg_id"), "msg_id", "left_anti").select("verdict_id", "msg_id", "verdict_at")
