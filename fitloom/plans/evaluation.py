"""Scoring incoming messages and evaluating them against their verdicts.

Evaluation rows are incoming messages (one per ``msg_id``) with a
scorable vector and a known label (non-null latest verdict).  Messages are
scored where they lie.  De-duplicating the scores and collapsing the verdicts are both keyed by ``msg_id``, so
the join between them reuses that partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.operators.metrics import exact_auc
from fitloom.operators.scoring import WeightSet, threshold_class
from fitloom.sources.inbox import distinct_messages, feature_columns
from fitloom.sources.mail import FEATURES

MESSAGE_COLUMNS = ("msg_id", "mailbox", "arrived_at")


def message_features(inbox: DataFrame, keep: Sequence[str] = MESSAGE_COLUMNS) -> DataFrame:
    """One row per message with ``scored`` and the 57 cleaned feature columns."""
    return feature_columns(distinct_messages(inbox), keep=list(keep))


def latest_labels(verdicts: DataFrame) -> DataFrame:
    """``msg_id`` and ``label`` of messages whose latest verdict is not null."""
    latest = verdicts.groupBy("msg_id").agg(F.max(F.struct("verdict_at", "verdict_id", "verdict")).alias("last"))
    return latest.where(F.col("last.verdict").isNotNull()).select(
        "msg_id", F.col("last.verdict").cast("double").alias("label"), F.col("last.verdict_at").alias("labeled_at")
    )


def labeled_messages(inbox: DataFrame, verdicts: DataFrame, keep: Sequence[str] = MESSAGE_COLUMNS) -> DataFrame:
    """Scorable messages with a known label; verdicts of unknown messages drop out in the join."""
    msgs = message_features(inbox, keep).where(F.col("scored"))
    return msgs.join(latest_labels(verdicts), "msg_id")


def scored_labeled(inbox: DataFrame, verdicts: DataFrame, ws: WeightSet, keep: Sequence[str] = MESSAGE_COLUMNS) -> DataFrame:
    """Evaluation rows: kept columns, ``label`` and ``probability`` under ``ws``."""
    # Copies of a message are dropped when only its score is left, so no vector is shuffled.
    scored = feature_columns(inbox, keep=list(keep)).where("scored").select(*keep, ws.probability(FEATURES).alias("probability"))
    return scored.dropDuplicates(["msg_id"]).join(latest_labels(verdicts), "msg_id").select(*keep, "label", "probability")


def binary_summary(scored: DataFrame, score: str = "probability", label: str = "label", threshold: float = 0.5) -> DataFrame:
    """One row: ``n_rows``, ``n_pos``, ``n_neg``, ``n_correct``, ``n_incorrect``, ``hit_rate``, ``auc``."""
    a = exact_auc(scored, score, label, threshold=threshold)
    n = F.col("n_pos") + F.col("n_neg")
    return a.select(
        n.alias("n_rows"),
        "n_pos",
        "n_neg",
        "n_correct",
        (n - F.col("n_correct")).alias("n_incorrect"),
        F.when(n > 0, F.col("n_correct") / n).alias("hit_rate"),
        "auc",
    )


def with_class(df: DataFrame, probability: str = "probability", threshold: float = 0.5, name: str = "class") -> DataFrame:
    return df.withColumn(name, threshold_class(F.col(probability), threshold))
