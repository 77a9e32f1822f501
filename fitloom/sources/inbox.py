"""Incoming messages: unlabeled feature vectors waiting to be scored.

An incoming row carries ``features`` as ``array<double>``.  A vector is
scorable when it is present and has exactly the expected width; null and
NaN elements of a scorable vector count as 0.0.  Re-delivered copies of a
message are identical, so one row per ``msg_id`` is kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.functions.numeric import clean_element
from fitloom.sources.mail import FEATURES

WIDTH = len(FEATURES)


def vector_status(features: Column, width: int = WIDTH) -> Column:
    """'null', 'short', 'long' or 'ok' for a feature vector of ``width`` elements."""
    n = F.size(features)
    return (
        F.when(features.isNull(), F.lit("null"))
        .when(n < width, F.lit("short"))
        .when(n > width, F.lit("long"))
        .otherwise(F.lit("ok"))
    )


def distinct_messages(inbox: DataFrame) -> DataFrame:
    """One row per ``msg_id``; copies of a message are identical."""
    return inbox.dropDuplicates(["msg_id"])


def vector_check(inbox: DataFrame, width: int = WIDTH) -> DataFrame:
    """Per message: vector status, null and NaN element counts, number of copies."""
    feats = F.col("features")
    n_null = F.coalesce(F.size(F.filter(feats, lambda x: x.isNull())), F.lit(0))
    n_nan = F.coalesce(F.size(F.filter(feats, lambda x: F.isnan(x))), F.lit(0))
    return inbox.groupBy("msg_id").agg(
        F.first(vector_status(feats, width)).alias("status"),
        F.first(n_null).cast("int").alias("n_null_elements"),
        F.first(n_nan).cast("int").alias("n_nan_elements"),
        F.count(F.lit(1)).cast("int").alias("n_copies"),
    )


def scorable(features: Column, width: int = WIDTH) -> Column:
    """Predicate: the vector exists and has exactly ``width`` elements."""
    return features.isNotNull() & (F.size(features) == width)


def feature_columns(
    df: DataFrame, names: Sequence[str] = FEATURES, source: str = "features", keep: Sequence[str] | None = None
) -> DataFrame:
    """Spread a scorable vector into named double columns (null and NaN as 0.0).

    Rows whose vector is not scorable get null columns and ``scored`` false.
    """
    feats = F.col(source)
    ok = scorable(feats, len(names))
    keep_cols = [c for c in (keep if keep is not None else df.columns) if c != source]
    return df.select(
        *keep_cols,
        ok.alias("scored"),
        *[F.when(ok, clean_element(F.get(feats, i))).alias(n) for i, n in enumerate(names)],
    )
