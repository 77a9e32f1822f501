"""Column statistics over labeled rows.

Every function is one global or keyed aggregation with partial
(map-side) aggregation; wide results are reshaped to one row per feature
with ``stack`` after the aggregate, so only a single row crosses the
shuffle for global statistics.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fitloom.sources.mail import FEATURES


def _stack(wide: DataFrame, features: Sequence[str], fields: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """One row per feature from a wide row holding ``{feature}__{field}`` columns."""
    parts = ", ".join(
        ", ".join([str(p), f"'{c}'"] + [f"`{c}__{f}`" for f in fields]) for p, c in enumerate(features)
    )
    names = ", ".join(["position", "feature", *fields])
    return wide.selectExpr(*[f"`{k}`" for k in keep], f"stack({len(features)}, {parts}) AS ({names})")


def column_stats(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Row count, mean and sample variance (n - 1) of every feature.

    A single row gives variance 0.0; no rows give null mean and variance.
    """
    aggs = []
    for c in features:
        x = F.col(f"`{c}`")
        aggs += [F.avg(x).alias(f"{c}__mean"), F.var_samp(x).alias(f"{c}__var")]
    wide = df.agg(F.count(F.lit(1)).alias("n_rows"), *aggs)
    out = _stack(wide, features, ["mean", "var"], keep=["n_rows"])
    return out.select(
        F.col("position").cast("int"),
        "feature",
        F.col("n_rows").cast("bigint"),
        F.col("mean").cast("double"),
        F.when(F.col("n_rows") == 1, F.lit(0.0)).otherwise(F.col("var")).cast("double").alias("variance"),
    )


def label_correlation(df: DataFrame, features: Sequence[str] = FEATURES, label: str = "label") -> DataFrame:
    """Pearson correlation of each feature with the label, ranked by magnitude.

    Computed from population moments in one pass; null when either side is
    constant.  Rank 1 is the largest absolute correlation, ties share the
    smallest rank and null correlations are not ranked.
    """
    # Spark's corr merges centered moments per partition (numerically stable)
    # and gives null when a side has zero variance.
    aggs = [F.corr(F.col(f"`{c}`"), F.col(label)).alias(f"{c}__r") for c in features]
    long = _stack(df.agg(*aggs), features, ["r"])
    corr = F.when(~F.isnan("r"), F.col("r"))
    scored = long.select(F.col("position").cast("int"), "feature", corr.alias("correlation"))
    # At most one row per feature: a single-partition window is bounded by the width.
    w = Window.orderBy(F.abs("correlation").desc())
    ranked = scored.where(F.col("correlation").isNotNull()).withColumn("rank", F.rank().over(w).cast("int"))
    return (
        scored.join(ranked.select("position", "rank"), "position", "left")
        .select("position", "feature", "correlation", "rank")
    )


def nonzero_rate_by_class(df: DataFrame, features: Sequence[str] = FEATURES, label: str = "label") -> DataFrame:
    """Per feature and class: rows, share of non-zero values, mean of the non-zero values."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for c in features:
        x = F.col(f"`{c}`")
        aggs += [F.count_if(x != 0.0).alias(f"{c}__nz"), F.avg(F.when(x != 0.0, x)).alias(f"{c}__mnz")]
    wide = df.groupBy(F.col(label).alias("label")).agg(*aggs)
    long = _stack(wide, features, ["nz", "mnz"], keep=["label", "n_rows"])
    return long.select(
        F.col("position").cast("int"),
        F.col("label").cast("double"),
        F.col("n_rows").cast("bigint"),
        (F.col("nz") / F.col("n_rows")).alias("nonzero_share"),
        F.col("mnz").cast("double").alias("mean_nonzero"),
    )


def approx_quantiles(
    df: DataFrame,
    features: Sequence[str] = FEATURES,
    probs: Sequence[float] = (0.25, 0.5, 0.75, 0.99),
    accuracy: int = 10000,
) -> DataFrame:
    """Approximate quantiles of every feature from mergeable sketches.

    ``percentile_approx`` keeps a bounded summary per partition and merges
    them, so the cost is one pass and the error is about ``1 / accuracy``
    of the rank.
    """
    parr = F.array(*[F.lit(float(p)) for p in probs])
    aggs = [F.percentile_approx(F.col(f"`{c}`"), parr, accuracy).alias(f"{c}__q") for c in features]
    wide = df.agg(*aggs)
    long = _stack(wide, features, ["q"])
    return long.select(
        F.col("position").cast("int"),
        F.posexplode(F.arrays_zip(parr.alias("p"), F.col("q").alias("v"))).alias("i", "pv"),
        "feature",
    ).select(
        "position",
        F.col("pv.p").cast("double").alias("q"),
        "feature",
        F.col("pv.v").cast("double").alias("value"),
    )
