"""Evaluation metrics as distributed aggregates.

* RMSE and hit rate are single aggregations with map-side combine.
* The exact area under the ROC curve counts, over distinct scores in
  ascending order, ``pos_s * (neg_below_s + neg_s / 2) / (P * N)`` (ties
  count one half).  The running count of negatives below each score is a
  global prefix sum; doing it with one unpartitioned window would pull
  every distinct score into one task.  Instead scores are cut into
  buckets at approximate quantiles, running sums are taken inside each
  bucket in parallel, and a bucket-sized table of offsets (bounded by the
  bucket count) supplies the negatives of all lower buckets.  The cut
  points only balance the work; the answer is exact.
* The approximate AUC reads a fixed-size histogram instead, for
  evaluation sets too large to group by distinct score.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fitloom.sources.tables import checkpointed

_INF = float("inf")


def rmse(df: DataFrame, observed: str = "observed", predicted: str = "predicted") -> DataFrame:
    """One row: ``n_rows`` and root mean squared error (null when empty)."""
    err = F.col(predicted) - F.col(observed)
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
    )


def hit_counts(df: DataFrame, observed: str, predicted_class: str, by: Sequence[str] = ()) -> DataFrame:
    """``n_correct``, ``n_incorrect`` and their ratio (null when empty), optionally per group."""
    correct = F.col(predicted_class).cast("double") == F.col(observed).cast("double")
    aggs = [F.count_if(correct).alias("n_correct"), F.count_if(~correct).alias("n_incorrect")]
    g = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    total = F.col("n_correct") + F.col("n_incorrect")
    return g.withColumn("hit_rate", F.when(total > 0, F.col("n_correct") / total))


def _cut_points(df: DataFrame, score: str, n_buckets: int) -> list[float]:
    """Approximate quantile cut points of ``score``: at most ``n_buckets - 1`` values."""
    if n_buckets <= 1:
        return []
    probs = [i / n_buckets for i in range(1, n_buckets)]
    cuts = df.approxQuantile(score, probs, 1.0 / (4 * n_buckets))
    return sorted({float(c) for c in cuts if c is not None and c == c and abs(c) != _INF})


def _bucketize(df: DataFrame, score: str, cuts: list[float], out: str) -> DataFrame:
    """Bucket index of ``score`` among ``cuts`` (JVM-side binary search)."""
    if not cuts:
        return df.withColumn(out, F.lit(0.0))
    return Bucketizer(splits=[-_INF, *cuts, _INF], inputCol=score, outputCol=out, handleInvalid="keep").transform(df)


def _materialize(df: DataFrame) -> DataFrame:
    """Write the narrow (group, score, label) rows once to the shared checkpoint folder.

    The area is computed from three reads of these rows (quantile sketch,
    per-score counts, bucket totals); cutting the lineage here keeps the
    upstream scoring work (scans, de-duplication, joins) to a single run.
    """
    return checkpointed(df)


def default_buckets(df: DataFrame) -> int:
    """Buckets for the parallel prefix sum: a few per core, bounded."""
    par = df.sparkSession.sparkContext.defaultParallelism
    return max(2, min(4096, 4 * par))


def exact_auc(
    df: DataFrame,
    score: str = "score",
    label: str = "label",
    by: Sequence[str] = (),
    n_buckets: int | None = None,
    threshold: float | None = None,
) -> DataFrame:
    """Exact, unbinned AUC of ``score`` against a 0/1 ``label``, optionally per group.

    Returns ``by`` columns plus ``n_pos``, ``n_neg`` and ``auc`` (null when a
    class is missing).  Ties between a positive and a negative count 1/2.
    With ``threshold``, also ``n_correct``: rows whose class (1 when the
    score is above the threshold, NaN counting as 0) equals the label,
    taken from the same per-score counts, so no extra pass is needed.
    """
    by = list(by)
    s = _materialize(df.select(*by, F.col(score).cast("double").alias("_s"), F.col(label).cast("double").alias("_y")))
    nb = n_buckets if n_buckets is not None else default_buckets(df)
    b = _bucketize(s, "_s", _cut_points(s, "_s", nb), "_b")
    keys = [*by, "_b"]
    # Tied scores are counted where they lie before anything is shuffled, so one
    # score that most rows share does not burden one task.
    per_score = (
        b.groupBy(*keys, "_s")
        .agg(F.sum("_y").alias("pos"), F.sum(F.lit(1.0) - F.col("_y")).alias("neg"))
    )
    in_bucket = Window.partitionBy(*keys).orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    per_score = per_score.withColumn("neg_before", F.coalesce(F.sum("neg").over(in_bucket), F.lit(0.0)))
    # Bucket totals: (groups x buckets) rows, far smaller than the data.
    totals = per_score.groupBy(*keys).agg(F.sum("neg").alias("bneg"))
    lower = (Window.partitionBy(*by) if by else Window).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("neg_lower", F.coalesce(F.sum("bneg").over(lower), F.lit(0.0))).drop("bneg")
    if not by:
        # Without groups the offsets table has one row per bucket: bounded, so broadcast it.
        offsets = F.broadcast(offsets)
    joined = per_score.join(offsets, keys)
    contrib = F.col("pos") * (F.col("neg_lower") + F.col("neg_before") + F.col("neg") / 2.0)
    aggs = [F.sum("pos").alias("P"), F.sum("neg").alias("N"), F.sum(contrib).alias("U")]
    extra = []
    if threshold is not None:
        above = ~F.isnan("_s") & (F.col("_s") > F.lit(threshold))
        aggs.append(F.sum(F.when(above, F.col("pos")).otherwise(F.col("neg"))).alias("C"))
        extra = [F.coalesce(F.col("C"), F.lit(0.0)).cast("bigint").alias("n_correct")]
    agg = joined.groupBy(*by).agg(*aggs)
    return agg.select(
        *by,
        F.coalesce(F.col("P"), F.lit(0.0)).cast("bigint").alias("n_pos"),
        F.coalesce(F.col("N"), F.lit(0.0)).cast("bigint").alias("n_neg"),
        F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("U") / (F.col("P") * F.col("N"))).alias("auc"),
        *extra,
    )


def approx_auc(df: DataFrame, score: str = "score", label: str = "label", n_bins: int = 4096) -> DataFrame:
    """AUC from a fixed-size histogram of scores with exact class counts.

    Bin edges are approximate score quantiles, so each bin holds about
    ``1 / n_bins`` of the rows; only pairs that share a bin are counted as
    ties, which bounds the error by roughly ``1 / (2 * n_bins)``.  The data
    are read twice (sketch, histogram) and never shuffled by score.
    """
    s = _materialize(df.select(F.col(score).cast("double").alias("_s"), F.col(label).cast("double").alias("_y")))
    b = _bucketize(s, "_s", _cut_points(s, "_s", n_bins), "_b")
    hist = b.groupBy("_b").agg(F.sum("_y").alias("pos"), F.sum(F.lit(1.0) - F.col("_y")).alias("neg"))
    # The histogram has at most n_bins rows, so one ordered window over it is bounded.
    lower = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    hist = hist.withColumn("neg_lower", F.coalesce(F.sum("neg").over(lower), F.lit(0.0)))
    agg = hist.agg(
        F.sum("pos").alias("P"),
        F.sum("neg").alias("N"),
        F.sum(F.col("pos") * (F.col("neg_lower") + F.col("neg") / 2.0)).alias("U"),
    )
    return agg.select(
        F.coalesce(F.col("P"), F.lit(0.0)).cast("bigint").alias("n_pos"),
        F.coalesce(F.col("N"), F.lit(0.0)).cast("bigint").alias("n_neg"),
        F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("U") / (F.col("P") * F.col("N"))).alias("auc"),
    )


def compat_auc(df: DataFrame, observed: str = "observed", predicted_class: str = "predicted") -> DataFrame:
    """The area with score and label roles swapped, as the legacy report computes it.

    The observed label is used as the score and the predicted class as the
    class; ties count one half; 0.0 when no class is 1 and 1.0 when all are.
    """
    y, p = F.col(observed) == 1, F.col(predicted_class) == 1
    count = lambda both: F.coalesce(F.count_if(both), F.lit(0)).cast("double")
    # The four counts of label and class say it all; no row is shuffled.
    n = df.agg(count(y & p).alias("yp"), count(~y & p).alias("np"), count(y & ~p).alias("yn"), count(~y & ~p).alias("nn"))
    pos, neg = F.col("yp") + F.col("np"), F.col("yn") + F.col("nn")
    above = F.col("yp") * (F.col("nn") + F.col("yn") / 2) + F.col("np") * F.col("nn") / 2
    return n.select(F.when(pos == 0, 0.0).when(neg == 0, 1.0).otherwise(above / (pos * neg)).alias("auc_swapped"))


def calibration_bins(df: DataFrame, probability: str = "probability", label: str = "label", n_bins: int = 10) -> DataFrame:
    """Reliability table over ``n_bins`` equal-width probability bins (1.0 in the last bin)."""
    p = F.col(probability)
    b = F.least(F.floor(p * n_bins).cast("int"), F.lit(n_bins - 1))
    return (
        df.groupBy(b.alias("bin"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.avg(p).alias("mean_probability"),
            F.avg(F.col(label).cast("double")).alias("observed_rate"),
        )
        .select(F.col("bin").cast("int"), "n_rows", "mean_probability", "observed_rate")
    )


def threshold_table(df: DataFrame, probability: str = "probability", label: str = "label", steps: int = 100) -> DataFrame:
    """Counts and rates at thresholds ``0, 1/steps, ..., 1`` (class 1 when the score is above).

    Scores are counted with map-side combine by the number of thresholds they
    lie above; a threshold's positives are the rows of all bins above it, a
    suffix sum over at most ``steps + 1`` rows.
    """
    p = F.col(probability).cast("double")
    # Bin k holds scores in ((k - 1) / steps, k / steps]; score 0 is bin 0.
    k = F.greatest(F.ceil(p * steps), F.lit(0)).cast("int")
    # The product may round across a threshold; the threshold itself decides.
    k = F.when(p > k / F.lit(float(steps)), k + 1).when((k > 0) & (p <= (k - 1) / F.lit(float(steps))), k - 1).otherwise(k)
    hist = df.where(p.isNotNull() & ~F.isnan(p)).groupBy(k.alias("k")).agg(
        F.sum(F.col(label).cast("double")).alias("pos"), F.sum(F.lit(1.0) - F.col(label).cast("double")).alias("neg")
    )
    grid = df.sparkSession.range(0, steps + 1).select(F.col("id").cast("int").alias("k"))
    full = grid.join(F.broadcast(hist), "k", "left").na.fill(0.0, ["pos", "neg"])
    # At most steps + 1 rows: one ordered window is bounded.
    above = Window.orderBy(F.col("k").desc()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    t = full.select(
        (F.col("k") / F.lit(float(steps))).alias("threshold"),
        F.coalesce(F.sum("pos").over(above), F.lit(0.0)).alias("tp"),
        F.coalesce(F.sum("neg").over(above), F.lit(0.0)).alias("fp"),
        F.sum("pos").over(everything).alias("P"),
        F.sum("neg").over(everything).alias("N"),
    )
    return t.select(
        "threshold",
        F.col("tp").cast("bigint").alias("true_pos"),
        F.col("fp").cast("bigint").alias("false_pos"),
        F.when(F.col("P") > 0, F.col("tp") / F.col("P")).alias("tpr"),
        F.when(F.col("N") > 0, F.col("fp") / F.col("N")).alias("fpr"),
        F.when(F.col("tp") + F.col("fp") > 0, F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
    )
