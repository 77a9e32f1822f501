"""Model jobs over general-purpose tables: document text, order lines, embeddings.

* ``doc_quality``: five text statistics of a document (length, upper-case,
  digit, space and period rates) predicting its 0/1 quality label.
* ``line_charge``: price, discount and tax of an order line predicting its
  discounted, taxed charge (regression), split by order so an order's
  lines stay together.
* ``embedding_wide``: 64 embedding elements with a 0/1 label, a width test
  of the objective.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.text import count_chars
from fitloom.models.lbfgs import fit_lbfgs
from fitloom.models.ridge import fit_ridge
from fitloom.operators.metrics import rmse as rmse_metric
from fitloom.operators.objectives import gradient_rows, loss_and_gradient
from fitloom.operators.split import split_bucket
from fitloom.plans.evaluation import binary_summary
from fitloom.functions.numeric import clean_element, linear_margin, sigmoid
from fitloom.sources.tables import read_table

DOC_FEATURES = ["log_len", "upper_rate", "digit_rate", "space_rate", "period_rate"]
LINE_FEATURES = ["price_k", "l_discount", "l_tax"]
EMBED_WIDTH = 64
EMBED_FEATURES = [f"e{i:02d}" for i in range(EMBED_WIDTH)]

# Registered fixed weights used to score the document view (log_len,
# upper_rate, digit_rate, space_rate, period_rate; no intercept).
DOC_FIXED_WEIGHTS = [-5.56, -10.44, 0.45, 3.63, 1.72]
# Registered fixed linear weights for the line-charge view (price_k,
# l_discount, l_tax) and their intercept.
LINE_FIXED_WEIGHTS = [1.0, -50.0, 50.0]
LINE_FIXED_INTERCEPT = 0.5


def doc_quality_view(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Text statistics of labeled documents: row_id, the five features, label."""
    text = F.col("text")
    n = F.length(text)
    denom = F.greatest(n, F.lit(1))
    joined = documents.select("doc_id", "text").join(labels.select("doc_id", "quality"), "doc_id")
    return joined.where(text.isNotNull() & F.col("quality").isNotNull()).select(
        F.col("doc_id").alias("row_id"),
        (F.log(F.lit(1.0) + n) / 10.0).alias("log_len"),
        (count_chars(text, "A-Z") * 10.0 / denom).alias("upper_rate"),
        (count_chars(text, "0-9") * 10.0 / denom).alias("digit_rate"),
        (count_chars(text, " ") * 10.0 / denom).alias("space_rate"),
        (count_chars(text, ".") * 100.0 / denom).alias("period_rate"),
        F.col("quality").cast("double").alias("label"),
    )


DOC_QUALITY_VIEW_SQL = """
SELECT d.doc_id AS row_id,
       ln(1 + length(text)) / 10 AS log_len,
       length(regexp_replace(text, '[^A-Z]', '', 'g')) * 10 / greatest(length(text), 1) AS upper_rate,
       length(regexp_replace(text, '[^0-9]', '', 'g')) * 10 / greatest(length(text), 1) AS digit_rate,
       length(regexp_replace(text, '[^ ]', '', 'g')) * 10 / greatest(length(text), 1) AS space_rate,
       length(regexp_replace(text, '[^.]', '', 'g')) * 100 / greatest(length(text), 1) AS period_rate,
       CAST(quality AS DOUBLE) AS label
FROM documents d JOIN labels l ON d.doc_id = l.doc_id
WHERE text IS NOT NULL AND quality IS NOT NULL
"""


def line_charge_view(lineitem: DataFrame) -> DataFrame:
    """split_key, price (thousands), discount, tax and the discounted, taxed charge."""
    li = lineitem.select("l_orderkey", "l_extendedprice", "l_discount", "l_tax").dropna()
    return li.select(
        F.col("l_orderkey").alias("split_key"),
        (F.col("l_extendedprice") / 1000.0).alias("price_k"),
        "l_discount",
        "l_tax",
        (F.col("l_extendedprice") * (1 - F.col("l_discount")) * (1 + F.col("l_tax")) / 1000.0).alias("label"),
    )


def embedding_view(embeddings: DataFrame) -> DataFrame:
    """vec_id, the 64 elements as doubles (null as 0.0) and label = (label >= 5)."""
    emb = F.col("embedding")
    ok = emb.isNotNull() & (F.size(emb) == EMBED_WIDTH) & F.col("label").isNotNull()
    return embeddings.where(ok).select(
        "vec_id",
        *[clean_element(F.get(emb, i).cast("double")).alias(c) for i, c in enumerate(EMBED_FEATURES)],
        F.when(F.col("label") >= 5, 1.0).otherwise(0.0).alias("label"),
    )


def _doc_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return doc_quality_view(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def doc_quality_experiment(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Keyed split of the document view, unpenalized logistic fit, holdout hit rate and AUC."""
    view = _doc_view(spark, data_dir).withColumn("_bucket", split_bucket("row_id", seed)).persist()
    try:
        train = view.where(F.col("_bucket") < 70)
        holdout = view.where(F.col("_bucket") >= 70)
        model = fit_lbfgs(train, DOC_FEATURES)
        n_train = train.count()
        s = binary_summary(holdout.select("label", model.probability().alias("p")), "p", threshold=0.5).first()
    finally:
        view.unpersist()
    return spark.createDataFrame(
        [(n_train, int(s["n_rows"]), int(s["n_correct"]), s["hit_rate"], s["auc"])],
        "train_rows bigint, holdout_rows bigint, n_correct bigint, hit_rate double, auc double",
    )


def doc_quality_fixed_weights_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, hit rate and exact AUC of the fixed document weights over all labeled documents."""
    view = _doc_view(spark, data_dir)
    scored = view.select("label", sigmoid(linear_margin(DOC_FEATURES, DOC_FIXED_WEIGHTS)).alias("p"))
    return binary_summary(scored, "p", threshold=0.5).select("n_rows", "n_correct", "n_incorrect", "hit_rate", "auc")


_DOC_FIXED_SCORE_SQL = (
    "1 / (1 + exp(-(" + " + ".join(f"({w}) * {c}" for c, w in zip(DOC_FEATURES, DOC_FIXED_WEIGHTS)) + ")))"
)

DOC_QUALITY_FIXED_WEIGHTS_EVAL_SQL = f"""
WITH s AS (SELECT label, {_DOC_FIXED_SCORE_SQL} AS p FROM ({DOC_QUALITY_VIEW_SQL})),
g AS (SELECT p, sum(label) AS pos, sum(1 - label) AS neg FROM s GROUP BY p),
r AS (SELECT p, pos, neg, coalesce(sum(neg) OVER (ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM g)
SELECT (SELECT count(*) FROM s)::BIGINT AS n_rows,
       (SELECT count(*) FILTER (WHERE (p > 0.5) = (label = 1)) FROM s)::BIGINT AS n_correct,
       (SELECT count(*) FILTER (WHERE (p > 0.5) <> (label = 1)) FROM s)::BIGINT AS n_incorrect,
       (SELECT count(*) FILTER (WHERE (p > 0.5) = (label = 1)) / count(*) FROM s) AS hit_rate,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + neg / 2)) / (sum(pos) * sum(neg)) END AS auc
FROM r
"""


def line_charge_fixed_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of the fixed linear weights on every order line."""
    view = line_charge_view(read_table(spark, data_dir, "lineitem"))
    pred = view.select(
        F.col("label").alias("observed"),
        linear_margin(LINE_FEATURES, LINE_FIXED_WEIGHTS, LINE_FIXED_INTERCEPT).alias("predicted"),
    )
    return rmse_metric(pred)


LINE_CHARGE_FIXED_RMSE_SQL = """
WITH v AS (SELECT l_extendedprice / 1000 AS price_k, l_discount, l_tax,
                  l_extendedprice * (1 - l_discount) * (1 + l_tax) / 1000 AS label
           FROM lineitem WHERE l_extendedprice IS NOT NULL AND l_discount IS NOT NULL AND l_tax IS NOT NULL)
SELECT count(*)::BIGINT AS n_rows,
       sqrt(avg(power(1.0 * price_k - 50.0 * l_discount + 50.0 * l_tax + 0.5 - label, 2))) AS rmse
FROM v
"""


def line_charge_ridge_experiment(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Ridge fit on the order-keyed training lines; holdout RMSE and training R squared."""
    view = line_charge_view(read_table(spark, data_dir, "lineitem")).withColumn(
        "_bucket", split_bucket("split_key", seed)
    ).persist()
    try:
        train = view.where(F.col("_bucket") < 70)
        holdout = view.where(F.col("_bucket") >= 70)
        model = fit_ridge(train, LINE_FEATURES)
        r = rmse_metric(holdout.select(F.col("label").alias("observed"), model.margin().alias("predicted"))).first()
    finally:
        view.unpersist()
    return spark.createDataFrame(
        [(model.n_train, int(r["n_rows"]), r["rmse"], model.r2_train, model.intercept)],
        "train_rows bigint, holdout_rows bigint, rmse double, r2_train double, intercept double",
    )


def embedding_wide_gradient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed logistic loss and gradient at zero weights over the 64 embedding elements."""
    view = embedding_view(read_table(spark, data_dir, "embeddings"))
    wide = loss_and_gradient(view, EMBED_FEATURES, [0.0] * EMBED_WIDTH)
    return gradient_rows(wide, EMBED_FEATURES, keep=["n_rows", "loss"]).select("position", "gradient", "n_rows", "loss")


EMBEDDING_WIDE_GRADIENT_SQL = f"""
WITH v AS (SELECT embedding, CASE WHEN label >= 5 THEN 1.0 ELSE 0.0 END AS y FROM embeddings
           WHERE embedding IS NOT NULL AND len(embedding) = {EMBED_WIDTH} AND label IS NOT NULL),
n AS (SELECT count(*)::BIGINT AS n_rows, count(*) * ln(2) AS loss FROM v)
SELECT p.i AS position, (SELECT sum(coalesce(CAST(embedding[p.i + 1] AS DOUBLE), 0) * (0.5 - y)) FROM v) AS gradient,
       n.n_rows, n.loss
FROM range({EMBED_WIDTH}) p(i), n
"""
