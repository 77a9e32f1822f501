"""Labeled CSV files: a header, feature columns, and the label in the last column.

The header names the columns (names may hold dots or other punctuation; a
repeated name gets Spark's position suffix).  Every cell is read as text;
feature cells go through the numeric coercion (finite number, else 0.0)
and the label is parsed strictly: a row whose label is not a finite
number fails the read with an error naming the row's label text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.numeric import finite_or_zero, parse_finite


def read_labeled_csv_file(spark: SparkSession, path: str) -> tuple[list[str], DataFrame]:
    """Feature names and a DataFrame of the features (doubles) and ``label``."""
    raw = spark.read.option("header", True).option("sep", ",").option("inferSchema", False).csv(path)
    names = raw.columns
    if len(names) < 2:
        raise ValueError(f"{path}: a labeled CSV needs at least one feature and a label")
    features, label = names[:-1], names[-1]
    lab = F.col(f"`{label}`")
    strict = F.when(parse_finite(lab).isNull(), F.raise_error(F.concat(F.lit("unreadable label: "), F.coalesce(lab, F.lit("null")))))
    df = raw.select(
        *[finite_or_zero(f"`{c}`").alias(c) for c in features],
        F.coalesce(parse_finite(lab), strict.cast("double")).alias("label"),
    )
    return features, df
