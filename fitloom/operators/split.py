"""Keyed, repeatable train / holdout split.

A row's part depends only on its key and the seed:
``bucket = int(first 8 hex digits of md5(f"{seed}:{key}"), 16) mod 100`` and
the row trains when ``bucket < train_percent``.  Unlike ``randomSplit`` the
result does not change with partitioning or re-execution, copies of a key
always land together, and the split is one narrow projection (no shuffle).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAIN = "train"
HOLDOUT = "holdout"


def split_bucket(key: Column | str, seed: int = 42) -> Column:
    """The 0..99 bucket of a key under ``seed``."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % 100).cast("int")


def split_part(key: Column | str, seed: int = 42, train_percent: int = 70) -> Column:
    """'train' or 'holdout' for a key."""
    return F.when(split_bucket(key, seed) < train_percent, F.lit(TRAIN)).otherwise(F.lit(HOLDOUT))


def with_split(df: DataFrame, key: str, seed: int = 42, train_percent: int = 70, name: str = "part") -> DataFrame:
    """Add the split part of every row as column ``name``."""
    return df.withColumn(name, split_part(key, seed, train_percent))


def train_holdout(df: DataFrame, key: str, seed: int = 42, train_percent: int = 70) -> tuple[DataFrame, DataFrame]:
    """The training and holdout rows of ``df`` by keyed split."""
    train = df.where(split_bucket(key, seed) < train_percent)
    holdout = df.where(split_bucket(key, seed) >= train_percent)
    return train, holdout


def share_to_percent(train_share: float) -> int:
    """A training share in (0, 1) as the whole-percent bucket threshold."""
    if not 0.0 < train_share < 1.0:
        raise ValueError(f"training share must lie strictly between 0 and 1, got {train_share}")
    return int(round(train_share * 100))


def random_split(df: DataFrame, train_share: float = 0.7, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Seeded random split without a key (changes with the partitioning; prefer :func:`train_holdout`)."""
    train, holdout = df.randomSplit([float(train_share), 1.0 - float(train_share)], seed)
    return train, holdout
