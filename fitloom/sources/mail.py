"""Landed labeled rows: text cells turned into a numeric labeled table.

A landed row carries 57 feature cells and a label cell, all as raw text.
The reader trims every cell; a feature cell that is a finite number in
plain or exponent notation keeps its value, anything else (null, words,
NaN, Infinity, ``1,5``) becomes 0.0.  The label is parsed the same way,
but a row whose label is not usable is dropped from the labeled table and
listed by :func:`label_quarantine` instead.

Features stay as named double columns: Catalyst pushes the label filter
below the parsing.  The cells of a row are parsed together, as one array.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.functions.numeric import finite_or_zero_array, parse_finite
from fitloom.sources.tables import spread

# The 57 features of a message, in feature order: 48 word rates, 6 character
# rates and 3 capital-run statistics.
FEATURES: list[str] = (
    [f"w{i:02d}" for i in range(48)]
    + [f"c{i}" for i in range(6)]
    + ["cap_avg", "cap_max", "cap_total"]
)

# Label domains: any finite number (regression) or exactly 0 or 1 (classes).
FINITE = "finite"
BINARY = "binary"


def label_value(label: str = "label"):
    """The trimmed label as a finite double, or null."""
    return parse_finite(label)


def usable_label(domain: str, label: str = "label"):
    """Predicate: the label parses and lies in ``domain``."""
    v = label_value(label)
    if domain == FINITE:
        return v.isNotNull()
    if domain == BINARY:
        return v.isin(0.0, 1.0)
    raise ValueError(f"unknown label domain {domain!r}")


def labeled_rows(
    mail: DataFrame,
    domain: str = FINITE,
    features: Sequence[str] = FEATURES,
    keep: Sequence[str] = ("row_id",),
    array: str | None = None,
) -> DataFrame:
    """Coerced features plus a double ``label``, for rows whose label is usable.

    With ``array``, the features are one column of that name: dozens of columns
    take as long to fill as their cells take to parse.  Copies of a row are kept; callers that need one row per ``row_id`` say so.
    """
    needed = [*keep, "label", *[c for c in features if c not in keep]]
    rows = spread(mail.select(*[F.col(f"`{c}`") for c in dict.fromkeys(needed)]))
    parsed = rows.where(usable_label(domain)).select(
        *[F.col(k) for k in keep], label_value("label").alias("label"), finite_or_zero_array(features).alias(array or "_numbers")
    )
    if array:
        return parsed
    return parsed.select(*keep, "label", *[F.col("_numbers")[j].alias(c) for j, c in enumerate(features)])


def with_feature_array(df: DataFrame, features: Sequence[str] = FEATURES, name: str = "features") -> DataFrame:
    """Add the dense feature vector as ``array<double>`` in feature order."""
    return df.withColumn(name, F.array(*[F.col(f"`{c}`") for c in features]))


def with_numbers(mail: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Every landed row with its features as an array ``x`` and its finite label, or null, as ``y``."""
    return spread(mail).withColumn("x", finite_or_zero_array(features)).withColumn("y", label_value())


def label_quarantine(mail: DataFrame, domain: str = FINITE) -> DataFrame:
    """Rows a strict reader refuses, with the raw label and the reason.

    Reasons: ``null`` (no label), ``empty`` (blank after trimming) and
    ``not_numeric`` (anything else outside ``domain``).
    """
    raw = F.col("label")
    reason = (
        F.when(raw.isNull(), F.lit("null"))
        .when(F.trim(raw) == "", F.lit("empty"))
        .otherwise(F.lit("not_numeric"))
    )
    return mail.where(~F.coalesce(usable_label(domain), F.lit(False))).select(
        "row_id", "source_file", "line_no", raw.alias("raw_label"), reason.alias("reason")
    )


def coerce_cell_report(mail: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Per feature: cells, null cells, unparsable cells and cells read as 0.0.

    One aggregation pass computes the four counts for every column; the
    result is turned into one row per feature with ``stack``.
    """
    aggs = []
    for c in features:
        cell = F.col(f"`{c}`")
        parsed = parse_finite(cell)
        aggs += [
            F.count_if(cell.isNull()).alias(f"{c}__null"),
            F.count_if(cell.isNotNull() & parsed.isNull()).alias(f"{c}__bad"),
            F.count_if(F.coalesce(parsed, F.lit(0.0)) == 0.0).alias(f"{c}__zero"),
        ]
    cells = spread(mail.select(*[F.col(f"`{c}`") for c in features]))
    wide = cells.agg(F.count(F.lit(1)).alias("n_cells"), *aggs)
    parts = ", ".join(
        f"{p}, '{c}', `{c}__null`, `{c}__bad`, `{c}__zero`" for p, c in enumerate(features)
    )
    return wide.selectExpr(
        "n_cells",
        f"stack({len(features)}, {parts}) AS (position, feature, n_null, n_unparsable, n_zero)",
    ).select(
        F.col("position").cast("int"),
        "feature",
        F.col("n_cells").cast("bigint"),
        F.col("n_null").cast("bigint"),
        F.col("n_unparsable").cast("bigint"),
        F.col("n_zero").cast("bigint"),
    )


def duplicate_rows_report(mail: DataFrame) -> DataFrame:
    """Row ids delivered more than once, whether the copies agree, and one file.

    Copies are compared by a hash of every column (nulls included) within
    one aggregation keyed by ``row_id``; a hot id is combined map-side first.
    """
    cols = [F.col(f"`{c}`") for c in mail.columns]
    # Equal rows give equal fingerprints (nulls hash alike).  Two independent
    # hashes (64 + 32 bits) make a match between different rows negligible,
    # and min == max per id needs no distinct aggregation, so the partial
    # aggregate before the shuffle keeps only two small structs per id.
    # Spark's hashes skip null inputs, so the null pattern is hashed too.
    nulls = F.concat(*[F.when(c.isNull(), F.lit("1")).otherwise(F.lit("0")) for c in cols])
    fingerprint = F.struct(F.xxhash64(nulls, *cols).alias("h1"), F.hash(nulls, *cols).alias("h2"))
    # Taken before the rows are grouped: grouping sorts them, and whole rows
    # take many times the memory of an id, a fingerprint and a file name.
    return (
        mail.select("row_id", "source_file", fingerprint.alias("fingerprint"))
        .groupBy("row_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("fingerprint").alias("lo"),
            F.max("fingerprint").alias("hi"),
            F.min("source_file").alias("source_file"),
        )
        .where(F.col("copies") > 1)
        .select(
            "row_id",
            F.col("copies").cast("int"),
            (F.col("lo") == F.col("hi")).alias("identical"),
            "source_file",
        )
    )
