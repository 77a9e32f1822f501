"""Plain-text reports rendered as DataFrames of numbered lines, and their sink.

A report is small (a handful of header lines plus one line per model
coefficient), and it is rendered by the last projection of the Spark job
that computed its numbers.  Lines are ``(line_no int, line string)``.
Numbers print as ``%.8e``; null prints ``null``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fitloom.sources.tables import collect_bounded

TITLE = "Model evaluation, summary of the run."
COEFFICIENT_HEADER = "variable name          coefficient"
NAME_WIDTH = 20


def fmt_number(c: Column) -> Column:
    """``%.8e`` text of a double; ``null`` for a missing value."""
    return F.coalesce(F.format_string("%.8e", c.cast("double")), F.lit("null"))


def fmt_count(c: Column) -> Column:
    """Plain integer text; ``null`` for a missing value."""
    return F.coalesce(c.cast("bigint").cast("string"), F.lit("null"))


def _numbered(parts: list[Column]) -> Column:
    return F.array(*[F.struct(F.lit(i + 1).alias("line_no"), p.alias("line")) for i, p in enumerate(parts)])


def fmt_compat(c: Column) -> Column:
    """A double as its plain text cut to 15 characters, as the legacy report format prints it."""
    return F.coalesce(F.substring(c.cast("double").cast("string"), 1, 15), F.lit("null"))


def render_evaluation(
    evaluation: DataFrame,
    coefficients: DataFrame,
    metrics: list[str],
    model_col: str = "set_name",
    size_col: str = "eval_rows",
    variables_col: str = "n_variables",
    labels: dict[str, str] | None = None,
    compat: bool = False,
) -> DataFrame:
    """Run report: title, model, size, variable count, metric lines, coefficient table.

    ``evaluation`` has one row; ``coefficients`` has ``position``,
    ``feature`` and ``weight``.  Coefficient names are right-padded or cut to
    20 characters.  ``labels`` renames metric lines; ``compat`` prints numbers
    in the legacy report format (plain text, coefficients cut to 15 characters).
    """
    labels = labels or {}
    number = (lambda c: F.coalesce(c.cast("double").cast("string"), F.lit("null"))) if compat else fmt_number
    head = [
        F.lit(TITLE),
        F.concat(F.lit("Model: "), F.coalesce(F.col(model_col).cast("string"), F.lit("null"))),
        F.concat(F.lit("evaluation set size:   "), fmt_count(F.col(size_col))),
        F.concat(F.lit("number of variables:   "), fmt_count(F.col(variables_col))),
        *[F.concat(F.lit(f"{labels.get(m, m)} -> "), number(F.col(m))) for m in metrics],
        F.lit(COEFFICIENT_HEADER),
    ]
    header = evaluation.select(F.inline(_numbered(head)))
    n_head = len(head)
    # One row per coefficient: bounded by the model width, so one ordered window is fine.
    order = Window.orderBy("position")
    body = coefficients.select(
        (F.row_number().over(order) + F.lit(n_head)).cast("int").alias("line_no"),
        F.concat(
            F.rpad(F.col("feature"), NAME_WIDTH, " "), F.lit(" | "),
            (fmt_compat if compat else fmt_number)(F.col("weight")),
        ).alias("line"),
    )
    return header.unionByName(body)


def evaluation_lines(names: str = "features", shown: dict[str, list[str]] | None = None) -> Column:
    """Run report of an evaluation row as an array of lines, for tables that hold many runs.

    Rows have the figures, ``dataset``, ``algorithm``, ``weights`` and, in the column ``names``,
    the feature names.  Figures that the algorithm lacks are left out.  With ``shown``, the figures
    of each algorithm, the lines are those of :func:`render_evaluation`.
    """
    figures = ["n_correct", "n_incorrect", "hit_rate", "auc", "aic", "rmse", "r2_train"]
    has = lambda m: F.col("algorithm").isin([a for a, own in shown.items() if m in own]) if shown else F.col(m).isNotNull()
    head = [
        F.lit(TITLE),
        F.concat(F.lit("Model: "), F.col("algorithm")),
        F.when(F.lit(not shown), F.concat(F.lit("Data set: "), F.col("dataset"))),
        F.concat(F.lit("evaluation set size:   "), fmt_count(F.col("holdout_rows"))),
        F.concat(F.lit("number of variables:   "), fmt_count(F.col("n_variables"))),
        *[F.when(has(m), F.concat(F.lit(f"{m} -> "), fmt_number(F.col(m)))) for m in figures],
        F.lit(COEFFICIENT_HEADER),
    ]
    line = lambda w, i: F.concat(F.rpad(F.get(names, i), NAME_WIDTH, " "), F.lit(" | "), fmt_number(w))
    body = F.coalesce(F.transform("weights", line), F.array().cast("array<string>"))
    return F.concat(F.filter(F.array(*head), lambda x: x.isNotNull()), body)


def render_stats(stats: DataFrame) -> DataFrame:
    """Statistics report: observation count, then column means, then column variances.

    ``stats`` is one row per feature (``position``, ``feature``, ``n_rows``,
    ``mean``, ``variance``).
    """
    d_row = stats.agg(F.count(F.lit(1)).alias("d"), F.max(F.when(F.col("position") == 0, F.col("n_rows"))).alias("n"))
    header = d_row.select(
        F.inline(
            F.array(
                F.struct(F.lit(1).alias("line_no"), F.concat(F.lit("number of observations: "), fmt_count(F.col("n"))).alias("line")),
                F.struct(F.lit(2).alias("line_no"), F.lit("column means").alias("line")),
                F.struct((F.col("d") + 3).cast("int").alias("line_no"), F.lit("column variances").alias("line")),
            )
        )
    )
    # One row per feature: bounded by the width, so single-partition windows are fine.
    order = Window.orderBy("position")
    everything = Window.partitionBy(F.lit(0))
    numbered = stats.select(
        "feature", "mean", "variance", F.row_number().over(order).alias("k"), F.count(F.lit(1)).over(everything).alias("d")
    )
    means = numbered.select(
        (F.col("k") + 2).cast("int").alias("line_no"),
        F.concat(F.lit("\t"), F.col("feature"), F.lit(": "), fmt_number(F.col("mean"))).alias("line"),
    )
    variances = numbered.select(
        (F.col("k") + F.col("d") + 3).cast("int").alias("line_no"),
        F.concat(F.lit("\t"), F.col("feature"), F.lit(": "), fmt_number(F.col("variance"))).alias("line"),
    )
    return header.unionByName(means).unionByName(variances)


class ReportExists(FileExistsError):
    """The target report folder exists and overwriting was not requested."""


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def refuse_existing(spark: SparkSession, path: str | None, overwrite: bool) -> None:
    """Raise :class:`ReportExists` if ``path`` holds a report that may not be replaced."""
    if path and not overwrite and _exists(spark, path):
        raise ReportExists(f"report {path} exists; pass overwrite=True to replace it")


def write_report(lines: DataFrame, path: str | None, overwrite: bool = False) -> bool:
    """Save report lines as text under ``path`` (a folder), in line order.

    No path means no write (returns False).  An existing target is kept
    and :class:`ReportExists` raised unless ``overwrite``.  Missing parent
    folders are created by the file system.  A report is model-sized, so it
    is written as a single ordered file.
    """
    if not path:
        return False
    spark = lines.sparkSession
    refuse_existing(spark, path, overwrite)
    ordered = lines.orderBy("line_no").coalesce(1).select("line")
    ordered.write.mode("overwrite" if overwrite else "errorifexists").text(path)
    return True


def write_small(spark: SparkSession, folder: str, name: str, lines: list[str]) -> None:
    """Write a few lines as the file ``name`` in ``folder``, in any file system that Spark reads, without a job."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder, name)
    out = path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path, True)
    try:
        out.write("".join(f"{line}\n" for line in lines).encode())
    finally:
        out.close()


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a written report, numbered from 1 in file order."""
    raw = spark.read.text(path).select(
        F.input_file_name().alias("_f"), F.monotonically_increasing_id().alias("_i"), F.col("value").alias("line")
    )
    order = Window.orderBy("_f", "_i")
    return raw.select(F.row_number().over(order).cast("int").alias("line_no"), "line")


def report_path(base: str, *parts: str) -> str:
    return os.path.join(base, *parts)


def bounded_lines(lines: DataFrame, limit: int = 100_000) -> list[str]:
    """The report's lines in order, for printing (refuses oversized reports)."""
    return [r.line for r in collect_bounded(lines.orderBy("line_no"), limit, "report")]
