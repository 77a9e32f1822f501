"""Whole labeled CSV files of any width, kept line by line.

Input is one row per line: ``file_name``, ``line_no`` and the ``line`` text.
A file's first line names its columns, the label last.  Fields are separated
by commas; a field in double quotes may hold commas, and white space around a
field does not matter.  Files differ in width, so their cells travel as one
array per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.functions.numeric import finite_or_zero, parse_finite

_BLANK = " \t\r\n"
#: A comma with an even number of quotes after it lies outside of quotes.
_OUTSIDE = ',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def fields(line: Column) -> Column:
    """The fields of a line, without enclosing quotes and outer white space; a doubled quote inside stands for one."""
    blank = F.lit(_BLANK)
    parts = F.when(F.contains(line, F.lit('"')), F.split(line, _OUTSIDE, -1)).otherwise(F.split(line, ",", -1))

    def bare(part: Column) -> Column:
        cell = F.btrim(part, blank)
        inner = F.btrim(F.replace(F.substring(cell, F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"')), blank)
        return F.when(cell.startswith('"') & cell.endswith('"') & (F.length(cell) > 1), inner).otherwise(cell)

    return F.transform(parts, bare)


def headers(lines: DataFrame) -> DataFrame:
    """Per file: number of its first line and the names of its ``features``, repeated names kept."""
    first = lines.groupBy("file_name").agg(F.min(F.struct("line_no", "line")).alias("h"))
    names = fields(F.regexp_replace("h.line", "^﻿", ""))
    return (first.select("file_name", F.col("h.line_no").alias("first_line"), names.alias("names"))
            .select("file_name", "first_line", F.slice("names", 1, F.size("names") - 1).alias("features")))


def numeric_rows(lines: DataFrame, heads: DataFrame) -> DataFrame:
    """``file_name, line_no, line, width, n_fields, x, y`` of every line that is not blank.

    ``x`` has the numbers in the feature cells, 0.0 for any cell that holds none;
    it is null where the number of fields differs from the header's, and in
    the header itself.  ``y`` is the label's finite number or null.
    """
    filled = lines.where(F.btrim("line", F.lit(_BLANK)) != "").join(heads, "file_name")
    parsed = filled.withColumn("f", F.when(F.col("line_no") > F.col("first_line"), fields(F.col("line"))))
    width = F.size("features")
    whole = F.size("f") == width + 1
    return parsed.select(
        "file_name", "line_no", "line", width.alias("width"), F.when(F.col("f").isNotNull(), F.size("f")).alias("n_fields"),
        F.when(whole, F.transform(F.slice("f", F.lit(1), width), lambda c: finite_or_zero(c))).alias("x"),
        F.when(whole, parse_finite(F.element_at("f", -1))).alias("y"),
    )


def quarantine(rows: DataFrame) -> DataFrame:
    """Lines that no model can use: ``field_count`` for a wrong number of fields, ``bad_label`` for a label without a number."""
    return rows.where("n_fields is not null and y is null").select(
        "file_name", "line_no", "line", F.when(F.col("x").isNull(), "field_count").otherwise("bad_label").alias("reason"))
