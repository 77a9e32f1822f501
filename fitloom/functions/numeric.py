"""Numeric column expressions.

All of these are built-in Spark expressions, so they stay inside
whole-stage code generation; nothing here runs Python per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number written in plain or exponent notation: optional sign, digits with
# an optional fraction (or a bare fraction), optional exponent.  Words such as
# NaN, inf and Infinity, hexadecimal floats and Java suffixes (1d, 2f) are not
# numbers for this reader.
NUMBER_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# The characters such a number may contain.
NUMBER_CHARS = "0123456789+-.eE"

# Texts that a cast to double may accept although they are no such numbers, or
# that may not be finite: they hold a letter, a control character or hundreds of digits.
ODD_TEXT = r"[a-zA-Z\x00-\x1f]|[0-9]{300}"

_INF = float("inf")


def parse_finite_sql(cell_sql: str) -> str:
    """SQL text of :func:`parse_finite` for a SQL expression ``cell_sql``."""
    t = f"trim({cell_sql})"
    v = f"try_cast({t} AS DOUBLE)"
    return f"(CASE WHEN translate({t}, '{NUMBER_CHARS}', '') = '' AND {v} - {v} = 0D THEN {v} END)"


def parse_finite(cell: Column | str) -> Column:
    """Trimmed text as a finite double, or null when it is not one.

    Equivalent to matching :data:`NUMBER_PATTERN` and casting, but cheaper
    per cell: the cast rejects malformed arrangements, the character check
    rejects what the cast accepts beyond plain and exponent notation (words,
    hexadecimal, type suffixes), and ``v - v = 0`` holds only for finite
    values (1e999 parses to Infinity).  A column name is compiled from SQL
    text in one step, which keeps wide projections cheap to build.
    """
    if isinstance(cell, str):
        return F.expr(parse_finite_sql(_quoted(cell)))
    t = F.trim(cell)
    v = t.try_cast("double")
    ok = (F.translate(t, NUMBER_CHARS, "") == F.lit("")) & ((v - v) == F.lit(0.0))
    return F.when(ok, v)


def finite_or_zero(cell: Column | str) -> Column:
    """Trimmed text as a finite double; null, words, NaN and Infinity give 0.0."""
    if isinstance(cell, str):
        return F.expr(f"coalesce({parse_finite_sql(_quoted(cell))}, 0D)")
    return F.coalesce(parse_finite(cell), F.lit(0.0))


def finite_or_zero_array(cells: Sequence[str]) -> Column:
    """:func:`finite_or_zero` of many columns as one array, in a fraction of the time.

    Dozens of separate expressions make generated code too long for Java to
    compile; here one cast turns all cells of a row into numbers.  Only rows
    with texts that need a closer look are parsed cell by cell.
    """
    texts = F.array(*[F.col(_quoted(c)) for c in cells])
    numbers = F.transform(texts.try_cast("array<double>"), lambda v: F.coalesce(v, F.lit(0.0)))
    return F.when(F.array_join(texts, " ").rlike(ODD_TEXT), F.transform(texts, finite_or_zero)).otherwise(numbers)


def _quoted(name: str) -> str:
    """A column name as a SQL identifier (backticks doubled inside)."""
    bare = name[1:-1] if name.startswith("`") and name.endswith("`") else name
    return "`" + bare.replace("`", "``") + "`"


def clean_element(x: Column) -> Column:
    """A double vector element with null and NaN replaced by 0.0."""
    return F.coalesce(F.nanvl(x, F.lit(0.0)), F.lit(0.0))


def balanced_sum(terms: Sequence[Column]) -> Column:
    """Sum of columns as a balanced tree, so wide sums do not nest deeply."""
    terms = list(terms)
    if not terms:
        return F.lit(0.0)
    while len(terms) > 1:
        paired = [terms[i] + terms[i + 1] for i in range(0, len(terms) - 1, 2)]
        if len(terms) % 2:
            paired.append(terms[-1])
        terms = paired
    return terms[0]


def sigmoid(m: Column) -> Column:
    """Logistic function 1 / (1 + exp(-m)); exp overflow gives 0.0, never NaN."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-m))


def softplus(m: Column) -> Column:
    """log(1 + exp(m)) computed as max(m, 0) + log1p(exp(-|m|)); finite for any m."""
    return F.greatest(m, F.lit(0.0)) + F.log1p(F.exp(-F.abs(m)))


def linear_margin(columns: Sequence[str], weights: Sequence[float], intercept: float = 0.0) -> Column:
    """w . x + b over named double columns, with weights inlined as literals.

    Zero weights are left out, so a sparse weight set costs only its
    non-zero terms.
    """
    terms = [F.col(f"`{c}`") * F.lit(float(w)) for c, w in zip(columns, weights) if w != 0.0]
    m = balanced_sum(terms)
    if intercept:
        m = m + F.lit(float(intercept))
    return m.cast("double")
