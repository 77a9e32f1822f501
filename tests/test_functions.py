import hashlib
import math

import numpy as np
from pyspark.sql import functions as F

from fitloom.functions.draws import key_numbers
from fitloom.functions.numeric import finite_or_zero, finite_or_zero_array, parse_finite, sigmoid, softplus
from fitloom.sources.mail import BINARY, FINITE, label_quarantine, labeled_rows


def test_cell_coercion(spark):
    cells = [" 1.5 ", "1e3", " 2 ", "1,5", "abc", "", None, "NaN", "nan", "inf", "Infinity", "-1", "1d", "0x1p3",
             "#VALUE!", "x" * 300, ".5", "7.", "+3e-2", "1e999"]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = [r[0] for r in df.select(finite_or_zero("c")).collect()]
    assert got == [1.5, 1000.0, 2.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, -1.0, 0.0, 0.0,
                   0.0, 0.0, 0.5, 7.0, 0.03, 0.0]


def test_cells_of_a_row_are_parsed_together_as_each_alone(spark):
    cells = [" 1.5 ", "1d", "2f", "0x1p3", "\t1.5", "1.5\n", "NaN", "-inf", "1e999", "9" * 400, "1e3", "-0", "1,5", "1 2", "abc", "", None]
    df = spark.createDataFrame([(a, b) for a in cells for b in cells], "a string, `b c` string")
    for r in df.select(finite_or_zero("a"), finite_or_zero("`b c`"), finite_or_zero_array(["a", "b c"])).collect():
        assert repr(list(r[:2])) == repr(r[2])  # a negative zero keeps its sign
    # One cast for a row instead of some for each column, which make code that Java does not compile.
    names = [f"c{i}" for i in range(40)]
    mail = spark.range(3).select(F.col("id").alias("row_id"), F.lit("1").alias("label"), *[F.col("id").cast("string").alias(c) for c in names])
    plan = labeled_rows(mail, FINITE, features=names)._jdf.queryExecution().analyzed().toString()
    assert plan.count("try_cast") < len(names)


def test_softplus_and_sigmoid_stay_finite(spark):
    df = spark.createDataFrame([(1000.0,), (-1000.0,), (0.0,), (30.0,)], "m double")
    rows = df.select(softplus(F.col("m")).alias("sp"), sigmoid(F.col("m")).alias("s")).collect()
    assert rows[0].sp == 1000.0 and rows[1].sp == 0.0
    assert math.isclose(rows[2].sp, math.log(2.0))
    assert rows[0].s == 1.0 and rows[1].s == 0.0 and rows[2].s == 0.5


def test_dirty_rows_reader(spark):
    # Made-up landed rows with dirty cells and labels.
    rows = [(1, "f", 1, "1.5", "abc", "1"), (2, "f", 2, " 2 ", "1e3", "0"), (3, "f", 3, None, "inf", " 1"),
            (4, "f", 4, "1", "1", "spam"), (5, "f", 5, "1", "1", ""), (6, "f", 6, "1", "1", None),
            (7, "f", 7, "1", "1", "2"), (8, "f", 8, "1", "1", "-1"), (9, "f", 9, "1", "1", "1.0")]
    mail = spark.createDataFrame(rows, "row_id bigint, source_file string, line_no int, a string, b string, label string")
    got = sorted(tuple(r) for r in labeled_rows(mail, FINITE, features=["a", "b"]).collect())
    assert got[:3] == [(1, 1.0, 1.5, 0.0), (2, 0.0, 2.0, 1000.0), (3, 1.0, 0.0, 0.0)]
    assert sorted(r.row_id for r in labeled_rows(mail, FINITE, features=["a", "b"]).collect()) == [1, 2, 3, 7, 8, 9]
    assert sorted(r.row_id for r in labeled_rows(mail, BINARY, features=["a", "b"]).collect()) == [1, 2, 3, 9]
    q = {r.row_id: r.reason for r in label_quarantine(mail, FINITE).collect()}
    assert q == {4: "not_numeric", 5: "empty", 6: "null"}


def test_parse_finite_rejects_words(spark):
    df = spark.createDataFrame([("NaN",), ("Infinity",), ("12",)], "c string")
    assert [r[0] for r in df.select(parse_finite("c")).collect()] == [None, None, 12.0]


def test_key_numbers_are_those_of_the_hash():
    for prefix in (b"", b"42:199:", b"x" * 50):
        keys = [str(7**i).encode() for i in range(0, 40, 3)]
        want = [int(hashlib.md5(prefix + k).hexdigest()[:8], 16) for k in keys]
        assert key_numbers(prefix, np.array(keys)).tolist() == want
