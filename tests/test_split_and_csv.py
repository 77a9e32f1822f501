import hashlib

from fitloom.operators.split import split_bucket, train_holdout


def test_keyed_split_matches_md5_rule(spark):
    ids = list(range(1, 400)) + [10**15 + 7]
    df = spark.createDataFrame([(i,) for i in ids], "row_id bigint")
    got = {r.row_id: r.b for r in df.select("row_id", split_bucket("row_id", 42).alias("b")).collect()}
    for i in ids:
        assert got[i] == int(hashlib.md5(f"42:{i}".encode()).hexdigest()[:8], 16) % 100
    train, hold = train_holdout(df.repartition(5), "row_id")
    a = {r.row_id for r in train.collect()}
    b = {r.row_id for r in hold.collect()}
    assert not a & b and a | b == set(ids)
    again, _ = train_holdout(df.repartition(3), "row_id")
    assert {r.row_id for r in again.collect()} == a


def upload_lines(spark):
    # Made-up uploads: a byte-order mark, awkward names, carriage returns,
    # a blank line, a short line and bad labels.
    files = {
        "up/a.csv": ["﻿a.b,c;, spaced ,y", "1.5,abc,1,1", " 2 ,1e3,0,0", ",inf,2,1", "", "1,2,3", "1,2,3,spam",
                     "1,2,3,2"],
        "up/b.csv": ["x,x,Label\r", "1,2,0\r", "3,4,1\r"],
    }
    rows = [(f, i + 1, line) for f, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")
