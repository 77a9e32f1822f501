"""Quality rules against a plain version, on made-up texts."""

import math
import os
import random
import re

from pyspark.sql import functions as F

from fitloom.llm import quality
from fitloom.sources.tables import read_table


def _slow(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    covered = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered))


def test_statistics_and_verdicts(spark):
    rng = random.Random(2)
    word = lambda kind: kind + rng.choice("abcdefghijklmnop") + rng.choice("xyz")
    texts = [" ".join(word("good") for _ in range(rng.randint(10, 60))) for _ in range(60)]
    junk = [" ".join(word("junk") + "%%" for _ in range(rng.randint(10, 60))) for _ in range(60)]
    odd = [None, "", " \n\t", "a b c d e", "a b c d e a b c d e a b", "x\nx\n \n\nx y\né 😀 #|\x0b\x0cz", "tick " * 3000,
           "a b c d e f g h " + "1 2 3 4 5 6 " * 2 + "q r s t u v w"]
    texts = [*texts, *junk, *odd, texts[0]]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, words string")
    trusted = docs.where("doc_id < 30").select("doc_id")
    got = {r.doc_id: r for r in quality.quality_rules(docs, trusted, buckets=512).collect()}
    for i, t in enumerate(texts):
        r, want = got[i], _slow(t) if t != "tick " * 3000 else (3000, 12000, 0, 0, 3000)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0])
    assert all(got[i].kept for i in range(60)) and not any(got[i].kept for i in range(60, 120))
    assert all(math.isfinite(r.log_ratio) for r in got.values())
    assert quality.quality_rules(docs.limit(0), trusted).count() == 0
    assert {r.log_ratio for r in quality.quality_rules(docs, trusted.limit(0)).collect()} == {0.0}


def test_verdict_holds_when_buckets_fill_up(spark):
    """An eighth of the buckets, as full as those of a corpus eight times as large, still tells poor documents from good ones."""
    docs, labels = (read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"), name) for name in ("documents", "labels"))
    docs, trusted = docs.join(labels.select("doc_id"), "doc_id"), labels.where("quality = 1").select("doc_id")
    verdicts = quality.quality_rules(docs, trusted, buckets=1 << 12).where("not base_failed").join(labels, "doc_id")
    shares = {r.quality: r.share for r in verdicts.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert shares[1] >= 0.99 and shares[0] <= 0.05


def test_trusted_documents_are_bounded(spark):
    docs = spark.range(3000).selectExpr("id as doc_id", "concat(repeat(concat('word', id % 97, ' '), 3), repeat(concat('text', id % 89, ' '), 9)) as text")
    few = quality.quality_rules(docs, docs.select("doc_id"), most=50)
    again = quality.quality_rules(docs, docs.select("doc_id").repartition(3), most=50)
    ratios = lambda out: sorted((r.doc_id, r.log_ratio, r.kept) for r in out.collect())
    assert ratios(few) == ratios(again)


def test_every_trusted_document_counts(spark, monkeypatch):
    docs, used = spark.range(30_000).selectExpr("id as doc_id", "'some words' as text"), []
    monkeypatch.setattr(quality, "log_ratios", lambda texts, trusted, buckets: used.append(trusted.count()) or [0.0] * buckets)
    quality.quality_rules(docs, docs.select("doc_id"), buckets=8)
    assert abs(used[0] - 15_000) < 1_000
