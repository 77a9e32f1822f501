"""Quality rules: base statistics of a text, and a likelihood ratio of hashed n-grams.

Two multinomials over hashed word n-grams are estimated, one from trusted
documents and one from the whole corpus.  A text's mean log ratio of the two
says how much more it resembles the trusted ones; every document is kept or
dropped by one threshold on it, which trusted documents kept apart set.  All work is done by Spark's own functions.
"""

from __future__ import annotations

from math import log, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.llm.common import checkpointed

WINDOW = 5
CAUTION = 8


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` worked out once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words_of(text: Column) -> Column:
    """Words of a text, split at ASCII white space; null has none."""
    plain = F.translate(F.coalesce(text, F.lit("")), "\t\n\x0b\x0c\r", "     ")
    return F.array_remove(F.split(plain, " ", -1), "")


def joined(a: Column, b: Column, shift: int) -> Column:
    """Hashes of each element of ``a`` with the element of ``b`` that lies ``shift`` places on, where there is one."""
    n = F.greatest(F.size(b) - shift, F.lit(0))
    return F.zip_with(F.slice(a, 1, n), F.slice(b, shift + 1, n), lambda x, y: F.xxhash64(x, y))


def repeated_words(windows: Column) -> Column:
    """Number of words that lie in some window found twice or more, from hashes of all five-word windows."""

    def covered(found: Column) -> Column:
        at = lambda k: F.get(found, k).getField("h")
        same = F.filter(F.transform(found, lambda x, k: F.when(
            (x["h"] == F.when(k > 0, at(k - 1))) | (x["h"] == at(k + 1)), x["i"])), lambda i: i.isNotNull())
        start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        step = lambda acc, i: F.struct((acc["n"] + i + WINDOW - F.greatest(i, acc["end"])).alias("n"), (i + WINDOW).alias("end"))
        return F.aggregate(F.sort_array(same), start, step, lambda acc: acc["n"])

    def count(h: Column) -> Column:
        ordered = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        # Most texts repeat no window and need no sorting.
        return F.when(F.size(F.array_distinct(h)) < F.size(h), let(ordered, covered)).otherwise(0)

    return let(windows, count).cast("long")


def base_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id``, hashes of words (``one``) and of word pairs (``two``), and the base statistics of every whole text.

    ``word_chars``: characters in words.  ``n_symbols``: characters of
    ``#*$%&|<>``.  ``n_dup_lines``: lines with a word that equal an earlier
    line.  ``n_repeat_words``: words in repeated five-word windows.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    hashed = docs.select("doc_id", text.alias("text"), F.transform(words_of(text), lambda w: F.xxhash64(w)).alias("one"))
    paired = hashed.withColumn("two", joined(F.col("one"), F.col("one"), 1))
    windows = let(joined(F.col("two"), F.col("two"), 2), lambda four: joined(four, F.col("one"), 4))
    return paired.select(
        "doc_id", "one", "two", F.size("one").cast("long").alias("n_words"),
        F.length(F.translate("text", " \t\n\x0b\x0c\r", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(windows).alias("n_repeat_words"),
    )


def log_ratios(docs: DataFrame, trusted: DataFrame, buckets: int, smoothing: float = 1.0) -> list[float]:
    """Log ratio, trusted over corpus, of each bucket; ``trusted`` holds different ``doc_id``, of any number.

    Both counts cover every document they are about.  The driver receives ``buckets`` numbers.
    """
    # Ids are looked up where the texts are dealt to: no task holds all of them, and no text is sorted.
    marked = docs.join(trusted.select("doc_id", F.lit(1).alias("_t")).hint("shuffle_hash"), "doc_id", "left")
    words = marked.select("_t", words_of(F.col("text")).alias("w"))
    pairs = words.select("_t", F.explode(F.arrays_zip(F.col("w").alias("a"), F.slice("w", 2, F.greatest(F.size("w"), F.lit(1))).alias("b"))).alias("x"))
    one = F.xxhash64("x.a")
    both = pairs.select("_t", F.explode(F.array(one, F.when(F.col("x.b").isNotNull(), F.xxhash64(one, F.xxhash64("x.b"))))).alias("h"))
    counts = (both.where("h is not null").groupBy(F.pmod("h", F.lit(buckets)).alias("g"))
              .agg(F.count("_t").alias("t"), F.count("*").alias("n")).collect())
    trusted_n, corpus_n = sum(r.t for r in counts), sum(r.n for r in counts)
    if not trusted_n:
        return [0.0] * buckets
    found = {r.g: (r.t, r.n) for r in counts}
    level = log((corpus_n + smoothing * buckets) / (trusted_n + smoothing * buckets))
    levels = (found.get(i, (0, 0)) for i in range(buckets))
    return [log((t + smoothing) / (n + smoothing)) + level for t, n in levels]


def with_ratio(docs: DataFrame, ratios: list[float]) -> DataFrame:
    """Base statistics, ``log_ratio`` per n-gram and ``base_failed`` of every document."""
    table = F.from_json(F.lit(str([round(x, 6) for x in ratios])), "array<double>")  # folded to one constant when planned
    total = lambda grams, start: F.aggregate(grams, start, lambda acc, h: acc + F.get(table, F.pmod(h, F.lit(len(ratios))).cast("int")))
    scored = base_statistics(docs).withColumn(
        "log_ratio", total("two", total("one", F.lit(0.0))) / F.greatest(F.size("one") + F.size("two"), F.lit(1)))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return scored.drop("one", "two").withColumn("base_failed", failed)


def quality_rules(docs: DataFrame, trusted: DataFrame, buckets: int = 1 << 15, most: int | None = None, lost: float = 0.01) -> DataFrame:
    """Base statistics, ``base_failed``, ``log_ratio`` per n-gram and ``kept`` of every document.

    A text fails the base rules with fewer than ten words, or with over a fifth
    of its words in repeated windows.  Any other is kept if its mean log ratio
    reaches a threshold.  ``trusted`` has the ``doc_id`` of trusted documents; all
    are used, unless ``most`` limits them to that many, chosen by a hash.  Half of them make up the trusted
    multinomial; the threshold is what all but a share ``lost`` of the other half
    reach, to four decimals.  It thus follows the corpus as its size dilutes the ratios.
    Without trusted documents all ratios are 0, and nothing is dropped but by
    the base rules.  Null and empty texts fail.  An empty table gives no rows.
    """
    chosen = trusted.select("doc_id").distinct()
    if most is not None:
        chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    half = F.pmod(F.xxhash64(F.col("doc_id"), F.lit("half")), F.lit(2))
    texts = docs.select("doc_id", "text")
    ratios = log_ratios(texts, chosen.where(half == 0), buckets)
    # Stored: the threshold and the verdicts both need the ratio of every document, which takes most of the time.
    judged = checkpointed(with_ratio(docs, ratios))
    others = judged.where("not base_failed").join(chosen.where(half == 1), "doc_id", "left_semi")
    # Equal ratios are counted first, so that the quantiles take few values, however many documents there are.
    levels = others.groupBy(F.floor(F.col("log_ratio") * 10_000).alias("level")).agg(F.count("*").alias("n"))
    share = lambda p: F.percentile("level", F.lit(p), F.col("n")) / 10_000
    n, low, middle = levels.agg(F.sum("n"), share(lost), share(0.5)).first()
    # Few documents say little about the tail, so the threshold moves out the further, the fewer there are.
    threshold = low - CAUTION * (middle - low) / sqrt(n) if n else float("-inf")
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("log_ratio") >= F.lit(threshold)))
