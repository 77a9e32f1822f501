"""Removal of repeated passages by sliding spans of sentences.

Every run of consecutive sentences that is just long enough to be telling is
hashed, in all documents.  A hash seen before marks a repeated passage, and the
sentences under it are removed; the first occurrence in the corpus stays.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.llm.common import checkpointed, replace_text, row_keys

#: A sentence with the marks and the white space that follow it; pieces add up to the text.
PIECE = re.compile(r"[^.!?\n]+[.!?\s]*|[.!?\s]+")


def spans(text: str | None, min_words: int) -> dict[tuple[int, int], int]:
    """Hash of each shortest run of two or more sentences with ``min_words`` words, by its characters ``[start, end)``.

    Runs are taken forwards from every sentence and backwards from every
    sentence, so that each sentence of a repeated passage lies under one that
    does not leave the passage.
    """
    words, counts, places = [], [], []
    for m in PIECE.finditer(text or ""):
        own = m.group().lower().encode().split()
        if own:
            words += own
            counts.append(len(own))
            places.append(m.span())
    offsets, at = [0], 0
    for w in words:
        at += len(w) + 1
        offsets.append(at)
    joined, first, total = b" ".join(words), [0], 0
    for c in counts:
        total += c
        first.append(total)
    runs, j = set(), 0
    for i in range(len(counts)):
        while j < len(counts) and (j < i + 2 or first[j] - first[i] < min_words):
            j += 1
        if j < i + 2 or first[j] - first[i] < min_words:
            break
        runs.add((i, j))
    i = 0
    for j in range(2, len(counts) + 1):
        while i + 2 < j and first[j] - first[i + 1] >= min_words:
            i += 1
        if first[j] - first[i] >= min_words:
            runs.add((i, j))
    digest = xxhash.xxh64_intdigest
    return {(places[i][0], places[j - 1][1]): digest(joined[offsets[first[i]] : offsets[first[j]] - 1]) - (1 << 63)
            for i, j in runs}


def all_spans(docs: DataFrame, min_words: int) -> DataFrame:
    """``doc_id, kb, start, stop, h`` of every span of every document."""

    @F.pandas_udf("h array<long>, start array<int>, stop array<int>")
    def cut(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            found = [spans(t, min_words) for t in batch]
            yield pd.DataFrame({"h": [list(f.values()) for f in found], "start": [[a for a, _ in f] for f in found],
                                "stop": [[b for _, b in f] for f in found]})

    _, kb = row_keys()
    return (docs.select("doc_id", kb.alias("kb"), cut("text").alias("p"))
            .select("doc_id", "kb", F.explode(F.arrays_zip("p.h", "p.start", "p.stop")).alias("x"))
            .select("doc_id", "kb", "x.*"))


def repeated_spans(docs: DataFrame, min_words: int = 20) -> DataFrame:
    """``ka, kb, start, stop`` of each span that an earlier document, or the same one earlier on, has too."""
    every = all_spans(docs, min_words)
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "kb", "start")
    known = every.groupBy("h").agg(F.count("*").alias("n"), F.min(place).alias("first")).where("n > 1")
    # Stored first, so that the join can split a very common span among tasks.
    known = checkpointed(known.select("h", "first"))
    again = every.join(known, "h").where(place != F.col("first"))
    return again.select(F.xxhash64("doc_id").alias("ka"), "kb", "start", "stop")


def drop_repeated_spans(docs: DataFrame, min_words: int = 20) -> DataFrame:
    """``docs`` without sentences covered by a repeated span of at least two sentences and ``min_words`` words; every row stays.

    The occurrence in the smallest ``doc_id`` is the first and stays whole.
    Case and white space do not matter for a repeat.  Rows equal in id and
    text count as one document.  Texts without repeats stay as they are, null
    included; one made of repeats only becomes empty.
    """
    covered = repeated_spans(docs, min_words).groupBy("ka", "kb").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))
    ka, kb = row_keys()
    marked = docs.select(ka.alias("ka"), kb.alias("kb"), F.struct("*").alias("row")).join(covered, ["ka", "kb"], "left")

    @F.pandas_udf("string")
    def uncovered(texts: pd.Series, starts: pd.Series, stops: pd.Series) -> pd.Series:
        return pd.Series([without(t, a, b) for t, a, b in zip(texts, starts, stops, strict=True)], dtype=object)

    return marked.select(*replace_text(marked, uncovered("row.text", "spans.start", "spans.stop")))


def without(text: str | None, starts: list[int] | None, stops: list[int] | None) -> str | None:
    """``text`` without the characters of the given spans, which may overlap."""
    if starts is None or text is None:
        return text
    kept, at = [], 0
    for a, b in sorted(zip(starts, stops, strict=True)):
        if a > at:
            kept.append(text[at:a])
        at = max(at, b)
    return "".join([*kept, text[at:]])
