"""How far the word use of a language's sources differs, by row accumulation over a term-major index.

Every (lang, source) group is a sparse row of term probabilities.  To compare
a row with all others, its terms are looked up in the term-major index, and
what each posting changes is added to a dense accumulator with one place per
peer.  Terms that a group lacks have a small probability too; this baseline is
worked out for all peers at once from each row's sorted probabilities.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.llm.common import checkpointed

#: Terms that a task holds before it passes their counts on; postings of a block of the index; rows of a block that a
#: task compares with all peers; postings looked up at once.
HELD, BLOCK, ROWS, AT_ONCE = 800_000, 2_000_000, 256, 4_000_000
_UPPER, _LOWER = bytes(range(65, 91)), bytes(range(97, 123))
_TERMS = bytes(b if b > 127 or b in _LOWER else 32 for b in bytes.maketrans(_UPPER, _LOWER))


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n, in_docs``: occurrences of each term and documents with it.

    Terms are runs of letters A-Z, taken in lower case, and of characters outside ASCII.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts, in_docs = defaultdict(Counter), defaultdict(Counter)

        def rows() -> Iterator[pd.DataFrame]:
            for (lang, source), found in counts.items():
                terms = list(found)
                yield pd.DataFrame({"lang": lang, "source": source, "term": np.array([t.decode() for t in terms], object),
                                    "n": [found[t] for t in terms], "in_docs": [in_docs[lang, source][t] for t in terms]})
            counts.clear()
            in_docs.clear()

        size = 0
        for batch in batches:
            for lang, source, text in zip(batch["lang"], batch["source"], batch["text"], strict=True):
                terms = text.encode().translate(_TERMS).split()
                once, row = set(terms), counts[lang, source]
                size -= len(row)
                row.update(terms)
                in_docs[lang, source].update(once)
                size += len(row)
                if size > HELD:
                    yield from rows()
                    size = 0
        yield from rows()

    counted = docs.mapInPandas(run, "lang string, source string, term string, n long, in_docs long")
    # Tasks have combined what they can; all that is asked of a term later finds its rows together.
    return counted.repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("in_docs").alias("in_docs"))


def _away(p: np.ndarray, z: np.ndarray) -> np.ndarray:
    """For each ``z``, the sum of its distances to all ``p`` (sorted), less those to ``p`` without any term."""
    upto = np.concatenate([[0], np.cumsum(p)])
    below = np.searchsorted(p, z)
    return z * (2 * below - len(p)) + upto[-1] - 2 * upto[below]


def compare(index: pd.DataFrame, groups: pd.DataFrame) -> pd.DataFrame:
    """Summed differences of some rows to all their peers, over one block of terms.

    ``groups`` has ``lang, source``, the baseline ``z`` and ``mine``, true for
    the rows to compare; ``index`` has the postings ``source, term, p``.
    """
    groups = groups.sort_values("source", ignore_index=True)
    sources, z = groups["source"].to_numpy(), groups["z"].to_numpy(np.int64)
    term, names = pd.factorize(index["term"])
    row = pd.Index(sources).get_indexer(index["source"])
    p, size, mine = index["p"].to_numpy(np.int64), len(sources), np.flatnonzero(groups["mine"])
    by_term = np.argsort(term, kind="stable")
    peer_of, p_of = row[by_term], p[by_term]
    start = np.searchsorted(term[by_term], np.arange(len(names) + 1))
    by_row = np.lexsort([p, row])
    first = np.searchsorted(row[by_row], np.arange(size + 1))
    apart = np.abs(z[mine][:, None] - z)
    total = len(names) * apart
    for peer in range(size):  # terms that the peer has, against the baselines of the rows
        own = p[by_row[first[peer] : first[peer + 1]]]
        total[:, peer] += _away(own, z[mine]) - len(own) * apart[:, peer]
    for i, g in enumerate(mine):
        places = by_row[first[g] : first[g + 1]]
        total[i] += _away(p[places], z) - len(places) * apart[i]
        lengths = start[term[places] + 1] - start[term[places]]
        ends = np.cumsum(lengths)
        at = 0
        while at < len(places):  # scatter the row's terms through the index
            to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + AT_ONCE, "right")))
            n, t = lengths[at:to], term[places[at:to]]
            hits = np.arange(n.sum()) + np.repeat(start[t] - np.cumsum(n) + n, n)
            peer, q, mine_p = peer_of[hits], p_of[hits], np.repeat(p[places[at:to]], n)
            change = np.abs(mine_p - q) - np.abs(mine_p - z[peer]) - np.abs(z[g] - q) + apart[i][peer]
            # Whole numbers that stay below 2^53, so sums of doubles are exact.
            total[i] += np.bincount(peer, change, size).astype(np.int64)
            at = to
    a, b = np.nonzero(mine[:, None] != np.arange(size))
    return pd.DataFrame({"lang": groups["lang"].iloc[0] if size else "", "source": sources[mine[a]], "item": sources[b], "value": total[a, b]})


def source_divergence(docs: DataFrame, least: int = 30, top: int = 50, block: int = BLOCK) -> DataFrame:
    """``lang, source, part, item, value, rank`` of every group of documents that share ``lang`` and ``source``.

    A language keeps the terms found in at least ``least`` of its documents.
    With ``N`` such words in a group and ``V`` terms, a term found ``c`` times
    has ``p = 1 + floor(10^9 (c + 5) / (N + 5 V))``.  Part ``pair`` has each other
    source of the language with the summed differences of ``p``, the most
    different first; part ``term`` the ``top`` terms that the group uses more
    than its whole language.  Ties go to the smaller item.  Nulls count as
    empty; a language without such terms has differences of 0 and no terms.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    per_term = "over (partition by lang, term)"
    index = checkpointed(
        term_counts(docs).selectExpr("*", f"sum(in_docs) {per_term} as docs", f"sum(n) {per_term} as all",
                                     f"source = min(source) {per_term} as first")
        .where(F.col("docs") >= least).drop("docs", "in_docs"))
    sizes = index.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    langs = index.groupBy("lang").agg(F.sum("n").alias("all_total"), F.count_if("first").alias("V"))
    groups = (docs.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(langs, "lang", "left")
              .na.fill(0, ["total", "all_total", "V"])
              .withColumn("part", F.expr(f"(row_number() over (partition by lang order by source) - 1) div {ROWS}"))
              .withColumn("parts", F.expr("max(part) over (partition by lang)")))
    share = lambda c, n: F.expr(f"if(V = 0, 0, 1 + (cast({c} + 5 as decimal(20, 0)) * 1000000000) div ({n} + 5 * V))")
    groups = checkpointed(groups.withColumn("z", share("0", "total")))
    rows = checkpointed(index.join(groups, ["lang", "source"])
                        .select("lang", "source", "term", "parts", share("n", "total").alias("p"), share("all", "all_total").alias("q")))

    blocks = -(-rows.count() // block) or 1
    every = lambda last: F.explode(F.sequence(F.lit(0).cast("long"), last))
    dealt = rows.select("lang", "source", "term", "p", F.pmod(F.xxhash64("term"), F.lit(blocks).cast("long")).alias("block"), every(F.col("parts")).alias("part"))
    asked = (groups.withColumnRenamed("part", "own").withColumn("part", every(F.col("parts")))
             .select("lang", "source", "z", (F.col("own") == F.col("part")).alias("mine"), "part", every(F.lit(blocks - 1).cast("long")).alias("block")))
    keys = ["lang", "part", "block"]
    pairs = (dealt.groupBy(*keys).cogroup(asked.groupBy(*keys))
             .applyInPandas(compare, "lang string, source string, item string, value long")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    rank = F.expr("row_number() over (partition by lang, source order by value desc, item)").alias("rank")
    terms = rows.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr("p - q").alias("value"))
    return (pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", rank)
            .union(terms.select("*", rank).where(F.col("rank") <= top)))
