"""Near-duplicate documents by SimHash with one-wildcard segment signatures.

A fingerprint holds, per bit, the majority among the hashes of a text's word
shingles.  To find all pairs within ``max_bits`` differing bits without
comparing all pairs, the 64 bits are cut into ``max_bits // 2 + 1`` segments.
Two close fingerprints then agree in one segment up to at most one bit, so they
share a signature in which that bit is deleted.  Signatures meet by equality,
and every candidate is verified on the whole fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.llm.common import checkpointed, row_keys
from fitloom.llm.components import connected_components

SEED = 42
#: Runs up to this length are compared pair by pair; longer ones by growing links.
SHORT_RUN = 4


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of a text as an unsigned number; a text without words has fingerprint 0."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]).tolist()
    starts, last = [0, *ends[:-1]], ends[min(shingle, len(words)) - 1 :]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[s : e - 1], SEED) for s, e in zip(starts, last, strict=False)]
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):  # a bounded piece of a very long text at a time
        block = np.array(hashes[i : i + (1 << 16)], ">u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(block, axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id``, the row keys ``ka, kb`` and the fingerprint ``fp`` (as a signed long) of each document."""

    @F.pandas_udf("long")
    def simhash(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(np.array([fingerprint(t, shingle) for t in batch], np.uint64).view(np.int64))

    ka, kb = row_keys()
    return docs.select("doc_id", ka.alias("ka"), kb.alias("kb"), simhash("text").alias("fp"))


def segment_masks(max_bits: int) -> list[int]:
    """For each of the 64 bits, the mask of its segment without that bit, as a signed long."""
    parts = max_bits // 2 + 1
    masks = []
    for p in range(parts):
        low, high = 64 * p // parts, 64 * (p + 1) // parts
        whole = (1 << high) - (1 << low)
        masks += [whole ^ (1 << bit) for bit in range(low, high)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _distance(a: np.ndarray, b: np.ndarray | np.int64) -> np.ndarray:
    """Number of differing bits."""
    return np.bitwise_count((a ^ b).view(np.uint64))


def _grow(run: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join all fingerprints of ``run`` which close pairs connect, one per node.

    Each node is compared with those not yet reached only, so a dense group
    of near copies takes few steps.
    """
    links, left = [], np.unique(run)
    while len(left) > 1:
        frontier, left = [left[0]], left[1:]
        while frontier and len(left):
            node = frontier.pop()
            near = _distance(left, node) <= max_bits
            if near.any():
                found = left[near]
                links += [(node, x) for x in found]
                frontier += list(found)
                left = left[~near]
    return links


def close_pairs(fps: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links ``a, b`` between distinct fingerprints ``fp`` that connect all within ``max_bits`` bits.

    Not every close pair is listed: within one signature, enough of them are
    to connect the same groups.  All pairs of a large group are never emitted.
    """
    masks = segment_masks(max_bits)
    forms = F.explode(F.array(*[
        F.struct(F.lit(i).cast("byte").alias("bit"), F.col("fp").bitwiseAND(F.lit(m)).alias("key"))
        for i, m in enumerate(masks)
    ])).alias("s")
    table = np.array(masks, np.int64)

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = (np.empty(0, np.int8), np.empty(0, np.int64))
        for batch in batches:
            bit = np.concatenate([held[0], batch["bit"].to_numpy()])
            fp = np.concatenate([held[1], batch["fp"].to_numpy()])
            key = fp & table[bit]
            new = np.flatnonzero((bit[1:] != bit[:-1]) | (key[1:] != key[:-1])) + 1
            cut = new[-1] if len(new) else 0  # the last run may go on in the next batch
            held = bit[cut:], fp[cut:]
            yield from _linked(fp[:cut], new[:-1], max_bits)
        yield from _linked(held[1], np.empty(0, np.int64), max_bits)

    return (fps.select("fp").distinct().select("fp", forms).select("s.bit", "s.key", "fp")
            .repartition("bit", "key").sortWithinPartitions("bit", "key").select("bit", "fp")
            .mapInPandas(link, "a long, b long").distinct())


def _linked(fp: np.ndarray, new: np.ndarray, max_bits: int) -> Iterator[pd.DataFrame]:
    """Links within each run of ``fp``; ``new`` has the starts of all runs but the first."""
    if len(fp) < 2:
        return
    starts = np.concatenate([[0], new])
    sizes = np.diff(np.concatenate([starts, [len(fp)]]))
    run = np.repeat(np.arange(len(sizes)), sizes)
    short = (sizes <= SHORT_RUN)[run]
    for step in range(1, SHORT_RUN):
        a, b = fp[:-step], fp[step:]
        ok = (run[:-step] == run[step:]) & short[step:] & (_distance(a, b) <= max_bits)
        if ok.any():
            yield pd.DataFrame({"a": a[ok], "b": b[ok]})
    for i in np.flatnonzero(sizes > SHORT_RUN):
        if links := _grow(fp[starts[i] : starts[i] + sizes[i]], max_bits):
            yield pd.DataFrame(links, columns=["a", "b"])


def near_duplicate_groups(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``doc_id, ka, kb, fp, root, component_id`` of every document.

    Documents whose fingerprints differ in at most ``max_bits`` bits are
    linked, and linked documents form a group; ``component_id`` is its smallest
    ``doc_id`` (null only if no member has an id).  Null and empty texts share
    fingerprint 0 and are linked like any others.
    """
    marked = checkpointed(fingerprints(docs, shingle))
    roots = connected_components(close_pairs(marked, max_bits)).withColumnRenamed("node", "fp")
    rooted = marked.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    first = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return rooted.join(first, "root").select("doc_id", "ka", "kb", "fp", "root", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """One document of each near-duplicate group: that with the smallest ``doc_id``, unchanged.

    Repeated rows count as copies, so one of them stays.  Documents without an
    id stay only where no member of their group has one.
    """
    groups = near_duplicate_groups(docs, shingle, max_bits)
    kept = (groups.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "ka", "kb")).alias("k"))
            .select("k.ka", "k.kb"))
    ka, kb = row_keys()
    found = docs.select(ka.alias("ka"), kb.alias("kb"), F.struct("*").alias("row")).join(kept, ["ka", "kb"])
    # Rows equal in id and text sit together after the join; the first of them stays.
    numbered = found.withColumn("n", F.expr("row_number() over (partition by ka, kb order by ka)"))
    return numbered.where("n = 1").select("row.*")
