"""Packing of tokenized documents into training sequences by the sum-of-squares rule.

A document goes into the open sequence that leaves the smallest sum of squared
counts of open sequences per residual gap.  That keeps gaps of all sizes about
equally frequent, so that later documents find one they fill exactly.
"""

from __future__ import annotations

import base64
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fitloom.llm.common import checkpointed, tokenizer_file

GPT_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}
#: Pieces packed together in one task; more of them go to more tasks.
BLOCK = 50_000


def byte_encoder(folder: str | None = None) -> tiktoken.Encoding:
    """The byte-level vocabulary ``byte_bpe_50k``, with its special token recognised in texts."""
    with open(tokenizer_file("byte_bpe_50k.tiktoken", folder), "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=GPT_SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)


@lru_cache(maxsize=1)
def _patient_tokenizer(folder: str | None) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json", folder))


def encode(text: str, encoder: tiktoken.Encoding, folder: str | None = None) -> list[int]:
    """Token ids of a whole text.

    The encoder gives up on runs of about a million blanks; a text that holds
    one goes through a slower library with the same vocabulary.
    """
    try:
        return encoder.encode(text, allowed_special="all")
    except ValueError:
        return _patient_tokenizer(folder).encode(text, add_special_tokens=False).ids


def cuts(length: int, capacity: int) -> list[tuple[int, int]]:
    """Start and length of each piece; only the first one may be shorter than ``capacity``."""
    head = length % capacity
    return ([(0, head)] if head else []) + [(i, capacity) for i in range(head, length, capacity)]


def token_pieces(docs: DataFrame, capacity: int, folder: str | None = None, end_id: int = 0) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` of every document, cut where it exceeds ``capacity``.

    Each text is tokenized whole and closed with ``end_id``; null counts as
    empty.
    """

    @F.pandas_udf("array<struct<piece int, start long, length long, ids_crc32 long>>")
    def tokenize(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = byte_encoder(folder)
        for batch in texts:
            out = []
            for text in batch:
                ids = np.array([*encode(text or "", encoder, folder), end_id], "<u4")
                out.append([{"piece": i, "start": a, "length": n, "ids_crc32": zlib.crc32(ids[a : a + n].tobytes())}
                            for i, (a, n) in enumerate(cuts(len(ids), capacity))])
            yield pd.Series(out)

    return docs.select("doc_id", F.explode(tokenize("text")).alias("p")).select("doc_id", "p.*")


def place(lengths: list[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, taken in the given order."""
    gaps = np.zeros(capacity + 1, np.int64)  # open sequences by residual gap; full and new ones don't count
    opened: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]
    sequence, offset, n = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    for i, size in enumerate(lengths):
        if size == capacity:
            sequence[i], offset[i], n = n, 0, n + 1
            continue
        # Change of the sum of squares if the piece goes into a gap of size, size + 1, ..., capacity (a new one).
        change = 2 * (gaps[: capacity + 1 - size] - gaps[size:])
        change[[0, -1]] -= 1  # nothing is left open, or nothing was open before
        usable = gaps[size:] > 0
        usable[-1] = True
        options = np.flatnonzero(usable)
        gap = size + int(options[change[options].argmin()])
        if gap == capacity:
            spot, at, n = n, 0, n + 1
        else:
            spot, at = opened[gap].pop()
            gaps[gap] -= 1
        sequence[i], offset[i] = spot, at
        if gap > size:
            gaps[gap - size] += 1
            opened[gap - size].append((spot, at + size))
    return sequence, offset


def pack_block(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Place pieces in the better of two orders: longest first, or mixed with the shortest tenth last."""
    falling = np.argsort(-lengths, kind="stable")
    mixed = np.random.default_rng(0).permutation(len(lengths))
    long = lengths[mixed] >= capacity // 10
    short_last = np.concatenate([mixed[long], falling[lengths[falling] < capacity // 10]])
    best = None
    for order in (falling, short_last):
        sequence, offset = place(lengths[order].tolist(), capacity)
        if best is None or sequence.max() < best[0].max():
            best = np.empty_like(sequence), np.empty_like(offset)
            best[0][order], best[1][order] = sequence, offset
    return best


def pack(pieces: DataFrame, capacity: int, block: int = BLOCK) -> DataFrame:
    """``pieces`` (with a column ``length``) plus ``sequence_id`` and ``offset``.

    Pieces are dealt out evenly to tasks of about ``block`` each, which fill
    sequences of their own; a block loses a few unfilled sequences at most.
    Offsets of a sequence are gapless from 0.
    """
    blocks = -(-pieces.count() // block) or 1
    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")
    order = [c for c in ("length", "doc_id", "piece", "ids_crc32") if c in pieces.columns]

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = [b for b in batches if len(b)]
        if rows:
            rows = pd.concat(rows, ignore_index=True)
            sequence, rows["offset"] = pack_block(rows["length"].to_numpy(), capacity)
            rows["sequence_id"] = sequence + (TaskContext.get().partitionId() << 40)
            yield rows[schema.names]

    return pieces.repartition(blocks).sortWithinPartitions(*order).mapInPandas(fill, schema)


def pack_documents(docs: DataFrame, capacity: int = 2048, folder: str | None = None) -> DataFrame:
    """Where each piece of each document lies: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    ``start`` counts the document's tokens before the piece.  Every row of
    ``docs`` is packed, repeated rows each time; null and empty texts are a
    closing token.  An empty table gives no sequences.
    """
    pieces = checkpointed(token_pieces(docs, capacity, folder))
    return pack(pieces, capacity)
