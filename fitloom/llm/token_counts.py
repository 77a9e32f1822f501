"""Token counts by byte-pair merging on a heap and a linked list.

Counting needs no token ids: a word starts as one symbol per byte, every merge
takes one away, and what is left is the number of tokens.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from fitloom.llm.common import tokenizer_file

MEMO = 400_000


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordCounter(dict):
    """Number of tokens of each word, worked out when the word is first seen."""

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        merges = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        self.ranks = {(a, b): i for i, (a, b) in enumerate(merges)}
        self.end = spec["model"]["end_of_word_suffix"] or ""
        self.letters = byte_letters()
        self.words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.special = regex.compile("|".join(regex.escape(t["content"]) for t in spec["added_tokens"]))

    def __missing__(self, word: str) -> int:
        if len(self) >= MEMO:
            self.clear()
        symbols = [self.letters[b] for b in word.encode()]
        symbols[-1] += self.end
        self[word] = n = len(symbols) - merge_count(symbols, self.ranks)
        return n

    def count(self, text: str | None) -> int:
        """Tokens of a whole text; strings of special tokens count as one each."""
        parts = self.special.split(text or "")
        total = len(parts) - 1
        for part in parts:
            # Capital sigma has one lower case here, wherever it stands in a word.
            plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            total += sum(map(self.__getitem__, self.words.findall(plain)))
        return total


def merge_count(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """Merges that byte-pair encoding makes: always the lowest-ranked adjacent pair, leftmost first.

    Symbols form a linked list; a heap holds the pairs.  Pairs that a merge
    has changed meanwhile are recognised when popped, so a word of n symbols
    takes O(n log n) steps.
    """
    n = len(symbols)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = [(r, i, i + 1) for i in range(n - 1) if (r := ranks.get((symbols[i], symbols[i + 1]))) is not None]
    heapq.heapify(heap)
    merges = 0
    while heap:
        rank, left, right = heapq.heappop(heap)
        if not symbols[left] or after[left] != right or ranks.get((symbols[left], symbols[right])) != rank:
            continue
        symbols[left] += symbols[right]
        symbols[right] = ""
        merges += 1
        after[left] = nxt = after[right]
        if nxt < n:
            before[nxt] = left
            if (r := ranks.get((symbols[left], symbols[nxt]))) is not None:
                heapq.heappush(heap, (r, left, nxt))
        prev = before[left]
        if prev >= 0 and (r := ranks.get((symbols[prev], symbols[left]))) is not None:
            heapq.heappush(heap, (r, prev, left))
    return merges


def token_count(text: Column | str, name: str = "word_bpe_49k.json", folder: str | None = None) -> Column:
    """Number of tokens of a whole text in a word-level BPE vocabulary; null and empty texts have none."""

    @F.pandas_udf("long")
    def count(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = WordCounter(tokenizer_file(name, folder))
        for batch in texts:
            yield pd.Series([counter.count(t) for t in batch], dtype="int64")

    return count(text)
