"""Byte-level BPE as a finite-state transducer that is determinised while it runs.

Its states are the tokens: a token may follow another if byte-pair merging
leaves the two as they are when they stand side by side.  Exactly one path of
such steps spells a word.  Several tokens may be able to follow at a place;
which comes next is settled when a state meets the longest token ahead for the
first time, and kept as a transition.  A token leaves once the bytes after it
have a way on; if they have none, the next shorter one takes its place.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain, islice

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from fitloom.llm.common import tokenizer_file

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space and what follows it up to the next; no match of the split pattern reaches across.
CHUNK = re.compile(r"[ \n]*[^ \n]+|[ \n]+")
#: White space and separators other than blank and line end; texts that hold some are split as a whole.
RARE_SPACE = re.compile(r"[\t\v\f\r\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
#: Characters of known chunks, and transitions, that a worker holds; characters encoded together.
MEMO, MOVES, GROUP = 3_000_000, 100_000, 1_000_000
SLOTS, LONG = 1 << 20, 64


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as f:
        return {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}


class Transducer:
    """Token ids of texts; each match of the split pattern is one pass through the states.

    Many matches advance side by side in arrays; those over ``LONG`` bytes go alone.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.tokens = ranks, {i: t for t, i in ranks.items()}
        self.split = regex.compile(SPLIT).findall
        self.known: dict[str, bytes] = {}  # chunk: its ids as int32
        self.held = 0
        self.moves: dict[tuple[int, int], int] = {}
        self.edges: tuple[dict[int, list[tuple[bytes, int]]], ...] = ({}, {})
        self.slot_key, self.slot_token = np.full(SLOTS, -1, np.int64), np.zeros(SLOTS, np.int32)
        self.sizes = np.array([len(self.tokens[i]) for i in range(len(ranks))], np.int32)
        #: The next shorter token that each one begins with; -1 if none.
        self.shorter = np.full(len(ranks), -1, np.int32)
        # Bytes that a longer token begins with, numbered; by number and next byte: the token, and the longer number
        self.open = {b"": 0}
        for token, rank in ranks.items():
            for n in range(1, len(token)):
                self.open.setdefault(token[:n], len(self.open))
                self.shorter[rank] = ranks.get(token[:n], self.shorter[rank])
        small = np.min_scalar_type(max(len(ranks), len(self.open)))
        self.token_at, self.open_at = np.zeros((2, len(self.open), 256), small)  # 0: none, so tokens count from 1
        for token, rank in ranks.items():
            self.token_at[self.open[token[:-1]], token[-1]] = rank + 1
        for data, number in self.open.items():
            if data:
                self.open_at[self.open[data[:-1]], data[-1]] = number

    def _edge(self, token: int, side: int) -> list[tuple[bytes, int]]:
        """Parts that stand at an edge of a token while it is merged (side 0: left, -1: right).

        Each comes with the rank of the merge that takes it up; the whole
        token, taken up by none, comes first.
        """
        known = self.edges[side].get(token)
        if known is None:
            part, until = self.tokens[token], len(self.ranks)
            known = self.edges[side][token] = [(part, until)]
            while len(part) > 1:
                until = self.ranks[part]
                part = _merge(part, self.ranks, until)[side]
                known.append((part, until))
        return known

    def _stays_apart(self, a: int, b: int) -> bool:
        """Whether byte-pair merging leaves two tokens as they are when they stand side by side.

        They do unless two parts that meet at the seam merge before their own
        tokens take them up.  Undoing the latest merge first visits the parts
        that stand there at the same time.
        """
        left, right, i, j = self._edge(a, -1), self._edge(b, 0), 0, 0
        while True:
            (x, x_until), (y, y_until) = left[i], right[j]
            rank = self.ranks.get(x + y)
            if rank is not None and rank < x_until and rank <= y_until:
                return False
            x_made = left[i + 1][1] if i + 1 < len(left) else -1
            y_made = right[j + 1][1] if j + 1 < len(right) else -1
            if x_made == y_made == -1:
                return True
            if x_made > y_made:
                i += 1
            else:
                j += 1

    def _move(self, state: int, ahead: int) -> int:
        """Work out which token follows a state that meets this longest token for the first time; -1 if none."""
        token = ahead
        while state >= 0 <= token and not self._stays_apart(state, token):
            token = int(self.shorter[token])
        return token

    def _word(self, data: bytes) -> list[int]:
        """Tokens of one match of the split pattern."""
        ranks, is_open, moves, tokens = self.ranks, self.open, self.moves, self.tokens
        whole = ranks.get(data)
        if whole is not None:
            return [whole]
        out: list[int] = []
        closed: set[int] = set()  # places with no way on
        state, at, size = -1, 0, len(data)
        while at < size:
            end = at + 1
            ahead = ranks[data[at:end]]
            while end < size and data[at:end] in is_open:
                end += 1
                ahead = ranks.get(data[at:end], ahead)
            token = moves.get((state, ahead))
            if token is None:
                if len(moves) >= MOVES:
                    moves.clear()
                token = moves[state, ahead] = self._move(state, ahead)
            while token < 0 or (closed and at + len(tokens[token]) in closed):
                if token < 0:  # go back: the token before was too long
                    closed.add(at)
                    token = out.pop()
                    at -= len(tokens[token])
                    state = out[-1] if out else -1
                token = int(self.shorter[token])
                if token >= 0:
                    token = self._move(state, token)
            out.append(token)
            at += len(tokens[token])
            state = token
        return out

    def _next(self, states: np.ndarray, ahead: np.ndarray) -> np.ndarray:
        """The transitions of many states at once; those met lately are found in a table of fixed size."""
        keys = (states.astype(np.int64) + 1) * (len(self.ranks) + 1) + ahead + 1  # both may be -1
        slots = (keys * 0x9E3779B1 >> 12) % SLOTS
        found = self.slot_token[slots]
        new = np.flatnonzero(self.slot_key[slots] != keys)
        if len(new):
            _, one, back = np.unique(keys[new], return_index=True, return_inverse=True)
            one = new[one]
            pairs = zip(states[one].tolist(), ahead[one].tolist(), strict=True)
            tokens = np.array([self._move(*x) for x in pairs], np.int32)
            found[new] = tokens[back]
            slots, last = np.unique(slots[one], return_index=True)
            self.slot_key[slots], self.slot_token[slots] = keys[one][last], tokens[last]
        return found

    def _ahead(self, data: np.ndarray, at: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The longest token that begins at each place."""
        ahead, number, live = np.full(len(at), -1, np.int32), np.zeros(len(at), np.int64), np.arange(len(at))
        while len(live):
            byte = data[at]
            token, number = self.token_at[number, byte], self.open_at[number, byte]
            longer = token > 0
            ahead[live[longer]] = token[longer].astype(np.int32) - 1
            at = at + 1
            on = (number > 0) & (at < end[live])
            live, number, at = live[on], number[on], at[on]
        return ahead

    def _words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of many matches of the split pattern, one after another, and how many each has."""
        data, size = np.frombuffer(b"".join(words), np.uint8), np.fromiter(map(len, words), np.int64, len(words))
        first = np.cumsum(size) - size
        counts, out = np.zeros(len(words), np.int64), np.full((len(words), min(LONG, int(size.max(initial=0))) + 1), -1, np.int32)
        at, closed = np.zeros(len(words), np.int64), np.zeros(len(words), np.uint64)  # a bit for each place with no way on
        live = np.flatnonzero(size <= LONG)
        ahead = self._ahead(data, first[live], (first + size)[live])
        while len(live):
            token = np.where(ahead >= 0, self._next(out[live, counts[live]], ahead), -1)  # column 0 stands for the start
            to = at[live] + self.sizes[token]
            ended = (token >= 0) & (to == size[live])
            shut = (token >= 0) & ~ended & (closed[live] >> (to % 64).astype(np.uint64) & np.uint64(1) > 0)
            back, go = token < 0, (token >= 0) & ~shut
            ahead[shut] = self.shorter[token[shut]]
            rows = live[back]  # the token before was too long
            closed[rows] |= np.uint64(1) << at[rows].astype(np.uint64)
            last = out[rows, counts[rows]]
            at[rows] -= self.sizes[last]
            counts[rows] -= 1
            ahead[back] = self.shorter[last]
            rows = live[go]
            counts[rows] += 1
            out[rows, counts[rows]] = token[go]
            at[rows] = to[go]
            go &= ~ended
            ahead[go] = self._ahead(data, at[live[go]] + first[live[go]], (first + size)[live[go]])
            live, ahead = live[~ended], ahead[~ended]
        tokens = out[:, 1:][np.arange(out.shape[1] - 1) < counts[:, None]]
        if len(long := np.flatnonzero(size > LONG)):
            whole = [self._word(words[i]) for i in long.tolist()]
            tokens = np.insert(tokens, np.repeat(np.cumsum(counts)[long], [len(x) for x in whole]), list(chain.from_iterable(whole)))
            counts[long] = [len(x) for x in whole]
        return tokens, counts

    def _learn(self, chunks: list[str]) -> None:
        words: list[str] = []
        upto = []
        for chunk in chunks:
            if chunk.isalpha() or (chunk[0] == " " and chunk[1:].isalpha()):  # one match for certain
                words.append(chunk)
            else:
                words += self.split(chunk)
            upto.append(len(words))
        tokens, counts = self._words(list(map(str.encode, words)))
        ends = np.cumsum(counts)[np.array(upto) - 1] * 4
        start, data = 0, tokens.tobytes()
        for chunk, end in zip(chunks, ends.tolist(), strict=True):
            self.known[chunk] = data[start:end]
            start = end
            self.held += len(chunk)

    def encode(self, texts: Iterable[str | None]) -> list[np.ndarray]:
        """Token ids of every text; null is taken as empty."""
        out, group, chars = [], [], 0
        for text in chain(texts, [None]):
            group.append(self.split(text) if text and RARE_SPACE.search(text) else CHUNK.findall(text or ""))
            chars += len(text or "")
            if chars > GROUP or len(group) > GROUP:
                out += self._group(group)
                group, chars = [], 0
        return (out + self._group(group))[:-1]

    def _group(self, texts: list[list[str]]) -> list[np.ndarray]:
        if self.held > MEMO:
            self.known.clear()
            self.held = 0
        if new := list(set(chain.from_iterable(texts)).difference(self.known)):
            self._learn(new)
        return [np.frombuffer(b"".join(map(self.known.__getitem__, chunks)), np.int32) for chunks in texts]


@lru_cache(maxsize=1)
def _tokens(path: str) -> dict[int, bytes]:
    return {i: t for t, i in read_ranks(path).items()}


@lru_cache(maxsize=1)
def _transducer(path: str) -> Transducer:
    """The transducer of a vocabulary file, kept by a worker from task to task with what it has learnt."""
    return Transducer(read_ranks(path))


def _merge(data: bytes, ranks: dict[bytes, int], below: int) -> list[bytes]:
    """Parts of a short string after all merges ranked under ``below``."""
    parts = [bytes((b,)) for b in data]
    while len(parts) > 1:
        rank, i = min((ranks.get(a + b, below), i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
        if rank >= below:
            break
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts


class Utf8Stream:
    """Decodes UTF-8 that arrives in pieces cut anywhere; its state is an unfinished character."""

    def __init__(self) -> None:
        self.held = b""

    def feed(self, data: bytes) -> str:
        data = self.held + data
        cut = len(data)
        for back in range(1, min(3, len(data)) + 1):
            byte = data[-back]
            if byte >= 0xC0:  # a leading byte: does all that it announces follow?
                if back < (2 if byte < 0xE0 else 3 if byte < 0xF0 else 4):
                    cut -= back
                break
            if byte < 0x80:
                break
        self.held = data[cut:]
        return data[:cut].decode("utf-8", "replace")

    def finish(self) -> str:
        rest, self.held = self.held, b""
        return rest.decode("utf-8", "replace")


def decode_stream(ids: Iterable[int], tokens: dict[int, bytes], step: int = 4096) -> Iterator[str]:
    """Text of a token sequence, piece by piece as the tokens come."""
    stream, data = Utf8Stream(), map(tokens.__getitem__, ids)
    while piece := b"".join(islice(data, step)):
        yield stream.feed(piece)
    yield stream.finish()


def encode(text: Column | str, name: str = "byte_bpe_multi_50k.tiktoken", folder: str | None = None) -> Column:
    """Token ids of a whole text as ``array<int>``; null and empty texts give an empty array."""

    @F.pandas_udf("array<int>")
    def ids(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        transducer = _transducer(tokenizer_file(name, folder))
        for batch in texts:
            yield pd.Series(transducer.encode(batch), dtype=object)

    return ids(text)


def round_trip(text: Column | str, name: str = "byte_bpe_multi_50k.tiktoken", folder: str | None = None) -> Column:
    """``n_tokens, ids_sha256, decoded_sha256`` of a whole text, as a struct; null counts as empty.

    The digests are of the ids, written in decimal and joined by commas, and of
    the text that they decode to.  No token leaves the task.
    """

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        transducer = _transducer(tokenizer_file(name, folder))
        for batch in texts:
            rows = []
            for at in range(0, len(batch), 256):
                for ids in transducer.encode(batch.iloc[at : at + 256]):
                    decoded = sha256()
                    for piece in decode_stream(ids.tolist(), transducer.tokens):
                        decoded.update(piece.encode())
                    rows.append((len(ids), sha256(",".join(map(str, ids.tolist())).encode()).hexdigest(), decoded.hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digests(text)


def decode(ids: Column | str, name: str = "byte_bpe_multi_50k.tiktoken", folder: str | None = None) -> Column:
    """Text of token ids; bytes that are no UTF-8 become replacement characters, null stays null."""

    @F.pandas_udf("string")
    def text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokens = _tokens(tokenizer_file(name, folder))
        for batch in batches:
            yield pd.Series([None if x is None else "".join(decode_stream(x.tolist(), tokens)) for x in batch], dtype=object)

    return text(ids)
