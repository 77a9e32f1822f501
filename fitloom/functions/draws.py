"""Repeatable draws: the number that a hash gives each of many keys."""

from __future__ import annotations

import hashlib
from math import sin

import numpy as np

_ADDED = [int(abs(sin(i + 1)) * 2**32) for i in range(64)]
_TURNS = ((7, 12, 17, 22), (5, 9, 14, 20), (4, 11, 16, 23), (6, 10, 15, 21))
_START = (0x67452301, 0xEFCDAB89, 0x98BADCFE, 0x10325476)
#: Bytes that fit into one block of the hash beside its end mark and length.
_ONE_BLOCK = 55


def key_numbers(prefix: bytes, keys: np.ndarray) -> np.ndarray:
    """``int(first 8 hex digits of md5(prefix + key), 16)`` of each key; ``keys`` are byte strings (dtype ``S``).

    All keys go through the steps of the hash together, several times as fast as one by one.
    """
    n, size, start = len(keys), keys.dtype.itemsize, len(prefix)
    if start + size > _ONE_BLOCK:
        return np.array([int.from_bytes(hashlib.md5(prefix + k).digest()[:4], "big") for k in keys.tolist()], np.uint32)
    text = np.zeros((n, 64), np.uint8)
    text[:, :start] = np.frombuffer(prefix, np.uint8)
    text[:, start : start + size] = np.ascontiguousarray(keys).view(np.uint8).reshape(n, size)
    ends = start + np.strings.str_len(keys)
    text[np.arange(n), ends] = 0x80
    text[:, 56:58] = (8 * ends).astype("<u2")[:, None].view(np.uint8)
    words = np.ascontiguousarray(text.view("<u4").T)
    a, b, c, d = (np.full(n, x, np.uint32) for x in _START)
    f, high = np.empty(n, np.uint32), np.empty(n, np.uint32)
    for i in range(61):  # the last three steps leave the first word alone
        turn = i // 16
        if turn == 0:
            at = i
            np.bitwise_xor(c, d, out=f)
            f &= b
            f ^= d
        elif turn == 1:
            at = (5 * i + 1) % 16
            np.bitwise_xor(b, c, out=f)
            f &= d
            f ^= c
        elif turn == 2:
            at = (3 * i + 5) % 16
            np.bitwise_xor(b, c, out=f)
            f ^= d
        else:
            at = 7 * i % 16
            np.invert(d, out=f)
            f |= b
            f ^= c
        f += a
        f += np.uint32(_ADDED[i])
        if 4 * at <= start + size or at == 14:  # other words are zero
            f += words[at]
        by = _TURNS[turn][i % 4]
        np.right_shift(f, np.uint32(32 - by), out=high)
        np.left_shift(f, np.uint32(by), out=a)
        a |= high
        a += b
        a, b, c, d = d, a, b, c
    return (b + np.uint32(_START[0])).byteswap()
