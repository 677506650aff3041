"""Words of many texts at once, as numpy arrays.

A word is a run of bytes other than space and ``\\x09``-``\\x0D``. Texts arrive as Arrow
columns; a whole batch is laid out in one byte buffer, so finding and hashing words
costs a few vector operations per byte and no Python object per word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

TO_LOWER = np.arange(256, dtype=np.uint8)
TO_LOWER[65:91] += 32

#: Odd multipliers, so that each has an inverse modulo 2**64.
BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xD6E8FEB86659FD93
MASK = (1 << 64) - 1


class _Powers:
    """Powers of an odd number and of its inverse modulo 2**64, extended on demand."""

    def __init__(self, base: int):
        self.bases = (base, pow(base, -1, 1 << 64))
        self.tables = [np.ones(1, dtype=np.uint64) for _ in self.bases]

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        while len(self.tables[0]) < n:
            for k, base in enumerate(self.bases):
                have = self.tables[k]
                step = np.uint64(pow(base, len(have), 1 << 64))
                self.tables[k] = np.concatenate([have, have * step])
        return self.tables[0][:n], self.tables[1][:n]


_BYTE_POWERS, _WORD_POWERS = _Powers(BYTE_BASE), _Powers(WORD_BASE)


def scramble(x: np.ndarray) -> np.ndarray:
    """Mixes 64-bit values so that every input bit reaches every output bit (in place)."""
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def slice_sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, powers: _Powers) -> np.ndarray:
    """For each slice [start, end): the sum of value[start + j] * base**j modulo 2**64."""
    up, down = powers.upto(len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return (sums[ends] - sums[starts]) * down[starts]


@dataclass
class Words:
    """The words of a batch: where each begins and ends in ``data``, and its text's number."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # for text i, its words are first[i]:first[i + 1]

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owner(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts())

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word; equal words have equal hashes wherever they stand."""
        sums = slice_sums(self.data.astype(np.uint64) + np.uint64(1), self.starts, self.ends, _BYTE_POWERS)
        return scramble(sums)


def text_bytes(texts: pa.Array, tail: bytes = b" ") -> tuple[np.ndarray, np.ndarray]:
    """All texts in UTF-8, each followed by ``tail`` (null: only that), and where each begins."""
    raw = [b"" if t is None else t for t in texts.cast(pa.large_binary()).to_pylist()]
    begins = np.zeros(len(raw) + 1, dtype=np.int64)
    np.cumsum([len(t) + len(tail) for t in raw], out=begins[1:])
    return np.frombuffer(tail.join([*raw, b""]), dtype=np.uint8), begins


def find_words(texts: pa.Array, lower: bool = False, tail: bytes = b" ", between: np.ndarray = IS_SPACE) -> Words:
    """The words of an Arrow column of strings, A-Z in lower case if asked for. ``tail``
    follows each text; it ends in white space. ``between`` marks the bytes that part words."""
    data, begins = text_bytes(texts, tail)
    if lower:
        data = TO_LOWER[data]
    inside = np.zeros(len(data) + 1, dtype=np.int8)
    inside[1:] = ~between[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    return Words(data, starts, ends, np.searchsorted(starts, begins))


def window_hashes(words: Words, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Index of the first word, and hash, of each run of ``size`` words within one text."""
    n = len(hashes)
    if n < size:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.uint64)
    sums = slice_sums(hashes, np.arange(n - size + 1), np.arange(size, n + 1), _WORD_POWERS)
    owner = words.owner()
    whole = np.flatnonzero(owner[: n - size + 1] == owner[size - 1 :])
    return whole, scramble(sums[whole])
