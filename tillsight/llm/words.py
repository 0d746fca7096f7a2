"""Vectorised word hashing over Arrow string columns.

A word is a maximal run of bytes other than space and the five control characters from tab to
carriage return. Hashes are 64-bit, depend on the bytes alone, and are the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
MASK = (1 << 64) - 1
SLICE_BYTES = 1 << 20

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
PUNCTUATION = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers; one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse, modulo 2 ** 64."""
    out = []
    for base in (BASE, INVERSE):
        p = np.full(n, base, np.uint64)
        p[0] = 1
        out.append(np.cumprod(p, dtype=np.uint64))
    return out[0], out[1]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    size = SLICE_BYTES + 1
    while size < n:
        size *= 2
    return _powers(size)


@dataclass
class Words:
    """The words of consecutive rows: row r owns words first[r] to first[r + 1] and bytes offsets[r] to offsets[r + 1].

    ``head`` hashes the first bytes of each word, so that words with a common beginning can be told.
    """

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hash: np.ndarray
    offsets: np.ndarray
    head: np.ndarray | None = None

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def rows(self) -> np.ndarray:
        """The row of every word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and each row's offsets in them; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    raw = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None and at[-1] > at[0] else np.zeros(0, np.uint8)
    return raw, at - at[0]


def slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows with about ``most`` bytes each; a longer text gets a range of its own."""
    _, at = text_bytes(column)
    row, n = 0, len(column)
    while row < n:
        stop = max(row + 1, int(np.searchsorted(at, at[row] + most, "right")) - 1)
        yield row, min(stop, n)
        row = stop


def split_words(column: pa.Array, lower: bool = False, breaks: np.ndarray = SPACE,
                head_bytes: int = 0) -> Words:
    """Find and hash every word of every row; ``lower`` lower-cases A-Z first, ``breaks`` marks the bytes between words."""
    data, at = text_bytes(column)
    if lower:
        data = _LOWER[data]
    n = len(data)
    word = ~breaks[data]
    edge = np.zeros(n + 1, bool)
    edge[at] = True
    after = np.ones(n, bool)
    after[1:] = ~word[:-1]
    start = np.flatnonzero(word & (after | edge[:-1]))
    before = np.ones(n, bool)
    before[:-1] = ~word[1:]
    end = np.flatnonzero(word & (before | edge[1:])) + 1
    power, inverse = powers(n + 1)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_CODE[data] * power[:n], dtype=np.uint64, out=total[1:])
    value = mix((total[end] - total[start]) * inverse[start] + (end - start).astype(np.uint64))
    head = None
    if head_bytes:
        head = mix((total[np.minimum(end, start + head_bytes)] - total[start]) * inverse[start])
    return Words(data, start, end, np.searchsorted(start, at), value, at, head)


def run_hashes(value: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each run of consecutive values."""
    power, inverse = powers(len(value) + 1)
    total = np.zeros(len(value) + 1, np.uint64)
    np.cumsum(value * power[:len(value)], dtype=np.uint64, out=total[1:])
    return mix((total[end] - total[start]) * inverse[start] + (end - start).astype(np.uint64))


def window_hashes(value: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive values, row borders ignored."""
    start = np.arange(max(len(value) - size + 1, 0))
    return run_hashes(value, start, start + size)
