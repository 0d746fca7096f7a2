"""A compressed full-text index over sequences of words: Burrows-Wheeler transform in a wavelet matrix."""

from __future__ import annotations

import numpy as np

BLOCK = 64


class Bits:
    """A bit vector that counts the set bits before any place."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // BLOCK + 1) * BLOCK, np.uint8)
        padded[:len(bits)] = bits
        self.blocks = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.r_[0, np.cumsum(np.bitwise_count(self.blocks), dtype=np.int64)]
        self.zeros = len(bits) - int(self.before[-1])

    def rank(self, at: np.ndarray) -> np.ndarray:
        block = at // BLOCK
        mask = (np.uint64(1) << (at % BLOCK).astype(np.uint64)) - np.uint64(1)
        return self.before[block] + np.bitwise_count(self.blocks[block] & mask)


class FMIndex:
    """Counts runs of up to ``depth`` words in a text of word numbers, in which 0 ends each sequence."""

    def __init__(self, text: np.ndarray, depth: int):
        rank, step = text.astype(np.int64), 1
        while True:
            # Suffixes by their first ``step`` words; twice as many in every turn.
            if step >= depth:
                break
            pair = rank * (int(rank.max()) + 2) + np.r_[rank[step:] + 1, np.zeros(min(step, len(rank)), np.int64)][:len(rank)]
            rank, step = np.unique(pair, return_inverse=True)[1], step * 2
        order = np.argsort(rank, kind="stable")
        last = text[order - 1]
        self.first = np.r_[0, np.cumsum(np.bincount(text))]
        self.levels = []
        for bit in range(int(text.max()).bit_length() - 1, -1, -1):
            on = (last >> bit) & 1
            self.levels.append((bit, Bits(on)))
            last = np.r_[last[on == 0], last[on == 1]]

    def extend(self, word: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of the suffixes that have ``word`` in front of the runs whose ranges are given."""
        start, low, high = np.zeros_like(low), low, high
        for bit, bits in self.levels:
            on = ((word >> bit) & 1).astype(bool)
            ones = [bits.rank(x) for x in (start, low, high)]
            start, low, high = (np.where(on, bits.zeros + r, x - r) for x, r in zip((start, low, high), ones, strict=True))
        return self.first[word] + low - start, self.first[word] + high - start


def repeated_runs(text: np.ndarray, begin: np.ndarray, end: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which stretches of the given sequences consist of runs of ``size`` words that occur twice or more.

    Sequences lie at ``begin`` to ``end`` of the text. Returned are the number of the sequence, and first and last
    place of each stretch. All sequences are searched side by side: a match grows to the left as long as it occurs twice.
    """
    index = FMIndex(text, 2 * size)
    which = np.arange(len(begin))
    right, left = end.copy(), end.copy()
    low, high = np.zeros(len(begin), np.int64), np.full(len(begin), len(text), np.int64)
    found = []
    while len(which):
        new_low, new_high = index.extend(text[np.maximum(left - 1, 0)], low, high)
        grows = (left > begin[which]) & (new_high - new_low >= 2) & (right - left < 2 * size)
        left = left - grows
        low, high = np.where(grows, new_low, 0), np.where(grows, new_high, len(text))
        ended = ~grows
        full = ended & (right - left >= size)
        found.append(np.stack([which[full], left[full], right[full]]))
        # The next run to try is the one that begins a word before a full match, or ends a word before a short one.
        right = np.where(full, left - 1 + size, np.where(ended, right - 1, right))
        left = np.where(ended, right, left)
        live = right - begin[which] >= size
        which, right, left, low, high = (x[live] for x in (which, right, left, low, high))
    return tuple(np.concatenate(found, axis=1))
