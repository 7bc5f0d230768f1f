"""Sorted whole numbers in few bits, searched where they lie in a memory-mapped file."""

from __future__ import annotations

import numpy as np

_ONE = np.uint64(1)


def _packed(values: np.ndarray, bits: int) -> np.ndarray:
    """``values`` of ``bits`` bits each, one after the other in 64-bit words (and a spare word)."""
    words = np.zeros(len(values) * bits // 64 + 2, np.uint64)
    if bits:
        at = np.arange(len(values), dtype=np.uint64) * np.uint64(bits)
        word, shift = (at >> np.uint64(6)).astype(np.int64), at & np.uint64(63)
        np.bitwise_or.at(words, word, values << shift)
        over = shift + np.uint64(bits) > 64
        np.bitwise_or.at(words, word[over] + 1, values[over] >> (np.uint64(64) - shift[over]))
    return words


class EliasFano:
    """A sequence that never falls. Low bits are packed; high bits are a bit vector with a 0 after each value of theirs.

    All parts are 64-bit words in one array, which may be a part of a mapped file.
    """

    def __init__(self, words: np.ndarray) -> None:
        self.n, self.bits, n_high, n_low, self.top = (int(x) for x in words[:5])
        ends = np.cumsum([5, n_high, n_high + 1, n_low])
        self.high, self.low = words[ends[0] : ends[1]], words[ends[2] : ends[3]]
        self.zeros = words[ends[1] : ends[2]].view(np.int64)  # before each word of `high`
        self.size = int(ends[3])

    @staticmethod
    def encode(values: np.ndarray) -> np.ndarray:
        """The words of the structure for sorted ``values``."""
        values = values.astype(np.uint64)
        n = len(values)
        last = int(values[-1]) if n else 0
        bits = max(0, (last // max(n, 1)).bit_length() - 1)
        upper = values >> np.uint64(bits)
        top = last >> bits
        high = np.zeros((n + top + 1) // 64 + 1, np.uint64)
        at = upper + np.arange(n, dtype=np.uint64)
        np.bitwise_or.at(high, (at >> np.uint64(6)).astype(np.int64), _ONE << (at & np.uint64(63)))
        low = _packed(values & np.uint64((1 << bits) - 1), bits)
        zeros = np.concatenate([[0], np.cumsum(64 - np.bitwise_count(high).astype(np.int64))]).astype(np.int64)
        return np.concatenate([np.array([n, bits, len(high), len(low), top], np.uint64), high, zeros.view(np.uint64), low])

    def _select(self, which: np.ndarray, before: np.ndarray, flip: bool) -> np.ndarray:
        """Position of the ``which``-th bit (from 0) that is 1, or 0 with ``flip``; ``before`` counts such bits before each word."""
        word = np.searchsorted(before, which, "right") - 1
        bits = self.high[word]
        bits = ~bits if flip else bits
        left, at = which - before[word], np.zeros(len(which), np.uint64)
        for width in (32, 16, 8, 4, 2, 1):
            n = np.bitwise_count((bits >> at) & np.uint64((1 << width) - 1)).astype(np.int64)
            on = n <= left
            left = left - n * on
            at += np.uint64(width) * on
        return word * 64 + at.astype(np.int64)

    def _lows(self, index: np.ndarray) -> np.ndarray:
        if not self.bits:
            return np.zeros(len(index), np.uint64)
        at = index.astype(np.uint64) * np.uint64(self.bits)
        word, shift = (at >> np.uint64(6)).astype(np.int64), at & np.uint64(63)
        both = (self.low[word] >> shift) | ((self.low[word + 1] << _ONE) << (np.uint64(63) - shift))
        return both & np.uint64((1 << self.bits) - 1)

    def get(self, index: np.ndarray) -> np.ndarray:
        """The values at ``index``."""
        ones = np.arange(len(self.zeros), dtype=np.int64) * 64 - self.zeros
        upper = self._select(index, ones, False) - index
        return (upper.astype(np.uint64) << np.uint64(self.bits)) | self._lows(index)

    def values(self) -> np.ndarray:
        """The whole sequence."""
        index = np.arange(self.n)
        upper = np.flatnonzero(np.unpackbits(np.ascontiguousarray(self.high).view(np.uint8), bitorder="little")) - index
        return (upper.astype(np.uint64) << np.uint64(self.bits)) | self._lows(index)

    def rank(self, values: np.ndarray) -> np.ndarray:
        """How many numbers of the sequence are smaller than each of ``values`` (unsigned)."""
        return self._search(values)[0]

    def _search(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rank of each of ``values``, and whether the sequence has it."""
        upper = np.minimum(values >> np.uint64(self.bits), np.uint64(self.top + 1)).astype(np.int64)
        inside = upper <= self.top
        ends = self._select(np.where(inside, upper, self.top), self.zeros, True) - np.where(inside, upper, self.top)
        starts = self._select(np.maximum(np.where(inside, upper, self.top) - 1, 0), self.zeros, True) - np.maximum(upper - 1, 0) if self.n else ends
        low_end = np.where(inside & (upper > 0), starts, np.where(inside, 0, self.n))
        high_end = np.where(inside, ends, self.n)
        last = high_end.copy()
        wanted = values & np.uint64((1 << self.bits) - 1)
        open_ = np.flatnonzero(low_end < high_end)  # successor search among the numbers with the same high bits
        while len(open_):
            middle = (low_end[open_] + high_end[open_]) >> 1
            less = self._lows(middle) < wanted[open_]
            low_end[open_[less]] = middle[less] + 1
            high_end[open_[~less]] = middle[~less]
            open_ = open_[low_end[open_] < high_end[open_]]
        found = np.flatnonzero(low_end < last)  # the numbers from here on have the same high bits
        same = np.zeros(len(values), bool)
        same[found] = inside[found] & (self._lows(low_end[found]) == wanted[found])
        return low_end, same

    def find(self, values: np.ndarray) -> np.ndarray:
        """The first index of each of ``values``, or -1."""
        at, same = self._search(values)
        return np.where(same, at, -1)
