"""Internal pattern matching: find the next occurrence of a substring at or after a given position.

The suffixes that start with a substring form one interval of the suffix array. A wavelet tree over that array
finds the smallest position in the interval at or above a lower bound, which is the next occurrence. All query
methods are vectorised.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from ledgersift.llm.words import run_starts

NO_POSITION = np.iinfo(np.int32).max


class Blocks(NamedTuple):
    """Substrings of the sequence, each with its suffix array interval ``low:high``."""

    start: np.ndarray
    size: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def where(self, mask: np.ndarray) -> Blocks:
        return Blocks(*(field[mask] for field in self))


class SuffixArray:
    """Suffix array of a non-empty integer sequence, built by prefix doubling (Larsson and Sadakane, 2007).

    ``names[k][i]`` is the rank of the ``2**k`` symbols at ``i``, defined as the start of their suffix array interval,
    so equal substrings have equal ranks. Each doubling step sorts only the suffixes that are still tied.
    """

    def __init__(self, symbols: np.ndarray):
        size = len(symbols)
        self.order = np.arange(size, dtype=np.int32)
        self.names = []
        ranks = np.full(size + 1, -1, np.int32)
        tied = np.arange(size)
        keys = symbols
        while len(tied):
            key_order = np.argsort(keys)
            self.order[tied] = suffixes = self.order[tied][key_order]
            is_first = run_starts(keys[key_order])
            ranks = ranks.copy()
            ranks[suffixes] = np.maximum.accumulate(np.where(is_first, tied, 0))
            is_tied = ~(is_first & np.append(is_first[1:], True))
            tied, suffixes = tied[is_tied], suffixes[is_tied]
            keys = (
                ranks[suffixes].astype(np.int64) << 32
                | ranks[suffixes + (1 << len(self.names))] + 1
            )
            self.names.append(ranks)

    def repeated_blocks(self) -> Blocks:
        """Return the dyadic blocks (``2**k`` symbols at a multiple of ``2**k``) that occur more than once."""
        levels = []
        for k, ranks in enumerate(self.names):
            low = ranks[: -1 : 1 << k]
            high = low + np.bincount(ranks[:-1])[low]
            blocks = Blocks(
                np.arange(len(low)) << k, np.full(len(low), 1 << k), low, high
            )
            levels.append(blocks.where(high - low > 1))
        return Blocks(*map(np.concatenate, zip(*levels)))

    def agree_from(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Return the length of the longest common prefix starting at each pair of distinct positions."""
        length = np.zeros(len(first), np.int64)
        for k, ranks in reversed(list(enumerate(self.names))):
            length += (ranks[first + length] == ranks[second + length]) << k
        return length

    def agree_before(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Return the length of the longest common suffix before each pair of positions, where ``first < second``."""
        length = np.zeros(len(first), np.int64)
        for k, ranks in reversed(list(enumerate(self.names))):
            lookback = np.minimum(length + (1 << k), first)
            length += (
                (lookback - length == 1 << k)
                & (ranks[first - lookback] == ranks[second - lookback])
            ) << k
        return length


class WaveletTree:
    """Wavelet tree over a permutation, with one level per bit. The nodes of a level share one array of zero counts."""

    def __init__(self, values: np.ndarray):
        self._size, self._levels = len(values), []
        for bit in reversed(range(self._size.bit_length())):
            is_zero = values & (1 << bit) == 0
            self._levels.append(
                (bit, np.cumulative_sum(is_zero, dtype=np.int32, include_initial=True))
            )
            values = np.concatenate(
                [values.compress(is_zero), values.compress(~is_zero)]
            )

    def successor(
        self, low: np.ndarray, high: np.ndarray, bound: np.ndarray
    ) -> np.ndarray:
        """Return the smallest value in each range ``low:high`` that is at least ``bound``, or ``NO_POSITION``."""
        n_smaller = self._count_below(low, high, np.minimum(bound, self._size))
        successors = np.full(len(low), NO_POSITION)
        exists = n_smaller < high - low
        successors[exists] = self._value_of_rank(
            low[exists], high[exists], n_smaller[exists]
        )
        return successors

    def _count_below(
        self, low: np.ndarray, high: np.ndarray, bound: np.ndarray
    ) -> np.ndarray:
        count = np.zeros(len(low), np.int32)
        endpoints = np.array([low, high], np.int32)
        for bit, zero_counts in self._levels:
            left = zero_counts.take(endpoints)
            goes_right = bound & (1 << bit) > 0
            count += (left[1] - left[0]) * goes_right
            endpoints = left + (zero_counts[-1] + endpoints - 2 * left) * goes_right
        return count

    def _value_of_rank(
        self, low: np.ndarray, high: np.ndarray, rank: np.ndarray
    ) -> np.ndarray:
        value = np.zeros(len(low), np.int64)
        endpoints = np.array([low, high], np.int32)
        for bit, zero_counts in self._levels:
            left = zero_counts.take(endpoints)
            goes_right = rank >= left[1] - left[0]
            value = value + (goes_right << bit)
            rank = rank - (left[1] - left[0]) * goes_right
            endpoints = left + (zero_counts[-1] + endpoints - 2 * left) * goes_right
        return value
