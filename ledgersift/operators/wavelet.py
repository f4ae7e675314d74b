"""Order statistics over many index ranges of one array, in time logarithmic in the magnitude of the values.

Both helpers traverse a wavelet matrix (Claude, Navarro and Ordóñez, 2015): values are stably partitioned
one bit at a time, most significant first, and each range is remapped at every level. Values are non-negative
integers; ranges run from ``start``, inclusive, to ``stop``, exclusive.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def _prefix_sums(values: np.ndarray, dtype: type) -> np.ndarray:
    sums = np.zeros(len(values) + 1, dtype)
    np.cumsum(values, out=sums[1:])
    return sums


def _stable_partition(values: np.ndarray, is_zero: np.ndarray) -> np.ndarray:
    return np.concatenate([values[is_zero], values[~is_zero]])


def _levels(values: np.ndarray, largest: int) -> Iterator[tuple[int, np.ndarray]]:
    for bit in reversed(range(int(largest).bit_length())):
        is_zero = (values >> bit) & 1 == 0
        yield bit, is_zero
        values = _stable_partition(values, is_zero)


def _follow(
    position: np.ndarray, zero_counts: np.ndarray, is_bit_set: np.ndarray
) -> np.ndarray:
    zeros_before = zero_counts[position]
    return np.where(is_bit_set, zero_counts[-1] + position - zeros_before, zeros_before)


def select(
    values: np.ndarray,
    weights: np.ndarray,
    start: np.ndarray,
    stop: np.ndarray,
    rank: np.ndarray,
) -> np.ndarray:
    """Return the value at zero-based ``rank`` in each sorted range, treating ``weights`` as frequencies."""
    result = np.zeros(len(start), np.int64)
    for bit, is_zero in _levels(values, values.max()):
        zero_counts = _prefix_sums(is_zero, np.int32)
        zero_weights = _prefix_sums(weights * is_zero, np.int64)
        lower_weight = zero_weights[stop] - zero_weights[start]
        is_bit_set = rank >= lower_weight
        result += is_bit_set * (1 << bit)
        rank = rank - lower_weight * is_bit_set
        start = _follow(start, zero_counts, is_bit_set)
        stop = _follow(stop, zero_counts, is_bit_set)
        weights = _stable_partition(weights, is_zero)
    return result


class RangeCounter:
    """Counts the values in an index range that lie between two bounds. No value or bound may exceed ``largest``."""

    def __init__(self, values: np.ndarray, largest: int):
        self._levels = [
            (bit, _prefix_sums(is_zero, np.int32))
            for bit, is_zero in _levels(values, largest + 1)
        ]

    def between(
        self, start: np.ndarray, stop: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        return self._below(start, stop, high + 1) - self._below(start, stop, low)

    def _below(
        self, start: np.ndarray, stop: np.ndarray, bound: np.ndarray
    ) -> np.ndarray:
        count = np.zeros(len(start), np.int64)
        for bit, zero_counts in self._levels:
            is_bit_set = (bound >> bit) & 1 == 1
            count += (zero_counts[stop] - zero_counts[start]) * is_bit_set
            start = _follow(start, zero_counts, is_bit_set)
            stop = _follow(stop, zero_counts, is_bit_set)
        return count
