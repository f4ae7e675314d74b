"""Vectorised word tokenisation and hashing for Arrow columns."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN = 0x9E3779B97F4A7C15
FIRST_MULTIPLIER = 0xBF58476D1CE4E5B9
SECOND_MULTIPLIER = 0x94D049BB133111EB
UINT64_MASK = (1 << 64) - 1


class Words(NamedTuple):
    """Dictionary-encoded words. Text ``i`` consists of ``vocabulary[codes[starts[i]:starts[i + 1]]]``."""

    starts: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array

    def vocabulary_hashes(self) -> np.ndarray:
        word_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace. A null text has no words."""
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(is_word).dictionary_encode()
    return Words(
        offsets(is_word)[token_lists.offsets.to_numpy()],
        encoded.indices.to_numpy(),
        encoded.dictionary,
    )


def offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each consecutive item, followed by the final end offset."""
    return np.cumulative_sum(sizes, dtype=np.int64, include_initial=True)


def extend[T: (int, np.ndarray)](sequence_hash: T, item: T) -> T:
    """Update a 64-bit sequence hash with one item. Python integers and uint64 arrays give identical results."""
    mixed = (sequence_hash * GOLDEN + item) & UINT64_MASK
    mixed = (mixed ^ mixed >> 30) * FIRST_MULTIPLIER & UINT64_MASK
    mixed = (mixed ^ mixed >> 27) * SECOND_MULTIPLIER & UINT64_MASK
    return mixed ^ mixed >> 31


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return is_first
