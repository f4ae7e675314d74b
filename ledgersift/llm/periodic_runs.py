"""Detect and collapse periodic repetitions in text, such as "buy now buy now ...".

A *run* is a maximal span of words with smallest period ``q``. A run of at least three periods contains a dyadic
block of ``size`` words, where ``size <= q < 2 * size``, and a repeat of that block ``q`` words later. Each block
is therefore searched for in the window that follows it (Kociumaka, Radoszewski, Rytter and Waleń, 2015). The
occurrences form an arithmetic progression in which at most four terms can be that repeat, and each candidate
is extended in both directions. This finds every run, with no limit on the period.

Texts are processed independently, so no shuffle is needed. Each task indexes about 1 MB of text at a time.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import partial
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ledgersift.llm.rows import VALID_TEXT, add_columns
from ledgersift.llm.suffix_index import SuffixArray, WaveletTree
from ledgersift.llm.words import offsets, run_starts, split_words

OUTPUT_FIELDS = {
    "runs": "array<struct<start: bigint, length: bigint, period: bigint>>",
    "n_dropped_words": "bigint",
    "collapsed": "string",
}
_WORD_WITH_LEADING_SPACE = re.compile(rb"\s*\S+")


@dataclass(frozen=True)
class RunRule:
    """Thresholds for reporting a run: at least ``min_words`` words and ``min_periods`` complete periods."""

    min_words: int = 6
    min_periods: int = 4

    def __post_init__(self) -> None:
        if self.min_periods < 3:
            raise ValueError("a run must hold at least three periods")


class Runs(NamedTuple):
    start: np.ndarray
    length: np.ndarray
    period: np.ndarray


def find_runs(docs: DataFrame, rule: RunRule = RunRule()) -> DataFrame:
    """Add the ``runs`` in ``text`` (sorted by start, then period), the ``collapsed`` text and ``n_dropped_words``.

    Words are split on ASCII whitespace, indexed from 0 and compared exactly. Runs may overlap or be nested.
    A word and its leading whitespace are removed if it falls within any run after that run's first period; all
    other bytes are preserved. Null or empty text has no runs and is unchanged. Text is never truncated, and uses
    a few hundred bytes of memory per word. Duplicate rows get the same result, and empty input returns no rows.
    """
    return add_columns(
        docs,
        OUTPUT_FIELDS,
        lambda: partial(_compute_run_columns, rule=rule),
        VALID_TEXT,
    )


def find_symbol_runs(symbols: np.ndarray, rule: RunRule) -> Runs:
    """Return all runs in an integer sequence that satisfy ``rule``, sorted by start, then period."""
    if not len(symbols):
        return Runs(*np.zeros((3, 0), np.int64))
    index = SuffixArray(symbols)
    block, repeat = _find_candidate_repeats(index)
    start = block - index.agree_before(block, repeat)
    end = repeat + index.agree_from(block, repeat)
    runs = np.array([start, end - start, repeat - block])
    runs = runs[:, runs[1] >= np.maximum(rule.min_words, rule.min_periods * runs[2])]
    # Multiples of a run's period extend to the same span, so deduplicate by span and keep the smallest period.
    runs = runs[:, np.lexsort(runs[::-1])]
    runs = runs[:, run_starts(runs[0]) | run_starts(runs[1])]
    return Runs(*runs[:, np.lexsort(runs[[2, 0]])])


def _find_candidate_repeats(index: SuffixArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start positions of dyadic blocks and of their candidate repeats one period later."""
    tree = WaveletTree(index.order)
    blocks = index.repeated_blocks()
    first = tree.successor(blocks.low, blocks.high, blocks.start + blocks.size)
    in_window = first < blocks.start + 2 * blocks.size
    blocks = blocks.where(in_window)
    first = first[in_window]
    pairs = [(blocks.start, first)]

    second = tree.successor(blocks.low, blocks.high, first + 1)
    in_window = second < blocks.start + 2 * blocks.size
    (start, size, _, _), first, second = (
        blocks.where(in_window),
        first[in_window],
        second[in_window],
    )
    # In a longer progression, the block and its occurrences lie in spans whose period is the progression's
    # step. A run with a larger period maps one span onto the other, aligning either their ends or their starts.
    shifted_start = start + second - first
    end_aligned = (
        first + index.agree_from(first, second) - index.agree_from(start, shifted_start)
    )
    start_aligned = (
        first
        - index.agree_before(first, second)
        + index.agree_before(start, shifted_start)
    )
    for repeat in (second, end_aligned, start_aligned):
        in_window = (repeat >= start + size) & (
            repeat < np.minimum(start + 2 * size, len(index.order))
        )
        pairs.append((start[in_window], repeat[in_window]))
    return tuple(map(np.concatenate, zip(*pairs)))


def _compute_run_columns(texts: pa.Array, rule: RunRule) -> list[pa.Array]:
    words = split_words(texts)
    text_indices = np.repeat(np.arange(len(texts)), np.diff(words.starts))
    # Give each text a disjoint symbol range so they can share one index without matching across texts.
    runs = find_symbol_runs(text_indices * len(words.vocabulary) + words.codes, rule)

    coverage_deltas = np.zeros(len(text_indices) + 1, np.int64)
    np.add.at(coverage_deltas, runs.start + runs.period, 1)
    np.add.at(coverage_deltas, runs.start + runs.length, -1)
    keep_mask = np.cumsum(coverage_deltas[:-1]) == 0
    n_dropped = np.diff(offsets(~keep_mask)[words.starts])
    collapsed = [
        _filter_words(
            texts[row].as_buffer().to_pybytes(),
            keep_mask[words.starts[row] : words.starts[row + 1]],
        )
        for row in np.flatnonzero(n_dropped)
    ]
    relative_runs = runs._replace(
        start=runs.start - words.starts[text_indices[runs.start]]
    )
    run_structs = pa.StructArray.from_arrays(relative_runs, Runs._fields)
    return [
        pa.ListArray.from_arrays(
            np.searchsorted(runs.start, words.starts), run_structs
        ),
        pa.array(n_dropped),
        pc.replace_with_mask(texts, n_dropped > 0, pa.array(collapsed, texts.type)),
    ]


def _filter_words(text: bytes, keep_mask: np.ndarray) -> bytes:
    body = text.rstrip()
    return (
        b"".join(compress(_WORD_WITH_LEADING_SPACE.findall(body), keep_mask.tolist()))
        + text[len(body) :]
    )
