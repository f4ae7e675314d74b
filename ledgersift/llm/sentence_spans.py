"""Passage deduplication using sliding sentence spans (based on Raffel et al., 2020).

Every span is hashed to 96 bits and grouped by hash across the corpus. Sentences covered by any occurrence
after the first are removed. Occurrences are ordered by ``doc_id``, then by position.

A duplicate passage that starts and ends mid-sentence, lacks terminal punctuation, or has different line breaks
may share no span with its first occurrence. Word windows selected by winnowing (Schleimer et al., 2003) are
therefore matched as well. They apply only where span removal leaves a long duplicate passage behind.

Matching spans to their first occurrence is a self-join of the span table, written as a window function
so that the table is shuffled once. Each task deduplicates locally and emits only its earliest occurrence
under the span's hash, so even a span shared by a third of the corpus does not cause partition skew.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from ledgersift.functions.columns import derive, named
from ledgersift.llm.rows import VALID_TEXT, add_columns, iter_chunk_slices, unwrap, wrap
from ledgersift.llm.words import extend, offsets, run_starts, split_words

# A newline, a CJK terminator, or a terminator and any closing marks before whitespace; plus trailing whitespace.
SENTENCE_END = re.compile(r"""[.!?…。！？\n](?:(?<=[。！？\n])|["'”’»)\]]*(?=\s))\s*""")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
# ``span`` packs the start and end sentence indices in 32 bits each. Word windows use the bitwise complement.
OCCURRENCE_SCHEMA = "high bigint, low int, doc_id bigint, version bigint, span bigint, is_repeat boolean"
REMOVAL_FIELDS = {
    "kept_text": "string",
    "n_removed_sentences": "bigint",
    "removed_spans": "array<struct<start: int, end: int>>",
    "n_window_chars": "bigint",
}
REMOVAL_ARROW_TYPES = (
    pa.string(),
    pa.int64(),
    pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
    pa.int64(),
)
CHUNK_BYTES = 8 << 20


@dataclass(frozen=True)
class SpanRule:
    """Thresholds for treating consecutive sentences as a span.

    A span needs ``sentences`` sentences and at least ``min_words`` words, since very short spans recur by chance.
    A run of ``long_words`` words is unlikely to, so it qualifies regardless of its sentence count.

    Duplicates of ``passage_words`` words are detected regardless of sentence boundaries. If it is None,
    only whole sentences are removed.
    """

    sentences: int = 3
    min_words: int = 15
    long_words: int = 30
    passage_words: int | None = 50

    def __post_init__(self) -> None:
        if min(self.sentences, self.min_words, self.long_words) < 1:
            raise ValueError("a span needs at least one sentence and one word")
        if self.passage_words is not None and self.passage_words < self.long_words:
            raise ValueError("passage_words must be at least long_words")

    def spans(self, word_counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the shortest spans starting and ending at each sentence. Together they cover all longer spans."""
        word_offsets = offsets(word_counts)
        indices = np.arange(len(word_offsets))
        min_bounds, long_bounds = (
            np.searchsorted(word_offsets, word_offsets + n)
            for n in (self.min_words, self.long_words)
        )
        ends = np.minimum(np.maximum(indices + self.sentences, min_bounds), long_bounds)
        min_bounds, long_bounds = (
            np.searchsorted(word_offsets, word_offsets - n, "right") - 1
            for n in (self.min_words, self.long_words)
        )
        starts = np.maximum(
            np.minimum(indices - self.sentences, min_bounds), long_bounds
        )
        forward_mask = ends < len(word_offsets)
        backward_mask = (starts >= 0) & (ends[starts] != indices)
        return np.append(indices[forward_mask], starts[backward_mask]), np.append(
            ends[forward_mask], indices[backward_mask]
        )


class Runs(NamedTuple):
    """Hashed sentence or word ranges. Indices are relative to the chunk, and ``starts`` holds each text's offset."""

    keys: np.ndarray
    firsts: np.ndarray
    ends: np.ndarray
    starts: np.ndarray


def remove_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Remove duplicate spans from ``text``, keeping the first occurrence of each. All rows are returned.

    Adds ``n_removed_sentences``, ``n_removed_chars`` and ``removed_spans``, the half-open code point ranges
    removed from the original. Sentences are compared word by word, ignoring whitespace differences.
    Partial sentences are removed only within ranges of at least ``rule.long_words`` words covered by duplicate
    windows; ``n_window_chars`` is the total length of those ranges.

    Null and empty texts are unchanged, and later copies of a document become empty. Duplicate rows count as one
    document and get the same result. A null ``doc_id`` sorts last; different texts with the same id are ordered
    by hash. Texts are never truncated for comparison, and empty input produces empty output.
    """
    wrapped_df = wrap(docs, doc_id="BIGINT(doc_id)", version="xxhash64(text)")

    def find_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"], CHUNK_BYTES):
                yield from _iter_occurrences(batch[chunk], rule)

    def remove_batch_spans(texts: pa.Array, spans: pa.Array) -> list[pa.Array]:
        pairs = zip(texts.to_pylist(), spans.to_numpy(zero_copy_only=False))
        columns = zip(
            *(
                (
                    (None, 0, [], 0)
                    if text is None
                    else _remove_spans(text, doc_spans, rule)
                )
                for text, doc_spans in pairs
            )
        )
        return list(map(pa.array, columns, REMOVAL_ARROW_TYPES))

    texts_df = docs.select(
        *named(doc_id="BIGINT(doc_id)", version="xxhash64(text)", text=VALID_TEXT)
    )
    occurrences_df = texts_df.mapInArrow(find_occurrences, OCCURRENCE_SCHEMA)
    rank_sql = (
        "rank() OVER (PARTITION BY high, low ORDER BY doc_id NULLS LAST, version, span)"
    )
    duplicates_df = derive(occurrences_df, place=rank_sql).where(
        "is_repeat OR place > 1"
    )
    removals_df = duplicates_df.groupBy(
        *named(cut_id="doc_id", cut_version="version")
    ).agg(*named(spans="collect_set(span)"))
    joined_df = wrapped_df.join(
        removals_df,
        (wrapped_df.version == removals_df.cut_version)
        & wrapped_df.doc_id.eqNullSafe(removals_df.cut_id),
        "left",
    )
    affected_text_sql = "IF(spans IS NULL, NULL, make_valid_utf8(original.text))"
    return unwrap(
        add_columns(
            joined_df,
            REMOVAL_FIELDS,
            lambda: remove_batch_spans,
            affected_text_sql,
            "spans",
        ),
        text="coalesce(kept_text, original.text)",
        n_removed_sentences="n_removed_sentences",
        n_removed_chars="aggregate(removed_spans, 0L, (total, cut) -> total + cut.end - cut.start)",
        removed_spans="removed_spans",
        n_window_chars="n_window_chars",
    )


def find_sentence_boundaries(text: str) -> list[int]:
    """Return each sentence's start offset, followed by the final end offset. Sentences include trailing whitespace."""
    boundaries = [len(text) - len(text.lstrip())]
    boundaries += [match.end() for match in SENTENCE_END.finditer(text, boundaries[0])]
    return boundaries if boundaries[-1] == len(text) else [*boundaries, len(text)]


def _iter_occurrences(docs: pa.RecordBatch, rule: SpanRule) -> Iterator[pa.RecordBatch]:
    index_by_key = {
        key: index
        for index, key in enumerate(
            zip(docs["doc_id"].to_pylist(), docs["version"].to_pylist())
        )
    }
    docs = docs.take(list(index_by_key.values())).sort_by(
        [("doc_id", "ascending"), ("version", "ascending")]
    )
    yield _build_occurrence_batch(
        docs, _hash_sentence_spans(docs["text"], rule), of_words=False
    )
    if rule.passage_words is not None:
        yield _build_occurrence_batch(
            docs, _winnow_word_windows(docs["text"], rule), of_words=True
        )


def _digests_to_keys(digests: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(digests), "<u8").reshape(-1, 2)


def _hash_sentence_spans(texts: pa.Array, rule: SpanRule) -> Runs:
    digests, word_counts, sentence_counts = [], [], []
    for text in texts.fill_null("").to_pylist():
        sentences = [
            text[start:end].split()
            for start, end in pairwise(find_sentence_boundaries(text))
        ]
        digests += [
            xxhash.xxh3_128_digest(" ".join(words).encode()) for words in sentences
        ]
        word_counts += map(len, sentences)
        sentence_counts.append(len(sentences))
    hashes = _digests_to_keys(digests)
    doc_indices = np.repeat(np.arange(len(texts)), sentence_counts)

    starts, ends = rule.spans(np.array(word_counts, np.int64))
    in_same_doc = doc_indices[starts] == doc_indices[ends - 1]
    starts = starts[in_same_doc]
    ends = ends[in_same_doc]
    keys = np.zeros((len(starts), 2), np.uint64)
    for step in range((ends - starts).max(initial=0)):
        active = np.flatnonzero(starts + step < ends)
        keys[active] = extend(keys[active], hashes[starts[active] + step])
    return Runs(keys, starts, ends, offsets(sentence_counts))


def _winnow_word_windows(texts: pa.Array, rule: SpanRule) -> Runs:
    """Fingerprint one ``long_words`` window per run of ``passage_words`` words, selected by content alone."""
    words = split_words(texts)
    hashes = words.vocabulary_hashes()[words.codes]
    last_word_hashes = hashes[rule.long_words - 1 :]
    min_indices = _sliding_argmin(
        extend(hashes[: len(last_word_hashes)], last_word_hashes),
        rule.passage_words - rule.long_words + 1,
    )
    words_remaining = np.repeat(words.starts[1:], np.diff(words.starts)) - np.arange(
        len(hashes)
    )
    selected = min_indices[words_remaining[: len(min_indices)] >= rule.passage_words]
    starts = selected[run_starts(selected)]
    digests = [
        xxhash.xxh3_128_digest(hashes[start : start + rule.long_words])
        for start in starts.tolist()
    ]
    return Runs(
        _digests_to_keys(digests), starts, starts + rule.long_words, words.starts
    )


def _sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first minimum in each sliding window of ``width`` values."""
    indices, window_size = np.arange(len(values)), 1
    while window_size < width:
        step = min(window_size, width - window_size)
        indices = np.where(
            values[step:] < values[:-step], indices[step:], indices[:-step]
        )
        values = np.minimum(values[step:], values[:-step])
        window_size = window_size + step
    return indices


def _build_occurrence_batch(
    docs: pa.RecordBatch, runs: Runs, of_words: bool
) -> pa.RecordBatch:
    """Build one row for each run's first occurrence in the chunk, and one per group of overlapping duplicates."""
    order = np.lexsort([runs.firsts, runs.keys[:, 0]])
    is_earliest = run_starts(runs.keys[order, 0]) | run_starts(runs.keys[order, 1])
    earliest = np.sort(order[is_earliest])
    duplicates = order[~is_earliest]
    duplicates = duplicates[np.argsort(runs.firsts[duplicates], kind="stable")]
    group_starts = np.flatnonzero(
        runs.firsts[duplicates]
        >= np.append(0, np.maximum.accumulate(runs.ends[duplicates]))[:-1]
    )
    emitted = np.append(earliest, duplicates[group_starts])
    (high, low), starts = runs.keys[emitted].T.copy(), runs.firsts[emitted]
    ends = np.append(
        runs.ends[earliest], np.maximum.reduceat(runs.ends[duplicates], group_starts)
    )

    is_repeat = np.arange(len(emitted)) >= len(earliest)
    # Salt the keys of known duplicates so they pass through the join without matching another span.
    high[is_repeat] = extend(
        high[is_repeat], starts[is_repeat].view(np.uint64) + runs.keys.sum()
    )
    doc_indices = np.searchsorted(runs.starts, starts, "right") - 1
    spans = (starts - runs.starts[doc_indices]) << 32 | (
        ends - runs.starts[doc_indices]
    )
    return pa.record_batch(
        {
            "high": high.view(np.int64),
            "low": low.astype(np.int32),
            "doc_id": docs["doc_id"].take(doc_indices),
            "version": docs["version"].take(doc_indices),
            "span": ~spans if of_words else spans,
            "is_repeat": is_repeat,
        }
    )


def _coverage_mask(spans: np.ndarray, count: int) -> np.ndarray:
    """Return a mask over ``count`` sentences or words, marking those covered by any span."""
    start_counts, end_counts = (
        np.bincount(indices, minlength=count + 1)
        for indices in np.divmod(spans, 1 << 32)
    )
    return np.cumsum(start_counts - end_counts)[:count] > 0


def _mask_to_ranges(mask: np.ndarray) -> np.ndarray:
    """Return the start and end of each run of true values as a two-column array."""
    return np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2)


def _find_residual_ranges(
    text: str, windows: np.ndarray, removal_bounds: np.ndarray, min_words: int
) -> np.ndarray:
    """Return character ranges of at least ``min_words`` words that the windows cover but are not yet removed."""
    boundaries = np.array([*(word.start() for word in WORD.finditer(text)), len(text)])
    bounds_crossed = np.searchsorted(removal_bounds, boundaries[:-1], "right")
    is_retained = (bounds_crossed % 2 == 0) & (
        bounds_crossed == np.searchsorted(removal_bounds, boundaries[1:])
    )
    word_ranges = _mask_to_ranges(
        is_retained & _coverage_mask(windows, len(is_retained))
    )
    return boundaries[word_ranges[word_ranges[:, 1] - word_ranges[:, 0] >= min_words]]


def _remove_spans(
    text: str, spans: np.ndarray, rule: SpanRule
) -> tuple[str, int, list[tuple[int, int]], int]:
    boundaries = np.array(find_sentence_boundaries(text))
    is_covered = _coverage_mask(spans[spans >= 0], len(boundaries) - 1)
    windows = ~spans[spans < 0]
    removal_bounds = boundaries[_mask_to_ranges(is_covered)].ravel()
    residual_ranges = np.empty((0, 2), int)
    if len(windows) and not is_covered.all():
        residual_ranges = _find_residual_ranges(
            text, windows, removal_bounds, rule.long_words
        )
        # The symmetric difference drops shared boundaries, merging adjacent ranges.
        removal_bounds = np.setxor1d(removal_bounds, residual_ranges)
    kept_segments, removed_ranges, cursor = [], [], 0
    for start, end in removal_bounds.reshape(-1, 2).tolist():
        gap_before = cursor + len(text[cursor:start].rstrip())
        gap_after = start + len(text[start:end].rstrip())
        # Keep the trailing whitespace instead of the leading whitespace when it ends a line or the text.
        if gap_before and (end == len(text) or "\n" in text[gap_after:end]):
            start, end = gap_before, gap_after
        kept_segments.append(text[cursor:start])
        removed_ranges.append((start, end))
        cursor = end
    return (
        "".join([*kept_segments, text[cursor:]]),
        int(is_covered.sum()),
        removed_ranges,
        int(np.diff(residual_ranges).sum()),
    )
