"""Pack documents into training sequences with shortest-pack-first histogram packing (Krell et al., 2021).

Planning uses only the histogram of chunk lengths, which has at most one entry per possible length. The plan is
a list of patterns with counts. Each chunk is assigned a slot by its rank among chunks of the same length.
"""

from __future__ import annotations

import heapq
import os
import struct
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from itertools import batched, chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgersift.functions.columns import derive, named
from ledgersift.llm.rows import VALID_TEXT, add_columns, unwrap, wrap
from ledgersift.llm.words import split_words
from ledgersift.operators.slices import SliceBoundaries, SlicedFrame
from ledgersift.sources.scratch import materialise
from ledgersift.sources.tables import create_small_dataframe

ID_BYTES = 4
CHUNK_BYTES, REMEMBERED_BYTES = 8 << 20, 48 << 20
SEPARATOR, WORDS_PER_CALL = "\x01", 200
# Chunks of the same length are ranked in slices about the size of one shuffle partition, clamped to these bounds.
FEWEST_SLICE_ROWS = 256
MOST_SLICE_ROWS = 1_000_000
SLOT_FIELDS = dict.fromkeys(
    (
        "slot_length",
        "first_rank",
        "end_rank",
        "per_pack",
        "first_sequence",
        "first_offset",
    ),
    "bigint",
)


class PackingPattern(NamedTuple):
    """A layout shared by ``packs`` sequences: chunks of the given ``lengths``, totalling ``filled`` tokens."""

    filled: int
    lengths: tuple[int, ...]
    packs: int


def tokenise_and_chunk(
    docs: DataFrame, tokenizer_path: str | Path, end_id: int, capacity: int = 2_048
) -> DataFrame:
    """Tokenise ``text``, append ``end_id``, and split documents longer than ``capacity`` into chunks.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids`` (serialised as little-endian uint32).
    Null or empty text produces only the end id. All rows are processed, including duplicates and null ids.
    Text is never truncated.
    """
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )
    end_token = _serialise_token_ids([end_id])
    step = capacity * ID_BYTES

    def make_chunker():
        # Workers reuse broadcast values across tasks, so storing the encoder there preserves its cache.
        if (encoder := broadcast_state.value.get("encoder")) is None:
            encoder = broadcast_state.value["encoder"] = TextEncoder(
                broadcast_state.value["definition"]
            )

        def chunk_texts(texts: pa.Array) -> list[pa.Array]:
            encoded = [ids + end_token for ids in encoder(texts)]
            chunks = [
                [ids[start : start + step] for start in range(0, len(ids), step)]
                for ids in encoded
            ]
            return [
                pa.array([len(ids) // ID_BYTES for ids in encoded]),
                pa.array(chunks, pa.list_(pa.binary())),
            ]

        return chunk_texts

    fields = {"doc_tokens": "bigint", "pieces": "array<binary>"}
    tokenised = add_columns(
        docs.select("doc_id", "text"),
        fields,
        make_chunker,
        VALID_TEXT,
        chunk_size=CHUNK_BYTES,
    )
    return tokenised.selectExpr(
        "doc_id", "doc_tokens", "posexplode(pieces) AS (place, ids)"
    ).select(
        "doc_id",
        *named(start=f"place * {capacity}L", length=f"length(ids) DIV {ID_BYTES}"),
        "doc_tokens",
        "ids",
    )


def pack_sequences(chunks: DataFrame, capacity: int = 2_048) -> DataFrame:
    """Add ``sequence_id`` (consecutive from 0) and ``offset`` to rows with ``doc_id``, ``start`` and ``length``.

    Chunks of the same length are assigned slots in order of id and start. Rows are materialised and shuffled once
    with all their columns, so drop unused columns first. Empty input produces no sequences.
    """
    sort_keys = {
        "doc_id": "doc_id",
        "start": "start",
        "serial": "monotonically_increasing_id()",
    }
    rows = materialise(wrap(chunks, length="BIGINT(length)", **sort_keys), "pieces")
    valid_length_sql = f"IF(length BETWEEN 1 AND {capacity}, length, NULL)"
    histogram = dict(rows.groupBy(F.expr(valid_length_sql)).count().collect())
    if None in histogram:
        raise ValueError(f"every piece must have a length from 1 to {capacity}")
    slots = create_small_dataframe(
        chunks.sparkSession,
        SLOT_FIELDS,
        _iter_slots(plan_patterns(histogram, capacity)),
    )
    partition_rows = sum(histogram.values()) // int(
        chunks.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    boundaries = SliceBoundaries.measure(
        rows,
        ["length"],
        list(sort_keys),
        min(max(partition_rows, FEWEST_SLICE_ROWS), MOST_SLICE_ROWS),
    )
    ranked = SlicedFrame.of(rows, boundaries).with_running_sums(rank="1").result()
    join_condition = (
        "length = slot_length AND rank_before >= first_rank AND rank_before < end_rank"
    )
    return unwrap(
        ranked.join(F.broadcast(slots), F.expr(join_condition)),
        sequence_id="first_sequence + (rank_before - first_rank) DIV per_pack",
        offset="first_offset + (rank_before - first_rank) % per_pack * length",
    )


def assemble_sequences(
    packed: DataFrame, capacity: int = 2_048, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with padded ``ids``, ``n_tokens``, and its chunks' ``doc_ids`` and ``offsets``."""
    aggregations = named(
        parts="sort_array(collect_list(struct(offset, doc_id, ids)))",
        n_tokens="sum(length)",
    )
    concat_ids_sql = "aggregate(parts, X'', (ids, part) -> concat(ids, part.ids))"
    return derive(
        packed.groupBy("sequence_id").agg(*aggregations),
        ids=f"rpad({concat_ids_sql}, {capacity * ID_BYTES}, X'{_serialise_token_ids([pad_id]).hex()}')",
        doc_ids="parts.doc_id",
        offsets="parts.offset",
    ).drop("parts")


def plan_patterns(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Assign lengths in descending order to the shortest packs with room, opening new packs for the remainder.

    Each length splits at most one pattern and opens at most two, so the plan size is bounded by the capacity alone.
    """
    heap: list[PackingPattern] = []

    def push_pattern(filled: int, lengths: tuple[int, ...], packs: int) -> None:
        if filled and packs:
            heapq.heappush(heap, PackingPattern(filled, lengths, packs))

    for length, n_unassigned in sorted(histogram.items(), reverse=True):
        while n_unassigned and heap and heap[0].filled + length <= capacity:
            shortest = heapq.heappop(heap)
            n_assigned = min(shortest.packs, n_unassigned)
            push_pattern(
                shortest.filled + length, (*shortest.lengths, length), n_assigned
            )
            push_pattern(shortest.filled, shortest.lengths, shortest.packs - n_assigned)
            n_unassigned -= n_assigned
        # A new pack remains the shortest while another chunk of this length fits, so fill it in one step.
        per_pack = capacity // length
        full_packs, remainder = divmod(n_unassigned, per_pack)
        push_pattern(per_pack * length, (length,) * per_pack, full_packs)
        push_pattern(remainder * length, (length,) * remainder, 1)
    return sorted(heap, reverse=True)


def _iter_slots(patterns: list[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield a ``SLOT_FIELDS`` row per pattern and distinct length, with the range of chunk ranks assigned to it."""
    next_rank: Counter[int] = Counter()
    sequence_id = 0
    for pattern in patterns:
        offset = 0
        for length, per_pack in Counter(pattern.lengths).items():
            yield length, next_rank[length], next_rank[
                length
            ] + per_pack * pattern.packs, per_pack, sequence_id, offset
            next_rank[length] += per_pack * pattern.packs
            offset += per_pack * length
        sequence_id += pattern.packs


class TextEncoder:
    """Per-worker tokenizer wrapper that caches token ids by word if the tokenizer discards whitespace."""

    def __init__(self, definition: str):
        # Disable tokenizer parallelism by default because Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        probe = " One  of\nthe\t2 words,\r\nit 's said .\x0b\x0c"
        text_ids, self.separator, *word_ids = self._encode(
            [probe, SEPARATOR, *probe.split()]
        )
        self.by_word = text_ids == list(chain(*word_ids)) and len(self.separator) == 1
        self.known = pa.schema({"word": pa.string(), "ids": pa.binary()}).empty_table()

    def __call__(self, texts: pa.Array) -> list[bytes]:
        if not self.by_word:
            return [
                _serialise_token_ids(*self._encode([text]))
                for text in texts.fill_null("").to_pylist()
            ]
        words = split_words(texts)
        ids = self._word_ids(words.vocabulary.cast(pa.string())).take(words.codes)
        return pc.binary_join(
            pa.ListArray.from_arrays(words.starts, ids), b""
        ).to_pylist()

    def _word_ids(self, vocabulary: pa.Array) -> pa.Array:
        # Evict the newest cache entries, since the words seen first tend to be the most frequent.
        while self.known.nbytes > REMEMBERED_BYTES:
            self.known = self.known[: self.known.num_rows // 2]
        rows = np.full(len(vocabulary) + 1, -1)
        rows[pc.index_in(self.known["word"], vocabulary).fill_null(-1).to_numpy()] = (
            np.arange(self.known.num_rows)
        )
        cache_misses = np.flatnonzero(rows[:-1] < 0)
        rows[cache_misses] = self.known.num_rows + np.arange(len(cache_misses))
        new_words = vocabulary.take(cache_misses)
        word_strings = new_words.to_numpy(zero_copy_only=False)
        ids = [
            self._encode_words(batch) for batch in batched(word_strings, WORDS_PER_CALL)
        ]
        encoded = pa.table(
            {
                "word": new_words,
                "ids": pa.chunked_array(ids, pa.binary()).combine_chunks(),
            }
        )
        self.known = pa.concat_tables([self.known, encoded])
        return self.known["ids"].take(rows[:-1]).combine_chunks()

    def _encode_words(self, words: Sequence[str]) -> pa.Array:
        """Encode the words as one separator-delimited string to amortise the tokenizer's per-call overhead."""
        ids = np.array(*self._encode([f" {SEPARATOR} ".join(words)]), "<u4")
        sep_indices = np.flatnonzero(ids == self.separator[0])
        if len(sep_indices) != len(words) - 1:
            return pa.array(
                map(_serialise_token_ids, self._encode(list(words))), pa.binary()
            )
        starts = (
            np.concatenate(
                [
                    [0],
                    sep_indices - np.arange(len(sep_indices)),
                    [len(ids) - len(sep_indices)],
                ]
            )
            * ID_BYTES
        )
        buffers = [
            None,
            pa.py_buffer(starts.astype(np.int32)),
            pa.py_buffer(np.delete(ids, sep_indices)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(words), buffers)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self.tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]


def _serialise_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
