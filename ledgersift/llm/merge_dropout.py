"""SentencePiece encoding with seeded BPE-dropout (Provilkov, Emelianenko and Voita, 2020), and decoding.

Encoding starts from individual characters. A priority queue holds every adjacent pair that can merge into a piece,
ordered by descending score, then position. Each dequeued candidate is skipped if the hash of the document key,
its position and its piece falls below the dropout rate. Segmentation is therefore deterministic for a given seed
and document, regardless of partitioning or task retries. A rate of 0 reproduces SentencePiece's output.

A piece cannot span two characters that are never adjacent in the vocabulary, so a text splits into short,
independent runs. Their queues are stored as matrix columns and processed with vectorised operations; only long
runs fall back to a heap.
"""

from __future__ import annotations

import heapq
import sys
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from ledgersift.llm.rows import VALID_TEXT, add_columns
from ledgersift.llm.words import extend, offsets

SPACE_MARK, UNKNOWN_TEXT = "▁", " ⁇ "
# Heights of the merge queue matrices. Each run is assigned to the smallest one that fits it.
RUN_WIDTHS = (4, 8, 16, 64)
ABSORBED, NO_PIECE, NO_CANDIDATE = -1, -1, 1 << 30
ID_BITS = 24


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece BPE vocabulary with byte fallback."""

    surfaces: list[bytes]
    scores: np.ndarray
    piece_ids: dict[str, int]
    byte_ids: np.ndarray
    unknown_id: int


def load_piece_model(path: str | Path) -> PieceModel:
    """Load a ``.model`` file, raising ``ValueError`` if the model cannot round-trip text losslessly."""
    processor = sentencepiece.SentencePieceProcessor(model_file=str(path))
    byte_ids = np.array(
        [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
    )
    probe = "  A\tﬁ é "
    if processor.unk_id() in byte_ids or processor.normalize(
        probe
    ) != f" {probe}".replace(" ", SPACE_MARK):
        raise ValueError(
            f"{path} must have byte fallback, add a leading space and leave the text as it is"
        )
    vocab_ids = range(processor.get_piece_size())
    piece_ids = {
        processor.id_to_piece(n).replace(SPACE_MARK, " "): n
        for n in vocab_ids
        if not (
            processor.is_byte(n)
            or processor.is_control(n)
            or processor.is_unknown(n)
            or processor.is_unused(n)
        )
    }
    surfaces = {n: piece.encode() for piece, n in piece_ids.items()}
    surfaces |= {n: bytes([byte]) for byte, n in enumerate(byte_ids)} | {
        processor.unk_id(): UNKNOWN_TEXT.encode()
    }
    scores = np.array([processor.get_score(n) for n in vocab_ids])
    return PieceModel(
        [surfaces.get(n, b"") for n in vocab_ids],
        scores,
        piece_ids,
        byte_ids,
        processor.unk_id(),
    )


def encode(
    docs: DataFrame, model: PieceModel, dropout: float = 0.1, seed: int = 0
) -> DataFrame:
    """Tokenise ``text`` into a ``piece_ids`` column. Vary the seed to get a different segmentation each epoch.

    Dropout is keyed by ``doc_id``: duplicate rows get identical pieces, while the same text under different IDs is
    sampled independently. A null ID is a valid key. Null text produces null, and empty text produces an empty
    array. Texts are never truncated, and an empty DataFrame stays empty.
    """
    if not 0 <= dropout <= 1:
        raise ValueError(f"dropout must lie in [0, 1], not {dropout}")
    fields = {"piece_ids": "array<int>"}
    key_expr = f"xxhash64({seed}L, doc_id)"
    return add_columns(
        docs, fields, lambda: Encoder(model, dropout), VALID_TEXT, key_expr
    )


def decode(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``piece_ids`` into a ``decoded`` text column, preserving nulls.

    Control pieces are dropped, out-of-vocabulary IDs decode to U+2047, and invalid UTF-8 bytes decode to U+FFFD.
    """
    surface_bytes = model.surfaces
    unknown_id = model.unknown_id

    def make_decoder():
        surfaces = pa.array(surface_bytes, pa.binary())

        def decode_batch(id_lists: pa.ListArray) -> list[pa.Array]:
            ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
            pieces = surfaces.take(
                np.where((ids >= 0) & (ids < len(surfaces)), ids, unknown_id)
            )
            starts = offsets(id_lists.value_lengths().fill_null(0).to_numpy())
            text_bytes = pc.binary_join(
                pa.ListArray.from_arrays(starts, pieces), b""
            ).to_pylist()
            texts = [
                text.decode(errors="replace").removeprefix(" ") for text in text_bytes
            ]
            return [
                pa.array(
                    texts,
                    pa.string(),
                    mask=id_lists.is_null().to_numpy(zero_copy_only=False),
                )
            ]

        return decode_batch

    return add_columns(df, {"decoded": "string"}, make_decoder, "piece_ids")


class Encoder:
    """BPE-dropout encoder whose lookup tables are built once per task."""

    def __init__(self, model: PieceModel, dropout: float):
        ids = model.piece_ids
        self.model = model
        self.skip_below = round(dropout * 2**32)
        self.character_ids = np.full(sys.maxunicode + 1, model.unknown_id, np.int32)
        for piece in filter(lambda piece: len(piece) == 1, ids):
            self.character_ids[ord(piece)] = ids[piece]
        self.merges = {
            ids[piece[:split]] << ID_BITS | ids[piece[split:]]: piece_id
            for piece, piece_id in ids.items()
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        }
        self.pairs, self.results = pd.Index(list(self.merges)), np.array(
            [*self.merges.values(), NO_PIECE], np.int32
        )
        char_bigrams = {pair for piece in ids for pair in pairwise(piece)}
        self.neighbours = pd.Index(
            [
                ids[a] << ID_BITS | ids[b]
                for a, b in char_bigrams
                if a in ids and b in ids
            ]
        )
        ranks = np.unique(-model.scores, return_inverse=True)[1]
        self.priority = np.append(ranks * RUN_WIDTHS[-1], NO_CANDIDATE).astype(np.int32)

    def __call__(self, texts: pa.Array, keys: pa.Array) -> list[pa.Array]:
        prefixed_texts = [f" {text}" if text else "" for text in texts.to_pylist()]
        text_starts = offsets([len(text) for text in prefixed_texts])
        code_points = np.frombuffer("".join(prefixed_texts).encode("utf-32-le"), "<u4")
        symbols = self.character_ids[code_points]
        self._merge(symbols, text_starts, keys.to_numpy().view(np.uint64))

        is_unknown = symbols == self.model.unknown_id
        piece_counts = (symbols != ABSORBED).astype(np.int8)
        piece_counts[is_unknown] = np.searchsorted(
            [0, 0x80, 0x800, 0x10000], code_points[is_unknown], "right"
        )
        ids = np.repeat(symbols, piece_counts)
        fallback_bytes = code_points[is_unknown].tobytes().decode("utf-32-le").encode()
        ids[ids == self.model.unknown_id] = self.model.byte_ids[
            np.frombuffer(fallback_bytes, np.uint8)
        ]
        return [
            pa.ListArray.from_arrays(
                offsets(piece_counts)[text_starts], ids, mask=texts.is_null()
            )
        ]

    def _merge(
        self, symbols: np.ndarray, text_starts: np.ndarray, text_keys: np.ndarray
    ) -> None:
        """Apply merges in place, storing each piece ID at its first character and marking the rest ``ABSORBED``."""
        is_boundary = np.ones(len(symbols) + 1, bool)
        is_boundary[1:-1] = (
            self.neighbours.get_indexer(
                symbols[:-1].astype(np.int64) << ID_BITS | symbols[1:]
            )
            < 0
        )
        is_boundary[text_starts] = True
        boundaries = np.flatnonzero(is_boundary)
        starts = boundaries[:-1]
        sizes = np.diff(boundaries)
        text_indices = np.searchsorted(text_starts, starts, "right") - 1
        keys = extend(
            text_keys[text_indices],
            (starts - text_starts[text_indices]).view(np.uint64),
        )
        for prev_width, width in pairwise((1, *RUN_WIDTHS)):
            runs = np.flatnonzero((sizes > prev_width) & (sizes <= width))
            valid_mask = np.arange(width + 1) < sizes[runs, None]
            positions = (starts[runs, None] + np.arange(width + 1))[valid_mask]
            padded_runs = np.full(valid_mask.shape, self.model.unknown_id, np.int32)
            padded_runs[valid_mask] = symbols[positions]
            self.merge_together(padded_runs, keys[runs])
            symbols[positions] = padded_runs[valid_mask]
        for run in np.flatnonzero(sizes > RUN_WIDTHS[-1]):
            span = slice(boundaries[run], boundaries[run + 1])
            symbols[span] = self.merge_alone(symbols[span].tolist(), int(keys[run]))

    def merge_together(self, padded_runs: np.ndarray, keys: np.ndarray) -> None:
        """Apply vectorised merges in place. Each row of ``padded_runs`` is a run ending in a non-mergeable sentinel."""
        symbols = padded_runs.reshape(-1)
        width = padded_runs.shape[1]
        prev_idx, next_idx = (
            np.roll(np.arange(len(symbols)), shift) for shift in (1, -1)
        )
        merged_ids = np.full(len(symbols), NO_PIECE, np.int32)
        queues = np.full(padded_runs.shape[::-1], NO_CANDIDATE, np.int32)

        def enqueue_candidates(left: np.ndarray) -> None:
            pairs = symbols[left].astype(np.int64) << ID_BITS | symbols[next_idx[left]]
            merged_ids[left] = pieces = self.results[self.pairs.get_indexer(pairs)]
            runs = left // width
            positions = left - runs * width
            queues[positions, runs] = self.priority[pieces] + positions

        enqueue_candidates(np.flatnonzero(symbols[1:] != self.model.unknown_id))
        while len(
            runs := np.flatnonzero(
                (best_priorities := queues.min(axis=0)) < NO_CANDIDATE
            )
        ):
            positions = best_priorities[runs] & (RUN_WIDTHS[-1] - 1)
            queues[positions, runs] = NO_CANDIDATE
            left = runs * width + positions
            candidates = (next_idx[left] - runs * width) << ID_BITS | merged_ids[left]
            left = left[
                extend(keys[runs], candidates.view(np.uint64)) >> 32 >= self.skip_below
            ]
            right = next_idx[left]
            symbols[left], symbols[right] = merged_ids[left], ABSORBED
            next_idx[left] = successors = next_idx[right]
            prev_idx[successors] = left
            runs = right // width
            queues[right - runs * width, runs] = NO_CANDIDATE
            enqueue_candidates(left)
            enqueue_candidates(prev_idx[left])

    def merge_alone(self, symbols: list[int], key: int) -> list[int]:
        """Apply merges to a single run of any length using a heap, with the same result as ``merge_together``."""
        symbols = [*symbols, self.model.unknown_id]
        prev_idx = list(range(-1, len(symbols) - 1))
        next_idx = list(range(1, len(symbols) + 1))
        heap: list[tuple[int, int, int]] = []

        def enqueue_candidate(left: int) -> None:
            if (
                left >= 0
                and (pair := symbols[left] << ID_BITS | symbols[next_idx[left]])
                in self.merges
            ):
                heapq.heappush(
                    heap, (int(self.priority[self.merges[pair]]), left, pair)
                )

        for left in range(len(symbols) - 1):
            enqueue_candidate(left)
        while heap:
            _, left, pair = heapq.heappop(heap)
            right, piece = next_idx[left], self.merges[pair]
            is_current = symbols[left] << ID_BITS | symbols[right] == pair
            if (
                is_current
                and extend(key, right << ID_BITS | piece) >> 32 >= self.skip_below
            ):
                symbols[left], symbols[right] = piece, ABSORBED
                next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
                enqueue_candidate(left)
                enqueue_candidate(prev_idx[left])
        return symbols[:-1]
