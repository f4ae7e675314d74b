"""A weighted automaton with failure arcs for the subset of an n-gram model reachable from one block of texts.

Each state is a history seen in training. It has an arc for each token that followed it, and a failure (backoff)
arc to the history without its first token (Allauzen, Mohri and Roark, 2003). The root has an arc for every
token, weighted by its add-one smoothed probability. Longer histories are interpolated with shorter ones:

    P(w | h) = (c(h w) + m(h) P(w | shorter h)) / (c(h) + m(h)),   m(h) = smoothing * (1 + c(h)) ** 0.75

A failure arc therefore has weight m(h) / (c(h) + m(h)), and each state's probabilities sum to one. This is
Dirichlet smoothing (MacKay and Peto, 1995) with a prior mass that grows with the history's count.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from ledgersift.llm.shared_counts import GlobalCounts
from ledgersift.llm.words import GOLDEN, extend, offsets, split_words

MASS_EXPONENT = 0.75
ROOT = 0
LANE_TOKENS = 256


class NGrams(NamedTuple):
    """A block's distinct n-grams of a single order, sorted by ascending hash.

    ``history`` and ``suffix`` index the (n-1)-grams formed by dropping the last and first token, respectively.
    """

    hashes: np.ndarray
    training_counts: np.ndarray
    token: np.ndarray
    history: np.ndarray
    suffix: np.ndarray


class TokenStream:
    """The concatenated tokens of a block's texts. Each end-of-text token is also the next text's initial history."""

    def __init__(self, texts: pa.Array, is_training: np.ndarray, order: int):
        words = split_words(pc.ascii_lower(texts))
        self.sizes = np.diff(words.starts) + 1
        hashes, inverse = np.unique(
            np.append(words.vocabulary_hashes(), np.uint64(GOLDEN)), return_inverse=True
        )
        self.end = int(inverse[-1])
        self.tokens = np.insert(
            inverse.astype(np.int32)[words.codes], words.starts, self.end
        )
        train_mask = np.append(False, np.repeat(is_training, self.sizes))

        token_ids = np.arange(len(hashes), dtype=np.int32)
        root_ids = np.zeros(len(hashes), np.int32)
        self.levels = [
            NGrams(
                hashes,
                np.bincount(self.tokens[train_mask], minlength=len(hashes)),
                token_ids,
                root_ids,
                root_ids,
            )
        ]
        ngram_ending_at = self.tokens
        positions = np.arange(1, len(self.tokens))
        for _ in range(1, order):
            ngram_hashes = extend(
                self.levels[-1].hashes[ngram_ending_at[positions - 1]],
                hashes[self.tokens[positions]],
            )
            unique_hashes, inverse = np.unique(ngram_hashes, return_inverse=True)
            end_positions = np.empty(len(unique_hashes), np.int64)
            end_positions[inverse] = positions
            counts = np.bincount(
                inverse[train_mask[positions]], minlength=len(unique_hashes)
            )
            history = ngram_ending_at[end_positions - 1]
            suffix = ngram_ending_at[end_positions]
            self.levels.append(
                NGrams(
                    unique_hashes, counts, self.tokens[end_positions], history, suffix
                )
            )
            ngram_ending_at = np.zeros_like(self.tokens)
            ngram_ending_at[positions] = inverse
            positions = positions[self.tokens[positions] != self.end] + 1

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token values for each text, including its end-of-text token."""
        return np.add.reduceat(values[1:], offsets(self.sizes)[:-1])


class BackoffAutomaton:
    """An automaton in which each n-gram's ID indexes both the arc consuming its last token and its state, if any."""

    def __init__(
        self,
        stream: TokenStream,
        corpus_counts: Sequence[GlobalCounts],
        smoothing: float,
    ):
        levels, unigrams = stream.levels, corpus_counts[0]
        self.order = len(levels)
        self.n_tokens = len(unigrams.counts)
        level_offsets = offsets([1, *(len(level.hashes) for level in levels)])
        self.weight = np.zeros(level_offsets[-1])
        self.failure_weight = np.zeros(level_offsets[-2])
        self.target = np.full(level_offsets[-1], ROOT, np.int32)
        self.failure = np.full(level_offsets[-2], ROOT, np.int32)
        arc_keys = -1 - np.arange(level_offsets[-1])

        probability = (unigrams.counts + 1) / (unigrams.total + unigrams.n_keys + 1)
        self.unigram_weight = np.log10(probability)
        for n, (level, (counts, _, _)) in enumerate(zip(levels, corpus_counts), 1):
            ngram_ids = np.arange(level_offsets[n], level_offsets[n + 1])
            prev_offset = level_offsets[n - 1]
            if n > 1:
                history_counts = corpus_counts[n - 2].counts
                mass = smoothing * (1 + history_counts) ** MASS_EXPONENT
                self.failure_weight[prev_offset : level_offsets[n]] = np.log10(
                    mass / (history_counts + mass)
                )
                probability = (
                    counts + mass[level.history] * probability[level.suffix]
                ) / (history_counts + mass)[level.history]
            self.weight[ngram_ids] = np.log10(np.minimum(probability, 1))
            is_arc = (counts > 0) | (n == 1)
            arc_keys[ngram_ids[is_arc]] = (
                (prev_offset + level.history) * self.n_tokens + level.token
            )[is_arc]
            is_state = (
                (counts > 0)
                & (n < self.order)
                & ((level.token != stream.end) | (n == 1))
            )
            self.target[ngram_ids] = np.where(
                is_state, ngram_ids, self.target[prev_offset + level.suffix]
            )
            if n < self.order:
                self.failure[ngram_ids] = prev_offset + level.suffix
        self.arcs = pd.Index(arc_keys)

    def step(
        self, states: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one token per state, backing off until an arc matches. Return the new states and summed weights."""
        states, weights, pending = (
            states.copy(),
            np.zeros(len(states)),
            np.arange(len(states)),
        )
        while len(pending):
            arcs = self.arcs.get_indexer(
                states[pending] * self.n_tokens + tokens[pending]
            )
            matched = pending[arcs >= 0]
            matched_arcs = arcs[arcs >= 0]
            pending = pending[arcs < 0]
            weights[matched] += self.weight[matched_arcs]
            weights[pending] += self.failure_weight[states[pending]]
            states[matched], states[pending] = (
                self.target[matched_arcs],
                self.failure[states[pending]],
            )
        return states, weights

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token given the preceding tokens.

        The stream is split into chunks (lanes) for vectorised traversal. A state depends only on the last
        ``order - 1`` tokens, so starting each lane that many tokens early recovers the previous lane's final state.
        """
        lane_starts = np.arange(0, len(tokens), LANE_TOKENS)
        states = np.full(len(lane_starts), ROOT)
        weights = np.zeros((len(lane_starts), LANE_TOKENS))
        for offset in range(1 - self.order, LANE_TOKENS):
            states, weights[:, max(offset, 0)] = self.step(
                states, tokens.take(lane_starts + offset, mode="clip")
            )
        return weights.ravel()[: len(tokens)]
