"""T-occurrence search over the inverted lists of one tile of sets (Li, Lu and Lu, 2008)."""

from __future__ import annotations

import heapq
import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence

import numpy as np

from ledgersift.llm.words import offsets

# The paper's coefficient for how many of the longest lists to probe rather than merge.
PROBE_COST = 0.0085
# A posting list that exceeds this length and contains most set ids is stored as its complement.
MAX_PLAIN_LIST_LENGTH = 32


def merge_skip(
    posting_lists: Sequence[list[int]], threshold: int
) -> Iterator[tuple[int, int]]:
    """Yield ``(id, count)`` for each id that occurs in at least ``threshold`` of the ascending posting lists."""
    heap = [(ids[0], list_idx, 0) for list_idx, ids in enumerate(posting_lists) if ids]
    heapq.heapify(heap)
    while len(heap) >= threshold:
        min_id, popped = heap[0][0], []
        while heap and heap[0][0] == min_id:
            popped.append(heapq.heappop(heap))
        if len(popped) >= threshold:
            yield min_id, len(popped)
            target = min_id + 1
        else:
            # Skip ids below the threshold-th smallest list head, as they cannot occur in enough lists.
            popped += [heapq.heappop(heap) for _ in range(threshold - 1 - len(popped))]
            target = heap[0][0]
        for _, list_idx, pos in popped:
            if (pos := bisect_left(posting_lists[list_idx], target, pos)) < len(
                posting_lists[list_idx]
            ):
                heapq.heappush(heap, (posting_lists[list_idx][pos], list_idx, pos))


class InvertedLists:
    """An inverted index from each token to the sorted ids of the sets that contain it.

    With many near-duplicates, almost every posting list contains almost every set, so lists for *common* tokens are
    stored as complements. The overlap of two sets is ``held[x] + held[y] - n_common`` plus one per list containing both.
    """

    def __init__(self, sets: Sequence[np.ndarray]):
        self.size = len(sets)
        set_ids = np.repeat(np.arange(self.size), [len(tokens) for tokens in sets])
        _, tokens, counts = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        is_common = counts > max(self.size // 2, MAX_PLAIN_LIST_LENGTH)
        common_tokens = np.flatnonzero(is_common)
        is_common_posting = is_common[tokens]
        is_missing = np.ones((len(common_tokens), self.size), bool)
        is_missing[
            np.searchsorted(common_tokens, tokens[is_common_posting]),
            set_ids[is_common_posting],
        ] = False
        self.n_common = len(common_tokens)
        self.held = len(common_tokens) - is_missing.sum(axis=0)

        is_shared = ~is_common_posting & (counts[tokens] > 1)
        common_idx, complement_ids = np.nonzero(is_missing)
        tokens, set_ids = np.append(
            tokens[is_shared], common_tokens[common_idx]
        ), np.append(set_ids[is_shared], complement_ids)
        self.postings = np.sort(tokens * self.size + set_ids)
        self.members = self.postings % self.size
        self.lengths = np.bincount(tokens, minlength=len(counts))
        self.starts = offsets(self.lengths)
        shortest_first = np.lexsort([self.lengths[tokens], set_ids])
        self.lists_of = np.split(
            tokens[shortest_first],
            offsets(np.bincount(set_ids, minlength=self.size))[1:-1],
        )

    def reaching(
        self, query: int, min_overlaps: np.ndarray, is_eligible: np.ndarray
    ) -> np.ndarray:
        """Return the ids of eligible sets whose overlap with set ``query`` meets their entry in ``min_overlaps``."""
        list_ids = self.lists_of[query]
        thresholds = min_overlaps - (self.held[query] + self.held - self.n_common)
        is_match = is_eligible & (thresholds <= 0)
        is_candidate = is_eligible & (thresholds > 0) & (thresholds <= len(list_ids))
        if is_candidate.any():
            candidate_ids, occurrences = self.divide_skip(
                list_ids, int(thresholds[is_candidate].min()), is_candidate
            )
            is_match[candidate_ids] = occurrences >= thresholds[candidate_ids]
        return np.flatnonzero(is_match)

    def divide_skip(
        self, list_ids: np.ndarray, threshold: int, is_candidate: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the short lists to find candidates that can reach ``threshold``, then probe the long lists for them."""
        n_long = min(
            int(threshold / (PROBE_COST * math.log2(self.lengths[list_ids[-1]]) + 1)),
            threshold - 1,
        )
        short_lists, long_lists = np.split(list_ids, [len(list_ids) - n_long])
        postings = (
            self.members[start:end]
            for start, end in zip(
                self.starts[short_lists], self.starts[short_lists + 1]
            )
        )
        merged = merge_skip(
            [ids[is_candidate[ids]].tolist() for ids in postings], threshold - n_long
        )
        candidate_ids, occurrences = np.array(list(merged), np.int64).reshape(-1, 2).T
        probes = np.sort(long_lists) * self.size + candidate_ids[:, None]
        hits = (
            self.postings.take(np.searchsorted(self.postings, probes), mode="clip")
            == probes
        )
        return candidate_ids, occurrences + hits.sum(axis=1)
