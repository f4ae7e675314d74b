"""The NN-descent local join, run within one task: two neighbours of a point are likely to be neighbours themselves."""

from __future__ import annotations

import numpy as np

from ledgersift.operators import voronoi

# Number of neighbours and reverse neighbours sampled per point for pairwise comparison.
CANDIDATES = 24
GROUPS_PER_BATCH = 256
# Flush updates to the neighbour lists once this many closer pairs are buffered.
PAIRS_PER_BATCH = 500_000
NO_NEIGHBOUR = -1


class LocalGraph:
    """The ``k`` nearest known neighbours of each of ``points``, sorted by distance.

    A neighbour is a row index into ``points``; larger indices refer to remote points. An edge is *new* until it has
    taken part in a local join. Pairs of old edges have already been compared and are skipped.
    """

    def __init__(self, points: np.ndarray, k: int):
        self.points = points
        self.k = k
        self.comparisons = 0
        self.others = np.full((len(points), k), NO_NEIGHBOUR, np.int32)
        self.distances = np.full((len(points), k), np.inf)
        self.is_new = np.zeros((len(points), k), bool)
        self._random = np.random.default_rng(0)

    @property
    def radius(self) -> np.ndarray:
        """The distance to each point's k-th neighbour, or infinity if its list is not full."""
        return self.distances[:, -1]

    def restore(self, sizes: np.ndarray, dst: np.ndarray, distance: np.ndarray) -> None:
        """Load one sorted neighbour list per point, with the given ``sizes``, and mark all edges as new."""
        self.is_new = np.arange(self.k) < sizes[:, None]
        self.others[self.is_new], self.distances[self.is_new] = dst, distance

    def offer(self, src: np.ndarray, dst: np.ndarray, distance: np.ndarray) -> None:
        """Add each ``dst`` to the list of its ``src`` if it ranks in the top ``k``. Existing neighbours win ties."""
        keys, first_idx = np.unique(src.astype(np.int64) << 32 | dst, return_index=True)
        new_idx = first_idx[self._is_unlisted(keys)]
        self._insert(src[new_idx], dst[new_idx], distance[new_idx])

    def join(self, num_centres: int) -> int:
        """Compare candidates pairwise for each of the first ``num_centres`` points.

        Returns the number of new neighbours found for those points.
        """
        groups, is_new = self._candidates(num_centres)
        self.is_new[:] = False
        self.comparisons += len(groups) * CANDIDATES * (CANDIDATES - 1) // 2
        # Single precision is only a prefilter; distances are recomputed for the pairs that pass.
        centred = self.points - np.median(self.points[::64], axis=0)
        approx_points = centred.astype(
            voronoi.select_float_dtype(np.square(centred).sum(axis=1))
        )
        pending = []
        num_pending = 0
        for start in range(0, len(groups), GROUPS_PER_BATCH):
            batch_slice = slice(start, start + GROUPS_PER_BATCH)
            pending.append(
                self._closer_pairs(
                    approx_points, groups[batch_slice], is_new[batch_slice]
                )
            )
            if (
                num_pending := num_pending + len(pending[-1])
            ) >= PAIRS_PER_BATCH or batch_slice.stop >= len(groups):
                keys = _deduplicate_sorted(np.concatenate(pending))
                src, dst = np.divmod(keys[self._is_unlisted(keys)], 1 << 32)
                self._insert(
                    src, dst, voronoi.distances(self.points, src, self.points, dst)
                )
                pending, num_pending = [], 0
        return int(self.is_new[:num_centres].sum())

    def _candidates(self, num_centres: int) -> tuple[np.ndarray, np.ndarray]:
        """Randomly sample neighbours and reverse neighbours, returning one row per centre that has a new edge."""
        src, col = np.nonzero(
            (self.others != NO_NEIGHBOUR) & (self.others < len(self.points))
        )
        dst = self.others[src, col].astype(np.int64)
        is_old = ~self.is_new[src, col]
        keys = np.sort(
            np.concatenate(
                [src << 32 | dst << 1 | is_old, dst << 32 | src << 1 | is_old]
            )
        )
        # Deduplicate mutual edges, treating an edge as old if either direction is old.
        keys = keys[(np.diff(keys >> 1, append=-1) != 0) & (keys < num_centres << 32)]
        keys = keys[
            np.argsort(
                keys >> 32 << 32
                | (keys & 1) << 31
                | self._random.integers(1 << 31, size=len(keys))
            )
        ]
        centre = keys >> 32
        col = _positions_within_runs(centre)
        is_sampled = col < CANDIDATES
        groups = np.repeat(np.arange(num_centres)[:, None], CANDIDATES, axis=1)
        is_new = np.zeros(groups.shape, bool)
        groups[centre[is_sampled], col[is_sampled]] = (
            keys[is_sampled] & 0xFFFFFFFF
        ) >> 1
        is_new[centre[is_sampled], col[is_sampled]] = keys[is_sampled] & 1 == 0
        return groups[is_new[:, 0]], is_new[is_new[:, 0]]

    def _closer_pairs(
        self, approx_points: np.ndarray, groups: np.ndarray, is_new: np.ndarray
    ) -> np.ndarray:
        """Return the pairs in each group that are closer than the source's radius, packed as ``src << 32 | dst``."""
        # Centre each group on one member so coordinates are as small as distances, avoiding catastrophic cancellation.
        centred = approx_points.take(groups, axis=0) - approx_points[groups[:, :1]]
        products = centred @ np.ascontiguousarray(centred.transpose(0, 2, 1))
        half_norms = np.einsum("gii->gi", products) / 2
        products -= half_norms[:, None, :]
        is_closer = (
            products
            > (half_norms - self.radius[groups] ** 2 / 2).astype(approx_points.dtype)[
                :, :, None
            ]
        )
        is_closer &= (is_new[:, :, None] | is_new[:, None, :]) & ~np.eye(
            CANDIDATES, dtype=bool
        )
        row, col = np.divmod(np.flatnonzero(is_closer), CANDIDATES)
        return groups.ravel()[row] << 32 | groups.ravel()[row - row % CANDIDATES + col]

    def _is_unlisted(self, keys: np.ndarray) -> np.ndarray:
        """Return a mask of the sorted edge keys that are neither existing edges nor self-loops."""
        rows = np.arange(len(self.points))[:, None]
        neighbours = np.hstack(
            [rows, np.where(self.others == NO_NEIGHBOUR, rows, self.others)]
        )
        existing_keys = (rows << 32 | np.sort(neighbours, axis=1)).ravel()
        return (
            existing_keys.take(np.searchsorted(existing_keys, keys), mode="clip")
            != keys
        )

    def _insert(self, src: np.ndarray, dst: np.ndarray, distance: np.ndarray) -> None:
        closer_idx = np.flatnonzero(distance < self.radius[src])
        closer_idx = closer_idx[
            np.argsort(voronoi.sort_keys(src[closer_idx], distance[closer_idx]))
        ]
        closer_idx = closer_idx[_positions_within_runs(src[closer_idx]) < self.k]
        rank = _positions_within_runs(src[closer_idx])
        updated_rows = src[closer_idx[rank == 0]]
        row = np.cumsum(rank == 0) - 1

        def append_candidates(
            existing: np.ndarray, candidates: np.ndarray | bool, fill_value: float
        ) -> np.ndarray:
            combined = np.hstack(
                [
                    existing[updated_rows],
                    np.full((len(updated_rows), self.k), fill_value, existing.dtype),
                ]
            )
            combined[row, self.k + rank] = candidates
            return combined

        distances = append_candidates(self.distances, distance[closer_idx], np.inf)
        top_k_idx = (
            np.argsort(distances, axis=1, kind="stable")[:, : self.k]
            + 2 * self.k * np.arange(len(updated_rows))[:, None]
        )
        self.distances[updated_rows] = distances.take(top_k_idx)
        self.others[updated_rows] = append_candidates(
            self.others, dst[closer_idx], NO_NEIGHBOUR
        ).take(top_k_idx)
        self.is_new[updated_rows] = append_candidates(self.is_new, True, False).take(
            top_k_idx
        )


def _deduplicate_sorted(keys: np.ndarray) -> np.ndarray:
    keys = np.sort(keys)
    return keys[np.diff(keys, prepend=-1) != 0]


def _positions_within_runs(sorted_values: np.ndarray) -> np.ndarray:
    """Return each entry's zero-based position within its run of equal values."""
    positions = np.arange(len(sorted_values))
    return positions - np.maximum.accumulate(
        positions * (np.diff(sorted_values, prepend=-1) != 0)
    )
