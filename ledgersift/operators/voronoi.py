"""Voronoi partitioning and k-nearest-neighbour search within a single task.

Each point belongs to the cell of its nearest pivot. No point in another cell is closer to a query than the
hyperplane bisecting the two pivots, so a cell whose hyperplane lies beyond the search radius can be pruned.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

CELL_ROWS = 384
SAMPLES_PER_PIVOT = 48
KMEANS_ITERATIONS = 3
# Maximum number of distances held in memory at once.
BLOCK_ENTRIES = 2_000_000
# Conservative bounds on the relative rounding error of the matrix products.
DOUBLE_ERROR, SINGLE_ERROR = 1e-13, 1e-5
# A few values of this magnitude can be summed without overflowing float32.
FLOAT32_SAFE_MAX = 1e36


class Pairs(NamedTuple):
    """Parallel arrays of query indices, point indices and the distances between them."""

    query: np.ndarray
    point: np.ndarray
    distance: np.ndarray

    def where(self, mask: np.ndarray) -> Pairs:
        return Pairs(*(column[mask] for column in self))

    def radius_holding(self, k: int, num_queries: int) -> np.ndarray:
        """Return each query's largest distance, or infinity if it has fewer than ``k`` pairs."""
        radius = np.where(
            np.bincount(self.query, minlength=num_queries) >= k, 0, np.inf
        )
        np.maximum.at(radius, self.query, self.distance)
        return radius


EMPTY_PAIRS = Pairs(np.empty(0, int), np.empty(0, int), np.empty(0))


def blocks(count: int, width: int) -> list[slice]:
    step = max(BLOCK_ENTRIES // max(width, 1), 1)
    return [slice(start, start + step) for start in range(0, count, step)]


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def select_float_dtype(squares: np.ndarray | float) -> type:
    """Return float32, or float64 if products as large as these squared norms might overflow float32."""
    return np.float32 if np.max(squares) < FLOAT32_SAFE_MAX else np.float64


def sort_keys(owner: np.ndarray, distance: np.ndarray) -> np.ndarray:
    """Return int64 keys that sort by owner and then by float32 distance, whose bit pattern preserves order."""
    return owner.astype(np.int64) << 32 | np.minimum(distance, FLOAT32_SAFE_MAX).astype(
        np.float32
    ).view(np.int32)


def find_nearest_pivots(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    half_norms = _squared_norms(pivots) / 2
    block_slices = blocks(len(vectors), len(pivots))
    return np.concatenate(
        [
            (half_norms - vectors[block_slice] @ pivots.T).argmin(axis=1)
            for block_slice in block_slices
        ]
    )


def border_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return a lower bound on the distance from each vector to each cell; at most 0 for its own cell.

    Rounding error is bounded per pair, so one distant pivot does not loosen the bounds between the others.
    """
    centre = np.median(pivots, axis=0)
    vectors = vectors - centre
    pivots = pivots - centre
    norms = _squared_norms(pivots)
    excess = norms * (1 - DOUBLE_ERROR) - 2 * (vectors @ pivots.T)
    nearest_pivot = excess.argmin(axis=1)
    excess -= (
        excess.min(axis=1)
        + DOUBLE_ERROR
        * (_squared_norms(vectors) + 2 * norms[nearest_pivot] + centre @ centre)
    )[:, None]
    norm_sums = norms[:, None] + norms
    pivot_distances = np.sqrt(
        np.abs(norm_sums - 2 * (pivots @ pivots.T)) + DOUBLE_ERROR * (norm_sums + 1)
    )
    return excess / (2 * pivot_distances)[nearest_pivot]


def fit_pivots(points: np.ndarray, count: int) -> np.ndarray:
    """Fit up to ``count`` pivots with a few k-means iterations, seeded with random points to follow the data density."""
    sample = points[
        np.random.default_rng(0).permutation(len(points))[: count * SAMPLES_PER_PIVOT]
    ]
    pivots = np.unique(sample[:count], axis=0)
    for _ in range(KMEANS_ITERATIONS):
        pivots = np.array(
            [
                sample[indices].mean(axis=0)
                for _, indices in members(find_nearest_pivots(sample, pivots))
            ]
        )
    return pivots


def members(cells: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Return the id and member indices of each non-empty cell."""
    order = np.argsort(cells, kind="stable")
    cell_ids, starts = np.unique(cells[order], return_index=True)
    return list(zip(cell_ids.tolist(), np.split(order, starts[1:])))


def cluster_points(points: np.ndarray, size: int) -> np.ndarray:
    """Return a cluster label per point. Each cluster has about ``size`` nearby points, and at most twice as many."""
    cells = members(
        find_nearest_pivots(points, fit_pivots(points, -(-len(points) // size)))
    )
    clusters = (
        indices[start : start + 2 * size]
        for _, indices in cells
        for start in range(0, len(indices), 2 * size)
    )
    labels = np.empty(len(points), np.int64)
    for label, indices in enumerate(clusters):
        labels[indices] = label
    return labels


class _Cell:
    """A cell's points, prepared so that one matrix product, usually in float32, finds candidates for many queries."""

    def __init__(self, points: np.ndarray, positions: np.ndarray):
        self.positions = positions
        self.centre = points[positions].mean(axis=0)
        centred = points[positions] - self.centre
        self.extent = _squared_norms(centred).max()
        self.factors = np.vstack([-2 * centred.T, _squared_norms(centred)]).astype(
            select_float_dtype(self.extent)
        )

    def _products(
        self, queries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return squared distances minus the centred queries' squared norms, those norms, and the error bound."""
        centred = queries - self.centre
        norms = _squared_norms(centred)
        padded = np.ones(
            (len(centred), centred.shape[1] + 1), select_float_dtype(norms)
        )
        padded[:, :-1] = centred
        return padded @ self.factors, norms, SINGLE_ERROR * (norms + self.extent)

    def radius_holding(self, queries: np.ndarray, k: int) -> np.ndarray:
        products, norms, error = self._products(queries)
        return np.sqrt(np.partition(products, k - 1, axis=1)[:, k - 1] + norms + error)

    def screen(
        self, queries: np.ndarray, radius: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and point indices of all pairs within the radius, and possibly a few just outside it."""
        products, norms, error = self._products(queries)
        limit = radius**2 * (1 + SINGLE_ERROR) - norms + error
        limit = limit.astype(select_float_dtype(np.abs(limit)))
        rows, columns = np.divmod(
            np.flatnonzero(products <= limit[:, None]), len(self.positions)
        )
        return rows, self.positions[columns]


class Cells:
    """A k-nearest-neighbour index over cells of bounded size. ``comparisons`` counts distance computations."""

    def __init__(self, points: np.ndarray, k: int):
        self.points = points
        self.k = k
        self.comparisons = 0
        self.pivots = fit_pivots(points, -(-len(points) // CELL_ROWS))
        cell_members = members(find_nearest_pivots(points, self.pivots))
        self.cells = {
            cell_id: _Cell(points, _limit_duplicates(points, indices, k))
            for cell_id, indices in cell_members
        }

    def nearest(
        self,
        queries: np.ndarray,
        radius: np.ndarray,
        reach: float,
        max_cells: int | None = None,
    ) -> Pairs:
        """Find the ``k`` nearest points within each query's radius, which may be infinite; ties go to the lowest index.

        The pairs are ordered by query. A cell is searched if its boundary is within ``reach`` times the radius and it
        is among the ``max_cells`` nearest. With a reach of 1 and no cell limit, the search is exact.
        """
        results = []
        for block_slice in blocks(len(queries), max(len(self.pivots), CELL_ROWS // 4)):
            block = queries[block_slice]
            bound = self._first_bound(queries[block_slice], radius[block_slice])
            lower_bounds = border_distances(block, self.pivots)
            probe_mask = lower_bounds <= reach * bound[:, None]
            if max_cells and max_cells < len(self.pivots):
                np.put_along_axis(
                    probe_mask,
                    np.argpartition(lower_bounds, max_cells)[:, max_cells:],
                    False,
                    axis=1,
                )
            neighbours = self._search(block, bound, np.ascontiguousarray(probe_mask.T))
            results.append(
                neighbours._replace(query=neighbours.query + block_slice.start)
            )
            self.comparisons += lower_bounds.size
        return Pairs(*map(np.concatenate, zip(*results)))

    def _first_bound(self, queries: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """Replace each infinite radius with one covering ``k`` points of the nearest cell that has at least ``k``."""
        eligible_cells = [
            cell_id
            for cell_id, cell in self.cells.items()
            if len(cell.positions) >= self.k
        ]
        bound = radius.copy()
        unbounded = np.flatnonzero(np.isinf(radius))
        if eligible_cells and len(unbounded):
            for pivot_index, rows in members(
                find_nearest_pivots(queries[unbounded], self.pivots[eligible_cells])
            ):
                bound[unbounded[rows]] = self.cells[
                    eligible_cells[pivot_index]
                ].radius_holding(queries[unbounded[rows]], self.k)
        return bound

    def _search(
        self, queries: np.ndarray, bound: np.ndarray, probe_mask: np.ndarray
    ) -> Pairs:
        pairs, num_buffered = [EMPTY_PAIRS], 0
        for cell_id, cell in self.cells.items():
            query_indices = np.flatnonzero(probe_mask[cell_id])
            self.comparisons += len(query_indices) * len(cell.positions)
            for rows in (
                query_indices[block_slice]
                for block_slice in blocks(len(query_indices), len(cell.positions))
            ):
                matches, point = cell.screen(queries[rows], bound[rows])
                pairs.append(
                    Pairs(
                        rows[matches],
                        point,
                        distances(queries, rows[matches], self.points, point),
                    )
                )
                # The prefilter cannot tell points apart for a distant query, so prune candidates as they accumulate.
                if (num_buffered := num_buffered + len(matches)) > BLOCK_ENTRIES:
                    pairs = [top_k_pairs(pairs, self.k)]
                    num_buffered = 0
        return top_k_pairs(pairs, self.k)


def nearest(
    queries: np.ndarray, radius: np.ndarray, points: np.ndarray, k: int, reach: float
) -> Pairs:
    """Build a ``Cells`` index and run a single search against it."""
    return Cells(points, k).nearest(queries, radius, reach)


def _limit_duplicates(points: np.ndarray, positions: np.ndarray, k: int) -> np.ndarray:
    """Keep only the first ``k`` duplicates of each point in an oversized cell. Later ones always lose the tie-break."""
    if len(positions) <= 4 * CELL_ROWS:
        return positions
    duplicate_groups = members(
        np.unique(points[positions], axis=0, return_inverse=True)[1].ravel()
    )
    return positions[np.concatenate([indices[:k] for _, indices in duplicate_groups])]


def distances(
    queries: np.ndarray, query: np.ndarray, points: np.ndarray, point: np.ndarray
) -> np.ndarray:
    """Compute each pair's distance from coordinate differences at full precision, in chunks that fit the CPU cache."""
    squared_distances = np.empty(len(query))
    for start in range(0, len(query), CELL_ROWS):
        chunk = slice(start, start + CELL_ROWS)
        squared_distances[chunk] = _squared_norms(
            queries.take(query[chunk], axis=0) - points.take(point[chunk], axis=0)
        )
    return np.sqrt(squared_distances)


def top_k_pairs(pairs: list[Pairs], k: int) -> Pairs:
    """Return the ``k`` closest pairs for each query, ordered by query."""
    query, point, distance = map(np.concatenate, zip(*pairs))
    keys = sort_keys(query, distance)
    counts = np.bincount(query)
    kth_key = np.sort(keys)[np.cumsum(counts) - counts + np.minimum(counts, k) - 1][
        query
    ]
    # Only pairs that tie with the k-th in float32 need a full-precision comparison.
    closer = np.flatnonzero(keys < kth_key)
    tied = np.flatnonzero(keys == kth_key)
    tied = tied[np.lexsort((point[tied], distance[tied], query[tied]))]
    tie_rank = np.arange(len(tied)) - np.searchsorted(query[tied], query[tied])
    remaining_slots = k - np.bincount(query[closer], minlength=len(counts))
    selected = np.concatenate([closer, tied[tie_rank < remaining_slots[query[tied]]]])
    selected = selected[
        np.argsort(
            query[selected].astype(np.min_scalar_type(len(counts))), kind="stable"
        )
    ]
    return Pairs(query[selected], point[selected], distance[selected])
