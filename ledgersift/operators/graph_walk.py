"""Approximate nearest-neighbour search for new points by traversing the neighbour graph of the indexed points.

Pivot search routes a query to every region its search ball intersects, which for an outlier is most of them. Graph
search caps the number of regions probed. In each region it starts from the nearest cells and greedily follows the
links of the best candidates until the result stops improving.

The links are a by-product of ``descent``. They never cross partitions, so traversal needs no extra shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgersift.functions.columns import named, union_all
from ledgersift.operators import voronoi
from ledgersift.operators.arrow import (
    to_buffer_and_offsets,
    to_matrix,
    from_buffer_and_offsets,
)
from ledgersift.operators.neighbours import (
    APPROX_RADIUS_FACTOR,
    EXACT_RADIUS_FACTOR,
    NeighbourIndex,
    PivotSearch,
    PivotTree,
    nearest_regions,
)

START_CELLS, MOST_REGIONS = 2, 8
# Traversal may pass through points up to this multiple of the distance to the neighbours found in other regions.
DETOUR_FACTOR = 1.15


@dataclass(frozen=True)
class LinkedIndex(NeighbourIndex):
    """An index whose points also have ``links``: their neighbours' row indices within the partition, sorted by id.

    Row indices are valid only for the partitioning they were computed under, so the shard count is pinned.
    """

    linked_shards: int

    @classmethod
    def of(cls, index: NeighbourIndex, links: DataFrame) -> LinkedIndex:
        """Attach the neighbour graph's ``links`` to the points of ``index``, matching on ``region`` and ``id``.

        Points and links are co-partitioned by region, so one shuffle serves both the merge and the later write.
        """
        combined_df = union_all(
            index.points, links.select("id", "region", "links").dropna()
        ).repartition("region")
        points_df = combined_df.groupBy("region", "id").agg(
            *named(point="max(point)", links="coalesce(max(links), X'')")
        )
        return cls(index.tree, points_df, index.size, index.shards)

    @property
    def shards(self) -> int:
        return self.linked_shards

    def method(self, k: int, radius_factor: float) -> PivotSearch:
        return (
            PivotSearch(k, radius_factor)
            if radius_factor == EXACT_RADIUS_FACTOR
            else GraphWalk(k, radius_factor)
        )


class GraphWalk(PivotSearch):
    """Graph search whose cost per query is bounded independently of the index size."""

    def nearest(
        self, queries: np.ndarray, radius: np.ndarray, points: pa.Table
    ) -> voronoi.Pairs:
        return LinkedCells(
            to_matrix(points["point"]), unpack_links(points["links"]), self.k
        ).walk(queries, radius)

    def regions(
        self, tree: PivotTree, queries: np.ndarray, radius: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each region with its query indices. A query left incomplete by its own region may probe ``k`` more."""
        for is_incomplete, query_idx in voronoi.members(np.isinf(radius)):
            max_regions = MOST_REGIONS + is_incomplete * self.k
            rows, regions = nearest_regions(
                tree, queries[query_idx], self.reach * radius[query_idx], max_regions
            )
            yield from (
                (region, query_idx[rows[idx]])
                for region, idx in voronoi.members(regions)
            )


class LinkedCells(voronoi.Cells):
    """The points of one partition, each with an adjacency list in ``links``."""

    def __init__(self, points: np.ndarray, links: np.ndarray, k: int):
        super().__init__(points, k)
        self.links = links

    def walk(self, queries: np.ndarray, radius: np.ndarray) -> voronoi.Pairs:
        """Return the ``k`` nearest visited points within each query's radius, ordered by query."""
        results = []
        for batch_slice in voronoi.blocks(
            len(queries), max(self.k * self.links.shape[1], len(self.points) // 8)
        ):
            batch = queries[batch_slice]
            bound = DETOUR_FACTOR * radius[batch_slice]
            best = self._follow_links(batch, bound, self._start(batch, bound))
            results.append(best._replace(query=best.query + batch_slice.start))
        best = voronoi.Pairs(*map(np.concatenate, zip(*results)))
        return best.where(best.distance <= radius[best.query])

    def _start(self, queries: np.ndarray, bound: np.ndarray) -> voronoi.Pairs:
        """Select entry points from the nearest cells. Unbounded queries with too few fall back to exact search."""
        seeds = self.nearest(queries, bound, APPROX_RADIUS_FACTOR, START_CELLS)
        is_incomplete = np.isinf(bound) & (
            np.bincount(seeds.query, minlength=len(queries))
            < min(self.k, len(self.points))
        )
        if not is_incomplete.any():
            return seeds
        fallback = self.nearest(
            queries[is_incomplete], bound[is_incomplete], EXACT_RADIUS_FACTOR
        )
        fallback = fallback._replace(
            query=np.flatnonzero(is_incomplete)[fallback.query]
        )
        return voronoi.top_k_pairs(
            [seeds.where(~is_incomplete[seeds.query]), fallback], self.k
        )

    def _follow_links(
        self, queries: np.ndarray, bound: np.ndarray, best: voronoi.Pairs
    ) -> voronoi.Pairs:
        """Expand the links of newly added neighbours until none remain. Each query visits a point at most once."""
        frontier = best
        visited = np.zeros((len(queries), len(self.points)), bool)
        visited[best.query, best.point] = True
        while len(frontier.query):
            adjacent = (
                frontier.query[:, None] * len(self.points) + self.links[frontier.point]
            ).astype(np.int32)
            unvisited = np.sort(adjacent[~visited.take(adjacent)])
            query, point = np.divmod(
                unvisited[np.diff(unvisited, prepend=-1) != 0].astype(int),
                len(self.points),
            )
            candidates = voronoi.Pairs(
                query, point, voronoi.distances(queries, query, self.points, point)
            )
            bound = np.minimum(bound, best.radius_holding(self.k, len(queries)))
            best = voronoi.top_k_pairs(
                [best, candidates.where(candidates.distance <= bound[query])], self.k
            )
            frontier = best.where(~visited[best.query, best.point])
            visited[query, point] = True
            self.comparisons += len(query)
        return best


def pack_links(neighbours: np.ndarray) -> pa.Array:
    """Encode each point's neighbour indices as one binary value, keeping only those in the same partition."""
    is_local = (neighbours >= 0) & (neighbours < len(neighbours))
    indices = neighbours[is_local].astype(np.int32)
    offsets = np.cumulative_sum(is_local.sum(axis=1), include_initial=True)
    return from_buffer_and_offsets(
        pa.py_buffer(indices.tobytes()), offsets * indices.itemsize
    )


def unpack_links(packed: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode packed links into a matrix, padding shorter rows with self-loops."""
    data, offsets = to_buffer_and_offsets(packed)
    indices = np.frombuffer(data, np.int32)
    sizes = np.diff(offsets) // indices.itemsize
    links = np.repeat(np.arange(len(sizes))[:, None], sizes.max(), axis=1)
    links[np.arange(sizes.max()) < sizes[:, None]] = indices
    return links
