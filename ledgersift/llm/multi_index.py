"""Approximate nearest neighbour search with an inverted multi-index (Babenko and Lempitsky, 2012).

The two halves of a vector are quantised separately, and each pair of centroids defines a cell. A query visits
cells in order of summed distance, using a heap, until it has enough candidates, which are then reranked by
exact distance. The number of candidates is calibrated against a brute-force search.

Entries are partitioned into size-bounded shards of consecutive cells, with large cells split across shards.
Each query is routed only to the shards that contain its cells and is streamed, so entries are shuffled once.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersift.functions.columns import derive, named, union_all
from ledgersift.llm.rows import add_columns
from ledgersift.llm.sampling import bounded_sample
from ledgersift.llm.shards import MAX_COMPONENTS, QueryHandler, cogroup_by_shard
from ledgersift.llm.words import offsets, run_starts
from ledgersift.operators.arrow import to_matrix
from ledgersift.session import parallelism
from ledgersift.sources.scratch import materialise

RESULT_SCHEMA = "query_id bigint, vec_id bigint, score double"
ENTRIES_PER_CELL = 8
MOST_CENTROIDS = 1_024
KMEANS_ROUNDS = 12
MIN_ENTRIES = 1_000
# The heap holds square tiles of centroid pairs. Each sorted run of cells expands at most TILES_PER_RUN new tiles.
TILE_SIDE, TILES_PER_RUN = 16, 256


@dataclass(frozen=True)
class Codebooks:
    first: np.ndarray
    second: np.ndarray

    @property
    def dimension(self) -> int:
        return self.first.shape[1] + self.second.shape[1]

    def distances(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the squared distances from each half of the vectors to that half's centroids."""
        first, second = np.hsplit(vectors, [self.first.shape[1]])
        return _squared_distances(first, self.first), _squared_distances(
            second, self.second
        )

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        first, second = self.distances(vectors)
        return (first.argmin(axis=1) * len(self.second) + second.argmin(axis=1)).astype(
            np.int32
        )

    def traverse(self, vector: np.ndarray) -> Iterator[np.ndarray]:
        """Yield all cell ids, nearest first, in sorted runs of increasing size.

        With both halves' centroids sorted by distance, a tile's corner is its nearest pair. A cell from a popped
        tile can therefore be emitted once it is nearer than the corner of the next tile in the heap.
        """
        half_distances = [half[0] for half in self.distances(vector[None])]
        rows, columns = (np.argsort(half, kind="stable") for half in half_distances)
        first, second = map(np.sort, half_distances)
        row_offsets, column_offsets = np.divmod(np.arange(TILE_SIDE**2), TILE_SIDE)
        heap, n_tiles, pending = (
            [(first[0] + second[0], 0, 0)],
            1,
            np.empty((2, 0), np.int64),
        )
        while heap:
            corners = np.array(
                [_pop_tile(heap, first, second) for _ in range(n_tiles) if heap]
            )
            i = (corners[:, :1] + row_offsets).ravel()
            j = (corners[:, 1:] + column_offsets).ravel()
            in_bounds = (i < len(rows)) & (j < len(columns))
            i, j = pending = np.hstack([pending, [i[in_bounds], j[in_bounds]]])
            dists = first[i] + second[j]
            is_ready = dists < heap[0][0] if heap else np.ones(len(dists), bool)
            yield (rows[i[is_ready]] * len(columns) + columns[j[is_ready]])[
                np.argsort(dists[is_ready], kind="stable")
            ]
            n_tiles, pending = min(2 * n_tiles, TILES_PER_RUN), pending[:, ~is_ready]


@dataclass(frozen=True)
class MultiIndex:
    """``entries`` is a materialised table of ``vec_id``, ``embedding`` and ``cell``; ``sizes`` counts rows per cell."""

    codebooks: Codebooks
    entries: DataFrame
    sizes: np.ndarray


class SearchDepth(NamedTuple):
    """The number of candidates to rerank per query, and the resulting recall on the probe queries."""

    entries: int
    recall: float


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` for valid rows, deduplicated by id.

    Drops rows with a null id, and vectors that are null, all zero, or contain a null or non-finite value.
    For duplicate ids, the lexicographically smallest vector is kept.
    """
    vectors = df.select(
        *named(vec_id="BIGINT(vec_id)", embedding="CAST(embedding AS ARRAY<DOUBLE>)")
    )
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < DOUBLE('Infinity'))"
    valid_df = vectors.where(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    )
    return valid_df.groupBy("vec_id").agg(*named(embedding="min(embedding)"))


def find_nearest_neighbours(
    df: DataFrame, queries: DataFrame, k: int = 10, recall: float = 0.95
) -> DataFrame:
    """Index ``df`` and run ``search`` at the depth estimated to achieve the target ``recall``.

    Vectors of different dimensions are not comparable, so a separate index is built for each query dimension.
    """
    vectors = filter_valid_vectors(df)
    valid_queries = materialise(filter_valid_vectors(queries), "queries")
    results = []
    for (dimension,) in valid_queries.select(
        F.size("embedding")
    ).distinct().collect() or [(0,)]:
        index = build_index(vectors.where(f"size(embedding) = {dimension}"))
        depth = estimate_search_depth(index, k, recall)
        results.append(
            search(
                index,
                valid_queries.where(f"size(embedding) = {dimension}"),
                k,
                depth.entries,
            )
        )
    return union_all(*results)


def build_index(df: DataFrame, sample_rows: int = 32_768, seed: int = 0) -> MultiIndex:
    """Index all valid vectors, which must have the same dimension. Centroids are fitted on at most ``sample_rows``."""
    vectors = materialise(filter_valid_vectors(df), "vectors")
    n_vectors, dimension = _get_count_and_dimension(vectors)
    sample = np.zeros((1, 0))
    if n_vectors:
        limit = min(sample_rows, MAX_COMPONENTS // dimension)
        sample = np.unique(
            to_matrix(bounded_sample(vectors.select("embedding"), limit).toArrow()[0]),
            axis=0,
        )
    n_centroids = min(
        math.isqrt(n_vectors // ENTRIES_PER_CELL) + 1, MOST_CENTROIDS, len(sample)
    )
    codebooks = Codebooks(
        *(
            _kmeans(half, n_centroids, seed)
            for half in np.hsplit(sample, [dimension // 2])
        )
    )

    def quantise(embeddings: pa.Array) -> list[pa.Array]:
        return [pa.array(codebooks.cells(to_matrix(embeddings)))]

    entries = materialise(
        add_columns(vectors, {"cell": "int"}, lambda: quantise, "embedding"), "entries"
    )
    counts = entries.groupBy("cell").count().toArrow()
    sizes = np.zeros(n_centroids**2, np.int64)
    sizes[counts["cell"].to_numpy()] = counts["count"].to_numpy()
    return MultiIndex(codebooks, entries, sizes)


def estimate_search_depth(
    index: MultiIndex, k: int = 10, recall: float = 0.95, n_probes: int = 256
) -> SearchDepth:
    """Estimate the depth needed for ``recall`` from the exact neighbours of ``n_probes`` entries, found in one scan."""
    if index.sizes.sum() <= max(MIN_ENTRIES, k + 1):
        return SearchDepth(max(MIN_ENTRIES, k + 1), 1.0)
    sample = bounded_sample(index.entries, n_probes).toArrow()
    probe_ids = sample["vec_id"].to_numpy()
    vectors = to_matrix(sample["embedding"])

    def scan_top_k(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = np.full((len(vectors), k), np.inf)
        cells = np.zeros((len(vectors), k), np.int32)
        for batch in batches:
            distances = _squared_distances(vectors, to_matrix(batch["embedding"]))
            distances[probe_ids[:, None] == batch["vec_id"].to_numpy()] = np.inf
            scores = np.hstack([scores, distances])
            cells = np.hstack(
                [cells, np.broadcast_to(batch["cell"].to_numpy(), distances.shape)]
            )
            top_k = np.argpartition(scores, k - 1)[:, :k]
            scores = np.take_along_axis(scores, top_k, 1)
            cells = np.take_along_axis(cells, top_k, 1)
        probe = np.arange(len(vectors)).repeat(k)
        yield pa.record_batch(
            {"probe": probe, "cell": cells.ravel(), "score": scores.ravel()}
        )

    candidates = index.entries.mapInArrow(
        scan_top_k, "probe bigint, cell int, score double"
    )
    ranked = derive(
        candidates, rank="row_number() OVER (PARTITION BY probe ORDER BY score, cell)"
    )
    depths = []
    for probe, cells in (
        ranked.where(f"rank <= {k}")
        .groupBy("probe")
        .agg(F.collect_list("cell"))
        .collect()
    ):
        cell_distances = np.add.outer(
            *(half[0] for half in index.codebooks.distances(vectors[[probe]]))
        ).ravel()
        depths += [
            int(index.sizes[cell_distances < cell_distances[cell]].sum()) + 1
            for cell in cells
        ]
    n_candidates = max(
        int(np.quantile(depths, recall, method="higher")), MIN_ENTRIES, k + 1
    )
    return SearchDepth(n_candidates, float(np.mean(np.array(depths) <= n_candidates)))


def search(
    index: MultiIndex,
    queries: DataFrame,
    k: int,
    reach: int,
    group_rows: int | None = None,
) -> DataFrame:
    """Return the approximate top ``k`` for each valid query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Each query scans whole cells until it has at least ``reach`` candidates. The score is the Euclidean distance,
    ties are broken by ascending id, and the entry with the query's own id is excluded. An empty index returns no
    rows. ``group_rows`` bounds the entries held by one task. Raises ``ValueError`` on a dimension mismatch.
    """
    spark = queries.sparkSession
    codebooks = index.codebooks
    sizes = index.sizes
    group_rows = group_rows or MAX_COMPONENTS // max(codebooks.dimension, 1)
    shard_rows = min(group_rows, int(sizes.sum()) // parallelism(spark) + 1)
    cell_offsets = offsets(sizes)
    queries = materialise(
        filter_valid_vectors(queries).where(F.lit(bool(sizes.any()))), "queries"
    )
    n_queries, dimension = _get_count_and_dimension(queries)
    if n_queries and dimension != codebooks.dimension:
        raise ValueError(
            f"the queries have {dimension} components, but the index has {codebooks.dimension}"
        )
    broadcast_sizes = spark.sparkContext.broadcast(sizes)

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = broadcast_sizes.value
        starts = offsets(broadcast_sizes.value)
        for batch in batches:
            for row, vector in enumerate(to_matrix(batch["embedding"])):
                cells = _nearest_cells(
                    codebooks.traverse(vector), counts, max(reach, k + 1)
                )
                shards, cell_lists = _group_cells_by_shard(cells, starts, shard_rows)
                yield batch.take([row] * len(shards)).append_column(
                    "shard", shards
                ).append_column("cells", cell_lists)

    # Repartition so that each task routes queries covering at most about 100 million candidates in total.
    routed_queries = queries.repartition(
        max(n_queries * reach // 10**8, parallelism(spark)), "vec_id"
    ).mapInArrow(
        route_queries,
        "vec_id bigint, embedding array<double>, shard bigint, cells array<int>",
    )
    layout = spark.createDataFrame(
        pa.table(
            {"cell": np.arange(len(sizes)), "before": cell_offsets[:-1], "size": sizes}
        )
    )
    sharded = index.entries.join(F.broadcast(layout), "cell").select(
        *index.entries.columns,
        *named(shard=f"(before + pmod(xxhash64(vec_id), size)) DIV {shard_rows}"),
    )
    candidates = cogroup_by_shard(
        sharded,
        routed_queries,
        -(-int(cell_offsets[-1]) // shard_rows),
        partial(_make_reranker, k=k),
        RESULT_SCHEMA,
    )
    ranked = derive(
        candidates,
        rank="row_number() OVER (PARTITION BY query_id ORDER BY score, vec_id)",
    )
    return ranked.where(f"rank <= {k}").select("query_id", "rank", "vec_id", "score")


def _get_count_and_dimension(vectors: DataFrame) -> tuple[int, int]:
    n_vectors, min_dim, max_dim = vectors.selectExpr(
        "count(*)", "min(size(embedding))", "max(size(embedding))"
    ).first()
    if min_dim != max_dim:
        raise ValueError(f"the vectors have from {min_dim} to {max_dim} components")
    return n_vectors, max_dim or 0


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    mean = centres.mean(axis=0)
    points, centres = points - mean, centres - mean
    distances = points @ (-2 * centres.T)
    distances += np.square(points).sum(axis=1)[:, None]
    distances += np.square(centres).sum(axis=1)
    return distances


def _kmeans(points: np.ndarray, n_clusters: int, seed: int) -> np.ndarray:
    centroids = points[
        np.random.default_rng(seed).choice(len(points), n_clusters, replace=False)
    ]
    batches = np.array_split(points, len(points) * n_clusters // MAX_COMPONENTS + 1)
    for _ in range(KMEANS_ROUNDS):
        labels = np.concatenate(
            [_squared_distances(batch, centroids).argmin(axis=1) for batch in batches]
        )
        sums = np.zeros_like(centroids)
        cluster_sizes = np.bincount(labels, minlength=n_clusters)[:, None]
        np.add.at(sums, labels, points)
        centroids = np.where(
            cluster_sizes > 0, sums / np.maximum(cluster_sizes, 1), centroids
        )
    return centroids


def _pop_tile(
    heap: list[tuple[float, int, int]], first: np.ndarray, second: np.ndarray
) -> tuple[int, int]:
    """Pop the nearest tile, push its successors and return its corner. The heap holds only the search frontier."""
    _, i, j = heapq.heappop(heap)
    if j == 0 and i + TILE_SIDE < len(first):
        heapq.heappush(heap, (first[i + TILE_SIDE] + second[0], i + TILE_SIDE, 0))
    if j + TILE_SIDE < len(second):
        heapq.heappush(heap, (first[i] + second[j + TILE_SIDE], i, j + TILE_SIDE))
    return i, j


def _nearest_cells(
    runs: Iterator[np.ndarray], sizes: np.ndarray, n_required: int
) -> np.ndarray:
    """Return the nearest non-empty cells that together contain ``n_required`` entries, sorted by cell id."""
    cells = []
    for run in runs:
        run = run[sizes[run] > 0]
        cell_offsets = offsets(sizes[run])
        cells.append(run[cell_offsets[:-1] < n_required])
        if (n_required := n_required - cell_offsets[-1]) <= 0:
            break
    return np.sort(np.concatenate(cells).astype(np.int32))


def _concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the half-open integer ranges ``[start, end)`` into one array."""
    range_offsets = offsets(ends - starts)
    return np.repeat(starts - range_offsets[:-1], ends - starts) + np.arange(
        range_offsets[-1]
    )


def _group_cells_by_shard(
    cells: np.ndarray, starts: np.ndarray, shard_rows: int
) -> tuple[pa.Array, pa.Array]:
    """Return the shards that cover ``cells`` and the cells in each shard. ``cells`` must be in ascending order."""
    first = starts[cells] // shard_rows
    end = (starts[cells + 1] - 1) // shard_rows + 1
    shards = _concat_ranges(first, end)
    group_starts = np.flatnonzero(run_starts(shards))
    return pa.array(shards[group_starts]), pa.ListArray.from_arrays(
        np.append(group_starts, len(shards)), cells.repeat(end - first)
    )


def _make_reranker(entries: pa.Table, k: int) -> QueryHandler:
    entries = entries.sort_by("cell")
    ids = entries["vec_id"].to_numpy()
    cells = entries["cell"].to_numpy()
    vectors = to_matrix(entries["embedding"])

    def rerank(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        results = []
        queries = zip(
            batch["vec_id"].to_numpy(), to_matrix(batch["embedding"]), batch["cells"]
        )
        for query_id, query, query_cells in queries:
            query_cells = query_cells.values.to_numpy()
            rows = _concat_ranges(
                np.searchsorted(cells, query_cells),
                np.searchsorted(cells, query_cells, "right"),
            )
            rows = rows[ids[rows] != query_id]
            diffs = vectors[rows]
            diffs -= query
            scores = np.sqrt(np.square(diffs, out=diffs).sum(axis=1))
            candidates = np.flatnonzero(
                scores <= (np.partition(scores, k)[k] if len(scores) > k else np.inf)
            )
            top_k = candidates[
                np.lexsort([ids[rows[candidates]], scores[candidates]])[:k]
            ]
            results.append(
                (np.full(len(top_k), query_id), ids[rows[top_k]], scores[top_k])
            )
        yield pa.record_batch(
            dict(
                zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*results)))
            )
        )

    return rerank
