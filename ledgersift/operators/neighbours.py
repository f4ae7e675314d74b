"""A distributed k-nearest-neighbour join, exact or approximate, without comparing all pairs.

A pivot tree fitted on a sample partitions the space into regions of bounded size. Each query first
searches its home region, which gives an upper bound on the distance to its k-th neighbour. It then probes
only the regions whose boundary lies within ``radius_factor`` times that bound. A factor of 1 is exact; a
smaller one skips regions that the search ball barely overlaps. For approximate search on large inputs,
``descent`` is cheaper for a self-join of all indexed points, and ``graph_walk`` for new points.

A query may probe dozens of regions. Queries sent to the same region are shuffled as one compressed payload
(the ``party`` column). The candidate points are also shuffled as compressed payloads (the ``pack`` column).

Results are stored in *blocks* of a few thousand nearby queries. These share most of their neighbours,
so a neighbour's id is stored, and its metrics are fetched, about once per block.

Inputs have the columns ``id`` (string, unique) and ``vector``. Distance is Euclidean; ties go to the
smaller id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, PandasCogroupedOps, SparkSession
from pyspark.sql import functions as F

from ledgersift.config import Tuning
from ledgersift.functions.columns import derive, named
from ledgersift.operators import voronoi
from ledgersift.operators.arrow import (
    rebatch,
    compress,
    decompress,
    dictionary_decode_matrix,
    strings_to_bytes,
    pack,
    single,
    dictionary_encode_matrix,
    to_lists,
    to_matrix,
    from_buffer_and_offsets,
    bytes_to_strings,
)
from ledgersift.operators.lookup import fits_broadcast, lookup, prefilter_by_keys
from ledgersift.operators.slices import SLICE_COLUMN, SliceBoundaries, over
from ledgersift.session import parallelism
from ledgersift.sources.scratch import (
    ZSTD_OPTIONS,
    PLAIN_ENCODING_OPTIONS,
    materialise_with_cleanup,
    materialise,
    get_pass_count,
)

EXACT_RADIUS_FACTOR = 1.0
APPROX_RADIUS_FACTOR = 0.4

# Regions grow in size rather than exceed this count, which bounds the broadcast pivot tree. Regions too large
# for one task are searched in shards.
MAX_REGIONS = 250_000
FAN_OUT = 256
MAX_DEPTH = 7
# A region is split again if it exceeds the target size by this factor.
OVERSIZE_FACTOR = 4
# A region's queries are sliced once they exceed its target point count by this factor.
QUERIES_PER_POINT = 6
# This many packed query slices take the space of one unpacked slice.
PACKED_QUERY_SLICES = 4
# Maximum number of regions worth listing in an IN filter on the materialised points.
REGION_COUNT_THRESHOLD = 10_000
# Above this many duplicates of one point, it pays to drop those that can never be selected as a neighbour.
DUPLICATE_THRESHOLD = 128
BLOCK_ROWS = 4_096

ROOT = 0
_NEIGHBOURS_SCHEMA = (
    "id string, neighbours array<struct<distance: double, id: string>>, block bigint"
)
_EMPTY_NEIGHBOURS = pa.schema(
    {
        "id": pa.string(),
        "neighbours": pa.list_(
            pa.struct({"distance": pa.float64(), "id": pa.string()})
        ),
        "block": pa.int64(),
    }
).empty_table()
_EMPTY_POINTS = pa.schema({"id": pa.string()}).empty_table()
_POINT_WRITE_OPTIONS = ZSTD_OPTIONS | PLAIN_ENCODING_OPTIONS
# Size the dictionary to fit all ids in a row group, so that each neighbour is stored as a small integer.
NEIGHBOUR_WRITE_OPTIONS = _POINT_WRITE_OPTIONS | {
    "parquet.enable.dictionary#neighbours.list.element.id": "true",
    "parquet.dictionary.page.size": str(16 << 20),
    "parquet.block.size": str(64 << 20),
}

# Maps each internal node to its pivots. Any other node is a leaf, i.e. a region.
PivotTree = dict[int, np.ndarray]


@dataclass(frozen=True)
class PivotSearch:
    """Per-task search for ``k`` neighbours in all cells and regions within ``reach`` times a query's radius."""

    k: int
    reach: float

    def nearest(
        self, queries: np.ndarray, radius: np.ndarray, points: pa.Table
    ) -> voronoi.Pairs:
        """Find the nearest neighbours among one shard's points, which must be sorted by id."""
        return voronoi.nearest(
            queries, radius, to_matrix(points["point"]), self.k, self.reach
        )

    def regions(
        self, tree: PivotTree, queries: np.ndarray, radius: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each region with the indices of the queries that should probe it."""
        return _traverse_tree(tree, queries, self.reach * radius)


@dataclass(frozen=True)
class NeighbourIndex:
    """A pivot tree, its materialised candidate points (``id``, ``region``, ``point``), and the input row count."""

    tree: PivotTree
    points: DataFrame
    size: int

    @classmethod
    def build(cls, vectors: DataFrame, k: int) -> tuple[NeighbourIndex, DataFrame]:
        """Index ``vectors`` for searches of up to ``k`` neighbours. The input is scanned several times.

        Also returns all vectors as materialised points, including any duplicates dropped from the index.
        """
        size = vectors.count()
        tree = _fit_tree(vectors, size)
        all_points = points = _materialise_points(vectors, tree)
        # Pivots cannot separate duplicate points, but only the first k + 1 by id can ever be selected.
        if (
            not all_points.groupBy(F.xxhash64("point"))
            .count()
            .where(f"count > {DUPLICATE_THRESHOLD}")
            .isEmpty()
        ):
            ranked = derive(all_points, copy=f"row_number() {over(['point'], ['id'])}")
            points = materialise(
                ranked.where(f"copy <= {k + 1}").drop("copy"),
                "points",
                _POINT_WRITE_OPTIONS,
            )
        return cls(tree, points, size), all_points

    @classmethod
    def self_join(
        cls, vectors: DataFrame, k: int, radius_factor: float
    ) -> tuple[NeighbourIndex, DataFrame]:
        """Index ``vectors`` and find each vector's ``k`` nearest neighbours, excluding itself."""
        index, all_points = cls.build(vectors, k)
        return index, index.others_near(all_points, k, radius_factor)

    def others_near(self, points: DataFrame, k: int, radius_factor: float) -> DataFrame:
        """Find the ``k`` nearest neighbours of each point returned by ``build``, excluding the point itself.

        The materialised result has ``id``, ``block``, the sorted array ``neighbours``, and their enclosing ``radius``.
        """
        return materialise_with_cleanup(
            points.sparkSession,
            "neighbours",
            lambda: self._search(points, k, radius_factor, indexed=True),
            NEIGHBOUR_WRITE_OPTIONS,
        )

    def neighbours_of(
        self, vectors: DataFrame, k: int, radius_factor: float
    ) -> DataFrame:
        """Like ``others_near``, but for vectors outside the index. Only the probed regions are read."""

        def search() -> DataFrame:
            return self._search(
                _materialise_points(vectors, self.tree), k, radius_factor, indexed=False
            )

        return materialise_with_cleanup(
            vectors.sparkSession, "neighbours", search, NEIGHBOUR_WRITE_OPTIONS
        )

    def method(self, k: int, radius_factor: float) -> PivotSearch:
        return PivotSearch(k, radius_factor)

    def _search(
        self, queries: DataFrame, k: int, radius_factor: float, indexed: bool
    ) -> DataFrame:
        """Run the kNN search. ``indexed`` queries match themselves, so they request one extra neighbour per region."""
        strategy = self.method(k + indexed, radius_factor)
        prune_regions = not indexed
        shards = self.shards
        broadcast_tree = queries.sparkSession.sparkContext.broadcast(self.tree)

        def search_home_region(
            query_table: pa.Table, packed_points: pa.Table
        ) -> pa.Table:
            points = (
                _unpack_points(packed_points)
                if query_table.num_rows and packed_points.num_rows
                else _EMPTY_POINTS
            )
            matches, radius = _search_region(
                query_table, np.full(query_table.num_rows, np.inf), points, strategy
            )
            regions = _regions_to_probe(
                broadcast_tree.value, query_table, radius, strategy, with_own=shards > 1
            )
            probe_vectors = pc.if_else(
                pc.greater(pc.list_value_length(regions), 0), query_table["point"], None
            )
            routing_columns = {
                "home": query_table["region"],
                "point": probe_vectors,
                "radius": radius,
                "regions": regions,
            }
            block = (
                voronoi.cluster_points(to_matrix(query_table["point"]), BLOCK_ROWS)
                if query_table.num_rows
                else np.empty(0, np.int64)
            )
            return pa.table(
                {
                    **matches,
                    "block": block,
                    SLICE_COLUMN: query_table[SLICE_COLUMN],
                    **routing_columns,
                }
            ).sort_by("block")

        def merge_block(block: pa.Table) -> pa.Table:
            return _merge_nearest_neighbours(block, k, without_self=indexed)

        home_schema = f"{_NEIGHBOURS_SCHEMA}, {SLICE_COLUMN} bigint, home bigint, point binary, radius double, regions array<bigint>"
        home_results = self._meet(
            derive(queries, shard=self.own_shard), prune_regions
        ).applyInArrow(search_home_region, home_schema)
        home_results = materialise(
            derive(home_results, block=f"xxhash64({SLICE_COLUMN}, block)").drop(
                SLICE_COLUMN
            ),
            "near",
            NEIGHBOUR_WRITE_OPTIONS,
        )
        probe_results = self._search_abroad(home_results, strategy)
        candidates = home_results.select(probe_results.columns).union(probe_results)
        return derive(
            candidates.groupBy("block").applyInArrow(merge_block, _NEIGHBOURS_SCHEMA),
            radius="array_max(neighbours.distance)",
        )

    def _search_abroad(
        self, home_results: DataFrame, strategy: PivotSearch
    ) -> DataFrame:
        """Probe the remaining shards of each materialised query's ``regions`` for any matches within its ``radius``."""
        spark = home_results.sparkSession
        shards = self.shards
        query_batch_size = QUERIES_PER_POINT * (
            _target_region_rows(spark, self.size) // shards
        )

        def probe_shard(packed_queries: pa.Table, packed_points: pa.Table) -> pa.Table:
            results = [_EMPTY_NEIGHBOURS]
            if packed_queries.num_rows and packed_points.num_rows:
                points = _unpack_points(packed_points)
                for _, batch_rows in voronoi.members(
                    np.cumsum(packed_queries["size"].to_numpy()) // query_batch_size
                ):
                    queries = pa.concat_tables(
                        map(
                            _unpack_queries,
                            packed_queries["party"].take(batch_rows).to_pylist(),
                        )
                    )
                    queries = queries.filter(
                        pc.not_equal(queries["searched"], packed_queries["shard"][0])
                    )
                    matches, _ = _search_region(
                        queries, queries["radius"].to_numpy(), points, strategy
                    )
                    has_matches = pc.greater(
                        pc.list_value_length(matches["neighbours"]), 0
                    )
                    results.append(
                        pa.table(
                            {**matches, "block": queries["block"]},
                            _EMPTY_NEIGHBOURS.schema,
                        ).filter(has_matches)
                    )
            return pa.concat_tables(results)

        probes_by_region = home_results.selectExpr(
            "explode(regions) AS region"
        ).groupBy("region")
        slice_counts = probes_by_region.agg(
            *named(slices=f"ceil(count(*) / {PACKED_QUERY_SLICES * query_batch_size})")
        ).toArrow()
        slice_counts_df = F.broadcast(spark.createDataFrame(slice_counts))
        num_groups = sum(slice_counts["slices"].to_pylist())
        probe_queries = derive(
            home_results.where("size(regions) > 0").drop("neighbours"),
            shard=self.own_shard,
        )
        query_payloads = derive(
            probe_queries.mapInArrow(
                _pack_queries, "region bigint, size bigint, party binary"
            ).join(slice_counts_df, "region"),
            **{
                "shard": f"explode(sequence(0, {shards - 1}))",
                SLICE_COLUMN: "pmod(xxhash64(party), slices)",
            },
        )
        candidates = self._candidates(slice_counts["region"].to_pylist()).join(
            slice_counts_df, "region"
        )
        candidates = derive(
            candidates, **{SLICE_COLUMN: "explode(sequence(0L, slices - 1))"}
        )
        num_partitions = max(
            min(num_groups, 8 * parallelism(spark)), num_groups // 4, 1
        )
        partition_keys = ["region", "shard", SLICE_COLUMN]
        grouped_queries, grouped_candidates = (
            side.toDF(*side.columns)
            .repartition(num_partitions, *partition_keys)
            .groupBy(partition_keys)
            for side in (query_payloads, candidates)
        )
        return grouped_queries.cogroup(grouped_candidates).applyInArrow(
            probe_shard, _NEIGHBOURS_SCHEMA
        )

    @property
    def shards(self) -> int:
        spark = self.points.sparkSession
        return math.ceil(
            _target_region_rows(spark, self.size) / Tuning.MAX_REGION_ROWS.of(spark)
        )

    @property
    def parts(self) -> int:
        """The approximate total number of shards across all regions."""
        return max(
            self.size
            * self.shards
            // _target_region_rows(self.points.sparkSession, self.size),
            1,
        )

    @property
    def waves(self) -> int:
        """The number of passes used for a step over all points. It does not affect results."""
        return get_pass_count(self.points.sparkSession, self.size)

    @property
    def own_shard(self) -> str:
        return f"pmod(hash(id), {self.shards})"

    def _meet(self, queries: DataFrame, prune_regions: bool) -> PandasCogroupedOps:
        """Cogroup each region shard with its queries, splitting oversized query groups into slices."""
        spark, probed_regions = queries.sparkSession, None
        if prune_regions:
            probed_regions = [
                row.region
                for row in queries.select("region")
                .distinct()
                .take(REGION_COUNT_THRESHOLD + 1)
            ]
        candidates = self._candidates(probed_regions)

        shard_rows = _target_region_rows(spark, self.size) // self.shards
        boundaries = SliceBoundaries.measure(
            queries, ["region", "shard"], ["id"], QUERIES_PER_POINT * shard_rows
        )
        num_groups = max(self.size // shard_rows, 1)
        num_partitions = max(
            min(num_groups, 4 * parallelism(spark)),
            num_groups // 4,
            boundaries.most + 1,
        )
        grouped_queries, grouped_candidates = (
            side.repartition(num_partitions, *boundaries.partition).groupBy(
                boundaries.partition
            )
            for side in (
                boundaries.assign(queries),
                boundaries.to_every_slice(candidates.toDF(*candidates.columns)),
            )
        )
        return grouped_queries.cogroup(grouped_candidates)

    def _candidates(self, probed_regions: list[int] | None) -> DataFrame:
        """Return the packed points of each shard, filtered to ``probed_regions`` if that list is given and short."""
        candidates = derive(self.points, shard=self.own_shard)
        if probed_regions is not None and len(probed_regions) <= REGION_COUNT_THRESHOLD:
            candidates = candidates.where(
                f"region IN ({', '.join(map(str, probed_regions)) or 'NULL'})"
            )
        return candidates.mapInArrow(
            _pack_points, "region bigint, shard int, pack binary"
        )


def join_neighbour_metrics(neighbours: DataFrame, metrics: DataFrame) -> DataFrame:
    """Return one row per point and neighbour: the point's ``id``, their ``distance``, and the neighbour's ``metrics``.

    ``metrics`` is a materialised table with one row per ``id``. A point without neighbours gets one row of nulls.
    The output is never shuffled and each point's rows stay together, so an aggregate by ``id`` reduces them locally.
    """
    metric_values = metrics.drop("id")
    metric_columns = metric_values.columns
    if fits_broadcast(metrics):
        edges = neighbours.selectExpr(
            "id", "inline_outer(neighbours) AS (distance, neighbour)"
        )
        broadcast_metrics = F.broadcast(metrics.withColumnRenamed("id", "neighbour"))
        return edges.join(broadcast_metrics, "neighbour", "left").drop("neighbour")

    def attach_metrics(block: pa.Table, block_metrics: pa.Table) -> pa.Table:
        tables = []
        for payload in block["bundle"].to_pylist():
            *id_buffers, query_indices, neighbour_indices, distances = decompress(
                payload
            )
            query_ids = bytes_to_strings(*id_buffers[:2])
            neighbour_ids = bytes_to_strings(*id_buffers[2:])
            neighbour_metrics = block_metrics.select(metric_columns).take(
                pc.index_in(neighbour_ids, block_metrics["id"]).take(neighbour_indices)
            )
            entries = pa.StructArray.from_arrays(
                [distances, *map(single, neighbour_metrics.columns)],
                ["distance", *metric_columns],
            )
            tables.append(
                pa.table(
                    {
                        "id": query_ids,
                        "neighbours": to_lists(
                            query_indices, np.arange(len(query_ids)), entries
                        ),
                    }
                )
            )
        return pa.concat_tables(tables)

    lookup_keys = materialise(
        neighbours.selectExpr("block", "explode(neighbours.id) AS id").distinct(),
        "wanted",
        ZSTD_OPTIONS,
    )
    matched_metrics = lookup(
        lookup_keys, prefilter_by_keys(metrics, lookup_keys, ["id"]), ["id"], ["block"]
    )
    entry_schema = metric_values.selectExpr("0D AS distance", "*").schema.simpleString()
    packed_neighbours = neighbours.select("block", "id", "neighbours").mapInArrow(
        _pack_neighbour_lists, "block bigint, bundle binary"
    )
    blocks = packed_neighbours.groupBy("block").cogroup(
        matched_metrics.groupBy("block")
    )
    enriched = blocks.applyInArrow(
        attach_metrics, f"id string, neighbours array<{entry_schema}>"
    )
    return enriched.selectExpr("id", "inline_outer(neighbours)")


def nearest_regions(
    tree: PivotTree, vectors: np.ndarray, margin: np.ndarray, max_regions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return (row, region) arrays of the nearest ``max_regions`` within each vector's margin, including its own."""
    leaves = []
    stack = [(ROOT, np.arange(len(vectors)), np.full(len(vectors), -np.inf))]
    while stack:
        node, rows, lower_bounds = stack.pop()
        if node not in tree:
            leaves.append((rows, np.full(len(rows), node), lower_bounds))
            continue
        for chunk in voronoi.blocks(len(rows), FAN_OUT):
            border_distances = voronoi.border_distances(
                vectors[rows[chunk]], tree[node]
            )
            pivots = np.argpartition(
                border_distances, min(max_regions, border_distances.shape[1]) - 1
            )[:, :max_regions]
            child_bounds = np.maximum(
                np.take_along_axis(border_distances, pivots, axis=1),
                lower_bounds[chunk, None],
            )
            row_indices, column_indices = np.nonzero(
                child_bounds <= margin[rows[chunk], None]
            )
            for pivot, members in voronoi.members(pivots[row_indices, column_indices]):
                stack.append(
                    (
                        _child_node_id(node, pivot),
                        rows[chunk][row_indices[members]],
                        child_bounds[row_indices[members], column_indices[members]],
                    )
                )
    rows, regions, lower_bounds = map(np.concatenate, zip(*leaves))
    order = np.lexsort((lower_bounds, rows))
    order = order[
        np.arange(len(rows)) - np.searchsorted(rows[order], rows[order]) < max_regions
    ]
    return rows[order], regions[order]


def _pack_neighbour_lists(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compress each batch's neighbour lists into one payload per block, dictionary-encoding the neighbour ids."""
    for batch in batches:
        blocks, payloads = voronoi.members(batch["block"].to_numpy()), []
        for _, rows in blocks:
            neighbour_lists = batch["neighbours"].take(rows)
            distances, ids = neighbour_lists.flatten().flatten()
            encoded_ids = ids.dictionary_encode()
            edge_arrays = (
                array.to_numpy()
                for array in (
                    pc.list_parent_indices(neighbour_lists),
                    encoded_ids.indices,
                    distances,
                )
            )
            payloads.append(
                compress(
                    *strings_to_bytes(batch["id"].take(rows)),
                    *strings_to_bytes(encoded_ids.dictionary),
                    *edge_arrays,
                )
            )
        if blocks:
            yield pa.record_batch(
                {"block": [block for block, _ in blocks], "bundle": payloads}
            )


def _pack_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress each batch's queries into one payload per target region, dictionary-encoding the coordinates."""
    for batch in filter(len, batches):
        points = to_matrix(batch["point"])
        query_indices = pc.list_parent_indices(batch["regions"]).to_numpy()
        radius, block, home_region, shard = (
            batch[name].to_numpy() for name in ("radius", "block", "home", "shard")
        )
        for region, probe_indices in voronoi.members(
            batch["regions"].flatten().to_numpy()
        ):
            rows = query_indices[probe_indices]
            metadata = (
                radius[rows],
                block[rows],
                np.where(home_region[rows] == region, shard[rows], -1),
            )
            payload = compress(
                *strings_to_bytes(batch["id"].take(rows)),
                *dictionary_encode_matrix(points[rows]),
                *metadata,
            )
            yield pa.record_batch(
                {"region": [region], "size": [len(rows)], "party": [payload]}
            )


def _unpack_queries(party: bytes) -> pa.Table:
    """Decode a query payload. ``searched`` is the shard of this region that a query has already searched, or -1."""
    *id_buffers, values, codes, radius, block, searched_shard = decompress(party)
    points = pack(dictionary_decode_matrix(values, codes))
    return pa.table(
        {
            "id": bytes_to_strings(*id_buffers),
            "point": points,
            "radius": radius,
            "block": block,
            "searched": searched_shard,
        }
    )


def _pack_points(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress each chunk's points, and their ``links`` if present, into one payload per region and shard."""
    for chunk in rebatch(batches):
        shards = chunk["shard"].to_numpy()
        for region, rows in voronoi.members(chunk["region"].to_numpy()):
            for shard, members in voronoi.members(shards[rows]):
                points = chunk.take(rows[members])
                arrays = [
                    *strings_to_bytes(points["id"]),
                    *dictionary_encode_matrix(to_matrix(points["point"])),
                ]
                if "links" in points.column_names:
                    link_bytes, link_lengths = strings_to_bytes(points["links"])
                    arrays += [link_bytes.view(np.int32), link_lengths]
                yield pa.record_batch(
                    {
                        "region": [region],
                        "shard": np.int32([shard]),
                        "pack": [compress(*arrays)],
                    }
                )


def _unpack_points(packed_points: pa.Table) -> pa.Table:
    """Decode one or more point payloads into a single table."""
    tables = []
    for id_bytes, id_lengths, values, codes, *links in map(
        decompress, packed_points["pack"].to_pylist()
    ):
        columns = {
            "id": bytes_to_strings(id_bytes, id_lengths),
            "point": pack(dictionary_decode_matrix(values, codes)),
        }
        if links:
            columns["links"] = from_buffer_and_offsets(
                pa.py_buffer(links[0]),
                np.cumulative_sum(links[1], include_initial=True),
            )
        tables.append(pa.table(columns))
    return pa.concat_tables(tables)


def _target_region_rows(spark: SparkSession, total_rows: int) -> int:
    """Return the target region size. It ignores cluster size, so approximate results are the same on any cluster."""
    balanced_rows = max(10 * math.isqrt(total_rows), Tuning.MIN_REGION_ROWS.of(spark))
    return max(
        min(balanced_rows, Tuning.MAX_REGION_ROWS.of(spark)), total_rows // MAX_REGIONS
    )


def _child_node_id(node: int, pivot: int) -> int:
    return node * FAN_OUT + pivot + 1


def _traverse_tree(
    tree: PivotTree, vectors: np.ndarray, margin: np.ndarray | None = None
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each region with the indices of the vectors inside it or, if given, within ``margin`` of its boundary."""
    stack = [(ROOT, np.arange(len(vectors)))]
    while stack:
        node, rows = stack.pop()
        if node not in tree:
            yield node, rows
            continue
        if margin is None:
            row_indices, pivots = np.arange(len(rows)), voronoi.find_nearest_pivots(
                vectors[rows], tree[node]
            )
        else:
            row_indices, pivots = np.nonzero(
                voronoi.border_distances(vectors[rows], tree[node])
                <= margin[rows, None]
            )
        stack.extend(
            (_child_node_id(node, pivot), rows[row_indices[members]])
            for pivot, members in voronoi.members(pivots)
        )


def _with_regions(vectors: DataFrame, tree: PivotTree) -> DataFrame:
    broadcast_tree = vectors.sparkSession.sparkContext.broadcast(tree)

    def assign_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = to_matrix(batch["vector"])
            regions = np.empty(len(matrix), np.int64)
            for region, rows in _traverse_tree(broadcast_tree.value, matrix):
                regions[rows] = region
            yield pa.record_batch(
                {"id": batch["id"], "region": regions, "point": pack(matrix)}
            )

    return vectors.select("id", "vector").mapInArrow(
        assign_regions, "id string, region bigint, point binary"
    )


def _materialise_points(vectors: DataFrame, tree: PivotTree) -> DataFrame:
    return materialise(_with_regions(vectors, tree), "points", _POINT_WRITE_OPTIONS)


def _fit_tree(vectors: DataFrame, total_rows: int) -> PivotTree:
    """Fit the pivot tree level by level, splitting each node in its own task, until no region is oversized."""
    spark = vectors.sparkSession
    region_rows = _target_region_rows(spark, total_rows)
    stride = max(region_rows // (2 * voronoi.SAMPLES_PER_PIVOT), 1)
    sample = vectors.where(f"pmod(xxhash64(id), {stride}) = 0")

    def split_node(node_sample: pa.Table) -> pa.Table:
        points = np.unique(to_matrix(node_sample["point"]), axis=0)
        sample_weight = node_sample["rows"][0].as_py() / node_sample.num_rows
        pivots = voronoi.fit_pivots(
            points, int(np.clip(len(points) * sample_weight / region_rows, 1, FAN_OUT))
        )
        sizes = (
            np.bincount(
                voronoi.find_nearest_pivots(points, pivots), minlength=len(pivots)
            )
            * sample_weight
        )
        return pa.table(
            {
                "node": node_sample["region"][:1],
                "pivots": [pivots.tobytes()],
                "sizes": [sizes],
            }
        )

    tree: PivotTree = {}
    oversized = {ROOT: float(total_rows)} if total_rows >= 2 * region_rows else {}
    for depth in range(MAX_DEPTH):
        if not oversized:
            break
        nodes = spark.createDataFrame(
            pa.table({"region": list(oversized), "rows": list(oversized.values())})
        )
        subsample_stride = (
            f"ceil(rows / {stride * 2 * FAN_OUT * voronoi.SAMPLES_PER_PIVOT})"
        )
        splits = (
            _with_regions(sample, tree)
            .join(F.broadcast(nodes), "region")
            .where(f"pmod(xxhash64(id, {depth}), {subsample_stride}) = 0")
            .groupBy("region")
            .applyInArrow(split_node, "node bigint, pivots binary, sizes array<double>")
            .where("size(sizes) > 1")
        )
        oversized = {}
        for node, pivots, sizes in splits.collect():
            tree[node] = np.frombuffer(pivots).reshape(len(sizes), -1)
            oversized |= {
                _child_node_id(node, pivot): size
                for pivot, size in enumerate(sizes)
                if size > OVERSIZE_FACTOR * region_rows
            }
    return tree


def _search_region(
    queries: pa.Table, radius: np.ndarray, points: pa.Table, strategy: PivotSearch
) -> tuple[dict[str, pa.Array], np.ndarray]:
    """Return each query's neighbours in one region, and a radius enclosing ``k`` of them (infinity if fewer)."""
    points = points.sort_by("id")
    pairs = voronoi.EMPTY_PAIRS
    if queries.num_rows and points.num_rows:
        pairs = strategy.nearest(to_matrix(queries["point"]), radius, points)
    (query_indices, point_indices, distances), kth_distances = (
        pairs,
        pairs.radius_holding(strategy.k, queries.num_rows),
    )
    entries = pa.StructArray.from_arrays(
        [pa.array(distances), single(points["id"]).take(point_indices)],
        ["distance", "id"],
    )
    return {
        "id": queries["id"],
        "neighbours": to_lists(query_indices, np.arange(queries.num_rows), entries),
    }, kth_distances


def _merge_nearest_neighbours(block: pa.Table, k: int, without_self: bool) -> pa.Table:
    """Merge per-region candidates into the ``k`` nearest neighbours of each query in one block."""
    encoded_ids = single(block["id"]).dictionary_encode()
    neighbour_lists = single(block["neighbours"])
    entries = pa.Table.from_struct_array(neighbour_lists.flatten())
    entries = entries.append_column(
        "query", encoded_ids.indices.take(pc.list_parent_indices(neighbour_lists))
    )
    if without_self:
        entries = entries.filter(
            pc.not_equal(entries["id"], encoded_ids.dictionary.take(entries["query"]))
        )
    entries = entries.sort_by(
        [(name, "ascending") for name in ("query", "distance", "id")]
    )
    query_indices = entries["query"].to_numpy()
    all_query_indices = np.arange(len(encoded_ids.dictionary))
    is_top_k = (
        np.arange(len(query_indices)) - np.searchsorted(query_indices, query_indices)
        < k
    )
    top_k = pa.StructArray.from_arrays(
        map(single, entries.filter(is_top_k).columns[:2]), ["distance", "id"]
    )
    return pa.table(
        {
            "id": encoded_ids.dictionary,
            "neighbours": to_lists(query_indices[is_top_k], all_query_indices, top_k),
            "block": pa.repeat(block["block"][0], len(all_query_indices)),
        }
    )


def _regions_to_probe(
    tree: PivotTree,
    queries: pa.Table,
    radius: np.ndarray,
    strategy: PivotSearch,
    with_own: bool,
) -> pa.ListArray:
    """Return the regions that each query should probe next. All queries must share one home region."""
    pairs = [(np.empty(0, int), np.empty(0, np.int64))]
    for chunk in voronoi.blocks(queries.num_rows, FAN_OUT):
        query_batch = queries[chunk]
        for region, rows in strategy.regions(
            tree, to_matrix(query_batch["point"]), radius[chunk]
        ):
            if with_own or region != query_batch["region"][0].as_py():
                pairs.append((rows + chunk.start, np.full(len(rows), region)))
    query_indices, region = map(np.concatenate, zip(*pairs))
    order = np.argsort(query_indices, kind="stable")
    return to_lists(
        query_indices[order], np.arange(queries.num_rows), pa.array(region[order])
    )
