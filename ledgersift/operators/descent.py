"""Approximate k-nearest-neighbour graph via NN-descent (Dong, Charikar and Li, 2011), at a bounded cost per point.

Pivot search must probe more regions as point density grows, whereas every step here has a fixed budget. A point's
neighbour list is seeded from a few cells in its own region and the nearest other regions. The point is then compared
only with its neighbours' neighbours until the lists converge.

Each task processes one *partition* (a region, or a shard of one). A round is a single shuffle of three message types:
the partition's *own* points, *guests* (remote points with a neighbour in the partition), and *offers* (candidate
neighbours found for its points in other partitions). Each list entry carries its partition id, so no join is needed.

Data sent from one partition to another is batched into a single ``GraphPayload``. Guests are replicated only as they
enter the shuffle, and large inputs are processed in a few waves of partitions, so a round's messages are never all on
disk at once. The last round's output is deleted wave by wave as the final lists are written, to limit peak disk usage.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from ledgersift.functions.columns import derive
from ledgersift.operators import voronoi
from ledgersift.operators.arrow import compress, decompress, single, to_lists, to_matrix
from ledgersift.operators.graph_walk import pack_links
from ledgersift.operators.local_join import NO_NEIGHBOUR, LocalGraph
from ledgersift.operators.lookup import semi_join, prefilter_by_keys
from ledgersift.operators.neighbours import (
    APPROX_RADIUS_FACTOR,
    BLOCK_ROWS,
    NEIGHBOUR_WRITE_OPTIONS,
    NeighbourIndex,
    nearest_regions,
    join_neighbour_metrics,
)
from ledgersift.operators.parcels import GraphPayload
from ledgersift.operators.tiles import (
    PRECOMPRESSED_OPTIONS,
    TILE_SCHEMA,
    extract_metrics,
    lists_to_tiles,
    make_tile,
)
from ledgersift.session import parallelism
from ledgersift.sources.scratch import (
    PASS_COLUMN,
    ScratchFolder,
    materialise,
    create_scratch_folder,
    scratch_scope,
    store_waves,
    rotate_scratch_folders,
)

# Seeding: compare each point with a few cells in its own region and a few in each of the nearest other regions.
CELLS_AT_HOME = 4
CELLS_ABROAD = 2
SEED_REGIONS = 2
# Stop once the local joins of a round update at most this fraction of all neighbour entries.
CONVERGENCE_THRESHOLD = 0.1
MAX_ROUNDS = 12

_OWN, _GUEST, _OFFER = range(3)
_MESSAGE_SCHEMA = "host bigint, role bigint, parcel binary"
# A row holds either a partition's own points and their routing (``visits``), or its offers to another partition.
_ROUND_RESULT_SCHEMA = (
    f"{_MESSAGE_SCHEMA}, visits binary, gained bigint, comparisons bigint"
)
_ROUND_RESULT_TYPE = pa.struct(
    {
        name: pa.binary() if dtype == "binary" else pa.int64()
        for name, dtype in map(str.split, _ROUND_RESULT_SCHEMA.split(","))
    }
)
_GRAPH_SCHEMA = "id string, neighbours array<struct<distance: double, id: string>>, block bigint, home bigint, links binary"


class NeighbourGraph(NamedTuple):
    """Materialised neighbour lists and the number of distance computations per round.

    The lists follow the ``NeighbourIndex.others_near`` format, plus ``region`` and ``links`` for a ``LinkedIndex``.
    """

    lists: DataFrame
    comparisons: list[int]


def build_neighbour_graph(
    index: NeighbourIndex, located_df: DataFrame, k: int
) -> NeighbourGraph:
    """Find ``k`` approximate neighbours (all, if there are fewer) for each point from ``NeighbourIndex.build``.

    Distances are exact. The result is independent of row order and cluster configuration.
    """
    return _write_graph(
        index,
        located_df,
        k,
        create_scratch_folder(located_df.sparkSession, "neighbours"),
    )


def build_standalone_graph(
    spark: SparkSession, make_vectors: Callable[[], DataFrame], k: int
) -> NeighbourGraph:
    """Build the neighbour graph, then drop the index and any scratch tables created by ``make_vectors``."""
    folder = create_scratch_folder(spark, "neighbours")
    with scratch_scope(spark):
        return _write_graph(*NeighbourIndex.build(make_vectors(), k), k, folder)


def build_tiled_graph(
    index: NeighbourIndex, located_df: DataFrame, k: int
) -> DataFrame:
    """Build the neighbour graph as materialised ``tiles``, for callers that need neighbour metrics rather than ids."""
    spark = located_df.sparkSession
    length = min(k, index.size - 1)
    schema = from_arrow_schema(TILE_SCHEMA)
    folder = create_scratch_folder(spark, "tiles")

    def save(waves: Iterator[DataFrame]) -> DataFrame:
        return store_waves(
            (derive(wave_df, tile="host") for wave_df in waves),
            folder,
            **PRECOMPRESSED_OPTIONS,
        )

    tiles_df, _ = _run_nn_descent(
        index, k, lambda partition: partition.tile(length), schema, save
    )
    if (tiles_df.selectExpr("sum(size)").first()[0] or 0) < index.size:
        with scratch_scope(spark):
            backfill_df = _backfill_neighbour_lists(
                index, located_df, extract_metrics(tiles_df), k
            )
            hosts_df = index.points.selectExpr(
                "id", "id AS neighbour", f"{_partition_id_sql(index)} AS host"
            )
            neighbours_sql = "sort_array(collect_list(struct(distance, neighbour, host)) FILTER (WHERE neighbour IS NOT NULL))"
            lists_df = (
                join_neighbour_metrics(backfill_df, hosts_df)
                .groupBy("id")
                .agg(F.expr(neighbours_sql).alias("neighbours"))
            )
            with_host_df = lists_df.join(
                prefilter_by_keys(hosts_df.drop("neighbour"), backfill_df, ["id"]),
                "id",
                "left",
            )
            extra_tiles_df = derive(
                with_host_df.mapInArrow(lists_to_tiles, schema),
                tile="-1 - monotonically_increasing_id()",
            )
            extra_tiles_df.write.mode("append").options(
                **PRECOMPRESSED_OPTIONS
            ).parquet(folder)
    return spark.read.schema(tiles_df.schema).parquet(folder)


def _write_graph(
    index: NeighbourIndex, located_df: DataFrame, k: int, folder: str
) -> NeighbourGraph:
    def prepare_output(merged_df: DataFrame) -> DataFrame:
        complete_df = merged_df.where(f"size(neighbours) = {min(k, index.size - 1)}")
        with_region_df = derive(
            complete_df,
            block="xxhash64(home, block)",
            region=f"home DIV {index.shards}",
        ).drop("home")
        return derive(with_region_df, radius="array_max(neighbours.distance)")

    def save(waves: Iterator[DataFrame]) -> DataFrame:
        return store_waves(
            map(prepare_output, waves), folder, **NEIGHBOUR_WRITE_OPTIONS
        )

    spark, (lists_df, comparisons) = located_df.sparkSession, _run_nn_descent(
        index, k, _PartitionGraph.finish, _GRAPH_SCHEMA, save
    )
    if lists_df.count() < index.size:
        with scratch_scope(spark):
            _backfill_neighbour_lists(index, located_df, lists_df, k).write.mode(
                "append"
            ).options(**NEIGHBOUR_WRITE_OPTIONS).parquet(folder)
    return NeighbourGraph(
        spark.read.schema(lists_df.schema).parquet(folder), comparisons
    )


def _backfill_neighbour_lists(
    index: NeighbourIndex, located_df: DataFrame, complete_df: DataFrame, k: int
) -> DataFrame:
    """Find neighbours for duplicates excluded from the index and for points in areas too sparse to fill a list."""
    missing_df = materialise(
        located_df.select("id").join(complete_df, "id", "left_anti"), "ids"
    )
    return index.others_near(
        materialise(semi_join(located_df, missing_df, ["id"]), "points"),
        k,
        APPROX_RADIUS_FACTOR,
    )


def _partition_id_sql(index: NeighbourIndex) -> str:
    return f"region * {index.shards} + {index.own_shard}"


def _run_nn_descent(
    index: NeighbourIndex,
    k: int,
    finalise: Callable[[_PartitionGraph], pa.Table],
    output_schema: StructType | str,
    save: Callable[[Iterator[DataFrame]], DataFrame],
) -> tuple[DataFrame, list[int]]:
    """Run NN-descent, ``finalise`` each partition and ``save`` by wave. Also return the comparison count per round."""
    spark = index.points.sparkSession
    comparisons = []
    waves = index.waves
    num_tasks = max(min(index.parts, 2 * parallelism(spark)), index.parts // 4)

    def apply_per_partition(
        df: DataFrame,
        wave: int,
        func: Callable[[pa.Table], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        wave_df = df.where(f"pmod(host, {waves}) = {wave}")
        return (
            wave_df.repartition(num_tasks, "host")
            .groupBy("host")
            .applyInArrow(func, schema)
        )

    def initialise_wave(wave: int) -> DataFrame:
        points_df = index.points.selectExpr(
            f"{_partition_id_sql(index)} AS host", "id", "point"
        )
        return apply_per_partition(
            points_df,
            wave,
            lambda table: _PartitionGraph.of_points(table, k).start(tree, num_shards),
            _ROUND_RESULT_SCHEMA,
        )

    def refine_wave(outcomes: DataFrame, wave: int) -> DataFrame:
        input_df = outcomes.where(f"role = {_OWN} OR {PASS_COLUMN} = {wave}")
        messages_df = input_df.mapInArrow(
            partial(_dispatch_messages, k=k, wave=wave, waves=waves), _MESSAGE_SCHEMA
        )
        return apply_per_partition(
            messages_df,
            wave,
            lambda table: _PartitionGraph.of_messages(table, k).refine(),
            _ROUND_RESULT_SCHEMA,
        )

    def finalise_waves(
        outcomes: DataFrame, folder: ScratchFolder
    ) -> Iterator[DataFrame]:
        for wave in range(waves):
            wave_df = outcomes.where(f"{PASS_COLUMN} = {wave}").drop(
                "visits", PASS_COLUMN
            )
            yield apply_per_partition(
                wave_df,
                wave,
                lambda table: finalise(_PartitionGraph.of_messages(table, k)),
                output_schema,
            )
            folder.remove(spark, wave)

    tree = spark.sparkContext.broadcast(index.tree)
    num_shards = index.shards
    with scratch_scope(spark):
        step, folders = initialise_wave, rotate_scratch_folders(spark, "messages")
        for round_folder in folders:
            wave_dfs = (
                derive(step(wave), **{PASS_COLUMN: f"pmod(host, {waves})"})
                for wave in range(waves)
            )
            round_df = store_waves(
                wave_dfs, round_folder, partition=PASS_COLUMN, **PRECOMPRESSED_OPTIONS
            )
            gained, num_comparisons = (
                total or 0
                for total in round_df.selectExpr(
                    "sum(gained)", "sum(comparisons)"
                ).first()
            )
            step, comparisons = partial(refine_wave, round_df), [
                *comparisons,
                num_comparisons,
            ]
            # Shard assignment is random, and each round roughly doubles the number of shards a point has reached.
            has_propagated = len(comparisons) > num_shards.bit_length()
            if (
                has_propagated and gained <= CONVERGENCE_THRESHOLD * k * index.size
            ) or len(comparisons) == MAX_ROUNDS:
                break

        # Rotate once more to delete the second-to-last round's output.
        next(folders)
        return save(finalise_waves(round_df, round_folder)), comparisons


def _dispatch_messages(
    outcomes: Iterator[pa.RecordBatch], k: int, wave: int, waves: int
) -> Iterator[pa.RecordBatch]:
    """Yield the messages for one wave's partitions: pass through own points and offers, and build guest payloads."""
    for outcome in (row for batch in outcomes for row in batch.to_pylist()):
        messages = (
            [(outcome["host"], outcome["role"], outcome["parcel"])]
            if outcome["host"] % waves == wave
            else []
        )
        if outcome["role"] == _OWN:
            outgoing_rows, target_hosts = decompress(outcome["visits"])
            if guest_batches := [
                (host, outgoing_rows[idx])
                for host, idx in voronoi.members(target_hosts)
                if host % waves == wave
            ]:
                own = GraphPayload.from_bytes(outcome["parcel"], k)
                messages += [
                    (host, _GUEST, own.take(rows).to_bytes())
                    for host, rows in guest_batches
                ]
        if messages:
            yield pa.record_batch(
                list(map(pa.array, zip(*messages))), ["host", "role", "parcel"]
            )


class _PartitionGraph:
    """Graph built from one partition's messages. Node order: own points, guests, then points referenced only by id."""

    def __init__(
        self,
        host: int,
        own: Sequence[GraphPayload],
        guests: Sequence[GraphPayload] = (),
        offers: Sequence[GraphPayload] = (),
    ):
        payloads = [*own, *guests, *offers]
        self.host = host
        self.n_own = sum(len(payload.others) for payload in own)
        num_loaded = self.n_own + sum(len(payload.others) for payload in guests)
        all_ids = pa.concat_arrays([payload.ids for payload in payloads])
        offsets = np.cumulative_sum(
            [len(payload.ids) for payload in payloads], include_initial=True
        )
        src_positions = np.concatenate(
            [
                offset + np.arange(len(payload.others))
                for offset, payload in zip(offsets, payloads)
            ]
        )
        sort_keys = pa.table(
            {
                "is_guest": np.arange(num_loaded) >= self.n_own,
                "id": all_ids.take(src_positions[:num_loaded]),
            }
        )
        order = pc.sort_indices(
            sort_keys, [("is_guest", "ascending"), ("id", "ascending")]
        ).to_numpy()
        loaded_ids = all_ids.take(src_positions[order])
        self.ids = pa.concat_arrays(
            [
                loaded_ids,
                all_ids.filter(pc.invert(pc.is_in(all_ids, loaded_ids)))
                .unique()
                .sort(),
            ]
        )

        node_idx = pc.index_in(all_ids, self.ids).to_numpy()
        homes = np.concatenate([payload.homes for payload in payloads])
        self.homes = np.empty(len(self.ids), np.int64)
        self.homes[node_idx], self.homes[:num_loaded] = (
            homes,
            homes[src_positions[order]],
        )
        payload_mappings = zip(np.split(node_idx, offsets[1:]), payloads)
        neighbours = np.concatenate(
            [
                np.append(mapping, np.int32(NO_NEIGHBOUR))[payload.others]
                for mapping, payload in payload_mappings
            ]
        )
        distances = np.concatenate([payload.distances for payload in payloads])

        self.graph = LocalGraph(
            np.concatenate([payload.points for payload in (*own, *guests)])[order],
            neighbours.shape[1],
        )
        is_edge = neighbours[order] != NO_NEIGHBOUR
        is_offer = neighbours[num_loaded:] != NO_NEIGHBOUR
        self.graph.restore(
            is_edge.sum(axis=1), neighbours[order][is_edge], distances[order][is_edge]
        )
        offer_src = np.repeat(
            node_idx[src_positions[num_loaded:]], is_offer.sum(axis=1)
        )
        self.graph.offer(
            offer_src,
            neighbours[num_loaded:][is_offer],
            distances[num_loaded:][is_offer],
        )
        self.brought = self.graph.others[self.n_own :].copy()

    @classmethod
    def of_points(cls, points: pa.Table, k: int) -> _PartitionGraph:
        """Create the initial graph with empty neighbour lists."""
        ids = single(points["id"]).cast(pa.string())
        homes = points["host"].to_numpy()
        shape = (points.num_rows, k)
        own = GraphPayload(
            ids,
            homes,
            to_matrix(points["point"]),
            np.full(shape, NO_NEIGHBOUR, np.int32),
            np.full(shape, np.inf),
        )
        return cls(int(homes[0]), [own])

    @classmethod
    def of_messages(cls, messages: pa.Table, k: int) -> _PartitionGraph:
        by_role = {_OWN: [], _GUEST: [], _OFFER: []}
        for role, payload in zip(messages["role"].to_pylist(), messages["parcel"]):
            by_role[role].append(GraphPayload.from_bytes(payload.as_py(), k))
        return cls(messages["host"][0].as_py(), *by_role.values())

    def start(self, tree: Broadcast, num_shards: int) -> pa.Table:
        """Run the first round. Route points near a boundary to the adjacent regions, and to another shard."""
        self._introduce(CELLS_AT_HOME)
        margin = APPROX_RADIUS_FACTOR * self.graph.radius
        rows, regions = nearest_regions(
            tree.value, self.graph.points, margin, SEED_REGIONS + 1
        )
        target_shard = (self.host + 1 + rows % max(num_shards - 1, 1)) % num_shards
        return self._outcome(rows, regions * num_shards + target_shard, gained=0)

    def refine(self) -> pa.Table:
        """Run a refinement round. Route points to their neighbours' partitions."""
        self._introduce(CELLS_ABROAD)
        gained = self.graph.join(self.n_own)
        rows, cols = np.nonzero(self.graph.others[: self.n_own] >= self.n_own)
        return self._outcome(rows, self.homes[self.graph.others[rows, cols]], gained)

    def finish(self) -> pa.Table:
        """Return the lists with the last offers merged, sorted by distance then id, in blocks of nearby points."""
        rows, neighbours, distances = self._edges()
        pairs = pa.StructArray.from_arrays(
            [distances, self.ids.take(neighbours)], ["distance", "id"]
        )
        columns = {
            "id": self.ids[: self.n_own],
            "neighbours": to_lists(rows, np.arange(self.n_own), pairs),
            "block": voronoi.cluster_points(self.graph.points, BLOCK_ROWS),
            "home": self.homes[: self.n_own],
            "links": pack_links(self.graph.others),
        }
        return pa.table(columns).sort_by("block")

    def tile(self, length: int) -> pa.Table:
        """Return a tile of the final neighbour lists that have exactly ``length`` entries."""
        edges = self._edges()
        is_full = np.bincount(edges.query, minlength=self.n_own) == length
        pairs = edges._replace(query=(np.cumsum(is_full) - 1)[edges.query]).where(
            is_full[edges.query]
        )
        own_ids = self.ids[: self.n_own].filter(is_full)
        links = pack_links(self.graph.others).filter(is_full)
        tiles = (
            [make_tile(self.host, own_ids, pairs, self.ids, self.homes, links)]
            if len(own_ids)
            else []
        )
        return pa.Table.from_pylist(tiles, TILE_SCHEMA)

    def _edges(self) -> voronoi.Pairs:
        """Return all edges, sorted by distance then id within each neighbour list."""
        is_edge = self.graph.others != NO_NEIGHBOUR
        neighbours = self.graph.others[is_edge]
        distances = self.graph.distances[is_edge]
        rows = np.nonzero(is_edge)[0]
        ties = np.flatnonzero(np.diff(distances) == 0)
        tied = np.union1d(ties, ties + 1)
        neighbours[tied] = neighbours[
            tied[
                np.lexsort(
                    (
                        pc.rank(self.ids.take(neighbours[tied])),
                        distances[tied],
                        rows[tied],
                    )
                )
            ]
        ]
        return voronoi.Pairs(rows, neighbours, distances)

    def _introduce(self, max_cells: int) -> None:
        """Seed points that have no neighbour in this partition by probing its nearest cells."""
        graph = self.graph
        unseeded = np.flatnonzero(
            ~((graph.others != NO_NEIGHBOUR) & (graph.others < self.n_own)).any(axis=1)
        )
        # A pivot may not be the nearest one to any point, so guests can be routed to an empty partition.
        if len(unseeded) and self.n_own:
            cells = voronoi.Cells(graph.points[: self.n_own], graph.k + 1)
            query, point, distance = cells.nearest(
                graph.points[unseeded], graph.radius[unseeded], 1, max_cells
            )
            graph.offer(
                np.append(unseeded[query], point),
                np.append(point, unseeded[query]),
                np.tile(distance, 2),
            )
            graph.comparisons += cells.comparisons

    def _outcome(
        self, outgoing_rows: np.ndarray, target_hosts: np.ndarray, gained: int
    ) -> pa.Table:
        """Build the round result: own points with their next target partitions, and new neighbours found for guests."""
        graph = self.graph
        is_remote = target_hosts != self.host
        target_hosts, host_idx = np.unique(target_hosts[is_remote], return_inverse=True)
        host_idx, outgoing_rows = np.divmod(
            np.unique(host_idx << 32 | outgoing_rows[is_remote]), 1 << 32
        )
        neighbours = graph.others.copy()
        guest_updates = neighbours[self.n_own :]
        for column in self.brought.T:
            guest_updates[guest_updates == column[:, None]] = NO_NEIGHBOUR

        payload = GraphPayload(
            self.ids, self.homes, graph.points, neighbours, graph.distances
        )
        rows = []
        if self.n_own:
            own = payload.take(np.arange(self.n_own))
            routes = compress(outgoing_rows, target_hosts[host_idx])
            rows.append(
                (self.host, _OWN, own.to_bytes(), routes, gained, graph.comparisons)
            )
        offers = payload._replace(points=graph.points[:, :0])
        updated_guests = self.n_own + np.flatnonzero(guest_updates.max(axis=1) >= 0)
        for home, idx in voronoi.members(self.homes[updated_guests]):
            rows.append(
                (home, _OFFER, offers.take(updated_guests[idx]).to_bytes(), None, 0, 0)
            )
        return pa.Table.from_struct_array(pa.array(rows, _ROUND_RESULT_TYPE))
