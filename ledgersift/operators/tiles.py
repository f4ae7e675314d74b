"""Propagate metrics along the edges of a neighbour graph, without a row per edge or a join on id.

A *tile* is one row holding the compressed adjacency lists of many points in one partition, its ``host``. It records
each neighbour's partition, so it sends one batched request per partition (``asks``) and receives the metrics as one
array. Tiles of points with no incoming edges have a null host, so any number of them can share the same location.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ledgersift.functions.columns import union_all
from ledgersift.operators import voronoi
from ledgersift.operators.arrow import (
    compress,
    decompress,
    strings_to_bytes,
    single,
    from_buffer_and_offsets,
    bytes_to_strings,
)
from ledgersift.sources.scratch import (
    PLAIN_ENCODING_OPTIONS,
    create_scratch_folder,
    store_waves,
    split_by_key,
)

TILE_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["host", "size"], pa.int64()),
        **dict.fromkeys(["ids", "figures", "edges", "distances", "links"], pa.binary()),
        "asks": pa.list_(pa.struct({"host": pa.int64(), "ids": pa.binary()})),
    }
)
# Parquet options for values that are already compressed.
PRECOMPRESSED_OPTIONS = PLAIN_ENCODING_OPTIONS | {"compression": "uncompressed"}


class Edges(NamedTuple):
    """Per-edge arrays for a tile: the source point's index, the neighbour's latest metric, and their distance."""

    owners: np.ndarray
    figures: np.ndarray
    distances: np.ndarray | None


def make_tile(
    host: int | None,
    point_ids: pa.Array,
    pairs: voronoi.Pairs,
    neighbour_ids: pa.Array,
    partitions: np.ndarray,
    links: pa.Array | None,
) -> dict[str, Any]:
    """Build the tile for ``point_ids``.

    ``pairs`` must follow the order of ``point_ids`` and index into ``neighbour_ids`` and their ``partitions``.
    A point's first metric is the distance to its farthest neighbour, or NaN if it has none.
    """
    referenced, local_indices, radius = (
        np.unique(pairs.point),
        np.zeros(len(neighbour_ids), np.int32),
        np.full(len(point_ids), np.nan),
    )
    referenced = referenced[np.argsort(partitions[referenced], kind="stable")]
    local_indices[referenced] = np.arange(len(referenced))
    np.fmax.at(radius, pairs.query, pairs.distance)
    requests = voronoi.members(partitions[referenced])
    tile = {
        "host": host,
        "size": len(point_ids),
        "ids": compress(*strings_to_bytes(point_ids)),
        "figures": compress(radius),
        "edges": compress(
            np.bincount(pairs.query, minlength=len(point_ids)),
            local_indices[pairs.point],
        ),
        "distances": compress(pairs.distance),
        "asks": [
            {
                "host": partition,
                "ids": compress(
                    *strings_to_bytes(neighbour_ids.take(referenced[indices]))
                ),
            }
            for partition, indices in requests
        ],
    }
    if links is not None:
        link_bytes, lengths = strings_to_bytes(links)
        tile["links"] = compress(link_bytes.view(np.int32), lengths)
    return tile


def lists_to_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build tiles from rows of ``id``, ``host`` and ``neighbours``, a list of (distance, id, partition) structs."""
    for batch in batches:
        for _, indices in voronoi.members(batch["host"].fill_null(-1).to_numpy()):
            host_batch = batch.take(indices)
            distances, ids, partitions = host_batch["neighbours"].flatten().flatten()
            encoded_ids, source_indices = (
                ids.dictionary_encode(),
                pc.list_parent_indices(host_batch["neighbours"]),
            )
            pairs = voronoi.Pairs(
                *(
                    array.to_numpy()
                    for array in (source_indices, encoded_ids.indices, distances)
                )
            )
            partitions = partitions.to_numpy()[
                np.unique(pairs.point, return_index=True)[1]
            ]
            tile = make_tile(
                host_batch["host"][0].as_py(),
                host_batch["id"],
                pairs,
                encoded_ids.dictionary,
                partitions,
                links=None,
            )
            yield pa.RecordBatch.from_pylist([tile], TILE_SCHEMA)


def with_next_metric(
    tiles: DataFrame,
    compute_metric: Callable[[np.ndarray, Edges], np.ndarray],
    waves: int,
    is_last: bool = False,
) -> DataFrame:
    """Append a metric to each point in materialised tiles by applying ``compute_metric`` to its latest metric and edges.

    The ``tile`` column must be a unique key. Distances and links use the most storage and are dropped from the
    materialised result. If ``is_last`` is set, the edges are dropped too.
    """
    output_schema = (
        tiles.select("ids", "figures") if is_last else tiles.drop("distances", "links")
    ).schema

    def append_metric(messages: pa.Table) -> pa.Table:
        is_response = pc.is_valid(messages["answer"])
        tile = messages.filter(pc.invert(is_response))
        responses = messages.filter(is_response).sort_by("host")
        metrics, (degrees, neighbour_indices) = (
            decompress(tile[name][0].as_py()) for name in ("figures", "edges")
        )
        neighbour_metrics = np.concatenate(
            [
                np.empty(0),
                *(
                    decompress(response)[0]
                    for response in responses["answer"].to_pylist()
                ),
            ]
        )
        distances = (
            decompress(tile["distances"][0].as_py())[0]
            if "distances" in tile.column_names
            else None
        )
        next_metric = compute_metric(
            metrics[-1],
            Edges(
                np.repeat(np.arange(len(degrees)), degrees),
                neighbour_metrics[neighbour_indices],
                distances,
            ),
        )
        updated_tile = tile.drop_columns("figures").append_column(
            "figures", [[compress(*metrics, next_metric)]]
        )
        return updated_tile.select(output_schema.names)

    def process_batch(batch_df: DataFrame) -> DataFrame:
        lookup_df = tiles.where("host IS NOT NULL").select("host", "ids", "figures")
        messages_by_host = union_all(
            lookup_df, batch_df.selectExpr("tile", "inline(asks)")
        ).groupBy("host")
        responses = messages_by_host.applyInArrow(
            _resolve_metric_requests, "tile bigint, host bigint, answer binary"
        )
        return (
            union_all(batch_df.drop("links"), responses)
            .groupBy("tile")
            .applyInArrow(append_metric, output_schema)
        )

    folder = create_scratch_folder(tiles.sparkSession, "tiles")
    return store_waves(
        map(process_batch, split_by_key(tiles, "tile", waves)),
        folder,
        **PRECOMPRESSED_OPTIONS,
    )


def extract_metrics(tiles: DataFrame, *names: str) -> DataFrame:
    """Return one row per point, with its ``id`` and its leading metrics as columns ``names``. NaN becomes null."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in (row for batch in batches for row in batch.to_pylist()):
            metrics = (
                pa.array(values, from_pandas=True)
                for values in decompress(tile["figures"])
            )
            yield pa.record_batch(
                {"id": _decode_ids(tile["ids"]), **dict(zip(names, metrics))}
            )

    schema = ", ".join(["id string", *(f"{name} double" for name in names)])
    return tiles.select("ids", "figures").mapInArrow(unpack, schema)


def extract_links(tiles: DataFrame, num_shards: int) -> DataFrame:
    """Return the ``id``, ``region`` and ``links`` of each point that has links, for a ``LinkedIndex``."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in (row for batch in batches for row in batch.to_pylist()):
            link_data, lengths = decompress(tile["links"])
            links = from_buffer_and_offsets(
                pa.py_buffer(link_data),
                np.cumulative_sum(lengths, include_initial=True),
            )
            region = np.full(len(links), tile["host"] // num_shards)
            yield pa.record_batch(
                {"id": _decode_ids(tile["ids"]), "region": region, "links": links}
            )

    return (
        tiles.select("host", "ids", "links")
        .dropna()
        .mapInArrow(unpack, "id string, region bigint, links binary")
    )


def _decode_ids(data: bytes) -> pa.Array:
    return bytes_to_strings(*decompress(data))


def _resolve_metric_requests(messages: pa.Table) -> pa.Table:
    """For each request to one partition, return the latest metrics of the requested ids, in the same order."""
    is_request = pc.is_valid(messages["tile"])
    host_tiles = messages.filter(pc.invert(is_request))
    requests = messages.filter(is_request)
    local_ids, requested_ids = (
        list(map(_decode_ids, table["ids"].to_pylist()))
        for table in (host_tiles, requests)
    )
    latest_metrics = np.concatenate(
        [decompress(metrics)[-1] for metrics in host_tiles["figures"].to_pylist()]
    )
    requested_metrics = latest_metrics[
        single(
            pc.index_in(
                pa.chunked_array(requested_ids, pa.string()),
                pa.concat_arrays(local_ids),
            )
        ).to_numpy()
    ]
    responses = map(
        compress,
        np.split(
            requested_metrics, np.cumsum(list(map(len, requested_ids)), dtype=int)
        )[:-1],
    )
    return requests.select(["tile", "host"]).append_column(
        "answer", pa.array(list(responses), pa.binary())
    )
