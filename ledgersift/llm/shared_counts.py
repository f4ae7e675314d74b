"""Distributed aggregation of corpus-wide key counts that do not fit on one machine.

Each requester (the ``holder`` column) has tables of sorted 64-bit hashes and their local counts, which it
partitions by hash prefix into *requests*. Spark groups the requests by hash range, sums the counts, and responds
to each request with the totals for its keys. A key occurs once per requester, so hot keys do not cause skew.

With very many requesters, each request would contain only a few keys. The aggregation then runs in several hops,
each of which merges the requests from a subset of requesters and repartitions the result by the next hash bits.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from ledgersift.functions.columns import derive
from ledgersift.llm.words import offsets, run_starts

REQUEST_SCHEMA = "holder bigint, part bigint, keys array<binary>, counts array<binary>"
RESPONSE_SCHEMA = (
    "holder bigint, part bigint, counts array<binary>, total bigint, n_keys bigint"
)
BYTE_PLANES_TYPE = pa.list_(pa.binary())
MAX_BITS_PER_HOP = 12
MAX_TASKS = 1 << 18


class GlobalCounts(NamedTuple):
    """Corpus-wide counts for a requester's keys, plus the global table's total and number of nonzero counts."""

    counts: np.ndarray
    total: int
    n_keys: int


def plan_hops(n_requesters: int, max_bits: int = MAX_BITS_PER_HOP) -> list[int]:
    """Return the number of partition bits per hop, so each final group is about the size of two local tables."""
    total_bits = max((n_requesters - 1).bit_length() - 1, 1)
    n_hops = math.ceil(total_bits / max_bits)
    return [(total_bits + hop) // n_hops for hop in range(n_hops)]


def partition_count_requests(
    requester_id: int,
    part: int,
    keys: np.ndarray,
    counts: np.ndarray,
    bits: int,
    used_bits: int = 0,
) -> pa.Table:
    """Partition table ``part`` by the next ``bits`` hash bits after ``used_bits``. Empty requests are included."""
    bucket_ids = (keys >> (64 - used_bits - bits) & ((1 << bits) - 1)).view(np.int64)
    split_points = np.searchsorted(bucket_ids, np.arange(1, 1 << bits))
    return pa.table(
        {
            "holder": np.full(1 << bits, requester_id),
            "part": (part << bits) + np.arange(1 << bits),
            "keys": _compress(
                [
                    np.diff(bucket_keys, prepend=np.uint64(0))
                    for bucket_keys in np.split(keys, split_points)
                ]
            ),
            "counts": _compress(np.split(counts, split_points)),
        }
    )


def resolve_count_requests(
    requests_df: DataFrame, hops: Sequence[int], used_bits: int = 0
) -> DataFrame:
    """Return one response per request. The requests must already be partitioned by ``hops[0]`` bits."""
    bits, *remaining_hops = hops
    if not remaining_hops:
        # Ranges are equal in size, so round-robin assignment balances the tasks; hash partitioning would not.
        n_tasks = min(1 << (used_bits + bits), MAX_TASKS)
        partitioned_df = derive(
            requests_df, task=f"INT(part % {n_tasks})"
        ).repartitionById(n_tasks, "task")
        return partitioned_df.groupBy("task", "part").applyInArrow(
            _aggregate_and_respond, RESPONSE_SCHEMA
        )

    def forward_requests(group: pa.Table) -> pa.Table:
        keys, sums, _ = _merge(group)
        return partition_count_requests(
            group["relay"][0].as_py(),
            group["part"][0].as_py(),
            keys,
            sums,
            remaining_hops[0],
            used_bits + bits,
        )

    def relay_responses(group: pa.Table, responses: pa.Table) -> pa.Table:
        return _build_responses(group, _merge(group)[2], merge_responses(responses))

    grouped_requests = derive(
        requests_df, relay=f"pmod(xxhash64(holder), {1 << sum(remaining_hops)}L)"
    ).groupBy("relay", "part")
    responses_df = resolve_count_requests(
        grouped_requests.applyInArrow(forward_requests, REQUEST_SCHEMA),
        remaining_hops,
        used_bits + bits,
    )
    grouped_responses = derive(
        responses_df, parent=f"shiftright(part, {remaining_hops[0]})"
    ).groupBy("holder", "parent")
    return grouped_requests.cogroup(grouped_responses).applyInArrow(
        relay_responses, RESPONSE_SCHEMA
    )


def merge_responses(responses: pa.Table) -> GlobalCounts:
    """Combine the responses to all requests for one table."""
    counts = np.concatenate(_decompress(responses.sort_by("part")["counts"])).view(
        np.int64
    )
    return GlobalCounts(
        counts,
        sum(responses["total"].to_pylist()),
        sum(responses["n_keys"].to_pylist()),
    )


def _aggregate_and_respond(group: pa.Table) -> pa.Table:
    _, sums, key_indices = _merge(group)
    return _build_responses(
        group, key_indices, GlobalCounts(sums, int(sums.sum()), np.count_nonzero(sums))
    )


def _merge(requests: pa.Table) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the distinct keys, their summed counts, and each request's indices into the distinct keys."""
    keys_by_request = [np.cumsum(deltas) for deltas in _decompress(requests["keys"])]
    keys = np.concatenate(keys_by_request)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    is_first = run_starts(keys)
    key_indices = np.empty(len(keys), np.int64)
    key_indices[order] = np.cumsum(is_first) - 1
    sums = np.zeros(is_first.sum(), np.uint64)
    np.add.at(sums, key_indices, np.concatenate(_decompress(requests["counts"])))
    return (
        keys[is_first],
        sums,
        np.split(
            key_indices,
            offsets([len(request_keys) for request_keys in keys_by_request])[1:-1],
        ),
    )


def _build_responses(
    requests: pa.Table, key_indices: list[np.ndarray], global_counts: GlobalCounts
) -> pa.Table:
    return pa.table(
        {
            "holder": requests["holder"],
            "part": requests["part"],
            "counts": _compress(
                [global_counts.counts[indices] for indices in key_indices]
            ),
            "total": np.full(len(key_indices), global_counts.total),
            "n_keys": np.full(len(key_indices), global_counts.n_keys),
        }
    )


def _compress(arrays: Sequence[np.ndarray]) -> pa.Array:
    """Compress integer arrays as separate byte planes, which compress close to their entropy."""
    compress = zstandard.ZstdCompressor(level=1).compress
    packed = []
    for values in arrays:
        byte_width = max(math.ceil(int(values.max(initial=0)).bit_length() / 8), 1)
        planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T[:byte_width]
        packed.append([compress(plane.copy()) for plane in planes])
    return pa.array(packed, BYTE_PLANES_TYPE)


def _decompress(column: pa.ChunkedArray) -> list[np.ndarray]:
    decompress = zstandard.ZstdDecompressor().decompress
    arrays = []
    for packed in column.to_pylist():
        planes = [np.frombuffer(decompress(plane), np.uint8) for plane in packed]
        byte_matrix = np.zeros((len(planes[0]), 8), np.uint8)
        for byte_index, plane in enumerate(planes):
            byte_matrix[:, byte_index] = plane
        arrays.append(byte_matrix.view("<u8").ravel())
    return arrays
