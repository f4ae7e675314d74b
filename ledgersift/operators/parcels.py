"""Serialise points and their neighbour lists into one compressed payload, for a shuffle or a scratch table.

A row-based format repeats every neighbour id and every coordinate. Nearby points share most of both, so a
payload uses dictionary encoding to store each id and each value once.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ledgersift.operators import voronoi
from ledgersift.operators.arrow import (
    compress,
    decompress,
    dictionary_decode_matrix,
    strings_to_bytes,
    dictionary_encode_matrix,
    bytes_to_strings,
)
from ledgersift.operators.local_join import NO_NEIGHBOUR


class GraphPayload(NamedTuple):
    """A batch of points with their neighbour lists.

    The leading ``ids`` each have a row in ``points``, ``others`` and ``distances``; the rest appear only as
    neighbours. ``others`` holds indices into ``ids``, or ``NO_NEIGHBOUR``. ``homes`` holds the home partition of
    each id. If the lists are sent without coordinates, ``points`` has zero columns.
    """

    ids: pa.Array
    homes: np.ndarray
    points: np.ndarray
    others: np.ndarray
    distances: np.ndarray

    def take(self, rows: np.ndarray) -> GraphPayload:
        """Select the given rows, keeping only the ids that they reference."""
        # The extra trailing slot is the one indexed by ``NO_NEIGHBOUR``.
        neighbour_indices = self.others[rows]
        is_referenced = np.zeros(len(self.ids) + 1, bool)
        is_referenced[neighbour_indices], is_referenced[rows] = True, False
        selected_indices = np.append(rows, np.flatnonzero(is_referenced[:-1]))
        index_map = np.full(len(is_referenced), NO_NEIGHBOUR, np.int32)
        index_map[selected_indices] = np.arange(len(selected_indices))
        return GraphPayload(
            self.ids.take(selected_indices),
            self.homes[selected_indices],
            self.points[rows],
            index_map[neighbour_indices],
            self.distances[rows],
        )

    def to_bytes(self) -> bytes:
        """Serialise the payload, omitting distances between its own points since the receiver can recompute them."""
        has_neighbour = self.others != NO_NEIGHBOUR
        return compress(
            *strings_to_bytes(self.ids),
            self.homes,
            *dictionary_encode_matrix(self.points),
            has_neighbour.sum(axis=1, dtype=np.int32),
            self.others[has_neighbour],
            self.distances[
                has_neighbour & ~_can_compute_distance(self.points, self.others)
            ],
        )

    @classmethod
    def from_bytes(cls, data: bytes, k: int) -> GraphPayload:
        """Deserialise a payload, padding each neighbour list to length ``k`` with ``NO_NEIGHBOUR``."""
        (
            id_bytes,
            id_lengths,
            home_partitions,
            values,
            codes,
            neighbour_counts,
            flat_indices,
            stored_distances,
        ) = decompress(data)
        points = dictionary_decode_matrix(values, codes)
        has_neighbour = np.arange(k) < neighbour_counts[:, None]
        neighbour_indices = np.full(has_neighbour.shape, NO_NEIGHBOUR, np.int32)
        distances = np.full(has_neighbour.shape, np.inf)
        neighbour_indices[has_neighbour] = flat_indices
        is_computable = _can_compute_distance(points, neighbour_indices)
        distances[has_neighbour & ~is_computable] = stored_distances
        distances[is_computable] = voronoi.distances(
            points, is_computable.nonzero()[0], points, neighbour_indices[is_computable]
        )
        return cls(
            bytes_to_strings(id_bytes, id_lengths),
            home_partitions,
            points,
            neighbour_indices,
            distances,
        )


def _can_compute_distance(
    points: np.ndarray, neighbour_indices: np.ndarray
) -> np.ndarray:
    return (neighbour_indices != NO_NEIGHBOUR) & (
        neighbour_indices < (len(points) if points.size else 0)
    )
