"""Executor-side conversions between Arrow batches and NumPy arrays."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_ROWS = 100_000


def single(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length vectors (lists of doubles or ``pack`` output) to a matrix."""
    column = single(column)
    if pa.types.is_list(column.type):
        return column.flatten().to_numpy().reshape(len(column), -1)
    byte_width = len(column[0].as_py())
    fixed_binary = column.cast(pa.binary(byte_width))
    values = np.frombuffer(
        fixed_binary.buffers()[1],
        np.float64,
        len(fixed_binary) * byte_width // 8,
        fixed_binary.offset * byte_width,
    )
    return values.reshape(len(fixed_binary), -1)


def pack(matrix: np.ndarray) -> pa.Array:
    """Serialise each row as one binary value, which Spark transfers much faster than an array of doubles."""
    data = pa.py_buffer(np.ascontiguousarray(matrix, np.float64))
    return pa.Array.from_buffers(
        pa.binary(matrix.shape[1] * 8), len(matrix), [None, data]
    ).cast(pa.binary())


def from_buffer_and_offsets(
    data: pa.Buffer, edges: np.ndarray, kind: pa.DataType = pa.binary()
) -> pa.Array:
    """Build an Arrow array from a data buffer and the byte offsets in ``edges``, without copying the data."""
    return pa.Array.from_buffers(
        kind, len(edges) - 1, [None, pa.array(edges, pa.int32()).buffers()[1], data]
    )


def to_buffer_and_offsets(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[pa.Buffer, np.ndarray]:
    """Return the buffer and offsets of a non-null string or binary column. Inverse of ``from_buffer_and_offsets``."""
    column = single(column).cast(pa.binary())
    _, offsets_buffer, data = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(column) + 1, 4 * column.offset
    )
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def strings_to_bytes(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and per-value byte lengths of a string column without nulls."""
    data, offsets = to_buffer_and_offsets(column)
    return np.frombuffer(data, np.uint8), np.diff(offsets)


def bytes_to_strings(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Rebuild a string array from the output of ``strings_to_bytes``."""
    return from_buffer_and_offsets(
        pa.py_buffer(data),
        np.cumulative_sum(lengths, include_initial=True),
        pa.string(),
    )


def dictionary_encode_matrix(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode a matrix of doubles, returning the distinct bit patterns and the transposed index matrix."""
    encoded = pa.array(matrix.T.ravel().view(np.int64)).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().reshape(
        matrix.T.shape
    )


def dictionary_decode_matrix(values: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Rebuild a matrix from the output of ``dictionary_encode_matrix``."""
    return np.ascontiguousarray(values.view(np.float64).take(codes).T)


def compress(*arrays: np.ndarray) -> bytes:
    """Compress numeric arrays into one binary value. Bytes are grouped by significance to improve compression."""
    planes = (
        array.ravel().view(np.uint8).reshape(-1, array.itemsize).T for array in arrays
    )
    payloads = [pa.compress(plane.tobytes(), "zstd", asbytes=True) for plane in planes]
    header = json.dumps(
        [
            (array.dtype.str, array.shape, len(payload))
            for array, payload in zip(arrays, payloads)
        ]
    )
    return b"".join([header.encode(), b"\n", *payloads])


def decompress(data: bytes) -> list[np.ndarray]:
    """Rebuild the arrays from the output of ``compress``."""
    arrays, start = [], data.index(b"\n") + 1
    for dtype, shape, size in json.loads(data[:start]):
        array = np.empty(shape, dtype)
        planes = np.frombuffer(
            pa.decompress(data[start : start + size], array.nbytes, "zstd"), np.uint8
        )
        for byte_index, plane in enumerate(planes.reshape(array.itemsize, -1)):
            array.ravel().view(np.uint8)[byte_index :: array.itemsize] = plane
        arrays, start = [*arrays, array], start + size
    return arrays


def to_lists(
    group_ids: np.ndarray, all_group_ids: np.ndarray, values: pa.Array
) -> pa.ListArray:
    """Collect ``values``, sorted by ``group_ids``, into one list per id in the ascending ``all_group_ids``."""
    offsets = np.append(np.searchsorted(group_ids, all_group_ids), len(group_ids))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def assign_group_ids(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    """Assign a zero-based group id to each run of equal, non-null keys."""
    is_new_group = np.zeros(table.num_rows, bool)
    for key in keys:
        is_new_group[1:] |= pc.not_equal(table[key][1:], table[key][:-1]).to_numpy(
            zero_copy_only=False
        )
    return np.cumsum(is_new_group)


def rebatch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch a partition into non-empty tables of about ``CHUNK_ROWS`` rows."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        pending.append(batch)
        if sum(map(len, pending)) >= CHUNK_ROWS:
            yield pa.Table.from_batches(pending).combine_chunks()
            pending = []
    if pending:
        yield pa.Table.from_batches(pending).combine_chunks()


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Rebatch a partition sorted by ``keys`` without splitting any group across chunks.

    One vectorised call can then process thousands of small groups. The caller must bound the group size.
    """
    pending: list[pa.RecordBatch] = []
    n_new_rows = 0
    for batch in batches:
        pending.append(batch)
        n_new_rows += batch.num_rows
        if n_new_rows >= CHUNK_ROWS:
            table = pa.Table.from_batches(pending)
            group_ids = assign_group_ids(table, keys)
            last_group_start = int(np.searchsorted(group_ids, group_ids[-1]))
            if last_group_start:
                yield table.slice(0, last_group_start).combine_chunks()
            pending, n_new_rows = table.slice(last_group_start).to_batches(), 0
    if any(batch.num_rows for batch in pending):
        yield pa.Table.from_batches(pending).combine_chunks()
