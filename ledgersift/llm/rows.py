"""Helpers for adding columns to a DataFrame with an arbitrary schema.

Operators in this package pass through the caller's other columns, regardless of their names. An input column
with the same name as a result column is overwritten.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersift.functions.columns import named

# Spark strings can contain invalid UTF-8, which Python cannot decode.
VALID_TEXT = "make_valid_utf8(STRING(text))"
CHUNK_SIZE = 1 << 20


def wrap(rows: DataFrame, /, **temp_columns: str) -> DataFrame:
    """Nest all input columns in the ``original`` struct and add ``temp_columns`` without name collisions."""
    return rows.select(F.struct("*").alias("original"), *named(**temp_columns))


def unwrap(rows: DataFrame, /, **results: str) -> DataFrame:
    """Restore the columns nested by ``wrap`` and add the ``results`` columns."""
    names = [
        name
        for name in rows.schema["original"].dataType.names
        if name.lower() not in results
    ]
    return rows.select(
        *(F.col("original")[name].alias(name) for name in names), *named(**results)
    )


def iter_chunk_slices(values: pa.Array, size: int = CHUNK_SIZE) -> Iterator[slice]:
    """Split a string or list column into contiguous row slices of about ``size`` bytes or elements each."""
    is_list = pa.types.is_nested(values.type)
    sizes = (pc.list_value_length if is_list else pc.binary_length)(values).fill_null(
        0
    ).to_numpy() + 1
    total = int(sizes.sum())
    chunk_ids = (np.cumsum(sizes) - sizes) * -(-total // size) // max(total, 1)
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(values)])


def add_columns(
    rows: DataFrame,
    fields: dict[str, str],
    make_kernel: Callable[[], Callable[..., list[pa.Array]]],
    *inputs: str,
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Add columns that a Python kernel computes from the SQL expressions ``inputs``, without a shuffle.

    Each task creates one kernel and calls it on chunks of about ``chunk_size``, measured on the first input.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = make_kernel()
        for batch in batches:
            columns = batch.flatten()
            for chunk in iter_chunk_slices(columns[0], chunk_size):
                yield pa.StructArray.from_arrays(
                    kernel(*(column[chunk] for column in columns)), list(fields)
                )

    kernel_udf = F.arrow_udf(
        apply, ", ".join(f"{name} {data_type}" for name, data_type in fields.items())
    )
    arguments = F.struct(
        *(F.expr(sql).alias(f"input_{n}") for n, sql in enumerate(inputs))
    )
    passthrough_columns = [
        F.col(f"`{name.replace('`', '``')}`")
        for name in rows.columns
        if name.lower() not in fields
    ]
    # The generator blocks predicate pushdown, so filtering on the new columns cannot evaluate the kernel twice.
    return rows.select(
        *passthrough_columns, F.inline_outer(F.array(kernel_udf(arguments)))
    )
