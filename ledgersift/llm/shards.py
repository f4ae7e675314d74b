"""Matching a stream of queries against a table partitioned into shards of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersift.functions.columns import derive, union_all
from ledgersift.llm.words import run_starts

# Approximate maximum number of vector components per shard.
MAX_COMPONENTS = 4 << 20

QueryHandler = Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]]


def cogroup_by_shard(
    index_df: DataFrame,
    queries_df: DataFrame,
    n_shards: int,
    build_handler: Callable[[pa.Table], QueryHandler],
    schema: str,
) -> DataFrame:
    """Stream the queries for each zero-based ``shard`` against that shard's index rows.

    Each index row is shuffled once, regardless of the number of queries. A task loads one shard's index rows
    and passes them to ``build_handler``, which returns a function that processes queries one batch at a time.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        loaded_shard = handler = None
        for (shard, is_query), parts in groupby(
            _split_by_shard_and_side(batches), key=_get_shard_and_side
        ):
            if not is_query:
                loaded_shard = shard
                handler = build_handler(pa.Table.from_batches(parts))
            elif shard == loaded_shard:
                for part in parts:
                    yield from handler(part)

    combined_df = union_all(
        derive(index_df, is_visitor="0"), derive(queries_df, is_visitor="1")
    )
    partitioned_df = combined_df.repartitionById(
        max(n_shards, 1), F.col("shard").cast("int")
    )
    return partitioned_df.sortWithinPartitions("shard", "is_visitor").mapInArrow(
        process_partition, schema
    )


def _get_shard_and_side(part: pa.RecordBatch) -> tuple[int, int]:
    return part["shard"][0].as_py(), part["is_visitor"][0].as_py()


def _split_by_shard_and_side(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        starts = np.flatnonzero(
            run_starts(batch["shard"].to_numpy())
            | run_starts(batch["is_visitor"].to_numpy())
        )
        yield from (
            batch[start:end] for start, end in pairwise([*starts, batch.num_rows])
        )
