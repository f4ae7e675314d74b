"""Bucketed Parquet tables, which avoid a shuffle for operations on the bucket keys.

Spark only reads bucketing metadata from its catalog, so each table is registered under a temporary name just long
enough to open it. The table is external, so dropping it does not delete the files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgersift.sources import files


class BucketSpec(NamedTuple):
    """A layout of ``count`` buckets, hash-partitioned by ``keys`` and each sorted by ``order``."""

    count: int
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def like_shuffle(
        cls, spark: SparkSession, keys: Sequence[str], order_by: Sequence[str] = ()
    ) -> BucketSpec:
        """Return a spec with one bucket per shuffle partition (up to ``maxBuckets``), sorted for a window function."""
        conf_keys = (
            "spark.sql.shuffle.partitions",
            "spark.sql.sources.bucketing.maxBuckets",
        )
        return cls(
            min(int(spark.conf.get(name)) for name in conf_keys),
            keys,
            [*keys, *order_by],
        )


def store_bucketed(
    rows: DataFrame, path: str, buckets: BucketSpec, **options: str
) -> DataFrame:
    """Write ``rows`` to a new folder as a bucketed table and read it back.

    The write does not shuffle: each task writes one file per bucket present in its partition.
    """
    spark = rows.sparkSession
    writer = (
        files.overwrite_writer(rows, path)
        .format("parquet")
        .options(path=_qualify_path(spark, path), **options)
    )
    with _temp_table_name(spark) as table_name:
        writer.bucketBy(buckets.count, *buckets.keys).sortBy(
            *buckets.order
        ).saveAsTable(table_name)
    files.write_json(
        spark,
        f"{path}/_buckets.json",
        {"schema": rows.schema.jsonValue(), "buckets": buckets._asdict()},
    )
    return read_bucketed(spark, path)


def read_bucketed(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by ``store_bucketed`` in this application or an earlier one."""
    metadata = files.read_json(spark, f"{path}/_buckets.json")
    schema, (num_buckets, keys, sort_cols) = StructType.fromJson(
        metadata["schema"]
    ).toNullable(), BucketSpec(**metadata["buckets"])
    location = _qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet CLUSTERED BY ({', '.join(keys)})"
            f" SORTED BY ({', '.join(sort_cols)}) INTO {num_buckets} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table_name)


def _qualify_path(spark: SparkSession, path: str) -> str:
    """Fully qualify ``path``, since the catalog resolves relative paths against the warehouse directory."""
    fs, hadoop_path = files.resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"ledgersift_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
