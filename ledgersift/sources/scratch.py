"""Intermediate tables on the cluster's shared storage.

Materialising a frequently read result truncates its lineage, protects it against executor loss, and
enables column pruning in later passes.
"""

from __future__ import annotations

import itertools
import tempfile
import time
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from ledgersift.config import Tuning
from ledgersift.session import parallelism, release_shuffles
from ledgersift.sources import files

CHECKPOINT_CONF_KEY = "spark.checkpoint.dir"
# Thread-local Spark property, inherited by the threads of ``run_in_parallel``.
_ACTIVE_SCOPE_PROPERTY = "ledgersift.scratchScope"
# Parquet options. Dictionary encoding benefits wide tables with repeated values, but not free text or hashes.
PLAIN_ENCODING_OPTIONS = {"parquet.enable.dictionary": "false"}
ZSTD_OPTIONS = {"compression": "zstd", "parquet.compression.codec.zstd.level": "2"}
# Minimum write duration that justifies the overhead of shuffle file cleanup.
LONG_WRITE_SECONDS = 5
# At this many passes, each pass's shuffle is already smaller than the intermediate tables on disk.
MAX_PASSES = 4
# Partition column for tables that are consumed one pass at a time.
PASS_COLUMN = "wave"


class ScratchFolder(str):
    """Path to a folder created by ``create_scratch_folder``, which is therefore safe to delete early."""

    def remove(self, spark: SparkSession, wave: int | None = None) -> None:
        """Delete the whole folder, or only the partition for pass number ``wave``."""
        fs, hadoop_path = files.resolve_hadoop_path(
            spark, self if wave is None else f"{self}/{PASS_COLUMN}={wave:d}"
        )
        fs.delete(hadoop_path, True)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``). Only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_CONF_KEY, None) or sc.getCheckpointDir()
    if folder is None:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_CONF_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgersift-"))
        return sc.getCheckpointDir()
    return folder.rstrip("/")


def get_application_folder(spark: SparkSession) -> str:
    return f"{get_scratch_root(spark)}/ledgersift-{spark.sparkContext.applicationId}"


def create_scratch_folder(spark: SparkSession, purpose: str) -> ScratchFolder:
    """Create a uniquely named folder that is deleted when its scope or the application ends."""
    scope = spark.sparkContext.getLocalProperty(_ACTIVE_SCOPE_PROPERTY)
    folder = f"{scope or get_application_folder(spark) + '/scratch'}/{purpose}-{uuid.uuid4().hex}"
    fs, hadoop_path = files.resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    if scope is None:
        fs.deleteOnExit(hadoop_path)
    return ScratchFolder(folder)


def rotate_scratch_folders(
    spark: SparkSession, purpose: str
) -> Iterator[ScratchFolder]:
    """Yield scratch folders for tables that each derive from the previous one, keeping only the latest two."""
    yield (previous := create_scratch_folder(spark, purpose))
    while True:
        yield (current := create_scratch_folder(spark, purpose))
        previous.remove(spark)
        previous = current


def create_ref_counted_folder(
    spark: SparkSession, purpose: str, readers: int
) -> tuple[ScratchFolder, Callable[[], None]]:
    """Return a scratch folder and a release callback that deletes it once all ``readers`` have called it."""
    folder = create_scratch_folder(spark, purpose)
    release_counter = itertools.count(1)

    def release() -> None:
        if next(release_counter) == readers:
            folder.remove(spark)

    return folder, release


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Place the block's scratch tables under one new folder and delete it on exit."""
    sc = spark.sparkContext
    parent_scope = sc.getLocalProperty(_ACTIVE_SCOPE_PROPERTY)
    scope_folder = create_scratch_folder(spark, "scope")
    sc.setLocalProperty(_ACTIVE_SCOPE_PROPERTY, scope_folder)
    try:
        yield
    finally:
        sc.setLocalProperty(_ACTIVE_SCOPE_PROPERTY, parent_scope)
        scope_folder.remove(spark)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Release shuffle files after the block if it took at least ``LONG_WRITE_SECONDS``."""
    start_time = time.monotonic()
    yield
    if time.monotonic() - start_time >= LONG_WRITE_SECONDS:
        release_shuffles(spark)


def store(rows: DataFrame, path: str, **options: str) -> DataFrame:
    """Overwrite ``path`` with ``rows`` as Parquet and read the table back."""
    return store_waves([rows], path, **options)


def store_waves(
    waves: Iterable[DataFrame], path: str, partition: str | None = None, **options: str
) -> DataFrame:
    """Like ``store``, but write in one or more passes so that only one pass's shuffle files are on disk at a time."""
    for pass_index, rows in enumerate(waves):
        writer = (
            rows.write.mode("append")
            if pass_index
            else files.overwrite_writer(rows, path, partition)
        )
        with freeing_shuffles(rows.sparkSession):
            writer.options(**options).parquet(path, partitionBy=partition)
            stored_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return stored_df


def get_pass_count(spark: SparkSession, size: int) -> int:
    """Return the number of passes used to process ``size`` rows. It does not affect results."""
    return min(
        size // (parallelism(spark) * Tuning.WAVE_ROWS_PER_CORE.of(spark)) + 1,
        MAX_PASSES,
    )


def split_by_key(rows: DataFrame, key: str, count: int) -> list[DataFrame]:
    """Hash-split ``rows`` into ``count`` DataFrames. Joining or grouping one by ``key`` shuffles only its own rows."""
    return (
        [rows.where(f"pmod(xxhash64({key}), {count}) = {i}") for i in range(count)]
        if count > 1
        else [rows]
    )


def split_by_files(stored_df: DataFrame, count: int) -> list[DataFrame]:
    """Split the files of a full table, as returned by ``store``, round-robin into at most ``count`` DataFrames."""
    paths = sorted(map(unquote, stored_df.inputFiles()))
    reader = stored_df.sparkSession.read.schema(stored_df.schema)
    count = min(count, len(paths))
    return (
        [reader.parquet(*paths[i::count]) for i in range(count)]
        if count > 1
        else [stored_df]
    )


def materialise(
    rows: DataFrame, purpose: str, layout: Mapping[str, str] = PLAIN_ENCODING_OPTIONS
) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, so that it is computed only once."""
    return store(rows, create_scratch_folder(rows.sparkSession, purpose), **layout)


def materialise_with_cleanup(
    spark: SparkSession,
    purpose: str,
    compute: Callable[[], DataFrame],
    layout: Mapping[str, str] = PLAIN_ENCODING_OPTIONS,
) -> DataFrame:
    """Materialise the result of ``compute`` as a scratch table and delete its intermediate scratch tables."""
    folder = create_scratch_folder(spark, purpose)
    with scratch_scope(spark):
        return store(compute(), folder, **layout)
