"""Shared base for streaming jobs: a job folder, restartable queries and idempotent sinks."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgersift.sources.keyed import KeyedTable
from ledgersift.sources.scratch import create_scratch_folder, scratch_scope, store
from ledgersift.sources.tables import create_small_dataframe
from ledgersift.sources.versioned import VersionedTable

# Query defaults, unless set on the session: keep state in RocksDB rather than on the heap, merge session windows
# before the shuffle, and skip no-data micro-batches that would only evict state.
STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


class Sink(NamedTuple):
    """A streaming DataFrame and the handler called with each micro-batch and its batch ID."""

    rows: DataFrame
    handle: Callable[[DataFrame, int], None]
    output_mode: str = "append"
    # Handlers that only write a stateless batch can skip materialisation.
    needs_stored_batch: bool = True


class StreamJob(ABC):
    """A streaming job with checkpoints and tables under ``folder``. It resumes when restarted on the same folder.

    Each table is written with the batch ID as its version and read from the snapshot preceding that
    version, so replaying a batch after a restart is idempotent.
    """

    columns: Mapping[str, str]

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    @abstractmethod
    def sinks(self, stream_df: DataFrame) -> Mapping[str, Sink]:
        """Return the job's sinks, keyed by query name."""

    @abstractmethod
    def written(self) -> DataFrame | None:
        """Return the output written so far, or ``None`` before the first batch."""

    def result(self) -> DataFrame:
        """Return the output for all input processed so far."""
        output_df = self.written()
        return (
            create_small_dataframe(self.spark, self.columns, [])
            if output_df is None
            else output_df.select(*self.columns)
        )

    def start(self, stream_df: DataFrame, **trigger: Any) -> list[StreamingQuery]:
        """Start the queries, passing keyword arguments to ``DataStreamWriter.trigger``."""
        with _default_conf(stream_df.sparkSession, STREAM_DEFAULTS):
            return [
                sink.rows.writeStream.outputMode(sink.output_mode)
                .foreachBatch(partial(self._run_batch, sink))
                .option("checkpointLocation", self.checkpoint(name))
                .trigger(**(trigger or {"processingTime": "0 seconds"}))
                .start()
                for name, sink in self.sinks(stream_df).items()
            ]

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all currently available input, then stop."""
        with running(self.start(stream_df, availableNow=True)) as queries:
            for query in queries:
                query.awaitTermination()

    def table(self, name: str, *keys: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.folder}/{name}", keys)

    def state(self, name: str, keys: Sequence[str], unique: bool = False) -> KeyedTable:
        """Return a state table from which each batch fetches only its own keys. If ``unique``, writes are upserts."""
        return KeyedTable(
            self.spark, f"{self.folder}/{name}", keys if unique else (), keys
        )

    def checkpoint(self, query_name: str) -> str:
        return f"{self.folder}/checkpoints/{query_name}"

    def prepare_for(self, df: DataFrame, latest_arrival: str) -> bool:
        """Prepare for potentially out-of-order rows in ``df``. Return ``False`` if any would be dropped.

        Most jobs accept rows in any order.
        """
        return True

    def _run_batch(self, sink: Sink, batch_df: DataFrame, batch_id: int) -> None:
        """Materialise the batch exactly once, which also commits its state, and pass it to the sink's handler.

        It is read back in the job's own session because a stateful query's session has adaptive execution disabled.
        """
        if not sink.needs_stored_batch:
            return sink.handle(batch_df, batch_id)
        with scratch_scope(self.spark):
            folder = create_scratch_folder(self.spark, "batch")
            store(batch_df, folder)
            sink.handle(
                self.spark.read.schema(batch_df.schema.toDDL()).parquet(folder),
                batch_id,
            )


@contextmanager
def running(queries: Sequence[StreamingQuery]) -> Iterator[Sequence[StreamingQuery]]:
    """Stop the queries when the block exits, even on error."""
    try:
        yield queries
    finally:
        for query in queries:
            query.stop()


@contextmanager
def _default_conf(spark: SparkSession, defaults: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``defaults`` to unset keys. Queries copy the config at startup, so it is safe to restore."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
