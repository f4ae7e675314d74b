"""Output and state locations for the built-in jobs.

Set ``spark.ledgersift.workspace`` to one directory per dataset to persist models, tables and streaming checkpoints
across applications. If unset, they are written to the shared checkpoint directory, isolated by
application and input version.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

from ledgersift.detectors.registry import ModelRegistry
from ledgersift.run import RunPaths
from ledgersift.session import run_in_parallel
from ledgersift.sources import feed, files
from ledgersift.sources.keyed import KeyedTable
from ledgersift.sources.scratch import (
    get_application_folder,
    create_scratch_folder,
    store,
)
from ledgersift.sources.tables import LEDGER_TABLE, read_ledger, read_table, table_path

WORKSPACE_CONF_KEY = "spark.ledgersift.workspace"

# Train/holdout cutoff for jobs that fit on historical data and score later transactions.
HOLDOUT_START = "TIMESTAMP_NTZ '2024-04-01 00:00:00'"
IS_HISTORY = f"txn_ts < {HOLDOUT_START}"
IS_HOLDOUT = f"txn_ts >= {HOLDOUT_START}"


def output_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the path of an output that is overwritten on rerun and may be read by other jobs."""
    if workspace := spark.conf.get(WORKSPACE_CONF_KEY, None):
        return f"{workspace}/{name}"
    return (
        f"{get_application_folder(spark)}/{ledger_fingerprint(spark, data_dir)}/{name}"
    )


def ledger_fingerprint(spark: SparkSession, data_dir: str) -> str:
    """Return a short hash that changes whenever the ledger files change."""
    ledger_entries = files.glob_entries(spark, table_path(data_dir, LEDGER_TABLE))
    metadata = [
        str(data_dir),
        *((entry, files.total_bytes(spark, entry.path)) for entry in ledger_entries),
    ]
    return hashlib.sha256(repr(metadata).encode()).hexdigest()[:16]


def state_path(spark: SparkSession, name: str) -> str:
    """Return the state path for a stateful job, which resumes if a workspace is set and otherwise starts fresh."""
    workspace = spark.conf.get(WORKSPACE_CONF_KEY, None)
    return f"{workspace}/{name}" if workspace else create_scratch_folder(spark, name)


def run_paths(spark: SparkSession, data_dir: str) -> RunPaths:
    """Return the model and output paths for the detection run over the full ledger."""
    return RunPaths.under(output_path(spark, data_dir, "detection"))


def ledger_registry(spark: SparkSession, data_dir: str) -> ModelRegistry:
    """Return the registry for the full-ledger model, fitting and saving the model first if none exists."""
    return ModelRegistry(spark, run_paths(spark, data_dir).model).fit_if_absent(
        read_ledger(spark, data_dir)
    )


def quarantine_feed(spark: SparkSession, data_dir: str) -> None:
    invalid_df = feed.invalid_messages(read_table(spark, data_dir, "txn_feed"))
    store(invalid_df, output_path(spark, data_dir, "feed_quarantine"))


def upsert_feed_transactions(spark: SparkSession, data_dir: str) -> KeyedTable:
    """Upsert valid feed messages into the stored ledger copy, creating it if needed, and return the table."""
    table, _ = run_in_parallel(
        spark,
        lambda: feed.open_transactions(
            read_ledger(spark, data_dir), state_path(spark, "current_transactions")
        ),
        lambda: quarantine_feed(spark, data_dir),
    )
    feed.merge_feed(
        table,
        read_table(spark, data_dir, "txn_feed"),
        feed.Dimensions.read(spark, data_dir),
    )
    return table
