"""Jobs for CSV ingestion and export, payment feed processing and FX reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgersift.plans.workspace import (
    upsert_feed_transactions,
    output_path,
    quarantine_feed,
)
from ledgersift.reports.fx import reconcile
from ledgersift.sources import csv, feed
from ledgersift.sources.schemas import TRANSACTION_SCHEMA
from ledgersift.sources.tables import read_ledger, read_table


def csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV lines into transaction and quarantine tables, and return each line's status and fields."""
    table_path, quarantine_path = (
        output_path(spark, data_dir, name)
        for name in ("csv_transactions", "csv_quarantine")
    )
    ingest_result = csv.ingest_lines(
        read_table(spark, data_dir, "txn_csv_lines"), table_path, quarantine_path
    )
    return ingest_result.lines.select("line_id", "status", *TRANSACTION_SCHEMA)


def raw_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ledger as time-ordered CSV files and read them back."""
    path = output_path(spark, data_dir, "raw_csv")
    csv.export_transactions(read_ledger(spark, data_dir), path)
    return csv.read_transactions(spark, path)


def feed_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich valid messages with GBP amount, category, foreign currency flag and account type; quarantine the rest."""
    quarantine_feed(spark, data_dir)
    enriched_df = feed.enrich_feed(
        read_table(spark, data_dir, "txn_feed"), feed.Dimensions.read(spark, data_dir)
    )
    return enriched_df.select(
        *(
            "message_id",
            "transaction_id",
            "account_id",
            "account_type",
            "merchant",
            "category",
        ),
        *("amount", "currency", "amount_gbp", "is_foreign"),
    )


def feed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and corrected feed transactions into a stored copy of the ledger and return the merged table."""
    return (
        upsert_feed_transactions(spark, data_dir)
        .read()
        .select(*TRANSACTION_SCHEMA, "merge_action")
    )


def fx_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile booked GBP amounts against the FX rate table by currency and month."""
    return reconcile(
        read_ledger(spark, data_dir), read_table(spark, data_dir, "fx_rates")
    )
