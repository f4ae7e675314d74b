"""Data profiling of raw transactions before anomaly detection."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgersift.functions.columns import derive, named, union_all
from ledgersift.operators.slices import slice_by
from ledgersift.reports.distributions import histogram_by_label
from ledgersift.reports.summary import top
from ledgersift.sources.scratch import materialise
from ledgersift.sources.tables import deduplicate_transactions

AMOUNT_BINS = 60
TOP_VALUES = {"category": 10, "currency": 8}


def overview(transactions: DataFrame) -> DataFrame:
    """Return a one-row summary of row, transaction and account counts, time range and labelled anomalies."""
    row_counts_df = transactions.groupBy(
        "transaction_id", "account_id", "txn_ts", "true_label"
    ).agg(*named(copies="count(*)"))
    return row_counts_df.agg(
        *named(
            input_rows="coalesce(sum(copies), 0)",
            transactions="count(*)",
            accounts="count(DISTINCT account_id)",
            without_account="count_if(account_id IS NULL)",
            first_ts="min(txn_ts)",
            last_ts="max(txn_ts)",
            labelled="count(true_label)",
            true_anomalies="count_if(true_label = 1)",
            anomaly_pct="bround(try_divide(100 * count_if(true_label = 1), count(true_label)), 1)",
        )
    )


def amount_histogram(transactions: DataFrame) -> DataFrame:
    """Compute the amount distribution for normal and anomalous transactions."""
    deduplicated_df = deduplicate_transactions(transactions, "amount_gbp", "true_label")
    return histogram_by_label(
        deduplicated_df, "amount_gbp", AMOUNT_BINS, steps=100, like=transactions
    ).drop("density")


def top_values(transactions: DataFrame) -> DataFrame:
    """Rank the most frequent categories and currencies and all true anomaly types, with shares among those listed."""
    stack_args = "'category', category, 'currency', currency, 'anomaly_type', IF(true_label = 1, anomaly_type, NULL)"
    counts_df = (
        deduplicate_transactions(
            transactions, "category", "currency", "anomaly_type", "true_label"
        )
        .selectExpr(f"stack(3, {stack_args}) AS (dimension, value)")
        .where("value IS NOT NULL")
        .groupBy("dimension", "value")
        .agg(*named(transactions="count(*)", descending="-count(*)"))
    )
    counts_df = materialise(counts_df, "counts")
    top_value_dfs = [
        derive(
            top(
                counts_df.where(f"dimension = '{dimension}'"),
                limit,
                "descending",
                "value",
            ),
            total="sum(transactions) OVER ()",
        )
        for dimension, limit in TOP_VALUES.items()
    ]
    anomaly_types = slice_by(
        counts_df.where("dimension = 'anomaly_type'"),
        ["dimension"],
        ["descending", "value"],
    )
    anomaly_types = anomaly_types.with_running_sums(_n="1", _all="transactions").derive(
        rank="INT(_n_before + 1)", total="_all_total"
    )
    return union_all(*top_value_dfs, anomaly_types.result()).selectExpr(
        "dimension",
        "rank",
        "value",
        "transactions",
        "100 * transactions / total AS share_pct",
    )


def hourly_label_counts(transactions: DataFrame) -> DataFrame:
    """Count labelled transactions by hour of day and label."""
    labelled_df = deduplicate_transactions(
        transactions.where("true_label IS NOT NULL"), "txn_ts", "true_label"
    )
    return labelled_df.groupBy(*named(hour="hour(txn_ts)"), "true_label").agg(
        *named(transactions="count(*)")
    )
