"""Jobs that profile the ledger or report on the z-score detector's results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgersift.detectors.zscore import SCORE_STEPS, zscore_results
from ledgersift.reports import activity, distributions, profile, summary
from ledgersift.sources.scratch import materialise
from ledgersift.sources.tables import read_ledger


def _scored(spark: SparkSession, data_dir: str, *keep: str) -> DataFrame:
    return zscore_results(read_ledger(spark, data_dir), *keep)


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise transaction volume, flag rate, risk tier counts, flagged amount and flagged accounts."""
    return summary.run_summary(_scored(spark, data_dir, "device_id"))


def top_flagged_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten accounts with the most alerts."""
    return summary.top_accounts(_scored(spark, data_dir))


def top_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty highest-scoring alerts, breaking ties by descending absolute z-score."""
    scored_df = _scored(
        spark, data_dir, "txn_ts", "merchant", "currency", "device_id", "anomaly_type"
    )
    return summary.top_alerts(scored_df, then_by=("-abs(amount_zscore)",)).selectExpr(
        *(
            "rank",
            "transaction_id",
            "account_id",
            "txn_ts",
            "merchant",
            "amount_gbp",
            "currency",
        ),
        *("risk_level", "amount_zscore AS z", "score", "anomaly_type"),
    )


def risk_tier_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions and alerts per risk tier."""
    return summary.tier_distribution(_scored(spark, data_dir, "device_id"))


def daily_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transaction count, alert count and alert rate per day."""
    return activity.daily_timeline(_scored(spark, data_dir, "txn_ts"))


def account_risk_landscape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transaction count, total spend, alert rate and maximum score per account."""
    return activity.account_landscape(_scored(spark, data_dir))


def alert_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts by day of week and hour."""
    return activity.alert_heatmap(_scored(spark, data_dir, "txn_ts"))


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute score histograms for normal and anomalous transactions."""
    scores_df = materialise(
        _scored(spark, data_dir, "true_label").select("true_label", "score"), "scores"
    )
    return distributions.score_histogram(scores_df, SCORE_STEPS)


def score_box_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for the scores in each risk tier."""
    scores_df = materialise(
        _scored(spark, data_dir, "device_id").select("risk_level", "score"), "scores"
    )
    return distributions.score_boxes(scores_df, SCORE_STEPS)


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise raw and deduplicated row counts, account count, time range and labelled anomaly rate."""
    return profile.overview(read_ledger(spark, data_dir))


def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute amount histograms for normal and anomalous transactions."""
    return profile.amount_histogram(read_ledger(spark, data_dir))


def top_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts for the most frequent categories, currencies and anomaly types."""
    return profile.top_values(read_ledger(spark, data_dir))


def hourly_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count normal and anomalous transactions by hour of day."""
    return profile.hourly_label_counts(read_ledger(spark, data_dir))
