"""Jobs that evaluate a detector against ground-truth labels. They use the z-score detector unless noted otherwise."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgersift.detectors.zscore import zscore_results
from ledgersift.evaluation import flags, ranking
from ledgersift.evaluation.thresholds import sweep_thresholds
from ledgersift.evaluation.walk_forward import walk_forward
from ledgersift.plans.workspace import output_path
from ledgersift.reports.metrics import publish_metrics, read_metrics
from ledgersift.sources.tables import read_ledger, create_small_dataframe


def _load_labelled_scores(spark: SparkSession, data_dir: str, *keep: str) -> DataFrame:
    return zscore_results(read_ledger(spark, data_dir), "true_label", *keep)


def confusion_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the confusion matrix, precision, recall and F1 as JSON, then read them back and return them."""
    metrics = flags.confusion_metrics(_load_labelled_scores(spark, data_dir))
    path = output_path(spark, data_dir, "zscore_metrics.json")
    publish_metrics(spark, path, metrics.first().asDict())
    published = read_metrics(spark, path)
    return create_small_dataframe(
        spark, dict(metrics.dtypes), [[published[name] for name in metrics.columns]]
    )


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC, average precision and PR AUC."""
    return ranking.ranking_metrics(_load_labelled_scores(spark, data_dir))


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC AUC and average precision per month from binned scores."""
    return ranking.approximate_monthly_areas(
        _load_labelled_scores(spark, data_dir, "txn_ts")
    )


def roc_pr_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every point on the ROC and precision-recall curves."""
    return ranking.curves(_load_labelled_scores(spark, data_dir))


def recall_by_anomaly_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recall for each anomaly type."""
    return flags.recall_by_type(_load_labelled_scores(spark, data_dir, "anomaly_type"))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute alert volume and detection quality at each alert threshold."""
    return sweep_thresholds(_load_labelled_scores(spark, data_dir))


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the IQR detector, refitting it at the start of every month."""
    return walk_forward(read_ledger(spark, data_dir))
