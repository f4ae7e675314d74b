"""Triage without trained models, using the z-score and IQR detectors with equal weights."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame

from ledgersift.config import Settings
from ledgersift.detectors.ensemble import with_ensemble_prediction
from ledgersift.detectors.fences import fit_fences, with_iqr_scores
from ledgersift.detectors.zscore import with_zscore_prediction
from ledgersift.features.behaviour import with_account_zscore
from ledgersift.features.compliance import compliance_rules
from ledgersift.features.groups import with_feature_groups
from ledgersift.features.velocity import transaction_counts
from ledgersift.functions.columns import flag
from ledgersift.functions.risk import ALERT_REASONS
from ledgersift.operators.timeline import build_account_timeline
from ledgersift.session import run_in_parallel
from ledgersift.sources.scratch import materialise

WEIGHTS = {"zscore": 0.5, "iqr": 0.5}


def triage(transactions: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Return each transaction's ``score``, ``is_anomaly``, ``risk_level`` and ``alert_reason``."""
    timeline, fences = run_in_parallel(
        transactions.sparkSession,
        lambda: build_account_timeline(transactions, "device_id", "is_foreign"),
        lambda: materialise(fit_fences(transactions), "fences"),
    )
    flags = {
        name: flag(rule)
        for name, rule in compliance_rules(asdict(settings.limits)).items()
        if name in ALERT_REASONS
    }
    df = (
        with_account_zscore(with_feature_groups(timeline, transaction_counts(1)))
        .derive(**flags)
        .result()
    )
    df = with_iqr_scores(
        with_zscore_prediction(df, settings.zscore_threshold), fences, like=transactions
    )
    return with_ensemble_prediction(df, settings, WEIGHTS).selectExpr(
        "transaction_id",
        "ensemble_score AS score",
        "is_anomaly",
        "risk_level",
        "alert_reason",
    )
