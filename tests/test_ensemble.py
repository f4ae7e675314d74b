import json
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from ledgersift.config import DETECTORS, ComplianceLimits, Settings
from ledgersift.detectors.ensemble import detect, with_ensemble_prediction
from ledgersift.detectors.registry import ModelRegistry
from ledgersift.plans.detectors_sql import FENCE_SCORE, FENCES, ZSCORE_PREDICTIONS
from ledgersift.plans.features_sql import TRANSACTIONS
from ledgersift.sources import files
from ledgersift.sources.scratch import materialise
from tests import brute_force
from tests.made_up import make_dataframe, make_payment
from tests.support import assert_same_rows, index_by, query_duckdb, to_records

STANDARD_WEIGHTS = {
    "zscore": 0.10,
    "iqr": 0.10,
    "iso_forest": 0.35,
    "autoencoder": 0.25,
    "lof": 0.20,
}
REASONS = {
    "flag_zscore": "High z-score",
    "flag_iqr": "IQR outlier",
    "flag_iso_forest": "Isolation Forest",
    "flag_autoencoder": "Reconstruction error",
    "flag_lof": "LOF outlier",
    "flag_over_10k": "Amount ≥ £10,000",
    "flag_unknown_device": "Unknown device",
    "flag_high_vel_1h": "High velocity (1h)",
    "flag_night_tx": "Night transaction",
    "flag_foreign_tx": "Foreign currency",
}


@pytest.fixture(scope="module")
def results(fitted):
    return materialise(fitted.results, "test")


def column(rows, name):
    return np.array([row[name] for row in rows])


def test_results_combine_all_five_detectors(results, small_dir):
    rows = sorted(to_records(results), key=lambda row: row["transaction_id"])
    assert_same_rows(
        results.select(*query_duckdb(small_dir, ZSCORE_PREDICTIONS)[0]),
        query_duckdb(small_dir, ZSCORE_PREDICTIONS),
    )
    iqr_query = f"""
        SELECT transaction_id, {FENCE_SCORE} AS score_iqr
        FROM ({TRANSACTIONS}) LEFT JOIN ({FENCES}) USING (account_id)"""
    assert_same_rows(
        results.select("transaction_id", "score_iqr"),
        query_duckdb(small_dir, iqr_query),
    )
    scores = column(rows, "ensemble_score")
    assert np.allclose(
        scores,
        sum(
            weight * column(rows, f"score_{name}")
            for name, weight in STANDARD_WEIGHTS.items()
        ),
    )
    assert (column(rows, "is_anomaly") == (scores >= 0.45)).all() and column(
        rows, "is_anomaly"
    ).any()
    assert all(0 <= row[f"score_{name}"] <= 1 for row in rows for name in DETECTORS)
    assert all(
        0.045 <= column(rows, f"flag_{name}").mean() <= 0.055
        for name in ("iso_forest", "autoencoder", "lof")
    )
    assert all(
        row["alert_reason"]
        == ("; ".join(REASONS[flag] for flag in REASONS if row[flag]) or "—")
        for row in rows
    )
    assert brute_force.roc_auc(scores, column(rows, "true_label")) > 0.75


@pytest.mark.parametrize(
    "score, is_large, unknown_device, monotone, level, is_anomaly",
    [
        (0.30, 0, 0, False, "Low", 0),
        (0.300001, 0, 0, False, "Medium", 0),
        (0.45, 0, 0, False, "Medium", 1),
        (0.65, 0, 0, False, "High", 1),
        (0.650001, 0, 0, False, "Critical", 1),
        (0.0, 1, 0, False, "Critical", 0),
        (0.9, 1, 1, False, "High", 1),
        (0.9, 0, 1, True, "Critical", 1),
        (0.1, 0, 1, True, "High", 0),
    ],
)
def test_risk_level_thresholds_and_overrides(
    spark, score, is_large, unknown_device, monotone, level, is_anomaly
):
    df = spark.sql(
        f"SELECT {score}D AS score_lof, {is_large} AS flag_over_10k, {unknown_device} AS flag_unknown_device"
    )
    prediction = with_ensemble_prediction(
        df, Settings(monotone_overrides=monotone), {"lof": 1.0}
    ).first()
    assert (prediction.risk_level, prediction.is_anomaly) == (level, is_anomaly)


def test_loaded_model_reproduces_original_scores(spark, small_dir, results, registry):
    transactions_df = spark.read.parquet(f"{small_dir}/bank_transactions.parquet")
    mtimes_before = {
        path: path.stat().st_mtime_ns for path in Path(registry.folder).rglob("*")
    }
    assert_same_rows(
        detect(transactions_df.repartition(5), registry.load()),
        results,
        tolerance=1e-13,
    )
    assert mtimes_before == {
        path: path.stat().st_mtime_ns for path in Path(registry.folder).rglob("*")
    }


def test_registry_describes_saved_model(results, registry):
    summary = index_by("detector", registry.describe())
    rows = to_records(results)
    num_accounts = len({row["account_id"] for row in rows} - {None})
    assert [summary[name]["model_size"] for name in DETECTORS] == [
        None,
        num_accounts,
        200,
        10,
        20,
    ]
    assert all(
        summary[name]["training_flagged"] == column(rows, f"flag_{name}").sum()
        for name in DETECTORS
    )
    assert summary["lof"]["cutoff"] == pytest.approx(
        np.quantile(column(rows, "outlier_factor"), 0.95)
    )


def test_save_overwrites_existing_model(spark, fitted, tmp_path):
    registry = ModelRegistry(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        registry.load()
    registry.save(fitted)
    strict_settings = Settings(
        score_threshold=0.2, limits=ComplianceLimits(velocity_1h_threshold=2)
    )
    registry.save(
        fitted._replace(model=replace(fitted.model, settings=strict_settings))
    )
    assert registry.load().settings == strict_settings


@pytest.mark.parametrize("count", [0, 1, 6])
def test_tiny_unlabelled_batches_are_scored(spark, count):
    batch_df = make_dataframe(
        spark, [make_payment(n, 90 * n, 5.0 + n**3) for n in range(count)]
    ).drop("true_label", "anomaly_type")
    rows = to_records(detect(batch_df))
    assert len(rows) == count and all(0 <= row["ensemble_score"] <= 1 for row in rows)


@pytest.mark.parametrize(
    "values",
    [
        {"contamination": 0},
        {"score_threshold": 2},
        {"weights": {"lof": 1}},
        {"weights": dict.fromkeys(DETECTORS, 1)},
    ],
)
def test_invalid_settings_are_rejected(values):
    with pytest.raises(ValueError):
        Settings(**values)


def test_incomplete_transactions_raise_descriptive_errors(spark):
    with pytest.raises(ValueError, match="device_id"):
        detect(make_dataframe(spark, [make_payment(1)]).drop("device_id"))
    with pytest.raises(Exception, match="a row has no txn_ts"):
        detect(make_dataframe(spark, [make_payment(1, txn_ts=None)]))
