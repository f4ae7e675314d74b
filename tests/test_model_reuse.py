"""Tests for saved detectors on holdout data, feature subsets, explanations, drift and backtests."""

from datetime import datetime

import numpy as np
import pytest

from ledgersift.config import Settings
from ledgersift.detectors.fences import fit_fences
from ledgersift.detectors.parameters import load_parameters
from ledgersift.detectors.standalone import OutlierDetector, SavedOutlierDetector
from ledgersift.evaluation.walk_forward import fit_monthly_fences
from ledgersift.features.drift import compute_feature_drift
from ledgersift.features.table import MODEL_FEATURES, build_features
from ledgersift.plans import detectors
from ledgersift.plans.features_sql import FITTED_CODE_LOOKUP, TRANSACTIONS
from ledgersift.plans.loading_sql import MERGED_TRANSACTIONS
from ledgersift.plans.workspace import output_path
from tests import brute_force
from tests.made_up import make_dataframe, make_payment, write_tables
from tests.support import (
    assert_same_rows,
    index_by,
    schema_ddl,
    query_duckdb,
    to_records,
)

ENCODED_COLUMNS = ("merchant", "channel", "ip_country", "category")
ENCODED_FEATURE_INDICES = [
    MODEL_FEATURES.index(f"{name}_enc") for name in ENCODED_COLUMNS
]


def column(rows_by_id, ids, name):
    return np.array([rows_by_id[key][name] for key in ids])


def residuals(training, rows):
    """Return the residuals of ``rows`` under a standardised 10-component PCA, and the training standard deviations."""
    stds = np.where(training.std(axis=0) > 1e-9, training.std(axis=0), 1)
    components = np.linalg.svd(brute_force.standardise(training), full_matrices=False)[
        2
    ][:10]
    scaled = (rows - training.mean(axis=0)) / stds
    return scaled - scaled @ components.T @ components, stds


@pytest.fixture(scope="module")
def periods(small_dir, tmp_path_factory):
    """Return the training features, holdout ids and holdout features, using the training categorical encodings."""

    def build_period_features(comparison_op):
        rows = query_duckdb(
            small_dir,
            f"FROM ({TRANSACTIONS}) WHERE txn_ts {comparison_op} DATE '2024-04-01'",
        )
        return brute_force.feature_matrix(
            write_tables(tmp_path_factory.mktemp("period"), bank_transactions=rows)
        )

    (_, training), (ids, holdout) = build_period_features("<"), build_period_features(
        ">="
    )
    encodings = index_by("transaction_id", query_duckdb(small_dir, FITTED_CODE_LOOKUP))
    holdout[:, ENCODED_FEATURE_INDICES] = [
        [encodings[key][f"{name}_enc"] for name in ENCODED_COLUMNS] for key in ids
    ]
    return training, ids, holdout


def test_saved_detectors_score_holdout_with_training_encodings(
    spark, small_dir, periods
):
    training, ids, holdout = periods
    scored_df = detectors.saved_detector_scoring(spark, small_dir)
    actual = index_by("transaction_id", scored_df)
    params = load_parameters(
        spark,
        f"{output_path(spark, small_dir, 'history_forest')}/v000000000/parameters.json",
    )
    scorers = {
        ("raw_score", "iso_forest"): lambda rows: params["forest"].raw_scores(
            params["scaler"].apply(rows)
        ),
        ("reconstruction_error", "autoencoder"): lambda rows: np.square(
            residuals(training, rows)[0]
        ).mean(axis=1),
    }
    for (raw_column, name), scorer in scorers.items():
        assert column(actual, ids, raw_column) == pytest.approx(scorer(holdout))
        assert (
            column(actual, ids, f"flag_{name}")
            == (scorer(holdout) > np.quantile(scorer(training), 0.95))
        ).all()
        assert column(actual, ids, f"score_{name}").max() == pytest.approx(1)
    assert (
        column(actual, ids, "unseen_values")
        == (holdout[:, ENCODED_FEATURE_INDICES] < 0).sum(axis=1)
    ).all()
    assert len(actual) == len(ids) and schema_ddl(scored_df) == (
        "transaction_id string, unseen_values int, raw_score double, score_iso_forest double, flag_iso_forest int, "
        "reconstruction_error double, score_autoencoder double, flag_autoencoder int"
    )


def test_saved_outlier_detector_uses_training_scaler_and_batch_neighbours(
    spark, small_dir, periods, tmp_path
):
    rows = query_duckdb(
        small_dir, f"FROM ({TRANSACTIONS}) WHERE txn_ts >= DATE '2024-04-01'"
    )
    ids, batch = brute_force.feature_matrix(
        write_tables(tmp_path, bank_transactions=rows)
    )
    q1, median, q3 = np.quantile(periods[0], [0.25, 0.5, 0.75], axis=0)
    points = (batch - median) / np.where(q3 - q1 > 1e-9, q3 - q1, 1)
    scored_df = detectors.saved_lof_scoring(spark, small_dir)
    actual = index_by("transaction_id", scored_df)
    factors = column(actual, ids, "outlier_factor")
    assert column(actual, ids, "center_distance") == pytest.approx(
        np.linalg.norm(points, axis=1)
    )
    assert (
        np.mean(np.abs(factors / brute_force.outlier_factors(points) - 1) <= 0.1)
        >= 0.98
    )
    assert column(actual, ids, "score_lof") == pytest.approx(
        brute_force.min_max_scale(factors)
    )
    assert (
        column(actual, ids, "flag_lof") == (factors > np.quantile(factors, 0.95))
    ).all()
    assert len(actual) == len(ids) and set(column(actual, ids, "feature_count")) == {34}
    assert schema_ddl(scored_df) == (
        "transaction_id string, feature_count int, center_distance double, "
        "outlier_factor double, score_lof double, flag_lof int"
    )


def test_saved_outlier_detector_preserves_features_and_settings(spark, tmp_path):
    df = spark.range(50).selectExpr(
        "STRING(id) AS transaction_id", "1D * id * id AS amount_gbp", "id % 7 AS month"
    )
    store = SavedOutlierDetector(spark, str(tmp_path))
    store.save(
        OutlierDetector.fit(
            df.where("month > 2"), Settings(neighbours=3, contamination=0.2)
        )
    )
    actual = index_by(
        "transaction_id",
        store.load().score(df.selectExpr("*", "hash(transaction_id) AS vel_1h")),
    )
    points = store.load().scaler.apply(np.array([[n % 7, n * n] for n in range(50)]))
    ids = list(map(str, range(50)))
    assert column(actual, ids, "outlier_factor") == pytest.approx(
        brute_force.outlier_factors(points, 3)
    )
    assert (
        column(actual, ids, "flag_lof").sum() == 10
        and actual["0"]["feature_count"] == 2
    )
    with pytest.raises(ValueError, match="month"):
        store.load().score(df.drop("month"))
    with pytest.raises(ValueError, match="no transactions"):
        OutlierDetector.fit(df.limit(0))


def test_feature_drift_matches_reference_ks_and_psi(spark, small_dir, periods):
    expected = []
    for name, old, new in zip(
        MODEL_FEATURES, *(np.sort(rows.round(6), axis=0).T for rows in periods[::2])
    ):
        values = np.union1d(old, new)
        cdf_diff = np.searchsorted(old, values, "right") / len(old) - np.searchsorted(
            new, values, "right"
        ) / len(new)
        deciles = np.unique([old[-(-k * len(old) // 10) - 1] for k in range(1, 10)])
        p, q = (
            np.maximum(
                np.bincount(np.searchsorted(deciles, v), minlength=10) / len(v), 1e-4
            )
            for v in (old, new)
        )
        row_counts = {
            "feature": name,
            "training_rows": len(old),
            "batch_rows": len(new),
        }
        expected.append(
            row_counts
            | {
                "ks_distance": np.abs(cdf_diff).max(),
                "psi": ((q - p) * np.log(q / p)).sum(),
            }
        )
    assert_same_rows(detectors.feature_drift_report(spark, small_dir), expected)

    months_df = spark.range(5).toDF("month")
    assert [
        tuple(row)
        for row in compute_feature_drift(months_df.limit(0), months_df).collect()
    ] == [("month", 0, 5, None, None)]


def test_explanations_decompose_reconstruction_error_by_feature(spark, small_dir):
    ids, matrix = brute_force.feature_matrix(small_dir)
    pca_residuals, stds = residuals(matrix, matrix)
    errors = np.square(pca_residuals).sum(axis=1)
    actual = to_records(detectors.reconstruction_explanations(spark, small_dir))
    flagged = np.flatnonzero(errors > np.quantile(errors, 0.95))
    assert len(actual) == 34 * len(flagged)
    for i in flagged:
        by_feature = index_by(
            "feature", [row for row in actual if row["transaction_id"] == ids[i]]
        )
        assert column(by_feature, MODEL_FEATURES, "feature_value") == pytest.approx(
            matrix[i], abs=1e-9
        )
        assert column(by_feature, MODEL_FEATURES, "expected_value") == pytest.approx(
            matrix[i] - pca_residuals[i] * stds
        )
        shares = column(by_feature, MODEL_FEATURES, "error_share")
        assert shares == pytest.approx(
            np.square(pca_residuals[i]) / errors[i], abs=1e-9
        )
        assert column(by_feature, MODEL_FEATURES, "rank")[
            np.argsort(-shares, kind="stable")
        ].tolist() == list(range(1, 35))


def test_detectors_use_only_available_features(spark, small_dir):
    ids, matrix = brute_force.feature_matrix(small_dir)
    matrix = matrix[
        :,
        [
            not any(part in name for part in ("device", "ip_", "compliance"))
            for name in MODEL_FEATURES
        ],
    ]
    scored_df = detectors.partial_feature_detection(spark, small_dir)
    actual = index_by("transaction_id", scored_df)
    assert len(actual) == len(ids) and set(column(actual, ids, "feature_count")) == {28}
    errors = np.square(residuals(matrix, matrix)[0]).mean(axis=1)
    assert column(actual, ids, "reconstruction_error") == pytest.approx(errors)
    exact_factors = brute_force.outlier_factors(brute_force.robust_scale(matrix))
    assert (
        np.mean(
            np.abs(column(actual, ids, "outlier_factor") / exact_factors - 1) <= 0.1
        )
        >= 0.98
    )
    assert column(actual, ids, "flag_iso_forest").mean() == pytest.approx(
        0.05, abs=0.001
    )
    assert schema_ddl(scored_df).startswith(
        "transaction_id string, feature_count int, raw_score double, "
    )


def test_extreme_amount_causes_no_precision_loss_in_later_windows(strained):
    rows = [
        make_payment(0, 0, 1e300),
        *(make_payment(n, 40 * n, 7.01) for n in range(1, 101)),
    ]
    actual = index_by(
        "transaction_id", build_features(make_dataframe(strained, rows)).rows
    )
    ids = sorted(actual)
    assert column(actual, ids, "amt_vel_1h").tolist() == [0, 1e300, *[7.01] * 99]
    for name in ("amount_zscore", "cat_amount_zscore"):
        assert column(actual, ids, name) == pytest.approx([10, *[-0.1] * 100])


def test_monthly_fences_are_fitted_without_exploding_transactions(spark):
    rows = [
        make_payment(
            n, txn_ts=datetime(2019 + n % 5, 1 + n % 12, 9), pounds=n * 37 % 1009 / 4
        )
        for n in range(3_000)
    ]
    month_expr = "trunc(DATE(txn_ts), 'MONTH')"
    dated_df = make_dataframe(spark, rows).selectExpr(
        "*", f"{month_expr} AS month_start", f"{month_expr} AS known_after"
    )
    fences_df = fit_monthly_fences(dated_df)
    assert "Generate" not in fences_df._jdf.queryExecution().executedPlan().toString()
    actual = index_by("month_start", fences_df)
    latest = {
        name: value
        for name, value in actual[max(actual)].items()
        if name != "month_start"
    }
    assert len(actual) == 59 and [latest] == to_records(
        fit_fences(dated_df.where("month_start < DATE '2023-12-01'"))
    )
