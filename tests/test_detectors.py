"""Test the trained detectors and approximate jobs against brute-force references."""

import numpy as np
import pytest

from ledgersift.config import Settings
from ledgersift.detectors.forest import average_path_length, fit_forest
from ledgersift.detectors.parameters import load_parameters
from ledgersift.detectors.scaling import fit_robust_scaler
from ledgersift.features.table import MODEL_FEATURES
from ledgersift.plans import detectors, evaluation, features
from ledgersift.plans.detectors_sql import SCORED
from ledgersift.plans.features_sql import TRANSACTIONS
from ledgersift.plans.workspace import output_path
from tests import brute_force
from tests.made_up import make_edge_case_ledger, make_payment, write_tables
from tests.support import assert_same_rows, index_by, query_duckdb, to_records


def columns(df, ids, *names):
    rows = index_by("transaction_id", df)
    assert sorted(rows) == ids
    return [np.array([rows[key][name] for key in ids]) for name in names]


def load_labels(data_dir, ids):
    return columns(query_duckdb(data_dir, TRANSACTIONS), ids, "true_label")[0]


@pytest.fixture(scope="module")
def medium(medium_dir):
    return brute_force.feature_matrix(medium_dir)


@pytest.fixture(scope="module")
def exact_factors(medium):
    return brute_force.outlier_factors(brute_force.robust_scale(medium[1]))


def assert_exact_lof(df, ids, expected):
    factors, scores, flags = columns(df, ids, "outlier_factor", "score_lof", "flag_lof")
    assert factors == pytest.approx(expected, rel=1e-9)
    assert scores == pytest.approx(brute_force.min_max_scale(expected), abs=1e-9)
    assert (flags == (expected > np.quantile(expected, 0.95))).all()


def test_exact_outlier_factors(spark, medium_dir, medium, exact_factors):
    assert_exact_lof(
        detectors.lof_detector(spark, medium_dir), medium[0], exact_factors
    )


def test_exact_outlier_factors_on_edge_cases(strained, awkward_dir):
    ids, matrix = brute_force.feature_matrix(awkward_dir)
    expected = brute_force.outlier_factors(brute_force.robust_scale(matrix))
    assert_exact_lof(detectors.lof_detector(strained, awkward_dir), ids, expected)


def test_approximate_outlier_factors(spark, medium_dir, medium, exact_factors):
    factors, flags = columns(
        detectors.approx_lof_detector(spark, medium_dir),
        medium[0],
        "outlier_factor",
        "flag_lof",
    )
    assert np.mean(np.abs(factors / exact_factors - 1) <= 0.1) >= 0.98
    assert flags[exact_factors > np.quantile(exact_factors, 0.95)].mean() >= 0.9
    assert 0.045 <= flags.mean() <= 0.055


def test_approximate_neighbours(spark, medium_dir, medium):
    ids = medium[0]
    points = brute_force.robust_scale(medium[1])
    edges = (
        detectors.approx_nearest_neighbours(spark, medium_dir)
        .orderBy("transaction_id", "rank")
        .toArrow()
    )
    src, dst = (
        np.searchsorted(ids, edges[name].to_pylist()).reshape(-1, 20)
        for name in ("transaction_id", "neighbour_id")
    )
    distances = edges["distance"].to_numpy().reshape(-1, 20)
    assert (src == np.arange(len(ids))[:, None]).all() and (src != dst).all()
    assert (np.diff(np.sort(dst)) > 0).all() and (np.diff(distances) >= 0).all()
    assert np.allclose(distances, np.linalg.norm(points[src] - points[dst], axis=2))
    assert (
        np.mean(
            distances[::10]
            <= brute_force.neighbours(points, 21, points[::10])[1][:, -1:] + 1e-9
        )
        >= 0.95
    )


def test_principal_components(spark, awkward_dir):
    points = brute_force.standardise(brute_force.feature_matrix(awkward_dir)[1])
    _, singular_values, components = np.linalg.svd(points, full_matrices=False)
    variances = singular_values**2 / (len(points) - 1)
    expected = [
        {
            "component": i + 1,
            "feature": name,
            "loading": loading * np.sign(component[np.abs(component).argmax()]),
            "explained_variance": variances[i],
            "variance_ratio": variances[i] / variances.sum(),
        }
        for i, component in enumerate(components[:10])
        for name, loading in zip(MODEL_FEATURES, component)
    ]
    assert_same_rows(detectors.principal_components_fit(spark, awkward_dir), expected)


def test_reconstruction_errors(spark, medium_dir, medium):
    points = brute_force.standardise(medium[1])
    top_components = np.linalg.svd(points, full_matrices=False)[2][:10]
    expected = ((points - points @ top_components.T @ top_components) ** 2).mean(axis=1)
    actual = detectors.reconstruction_detector(spark, medium_dir)
    errors, scores, flags = columns(
        actual,
        medium[0],
        "reconstruction_error",
        "score_autoencoder",
        "flag_autoencoder",
    )
    assert np.allclose(errors, expected, rtol=1e-9) and np.allclose(
        scores, expected / expected.max()
    )
    assert (flags == (expected > np.quantile(expected, 0.95))).all()


def test_low_rank_data_has_zero_reconstruction_error(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, bank_transactions=[make_payment(n, 500 * n, 3.0**n) for n in range(8)]
    )
    rows = to_records(
        detectors.reconstruction_detector(spark, data_dir).drop("transaction_id")
    )
    assert len(rows) == 8 and {value for row in rows for value in row.values()} == {0}


def reference_forest_scores(points, rng):
    def path_lengths(sample, rows, depth):
        varying_features = np.flatnonzero(np.ptp(sample, axis=0) > 1e-9)
        if depth == 8 or not len(varying_features):
            return np.full(len(rows), depth + average_path_length(len(sample)))
        feature = rng.choice(varying_features)
        threshold = rng.uniform(sample[:, feature].min(), sample[:, feature].max())
        result = np.empty(len(rows))
        left = points[rows, feature] <= threshold
        result[left] = path_lengths(
            sample[sample[:, feature] <= threshold], rows[left], depth + 1
        )
        result[~left] = path_lengths(
            sample[sample[:, feature] > threshold], rows[~left], depth + 1
        )
        return result

    lengths = [
        path_lengths(rng.choice(points, 256, replace=False), np.arange(len(points)), 0)
        for _ in range(200)
    ]
    return 2 ** (-np.mean(lengths, axis=0) / average_path_length(256))


def test_forest_matches_reference_and_can_be_reloaded(spark, medium_dir, medium):
    ids, matrix = medium
    actual = detectors.isolation_forest_detector(spark, medium_dir)
    raw, scores, flags = columns(
        actual, ids, "raw_score", "score_iso_forest", "flag_iso_forest"
    )
    expected = reference_forest_scores(
        brute_force.robust_scale(matrix), np.random.default_rng(1)
    )
    assert (
        np.corrcoef(raw.argsort().argsort(), expected.argsort().argsort())[0, 1] > 0.95
    )
    assert raw.mean() == pytest.approx(expected.mean(), abs=0.015)
    assert brute_force.roc_auc(raw, load_labels(medium_dir, ids)) > 0.75
    assert (
        np.allclose(scores, brute_force.min_max_scale(raw))
        and (flags == (raw > np.quantile(raw, 0.95))).all()
    )
    saved = load_parameters(
        spark, output_path(spark, medium_dir, "isolation_forest.json")
    )
    assert (saved["forest"].raw_scores(saved["scaler"].apply(matrix)) == raw).all()


def test_average_path_length():
    assert [average_path_length(size) for size in (0, 1, 2)] == [0, 0, 1]
    assert average_path_length(256) == pytest.approx(10.2448, abs=1e-4)


def test_forest_ignores_input_order_and_labels(spark, awkward_dir, tmp_path):
    reordered_dir = write_tables(
        tmp_path,
        bank_transactions=[
            row | {"true_label": None} for row in make_edge_case_ledger()[::-1]
        ],
    )
    assert_same_rows(
        *(
            detectors.isolation_forest_detector(spark, path)
            for path in (awkward_dir, reordered_dir)
        ),
        tolerance=0,
    )


def test_scores_with_swaps_match_scoring_swapped_rows(spark, awkward_dir):
    features_df = features.feature_table_build(spark, awkward_dir)
    scaler = fit_robust_scaler(features_df)
    forest = fit_forest(features_df, scaler, Settings(trees=20))
    points = scaler.apply(brute_force.feature_matrix(awkward_dir)[1])
    replacements = np.random.default_rng(0).permutation(points)
    actual = forest.raw_scores_with_swaps(points, replacements)
    for feature_idx in range(len(MODEL_FEATURES) + 1):
        swapped = np.where(
            np.arange(len(MODEL_FEATURES)) == feature_idx, replacements, points
        )
        assert (actual[:, feature_idx] == forest.raw_scores(swapped)).all()


def verify_permutation_importance(spark, data_dir):
    """Check each feature's importance against a NumPy reference and return the job's rows sorted by rank."""
    actual = index_by("feature", detectors.permutation_importance(spark, data_dir))
    features_df = features.feature_table_build(spark, data_dir)
    scaler = fit_robust_scaler(features_df)
    forest = fit_forest(features_df, scaler, Settings())
    ids, matrix = brute_force.feature_matrix(data_dir)
    (hashes,) = columns(
        features_df.selectExpr(
            "transaction_id", "xxhash64(transaction_id, 42L) AS draw"
        ),
        ids,
        "draw",
    )
    labels = load_labels(data_dir, ids)
    row_order = [i for i in np.argsort(hashes) if labels[i] is not None]
    points, labels = scaler.apply(matrix)[row_order], labels[row_order]
    baseline = brute_force.roc_auc(forest.raw_scores(points), labels)
    for feature_idx, name in enumerate(MODEL_FEATURES):
        shuffled = points.copy()
        shuffled[:, feature_idx] = np.roll(points[:, feature_idx], 1)
        permuted = brute_force.roc_auc(forest.raw_scores(shuffled), labels)
        metrics = [
            actual[name][column]
            for column in (
                "evaluated_rows",
                "baseline_auc",
                "permuted_auc",
                "importance",
            )
        ]
        assert metrics == pytest.approx(
            [len(row_order), baseline, permuted, baseline - permuted], abs=1e-12
        )
    ranked = sorted(actual.values(), key=lambda row: row["rank"])
    assert ranked == sorted(
        ranked, key=lambda row: (-row["importance"], row["feature"])
    )
    return ranked


def test_permutation_importance(spark, small_dir):
    assert verify_permutation_importance(spark, small_dir)[0]["importance"] > 0


def test_predictive_feature_ranks_first_and_constant_feature_has_zero_importance(
    spark, tmp_path
):
    # With null account IDs, the channel affects no other feature, and many rows have tied scores.
    rows = [
        make_payment(
            n,
            60 * (n % 7),
            10.0 + n % 3,
            account_id=None,
            **({"channel": "atm", "true_label": 1} if n % 25 == 0 else {}),
        )
        for n in range(600)
    ]
    ranked = verify_permutation_importance(
        spark,
        write_tables(
            tmp_path, bank_transactions=[*rows, make_payment(600, true_label=None)]
        ),
    )
    assert ranked[0]["feature"] == "channel_enc" and ranked[0]["importance"] > 0.3
    assert index_by("feature", ranked)["merchant_enc"]["importance"] == 0


def assert_within_rank(estimate, values, probability, error):
    ordered, count = np.sort(values), len(values)
    low, high = np.clip(
        [
            np.floor((probability - error) * count),
            np.ceil((probability + error) * count + 1),
        ],
        1,
        count,
    )
    assert ordered[int(low) - 1] - 1e-9 <= estimate <= ordered[int(high) - 1] + 1e-9


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
class TestSketches:
    @pytest.fixture
    def data_dir(self, request, tables):
        return request.getfixturevalue(tables)

    def test_fences(self, spark, data_dir):
        query = f"""
            SELECT account_id, list(amount_gbp) AS amounts
            FROM ({TRANSACTIONS}) WHERE account_id IS NOT NULL GROUP BY 1"""
        actual = index_by("account_id", detectors.approx_iqr_fences(spark, data_dir))
        exact = query_duckdb(data_dir, query)
        assert len(actual) == len(exact)
        for account in exact:
            fences = actual[account["account_id"]]
            assert fences["transactions"] == len(account["amounts"])
            assert_within_rank(fences["q1"], account["amounts"], 0.25, 0.01)
            assert_within_rank(fences["q3"], account["amounts"], 0.75, 0.01)
            assert fences["hi"] == pytest.approx(
                2.5 * fences["q3"] - 1.5 * fences["q1"]
            )

    def test_robust_scaler(self, spark, data_dir):
        actual, (ids, matrix) = index_by(
            "feature", detectors.approx_robust_scaler(spark, data_dir)
        ), brute_force.feature_matrix(data_dir)
        for name, values in zip(MODEL_FEATURES, matrix.T):
            assert actual[name]["value_count"] == len(ids)
            assert actual[name]["scale"] == (
                actual[name]["q3"] - actual[name]["q1"] or 1
            )
            for quantile, probability in {
                "q1": 0.25,
                "center": 0.5,
                "q3": 0.75,
            }.items():
                assert_within_rank(actual[name][quantile], values, probability, 0.001)

    def test_diversity(self, spark, data_dir):
        query = """
            SELECT account_id, count(DISTINCT date_trunc('month', txn_ts)) AS active_months,
                   count(DISTINCT merchant) AS merchants, count(DISTINCT ip_country) AS ip_countries
            FROM bank_transactions WHERE account_id IS NOT NULL GROUP BY 1"""
        actual = index_by(
            "account_id", features.approx_account_diversity(spark, data_dir)
        )
        exact = query_duckdb(data_dir, query)
        assert len(actual) == len(exact)
        for account in exact:
            estimate = actual[account["account_id"]]
            assert estimate["active_months"] == account["active_months"]
            assert all(
                estimate[name] == pytest.approx(account[name], rel=0.05)
                for name in ("merchants", "ip_countries")
            )

    def test_ranking_metrics(self, spark, data_dir):
        query = f"""
            SELECT date_trunc('month', txn_ts)::DATE AS month_start, list(score) AS scores, list(true_label) AS labels
            FROM ({SCORED}) WHERE true_label IS NOT NULL GROUP BY 1"""
        expected = [
            {
                "month_start": month,
                "positives": labels.count(1),
                "negatives": labels.count(0),
                "roc_auc": (
                    brute_force.roc_auc(scores, labels)
                    if len(set(labels)) == 2
                    else None
                ),
                "avg_precision": (
                    brute_force.average_precision(scores, labels)
                    if len(set(labels)) == 2
                    else None
                ),
            }
            for month, scores, labels in (
                row.values() for row in query_duckdb(data_dir, query)
            )
        ]
        assert_same_rows(
            evaluation.approx_ranking_metrics(spark, data_dir),
            expected,
            tolerance=0.002,
        )
