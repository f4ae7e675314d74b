"""Jobs that fit or apply a single detector or one of its components."""

from __future__ import annotations

from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from ledgersift.config import Settings
from ledgersift.detectors import fences, scaling
from ledgersift.detectors.explanations import explain_errors
from ledgersift.detectors.forest import fit_forest
from ledgersift.detectors.lof import score_outliers, scaled_points
from ledgersift.detectors.parameters import save_parameters
from ledgersift.detectors.reconstruction import fit_projection
from ledgersift.detectors.standalone import (
    OutlierDetector,
    SavedDetector,
    SavedOutlierDetector,
    fit_forest_detector,
    fit_reconstruction_detector,
)
from ledgersift.detectors.statistical import triage
from ledgersift.detectors.zscore import detect_by_zscore
from ledgersift.evaluation import importance
from ledgersift.features.codes import (
    CATEGORICAL_COLUMNS,
    ENCODED_COLUMNS,
    UNSEEN_COUNT_SQL,
    encode_categoricals,
)
from ledgersift.features.drift import compute_feature_drift
from ledgersift.features.table import (
    INPUT_COLUMNS,
    MODEL_FEATURES,
    Features,
    build_features,
    model_input,
)
from ledgersift.operators.descent import build_standalone_graph
from ledgersift.plans.workspace import IS_HISTORY, IS_HOLDOUT, output_path
from ledgersift.session import run_in_parallel
from ledgersift.sources.scratch import (
    ZSTD_OPTIONS,
    materialise_with_cleanup,
    materialise,
    scratch_scope,
)
from ledgersift.sources.tables import (
    deduplicate_transactions,
    read_ledger,
    create_small_dataframe,
)

DEVICE_OR_IP_FEATURES = (
    *("acct_ip_diversity", "ip_country_enc", "is_known_device"),
    *("is_unknown_device", "device_switched", "compliance_score"),
)


def _build_model_input(spark: SparkSession, data_dir: str, *keep: str) -> DataFrame:
    return model_input(
        build_features(read_ledger(spark, data_dir).select(*INPUT_COLUMNS, *keep)).rows,
        *keep,
    )


def _materialise_features(spark: SparkSession, data_dir: str, *keep: str) -> DataFrame:
    return materialise_with_cleanup(
        spark,
        "features",
        lambda: _build_model_input(spark, data_dir, *keep),
        ZSTD_OPTIONS,
    )


def zscore_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score amounts by their per-account z-score and flag the outliers."""
    predictions = detect_by_zscore(read_ledger(spark, data_dir))
    return predictions.select(
        "transaction_id", "account_id", "amount_zscore", "score_zscore", "flag_zscore"
    )


def iqr_fence_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save IQR fences for each account's amounts."""
    return fences.save_fences(
        fences.fit_fences(read_ledger(spark, data_dir)),
        output_path(spark, data_dir, "fences"),
    )


def approx_iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate IQR fences for each account's amounts using quantile sketches."""
    return fences.fit_approximate_fences(read_ledger(spark, data_dir))


def iqr_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the holdout set against IQR fences fitted on historical data."""
    ledger = read_ledger(spark, data_dir)
    fitted_fences = materialise(fences.fit_fences(ledger.where(IS_HISTORY)), "fences")
    holdout = ledger.where(IS_HOLDOUT)
    predictions = fences.with_iqr_scores(
        deduplicate_transactions(holdout, "account_id", "amount_gbp"),
        fitted_fences,
        like=holdout,
    )
    return predictions.select(
        "transaction_id",
        "account_id",
        "amount_gbp",
        "lo",
        "hi",
        "score_iqr",
        "flag_iqr",
    )


def statistical_risk_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a score, flag, risk tier and alert reason using only the z-score and IQR detectors."""
    return triage(read_ledger(spark, data_dir))


def robust_scaler_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save each feature's exact median and interquartile range."""
    quartiles = scaling.feature_quartiles(_materialise_features(spark, data_dir))
    scaler = scaling.Scaler.from_quartiles(quartiles)
    save_parameters(
        spark, output_path(spark, data_dir, "robust_scaler.json"), scaler=scaler
    )
    schema = {
        "feature": "string",
        "q1": "double",
        "center": "double",
        "q3": "double",
        "scale": "double",
    }
    return create_small_dataframe(
        spark,
        schema,
        (
            (name, *quartile_values, scale)
            for name, quartile_values, scale in zip(
                MODEL_FEATURES, quartiles, scaler.scale
            )
        ),
    )


def approx_robust_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's median and interquartile range using quantile sketches."""
    return scaling.approximate_robust_scaling(_build_model_input(spark, data_dir))


def standardised_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the feature vectors to zero mean and unit variance, and save the means and standard deviations."""
    features = _materialise_features(spark, data_dir)
    scaler = scaling.fit_standard_scaler(features)
    save_parameters(
        spark, output_path(spark, data_dir, "standard_scaler.json"), scaler=scaler
    )
    return features.selectExpr("transaction_id", f"{scaler.vector()} AS features")


def isolation_forest_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each transaction with an isolation forest, and save the scaler, forest and threshold."""
    detector, predictions = fit_forest_detector(_materialise_features(spark, data_dir))
    save_parameters(
        spark,
        output_path(spark, data_dir, "isolation_forest.json"),
        **detector.parameters(),
    )
    return predictions


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the drop in the isolation forest's ROC AUC when each feature is permuted."""
    settings = Settings()
    features = _materialise_features(spark, data_dir, "true_label")
    scaler = scaling.fit_robust_scaler(features)
    return importance.permutation_importance(
        features, fit_forest(features, scaler, settings), scaler, settings.seed
    )


def principal_components_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the top ten principal components, and return their loadings and variances."""
    projection = fit_projection(
        _materialise_features(spark, data_dir), Settings().components
    )
    save_parameters(
        spark, output_path(spark, data_dir, "components.json"), projection=projection
    )
    return projection.loadings(spark)


def reconstruction_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each transaction by its PCA reconstruction error, and save the components and threshold."""
    detector, predictions = fit_reconstruction_detector(
        _materialise_features(spark, data_dir)
    )
    save_parameters(
        spark,
        output_path(spark, data_dir, "reconstruction.json"),
        **detector.parameters(),
    )
    return predictions


def reconstruction_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every feature's actual value, expected value and share of the error for each reconstruction alert."""
    features = _materialise_features(spark, data_dir)
    detector, predictions = fit_reconstruction_detector(features)
    flagged = features.join(
        predictions.where("flag_autoencoder = 1"), "transaction_id", "left_semi"
    )
    return explain_errors(flagged, detector.projection)


def _materialise_period_features(
    spark: SparkSession, data_dir: str, period: str
) -> Features:
    """Materialise features built from one period alone, keeping the raw categorical columns for re-encoding."""
    df, dictionaries = build_features(
        read_ledger(spark, data_dir).where(period).select(*INPUT_COLUMNS)
    )
    return Features(
        materialise(model_input(df, *CATEGORICAL_COLUMNS), "features", ZSTD_OPTIONS),
        dictionaries,
    )


def saved_detector_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the holdout set with saved isolation forest and PCA models, fitting each on historical data if missing."""
    saved_forest = SavedDetector(spark, output_path(spark, data_dir, "history_forest"))
    saved_pca = SavedDetector(spark, output_path(spark, data_dir, "history_components"))
    get_history = cache(
        partial(_materialise_period_features, spark, data_dir, IS_HISTORY)
    )
    with scratch_scope(spark):
        for saved_detector, fit in (
            (saved_forest, fit_forest_detector),
            (saved_pca, fit_reconstruction_detector),
        ):
            if saved_detector.latest() is None:
                saved_detector.fit(fit, get_history())
    holdout = _materialise_period_features(spark, data_dir, IS_HOLDOUT).rows
    forest_scores = saved_forest.score(holdout, *ENCODED_COLUMNS).selectExpr(
        "transaction_id",
        f"{UNSEEN_COUNT_SQL} AS unseen_values",
        "raw_score",
        "score_iso_forest",
        "flag_iso_forest",
    )
    return forest_scores.join(saved_pca.score(holdout), "transaction_id")


def saved_lof_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the holdout set with a saved local outlier factor model, fitting it on historical data if missing."""
    saved_detector = SavedOutlierDetector(
        spark, output_path(spark, data_dir, "history_outlier_detector")
    )

    def load_or_fit() -> OutlierDetector:
        if saved_detector.latest() is None:
            with scratch_scope(spark):
                saved_detector.save(
                    OutlierDetector.fit(
                        _materialise_period_features(spark, data_dir, IS_HISTORY).rows
                    )
                )
        return saved_detector.load()

    detector, holdout = run_in_parallel(
        spark,
        load_or_fit,
        partial(_materialise_period_features, spark, data_dir, IS_HOLDOUT),
    )
    return detector.score(holdout.rows)


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each model feature's distribution drift between the historical and holdout periods."""
    history, holdout = run_in_parallel(
        spark,
        *(
            partial(_materialise_period_features, spark, data_dir, period)
            for period in (IS_HISTORY, IS_HOLDOUT)
        ),
    )
    return compute_feature_drift(
        history.rows,
        encode_categoricals(holdout.rows.drop(*ENCODED_COLUMNS), history.dictionaries),
    )


def partial_feature_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the three trained detectors without device and IP features, simulating a source that lacks them."""
    features = _materialise_features(spark, data_dir).drop(*DEVICE_OR_IP_FEATURES)
    # The neighbour search needs the most scratch space, so finish it before the other detectors materialise scores.
    lof_scores = OutlierDetector.fit(features).score(features).drop("center_distance")
    (_, forest_scores), (_, reconstruction_scores) = run_in_parallel(
        spark,
        partial(fit_forest_detector, features),
        partial(fit_reconstruction_detector, features),
    )
    predictions = forest_scores.join(reconstruction_scores, "transaction_id").join(
        lof_scores, "transaction_id"
    )
    return predictions.select(
        *dict.fromkeys(["transaction_id", "feature_count", *predictions.columns])
    )


def _build_scaled_points(spark: SparkSession, data_dir: str) -> DataFrame:
    features = _materialise_features(spark, data_dir)
    return scaled_points(features, scaling.fit_robust_scaler(features))


def lof_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each transaction by its exact local outlier factor."""
    return score_outliers(
        _build_scaled_points(spark, data_dir), Settings(exact_neighbours=True)
    )


def approx_lof_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each transaction by its local outlier factor, using approximate nearest neighbours."""
    return score_outliers(
        _build_scaled_points(spark, data_dir), Settings(exact_neighbours=False)
    )


def approx_nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's twenty approximate nearest neighbours, ranked by exact distance."""
    neighbours = build_standalone_graph(
        spark, partial(_build_scaled_points, spark, data_dir), Settings().neighbours
    ).lists
    return neighbours.selectExpr(
        "id", "posexplode(neighbours) AS (place, other)"
    ).selectExpr(
        "id AS transaction_id",
        "place + 1 AS rank",
        "other.id AS neighbour_id",
        "other.distance",
    )
