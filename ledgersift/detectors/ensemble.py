"""Combine five detectors into one score, flag, risk level and alert reason per transaction.

Labels are never read, and results preserve all input columns. The input may be a ``StoredLedger``, whose features
are built without a shuffle. This is worthwhile when the same transactions are fitted on or scored more than once.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersift.config import DETECTORS, DECISION_SETTINGS, Settings
from ledgersift.detectors.calibration import (
    Calibration,
    calibrate,
    with_scores_and_flags,
)
from ledgersift.detectors.fences import fit_fences, with_iqr_scores
from ledgersift.detectors.forest import Forest, fit_forest
from ledgersift.detectors.lof import (
    DensityModel,
    fit_outlier_factors,
    novelty_factors,
    outlier_factors,
    scaled_points,
)
from ledgersift.detectors.measures import (
    forest_score_column,
    reconstruction_error_column,
)
from ledgersift.detectors.reconstruction import Projection, fit_projection
from ledgersift.detectors.scaling import Scaler, fit_robust_scaler
from ledgersift.detectors.zscore import with_zscore_prediction
from ledgersift.features.median import running_median
from ledgersift.features.stored_ledger import Ledger, get_features, get_transactions
from ledgersift.features.table import model_input
from ledgersift.functions.columns import (
    derive,
    double,
    flag,
    existing_columns,
    union_all,
)
from ledgersift.functions.risk import (
    ALERT_REASONS,
    alert_reason,
    risk_level,
    weighted_score,
)
from ledgersift.session import run_in_parallel
from ledgersift.sources.scratch import (
    ZSTD_OPTIONS,
    PLAIN_ENCODING_OPTIONS,
    create_ref_counted_folder,
    materialise,
    create_scratch_folder,
    scratch_scope,
    store,
)


@dataclass(frozen=True)
class EnsembleModel:
    """The fitted state of the ensemble.

    State that grows with the training data (category codes, fences, neighbours) is kept in materialised tables;
    the rest has a fixed size.
    """

    settings: Settings
    dictionaries: DataFrame
    fences: DataFrame
    scaler: Scaler
    forest: Forest
    projection: Projection
    density: DensityModel
    calibrations: Mapping[str, Calibration]

    def judging_by(self, **overrides: Any) -> EnsembleModel:
        """Return a copy with ``weights``, ``score_threshold`` or any other ``DECISION_SETTINGS`` overridden."""
        if refit_settings := sorted(set(overrides) - set(DECISION_SETTINGS)):
            raise ValueError(
                f"{', '.join(refit_settings)} cannot be changed without a refit"
            )
        return replace(self, settings=replace(self.settings, **overrides))


class FitResult(NamedTuple):
    """A fitted model and its results on the training transactions, which are a by-product of fitting."""

    model: EnsembleModel
    results: DataFrame


def fit_ensemble(
    ledger: Ledger, settings: Settings = Settings(), all_features: bool = False
) -> FitResult:
    """Fit the five detectors. If ``all_features`` is set, the results include every feature column."""
    transactions = get_transactions(ledger)
    spark = transactions.sparkSession
    # Release the features once they are both scored and indexed, freeing scratch space for the neighbour search.
    folder, release_features = create_ref_counted_folder(spark, "features", readers=2)
    (features, dictionaries, passthrough_columns), fences = run_in_parallel(
        spark,
        lambda: _materialize_features(ledger, settings, None, all_features, folder),
        lambda: materialise(fit_fences(transactions), "fences"),
    )
    scaler = fit_robust_scaler(features)

    def fit_row_models() -> (
        tuple[Forest, Projection, DataFrame, dict[str, Calibration]]
    ):
        forest = fit_forest(features, scaler, settings)
        projection = fit_projection(features, settings.components)
        raw_scores = _compute_raw_scores(
            features, passthrough_columns, scaler, forest, projection
        )
        release_features()
        return (
            forest,
            projection,
            raw_scores,
            _calibrate_raw_scores(raw_scores, settings),
        )

    (forest, projection, raw_scores, calibrations), (
        density,
        factors,
        lof_calibration,
    ) = run_in_parallel(
        spark,
        fit_row_models,
        lambda: _fit_and_calibrate_lof(features, scaler, settings, release_features),
    )
    calibrations |= lof_calibration
    model = EnsembleModel(
        settings,
        dictionaries,
        fences,
        scaler,
        forest,
        projection,
        density,
        calibrations,
    )
    return FitResult(model, _build_results(raw_scores, factors, model, calibrations))


def detect(
    ledger: Ledger, model: EnsembleModel | None = None, all_features: bool = False
) -> DataFrame:
    """Score a batch. If no model is given, fit one on the batch with the default settings.

    Features, neighbours and score normalisation ranges come from the batch. Category codes, fences, scalers,
    the forest, the components, and the forest and reconstruction cutoffs come from the model.
    """
    if model is None:
        return fit_ensemble(ledger, all_features=all_features).results
    spark = get_transactions(ledger).sparkSession
    settings = model.settings
    folder, release_features = create_ref_counted_folder(spark, "features", readers=2)
    features, _, passthrough_columns = _materialize_features(
        ledger, settings, model.dictionaries, all_features, folder
    )

    def apply_row_models() -> tuple[DataFrame, dict[str, Calibration]]:
        raw_scores = _compute_raw_scores(
            features, passthrough_columns, model.scaler, model.forest, model.projection
        )
        release_features()
        return raw_scores, _calibrate_raw_scores(raw_scores, settings)

    (raw_scores, batch_calibrations), factors = run_in_parallel(
        spark,
        apply_row_models,
        lambda: outlier_factors(
            scaled_points(features, model.scaler), settings, release_features
        ),
    )
    lof_calibration = calibrate(factors, {"lof": 1 - settings.contamination})
    calibrations = {
        name: calibration._replace(cutoff=model.calibrations[name].cutoff)
        for name, calibration in batch_calibrations.items()
    }
    return _build_results(raw_scores, factors, model, calibrations | lof_calibration)


def score_features(
    features: DataFrame, model: EnsembleModel, *passthrough_columns: str
) -> DataFrame:
    """Score each row of a materialised ``model_input``, preserving ``passthrough_columns``.

    Neighbours, cutoffs and score ranges come from the model, so a row's scores are independent of the other rows
    and comparable across runs. Arbitrarily large amounts do not fail the job.
    """
    passthrough_columns = dict.fromkeys(
        [
            "transaction_id",
            "account_id",
            "amount_gbp",
            *passthrough_columns,
            *required_result_features(features),
        ]
    )
    score_columns = forest_score_column(
        model.forest, model.scaler
    ), reconstruction_error_column(model.projection)
    raw_scores = derive(
        features.select(*passthrough_columns, *score_columns), id="transaction_id"
    )
    scored = with_zscore_prediction(
        with_calibrated_scores(raw_scores, features, model),
        model.settings.zscore_threshold,
    )
    scored = with_iqr_scores(scored, model.fences, like=features)
    return with_ensemble_prediction(scored, model.settings).drop("id", "lo", "hi")


def with_calibrated_scores(
    raw_scores: DataFrame,
    features: DataFrame,
    model: EnsembleModel,
    row_id: str = "transaction_id",
) -> DataFrame:
    """Add scores and flags for the three trained detectors, calibrated on the training data.

    The ``id`` column of ``raw_scores`` must match the ``row_id`` column of ``features``.
    """
    factors = novelty_factors(
        scaled_points(features, model.scaler, row_id), model.density, model.settings
    )
    return with_scores_and_flags(
        raw_scores.join(factors, "id", "left").fillna({"outlier_factor": 1.0}),
        model.calibrations,
    )


def with_ensemble_prediction(
    scored: DataFrame, settings: Settings, weights: Mapping[str, float] | None = None
) -> DataFrame:
    """Add ``ensemble_score``, ``is_anomaly``, ``risk_level`` and ``alert_reason`` to detector scores and flags."""
    ensemble_df = derive(
        scored,
        ensemble_score=f"least({weighted_score(weights or settings.weights)}, 1D)",
    )
    return derive(
        ensemble_df,
        is_anomaly=flag(f"ensemble_score >= {double(settings.score_threshold)}"),
        risk_level=risk_level(
            "ensemble_score",
            "flag_over_10k = 1",
            "flag_unknown_device = 1",
            settings.monotone_overrides,
        ),
        alert_reason=alert_reason(scored.columns),
    )


def compare_settings(
    results: DataFrame, alternatives: Mapping[str, Settings]
) -> DataFrame:
    """Re-evaluate stored results under each named ``setting`` and add ``verdict_change`` (raised, cleared or same)."""
    baseline = derive(results, was_anomaly="is_anomaly")
    rescored_dfs = (
        derive(
            with_ensemble_prediction(baseline, settings),
            weights=f"array({', '.join(double(settings.weights[detector]) for detector in DETECTORS)})",
            score_threshold=double(settings.score_threshold),
            verdict_change="array('cleared', 'same', 'raised')[1 + is_anomaly - was_anomaly]",
        ).withColumn("setting", F.lit(name))
        for name, settings in alternatives.items()
    )
    return union_all(*rescored_dfs).drop("was_anomaly")


def required_result_features(features: DataFrame) -> list[str]:
    """Return the feature columns that are always included in the results."""
    return [
        "amount_zscore",
        "compliance_score",
        *existing_columns(features, *ALERT_REASONS),
    ]


def _materialize_features(
    ledger: Ledger,
    settings: Settings,
    dictionaries: DataFrame | None,
    all_features: bool,
    folder: str,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return the materialised feature table, its encoding dictionaries and the columns to include in the results.

    Intermediate tables used to build the features are deleted.
    """
    transactions = get_transactions(ledger)
    codes_folder = create_scratch_folder(transactions.sparkSession, "codes")
    with scratch_scope(transactions.sparkSession):
        df, codes = get_features(ledger, dictionaries, settings.limits)
        if all_features:
            medians = running_median(transactions).select(
                "transaction_id", "acct_median"
            )
            df = df.drop("acct_median").join(medians, "transaction_id")
        passthrough_columns = list(
            dict.fromkeys(
                [
                    *transactions.columns,
                    *(df.columns if all_features else required_result_features(df)),
                ]
            )
        )
        features = store(model_input(df, *passthrough_columns), folder, **ZSTD_OPTIONS)
        return (
            features,
            (
                store(codes, codes_folder, **PLAIN_ENCODING_OPTIONS)
                if dictionaries is None
                else dictionaries
            ),
            passthrough_columns,
        )


def _compute_raw_scores(
    features: DataFrame,
    passthrough_columns: Sequence[str],
    scaler: Scaler,
    forest: Forest,
    projection: Projection,
) -> DataFrame:
    """Materialise both raw scores with ``passthrough_columns`` so that results do not depend on the feature table."""
    score_columns = {
        "raw_score": forest_score_column(forest, scaler),
        "reconstruction_error": reconstruction_error_column(projection),
    }
    return materialise(
        features.withColumns(score_columns).select(
            *dict.fromkeys([*passthrough_columns, *score_columns])
        ),
        "measures",
        ZSTD_OPTIONS,
    )


def _calibrate_raw_scores(
    raw_scores: DataFrame, settings: Settings
) -> dict[str, Calibration]:
    quantiles = {
        "iso_forest": 1 - settings.contamination,
        "autoencoder": settings.reconstruction_quantile,
    }
    return calibrate(raw_scores, quantiles)


def _fit_and_calibrate_lof(
    features: DataFrame,
    scaler: Scaler,
    settings: Settings,
    on_read_complete: Callable[[], None],
) -> tuple[DensityModel, DataFrame, dict[str, Calibration]]:
    density, factors = fit_outlier_factors(
        scaled_points(features, scaler), settings, on_read_complete
    )
    return density, factors, calibrate(factors, {"lof": 1 - settings.contamination})


def _build_results(
    raw_scores: DataFrame,
    factors: DataFrame,
    model: EnsembleModel,
    calibrations: Mapping[str, Calibration],
) -> DataFrame:
    scored = with_iqr_scores(
        with_zscore_prediction(raw_scores, model.settings.zscore_threshold),
        model.fences,
    )
    scored = scored.drop("outlier_factor").join(
        factors.withColumnRenamed("id", "transaction_id"), "transaction_id"
    )
    scored = with_ensemble_prediction(
        with_scores_and_flags(scored, calibrations), model.settings
    )
    return scored.select(*dict.fromkeys([*raw_scores.columns, *scored.columns])).drop(
        "lo", "hi"
    )
