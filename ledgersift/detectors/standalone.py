"""Fit, save and apply each of the three trained detectors independently of the ensemble.

Each detector uses the model features available in its input and records which ones it was fitted on.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from ledgersift.config import Settings
from ledgersift.detectors.calibration import (
    Calibration,
    calibrate,
    with_scores_and_flags,
)
from ledgersift.detectors.forest import Forest, fit_forest
from ledgersift.detectors.lof import score_outliers, scaled_points
from ledgersift.detectors.measures import (
    forest_score_column,
    reconstruction_error_column,
)
from ledgersift.detectors.parameters import load_parameters, save_parameters
from ledgersift.detectors.reconstruction import Projection, fit_projection
from ledgersift.detectors.scaling import Scaler, fit_robust_scaler
from ledgersift.features.codes import (
    ENCODED_COLUMNS,
    DICTIONARY_SCHEMA,
    encode_categoricals,
)
from ledgersift.features.table import Features
from ledgersift.functions.columns import named, require_columns
from ledgersift.sources.scratch import materialise, store
from ledgersift.sources.versioned import VersionFolders


@dataclass(frozen=True)
class Detector:
    """A fitted detector: either a ``scaler`` and a ``forest``, or a ``projection``, plus its training calibration."""

    calibrations: Mapping[str, Calibration]
    scaler: Scaler | None = None
    forest: Forest | None = None
    projection: Projection | None = None

    def parameters(self) -> dict[str, object]:
        return {name: value for name, value in vars(self).items() if value is not None}

    def measure(self) -> Column:
        return (
            forest_score_column(self.forest, self.scaler)
            if self.forest
            else reconstruction_error_column(self.projection)
        )

    def score(self, features: DataFrame, *extra_columns: str) -> DataFrame:
        """Flag rows using the training cutoff, and normalise the scores using this batch's range."""
        raw_scores_df = materialise(
            features.select("transaction_id", *extra_columns, self.measure()),
            "measures",
        )
        batch_ranges = calibrate(raw_scores_df, dict.fromkeys(self.calibrations, 1.0))
        calibrations = {
            name: calibration._replace(cutoff=self.calibrations[name].cutoff)
            for name, calibration in batch_ranges.items()
        }
        return with_scores_and_flags(raw_scores_df, calibrations)


def fit_forest_detector(
    features: DataFrame, settings: Settings = Settings()
) -> tuple[Detector, DataFrame]:
    """Fit an isolation forest on materialised features and return the detector and its training predictions."""
    scaler = fit_robust_scaler(features)
    parameters = {"scaler": scaler, "forest": fit_forest(features, scaler, settings)}
    return _calibrate_detector(
        parameters, features, {"iso_forest": 1 - settings.contamination}
    )


def fit_reconstruction_detector(
    features: DataFrame, settings: Settings = Settings()
) -> tuple[Detector, DataFrame]:
    """Fit PCA on materialised features and return the detector and its training predictions."""
    parameters = {"projection": fit_projection(features, settings.components)}
    return _calibrate_detector(
        parameters, features, {"autoencoder": settings.reconstruction_quantile}
    )


class SavedDetector(VersionFolders):
    """Versioned storage under ``folder`` for one detector and its category encoding dictionaries."""

    def fit(
        self,
        fit_fn: Callable[[DataFrame], tuple[Detector, DataFrame]],
        training: Features,
    ) -> None:
        """Fit on materialised features with a ``fit_*_detector`` function and save the result as the latest version."""
        if training.rows.isEmpty():
            raise ValueError("there are no transactions to fit the detector on")
        path = self.path(version := self.following())
        save_parameters(
            self.spark,
            f"{path}/parameters.json",
            **fit_fn(training.rows)[0].parameters(),
        )
        store(training.dictionaries, f"{path}/dictionaries")
        self.commit(version)

    def score(self, features: DataFrame, *extra_columns: str) -> DataFrame:
        """Score materialised features with the latest saved detector.

        The raw categorical columns must be present; they are re-encoded with the training dictionaries.
        """
        if (version := self.latest()) is None:
            raise FileNotFoundError(f"no detector is saved in {self.folder}")
        dictionaries = self.spark.read.schema(DICTIONARY_SCHEMA).parquet(
            f"{self.path(version)}/dictionaries"
        )
        detector = Detector(
            **load_parameters(self.spark, f"{self.path(version)}/parameters.json")
        )
        return detector.score(
            encode_categoricals(features.drop(*ENCODED_COLUMNS), dictionaries),
            *extra_columns,
        )


@dataclass(frozen=True)
class OutlierDetector:
    """LOF detector that scores each batch against its own densities, so it retains no training rows.

    The only fitted state is the ``scaler``, which also holds the feature names.
    """

    scaler: Scaler
    settings: Settings

    @classmethod
    def fit(
        cls, features: DataFrame, settings: Settings = Settings()
    ) -> OutlierDetector:
        if features.isEmpty():
            raise ValueError("there are no transactions to fit the detector on")
        return cls(fit_robust_scaler(features), settings)

    def score(self, features: DataFrame) -> DataFrame:
        """Score materialised features, adding each scaled point's ``center_distance`` from the training median."""
        require_columns(features, "transaction_id", *self.scaler.features)
        points = scaled_points(features, self.scaler)
        norm_expr = "aggregate(vector, 0D, (length, x) -> hypot(length, x))"
        columns = named(
            transaction_id="id",
            feature_count=str(len(self.scaler.features)),
            center_distance=norm_expr,
        )
        return points.select(*columns).join(
            score_outliers(points, self.settings), "transaction_id"
        )


class SavedOutlierDetector(VersionFolders):
    """Versioned storage under ``folder`` for an LOF detector."""

    def save(self, detector: OutlierDetector) -> None:
        save_parameters(
            self.spark,
            f"{self.path(version := self.following())}/parameters.json",
            **vars(detector),
        )
        self.commit(version)

    def load(self) -> OutlierDetector:
        if (version := self.latest()) is None:
            raise FileNotFoundError(f"no detector is saved in {self.folder}")
        return OutlierDetector(
            **load_parameters(self.spark, f"{self.path(version)}/parameters.json")
        )


def _calibrate_detector(
    parameters: dict, features: DataFrame, quantiles: Mapping[str, float]
) -> tuple[Detector, DataFrame]:
    raw_scores_df = materialise(
        features.select("transaction_id", Detector({}, **parameters).measure()),
        "measures",
    )
    calibrations = calibrate(raw_scores_df, quantiles)
    return Detector(calibrations, **parameters), with_scores_and_flags(
        raw_scores_df, calibrations
    )
