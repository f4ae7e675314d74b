"""Convert raw detector scores to normalised scores in [0, 1] and anomaly flags."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from ledgersift.functions.columns import derive, double, flag
from ledgersift.functions.stats import rescale
from ledgersift.operators.quantiles import column_quantiles

# Raw score column of each trained detector.
RAW_SCORE_COLUMNS = {
    "iso_forest": "raw_score",
    "autoencoder": "reconstruction_error",
    "lof": "outlier_factor",
}

# Mathematically equal scores can differ by floating-point error, which must not affect a flag.
_ROUNDING_TOLERANCE = 1e-12


class Calibration(NamedTuple):
    """The observed range of a raw score and the cutoff above which a row is flagged."""

    lowest: float | None
    cutoff: float | None
    highest: float | None


def calibrate(
    raw_scores: DataFrame, cutoff_quantiles: Mapping[str, float]
) -> dict[str, Calibration]:
    """Compute each detector's score range and exact cutoff quantile from materialised raw scores."""
    probabilities = sorted({0.0, *cutoff_quantiles.values(), 1.0})
    quantile_results = column_quantiles(
        raw_scores,
        [RAW_SCORE_COLUMNS[detector] for detector in cutoff_quantiles],
        probabilities,
    )
    return {
        detector: Calibration(
            values[0], values[probabilities.index(quantile)], values[-1]
        )
        for (detector, quantile), (_, values) in zip(
            cutoff_quantiles.items(), quantile_results
        )
    }


def verdict(
    detector: str, min_score: str, cutoff: str, max_score: str
) -> dict[str, str]:
    """The detector's score and flag. Reconstruction errors are scaled from 0, the others from their lowest."""
    raw_column = RAW_SCORE_COLUMNS[detector]
    return {
        f"score_{detector}": rescale(
            raw_column, "0D" if detector == "autoencoder" else min_score, max_score
        ),
        f"flag_{detector}": flag(
            f"{raw_column} > {cutoff} * {double(1 + _ROUNDING_TOLERANCE)}"
        ),
    }


def with_scores_and_flags(
    raw_scores: DataFrame, calibrations: Mapping[str, Calibration]
) -> DataFrame:
    detector_exprs = (
        verdict(detector, *map(double, calibration))
        for detector, calibration in calibrations.items()
    )
    return derive(
        raw_scores,
        **{name: sql for exprs in detector_exprs for name, sql in exprs.items()},
    )
