"""Robust and standard scaling of the model features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from ledgersift.features.statistics import aggregate_by_feature
from ledgersift.features.table import MODEL_FEATURES, available_features
from ledgersift.functions.columns import derive, double
from ledgersift.functions.stats import EPSILON
from ledgersift.operators.quantiles import column_quantiles

QUARTILES = (0.25, 0.5, 0.75)
# A KLL sketch of this size has a rank error of about 0.02%.
SKETCH_SIZE = 16_384


@dataclass(frozen=True)
class Scaler:
    """Applies ``(value - center) / scale`` to each of the ``features``. Features with zero spread get scale 1."""

    center: Sequence[float]
    scale: Sequence[float]
    features: Sequence[str] = MODEL_FEATURES

    @classmethod
    def from_quartiles(
        cls,
        quartiles: Sequence[Sequence[float]],
        features: Sequence[str] = MODEL_FEATURES,
    ) -> Scaler:
        return cls(
            [median for _, median, _ in quartiles],
            [_safe_scale(q3 - q1) for q1, _, q3 in quartiles],
            features,
        )

    def apply(self, matrix: np.ndarray) -> np.ndarray:
        return (matrix - self.center) / self.scale

    def vector(self) -> str:
        """Return a SQL array expression of the scaled features."""
        terms = zip(self.features, map(double, self.center), map(double, self.scale))
        return f"array({', '.join(f'({name} - {center}) / {scale}' for name, center, scale in terms)})"


def _safe_scale(spread: float) -> float:
    return spread if spread > EPSILON else 1.0


def feature_quartiles(features: DataFrame) -> list[list[float]]:
    """Return the three exact quartiles of each feature in a materialised table, or zeros if it is empty."""
    quantiles_per_feature = column_quantiles(
        features, available_features(features), QUARTILES
    )
    return [
        [value or 0.0 for value in quantiles.values]
        for quantiles in quantiles_per_feature
    ]


def fit_robust_scaler(features: DataFrame) -> Scaler:
    """Fit a scaler using the median and interquartile range, which are robust to the outliers being detected."""
    return Scaler.from_quartiles(
        feature_quartiles(features), available_features(features)
    )


def approximate_robust_scaling(features: DataFrame) -> DataFrame:
    """Estimate robust scaling per feature with KLL sketches. Takes one pass, so the input need not be materialised."""
    sketch_expr = f"kll_sketch_agg_double(value, {SKETCH_SIZE})"
    quartiles_expr = f"IF(count(value) > 0, kll_sketch_get_quantile_double({sketch_expr}, array{QUARTILES}), NULL)"
    stats_df = aggregate_by_feature(
        features, value_count="count(value)", q=quartiles_expr
    )
    quartiles_df = derive(
        stats_df, q1="get(q, 0)", center="get(q, 1)", q3="get(q, 2)"
    ).drop("q")
    return derive(quartiles_df, scale=f"IF(q3 - q1 > {EPSILON}, q3 - q1, 1D)")


def fit_standard_scaler(features: DataFrame) -> Scaler:
    """Fit a scaler using the mean and population standard deviation."""
    mean_expr = "IF(min(value) = max(value), min(value), avg(value))"
    moments_df = aggregate_by_feature(
        features,
        mean=f"coalesce({mean_expr}, 0D)",
        std="coalesce(stddev_pop(value), 0D)",
    )
    rows = sorted(
        moments_df.collect(), key=lambda row: MODEL_FEATURES.index(row.feature)
    )
    return Scaler(
        [row.mean for row in rows],
        [_safe_scale(row.std) for row in rows],
        available_features(features),
    )
