"""Reconstruction error under principal components: a linear autoencoder.

Ordinary transactions lie close to the span of the leading components; unusual combinations do not.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ledgersift.detectors.scaling import Scaler, fit_standard_scaler
from ledgersift.features.table import feature_vector
from ledgersift.functions.columns import named
from ledgersift.operators.arrow import to_matrix
from ledgersift.sources.tables import create_small_dataframe

# Errors below this are floating-point noise: the row lies in the span of the components.
_NOISE_TOLERANCE = 1e-14


@dataclass(frozen=True)
class Projection:
    """A fitted PCA model: the standard scaler, the leading components (one per row) and their sample variances."""

    scaler: Scaler
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def residuals(self, features: np.ndarray) -> np.ndarray:
        """Return the standardised rows minus their reconstructions.

        ``einsum`` keeps each row's result bitwise identical regardless of batching.
        """
        points = self.scaler.apply(features)
        projected = np.einsum("rf,cf->rc", points, self.components)
        return points - np.einsum("rc,cf->rf", projected, self.components)

    def errors(self, features: np.ndarray) -> np.ndarray:
        """Return each row's mean squared residual, or the largest finite double on overflow."""
        with np.errstate(over="ignore", invalid="ignore"):
            errors = np.nan_to_num(
                np.square(self.residuals(features)).mean(axis=1),
                nan=np.finfo(float).max,
            )
        return np.where(errors < _NOISE_TOLERANCE, 0.0, errors)

    def loadings(self, spark: SparkSession) -> DataFrame:
        """Return the loadings, one row per component and feature. Components are numbered from 1."""
        schema = {
            "component": "int",
            "feature": "string",
            "loading": "double",
            "explained_variance": "double",
            "variance_ratio": "double",
        }
        rows = (
            (
                component_id,
                feature,
                loading,
                variance,
                variance / self.total_variance if self.total_variance else 0.0,
            )
            for component_id, (component, variance) in enumerate(
                zip(self.components, self.variances), start=1
            )
            for feature, loading in zip(self.scaler.features, component)
        )
        return create_small_dataframe(spark, schema, rows)


def fit_projection(features: DataFrame, num_components: int) -> Projection:
    """Fit PCA on a materialised feature table.

    Each task computes a partial scatter matrix; only the aggregate is collected to the driver.
    """
    scaler = fit_standard_scaler(features)
    num_features = len(scaler.features)

    def compute_partial_scatter(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        scatter = np.zeros((num_features, num_features))
        row_count = 0
        for batch in batches:
            points = scaler.apply(to_matrix(batch["vector"]))
            scatter += points.T @ points
            row_count += len(points)
        cell_ids = np.arange(scatter.size)
        yield pa.record_batch(
            {
                "cell": cell_ids,
                "product": scatter.ravel(),
                "n": np.full_like(cell_ids, row_count),
            }
        )

    covariance_cells = (
        features.selectExpr(f"{feature_vector(scaler.features)} AS vector")
        .mapInArrow(compute_partial_scatter, "cell bigint, product double, n bigint")
        .groupBy("cell")
        .agg(*named(covariance="sum(product) / greatest(sum(n) - 1, 1)"))
        .toArrow()
    )
    covariance = np.zeros((num_features, num_features))
    covariance.flat[covariance_cells["cell"].to_numpy()] = covariance_cells[
        "covariance"
    ].to_numpy()
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    components = eigenvectors.T[::-1][:num_components]
    dominant_loadings = np.take_along_axis(
        components, np.abs(components).argmax(axis=1)[:, None], axis=1
    )
    return Projection(
        scaler,
        np.ascontiguousarray(components * np.sign(dominant_loadings)),
        eigenvalues[::-1][:num_components].clip(min=0),
        float(covariance.trace()),
    )
