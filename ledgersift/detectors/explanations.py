"""Explain the reconstruction detector's flags through per-feature error contributions."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersift.detectors.reconstruction import Projection
from ledgersift.features.table import feature_vector
from ledgersift.operators.arrow import to_matrix

_CONTRIBUTIONS_TYPE = "array<struct<feature: string, feature_value: double, expected_value: double, error_share: double, rank: int>>"


def explain_errors(features: DataFrame, projection: Projection) -> DataFrame:
    """Return one row per transaction and feature with its actual value, reconstructed value and share of the error.

    Rank 1 is the largest contributor. No shuffle is required.
    """
    scaler = projection.scaler

    @F.arrow_udf(_CONTRIBUTIONS_TYPE)
    def compute_contributions(vectors: pa.Array) -> pa.Array:
        values = to_matrix(vectors)
        residuals = projection.residuals(values)
        squared_errors = np.square(residuals)
        order = np.argsort(-squared_errors, axis=1, kind="stable")
        metrics = {
            "feature_value": values,
            "expected_value": values - residuals * scaler.scale,
            "error_share": squared_errors
            / np.maximum(
                squared_errors.sum(axis=1, keepdims=True), np.finfo(float).tiny
            ),
        }
        columns = {
            "feature": pa.array(scaler.features).take(order.ravel()),
            **{
                name: np.take_along_axis(metric, order, 1).ravel()
                for name, metric in metrics.items()
            },
            "rank": np.tile(
                np.arange(1, values.shape[1] + 1, dtype=np.int32), len(values)
            ),
        }
        offsets = np.arange(len(values) + 1) * values.shape[1]
        return pa.ListArray.from_arrays(
            offsets, pa.record_batch(columns).to_struct_array()
        )

    return features.select(
        "transaction_id",
        F.inline_outer(compute_contributions(F.expr(feature_vector(scaler.features)))),
    )
