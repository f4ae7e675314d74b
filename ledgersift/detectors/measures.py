"""Arrow UDF columns that compute raw per-row scores from a fitted isolation forest or PCA projection."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgersift.detectors.forest import Forest
from ledgersift.detectors.reconstruction import Projection
from ledgersift.detectors.scaling import Scaler
from ledgersift.features.table import feature_vector
from ledgersift.operators.arrow import to_matrix


def forest_score_column(forest: Forest, scaler: Scaler) -> Column:
    """Build the ``raw_score`` column. Requires the model feature columns."""

    @F.arrow_udf("double")
    def isolation_score_udf(vectors: pa.Array) -> pa.Array:
        return pa.array(forest.raw_scores(scaler.apply(to_matrix(vectors))))

    return isolation_score_udf(F.expr(feature_vector(scaler.features))).alias(
        "raw_score"
    )


def reconstruction_error_column(projection: Projection) -> Column:
    """Build the ``reconstruction_error`` column. Requires the model feature columns."""

    @F.arrow_udf("double")
    def reconstruction_error_udf(vectors: pa.Array) -> pa.Array:
        return pa.array(projection.errors(to_matrix(vectors)))

    return reconstruction_error_udf(
        F.expr(feature_vector(projection.scaler.features))
    ).alias("reconstruction_error")
