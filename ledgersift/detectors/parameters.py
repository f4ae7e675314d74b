"""JSON serialization of fixed-size model parameters. Nothing is pickled, so loading cannot execute code."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict
from typing import Any

import numpy as np
from pyspark.sql import SparkSession

from ledgersift.config import Settings
from ledgersift.detectors.calibration import Calibration
from ledgersift.detectors.forest import Forest
from ledgersift.detectors.reconstruction import Projection
from ledgersift.detectors.scaling import Scaler
from ledgersift.sources import files


def _serialize_forest(forest: Forest) -> dict[str, Any]:
    return {
        "sample_size": forest.sample_size,
        "feature": forest.feature.tolist(),
        "threshold": np.where(
            np.isinf(forest.threshold), None, forest.threshold
        ).tolist(),
        "leaf_length": forest.leaf_length.tolist(),
    }


def _deserialize_forest(document: Mapping[str, Any]) -> Forest:
    threshold = np.nan_to_num(np.array(document["threshold"], float), nan=np.inf)
    return Forest(
        np.array(document["feature"]),
        threshold,
        np.array(document["leaf_length"]),
        document["sample_size"],
    )


def _serialize_projection(projection: Projection) -> dict[str, Any]:
    return asdict(projection) | {
        "components": projection.components.tolist(),
        "variances": projection.variances.tolist(),
    }


def _deserialize_projection(document: Mapping[str, Any]) -> Projection:
    components = np.array(document["components"])
    variances = np.array(document["variances"])
    return Projection(
        Scaler(**document["scaler"]), components, variances, document["total_variance"]
    )


# Maps each parameter name to its (serializer, deserializer) pair.
_SERIALIZERS = {
    "settings": (asdict, Settings.from_dict),
    "scaler": (asdict, lambda document: Scaler(**document)),
    "forest": (_serialize_forest, _deserialize_forest),
    "projection": (_serialize_projection, _deserialize_projection),
    "calibrations": (
        lambda calibrations: {
            name: calibration._asdict() for name, calibration in calibrations.items()
        },
        lambda document: {
            name: Calibration(**values) for name, values in document.items()
        },
    ),
}
PARAMETERS = tuple(_SERIALIZERS)


def save_parameters(spark: SparkSession, path: str, **parameters: Any) -> None:
    """Write any of ``settings``, ``scaler``, ``forest``, ``projection`` and ``calibrations`` to one JSON file."""
    files.write_json(
        spark,
        path,
        {name: _SERIALIZERS[name][0](value) for name, value in parameters.items()},
    )


def load_parameters(spark: SparkSession, path: str) -> dict[str, Any]:
    return {
        name: _SERIALIZERS[name][1](document)
        for name, document in files.read_json(spark, path).items()
    }
