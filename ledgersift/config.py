"""Detection parameters (``Settings``) and Spark workload sizing options (``Tuning``)."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, field
from enum import Enum
from typing import Any

from pyspark.sql import SparkSession

# Weight of each detector in the ensemble score.
DEFAULT_WEIGHTS = {
    "zscore": 0.10,
    "iqr": 0.10,
    "iso_forest": 0.35,
    "autoencoder": 0.25,
    "lof": 0.20,
}
DETECTORS = tuple(DEFAULT_WEIGHTS)
# These settings are not used for fitting, so they can be overridden when scoring with a saved model.
DECISION_SETTINGS = (
    "weights",
    "score_threshold",
    "zscore_threshold",
    "monotone_overrides",
)


@dataclass(frozen=True)
class ComplianceLimits:
    """Thresholds for the configurable compliance rules, in pounds or transaction counts."""

    large_transaction_threshold: float = 10_000
    velocity_1h_threshold: int = 5
    velocity_24h_threshold: int = 20
    amount_velocity_1h_threshold: float = 5_000
    round_amount_threshold: float = 500


@dataclass(frozen=True)
class Settings:
    """Ensemble parameters, saved with the model and used for scoring unless overridden."""

    contamination: float = 0.05
    score_threshold: float = 0.45
    seed: int = 42
    weights: Mapping[str, float] = field(default_factory=DEFAULT_WEIGHTS.copy)
    zscore_threshold: float = 3.0
    trees: int = 200
    tree_sample: int = 256
    components: int = 10
    reconstruction_quantile: float = 0.95
    neighbours: int = 20
    exact_neighbours: bool = False
    monotone_overrides: bool = False
    limits: ComplianceLimits = ComplianceLimits()

    def __post_init__(self) -> None:
        if not 0 < self.contamination <= 0.5:
            raise ValueError(
                f"contamination must lie in (0, 0.5], not {self.contamination}"
            )
        if not 0 <= self.score_threshold <= 1:
            raise ValueError(
                f"score_threshold must lie in [0, 1], not {self.score_threshold}"
            )
        if set(self.weights) != set(DETECTORS):
            raise ValueError(
                f"weights must name exactly these detectors: {', '.join(DETECTORS)}"
            )
        if min(self.weights.values()) < 0 or not math.isclose(
            sum(self.weights.values()), 1
        ):
            raise ValueError("weights must be non-negative and add up to 1")

    @classmethod
    def from_dict(cls, values: Mapping[str, Any]) -> Settings:
        """Build settings from a dict in ``dataclasses.asdict`` format, using defaults for missing keys."""
        return cls(**{**values, "limits": ComplianceLimits(**values.get("limits", {}))})


class Tuning(Enum):
    """Spark configuration keys for workload sizing, with their defaults."""

    MIN_SLICE_ROWS = ("spark.ledgersift.minSliceRows", 32_768)
    MAX_SLICE_ROWS = ("spark.ledgersift.maxSliceRows", 2_000_000)
    BROADCAST_BYTES = ("spark.ledgersift.broadcastBytes", 64 << 20)
    MIN_REGION_ROWS = ("spark.ledgersift.minRegionRows", 2_048)
    MAX_REGION_ROWS = ("spark.ledgersift.maxRegionRows", 65_536)
    WAVE_ROWS_PER_CORE = ("spark.ledgersift.waveRowsPerCore", 100_000)
    BUCKET_BYTES = ("spark.ledgersift.bucketBytes", 16 << 20)
    DELIVERY_BYTES_PER_CORE = ("spark.ledgersift.deliveryBytesPerCore", 16 << 20)

    def __init__(self, key: str, default: int):
        self.key, self.default = key, default

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))
