"""Versioned storage for ensemble models.

A model is a folder of Parquet tables and JSON files. Each save writes a new version that supersedes the
previous one only when committed, so a running scorer never reads a partially written model.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgersift.config import DETECTORS, Settings
from ledgersift.detectors.ensemble import EnsembleModel, FitResult, fit_ensemble
from ledgersift.detectors.lof import DensityModel
from ledgersift.detectors.parameters import PARAMETERS, load_parameters, save_parameters
from ledgersift.features.codes import DICTIONARY_SCHEMA
from ledgersift.features.table import INPUT_COLUMNS, MODEL_FEATURES
from ledgersift.functions.columns import named
from ledgersift.operators.graph_walk import LinkedIndex
from ledgersift.operators.neighbours import NeighbourIndex
from ledgersift.session import run_in_parallel
from ledgersift.sources import files
from ledgersift.sources.scratch import (
    ZSTD_OPTIONS,
    scratch_scope,
    store,
    store_waves,
    split_by_key,
)
from ledgersift.sources.tables import create_small_dataframe
from ledgersift.sources.versioned import VersionFolders

_TABLE_SCHEMAS = {
    "dictionaries": DICTIONARY_SCHEMA,
    "fences": "account_id string, transactions bigint, q1 double, q3 double, lo double, hi double",
    "points": "id string, region bigint, point binary, links binary",
    "densities": "id string, radius double, density double",
    "pivots": "node bigint, pivots binary",
}

_SUMMARY_SCHEMA = {
    "detector": "string",
    "weight": "double",
    "model_size": "bigint",
    "contamination": "double",
    "score_threshold": "double",
    "training_rows": "bigint",
    "cutoff": "double",
    "training_flagged": "bigint",
}


class ModelRegistry(VersionFolders):
    """Saves and loads the versions of one model under ``folder``."""

    def fit(self, history: DataFrame, settings: Settings = Settings()) -> int:
        """Fit a model on ``history``, save it, and return its version."""
        with scratch_scope(self.spark):
            return self.save(fit_ensemble(history.select(*INPUT_COLUMNS), settings))

    def fit_if_absent(
        self, history: DataFrame, settings: Settings = Settings()
    ) -> ModelRegistry:
        if self.latest() is None:
            self.fit(history, settings)
        return self

    def save(self, fit_result: FitResult) -> int:
        """Save a fitted model as the latest version and return the version number."""
        model = fit_result.model
        spark = self.spark
        version = self.following()
        path = self.path(version)
        index = model.density.index
        pivots = {
            "node": pa.array(list(index.tree), pa.int64()),
            "pivots": pa.array(
                [array.tobytes() for array in index.tree.values()], pa.binary()
            ),
        }
        tables = {
            "dictionaries": model.dictionaries,
            "fences": model.fences,
            "densities": model.density.densities,
            "pivots": spark.createDataFrame(pa.table(pivots)),
        }
        waves = split_by_key(index.points, "region", index.waves)
        sorted_waves = (
            wave_df.repartition("region").sortWithinPartitions("region")
            for wave_df in waves
        )
        parameters = {name: getattr(model, name) for name in PARAMETERS}
        run_in_parallel(
            spark,
            lambda: save_parameters(spark, f"{path}/parameters.json", **parameters),
            lambda: files.write_json(
                spark, f"{path}/description.json", _build_model_summary(fit_result)
            ),
            lambda: store_waves(sorted_waves, f"{path}/points", **ZSTD_OPTIONS),
            *(
                partial(store, table, f"{path}/{name}", **ZSTD_OPTIONS)
                for name, table in tables.items()
            ),
        )
        if isinstance(index, LinkedIndex):
            files.write_json(
                spark,
                f"{path}/links.json",
                {"size": index.size, "linked_shards": index.shards},
            )
        self.commit(version)
        return version

    def load(self, version: int | None = None) -> EnsembleModel:
        """Load the given model version, defaulting to the latest."""
        path = self._saved_path(version)
        tables = {
            name: self.spark.read.schema(schema).parquet(f"{path}/{name}")
            for name, schema in _TABLE_SCHEMAS.items()
        }
        tree = {
            node: np.frombuffer(data).reshape(-1, len(MODEL_FEATURES))
            for node, data in tables["pivots"].collect()
        }
        if files.exists(self.spark, f"{path}/links.json"):
            index = LinkedIndex(
                tree,
                tables["points"],
                **files.read_json(self.spark, f"{path}/links.json"),
            )
        else:
            index = NeighbourIndex(
                tree, tables["points"].drop("links"), tables["points"].count()
            )
        return EnsembleModel(
            dictionaries=tables["dictionaries"],
            fences=tables["fences"],
            density=DensityModel(index, tables["densities"]),
            **load_parameters(self.spark, f"{path}/parameters.json"),
        )

    def describe(self, version: int | None = None) -> DataFrame:
        """Summarise a saved model with one row per detector: weight, size, cutoff and flagged training row count."""
        entries = files.read_json(
            self.spark, f"{self._saved_path(version)}/description.json"
        )
        return create_small_dataframe(
            self.spark,
            _SUMMARY_SCHEMA,
            ([entry[name] for name in _SUMMARY_SCHEMA] for entry in entries),
        )

    def _saved_path(self, version: int | None) -> str:
        version = self.latest() if version is None else version
        if version not in self.committed():
            raise FileNotFoundError(f"no such model is saved in {self.folder}")
        return self.path(version)


def _build_model_summary(fit_result: FitResult) -> list[dict]:
    model = fit_result.model
    settings = fit_result.model.settings
    flag_count_exprs = {name: f"count_if(flag_{name} = 1)" for name in DETECTORS}
    counts = fit_result.results.agg(*named(rows="count(*)", **flag_count_exprs)).first()
    model_sizes = {
        "zscore": None,
        "iqr": model.fences.count(),
        "iso_forest": settings.trees,
        "autoencoder": settings.components,
        "lof": settings.neighbours,
    }
    cutoffs = {"zscore": settings.zscore_threshold, "iqr": 0.0}
    cutoffs |= {
        name: calibration.cutoff for name, calibration in model.calibrations.items()
    }
    return [
        {
            "detector": name,
            "weight": settings.weights[name],
            "model_size": model_sizes[name],
            "contamination": settings.contamination,
            "score_threshold": settings.score_threshold,
            "training_rows": counts["rows"],
            "cutoff": cutoffs[name],
            "training_flagged": counts[name],
        }
        for name in DETECTORS
    ]
