"""Local outlier factor (LOF; Breunig et al., 2000): the mean density of a point's neighbours relative to its own.

A point's radius (k-distance) is the distance to its farthest neighbour. Its reachability distance to a neighbour is
the larger of their distance and that neighbour's radius. Its density is the inverse of its mean reachability distance.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgersift.config import Settings
from ledgersift.detectors.calibration import calibrate, with_scores_and_flags
from ledgersift.detectors.scaling import Scaler
from ledgersift.functions.columns import double, named
from ledgersift.operators import voronoi
from ledgersift.operators.arrow import assign_group_ids, to_matrix, rebatch_by_group
from ledgersift.operators.descent import build_tiled_graph
from ledgersift.operators.graph_walk import LinkedIndex
from ledgersift.operators.lookup import fits_broadcast
from ledgersift.operators.neighbours import (
    APPROX_RADIUS_FACTOR,
    EXACT_RADIUS_FACTOR,
    NeighbourIndex,
    join_neighbour_metrics,
)
from ledgersift.operators.tiles import (
    Edges,
    extract_metrics,
    extract_links,
    with_next_metric,
)
from ledgersift.sources.scratch import (
    ZSTD_OPTIONS,
    PLAIN_ENCODING_OPTIONS,
    split_by_files,
    create_scratch_folder,
    scratch_scope,
    store,
    store_waves,
)

# Keeps the density of duplicate points finite.
SMOOTHING = 1e-10
# Beyond this magnitude, double precision can barely distinguish the distances to typical points.
MAX_SEARCH_MAGNITUDE = 2.0**50

_DENSITY = f"1 / (avg(greatest(distance, radius)) + {SMOOTHING})"


@dataclass(frozen=True)
class DensityModel:
    """A fitted LOF model: the indexed training points and the materialised ``radius`` and ``density`` per ``id``."""

    index: NeighbourIndex
    densities: DataFrame


def scaled_points(
    features: DataFrame, scaler: Scaler, id_column: str = "transaction_id"
) -> DataFrame:
    return features.selectExpr(f"{id_column} AS id", f"{scaler.vector()} AS vector")


def fit_outlier_factors(
    points: DataFrame, settings: Settings, on_indexed: Callable[[], None] = lambda: None
) -> tuple[DensityModel, DataFrame]:
    """Fit the model and return it with the materialised ``outlier_factor`` per ``id`` (1 if it has no neighbours).

    ``on_indexed`` is called as soon as ``points`` is no longer needed, before the neighbour search begins.
    """
    spark = points.sparkSession
    index, indexed_points = NeighbourIndex.build(points, settings.neighbours)
    on_indexed()
    folder = create_scratch_folder(spark, "outlier-factors")
    with scratch_scope(spark):
        if settings.exact_neighbours:
            densities, factors = _compute_exact_lof(
                index,
                indexed_points,
                settings,
                f"{folder}/densities",
                f"{folder}/factors",
            )
            return DensityModel(index, densities), factors
        tiles = build_tiled_graph(index, indexed_points, settings.neighbours)
        metrics = store(
            _compute_tiled_lof(index, tiles), f"{folder}/figures", **ZSTD_OPTIONS
        )
        links = store(
            extract_links(tiles, index.shards),
            f"{folder}/links",
            **ZSTD_OPTIONS,
            **PLAIN_ENCODING_OPTIONS,
        )
    model = DensityModel(LinkedIndex.of(index, links), metrics.drop("outlier_factor"))
    return model, metrics.select("id", "outlier_factor")


def outlier_factors(
    points: DataFrame, settings: Settings, on_indexed: Callable[[], None] = lambda: None
) -> DataFrame:
    """Compute outlier factors without keeping a model, whose points, links and densities need far more storage."""
    spark = points.sparkSession
    folder = create_scratch_folder(spark, "outlier-factors")
    with scratch_scope(spark):
        index, indexed_points = NeighbourIndex.build(points, settings.neighbours)
        on_indexed()
        if settings.exact_neighbours:
            return _compute_exact_lof(
                index,
                indexed_points,
                settings,
                create_scratch_folder(spark, "densities"),
                folder,
            )[1]
        metrics = _compute_tiled_lof(
            index, build_tiled_graph(index, indexed_points, settings.neighbours)
        )
        return store(metrics.select("id", "outlier_factor"), folder, **ZSTD_OPTIONS)


def score_outliers(points: DataFrame, settings: Settings) -> DataFrame:
    """Return each point's ``transaction_id``, ``outlier_factor``, score and flag, using only this batch."""
    factors = outlier_factors(points, settings).withColumnRenamed(
        "id", "transaction_id"
    )
    return with_scores_and_flags(
        factors, calibrate(factors, {"lof": 1 - settings.contamination})
    )


def novelty_factors(
    points: DataFrame, model: DensityModel, settings: Settings
) -> DataFrame:
    """Compute the ``outlier_factor`` of each new point against the training points only.

    The factor is infinite for a point so distant that all training points are numerically equidistant from it.
    """
    is_out_of_range = f"greatest(array_max(vector), -array_min(vector)) > {double(MAX_SEARCH_MAGNITUDE)}"
    radius_factor = (
        EXACT_RADIUS_FACTOR if settings.exact_neighbours else APPROX_RADIUS_FACTOR
    )
    neighbours_df = model.index.neighbours_of(
        points.where(f"NOT {is_out_of_range}"), settings.neighbours, radius_factor
    )
    return _compute_factors(neighbours_df, model.densities).union(
        points.where(is_out_of_range).selectExpr("id", double(np.inf))
    )


def with_group_outlier_factors(
    points: DataFrame, group_key: str, order_by: Sequence[str], num_neighbours: int
) -> DataFrame:
    """Replace ``vector`` with the exact ``outlier_factor``, computed within each ``group_key`` group.

    Intended for groups of validated size, such as scoring requests. ``order_by`` breaks ties between neighbours.
    """

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_group(batches, [group_key]):
            group_starts = (
                np.flatnonzero(np.diff(assign_group_ids(table, [group_key]))) + 1
            )
            factors = [
                _compute_group_factors(group, num_neighbours)
                for group in np.split(to_matrix(table["vector"]), group_starts)
            ]
            scored = table.drop_columns("vector").append_column(
                "outlier_factor", [np.concatenate(factors)]
            )
            yield from scored.to_batches()

    schema = (
        points.drop("vector").selectExpr("*", "DOUBLE(NULL) AS outlier_factor").schema
    )
    return (
        points.repartition(group_key)
        .sortWithinPartitions(group_key, *order_by)
        .mapInArrow(score_partition, schema)
    )


def _compute_tiled_lof(index: NeighbourIndex, tiles: DataFrame) -> DataFrame:
    """Compute the ``radius``, ``density`` and ``outlier_factor`` of each ``id`` in a tiled graph."""

    def mean_per_point(values: np.ndarray, edges: Edges, num_points: int) -> np.ndarray:
        degrees = np.bincount(edges.owners, minlength=num_points)
        return np.bincount(edges.owners, values, num_points) / np.where(
            degrees > 0, degrees, np.nan
        )

    def compute_density(radius: np.ndarray, edges: Edges) -> np.ndarray:
        return 1 / (
            mean_per_point(np.fmax(edges.distances, edges.figures), edges, len(radius))
            + SMOOTHING
        )

    def compute_factor(density: np.ndarray, edges: Edges) -> np.ndarray:
        return mean_per_point(edges.figures, edges, len(density)) / density

    tiles = with_next_metric(tiles, compute_density, index.waves)
    tiles = with_next_metric(tiles, compute_factor, index.waves, is_last=True)
    return extract_metrics(tiles, "radius", "density", "outlier_factor").fillna(
        {"outlier_factor": 1.0}
    )


def _compute_exact_lof(
    index: NeighbourIndex,
    indexed_points: DataFrame,
    settings: Settings,
    densities_folder: str,
    factors_folder: str,
) -> tuple[DataFrame, DataFrame]:
    """Compute and store densities and factors from exact neighbour lists, which omit the neighbours' locations."""
    neighbours_df = index.others_near(
        indexed_points, settings.neighbours, EXACT_RADIUS_FACTOR
    )
    densities = _aggregate_neighbours(
        _compute_densities,
        index,
        neighbours_df,
        neighbours_df.select("id", "radius"),
        densities_folder,
    )
    return densities, _aggregate_neighbours(
        _compute_factors, index, neighbours_df, densities, factors_folder
    )


def _aggregate_neighbours(
    aggregate_fn: Callable[[DataFrame, DataFrame], DataFrame],
    index: NeighbourIndex,
    near: DataFrame,
    metrics: DataFrame,
    folder: str,
) -> DataFrame:
    waves = split_by_files(
        near, 1 if index.waves == 1 or fits_broadcast(metrics) else index.waves
    )
    return store_waves(
        (aggregate_fn(wave_df, metrics) for wave_df in waves), folder, **ZSTD_OPTIONS
    )


def _compute_densities(near: DataFrame, radii: DataFrame) -> DataFrame:
    return (
        join_neighbour_metrics(near, radii)
        .groupBy("id")
        .agg(*named(radius="max(distance)", density=_DENSITY))
    )


def _compute_factors(near: DataFrame, densities: DataFrame) -> DataFrame:
    factor_expr = f"coalesce(avg(density) / ({_DENSITY}), 1D)"
    return (
        join_neighbour_metrics(near, densities)
        .groupBy("id")
        .agg(*named(outlier_factor=factor_expr))
    )


def _compute_group_factors(points: np.ndarray, num_neighbours: int) -> np.ndarray:
    num_points = len(points)
    if num_points <= 2:
        return np.ones(num_points)
    k_with_self = min(num_neighbours + 1, num_points)
    # LOF is scale-invariant, and dividing by a power of two is exact.
    points = np.nan_to_num(points)
    scale = 2.0 ** max(np.frexp(np.abs(points).max() / MAX_SEARCH_MAGNITUDE)[1], 0)
    points = points / scale
    if num_points <= voronoi.CELL_ROWS:
        distance_matrix = np.linalg.norm(points[:, None] - points, axis=2)
        neighbour_idx = np.argsort(distance_matrix, axis=1, kind="stable")[
            :, :k_with_self
        ]
        distances = np.take_along_axis(distance_matrix, neighbour_idx, axis=1)
    else:
        query_idx, point_idx, pair_distances = voronoi.nearest(
            points,
            np.full(num_points, np.inf),
            points,
            k_with_self,
            EXACT_RADIUS_FACTOR,
        )
        positions = np.searchsorted(query_idx, np.arange(num_points))[
            :, None
        ] + np.arange(k_with_self)
        top_k = np.lexsort((point_idx, pair_distances, query_idx))[positions]
        neighbour_idx, distances = point_idx[top_k], pair_distances[top_k]
    self_last_order = np.argsort(
        neighbour_idx == np.arange(num_points)[:, None], axis=1, kind="stable"
    )
    neighbour_idx, distances = (
        np.take_along_axis(array, self_last_order[:, :-1], axis=1)
        for array in (neighbour_idx, distances)
    )
    density = 1 / (
        np.maximum(distances, distances[:, -1][neighbour_idx]).mean(axis=1)
        + SMOOTHING / scale
    )
    with np.errstate(over="ignore"):
        return np.nan_to_num(density[neighbour_idx].mean(axis=1) / density)
