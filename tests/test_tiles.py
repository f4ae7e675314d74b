"""Tests that densities and outlier factors computed across partitions match those derived from the neighbour lists."""

import numpy as np
import pytest

from ledgersift.config import Settings, Tuning
from ledgersift.detectors.lof import SMOOTHING, fit_outlier_factors, outlier_factors
from ledgersift.operators.descent import build_neighbour_graph
from ledgersift.operators.neighbours import NeighbourIndex
from ledgersift.sources.scratch import materialise
from tests.support import index_by, spark_conf, measure_io
from tests.test_operators import vectors

K = Settings().neighbours


def test_outlier_factors_do_not_shuffle_one_row_per_neighbour(spark):
    points_df = materialise(
        vectors(spark, np.random.default_rng(0).normal(size=(6_000, 6))), "test"
    )
    with spark_conf(spark, {Tuning.BROADCAST_BYTES.key: "0"}):
        # Each point is shuffled twice: once to count duplicates and once to move it to its partition.
        assert (
            measure_io(spark, lambda: outlier_factors(points_df, Settings()))[
                "shuffled"
            ]
            < 2.2 * 6_000
        )


def test_lof_metrics_match_neighbour_lists_for_duplicates_and_sparse_clusters(spark):
    rng = np.random.default_rng(1)
    sparse_clusters = np.repeat(rng.normal(size=(12, 3)) * 100, 4, axis=0) + rng.normal(
        size=(48, 3)
    )
    points_df = materialise(
        vectors(
            spark,
            np.vstack([rng.normal(size=(150, 3)), np.zeros((140, 3)), sparse_clusters]),
        ),
        "test",
    )
    with spark_conf(
        spark, {Tuning.MAX_REGION_ROWS.key: "12", Tuning.BROADCAST_BYTES.key: "0"}
    ):
        knn_graph = index_by(
            "id", build_neighbour_graph(*NeighbourIndex.build(points_df, K), K).lists
        )
        model, factors_df = fit_outlier_factors(points_df, Settings())

    def average_over_neighbours(metric_fn):
        return {
            key: np.mean([metric_fn(**entry) for entry in row["neighbours"]])
            for key, row in knn_graph.items()
        }

    def collect_by_id(df, column_name):
        return {key: row[column_name] for key, row in index_by("id", df).items()}

    mean_reachability = average_over_neighbours(
        lambda id, distance: max(distance, knn_graph[id]["radius"])
    )
    densities = {
        key: 1 / (reachability + SMOOTHING)
        for key, reachability in mean_reachability.items()
    }
    expected = {
        key: mean_density / densities[key]
        for key, mean_density in average_over_neighbours(
            lambda id, distance: densities[id]
        ).items()
    }
    assert len(expected) == 338 and collect_by_id(
        factors_df, "outlier_factor"
    ) == pytest.approx(expected, rel=1e-12)
    assert collect_by_id(model.densities, "density") == pytest.approx(
        densities, rel=1e-12
    )
    assert collect_by_id(model.densities, "radius") == {
        key: row["radius"] for key, row in knn_graph.items()
    }
    assert all(
        links == (knn_graph[key]["links"] or b"")
        for key, links in collect_by_id(model.index.points, "links").items()
    )


def test_single_point_has_outlier_factor_one_and_null_density(spark):
    model, factors_df = fit_outlier_factors(vectors(spark, np.ones((1, 2))), Settings())
    assert [row[1:] for row in factors_df.collect()] == [(1.0,)]
    assert [row[1:] for row in model.densities.collect()] == [(None, None)]
