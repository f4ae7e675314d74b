"""Test the disk usage and shuffle volume of the neighbour search and its model."""

import time
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from ledgersift.config import Settings, Tuning
from ledgersift.detectors.lof import fit_outlier_factors
from ledgersift.operators import voronoi
from ledgersift.operators.descent import build_neighbour_graph
from ledgersift.operators.graph_walk import LinkedIndex
from ledgersift.operators.neighbours import (
    EXACT_RADIUS_FACTOR,
    NeighbourIndex,
    join_neighbour_metrics,
)
from ledgersift.operators.parcels import GraphPayload
from ledgersift.plans import detectors
from ledgersift.session import estimated_bytes
from ledgersift.sources import files, scratch
from ledgersift.sources.tables import LEDGER_TABLE, table_path
from tests import brute_force
from tests.made_up import make_background_rows
from tests.support import index_by, spark_conf, measure_io
from tests.test_operators import assert_neighbours, vectors

K, COUNT = 20, 6_000


def build_index(spark):
    points = np.random.default_rng(0).normal(size=(COUNT, 6))
    return NeighbourIndex.build(scratch.materialise(vectors(spark, points), "test"), K)


def test_payload_round_trip_is_lossless_with_and_without_points():
    ids = pa.array(["a", "", "é", "elsewhere"])
    points = np.array([[0.1, -0.0], [1e100, 0.0], [0.3, 5e-324]])
    neighbours = np.array([[2, 3], [-1, -1], [0, -1]], np.int32)
    distances = np.full((3, 2), np.inf)
    distances[[0, 2], 0], distances[0, 1] = (
        voronoi.distances(points, [0, 2], points, [2, 0]),
        0.7,
    )
    for coords in (points, points[:, :0]):
        for rows in map(np.array, ([0, 1, 2], [0], [1])):
            decoded = GraphPayload.from_bytes(
                GraphPayload(ids, np.arange(4), coords, neighbours, distances)
                .take(rows)
                .to_bytes(),
                2,
            )
            assert (
                decoded.points.tobytes() == coords[rows].tobytes()
                and (decoded.distances == distances[rows]).all()
            )
            assert (
                np.append(decoded.homes, -1)[decoded.others] == neighbours[rows]
            ).all() and decoded.ids == ids.take(decoded.homes)


def test_graph_build_has_bounded_io_and_is_unchanged_by_batching(spark):
    (index, assigned_df), graphs = build_index(spark), []
    metrics = measure_io(
        spark, lambda: graphs.append(build_neighbour_graph(index, assigned_df, K))
    )
    assert metrics["shuffled_bytes"] + metrics["written"] < 1_000 * COUNT
    with spark_conf(spark, {Tuning.WAVE_ROWS_PER_CORE.key: "1"}):
        assert index.waves > 1
        assert index_by(
            "id", build_neighbour_graph(index, assigned_df, K).lists
        ) == index_by("id", graphs[0].lists)


def test_long_write_cleans_up_shuffle_files(spark, monkeypatch):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    scratch.materialise(spark.range(1_000).repartition(3), "test")
    new_files = list_shuffle_files() - existing_files
    deadline = time.monotonic() + 60
    monkeypatch.setattr(scratch, "LONG_WRITE_SECONDS", 0)
    while new_files & list_shuffle_files() and time.monotonic() < deadline:
        scratch.materialise(spark.range(1), "test")
    assert not new_files & list_shuffle_files()


def test_scratch_rotation_retains_only_last_two_folders(spark):
    folders = scratch.rotate_scratch_folders(spark, "test")
    created = [next(folders) for _ in range(4)]
    assert [files.exists(spark, folder) for folder in created] == [
        False,
        False,
        True,
        True,
    ]


def test_neighbour_metrics_join_has_bounded_shuffle_size(spark):
    graph_df = build_neighbour_graph(*build_index(spark), K).lists
    with spark_conf(spark, {Tuning.BROADCAST_BYTES.key: "0"}):
        edges_df = join_neighbour_metrics(graph_df, graph_df.select("id", "radius"))
        assert measure_io(spark, edges_df.toArrow)["shuffled_bytes"] < 14 * K * COUNT


def test_batched_outlier_factors_match_brute_force(spark):
    points = np.random.default_rng(1).normal(size=(1_000, 4))
    tuning = {
        Tuning.BROADCAST_BYTES.key: "0",
        Tuning.WAVE_ROWS_PER_CORE.key: "1",
        Tuning.MAX_REGION_ROWS.key: "200",
    }
    with spark_conf(
        spark, tuning | {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        factors = fit_outlier_factors(
            vectors(spark, points), Settings(exact_neighbours=True)
        )[1].collect()
    assert [factor for _, factor in sorted(factors)] == pytest.approx(
        brute_force.outlier_factors(points, K)
    )


def test_partitioning_by_region_shuffles_points_and_links_once(spark):
    index, assigned_df = build_index(spark)
    points_df = LinkedIndex.of(
        index, build_neighbour_graph(index, assigned_df, K).lists
    ).points.repartition("region")
    with spark_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        metrics = measure_io(
            spark,
            lambda: scratch.materialise(
                points_df.sortWithinPartitions("region"), "test"
            ),
        )
    assert metrics["shuffled"] == 2 * COUNT


def test_period_features_are_stored_compactly(spark, tmp_path):
    make_background_rows(spark, 5_000).write.parquet(table_path(tmp_path, LEDGER_TABLE))
    features_df = detectors._materialise_period_features(
        spark, str(tmp_path), "true"
    ).rows
    assert estimated_bytes(features_df) < 0.75 * estimated_bytes(
        scratch.materialise(features_df, "test")
    )


def test_exact_search_does_not_shuffle_a_row_per_region_probe(spark):
    points = np.random.default_rng(2).integers(4, size=(3_000, 24)).astype(float)
    results = []
    with spark_conf(spark, {Tuning.MAX_REGION_ROWS.key: "100"}):
        index, assigned_df = NeighbourIndex.build(
            scratch.materialise(vectors(spark, points), "test"), K
        )
        metrics = measure_io(
            spark,
            lambda: results.append(
                index.others_near(assigned_df, K, EXACT_RADIUS_FACTOR)
            ),
        )
    assert_neighbours(
        index_by("id", results[0]), "p", brute_force.neighbours(points, K)
    )
    assert metrics["shuffled"] < 45 * len(points)
