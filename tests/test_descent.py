"""Test the approximate k-NN graph against a brute-force reference."""

from dataclasses import replace

import numpy as np
import pytest

from ledgersift.config import Tuning
from ledgersift.operators.descent import build_neighbour_graph
from ledgersift.operators.local_join import LocalGraph
from ledgersift.operators.neighbours import ROOT, NeighbourIndex
from ledgersift.sources.scratch import materialise
from tests import brute_force
from tests.support import index_by, spark_conf
from tests.test_operators import assert_neighbours, make_edge_case_points, vectors

K = 20


def build_graph(df):
    return build_neighbour_graph(*NeighbourIndex.build(materialise(df, "test"), K), K)


def recall(lists, points):
    """Validate the neighbour lists and return the fraction of entries within the true k-NN radius."""
    rows = np.array([int(key[1:]) for key in lists])
    neighbour_ids = np.array(
        [
            [int(entry["id"][1:]) for entry in row["neighbours"]]
            for row in lists.values()
        ]
    )
    distances = np.array(
        [[entry["distance"] for entry in row["neighbours"]] for row in lists.values()]
    )
    assert (
        neighbour_ids.shape[1] == K
        and (np.diff(np.sort(np.column_stack([rows, neighbour_ids]))) > 0).all()
    )
    assert distances == pytest.approx(
        np.linalg.norm(points[rows, None] - points[neighbour_ids], axis=2)
    )
    assert (np.diff(distances) >= 0).all() and [
        row["radius"] for row in lists.values()
    ] == distances[:, -1].tolist()
    return np.mean(
        distances
        <= brute_force.neighbours(points, K + 1, points[rows])[1][:, -1:] * (1 + 1e-12)
    )


def test_local_joins_converge_from_random_initialisation():
    rng = np.random.default_rng(0)
    points = rng.normal(1e6, size=(1_500, 5))
    graph = LocalGraph(points, 10)
    src = np.arange(1_500).repeat(10)
    dst = rng.integers(1_500, size=15_000)
    graph.offer(src, dst, np.linalg.norm(points[src] - points[dst], axis=1))
    while graph.join(len(points)):
        pass
    assert np.mean(graph.others == brute_force.neighbours(points, 10)[0]) > 0.97
    comparisons_before = graph.comparisons
    assert graph.join(len(points)) == 0 and graph.comparisons == comparisons_before


def test_distance_computations_scale_linearly_with_point_count(spark):
    costs = []
    for count in (10_000, 30_000, 90_000):
        points = np.random.default_rng(count).normal(size=(count, 7))
        graph_df, comparisons = build_graph(vectors(spark, points))
        assert graph_df.count() == count
        assert (
            recall(
                index_by(
                    "id", graph_df.where(f"INT(substr(id, 2)) % {count // 100} = 0")
                ),
                points,
            )
            >= 0.95
        )
        costs.append(sum(comparisons) / count)
    assert max(costs) < 1.25 * min(costs)


@pytest.mark.parametrize(
    "regions", [250_000, 3], ids=["tiny regions", "sharded regions"]
)
def test_edge_case_points_get_k_neighbours_regardless_of_row_order(
    spark, monkeypatch, regions
):
    monkeypatch.setattr("ledgersift.operators.neighbours.MAX_REGIONS", regions)
    points = make_edge_case_points(2_400)
    with spark_conf(spark, {Tuning.MAX_REGION_ROWS.key: "200"}):
        lists = index_by("id", build_graph(vectors(spark, points)).lists)
        assert len(lists) == len(points) and recall(lists, points) >= 0.95
        assert (
            index_by("id", build_graph(vectors(spark, points).repartition(3)).lists)
            == lists
        )


def test_graph_build_handles_empty_regions(spark):
    points = np.arange(12.0).reshape(6, 2) ** 2
    index, assigned_df = NeighbourIndex.build(vectors(spark, points), K)
    with_empty_regions = replace(index, tree={ROOT: points[:2]})
    graph_df = build_neighbour_graph(with_empty_regions, assigned_df, K).lists
    assert_neighbours(index_by("id", graph_df), "p", brute_force.neighbours(points, K))


@pytest.mark.parametrize("count", [1, 5])
def test_fewer_than_k_points_form_complete_graph(spark, count):
    points = np.arange(count * 2.0).reshape(count, 2) ** 2
    assert_neighbours(
        index_by("id", build_graph(vectors(spark, points)).lists),
        "p",
        brute_force.neighbours(points, K),
    )
