"""Test k-NN search for new points over the stored graph against a brute-force reference."""

from dataclasses import replace

import numpy as np
import pytest

from ledgersift.config import Settings, Tuning
from ledgersift.detectors.lof import fit_outlier_factors, novelty_factors
from ledgersift.detectors.registry import ModelRegistry
from ledgersift.features.table import MODEL_FEATURES
from ledgersift.operators import voronoi
from ledgersift.operators.descent import build_neighbour_graph
from ledgersift.operators.graph_walk import (
    MOST_REGIONS,
    GraphWalk,
    LinkedCells,
    LinkedIndex,
    pack_links,
    unpack_links,
)
from ledgersift.operators.neighbours import (
    APPROX_RADIUS_FACTOR,
    EXACT_RADIUS_FACTOR,
    ROOT,
    NeighbourIndex,
    PivotSearch,
)
from ledgersift.sources.scratch import materialise
from tests import brute_force
from tests.support import index_by, spark_conf
from tests.test_operators import make_edge_case_points, vectors

K = 20


def infinite_bounds(queries):
    return np.full(len(queries), np.inf)


def recall(distances, points, queries):
    return np.mean(
        distances <= brute_force.neighbours(points, K, queries)[1][:, -1:] * (1 + 1e-12)
    )


def test_pack_links_drops_cross_partition_links():
    neighbours = np.array([[2, 7, 1], [-1, -1, -1], [3, 0, -1]])
    assert unpack_links(pack_links(neighbours)).tolist() == [[2, 1], [1, 1], [0, 2]]
    assert unpack_links(pack_links(neighbours[1:2])).shape == (1, 0)


def test_links_keep_recall_and_cost_stable_as_point_count_grows():
    rng, costs = np.random.default_rng(0), []
    queries = rng.normal(size=(100, 7))
    for count in (4_000, 12_000, 36_000):
        points = rng.normal(size=(count, 7))
        links = voronoi.nearest(
            points, infinite_bounds(points), points, K + 1, EXACT_RADIUS_FACTOR
        ).point.reshape(count, -1)
        cells = LinkedCells(points, links, K)
        assert (
            recall(
                cells.walk(queries, infinite_bounds(queries)).distance.reshape(-1, K),
                points,
                queries,
            )
            > 0.99
        )
        costs.append(cells.comparisons)
    assert max(costs) < 1.25 * min(costs)
    without_links = LinkedCells(points, links[:, :0], K).walk(
        queries, infinite_bounds(queries)
    )
    assert recall(without_links.distance.reshape(-1, K), points, queries) < 0.9


def test_walk_returns_k_neighbours_when_nearest_cells_are_too_small(monkeypatch):
    monkeypatch.setattr(voronoi, "CELL_ROWS", 4)
    points, queries = np.split(np.random.default_rng(0).normal(size=(230, 3)), [200])
    actual = LinkedCells(points, np.empty((200, 0), int), K).walk(
        queries, infinite_bounds(queries)
    )
    assert np.bincount(actual.query).tolist() == [K] * 30


def test_outlier_region_probes_are_capped_regardless_of_search_radius():
    tree = {ROOT: np.random.default_rng(0).normal(size=(200, 5))}
    queries = np.full((2, 5), 3.0)

    def count_probes(search_cls):
        probes = search_cls(K, APPROX_RADIUS_FACTOR).regions(
            tree, queries, np.array([1e3, np.inf])
        )
        return np.bincount(np.concatenate([rows for _, rows in probes])).tolist()

    assert count_probes(PivotSearch) == [200, 200] and count_probes(GraphWalk) == [
        MOST_REGIONS,
        MOST_REGIONS + K,
    ]


@pytest.mark.parametrize(
    "regions", [250_000, 3], ids=["tiny regions", "sharded regions"]
)
def test_edge_case_points_get_k_neighbours_regardless_of_query_batch(
    spark, monkeypatch, regions
):
    monkeypatch.setattr("ledgersift.operators.neighbours.MAX_REGIONS", regions)
    points, queries = np.split(make_edge_case_points(2_700), [2_400])
    with spark_conf(spark, {Tuning.MAX_REGION_ROWS.key: "200"}):
        index, assigned_df = NeighbourIndex.build(
            materialise(vectors(spark, points), "test"), K
        )
        linked_index = LinkedIndex.of(
            index, build_neighbour_graph(index, assigned_df, K).lists
        )

    def find_neighbours(batch):
        rows_by_id = index_by(
            "id",
            linked_index.neighbours_of(
                vectors(spark, batch, "q"), K, APPROX_RADIUS_FACTOR
            ),
        )
        return [rows_by_id[key]["neighbours"] for key in sorted(rows_by_id)]

    actual = find_neighbours(queries)
    neighbour_ids = np.array(
        [[int(entry["id"][1:]) for entry in entries] for entries in actual]
    )
    distances = np.array(
        [[entry["distance"] for entry in entries] for entries in actual]
    )
    assert (
        neighbour_ids.shape == (len(queries), K)
        and (np.diff(np.sort(neighbour_ids)) > 0).all()
    )
    assert distances == pytest.approx(
        np.linalg.norm(queries[:, None] - points[neighbour_ids], axis=2)
    )
    assert recall(distances, points, queries) >= 0.95
    assert find_neighbours(queries[:9]) == actual[:9]


def test_loaded_model_reuses_training_graph(spark, fitted, tmp_path):
    rng = np.random.default_rng(0)
    points, queries = np.split(
        rng.normal(size=(3_200, 9)) @ rng.normal(size=(9, len(MODEL_FEATURES))), [3_000]
    )
    density, _ = fit_outlier_factors(
        materialise(vectors(spark, points), "test"), Settings()
    )
    registry = ModelRegistry(spark, str(tmp_path))
    registry.save(
        fitted._replace(
            model=replace(fitted.model, settings=Settings(), density=density)
        )
    )
    # Load with settings that would shard the regions differently than at fit time.
    with spark_conf(
        spark, {Tuning.MAX_REGION_ROWS.key: "500"}
    ), pytest.MonkeyPatch.context() as patch:
        patch.setattr("ledgersift.operators.neighbours.MAX_REGIONS", 1)
        model = registry.load()
        assert (
            isinstance(model.density.index, LinkedIndex)
            and model.density.index.shards == 1
        )
        rows_by_id = index_by(
            "id",
            novelty_factors(
                vectors(spark, queries, "q"), model.density, model.settings
            ),
        )
    factors = np.array(
        [rows_by_id[key]["outlier_factor"] for key in sorted(rows_by_id)]
    )
    expected = brute_force.outlier_factors(points, K, queries)
    assert (
        factors == pytest.approx(expected, rel=0.02)
        and np.median(np.abs(factors / expected - 1)) < 1e-4
    )
