import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgersift.operators import arrow, voronoi, wavelet
from ledgersift.operators.components import connected_components
from ledgersift.operators.lookup import lookup
from ledgersift.operators.neighbours import (
    EXACT_RADIUS_FACTOR,
    NeighbourIndex,
    join_neighbour_metrics,
)
from ledgersift.operators.quantiles import column_quantiles
from ledgersift.operators.slices import SLICE_COLUMN, SliceBoundaries, slice_by
from ledgersift.sources.scratch import materialise
from tests import brute_force
from tests.support import index_by, to_records, spark_conf


def make_skewed_rows(spark, count=30_000):
    """Build a skewed DataFrame split evenly between one hot key, null keys and many low-frequency keys."""
    key_expr = "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN NULL ELSE STRING(id % 1000) END AS key"
    return materialise(spark.range(count).selectExpr("id", key_expr), "test")


def test_slice_sizes_are_bounded(spark):
    df = make_skewed_rows(spark)
    sizes = to_records(
        SliceBoundaries.measure(df, ["key"], ["id"], size=1_000)
        .assign(df)
        .groupBy(SLICE_COLUMN, "key")
        .count()
    )
    assert max(row["count"] for row in sizes) < 1_400
    assert sum(row["count"] for row in sizes) == 30_000


def test_unskewed_keys_are_not_sliced(spark):
    assert not SliceBoundaries.measure(
        make_skewed_rows(spark).where("key != 'hot'"), ["key"], ["id"], size=1_000
    )


def test_running_sums_carry_across_slices(strained):
    sliced = slice_by(make_skewed_rows(strained, 3_000), ["key"], ["id"])
    assert sliced.cuts.most > 30
    rows = index_by("id", sliced.with_running_sums(n="1").result())
    assert all(
        rows[i]["n_before"] == i // 3 and rows[i]["n_total"] == 1_000
        for i in range(0, 3_000, 3)
    )
    assert rows[1]["n_before"] is None and rows[1]["n_total"] is None


def test_lookup_broadcasts_only_tables_known_to_be_small(spark):
    df = make_skewed_rows(spark, 300)
    stored_df = materialise(df.groupBy("key").count(), "test")
    no_stats_df = spark.createDataFrame(
        spark.sparkContext.parallelize(stored_df.collect()), stored_df.schema
    )
    plans = [
        lookup(df, table, ["key"], ["id"])._jdf.queryExecution().sparkPlan().toString()
        for table in (stored_df, no_stats_df)
    ]
    assert "BroadcastHashJoin" in plans[0] and "BroadcastHashJoin" not in plans[1]


def test_salted_lookup_does_not_drop_or_duplicate_rows(strained):
    df = make_skewed_rows(strained, 3_000)
    joined = index_by(
        "id",
        lookup(df, materialise(df.groupBy("key").count(), "test"), ["key"], ["id"]),
    )
    assert len(joined) == 3_000
    assert {joined[i]["count"] for i in range(0, 3_000, 3)} == {1_000}
    assert {joined[i]["count"] for i in range(1, 3_000, 3)} == {None}


def test_column_quantiles_are_exact(spark):
    rng = np.random.default_rng(0)
    columns = {
        "heavy": rng.standard_cauchy(20_001),
        "crowded": 1 + rng.integers(0, 5_000, 20_001) * 2.0**-50,
        "binary": rng.integers(0, 2, 20_001).astype(float),
        "constant": np.full(20_001, -0.0),
        "vast": rng.choice([-1, 1], 20_001) * 10.0 ** rng.uniform(-200, 200, 20_001),
    }
    probabilities = [0, 0.25, 0.3337, 0.95, 1]
    actual = column_quantiles(
        spark.createDataFrame(pa.table(columns)), [*columns, "NULL"], probabilities
    )
    for values, quantiles in zip(columns.values(), actual):
        assert quantiles.count == 20_001
        assert quantiles.values == pytest.approx(
            np.quantile(values, probabilities), rel=1e-15, abs=0
        )
    assert actual[-1] == (0, [None] * 5)


@pytest.mark.parametrize("batch_rows", ["1", "10000"])
def test_connected_components_of_chain_star_and_pair(strained, batch_rows):
    chain = [f"chain{n}" for n in random.Random(0).sample(range(1_500), 1_500)]
    edges = [
        *zip(chain, chain[1:]),
        *(("star", f"star{n}") for n in range(500)),
        ("pair0", "pair1"),
    ]
    random.Random(1).shuffle(edges)
    with spark_conf(
        strained, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    ):
        actual = index_by(
            "node",
            connected_components(strained.createDataFrame(edges, "a string, b string")),
        )
    assert len(actual) == 2_003
    assert len({row["component"] for row in actual.values()}) == 3
    assert all(row["component"][:4] == node[:4] for node, row in actual.items())


def vectors(spark, points, prefix="p"):
    table = pa.table(
        {"id": [f"{prefix}{i:05d}" for i in range(len(points))], "vector": list(points)}
    )
    return spark.createDataFrame(table)


def make_edge_case_points(count):
    """Generate a Gaussian cluster, a lattice with tied distances, extreme outliers and one-third duplicate points."""
    rng = np.random.default_rng(0)
    groups = [
        rng.normal(size=(count // 3, 6)),
        rng.integers(0, 3, (count // 4, 6)) + 1e4,
        rng.standard_cauchy((count // 12, 6)) * 1e3,
        np.ones((count // 3, 6)),
    ]
    return rng.permutation(np.vstack(groups))


def assert_neighbours(actual, prefix, expected):
    for i, (indices, distances) in enumerate(zip(*expected)):
        neighbours = actual[f"{prefix}{i:05d}"]["neighbours"]
        assert [int(entry["id"][1:]) for entry in neighbours] == indices.tolist()
        assert [entry["distance"] for entry in neighbours] == pytest.approx(distances)


def test_exact_neighbours_across_many_regions(strained):
    points = make_edge_case_points(2_400)
    index, neighbours_df = NeighbourIndex.self_join(
        vectors(strained, points), 20, EXACT_RADIUS_FACTOR
    )
    assert index.points.select("region").distinct().count() > 10
    assert_neighbours(
        index_by("id", neighbours_df), "p", brute_force.neighbours(points, 20)
    )
    queries = np.vstack([points[:50] + 0.25, [[1e7] * 6]])
    actual = index_by(
        "id",
        index.neighbours_of(vectors(strained, queries, "q"), 20, EXACT_RADIUS_FACTOR),
    )
    assert_neighbours(actual, "q", brute_force.neighbours(points, 20, queries))


def test_exact_neighbours_with_multilevel_tree(strained, monkeypatch):
    monkeypatch.setattr("ledgersift.operators.neighbours.FAN_OUT", 3)
    points = np.random.default_rng(1).normal(size=(2_000, 4))
    index, neighbours_df = NeighbourIndex.self_join(
        vectors(strained, points), 20, EXACT_RADIUS_FACTOR
    )
    assert len(index.tree) > 3
    assert_neighbours(
        index_by("id", neighbours_df), "p", brute_force.neighbours(points, 20)
    )


def test_oversized_regions_are_searched_in_shards(strained, monkeypatch):
    monkeypatch.setattr("ledgersift.operators.neighbours.MAX_REGIONS", 4)
    points = np.random.default_rng(2).normal(size=(1_000, 4))
    index, neighbours_df = NeighbourIndex.self_join(
        vectors(strained, points), 20, EXACT_RADIUS_FACTOR
    )
    assert 1 < index.points.select("region").distinct().count() <= 4
    assert (
        max(row["count"] for row in to_records(neighbours_df.groupBy("block").count()))
        < 128
    )
    assert_neighbours(
        index_by("id", neighbours_df), "p", brute_force.neighbours(points, 20)
    )


@pytest.mark.parametrize("count", [1, 2, 5])
def test_self_join_returns_all_other_points_when_fewer_than_k(spark, count):
    points = np.arange(count * 2.0).reshape(count, 2) ** 2
    actual = index_by(
        "id",
        NeighbourIndex.self_join(vectors(spark, points), 20, EXACT_RADIUS_FACTOR)[1],
    )
    assert_neighbours(actual, "p", brute_force.neighbours(points, 20))


@pytest.mark.parametrize("count", [1, 1_200])
def test_join_neighbour_metrics_returns_metrics_for_each_neighbour(strained, count):
    points = make_edge_case_points(1_200)[:count]
    neighbours_df = NeighbourIndex.self_join(
        vectors(strained, points), 20, EXACT_RADIUS_FACTOR
    )[1]
    edges_df = join_neighbour_metrics(
        neighbours_df, neighbours_df.selectExpr("id", "radius", "id AS name")
    )
    rows_by_id = index_by("id", neighbours_df)
    expected = [
        (
            point_id,
            neighbour["distance"],
            rows_by_id[neighbour["id"]]["radius"],
            neighbour["id"],
        )
        for point_id, row in rows_by_id.items()
        for neighbour in row["neighbours"]
    ]
    assert sorted(map(tuple, edges_df.collect())) == (
        sorted(expected) or [("p00000", None, None, None)]
    )
    plan = edges_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[: plan.index("FlatMapCoGroupsInArrow")]


def test_cluster_points_bounds_size_with_duplicates_and_separates_distant_points():
    points = np.vstack(
        [np.zeros((900, 3)), np.random.default_rng(0).normal(100, size=(900, 3))]
    )
    cluster_ids = voronoi.cluster_points(points, 100)
    assert np.bincount(cluster_ids).max() <= 200
    assert not set(cluster_ids[:900]) & set(cluster_ids[900:])


@pytest.mark.parametrize("shift", [0, 1e9])
def test_nearest_returns_exactly_k_with_duplicates_and_distant_queries(shift):
    points = make_edge_case_points(9_000)
    queries = points[::7] + [shift, 0, 0, 0, 0, 0]
    actual = voronoi.nearest(
        queries, np.full(len(queries), np.inf), points, 5, EXACT_RADIUS_FACTOR
    )
    assert (actual.query == np.repeat(np.arange(len(queries)), 5)).all()
    assert (
        np.sort(actual.point.reshape(-1, 5))
        == np.sort(brute_force.neighbours(points, 5, queries)[0])
    ).all()


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 40), st.integers(1, 3)), min_size=1), st.data()
)
def test_wavelet_queries(entries, data):
    values, weights = np.array(entries).T
    start = data.draw(st.integers(0, len(values) - 1))
    stop = data.draw(st.integers(start + 1, len(values)))
    low, high = sorted(data.draw(st.tuples(st.integers(0, 40), st.integers(0, 40))))
    sorted_values = np.sort(np.repeat(values[start:stop], weights[start:stop]))
    ranges = np.full(len(sorted_values), start), np.full(len(sorted_values), stop)
    assert (
        wavelet.select(values, weights, *ranges, np.arange(len(sorted_values)))
        == sorted_values
    ).all()
    counts = wavelet.RangeCounter(values, 40).between(
        *np.array([[start], [stop], [low], [high]])
    )
    assert counts[0] == sum(low <= value <= high for value in values[start:stop])


def test_rebatching_does_not_split_groups(monkeypatch):
    monkeypatch.setattr(arrow, "CHUNK_ROWS", 5)
    keys = [0] * 13 + [1, 2, 2] + [3] * 7 + [4]
    chunks = [
        table["key"].to_pylist()
        for table in arrow.rebatch_by_group(
            pa.table({"key": keys}).to_batches(3), ["key"]
        )
    ]
    assert len(chunks) > 1 and sum(chunks, []) == keys
    assert sum(len(set(chunk)) for chunk in chunks) == len(set(keys))
