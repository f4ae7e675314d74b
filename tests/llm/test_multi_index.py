import math

import numpy as np
import pyarrow as pa
import pytest

from ledgersift.llm.multi_index import (
    Codebooks,
    build_index,
    estimate_search_depth,
    find_nearest_neighbours,
    search,
)
from tests.llm.corpus import CONFLICTING_COLUMNS
from tests.support import to_records, shuffle_row_counts


def nearest(vectors, query_id, k=10):
    distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
    distances[query_id] = np.inf
    return np.argsort(distances, kind="stable")[:k].tolist()


def neighbour_lists(records):
    neighbours = {}
    for row in sorted(records, key=lambda row: row["rank"]):
        neighbours.setdefault(row["query_id"], []).append(row["vec_id"])
    return neighbours


@pytest.fixture(scope="module")
def clustered(spark):
    """Return vectors in 40 clusters, their DataFrame and its index. Every seventh vector duplicates the first."""
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(40, 15))[rng.integers(0, 40, 6000)] + 0.7 * rng.normal(
        size=(6000, 15)
    )
    vectors[::7] = vectors[0]
    df = spark.createDataFrame(
        pa.table(
            {"vec_id": np.arange(6000), "embedding": list(vectors), "cell": [0] * 6000}
        )
    )
    return vectors, df, build_index(df, sample_rows=2000)


@pytest.mark.parametrize(("rows", "columns"), [(1, 1), (9, 9), (16, 33), (400, 300)])
def test_traverse_orders_cells_by_summed_distance(rows, columns):
    rng = np.random.default_rng(0)
    codebooks = Codebooks(rng.normal(size=(rows, 3)), rng.normal(size=(columns, 4)))
    vector = rng.normal(size=7)
    centroids = [
        np.concatenate([first, second])
        for first in codebooks.first
        for second in codebooks.second
    ]
    batches = list(codebooks.traverse(vector))
    assert (
        np.concatenate(batches).tolist()
        == np.argsort(np.linalg.norm(centroids - vector, axis=1)).tolist()
    )
    assert len(batches) <= 10 and len(batches[0]) <= 256


def test_traverse_visits_equidistant_cells_exactly_once():
    codebooks = Codebooks(np.ones((40, 2)), np.ones((50, 2)))
    assert sorted(np.concatenate(list(codebooks.traverse(np.zeros(4))))) == list(
        range(2_000)
    )


def test_partial_search_achieves_estimated_recall(clustered):
    vectors, df, index = clustered
    depth = estimate_search_depth(index)
    assert index.sizes.sum() == 6000 and depth.entries <= 2000 and depth.recall >= 0.95
    results = to_records(search(index, df.where("vec_id % 50 = 0"), 10, depth.entries))
    hits = sum(
        len(set(ids) & set(nearest(vectors, query)))
        for query, ids in neighbour_lists(results).items()
    )
    assert len(results) == 1200 and hits >= 0.9 * 1200
    for row in results:
        assert row["score"] == pytest.approx(
            math.dist(vectors[row["query_id"]], vectors[row["vec_id"]]), rel=1e-12
        )


def test_full_traversal_is_exact_with_small_shards_and_blocks(clustered):
    vectors, df, index = clustered
    results = to_records(
        search(index, df.where("vec_id % 10 = 0"), 10, reach=6000, group_rows=500)
    )
    assert neighbour_lists(results) == {
        query: nearest(vectors, query) for query in range(0, 6000, 10)
    }


def test_each_entry_is_shuffled_once_regardless_of_query_count(clustered):
    _, df, index = clustered
    n_queries, n_shards = 1500, 12
    result_df = search(
        index, df.where(f"vec_id < {n_queries}"), 1, reach=6000, group_rows=500
    )
    assert max(shuffle_row_counts(result_df)) == 6000 + n_queries * n_shards


def test_mixed_dimensions_are_searched_separately_and_rejected_by_build_index(spark):
    data = [
        (0, [1.0, 0.0]),
        (1, [1.0, 3.0]),
        (2, [4.0, 0.0]),
        (3, [1.0, 0.0, 0.0]),
        (4, [1.0, 2.0, 0.0]),
    ]
    df = spark.createDataFrame(data, "vec_id bigint, embedding array<float>")
    df = df.selectExpr(
        "*",
        *(
            f"1 AS `{name}`"
            for name in (
                *CONFLICTING_COLUMNS,
                "shard",
                "cells",
                "score",
                "rank",
                "size",
            )
        ),
    )
    results = to_records(find_nearest_neighbours(df, df.where("vec_id != 1")))
    assert neighbour_lists(results) == {0: [1, 2], 2: [0, 1], 3: [4], 4: [3]}
    with pytest.raises(ValueError, match="from 2 to 3 components"):
        build_index(df)


def test_invalid_vectors_are_excluded(spark):
    valid_rows = [(0, [1.0, 0.0]), (1, [1.0, 3.0]), (1, [1.0, 3.0]), (2, [4.0, 0.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    data = [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 3)]
    df = spark.createDataFrame(data, "vec_id bigint, embedding array<float>")
    results = to_records(find_nearest_neighbours(df, df))
    assert neighbour_lists(results) == {0: [1, 2], 1: [0, 2], 2: [0, 1]}
