import math
import random
from itertools import count, islice

import pytest
from hypothesis import given
from hypothesis import strategies as st

from ledgersift.llm.hard_negatives import (
    MiningParams,
    Pair,
    fill_windows,
    mine_negatives,
)
from tests.llm.corpus import CONFLICTING_COLUMNS

INTERNAL_COLUMNS = (
    "anchor",
    "score",
    "shard",
    "vector",
    "first",
    "place",
    "ceilings",
    "is_anchor",
    "is_visitor",
)


def brute_force_triplets(rows, anchors, mining=MiningParams()):
    """Compute the expected triplets by brute force. ``rows`` maps each valid row's id to its vector and label."""
    quantised = {
        vec_id: [math.floor(mining.scale * x) for x in vector]
        for vec_id, (vector, _) in rows.items()
    }
    triplets = []
    for anchor in anchors:
        scores = {
            vec_id: sum(a * b for a, b in zip(quantised[anchor], quantised[vec_id]))
            for vec_id in rows
            if vec_id != anchor
        }
        ranking = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))
        negatives = [vec_id for vec_id in ranking if rows[vec_id][1] != rows[anchor][1]]
        for positive in [
            vec_id for vec_id in ranking if rows[vec_id][1] == rows[anchor][1]
        ][: mining.positives]:
            positive_score = scores[positive]
            hard_negatives = [
                vec_id
                for vec_id in negatives
                if mining.percent * positive_score
                <= 100 * scores[vec_id]
                <= 100 * positive_score
            ][: mining.negatives]
            triplets += [
                (anchor, positive, rank, vec_id, positive_score, scores[vec_id])
                for rank, vec_id in enumerate(hard_negatives, 1)
            ]
    return sorted(triplets)


def collect_mined_triplets(spark, rows, *args, **kwargs):
    df = spark.createDataFrame(
        rows, "vec_id bigint, embedding array<double>, label int"
    )
    extra_columns = (
        f"'{name}' AS `{name}`" for name in (*CONFLICTING_COLUMNS, *INTERNAL_COLUMNS)
    )
    return sorted(
        map(
            tuple,
            mine_negatives(
                df.selectExpr("*", *extra_columns), *args, **kwargs
            ).collect(),
        )
    )


def as_rows(rows_by_id):
    return [(vec_id, *row) for vec_id, row in rows_by_id.items()]


longs = st.integers(-(2**63), 2**63 - 1) | st.integers(-2, 2)


@given(st.lists(st.builds(Pair, longs, longs, longs, st.just(False))))
def test_packed_keys_sort_by_anchor_descending_score_and_id(pairs):
    in_key_order = [
        Pair.unpacked(*entry) for entry in sorted(pair.packed() for pair in pairs)
    ]
    assert in_key_order == sorted(
        pairs, key=lambda pair: (pair.anchor, -pair.score, pair.vec_id)
    )


def test_fill_windows_yields_negatives_lazily():
    unbounded_pairs = (Pair(7, 1_000 - n // 2, n, n == 1).packed() for n in count())
    assert [
        row[3] for row in islice(fill_windows(unbounded_pairs, MiningParams()), 5)
    ] == [0, 2, 3, 4, 5]


@pytest.mark.parametrize(
    ("mining", "shard_rows"),
    [
        (MiningParams(), None),
        (MiningParams(3, 7, 50, scale=2), 9),
        (MiningParams(2, 2, 100, scale=2), 900),
        (MiningParams(scale=2**29), 90),
    ],
    ids=["standard", "many ties and shards", "only ties", "scores beyond doubles"],
)
def test_mining_matches_brute_force(spark, mining, shard_rows):
    rng = random.Random(3)
    rows = {
        vec_id: ([rng.uniform(-1, 1) for _ in range(5)], rng.choice([0, 0, 1, 2]))
        for vec_id in range(-150, 450)
    }
    rows |= {
        vec_id: (rows[0][0], label)
        for vec_id, (_, label) in rows.items()
        if vec_id % 3 == 0
    }
    expected = brute_force_triplets(
        rows, [vec_id for vec_id in rows if vec_id % 10 == 0], mining
    )
    assert len(expected) > 100
    assert (
        collect_mined_triplets(
            spark, as_rows(rows), "vec_id % 10 = 0", mining, shard_rows
        )
        == expected
    )


def test_handles_edge_case_vectors_and_drops_invalid_and_duplicate_rows(spark):
    valid_rows = {
        0: ([1.0, 1.0], 0),
        1: ([1.0, 0.9], 1),
        2: ([1.0, 0.9], 0),
        3: ([1.75], 1),
        4: ([1.0, 0.8, 5.0], 2),
        5: ([], 0),
        6: ([0.0, -0.0], 1),
        7: ([-1.0, -1e-300], 0),
    }
    invalid_vectors = [None, [1.0, None], [1.0, math.nan], [math.inf, 1.0]]
    invalid_rows = [
        (None, [1.0, 0.9], 1),
        (8, [1.0, 0.9], None),
        *((9 + i, vector, 1) for i, vector in enumerate(invalid_vectors)),
    ]
    duplicate_rows = [(1, *valid_rows[1]), (1, [9.0, 9.0], 2)]
    assert collect_mined_triplets(
        spark, as_rows(valid_rows) + invalid_rows + duplicate_rows
    ) == brute_force_triplets(valid_rows, valid_rows)


def test_empty_input_returns_no_rows_and_score_overflow_raises(spark):
    assert collect_mined_triplets(spark, []) == []
    with pytest.raises(ValueError, match="lower the scale"):
        collect_mined_triplets(spark, [(0, [1e30], 0)])
