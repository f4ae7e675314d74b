"""Test vectorised isolation forest scoring against per-point tree traversal."""

import numpy as np
import pytest

from ledgersift.detectors import forest


def build_forest(sample_size, rng):
    samples = rng.integers(6, size=(9, sample_size, 3)).astype(float)
    samples[0] = 1
    trees = [
        forest._grow_tree(sample, max(sample_size - 1, 1).bit_length(), rng)
        for sample in samples
    ]
    return forest.Forest(*map(np.array, zip(*trees)), sample_size)


def score_by_traversal(model, points):
    total_lengths = np.zeros(len(points))
    for feature, threshold, leaf_length in zip(
        model.feature, model.threshold, model.leaf_length
    ):
        for i, point in enumerate(points):
            node = 1
            while node < len(leaf_length):
                node = 2 * node + (point[feature[node]] > threshold[node])
            total_lengths[i] += leaf_length[node - len(leaf_length)]
    return model._score(total_lengths).tolist()


@pytest.mark.parametrize("sample_size", [1, 40, 600])
def test_swap_scores_with_repeated_splits_on_same_feature(sample_size):
    model = build_forest(sample_size, rng := np.random.default_rng(0))
    points, replacements = rng.uniform(-1, 6, size=(2, 70, 3))
    for column, scores in enumerate(
        model.raw_scores_with_swaps(points, replacements).T
    ):
        assert scores.tolist() == score_by_traversal(
            model, np.where(np.arange(3) == column, replacements, points)
        )


@pytest.mark.parametrize("sample_size", [1, 40, 600])
def test_chunked_scoring_handles_threshold_and_non_finite_values(
    sample_size, monkeypatch
):
    monkeypatch.setattr(forest, "_POINTS_AT_ONCE", 70)
    model = build_forest(sample_size, rng := np.random.default_rng(1))
    points = rng.choice(
        [*model.threshold[:, 1:4].ravel(), np.nan, -np.inf, 0, 3], size=(141, 3)
    )
    assert model.raw_scores(points).tolist() == score_by_traversal(model, points)


def test_empty_forest_returns_neutral_scores():
    empty = np.empty((0, 2))
    assert (
        forest.Forest(empty.astype(np.intp), empty, empty, 0)
        .raw_scores(np.ones((2, 3)))
        .tolist()
        == [0.5] * 2
    )
