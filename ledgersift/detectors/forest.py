"""Isolation forest (Liu, Ting and Zhou, 2008): anomalies take fewer random splits to isolate.

Each tree is fitted within a task on its own hash-based sample, so the forest is deterministic for a given seed
regardless of input order or partitioning. The forest has a fixed size and is serialised with the scoring tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgersift.config import Settings
from ledgersift.detectors.scaling import Scaler
from ledgersift.features.table import feature_vector
from ledgersift.operators.arrow import to_matrix
from ledgersift.session import parallelism

# Path lengths are rounded to multiples of this step, so their sums are exact in any order.
_LENGTH_STEP = 2.0**-32
# Scoring batch size, chosen so that the bitsets of all nodes fit in the CPU cache.
_POINTS_AT_ONCE = 1_024


class _TreeLevel(NamedTuple):
    """The split nodes at one depth across all trees, ordered by tree.

    ``branches`` holds each node's index into the previous level's branches (all left, then all right), and
    ``cuts`` its index into the forest's split thresholds. ``starts`` holds the offset of the first node of
    each tree in ``trees``.
    """

    branches: np.ndarray
    cuts: np.ndarray
    trees: np.ndarray
    starts: np.ndarray


@dataclass(frozen=True)
class Forest:
    """An isolation forest stored as arrays with one row per tree.

    Trees are complete binary trees indexed from 1: node i has children 2i and 2i + 1.
    An unsplit node has an infinite threshold, which routes every row to its leftmost leaf.
    """

    feature: np.ndarray
    threshold: np.ndarray
    leaf_length: np.ndarray
    sample_size: int

    @property
    def depth(self) -> int:
        return self.leaf_length.shape[1].bit_length() - 1

    def raw_scores(self, points: np.ndarray) -> np.ndarray:
        """Score scaled points as ``2 ** -(mean path length / average path length)``. Clear anomalies score near 1."""
        (cuts, levels), total_length = self._by_level(points.shape[1]), np.zeros(
            len(points)
        )
        leaf_offsets = np.arange(len(self.leaf_length))[:, None] << self.depth
        for start in range(0, len(points), _POINTS_AT_ONCE):
            batch = slice(start, start + _POINTS_AT_ONCE)
            total_length[batch] = self.leaf_length.take(
                leaf_offsets + self._leaves(points[batch], cuts, levels)
            ).sum(axis=0)
        return self._score(total_length)

    def raw_scores_with_swaps(
        self, points: np.ndarray, donors: np.ndarray
    ) -> np.ndarray:
        """Score points with each feature in turn replaced by the donor's value.

        Column j holds the scores with only feature j swapped; the last column holds the scores with no swap.
        A path changes only where the donor's value falls on the other side of a split, so only those few
        (row, feature) pairs are traversed again, starting from that split.
        """
        point_values = points.T.ravel()
        donor_values = donors.T.ravel()
        rows = np.arange(len(points))
        total_length = np.zeros(len(points))
        length_delta = np.zeros(points.size)
        has_diverged = np.zeros(points.size, bool)
        diverged_paths = np.empty((3, self.depth * len(points)), np.intp)
        for column_start, threshold, leaf_length in self._trees(len(points)):
            node, count = np.ones(len(points), np.intp), 0
            for _ in range(self.depth):
                swapped_index, row, diverged_node = diverged_paths[:, :count]
                flat_index = column_start.take(diverged_node) + row
                values = point_values.take(flat_index)
                swap_positions = np.flatnonzero(flat_index == swapped_index)
                values[swap_positions] = donor_values.take(
                    flat_index.take(swap_positions)
                )
                diverged_node += diverged_node + (
                    values > threshold.take(diverged_node)
                )

                flat_index = column_start.take(node) + rows
                split_value = threshold.take(node)
                goes_right = point_values.take(flat_index) > split_value
                node += node + goes_right
                row = np.flatnonzero(
                    (goes_right != (donor_values.take(flat_index) > split_value))
                    > has_diverged.take(flat_index)
                )
                new_paths = diverged_paths[:, count : (count := count + len(row))]
                new_paths[0], new_paths[1], new_paths[2] = (
                    flat_index.take(row),
                    row,
                    node.take(row) ^ 1,
                )
                has_diverged[new_paths[0]] = True
            path_length = leaf_length.take(node - len(leaf_length))
            total_length += path_length

            swapped_index, row, diverged_node = diverged_paths[:, :count]
            np.add.at(
                length_delta,
                swapped_index,
                leaf_length.take(diverged_node - len(leaf_length))
                - path_length.take(row),
            )
            has_diverged[:] = False
        return self._score(
            np.vstack(
                [total_length + length_delta.reshape(-1, len(points)), total_length]
            ).T
        )

    def _by_level(self, width: int) -> tuple[list[np.ndarray], list[_TreeLevel]]:
        """Return each feature's sorted thresholds, ending in an infinite sentinel, and the split nodes by level."""
        is_split = self.threshold < np.inf
        cuts = []
        threshold_index = np.zeros(self.feature.shape, np.intp)
        for column in range(width):
            uses_feature = is_split & (self.feature == column)
            thresholds, inverse_indices = np.unique(
                self.threshold[uses_feature], return_inverse=True
            )
            threshold_index[uses_feature] = sum(map(len, cuts)) + inverse_indices
            cuts.append(np.append(thresholds, np.inf))
        levels = []
        branch_index = np.zeros((len(threshold_index), 2 << self.depth), np.intp)
        for level in range(self.depth):
            tree, node = np.nonzero(is_split[:, 1 << level : 2 << level])
            node += 1 << level
            levels.append(
                _TreeLevel(
                    branch_index[tree, node],
                    threshold_index[tree, node],
                    *np.unique(tree, return_index=True),
                )
            )
            branch_index[tree, 2 * node], branch_index[tree, 2 * node + 1] = np.arange(
                2 * len(node)
            ).reshape(2, -1)
        return cuts, levels

    def _leaves(
        self, points: np.ndarray, cuts: list[np.ndarray], levels: list[_TreeLevel]
    ) -> np.ndarray:
        """Return each point's leaf index in every tree, using per-node bitsets to split 64 points per operation."""
        word_index, bit = np.divmod(np.arange(len(points)), 64)
        num_words = word_index[-1] + 1
        bit = np.uint64(1) << bit.astype(np.uint64)
        left_masks = np.zeros((sum(map(len, cuts)), num_words), np.uint64)
        offset = 0
        for thresholds, values in zip(cuts, np.fmax(points.T, -np.inf)):
            feature_masks = left_masks[offset : (offset := offset + len(thresholds))]
            np.add.at(
                feature_masks.ravel(),
                thresholds.searchsorted(values) * num_words + word_index,
                bit,
            )
            np.bitwise_or.accumulate(feature_masks, out=feature_masks)

        branches = ~np.zeros((1, num_words), np.uint64)
        leaves = np.zeros(
            (len(self.feature), len(points)), np.min_scalar_type((1 << self.depth) - 1)
        )
        for level in levels:
            node_masks = branches.take(level.branches, axis=0)
            left, right = np.split(
                branches := np.empty((2 * len(node_masks), num_words), np.uint64), 2
            )
            np.bitwise_and(node_masks, left_masks.take(level.cuts, axis=0), out=left)
            goes_right = np.zeros((len(leaves), num_words), "<u8")
            goes_right[level.trees] = np.bitwise_or.reduceat(
                np.bitwise_xor(node_masks, left, out=right), level.starts
            )
            leaves += leaves + np.unpackbits(
                goes_right.view(np.uint8), axis=1, count=len(points), bitorder="little"
            )
        return leaves

    def _trees(self, count: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Iterate over trees, with features as offsets into ``count`` points stored column-major for cache locality."""
        return zip(self.feature * count, self.threshold, self.leaf_length)

    def _score(self, total_length: np.ndarray) -> np.ndarray:
        expected_length = len(self.feature) * average_path_length(self.sample_size)
        return (
            np.exp2(-total_length / expected_length)
            if expected_length
            else np.full_like(total_length, 0.5)
        )


def average_path_length(size: int) -> float:
    """Return the mean depth at which random splits isolate one of ``size`` points."""
    if size <= 2:
        return float(max(size - 1, 0))
    return 2 * (math.log(size - 1) + np.euler_gamma) - 2 * (size - 1) / size


def fit_forest(features: DataFrame, scaler: Scaler, settings: Settings) -> Forest:
    """Fit the forest on a materialised feature table. Only the sampled rows are shuffled."""
    row_count = features.count()
    size = min(settings.tree_sample, row_count)
    depth = max(size - 1, 1).bit_length()
    if row_count == 0:
        empty = np.empty((0, 1 << depth))
        return Forest(empty.astype(np.intp), empty, empty, 0)

    # Hash rows into buckets sized seven standard deviations above the sample size; each tree samples the lowest
    # hashes of one bucket. Small tables are hashed in several rounds so that every tree gets a bucket.
    num_buckets = max(row_count // math.ceil((math.sqrt(size) + 4) ** 2), 1)
    num_rounds = math.ceil(settings.trees / num_buckets)

    def fit_tree(bucket: pa.Table) -> pa.Table:
        tree_id = bucket["tree"][0].as_py()
        sample = scaler.apply(to_matrix(bucket.sort_by("draw")["vector"][:size]))
        arrays = _grow_tree(
            sample, depth, np.random.default_rng([settings.seed, tree_id])
        )
        return pa.table(
            [[tree_id], *([array] for array in arrays)],
            ["tree", "feature", "threshold", "leaf_length"],
        )

    vector = feature_vector(scaler.features)
    trees = (
        features.selectExpr("*", f"explode(sequence(0, {num_rounds - 1})) AS deal")
        .selectExpr("*", f"xxhash64(transaction_id, deal, {settings.seed}L) AS draw")
        .selectExpr(
            f"deal * {num_buckets}L + pmod(draw, {num_buckets}L) AS tree",
            "draw",
            f"{vector} AS vector",
        )
        .where(f"tree < {settings.trees}")
        .repartition(min(settings.trees, parallelism(features.sparkSession)), "tree")
        .groupBy("tree")
        .applyInArrow(
            fit_tree,
            "tree bigint, feature array<bigint>, threshold array<double>, leaf_length array<double>",
        )
        .toArrow()
        .sort_by("tree")
    )
    return Forest(
        to_matrix(trees["feature"]),
        to_matrix(trees["threshold"]),
        to_matrix(trees["leaf_length"]),
        size,
    )


def _grow_tree(
    sample: np.ndarray, depth: int, rng: np.random.Generator
) -> tuple[np.ndarray, ...]:
    num_leaves = 1 << depth
    feature = np.zeros(num_leaves, np.int64)
    threshold = np.full(num_leaves, np.inf)
    leaf_length = np.zeros(num_leaves)
    stack = [(1, 0, sample)]
    while stack:
        node, level, rows = stack.pop()
        low, high = rows.min(axis=0), rows.max(axis=0)
        candidate_features = np.flatnonzero(high > low)
        if level == depth or not len(candidate_features):
            path_length = level + average_path_length(len(rows))
            leaf_length[(node << (depth - level)) - num_leaves] = (
                round(path_length / _LENGTH_STEP) * _LENGTH_STEP
            )
            continue
        split_feature = candidate_features[rng.integers(len(candidate_features))]
        split_value = min(
            rng.uniform(low[split_feature], high[split_feature]),
            np.nextafter(high[split_feature], -np.inf),
        )
        feature[node], threshold[node] = split_feature, split_value
        goes_right = rows[:, split_feature] > split_value
        stack += [
            (2 * node, level + 1, rows[~goes_right]),
            (2 * node + 1, level + 1, rows[goes_right]),
        ]
    return feature, threshold, leaf_length
