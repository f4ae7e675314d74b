"""Gradient-boosted trees for binary classification, trained and applied using only DataFrame functions.

Boosting takes Newton steps on the logistic loss (Chen and Guestrin, 2016). Each level of a tree is one
aggregation: gradient sums by node, feature and bin. The fitted model is a SQL expression.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, Row

from ledgersift.functions.columns import derive, double, named
from ledgersift.sources.scratch import materialise


@dataclass(frozen=True)
class BoostingParams:
    """Boosting hyperparameters. Training stops early once no split reduces the loss by more than ``min_gain``."""

    trees: int = 30
    depth: int = 3
    bins: int = 32
    learning_rate: float = 0.5
    l2: float = 1.0
    min_gain: float = 1.0


class Split(NamedTuple):
    gain: float
    feature: str
    threshold: float
    left_value: float
    right_value: float


@dataclass
class Tree:
    """A decision tree rooted at node 1. Node n routes a row to 2n if feature <= threshold, otherwise to 2n + 1."""

    splits: dict[int, Split] = field(default_factory=dict)

    def value_sql(self) -> str:
        def leaf_value_sql(leaf: int) -> str:
            parent = self.splits[leaf // 2]
            return double(parent.right_value if leaf % 2 else parent.left_value)

        return self._sql(1, leaf_value_sql)

    def leaf_sql(self) -> str:
        return self._sql(1, str)

    def _sql(self, node: int, render_leaf: Callable[[int], str]) -> str:
        if node not in self.splits:
            return render_leaf(node)
        split = self.splits[node]
        left = self._sql(2 * node, render_leaf)
        right = self._sql(2 * node + 1, render_leaf)
        return f"IF({split.feature} <= {double(split.threshold)}, {left}, {right})"


@dataclass
class BoostedTrees:
    prior_log_odds: float
    trees: list[Tree] = field(default_factory=list)

    def probability_sql(self) -> str:
        log_odds = " + ".join(
            [double(self.prior_log_odds), *(tree.value_sql() for tree in self.trees)]
        )
        return f"1 / (1 + exp(-({log_odds})))"


def fit_trees(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    params: BoostingParams = BoostingParams(),
) -> BoostedTrees:
    """Fit a model on a bounded sample with numeric, non-null features. Empty input gives a constant probability of 0.5."""
    percentiles = ", ".join(str(n / params.bins) for n in range(params.bins))
    quantile_exprs = [
        f"array_distinct(percentile(DOUBLE({name}), array({percentiles})))"
        for name in features
    ]
    n_rows, n_positives, *bin_edges = df.selectExpr(
        "count(*)", f"count_if({label})", *quantile_exprs
    ).first()
    model = BoostedTrees(math.log((n_positives + 1) / (n_rows - n_positives + 1)))
    if n_positives in (0, n_rows):
        return model

    # Round each value up to its bin's upper edge, so the same split conditions apply to binned and raw values.
    bin_exprs = {
        name: f"CASE {' '.join(f'WHEN {name} <= {double(edge)} THEN {double(edge)}' for edge in [*edges, math.inf])} END"
        for name, edges in zip(features, bin_edges)
    }
    binned_df = df.groupBy(*named(**bin_exprs)).agg(
        *named(_rows="count(*)", _positives=f"count_if({label})")
    )
    binned_df = materialise(binned_df.repartition(1), "binned").coalesce(1)
    while len(model.trees) < params.trees:
        predictions_df = derive(binned_df, _p=model.probability_sql())
        gradients_df = derive(
            predictions_df,
            _gradient="_rows * _p - _positives",
            _hessian="_rows * _p * (1 - _p)",
        )
        tree = _grow_tree(gradients_df, features, params)
        if not tree.splits:
            break
        model.trees.append(tree)
    return model


def _grow_tree(
    gradients_df: DataFrame, features: Sequence[str], params: BoostingParams
) -> Tree:
    tree = Tree()
    unpivot_expr = f"posexplode(array({', '.join(features)})) AS (feature, edge)"
    for level in range(params.depth):
        unpivoted_df = gradients_df.selectExpr(
            f"{tree.leaf_sql()} AS node", "_gradient", "_hessian", unpivot_expr
        )
        aggs = named(gradient="sum(_gradient)", hessian="sum(_hessian)")
        histogram = sorted(
            unpivoted_df.where(f"node >= {2**level}")
            .groupBy("node", "feature", "edge")
            .agg(*aggs)
            .collect()
        )
        best_splits: dict[int, Split] = {}
        for (node, feature_idx), bins in groupby(
            histogram, lambda row: (row.node, row.feature)
        ):
            for split in _find_splits(features[feature_idx], list(bins), params):
                if split.gain > (
                    best_splits[node].gain if node in best_splits else params.min_gain
                ):
                    best_splits[node] = split
        if not best_splits:
            break
        tree.splits |= best_splits
    return tree


def _find_splits(feature: str, bins: list[Row], params: BoostingParams) -> list[Split]:
    def loss_reduction(gradient: float, hessian: float) -> float:
        return gradient**2 / (hessian + params.l2) / 2

    def leaf_value(gradient: float, hessian: float) -> float:
        return -params.learning_rate * gradient / (hessian + params.l2)

    total = sum(row.gradient for row in bins), sum(row.hessian for row in bins)
    left, splits = (0.0, 0.0), []
    for row in bins[:-1]:
        left = left[0] + row.gradient, left[1] + row.hessian
        right = total[0] - left[0], total[1] - left[1]
        # Round so that floating-point summation order cannot break ties between equally good splits.
        gain = round(
            loss_reduction(*left) + loss_reduction(*right) - loss_reduction(*total), 6
        )
        splits.append(
            Split(gain, feature, row.edge, leaf_value(*left), leaf_value(*right))
        )
    return splits
