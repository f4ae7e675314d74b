"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

The log-odds are a sum of lookup tables: one over the bins of each feature, and one over a coarse grid for each
of a few pairs. Boosting visits the tables in turn, and adds to each a shallow tree on that table's features alone.
The pairs are those on which a tree gains most once the single features are fitted.

Several *bags* are boosted, each in a task of its own and on its own share of the rows. The rows that a bag leaves
out tell it when to stop. The model is the mean of the bags' tables.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgersift.functions.columns import derive, double, named
from ledgersift.operators.arrow import to_matrix

BINS, PAIR_BINS = 256, 16
# A bag leaves out one row in this many.
FOLDS = 5
# Shrinks the value of a leaf as would this much curvature without any gradient.
L2_PENALTY = 1.0
MIN_IMPROVEMENT = 1e-5

# The numbers of a table's features: none for the intercept, one, or two.
Term = tuple[int, ...]


@dataclass(frozen=True)
class BoostingParams:
    """At most ``cycles`` visits to each table, each adding a tree at the ``learning_rate``; ``pairs`` per bag."""

    cycles: int = 100
    learning_rate: float = 0.1
    pairs: int = 6
    bags: int = 6
    seed: int = 0


@dataclass(frozen=True)
class AdditiveModel:
    """The upper ``edges`` of each feature's bins, and the log-odds that each cell of each table adds."""

    edges: np.ndarray
    tables: Mapping[Term, np.ndarray]

    def contributions(self, features: np.ndarray) -> np.ndarray:
        """For each table, what it adds to the log-odds of each row."""
        bins = _to_bins(features, self.edges)
        return np.array(
            [table[_cell_indices(bins, term)] for term, table in self.tables.items()]
        )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def fit_additive_model(
    examples: DataFrame, boosting: BoostingParams = BoostingParams()
) -> AdditiveModel:
    """Fit on a stored table of bounded size, with finite ``features`` and a ``label`` of 0 or 1.

    The order of the rows plays no part. Without any, the model gives even odds.
    """
    levels = ", ".join(double(step / BINS) for step in range(1, BINS))
    values = examples.selectExpr("posexplode(features) AS (feature, value)").groupBy(
        "feature"
    )
    found = sorted(
        values.agg(*named(edges=f"percentile(value, array({levels}))")).collect()
    )
    edges = np.array([row.edges for row in found])

    def fit_bag(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("draw")
        is_held_out = rows["draw"].to_numpy() % FOLDS == 0
        tables = _Bag(
            _to_bins(to_matrix(rows["features"]), edges),
            rows["label"].to_numpy(),
            is_held_out,
        ).fit(boosting)
        return pa.table(
            {
                "term": pa.array(list(tables), pa.list_(pa.int32())),
                "cells": list(tables.values()),
            }
        )

    bagged = derive(examples, bag=f"explode(sequence(1, {boosting.bags}))")
    drawn = bagged.selectExpr(
        "bag", "features", "label", f"xxhash64({boosting.seed}, *) AS draw"
    )
    bags = drawn.repartitionById(boosting.bags, "bag").groupBy("bag")
    tables: dict[Term, np.ndarray] = {(): np.zeros(1)}
    for term, cells in sorted(
        bags.applyInArrow(fit_bag, "term array<int>, cells array<double>").collect()
    ):
        tables[tuple(term)] = (
            tables.get(tuple(term), 0) + np.array(cells) / boosting.bags
        )
    return AdditiveModel(edges, tables)


def fit_main_effect_tree(
    gradient: np.ndarray, curvature: np.ndarray, depth: int = 2
) -> np.ndarray:
    """The value that a tree of greedy cuts gives each bin of one feature."""
    if depth == 0 or len(gradient) == 1:
        return np.full(len(gradient), gradient.sum() / (curvature.sum() + L2_PENALTY))
    cut = _split_gains(gradient, curvature).argmax() + 1
    sides = slice(cut), slice(cut, None)
    return np.concatenate(
        [
            fit_main_effect_tree(gradient[side], curvature[side], depth - 1)
            for side in sides
        ]
    )


def fit_interaction_tree(
    gradient: np.ndarray, curvature: np.ndarray
) -> tuple[float, np.ndarray]:
    """The gain and the values of the best tree that cuts one feature, and then the other on each side."""

    def rows_first(
        gradient: np.ndarray, curvature: np.ndarray
    ) -> tuple[float, np.ndarray]:
        above = np.cumsum([gradient, curvature], axis=1)
        above, below = above[:, :-1], above[:, -1:] - above[:, :-1]
        gains = _split_gains(*above).max(axis=1) + _split_gains(*below).max(axis=1)
        cut = gains.argmax()
        sides = [
            fit_main_effect_tree(*side[:, cut], depth=1) for side in (above, below)
        ]
        return gains[cut], np.repeat(sides, [cut + 1, len(gains) - cut], axis=0)

    direct, (gain, transposed) = rows_first(gradient, curvature), rows_first(
        gradient.T, curvature.T
    )
    return direct if direct[0] >= gain else (gain, transposed.T)


def _split_gains(gradient: np.ndarray, curvature: np.ndarray) -> np.ndarray:
    """Twice the loss that two leaves would save, for each cut along the last axis."""
    running = np.cumsum([gradient, curvature], axis=-1)
    left = running[..., :-1]
    right = running[..., -1:] - running[..., :-1]
    return left[0] ** 2 / (left[1] + L2_PENALTY) + right[0] ** 2 / (
        right[1] + L2_PENALTY
    )


def _to_bins(features: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """One row of bin numbers per feature."""
    bins = [np.searchsorted(own, values) for own, values in zip(edges, features.T)]
    return np.reshape(bins, (len(edges), len(features)))


def _cell_indices(bins: np.ndarray, term: Term) -> np.ndarray:
    if len(term) == 2:
        first, second = bins[list(term)] // (BINS // PAIR_BINS)
        return first * PAIR_BINS + second
    return bins[term] if term else np.zeros(bins.shape[1], int)


class _Bag:
    """One run of boosting, with the log-odds that its tables so far give each row."""

    def __init__(self, bins: np.ndarray, labels: np.ndarray, is_held_out: np.ndarray):
        self.bins = bins
        self.labels = labels
        self.is_held_out = is_held_out
        intercept = np.log((labels.sum() + 1) / ((1 - labels).sum() + 1))
        self.tables = {(): np.array([intercept])}
        self.log_odds = np.full(len(labels), intercept)

    def fit(self, boosting: BoostingParams) -> dict[Term, np.ndarray]:
        features = range(len(self.bins))
        self._boost(list(combinations(features, 1)), boosting)
        slopes = self._slopes()
        gains = {
            pair: fit_interaction_tree(*self._histograms(pair, slopes))[0]
            for pair in combinations(features, 2)
        }
        self._boost(
            sorted(gains, key=gains.get, reverse=True)[: boosting.pairs], boosting
        )
        return self.tables

    def _boost(self, terms: Sequence[Term], boosting: BoostingParams) -> None:
        for _ in range(boosting.cycles):
            before = self._held_out_loss()
            for term in terms:
                sums = self._histograms(term, self._slopes())
                step = boosting.learning_rate * (
                    fit_main_effect_tree(*sums)
                    if len(term) == 1
                    else fit_interaction_tree(*sums)[1].ravel()
                )
                self.tables[term] = self.tables.get(term, 0) + step
                self.log_odds += step[_cell_indices(self.bins, term)]
            if (
                before - self._held_out_loss()
                < MIN_IMPROVEMENT * self.is_held_out.sum()
            ):
                break

    def _slopes(self) -> np.ndarray:
        """The gradient and the curvature of each row's log-likelihood; 0 for the rows held out."""
        expected = sigmoid(self.log_odds)
        return (
            np.array([self.labels - expected, expected * (1 - expected)])
            * ~self.is_held_out
        )

    def _histograms(self, term: Term, slopes: np.ndarray) -> list[np.ndarray]:
        cells = _cell_indices(self.bins, term)
        shape = (BINS,) if len(term) == 1 else (PAIR_BINS, PAIR_BINS)
        return [
            np.bincount(cells, values, np.prod(shape)).reshape(shape)
            for values in slopes
        ]

    def _held_out_loss(self) -> float:
        return np.logaddexp(
            0, (1 - 2 * self.labels[self.is_held_out]) * self.log_odds[self.is_held_out]
        ).sum()
