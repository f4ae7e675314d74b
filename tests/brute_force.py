"""Brute-force reference implementations, written directly from the algorithms' definitions."""

from concurrent.futures import ThreadPoolExecutor

import numpy as np

from ledgersift.features.table import MODEL_FEATURES
from ledgersift.plans.features_sql import FEATURE_TABLE
from tests.support import query_duckdb


def feature_matrix(data_dir) -> tuple[list[str], np.ndarray]:
    """Return the sorted transaction ids and their feature matrix, computed with DuckDB."""
    rows = query_duckdb(data_dir, f"FROM ({FEATURE_TABLE}) ORDER BY transaction_id")
    return [row["transaction_id"] for row in rows], np.array(
        [[row[name] for name in MODEL_FEATURES] for row in rows], float
    )


def robust_scale(matrix):
    q1, median, q3 = np.quantile(matrix, [0.25, 0.5, 0.75], axis=0)
    return (matrix - median) / np.where(q3 - q1 > 1e-9, q3 - q1, 1)


def standardise(matrix):
    return (matrix - matrix.mean(axis=0)) / np.where(
        matrix.std(axis=0) > 1e-9, matrix.std(axis=0), 1
    )


def neighbours(points, k, queries=None) -> tuple[np.ndarray, np.ndarray]:
    """Return k-nearest-neighbour indices and distances per query, or by default per point, excluding itself."""

    def find_nearest(indexed_query):
        index, query = indexed_query
        distances = np.linalg.norm(points - query, axis=1)
        order = np.argsort(distances, kind="stable")
        order = (order[order != index] if queries is None else order)[:k]
        return order.copy(), distances[order]

    with ThreadPoolExecutor() as pool:
        return tuple(
            map(
                np.array,
                zip(
                    *pool.map(
                        find_nearest, enumerate(points if queries is None else queries)
                    )
                ),
            )
        )


def outlier_factors(points, k=20, queries=None) -> np.ndarray:
    if len(points) == 1:
        return np.ones(1)
    neighbour_indices, distances = neighbours(points, k)
    k_distance = distances.max(axis=1)

    def reachability_density(neighbour_indices, distances):
        return 1 / (
            np.maximum(distances, k_distance[neighbour_indices]).mean(axis=1) + 1e-10
        )

    density = reachability_density(neighbour_indices, distances)
    if queries is not None:
        neighbour_indices, distances = neighbours(points, k, queries)
    return density[neighbour_indices].mean(axis=1) / reachability_density(
        neighbour_indices, distances
    )


def roc_auc(scores, labels) -> float:
    scores = np.array(scores)
    labels = np.array(labels)
    score_diffs = scores[labels == 1][:, None] - scores[labels == 0]
    return float((score_diffs > 0).mean() + (score_diffs == 0).mean() / 2)


def average_precision(scores, labels) -> float:
    scores = np.array(scores)
    labels = np.array(labels)
    labelled = scores[(labels == 0) | (labels == 1)]
    positives = scores[labels == 1]
    return float(
        np.mean(
            [
                (positives >= score).sum() / (labelled >= score).sum()
                for score in positives
            ]
        )
    )


def min_max_scale(values):
    return (values - values.min()) / (values.max() - values.min() + 1e-9)
