"""Permutation feature importance for the isolation forest: the drop in ROC AUC when a feature is permuted.

A hash of the id assigns rows to random cycles and orders each cycle. Every row takes its predecessor's value,
and any other row in the table is equally likely to be that predecessor, so one shuffle covers all features.

This yields 35 scores per row, too many to sort as individual rows, so they are shuffled as one array per score
bucket. Pairs within a bucket are counted in its task, and cross-bucket pairs are derived from the bucket counts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgersift.config import Tuning
from ledgersift.detectors.forest import Forest
from ledgersift.detectors.measures import forest_score_column
from ledgersift.detectors.scaling import Scaler
from ledgersift.features.table import MODEL_FEATURES, feature_vector
from ledgersift.functions.columns import derive, named, require_columns
from ledgersift.operators.arrow import single, to_lists, to_matrix
from ledgersift.operators.slices import PRECEDING_FRAME, MAX_SLICES, over
from ledgersift.session import parallelism
from ledgersift.sources.tables import create_small_dataframe

CYCLE_ROWS = 4_096
CYCLES_PER_TASK = 64
SAMPLES_PER_BUCKET = 32

_BASELINE_INDEX = len(MODEL_FEATURES)
_BUCKET_SCHEMA = "series bigint, band bigint, pos bigint, pos_scores array<double>, neg bigint, neg_scores array<double>"
_IMPORTANCE_SCHEMA = {
    "feature": "string",
    "evaluated_rows": "bigint",
    "baseline_auc": "double",
    "permuted_auc": "double",
    "importance": "double",
    "rank": "int",
}


def permutation_importance(
    features: DataFrame, forest: Forest, scaler: Scaler, seed: int
) -> DataFrame:
    """Return one importance row per feature, using exact AUC over all labelled rows of a materialised feature table."""
    require_columns(features, "true_label")
    spark = features.sparkSession
    labelled_df = derive(
        features.where("true_label IS NOT NULL"),
        draw=f"xxhash64(transaction_id, {seed}L)",
    )
    row_count = labelled_df.count()
    num_cycles = max(row_count // CYCLE_ROWS, 1)
    edges = _sample_bucket_edges(labelled_df, row_count, forest, scaler)

    def score_cycle(cycle: pa.Table) -> pa.Table:
        cycle = cycle.sort_by("draw")
        points = scaler.apply(to_matrix(cycle["vector"]))
        scores = forest.raw_scores_with_swaps(points, np.roll(points, 1, axis=0))
        return _bucketize_scores(scores, cycle["true_label"].to_numpy(), edges)

    buckets_df = (
        labelled_df.selectExpr(
            "true_label",
            "draw",
            f"pmod(draw, {num_cycles}L) AS cycle",
            f"{feature_vector(MODEL_FEATURES)} AS vector",
        )
        .repartition(
            max(4 * parallelism(spark), num_cycles // CYCLES_PER_TASK), "cycle"
        )
        .groupBy("cycle")
        .applyInArrow(score_cycle, _BUCKET_SCHEMA)
        .groupBy("series", "band")
        .applyInArrow(
            _count_concordant_pairs,
            "series bigint, band bigint, pos double, neg double, ordered double",
        )
    )
    auc_df = (
        derive(
            buckets_df,
            lower=f"coalesce(sum(neg) {over(['series'], ['band'], PRECEDING_FRAME)}, 0)",
        )
        .groupBy("series")
        .agg(
            *named(
                roc_auc="try_divide(sum(ordered + pos * lower), sum(pos) * sum(neg))"
            )
        )
    )
    auc_by_series = dict(auc_df.collect())
    baseline_auc = auc_by_series.get(_BASELINE_INDEX)
    permuted_aucs = {
        name: auc_by_series.get(position)
        for position, name in enumerate(MODEL_FEATURES)
    }
    importances = {
        name: None if baseline_auc is None else baseline_auc - auc
        for name, auc in permuted_aucs.items()
    }
    ranked = sorted(importances, key=lambda name: (-(importances[name] or 0), name))
    rows = [
        (name, row_count, baseline_auc, permuted_aucs[name], importances[name], rank)
        for rank, name in enumerate(ranked, start=1)
    ]
    return create_small_dataframe(spark, _IMPORTANCE_SCHEMA, rows)


def _sample_bucket_edges(
    labelled_df: DataFrame, row_count: int, forest: Forest, scaler: Scaler
) -> np.ndarray:
    """Return sampled quantiles of the baseline score as bucket edges. They affect only load balancing."""
    spark = labelled_df.sparkSession
    num_buckets = min(
        max(row_count // Tuning.MAX_SLICE_ROWS.of(spark), parallelism(spark)),
        MAX_SLICES,
    )
    sample_df = labelled_df.where(
        f"pmod(draw, {max(row_count // (num_buckets * SAMPLES_PER_BUCKET), 1)}L) = 0"
    )
    scores = (
        sample_df.select(forest_score_column(forest, scaler))
        .toArrow()["raw_score"]
        .to_numpy()
    )
    return np.unique(np.sort(scores)[SAMPLES_PER_BUCKET::SAMPLES_PER_BUCKET])


def _bucketize_scores(
    scores: np.ndarray, labels: np.ndarray, edges: np.ndarray
) -> pa.Table:
    """Return the counts and scores of positives and negatives for each column of ``scores`` and non-empty bucket.

    A score equal to an edge, as any very frequent score will be, gets its own odd-numbered bucket holding only counts.
    """
    num_buckets = 2 * len(edges) + 2
    sorted_scores = {
        name: np.sort(scores[labels == label].T)
        for name, label in (("pos", 1), ("neg", 0))
    }
    series_offsets = np.arange(scores.shape[1])[:, None] * num_buckets
    keys_by_class = {
        name: (
            series_offsets
            + np.searchsorted(edges, values, "left")
            + np.searchsorted(edges, values, "right")
        ).ravel()
        for name, values in sorted_scores.items()
    }
    distinct_keys = np.union1d(*keys_by_class.values())
    columns = {
        "series": distinct_keys // num_buckets,
        "band": distinct_keys % num_buckets,
    }
    for name, keys in keys_by_class.items():
        columns[name] = np.searchsorted(keys, distinct_keys, "right") - np.searchsorted(
            keys, distinct_keys, "left"
        )
        columns[f"{name}_scores"] = to_lists(
            keys[keys % 2 == 0],
            distinct_keys,
            pa.array(sorted_scores[name].ravel()[keys % 2 == 0]),
        )
    return pa.table(columns)


def _count_concordant_pairs(band: pa.Table) -> pa.Table:
    """Count the positive-negative pairs in one bucket where the positive scores higher. Ties count as half."""
    num_pos, num_neg = (float(band[name].to_numpy().sum()) for name in ("pos", "neg"))
    pos_scores, neg_scores = (
        np.sort(single(band[name]).flatten().to_numpy())
        for name in ("pos_scores", "neg_scores")
    )
    doubled_count = (
        np.searchsorted(neg_scores, pos_scores, "left").sum()
        + np.searchsorted(neg_scores, pos_scores, "right").sum()
    )
    num_concordant = (
        num_pos * num_neg if band["band"][0].as_py() % 2 else doubled_count
    ) / 2
    return pa.table(
        [band["series"][:1], band["band"][:1], [num_pos], [num_neg], [num_concordant]],
        ["series", "band", "pos", "neg", "ordered"],
    )
