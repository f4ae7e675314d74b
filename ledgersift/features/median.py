"""Exact running median of each account's prior amounts.

Unlike a sum, a median cannot be accumulated across slices. However, a slice of m rows shifts it by at most
m / 2 ranks, so each slice needs only the prior amounts near the median, plus counts of those below and
above that range. These are added to the slice as weighted rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgersift.functions.columns import derive, named
from ledgersift.operators import wavelet
from ledgersift.operators.arrow import assign_group_ids, rebatch_by_group
from ledgersift.operators.lookup import lookup
from ledgersift.operators.slices import (
    PRECEDING_FRAME,
    SLICE_COLUMN,
    UNBOUNDED_FRAME,
    SliceBoundaries,
    SlicedFrame,
    over,
)
from ledgersift.operators.timeline import (
    ACCOUNT_KEY,
    PENCE_COLUMN,
    build_account_timeline,
)
from ledgersift.sources.scratch import materialise

MEDIAN_FEATURES = ("acct_median", "amount_vs_median")

_BELOW_ALL = "DOUBLE('-Infinity')"
_ABOVE_ALL = "DOUBLE('Infinity')"
_SLICE_KEY = (SLICE_COLUMN, "account_id")
_BUCKET_KEY = ("band", "account_id")


def running_median(transactions: DataFrame) -> DataFrame:
    """Return ``acct_median`` (the current amount if there is no history) and the amount's difference from it."""
    medians = _with_medians(build_account_timeline(transactions))
    return medians.select("transaction_id", "account_id", *MEDIAN_FEATURES)


def with_running_median(timeline: SlicedFrame) -> SlicedFrame:
    """Add the median features to a timeline. Call this before any window; it avoids a join on wide feature rows."""
    columns = timeline.base.columns
    passthrough = [
        f"`{name}`"
        for name in columns
        if name not in (*_SLICE_KEY, *timeline.cuts.order, PENCE_COLUMN)
    ]
    df = _with_medians(
        timeline, [f"struct({', '.join(passthrough)}) AS _others"]
    ).select("*", "_others.*")
    df = df.selectExpr(*(f"`{name}`" for name in columns), *MEDIAN_FEATURES)
    return replace(timeline, base=df, rows=df)


def _with_medians(
    timeline: SlicedFrame, passthrough_exprs: Sequence[str] = ()
) -> DataFrame:
    """Return each row's slice key, sort columns and median features, along with ``passthrough_exprs``."""
    boundaries = timeline.cuts
    projected = timeline.base.selectExpr(
        *_SLICE_KEY, *boundaries.order, PENCE_COLUMN, *passthrough_exprs
    )
    weighted = derive(projected.where(boundaries.has_key), weight="1L")
    null_key_rows = derive(projected.where("account_id IS NULL"), _median=PENCE_COLUMN)
    if boundaries:
        weighted = weighted.unionByName(
            _summarise_prior_amounts(timeline), allowMissingColumns=True
        )
    ordered = weighted.repartition(*_SLICE_KEY).sortWithinPartitions(
        *_SLICE_KEY, *boundaries.order
    )
    medians = ordered.mapInArrow(
        _compute_running_medians, null_key_rows.schema.toNullable()
    ).unionByName(null_key_rows)
    return derive(
        medians,
        acct_median="_median / 100",
        amount_vs_median=f"({PENCE_COLUMN} - _median) / 100",
    )


def _summarise_prior_amounts(timeline: SlicedFrame) -> DataFrame:
    """For each slice of a split account, return weighted rows that summarise the amounts in all preceding slices."""
    counts = timeline.cut_rows.groupBy(*_SLICE_KEY, PENCE_COLUMN).agg(
        *named(n="count(*)")
    )
    counts = materialise(counts, "amounts")
    counts = SliceBoundaries.measure(counts, ACCOUNT_KEY, [PENCE_COLUMN]).assign(
        counts, name="band"
    )
    median_buckets = materialise(_find_median_buckets(counts, timeline.cuts), "bands")

    tail_counts = median_buckets.groupBy(*_SLICE_KEY).agg(
        *named(below="min(below)", above="min(earlier - below - held)")
    )
    sentinel_expr = f"stack(2, {_BELOW_ALL}, below, {_ABOVE_ALL}, above) AS ({PENCE_COLUMN}, weight)"

    slice_ranges = (
        derive(
            median_buckets,
            run=f"{SLICE_COLUMN} - row_number() {over(_BUCKET_KEY, [SLICE_COLUMN])}",
        )
        .groupBy(*_BUCKET_KEY, "run")
        .agg(*named(first=f"min({SLICE_COLUMN})", last=f"max({SLICE_COLUMN})"))
        .groupBy(*_BUCKET_KEY)
        .agg(*named(runs="collect_list(struct(first, last))"))
    )
    amount_window = over([PENCE_COLUMN, "account_id"], [SLICE_COLUMN])
    candidates = lookup(
        counts, materialise(slice_ranges, "runs"), _BUCKET_KEY, [PENCE_COLUMN]
    ).where("runs IS NOT NULL")
    # An amount's cumulative count applies from the following slice through the next slice that contains the amount.
    weighted_candidates = (
        derive(
            candidates,
            weight=f"sum(n) {amount_window}",
            until=f"lead({SLICE_COLUMN}) {amount_window}",
        )
        .selectExpr("*", "inline(runs)")
        .selectExpr(
            "account_id",
            PENCE_COLUMN,
            "weight",
            f"greatest({SLICE_COLUMN} + 1, first) AS first",
            "least(until, last) AS last",
        )
        .where("first <= last")
        .selectExpr(
            "account_id",
            PENCE_COLUMN,
            "weight",
            f"explode(sequence(first, last)) AS {SLICE_COLUMN}",
        )
    )
    return weighted_candidates.unionByName(
        tail_counts.selectExpr(*_SLICE_KEY, sentinel_expr)
    )


def _find_median_buckets(counts: DataFrame, boundaries: SliceBoundaries) -> DataFrame:
    """Find the amount buckets that can contain each slice's running medians.

    ``earlier`` counts the amounts in all preceding slices; of those, ``held`` are in the bucket and ``below`` under it.
    """
    observed_counts = counts.groupBy(*_BUCKET_KEY, SLICE_COLUMN).agg(*named(n="sum(n)"))
    zero_counts = derive(
        boundaries.to_every_slice(observed_counts.select(*_BUCKET_KEY).distinct()),
        n="0L",
    )
    grid = (
        observed_counts.unionByName(zero_counts)
        .groupBy(*_BUCKET_KEY, SLICE_COLUMN)
        .agg(*named(n="sum(n)"))
    )
    grid = derive(
        grid,
        held=f"coalesce(sum(n) {over(_BUCKET_KEY, [SLICE_COLUMN], PRECEDING_FRAME)}, 0)",
    )
    grid = derive(
        grid,
        below=f"coalesce(sum(held) {over(_SLICE_KEY, ['band'], PRECEDING_FRAME)}, 0)",
        earlier=f"sum(held) {over(_SLICE_KEY, ['band'], UNBOUNDED_FRAME)}",
        own=f"sum(n) {over(_SLICE_KEY, ['band'], UNBOUNDED_FRAME)}",
    )
    return grid.where(
        "held > 0 AND below <= (earlier + own) / 2 + 1 AND below + held >= (earlier - own) / 2 - 1"
    )


def _compute_running_medians(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """For each transaction, compute the weighted median of the preceding rows in its slice."""
    for table in rebatch_by_group(batches, _SLICE_KEY):
        amounts = table[PENCE_COLUMN].to_numpy()
        weights = table["weight"].to_numpy()
        distinct_amounts, ranks = np.unique(amounts, return_inverse=True)
        group_ids = assign_group_ids(table, _SLICE_KEY)
        prior_weight = np.cumsum(weights) - weights
        txn_idx = np.flatnonzero(table["transaction_id"].is_valid().to_numpy())
        starts = np.searchsorted(group_ids, group_ids[txn_idx])
        prior_counts = prior_weight[txn_idx] - prior_weight[starts]
        has_prior = prior_counts > 0
        positions = np.concatenate(
            [(prior_counts[has_prior] - 1) // 2, prior_counts[has_prior] // 2]
        )
        median_ranks = wavelet.select(
            ranks,
            weights,
            np.tile(starts[has_prior], 2),
            np.tile(txn_idx[has_prior], 2),
            positions,
        )
        medians = amounts[txn_idx]
        medians[has_prior] = distinct_amounts[median_ranks].reshape(2, -1).mean(axis=0)
        yield from table.drop_columns("weight").take(txn_idx).append_column(
            "_median", [medians]
        ).to_batches()
