"""Walk-forward backtest of the IQR detector, refitted monthly on point-in-time data.

Amounts are counted by account and by the month they became available, then sorted once. Each month's quartiles
are computed from cumulative counts, so shuffle volume does not grow with the number of months.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgersift.detectors.fences import (
    QUARTILES,
    fences_from_quartiles,
    with_iqr_scores,
)
from ledgersift.evaluation.flags import RATIOS, confusion_counts
from ledgersift.functions.clock import month_start
from ledgersift.functions.columns import derive, named
from ledgersift.functions.money import pence
from ledgersift.operators.arrow import assign_group_ids, rebatch_by_group
from ledgersift.operators.slices import (
    PRECEDING_FRAME,
    SLICE_COLUMN,
    UNBOUNDED_FRAME,
    SlicedFrame,
    over,
    slice_by,
)
from ledgersift.operators.timeline import ACCOUNT_KEY, PENCE_COLUMN
from ledgersift.sources.scratch import materialise
from ledgersift.sources.tables import deduplicate_transactions

_FIT_KEY = ("account_id", "month_start")
_SLICE_KEY = (SLICE_COLUMN, "account_id")
_COHORT_KEY = ("account_id", "known_after")
_INFINITY = "DOUBLE('Infinity')"
_PARTIAL_QUARTILES_SCHEMA = (
    "account_id string, month_start date, n bigint, q1 double, q3 double"
)


def walk_forward(transactions: DataFrame) -> DataFrame:
    """Return monthly metrics for fences fitted on transactions that occurred and were booked before each month."""
    dated = derive(
        transactions,
        month_start=month_start(),
        known_after=month_start("greatest(txn_ts, booked_at)"),
    )
    deduped = materialise(
        deduplicate_transactions(
            dated, *_FIT_KEY, "known_after", "amount_gbp", "true_label"
        ),
        "transactions",
    )
    fences = materialise(fit_monthly_fences(deduped), "fences")

    count_exprs = {
        "transactions": "count(*)",
        "unscored": "count_if(lo IS NULL)",
        "flagged": "count_if(flag_iqr = 1)",
        **confusion_counts("flag_iqr"),
    }
    fitted = fences.groupBy("month_start").agg(*named(fitted_accounts="count(*)"))
    scored = (
        with_iqr_scores(deduped, fences, _FIT_KEY)
        .groupBy("month_start")
        .agg(*named(**count_exprs))
    )
    metrics = scored.join(fitted, "month_start", "left")
    return metrics.select(
        "month_start",
        *named(fitted_accounts="coalesce(fitted_accounts, 0)"),
        *count_exprs,
        *named(precision=RATIOS["precision"], recall=RATIOS["recall"]),
    ).drop("true_negatives")


def fit_monthly_fences(df: DataFrame) -> DataFrame:
    """Fit IQR fences per account and ``month_start``, using only rows with an earlier ``known_after``."""
    months = df.select("month_start").distinct().toArrow()[0].to_numpy()
    by_amount = df.where("account_id IS NOT NULL").groupBy(
        *_COHORT_KEY, *named(**{PENCE_COLUMN: pence()})
    )
    sliced = slice_by(
        materialise(by_amount.agg(*named(n="count(*)")), "amounts"),
        ACCOUNT_KEY,
        [PENCE_COLUMN, "known_after"],
    )
    amount_counts = sliced.base.select(SLICE_COLUMN, *_COHORT_KEY, PENCE_COLUMN, "n")
    if sliced.cuts:
        amount_counts = amount_counts.unionByName(_count_outside_slice(sliced))
    partials = (
        amount_counts.repartition(*_SLICE_KEY)
        .sortWithinPartitions(*_SLICE_KEY, PENCE_COLUMN)
        .mapInArrow(
            partial(_compute_partial_quartiles, months), _PARTIAL_QUARTILES_SCHEMA
        )
    )
    return fences_from_quartiles(
        partials.groupBy(*_FIT_KEY).agg(*named(n="max(n)", q1="sum(q1)", q3="sum(q3)")),
        _FIT_KEY,
    )


def _count_outside_slice(sliced: SlicedFrame) -> DataFrame:
    """Return two sentinel rows per month and slice of a split account, counting amounts below and above the slice."""
    observed_counts = sliced.cut_rows.select(SLICE_COLUMN, *_COHORT_KEY, "n")
    zero_counts = derive(
        sliced.cuts.to_every_slice(observed_counts.select(*_COHORT_KEY).distinct()),
        n="0L",
    )
    grid = derive(
        observed_counts.unionByName(zero_counts)
        .groupBy(SLICE_COLUMN, *_COHORT_KEY)
        .agg(*named(own="sum(n)")),
        below=f"coalesce(sum(own) {over(_COHORT_KEY, [SLICE_COLUMN], PRECEDING_FRAME)}, 0)",
        total=f"sum(own) {over(_COHORT_KEY, [SLICE_COLUMN], UNBOUNDED_FRAME)}",
    )
    sentinel_expr = f"stack(2, -{_INFINITY}, below, {_INFINITY}, total - below - own) AS ({PENCE_COLUMN}, n)"
    return grid.selectExpr(SLICE_COLUMN, *_COHORT_KEY, sentinel_expr)


def _compute_partial_quartiles(
    months: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each slice's interpolation terms for each month. Summing them across slices gives the quartiles."""
    for table in rebatch_by_group(batches, _SLICE_KEY):
        amounts, counts, known_after = (
            table[name].to_numpy() for name in (PENCE_COLUMN, "n", "known_after")
        )
        amounts = np.where(np.isinf(amounts), 0, amounts)
        group_offsets = np.flatnonzero(
            np.diff(assign_group_ids(table, _SLICE_KEY), prepend=-1, append=-1)
        )
        for month in months:
            cum_counts = np.append(0, np.cumsum(counts * (known_after < month)))
            sizes = np.diff(cum_counts[group_offsets])
            starts, sizes = group_offsets[:-1][sizes > 0], sizes[sizes > 0]
            columns = {
                "account_id": table["account_id"].take(starts),
                "month_start": np.full(len(starts), month),
            }
            columns["n"] = sizes
            for name, quantile in QUARTILES.items():
                rank = quantile * (sizes - 1)
                low, high = (
                    np.searchsorted(cum_counts, cum_counts[starts] + f(rank), "right")
                    for f in (np.floor, np.ceil)
                )
                columns[name] = amounts[low - 1] * (1 - rank % 1) + amounts[
                    high - 1
                ] * (rank % 1)
            yield from pa.table(columns).to_batches()
