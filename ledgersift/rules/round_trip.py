"""Detect round trips: payments returned through a different merchant within hours, for nearly the same amount.

A self-join would produce every (outgoing payment, return) pair, which grows quadratically for high-volume
accounts. Instead, each account slice is indexed by amount. For each outgoing payment, the slices that overlap
its eight-hour window are queried for the number of matching returns and the earliest one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgersift.functions.clock import HOUR
from ledgersift.functions.columns import derive, named
from ledgersift.operators.arrow import assign_group_ids, single, rebatch_by_group
from ledgersift.operators.slices import SLICE_COLUMN, SlicedFrame
from ledgersift.operators.timeline import (
    PENCE_COLUMN,
    SECOND_COLUMN,
    build_account_timeline,
)
from ledgersift.operators.wavelet import RangeCounter

SMALLEST_OUT, LARGEST_OUT = 500, 5_000
MIN_RETURN_PCT = 97
MAX_GAP_SECONDS = 8 * HOUR

IS_ROUND_TRIP_CANDIDATE = (
    "account_id IS NOT NULL AND merchant IS NOT NULL"
    f" AND amount_gbp BETWEEN {SMALLEST_OUT * MIN_RETURN_PCT / 100} AND {LARGEST_OUT}"
)

# Partition key that co-locates one slice's outgoing payments with candidate returns from the same or a later slice.
_SLICE_PAIR_KEY = ("return_slice", "out_slice", "account_id")
_MATCH_SCHEMA = (
    "out_id string, account_id string, out_ts timestamp_ntz, out_gbp double,"
    " return_id string, return_ts timestamp_ntz, return_gbp double, return_count bigint"
)


def find_round_trips(transactions: DataFrame) -> DataFrame:
    """Return one row per matched outgoing payment with its return count and earliest return (smallest ID on ties)."""
    timeline = build_account_timeline(
        transactions.where(IS_ROUND_TRIP_CANDIDATE), "merchant"
    )
    matches_df = (
        _expand_to_slice_pairs(timeline)
        .select(
            *_SLICE_PAIR_KEY,
            "txn_ts",
            "transaction_id",
            "merchant",
            "amount_gbp",
            PENCE_COLUMN,
            "is_out",
            "is_return",
        )
        .repartition(*_SLICE_PAIR_KEY)
        .sortWithinPartitions(*_SLICE_PAIR_KEY, "txn_ts", "transaction_id")
        .mapInArrow(_match_returns, _MATCH_SCHEMA)
    )
    if not timeline.cuts:
        return matches_df
    return (
        matches_df.groupBy("out_id", "account_id", "out_ts", "out_gbp")
        .agg(
            *named(
                earliest="min(struct(return_ts, return_id, return_gbp))",
                return_count="sum(return_count)",
            )
        )
        .selectExpr("*", "earliest.*")
        .select(matches_df.columns)
    )


def _expand_to_slice_pairs(timeline: SlicedFrame) -> DataFrame:
    df, boundaries = timeline.base, timeline.cuts
    if boundaries:
        df = boundaries.assign(
            df,
            {SECOND_COLUMN: f"{SECOND_COLUMN} - {MAX_GAP_SECONDS + 1}"},
            name="first_slice",
        )
        df = boundaries.assign(
            df,
            {SECOND_COLUMN: f"{SECOND_COLUMN} + {MAX_GAP_SECONDS + 1}"},
            name="last_slice",
        )
    df = derive(
        df,
        other=(
            "explode(sequence(first_slice, last_slice))" if boundaries else SLICE_COLUMN
        ),
    )
    return derive(
        df,
        out_slice=f"least({SLICE_COLUMN}, other)",
        return_slice=f"greatest({SLICE_COLUMN}, other)",
        is_out=f"other >= {SLICE_COLUMN} AND amount_gbp >= {SMALLEST_OUT}",
        is_return=f"other <= {SLICE_COLUMN}",
    )


def _match_returns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in rebatch_by_group(batches, _SLICE_PAIR_KEY):
        out_indices, return_indices = (
            np.flatnonzero(table[column].to_numpy())
            for column in ("is_out", "is_return")
        )
        start, stop = _find_return_ranges(table, out_indices, return_indices)
        counter = _ReturnCounter(table, return_indices)
        counts = counter.count(out_indices, start, stop)
        out_indices, start, stop, counts = (
            array[counts > 0] for array in (out_indices, start, stop, counts)
        )
        # Binary search each range for its earliest matching return.
        while (stop - start > 1).any():
            middle = (start + stop + 1) // 2
            in_first_half = counter.count(out_indices, start, middle) > 0
            start, stop = np.where(in_first_half, start, middle), np.where(
                in_first_half, middle, stop
            )
        out_rows = table.take(out_indices)
        return_rows = table.take(return_indices[start])
        yield from pa.table(
            {
                "out_id": out_rows["transaction_id"],
                "account_id": out_rows["account_id"],
                "out_ts": out_rows["txn_ts"],
                "out_gbp": out_rows["amount_gbp"],
                "return_id": return_rows["transaction_id"],
                "return_ts": return_rows["txn_ts"],
                "return_gbp": return_rows["amount_gbp"],
                "return_count": counts,
            }
        ).to_batches()


def _find_return_ranges(
    table: pa.Table, out_indices: np.ndarray, return_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each outgoing row, find the range of ``return_indices`` in its slice pair up to ``MAX_GAP_SECONDS`` later."""
    micros = table["txn_ts"].cast(pa.int64()).to_numpy()
    unique_micros, ranks = np.unique(
        np.concatenate([micros, micros + MAX_GAP_SECONDS * 1_000_000]),
        return_inverse=True,
    )
    event_keys, deadline_keys = assign_group_ids(table, _SLICE_PAIR_KEY) * len(
        unique_micros
    ) + ranks.reshape(2, -1)
    return np.searchsorted(
        event_keys[return_indices], event_keys[out_indices], "right"
    ), np.searchsorted(event_keys[return_indices], deadline_keys[out_indices], "right")


class _ReturnCounter:
    """Count the candidate returns in a range that have a matching amount and a different merchant."""

    def __init__(self, table: pa.Table, return_indices: np.ndarray):
        self._pence = table[PENCE_COLUMN].to_numpy().astype(np.int64)
        merchant_codes = (
            single(table["merchant"])
            .dictionary_encode()
            .indices.to_numpy()
            .astype(np.int64)
        )
        self._merchant_start = merchant_codes * (len(return_indices) + 1)
        merchant_order = np.argsort(merchant_codes[return_indices], kind="stable")
        self._merchant_places = (
            self._merchant_start[return_indices][merchant_order] + merchant_order
        )
        self._any_merchant = RangeCounter(
            self._pence[return_indices], LARGEST_OUT * 100
        )
        self._per_merchant = RangeCounter(
            self._pence[return_indices][merchant_order], LARGEST_OUT * 100
        )

    def count(
        self, out_indices: np.ndarray, start: np.ndarray, stop: np.ndarray
    ) -> np.ndarray:
        max_pence = self._pence[out_indices]
        min_pence = -(-max_pence * MIN_RETURN_PCT // 100)
        same_merchant_range = (
            np.searchsorted(
                self._merchant_places, self._merchant_start[out_indices] + bound
            )
            for bound in (start, stop)
        )
        return self._any_merchant.between(
            start, stop, min_pence, max_pence
        ) - self._per_merchant.between(*same_merchant_range, min_pence, max_pence)
