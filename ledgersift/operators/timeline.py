"""Lookback window aggregations over each account's transactions.

Every time-based window is the difference of two running sums, so the cost per row is independent of
the window size. When an account is split into slices, each slice receives the history it needs as a
few context rows in the same shuffle: the totals of the earlier slices, per-second totals at the
trailing edge of each window, and the last rows of the previous slice.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame

from ledgersift.functions.clock import epoch_seconds
from ledgersift.functions.columns import derive, named, union_all
from ledgersift.functions.money import pence
from ledgersift.operators.slices import (
    PRECEDING_FRAME,
    NEXT_SLICE_START,
    SLICE_COLUMN,
    SLICE_START,
    SliceBoundaries,
    SlicedFrame,
    over,
)
from ledgersift.sources.tables import deduplicate_transactions

SECOND_COLUMN = "ts_unix"
PENCE_COLUMN = "_pence"
ACCOUNT_KEY = ("account_id",)
TIME_ORDER = (SECOND_COLUMN, "txn_ts", "transaction_id")

_MIN_SECOND_SENTINEL = f"{-(2**62)}L"
# Row kinds: the slice's own rows, context rows that sort before them all, and totals that expire within the slice.
_OWN, _PREFIX, _FALLING_DUE = "0", "1", "2"


class CumulativeAggregate(NamedTuple):
    """The ``sum`` or ``max`` of a value over all preceding rows; null if there are none."""

    value: str
    combine: str = "sum"


class LaggedSum(NamedTuple):
    """The sum of a value over rows more than ``seconds`` whole seconds before the current row; 0 if none.

    A lag of 0 excludes the current row's second, and -1 includes all of it.
    """

    value: str
    seconds: int


class RollingAggregate(NamedTuple):
    """An aggregate of a column over the preceding ``rows`` rows, which must not exceed ``slices.MIN_SLICE_ROWS``."""

    aggregate: str
    rows: int


WindowMeasure = CumulativeAggregate | LaggedSum | RollingAggregate


class PartitionedTimeline(SlicedFrame):
    """A timeline whose rows come from ``prepare_window_rows`` and are already partitioned by slice."""

    @classmethod
    def from_stored(
        cls, df: DataFrame, boundaries: SliceBoundaries
    ) -> PartitionedTimeline:
        base_df = df.where(f"_kind = {_OWN}")
        return cls(
            boundaries,
            base_df,
            boundaries.separate(base_df)[0] if boundaries else None,
            df,
        )


def with_time_and_pence(df: DataFrame, pence_expr: str = pence()) -> DataFrame:
    """Add columns for the epoch second, the date and the amount in pence."""
    return derive(
        df,
        **{
            SECOND_COLUMN: epoch_seconds(),
            "txn_date": "DATE(txn_ts)",
            PENCE_COLUMN: pence_expr,
        },
    )


def build_timeline(df: DataFrame, like: DataFrame | None = None) -> SlicedFrame:
    """Slice rows that are unique by id. Pass ``like`` to detect large accounts from a DataFrame that is cheaper to scan."""
    boundaries = SliceBoundaries.measure(
        with_time_and_pence(df if like is None else like), ACCOUNT_KEY, TIME_ORDER
    )
    return SlicedFrame.of(with_time_and_pence(df), boundaries, store_cut_rows=True)


def build_account_timeline(transactions: DataFrame, *columns: str) -> SlicedFrame:
    """Return deduplicated transactions with account, time, amount and ``columns``, ordered by time and then id."""
    return build_timeline(
        deduplicate_transactions(
            transactions, "account_id", "txn_ts", "amount_gbp", *columns
        ),
        like=transactions,
    )


def prepare_window_rows(
    timeline: SlicedFrame, measures: Mapping[str, WindowMeasure]
) -> DataFrame:
    """Add the measures' input columns and the context rows that each slice needs from other slices."""
    cumulative, lagged, rolling = _group_measures_by_type(measures)
    value_exprs = {
        name: measure.value for name, measure in (cumulative | lagged).items()
    }
    df = derive(timeline.base, _kind=_OWN, **value_exprs)
    if not timeline.cuts:
        return df
    context_dfs = _build_context_rows(
        derive(timeline.cut_rows, **value_exprs),
        timeline.cuts,
        cumulative,
        lagged,
        rolling,
    )
    return union_all(_mask_cross_slice_values(df, lagged), *context_dfs).drop(
        SLICE_START, NEXT_SLICE_START
    )


def with_window_measures(
    timeline: SlicedFrame, measures: Mapping[str, WindowMeasure]
) -> SlicedFrame:
    """Add one column per measure. This must be the first transformation applied to a timeline."""
    boundaries, (cumulative, lagged, rolling) = timeline.cuts, _group_measures_by_type(
        measures
    )

    def build_window_sql(aggregate: str, order: Sequence[str], frame: str) -> str:
        return f"IF({boundaries.has_key}, {aggregate} {over(boundaries.partition, order, frame)}, NULL)"

    range_exprs = {
        name: build_window_sql(
            f"sum({name})",
            [SECOND_COLUMN],
            f"RANGE BETWEEN UNBOUNDED PRECEDING AND {seconds + 1} PRECEDING",
        )
        for name, (_, seconds) in lagged.items()
    }
    row_exprs = {
        name: build_window_sql(f"{agg_func}({name})", boundaries.order, PRECEDING_FRAME)
        for name, (_, agg_func) in cumulative.items()
    }
    row_exprs |= {
        name: build_window_sql(
            aggregate,
            boundaries.order,
            f"ROWS BETWEEN {count} PRECEDING AND 1 PRECEDING",
        )
        for name, (aggregate, count) in rolling.items()
    }

    df = (
        timeline.rows
        if isinstance(timeline, PartitionedTimeline)
        else prepare_window_rows(timeline, measures).repartition(*boundaries.partition)
    )
    df = df.sortWithinPartitions(*boundaries.partition, *boundaries.order)
    df = derive(
        df, **{name: f"coalesce({total}, 0)" for name, total in range_exprs.items()}
    )
    df = derive(df.where(f"_kind != {_FALLING_DUE}"), **row_exprs)
    return replace(timeline, rows=df.where(f"_kind = {_OWN}").drop("_kind"))


def _group_measures_by_type(
    measures: Mapping[str, WindowMeasure],
) -> tuple[
    dict[str, CumulativeAggregate], dict[str, LaggedSum], dict[str, RollingAggregate]
]:
    return tuple(
        {
            name: measure
            for name, measure in measures.items()
            if isinstance(measure, measure_type)
        }
        for measure_type in (CumulativeAggregate, LaggedSum, RollingAggregate)
    )


def _expires_in_slice_sql(measure: LaggedSum) -> str:
    """Return a SQL predicate for whether a row ages past the measure's lag within its own slice."""
    expiry = f"{SECOND_COLUMN} + {measure.seconds + 1}"
    return f"({expiry} > {SLICE_START} AND {expiry} <= {NEXT_SLICE_START}) IS NOT FALSE"


def _mask_cross_slice_values(
    df: DataFrame, lagged: Mapping[str, LaggedSum]
) -> DataFrame:
    return derive(
        df,
        **{
            name: f"IF({_expires_in_slice_sql(measure)}, {name}, NULL)"
            for name, measure in lagged.items()
        },
    )


def _build_context_rows(
    sliced_df: DataFrame,
    boundaries: SliceBoundaries,
    cumulative: Mapping[str, CumulativeAggregate],
    lagged: Mapping[str, LaggedSum],
    rolling: Mapping[str, RollingAggregate],
) -> Iterator[DataFrame]:
    """Yield, for each slice of a split key, the context rows that summarise the key's other slices."""
    contributions_df = _mask_cross_slice_values(sliced_df, lagged).select(
        *boundaries.partition, *cumulative, *lagged
    )
    if lagged:
        expiries_df = _aggregate_cross_slice_expiries(sliced_df, boundaries, lagged)
        contributions_df = union_all(contributions_df, expiries_df)
        yield expiries_df
    if cumulative or lagged:
        agg_funcs = {
            name: measure.combine for name, measure in cumulative.items()
        } | dict.fromkeys(lagged, "sum")
        prefix_exprs = {
            name: f"{func}({func}({name})) {over(boundaries.keys, [SLICE_COLUMN], PRECEDING_FRAME)}"
            for name, func in agg_funcs.items()
        }
        yield contributions_df.groupBy(boundaries.partition).agg(
            *named(
                _kind=_PREFIX, **{SECOND_COLUMN: _MIN_SECOND_SENTINEL}, **prefix_exprs
            )
        )
    if rolling:
        descending_window = over(
            boundaries.partition, [f"{column} DESC" for column in boundaries.order]
        )
        tail_df = derive(sliced_df, _place=f"row_number() {descending_window}")
        tail_df = tail_df.where(
            f"_place <= {max(measure.rows for measure in rolling.values())}"
        )
        yield derive(
            tail_df.drop("_place", *cumulative, *lagged),
            _kind=_PREFIX,
            **{SLICE_COLUMN: f"{SLICE_COLUMN} + 1"},
        )


def _aggregate_cross_slice_expiries(
    sliced_df: DataFrame, boundaries: SliceBoundaries, lagged: Mapping[str, LaggedSum]
) -> DataFrame:
    """Sum cross-slice values per second and lag, and assign each total to the slice in which it expires."""
    sum_exprs = {
        name: f"sum(IF({_expires_in_slice_sql(measure)}, NULL, {name}))"
        for name, measure in lagged.items()
    }
    by_second = sliced_df.where(
        f"NOT ({' AND '.join(map(_expires_in_slice_sql, lagged.values()))})"
    ).groupBy(*boundaries.keys, SECOND_COLUMN)
    null_tiebreakers = {
        name: f"CAST(NULL AS {dtype})"
        for name, dtype in sliced_df.dtypes
        if name in boundaries.order[1:]
    }
    lags = ", ".join(map(str, sorted({measure.seconds for measure in lagged.values()})))
    totals_df = derive(
        by_second.agg(*named(**sum_exprs)),
        _lag=f"explode(array({lags}))",
        **null_tiebreakers,
    )
    totals_df = derive(
        totals_df,
        **{
            name: f"IF(_lag = {measure.seconds}, {name}, NULL)"
            for name, measure in lagged.items()
        },
    )
    assigned_df = boundaries.assign(
        totals_df.dropna("all", subset=list(lagged)),
        position={SECOND_COLUMN: f"{SECOND_COLUMN} + _lag + 1"},
    )
    return assigned_df.selectExpr(
        *boundaries.partition, SECOND_COLUMN, *lagged, f"{_FALLING_DUE} AS _kind"
    )
