"""Exact, linearly interpolated quantiles, computed without collecting a group's values in one place.

Among n sorted values, quantile p lies at the zero-based rank ``p * (n - 1)``.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from ledgersift.functions.columns import double, named
from ledgersift.operators.slices import SlicedFrame

BUCKETS_PER_E_FOLD = 128
BUCKETS_PER_BRACKET = 4_096


def group_quantiles(
    sliced: SlicedFrame, value: str, probabilities: Mapping[str, float]
) -> DataFrame:
    """Return one row per key, with its row count ``n`` and the named quantiles of ``value``.

    Suited to many groups. The rows must be sliced in the order of ``value``. They are ranked, and only the
    one or two adjacent to each quantile are kept.
    """
    rank_offsets = {
        name: f"(_n_before - {double(p)} * (_n_total - 1))"
        for name, p in probabilities.items()
    }
    is_adjacent = " OR ".join(f"abs({offset}) < 1" for offset in rank_offsets.values())
    interpolations = {
        name: f"sum({value} * greatest(1 - abs({offset}), 0D))"
        for name, offset in rank_offsets.items()
    }
    ranked = sliced.with_running_sums(_n="1").rows
    return (
        ranked.where(is_adjacent)
        .groupBy(*sliced.cuts.keys)
        .agg(*named(n="max(_n_total)", **interpolations))
    )


class Quantiles(NamedTuple):
    """The number of non-null values, and their quantiles (``None`` if there are no values)."""

    count: int
    values: list[float | None]


class _Bracket(NamedTuple):
    """An expression's value range from ``low`` to ``high``, covering the ranks ``first`` to ``last``."""

    expression: str
    low: float
    high: float
    first: int
    last: int

    def value_at(self, rank: int) -> float | None:
        if rank == self.first or self.low == self.high:
            return self.low
        return self.high if rank == self.last else None


def column_quantiles(
    df: DataFrame, expressions: Sequence[str], probabilities: Sequence[float]
) -> list[Quantiles]:
    """Compute the quantiles of each expression over a whole materialised table. Values must be finite or null.

    Suited to few groups. Only histograms of bounded size are sorted or shuffled: the first scan finds the
    bucket containing each target rank, and each further scan narrows it by a factor of thousands. This
    typically takes two or three scans.
    """
    coarse_histograms = _histograms(
        df,
        expressions,
        f"floor(signum(value) * log1p(abs(value)) * {BUCKETS_PER_E_FOLD})",
    )
    counts = [int(histogram["n"].sum()) for histogram in coarse_histograms]
    brackets = {
        (expression, rank): _narrow_bracket(expression, histogram, 0, rank)
        for expression, histogram, count in zip(expressions, coarse_histograms, counts)
        for p in probabilities
        for rank in (math.floor(p * (count - 1)), math.ceil(p * (count - 1)))
        if count
    }
    while unresolved := {
        key: bracket
        for key, bracket in brackets.items()
        if bracket.value_at(key[1]) is None
    }:
        refined_histograms = _bucket_brackets(df, sorted(set(unresolved.values())))
        for (expression, rank), bracket in unresolved.items():
            brackets[expression, rank] = _narrow_bracket(
                expression, refined_histograms[bracket], bracket.first, rank
            )

    def interpolate(expression: str, rank: float) -> float:
        lower, upper = (
            brackets[expression, index].value_at(index)
            for index in (math.floor(rank), math.ceil(rank))
        )
        return lower + (upper - lower) * (rank - math.floor(rank))

    return [
        Quantiles(
            count,
            [
                interpolate(expression, p * (count - 1)) if count else None
                for p in probabilities
            ],
        )
        for expression, count in zip(expressions, counts)
    ]


def _histograms(
    df: DataFrame, expressions: Sequence[str], bucket_expr: str
) -> list[pd.DataFrame]:
    """Return a histogram per expression, with the count and value range of each non-empty bucket in ascending order."""
    values = ", ".join(f"DOUBLE({expression})" for expression in expressions)
    buckets = (
        df.selectExpr(f"posexplode(array({values})) AS (source, value)")
        .where("value IS NOT NULL")
        .groupBy("source", *named(bucket=bucket_expr))
        .agg(*named(n="count(*)", low="min(value)", high="max(value)"))
        .toArrow()
        .to_pandas()
        .sort_values("bucket")
    )
    return [buckets[buckets["source"] == source] for source in range(len(expressions))]


def _bucket_brackets(
    df: DataFrame, brackets: Sequence[_Bracket]
) -> dict[_Bracket, pd.DataFrame]:
    in_range_exprs = [
        f"IF({b.expression} BETWEEN {double(b.low)} AND {double(b.high)}, {b.expression}, NULL)"
        for b in brackets
    ]
    low = f"array({', '.join(double(b.low) for b in brackets)})[source]"
    width = f"array({', '.join(double(b.high - b.low) for b in brackets)})[source]"
    return dict(
        zip(
            brackets,
            _histograms(
                df,
                in_range_exprs,
                f"floor((value - {low}) / {width} * {BUCKETS_PER_BRACKET})",
            ),
        )
    )


def _narrow_bracket(
    expression: str, histogram: pd.DataFrame, first_rank: int, rank: int
) -> _Bracket:
    """Return the bucket containing ``rank``, in a histogram whose lowest value is at ``first_rank``."""
    end_ranks = first_rank + np.cumsum(histogram["n"].to_numpy())
    index = int(np.searchsorted(end_ranks, rank, side="right"))
    low, high, count = (histogram[column].iat[index] for column in ("low", "high", "n"))
    return _Bracket(
        expression,
        float(low),
        float(high),
        int(end_ranks[index] - count),
        int(end_ranks[index]) - 1,
    )
