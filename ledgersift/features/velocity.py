"""Per-account transaction velocity features. Window bounds have one-second granularity."""

from __future__ import annotations

from collections.abc import Sequence

from ledgersift.features.groups import FeatureGroup
from ledgersift.functions.clock import HOUR
from ledgersift.functions.money import pence_to_pounds
from ledgersift.functions.stats import TOTAL_PARTS, Moments
from ledgersift.operators.slices import PRECEDING_FRAME, SlicedFrame, over
from ledgersift.operators.timeline import (
    PENCE_COLUMN,
    SECOND_COLUMN,
    CumulativeAggregate,
    LaggedSum,
)

COUNT_HOURS = (1, 6, 24, 72)
AMOUNT_HOURS = (1, 24)


def transaction_counts(*hours: int) -> FeatureGroup:
    """Define ``vel_<h>h``: the rolling transaction count, excluding the current second; 1 if the account is null."""
    return FeatureGroup(
        measures={f"_count_to_{h}h_ago": LaggedSum("1", h * HOUR) for h in (0, *hours)},
        steps=[
            {
                f"vel_{h}h": f"IF(account_id IS NULL, 1, _count_to_0h_ago - _count_to_{h}h_ago)"
                for h in hours
            }
        ],
    )


def amounts_spent(*hours: int) -> FeatureGroup:
    """Define ``amt_vel_<h>h``: the rolling spend in pounds, including earlier transactions in the same second."""
    measures = {
        f"_prior_{part}": CumulativeAggregate(expr)
        for part, expr in TOTAL_PARTS.items()
    }
    sums = {}
    for h in hours:
        measures |= {
            f"_{part}_to_{h}h_ago": LaggedSum(expr, h * HOUR)
            for part, expr in TOTAL_PARTS.items()
        }
        sums[f"amt_vel_{h}h"] = Moments.named(
            f"(coalesce(_prior_{{0}}, 0) - _{{0}}_to_{h}h_ago)"
        ).total()
    return FeatureGroup(measures, [sums])


def amounts_spent_by_group(
    keys: Sequence[str], order_by: Sequence[str], *hours: int
) -> FeatureGroup:
    """Like ``amounts_spent``, but for groups whose size has been validated.

    Each row's window is summed from scratch, so an oversized amount leaves no rounding error in later windows.
    """
    same_second_sum = f"coalesce(sum({PENCE_COLUMN}) {over([*keys, SECOND_COLUMN], order_by, PRECEDING_FRAME)}, 0)"
    windows = {
        h: over(
            keys, [SECOND_COLUMN], f"RANGE BETWEEN {h * HOUR} PRECEDING AND 1 PRECEDING"
        )
        for h in hours
    }
    sums = {
        f"amt_vel_{h}h": pence_to_pounds(
            f"coalesce(sum({PENCE_COLUMN}) {windows[h]}, 0) + {same_second_sum}"
        )
        for h in hours
    }
    return FeatureGroup(measures={}, steps=[sums])


def with_daily_rank(timeline: SlicedFrame) -> SlicedFrame:
    """Add each transaction's 1-based row number within its account and date."""
    return timeline.with_running_sums(within=["txn_date"], _today="1").derive(
        daily_tx_rank="_today_before + 1"
    )
