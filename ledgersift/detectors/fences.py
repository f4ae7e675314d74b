"""Detect amounts outside their account's interquartile range (IQR) fences.

Quartiles of integer pence are multiples of 1/4 penny, and fences are multiples of 1/8 penny. Doubles represent
both exactly, so rounding error never causes an amount equal to a fence to be flagged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgersift.functions.columns import derive, flag, named
from ledgersift.functions.money import pence, pence_to_pounds
from ledgersift.functions.stats import EPSILON
from ledgersift.operators.lookup import lookup
from ledgersift.operators.quantiles import group_quantiles
from ledgersift.operators.slices import SliceBoundaries, SlicedFrame
from ledgersift.operators.timeline import ACCOUNT_KEY, PENCE_COLUMN
from ledgersift.sources.tables import deduplicate_transactions
from ledgersift.sources.versioned import VersionedTable

QUARTILES = {"q1": 0.25, "q3": 0.75}
IQR_MULTIPLIER = 1.5
LOWER_FENCE = f"q1 - {IQR_MULTIPLIER}D * (q3 - q1)"
UPPER_FENCE = f"q3 + {IQR_MULTIPLIER}D * (q3 - q1)"
# The relative rank error of the approximate quartiles is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 500


def fences_from_quartiles(quartiles: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute fences in pounds from a table with the count ``n`` and the quartiles ``q1`` and ``q3`` in pence."""
    pence_exprs = {"q1": "q1", "q3": "q3", "lo": LOWER_FENCE, "hi": UPPER_FENCE}
    return quartiles.select(
        *keys,
        *named(
            transactions="n",
            **{name: pence_to_pounds(sql) for name, sql in pence_exprs.items()},
        ),
    )


def fit_fences(transactions: DataFrame, keys: Sequence[str] = ACCOUNT_KEY) -> DataFrame:
    """Compute the exact quartiles ``q1`` and ``q3`` and the fences ``lo`` and ``hi`` for each account."""
    amounts = derive(transactions, **{PENCE_COLUMN: pence()})
    boundaries = SliceBoundaries.measure(
        amounts, keys, [PENCE_COLUMN, "transaction_id"]
    )
    sliced_amounts = SlicedFrame.of(
        deduplicate_transactions(
            amounts.where(boundaries.has_key), *keys, PENCE_COLUMN
        ),
        boundaries,
    )
    return fences_from_quartiles(
        group_quantiles(sliced_amounts, PENCE_COLUMN, QUARTILES), keys
    )


def fit_approximate_fences(transactions: DataFrame) -> DataFrame:
    """Approximate ``fit_fences`` using mergeable quantile sketches instead of sorting the amounts."""
    approx_quartiles = (
        deduplicate_transactions(
            transactions.where("account_id IS NOT NULL"), "account_id", "amount_gbp"
        )
        .groupBy("account_id")
        .agg(
            *named(
                n="count(*)",
                q=f"percentile_approx({pence()}, array(0.25, 0.75), {SKETCH_ACCURACY})",
            )
        )
    )
    return fences_from_quartiles(
        derive(approx_quartiles, q1="q[0]", q3="q[1]"), ACCOUNT_KEY
    )


def save_fences(fences: DataFrame, folder: str) -> DataFrame:
    """Replace the saved fences without affecting concurrent readers of the previous version."""
    table = VersionedTable(fences.sparkSession, folder)
    table.replace(fences)
    return table.read()


def load_or_fit_fences(transactions: DataFrame, folder: str) -> DataFrame:
    saved_fences = VersionedTable(transactions.sparkSession, folder).read()
    return (
        save_fences(fit_fences(transactions), folder)
        if saved_fences is None
        else saved_fences
    )


def with_iqr_scores(
    df: DataFrame,
    fences: DataFrame,
    keys: Sequence[str] = ACCOUNT_KEY,
    row_id: Sequence[str] = ("transaction_id",),
    like: DataFrame | None = None,
) -> DataFrame:
    """Join the materialised fences and add ``score_iqr`` and ``flag_iqr``.

    The score is the distance outside the fences divided by ``hi - lo``, capped at 1. Rows without fences score 0.
    """
    excess = "greatest(amount_gbp - hi, lo - amount_gbp, 0D)"
    return derive(
        lookup(df, fences.select(*keys, "lo", "hi"), keys, row_id, like),
        score_iqr=f"IF({excess} > 0, least({excess} / (hi - lo + {EPSILON}), 1D), 0D)",
        flag_iqr=flag(f"{excess} > 0"),
    )
