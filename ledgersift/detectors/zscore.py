"""Z-score detector for amounts far from their account's mean. Requires no fitting."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgersift.config import Settings
from ledgersift.features.behaviour import with_account_zscore
from ledgersift.features.compliance import DEFAULT_RULES
from ledgersift.functions.columns import derive, flag
from ledgersift.functions.money import pence
from ledgersift.functions.risk import risk_level
from ledgersift.operators.slices import SliceBoundaries, SlicedFrame
from ledgersift.operators.timeline import ACCOUNT_KEY, PENCE_COLUMN
from ledgersift.sources.tables import deduplicate_transactions

# The absolute z-score that maps to the maximum score of 1.
ZSCORE_SCALE = 10
# Reported scores are rounded to multiples of 1 / SCORE_STEPS.
SCORE_STEPS = 1_000_000
# Nine equal amounts and one other give |z| = 3 exactly; floating-point error must not push that over a threshold of 3.
_ROUNDING_TOLERANCE = 1e-10


def with_zscore_prediction(
    df: DataFrame, threshold: float = Settings.zscore_threshold
) -> DataFrame:
    """Add ``score_zscore`` and ``flag_zscore``, derived from the ``amount_zscore`` column."""
    return derive(
        df,
        score_zscore=f"least(abs(amount_zscore) / {ZSCORE_SCALE}, 1D)",
        flag_zscore=flag(f"abs(amount_zscore) > {threshold + _ROUNDING_TOLERANCE}D"),
    )


def detect_by_zscore(
    transactions: DataFrame,
    *extra_columns: str,
    threshold: float = Settings.zscore_threshold,
) -> DataFrame:
    """Return deduplicated transactions with their account, amount, ``extra_columns``, z-score, score and flag."""
    deduplicated_df = derive(
        deduplicate_transactions(
            transactions, "account_id", "amount_gbp", *extra_columns
        ),
        **{PENCE_COLUMN: pence()},
    )
    account_slices = SlicedFrame.of(
        deduplicated_df,
        SliceBoundaries.measure(transactions, ACCOUNT_KEY, ["transaction_id"]),
    )
    return with_zscore_prediction(
        with_account_zscore(account_slices).result(), threshold
    )


def zscore_results(transactions: DataFrame, *extra_columns: str) -> DataFrame:
    """Return z-score predictions in the schema used by evaluation and reports.

    Adds ``score`` (to six decimals), ``is_anomaly`` and, if ``device_id`` is in ``extra_columns``, ``risk_level``.
    """
    predictions_df = derive(
        detect_by_zscore(transactions, *extra_columns),
        score=f"rint(score_zscore * {SCORE_STEPS}) / {SCORE_STEPS}",
        is_anomaly="flag_zscore",
    )
    if "device_id" not in extra_columns:
        return predictions_df
    risk_level_expr = risk_level(
        "score", DEFAULT_RULES["flag_over_10k"], DEFAULT_RULES["flag_unknown_device"]
    )
    return derive(predictions_df, risk_level=risk_level_expr)
