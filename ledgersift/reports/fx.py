"""Reconciliation of booked GBP amounts against the FX rate table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgersift.functions.clock import month_start
from ledgersift.functions.columns import derive, named
from ledgersift.functions.money import convert_currency, pence, sum_pounds
from ledgersift.operators.lookup import lookup
from ledgersift.sources.tables import deduplicate_transactions

TOLERANCE_PENCE = 1


def reconcile(transactions: DataFrame, rates: DataFrame) -> DataFrame:
    """Return mismatched and unconverted transaction counts with booked and expected totals per currency and month."""
    deduplicated_df = deduplicate_transactions(
        transactions, "currency", "txn_ts", "amount", "amount_gbp"
    )
    converted_df = derive(
        lookup(deduplicated_df, rates, ["currency"], like=transactions),
        expected=convert_currency("amount", "rate"),
    )
    is_mismatched = f"abs({pence()} - {pence('expected')}) > {TOLERANCE_PENCE}"
    return converted_df.groupBy(
        "currency", *named(month_start=month_start(), has_rate="rate IS NOT NULL")
    ).agg(
        *named(
            transactions="count(*)",
            mismatched=f"count_if({is_mismatched})",
            unconverted=f"count_if({is_mismatched} AND {pence()} = {pence('amount')})",
            booked_gbp=sum_pounds(),
            expected_gbp=sum_pounds("expected"),
        )
    )
