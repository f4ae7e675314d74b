"""Five of the six fraud pattern rules; round trips are in a separate module. The rules never read labels."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ledgersift.features.groups import FeatureGroup, with_feature_groups
from ledgersift.functions.clock import DAY, HOUR
from ledgersift.functions.columns import derive
from ledgersift.functions.money import ordinary_pence, pence, pence_to_pounds
from ledgersift.functions.risk import HOME_COUNTRY, UNKNOWN_DEVICE
from ledgersift.operators.timeline import (
    PENCE_COLUMN,
    CumulativeAggregate,
    LaggedSum,
    build_account_timeline,
)
from ledgersift.sources.tables import deduplicate_transactions

# Card testing thresholds: minimum payment count and maximum GBP amount per payment.
MIN_BURST_PAYMENTS = 15
IS_SMALL_PAYMENT = "amount_gbp <= 5"

# Unlike the compliance flag, the rules also match the unknown-device code when it has a suffix.
_ANY_UNKNOWN_DEVICE = f"startswith(device_id, '{UNKNOWN_DEVICE}')"


@dataclass(frozen=True)
class Rule:
    """A fraud rule, defined by features derived from account history and a condition on those features.

    Transactions outside ``scope`` neither match nor affect a match, so the filter can be pushed down to the scan.
    """

    condition: str
    figures: FeatureGroup
    reports: Sequence[str]
    reads: Sequence[str] = ()
    scope: str = "account_id IS NOT NULL"

    @property
    def is_hit(self) -> str:
        return f"({self.scope}) AND ({self.condition})"

    def hits(self, transactions: DataFrame) -> DataFrame:
        """Return one row per matching transaction with its ID, account, timestamp and the ``reports`` columns."""
        in_scope_df = transactions.where(self.scope)
        if self.figures.measures:
            features_df = with_feature_groups(
                build_account_timeline(in_scope_df, *self.reads), self.figures
            ).rows
        else:
            features_df = derive(
                deduplicate_transactions(
                    in_scope_df, "account_id", "txn_ts", "amount_gbp", *self.reads
                ),
                **self.figures.steps[0],
            )
        return features_df.where(self.condition).select(
            "transaction_id", "account_id", "txn_ts", *self.reports
        )


def _trailing_window_features(
    prefix: str, condition: str, window_seconds: int
) -> FeatureGroup:
    """Build ``<prefix>_count`` and ``<prefix>_gbp`` for matching rows in a trailing window, both bounds inclusive."""
    value_exprs = {
        "count": f"IF({condition}, 1, 0)",
        "pence": f"IF({condition}, {ordinary_pence()}, 0)",
    }
    offsets = {"end": -1, "start": window_seconds}
    return FeatureGroup(
        measures={
            f"_{prefix}_{metric}_{bound}": LaggedSum(
                value_exprs[metric], offsets[bound]
            )
            for metric in value_exprs
            for bound in offsets
        },
        steps=[
            {
                f"{prefix}_count": f"_{prefix}_count_end - _{prefix}_count_start",
                f"{prefix}_gbp": pence_to_pounds(
                    f"_{prefix}_pence_end - _{prefix}_pence_start"
                ),
            }
        ],
    )


# A payment of at least twice the account's previous maximum, given five or more prior payments.
LARGE_AMOUNT = Rule(
    condition=f"prior_count >= 5 AND {PENCE_COLUMN} >= 2 * {pence('prior_max')}",
    figures=FeatureGroup(
        {
            "prior_count": CumulativeAggregate("1"),
            "prior_max": CumulativeAggregate("amount_gbp", "max"),
        },
        steps=[],
    ),
    reports=["amount_gbp", "prior_count", "prior_max"],
)

# Any transaction on an account with a burst of small payments in the trailing hour.
VELOCITY_BURST = Rule(
    condition=f"small_count >= {MIN_BURST_PAYMENTS}",
    figures=_trailing_window_features("small", IS_SMALL_PAYMENT, HOUR),
    reports=["amount_gbp", "small_count", "small_gbp"],
)

# A large foreign payment, measured in its original currency, from 01:00 (inclusive) to 05:00 (exclusive).
NIGHT_FOREIGN = Rule(
    scope="is_foreign AND amount BETWEEN 1000 AND 8000",
    condition="hour(txn_ts) BETWEEN 1 AND 4",
    figures=FeatureGroup(
        {}, steps=[{"unknown_device": f"coalesce({_ANY_UNKNOWN_DEVICE}, false)"}]
    ),
    reads=["is_foreign", "amount", "currency", "device_id"],
    reports=["amount", "currency", "amount_gbp", "unknown_device"],
)

# At least three payments just under the reporting limit within six days.
_UNDER_REPORTING_LIMIT = "amount_gbp BETWEEN 9000 AND 9999"
STRUCTURING = Rule(
    scope=f"account_id IS NOT NULL AND {_UNDER_REPORTING_LIMIT}",
    condition="band_count >= 3",
    figures=_trailing_window_features("band", _UNDER_REPORTING_LIMIT, 6 * DAY),
    reports=["amount_gbp", "band_count", "band_gbp"],
)

# A payment at or above the account's previous maximum, from an unknown device and a foreign IP address.
ACCOUNT_TAKEOVER = Rule(
    condition=f"{_ANY_UNKNOWN_DEVICE} AND ip_country IS DISTINCT FROM '{HOME_COUNTRY}' AND amount_gbp >= acct_max",
    figures=FeatureGroup(
        {"prior_max": CumulativeAggregate("amount_gbp", "max")},
        [{"acct_max": "coalesce(prior_max, amount_gbp)"}],
    ),
    reads=["device_id", "ip_country"],
    reports=["amount_gbp", "acct_max", "device_id", "ip_country"],
)

# Rules keyed by the ``anomaly_type`` they target.
RULES: Mapping[str, Rule] = {
    "large_fraud": LARGE_AMOUNT,
    "velocity_abuse": VELOCITY_BURST,
    "night_foreign": NIGHT_FOREIGN,
    "structuring": STRUCTURING,
    "account_takeover": ACCOUNT_TAKEOVER,
}
