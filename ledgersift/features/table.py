"""Build the full feature table and select the 34 model input features."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from ledgersift.config import ComplianceLimits
from ledgersift.features.behaviour import (
    HISTORY,
    RECENT_AMOUNTS,
    fit_category_statistics,
    with_account_zscore,
    with_category_zscore,
)
from ledgersift.features.codes import fit_dictionaries, encode_categoricals
from ledgersift.features.compliance import with_compliance_flags
from ledgersift.features.device import DEVICE_SWITCH, with_device_flags
from ledgersift.features.groups import FeatureGroup, with_feature_groups
from ledgersift.features.median import MEDIAN_FEATURES, with_running_median
from ledgersift.features.network import (
    account_profile,
    with_account_profile,
    with_merchant_frequency,
)
from ledgersift.features.temporal import with_temporal_features
from ledgersift.features.velocity import (
    AMOUNT_HOURS,
    COUNT_HOURS,
    amounts_spent,
    transaction_counts,
    with_daily_rank,
)
from ledgersift.functions.columns import (
    existing_columns,
    require_columns,
    require_non_null,
)
from ledgersift.operators.slices import SlicedFrame
from ledgersift.operators.timeline import build_timeline
from ledgersift.session import run_in_parallel
from ledgersift.sources.scratch import ZSTD_OPTIONS, materialise

INPUT_COLUMNS = (
    "transaction_id",
    "account_id",
    "txn_ts",
    "amount_gbp",
    "merchant",
    "category",
    "channel",
    "is_foreign",
    "device_id",
    "ip_country",
)

# Model inputs, in feature vector order.
MODEL_FEATURES = (
    "hour_sin",
    "hour_cos",
    "dow_sin",
    "dow_cos",
    "is_weekend",
    "is_night",
    "is_morning",
    "month",
    "amount_gbp",
    "amount_zscore",
    "amount_vs_mean",
    "amount_mean_ratio",
    "rolling_7d_ratio",
    "rolling_7d_std",
    "cat_amount_zscore",
    "vel_1h",
    "vel_6h",
    "vel_24h",
    "vel_72h",
    "amt_vel_1h",
    "amt_vel_24h",
    "daily_tx_rank",
    "acct_merchant_diversity",
    "acct_ip_diversity",
    "merchant_acct_freq",
    "is_new_merchant",
    "merchant_enc",
    "channel_enc",
    "ip_country_enc",
    "category_enc",
    "is_known_device",
    "is_unknown_device",
    "device_switched",
    "compliance_score",
)

# Null when a transaction has no account or merchant; filled with 0 in the model input.
OPTIONAL_FEATURES = (
    "daily_tx_rank",
    "acct_merchant_diversity",
    "acct_ip_diversity",
    "merchant_acct_freq",
)

# Feature groups computed over an account's transaction history.
SPENDING_GROUPS = (HISTORY, amounts_spent(*AMOUNT_HOURS))
ACTIVITY_GROUPS = (RECENT_AMOUNTS, transaction_counts(*COUNT_HOURS), DEVICE_SWITCH)


class Features(NamedTuple):
    """The feature table (one row per transaction) and its categorical encoding dictionaries."""

    rows: DataFrame
    dictionaries: DataFrame


def available_features(df: DataFrame) -> list[str]:
    """Return the model features present in ``df``, in ``MODEL_FEATURES`` order."""
    if feature_names := existing_columns(df, *MODEL_FEATURES):
        return feature_names
    raise ValueError("input has none of the model features")


def feature_vector(feature_names: Sequence[str]) -> str:
    return f"array({', '.join(f'DOUBLE({name})' for name in feature_names)})"


def account_features(
    timeline: SlicedFrame,
    limits: ComplianceLimits,
    profiles: DataFrame | None = None,
    spending_groups: Sequence[FeatureGroup] = SPENDING_GROUPS,
) -> DataFrame:
    """Compute all features that depend only on a single account's data."""
    timeline = with_account_profile(
        with_account_zscore(
            with_feature_groups(timeline, *spending_groups, *ACTIVITY_GROUPS)
        ),
        profiles,
    )
    timeline = with_merchant_frequency(with_daily_rank(with_device_flags(timeline)))
    return with_compliance_flags(with_temporal_features(timeline.result()), limits)


class FeatureInputs(NamedTuple):
    """Inputs computed before any window function: deduplicated transactions, their slices and lookup tables."""

    unique: DataFrame
    timeline: SlicedFrame
    profiles: DataFrame
    categories: DataFrame
    dictionaries: DataFrame

    @classmethod
    def of(
        cls,
        transactions: DataFrame,
        dictionaries: DataFrame | None = None,
        category_stats: DataFrame | None = None,
    ) -> FeatureInputs:
        require_columns(transactions, *INPUT_COLUMNS)
        validated_df = require_non_null(
            transactions, "transaction_id", "txn_ts", "amount_gbp"
        )
        deduped_df = materialise(validated_df.distinct(), "transactions", ZSTD_OPTIONS)
        results = run_in_parallel(
            transactions.sparkSession,
            lambda: build_timeline(deduped_df),
            lambda: materialise(account_profile(deduped_df), "profiles"),
            lambda: (
                fit_category_statistics(deduped_df)
                if category_stats is None
                else category_stats
            ),
            lambda: (
                materialise(fit_dictionaries(deduped_df), "codes")
                if dictionaries is None
                else dictionaries
            ),
        )
        return cls(deduped_df, *results)

    def features(self, limits: ComplianceLimits) -> Features:
        df = account_features(self.timeline, limits, self.profiles)
        df = encode_categoricals(
            with_category_zscore(df, self.categories, self.unique),
            self.dictionaries,
            like=self.unique,
        )
        columns = dict.fromkeys([*self.unique.columns, *df.columns])
        return Features(
            df.selectExpr(*(f"`{name}`" for name in columns)), self.dictionaries
        )


def build_features(
    transactions: DataFrame,
    dictionaries: DataFrame | None = None,
    limits: ComplianceLimits = ComplianceLimits(),
    category_stats: DataFrame | None = None,
) -> Features:
    """Deduplicate raw transactions and add the feature columns, preserving all input columns.

    The encoding ``dictionaries`` and ``category_stats`` are fitted on the transactions unless provided.
    The result is evaluated lazily, so features that are not selected are never computed.
    """
    return FeatureInputs.of(transactions, dictionaries, category_stats).features(limits)


def build_all_features(
    transactions: DataFrame,
    dictionaries: DataFrame | None = None,
    limits: ComplianceLimits = ComplianceLimits(),
) -> Features:
    """Like ``build_features``, but also append the running median features, which no model uses."""
    inputs = FeatureInputs.of(transactions.drop(*MEDIAN_FEATURES), dictionaries)
    df, dictionaries = inputs._replace(
        timeline=with_running_median(inputs.timeline)
    ).features(limits)
    base_columns = (f"`{name}`" for name in df.columns if name not in MEDIAN_FEATURES)
    return Features(df.selectExpr(*base_columns, *MEDIAN_FEATURES), dictionaries)


def model_input(features: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the transaction ID, ``extra_columns`` and the 34 model features, filling null optional features with 0."""
    columns = dict.fromkeys(["transaction_id", *extra_columns, *MODEL_FEATURES])
    return features.selectExpr(
        *(
            f"coalesce({c}, 0) AS {c}" if c in OPTIONAL_FEATURES else f"`{c}`"
            for c in columns
        )
    )
