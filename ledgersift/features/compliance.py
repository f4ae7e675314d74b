"""The twelve rule-based compliance checks."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict

from pyspark.sql import DataFrame

from ledgersift.config import ComplianceLimits
from ledgersift.features.device import with_device_flags
from ledgersift.features.groups import with_feature_groups
from ledgersift.features.network import with_account_profile, with_merchant_frequency
from ledgersift.features.velocity import amounts_spent, transaction_counts
from ledgersift.functions.clock import is_night
from ledgersift.functions.columns import derive, flag
from ledgersift.functions.money import is_multiple_of
from ledgersift.functions.risk import HOME_COUNTRY, UNKNOWN_DEVICE
from ledgersift.operators.timeline import build_account_timeline

NOTABLE_AMOUNT = 1_000


def compliance_rules(limits: Mapping[str, float | str]) -> dict[str, str]:
    """Return each flag's SQL predicate. ``limits`` maps ``ComplianceLimits`` fields to numbers or column names."""
    is_foreign_ip = f"ip_country IS DISTINCT FROM '{HOME_COUNTRY}'"
    return {
        "flag_over_10k": f"amount_gbp >= {limits['large_transaction_threshold']}",
        "flag_over_1k": f"amount_gbp >= {NOTABLE_AMOUNT}",
        "flag_round_amount": is_multiple_of(
            "amount_gbp", limits["round_amount_threshold"]
        ),
        "flag_foreign_tx": "is_foreign",
        "flag_night_tx": is_night(),
        "flag_high_vel_1h": f"vel_1h >= {limits['velocity_1h_threshold']}",
        "flag_high_vel_24h": f"vel_24h >= {limits['velocity_24h_threshold']}",
        "flag_high_amt_1h": f"amt_vel_1h >= {limits['amount_velocity_1h_threshold']}",
        "flag_unknown_device": f"device_id = '{UNKNOWN_DEVICE}'",
        "flag_new_merchant": "is_new_merchant = 1",
        "flag_foreign_ip": is_foreign_ip,
        "flag_ip_device_mismatch": f"{is_foreign_ip} AND is_known_device = 1",
    }


DEFAULT_RULES = compliance_rules(asdict(ComplianceLimits()))
COMPLIANCE_FLAGS = tuple(DEFAULT_RULES)


def with_compliance_flags(
    df: DataFrame, limits: ComplianceLimits = ComplianceLimits()
) -> DataFrame:
    """Add the twelve flags and their sum, ``compliance_score``. Requires velocity, merchant and device features."""
    flagged = derive(
        df,
        **{name: flag(rule) for name, rule in compliance_rules(asdict(limits)).items()},
    )
    return derive(flagged, compliance_score=" + ".join(COMPLIANCE_FLAGS))


def check_compliance(
    transactions: DataFrame, limits: ComplianceLimits = ComplianceLimits()
) -> DataFrame:
    """Return compliance flags for raw transactions, computing only the features that the rules need."""
    timeline = build_account_timeline(
        transactions, "is_foreign", "merchant", "device_id", "ip_country"
    )
    timeline = with_merchant_frequency(
        with_feature_groups(timeline, transaction_counts(1, 24), amounts_spent(1))
    )
    features = with_device_flags(with_account_profile(timeline)).result()
    return with_compliance_flags(features, limits).select(
        "transaction_id", *COMPLIANCE_FLAGS, "compliance_score"
    )
