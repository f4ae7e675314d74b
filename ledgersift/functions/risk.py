"""Map scores and flags to the risk levels and alert reasons shown to investigators."""

from collections.abc import Collection, Mapping

from ledgersift.functions.columns import double

UNKNOWN_DEVICE = "UNKNOWN-DEVICE"
HOME_COUNTRY = "GB"

RISK_LEVELS = ("Critical", "High", "Medium", "Low")

# Inclusive upper score bound for each risk level below Critical.
RISK_UPPER_BOUNDS = {"Low": 0.30, "Medium": 0.45, "High": 0.65}

# Alert text for each flag, in display order.
ALERT_REASONS = {
    "flag_zscore": "High z-score",
    "flag_iqr": "IQR outlier",
    "flag_iso_forest": "Isolation Forest",
    "flag_autoencoder": "Reconstruction error",
    "flag_lof": "LOF outlier",
    "flag_over_10k": "Amount ≥ £10,000",
    "flag_unknown_device": "Unknown device",
    "flag_high_vel_1h": "High velocity (1h)",
    "flag_night_tx": "Night transaction",
    "flag_foreign_tx": "Foreign currency",
}
NO_REASON = "—"


def weighted_score(weights: Mapping[str, float]) -> str:
    return " + ".join(
        f"{double(weight)} * score_{name}" for name, weight in weights.items()
    )


def risk_level(
    score: str, is_large: str, is_unknown_device: str, escalate_only: bool = False
) -> str:
    """Map a score to a risk level, overridden to Critical for a large amount and to High for an unknown device.

    The device override takes precedence, so it downgrades Critical to High unless ``escalate_only`` is set.
    """
    if escalate_only:
        is_unknown_device = f"{is_unknown_device} AND NOT ({is_large}) AND {score} <= {RISK_UPPER_BOUNDS['High']}D"
    when_clauses = " ".join(
        f"WHEN {score} <= {bound}D THEN '{level}'"
        for level, bound in RISK_UPPER_BOUNDS.items()
    )
    return f"CASE WHEN {is_unknown_device} THEN 'High' WHEN {is_large} THEN 'Critical' {when_clauses} ELSE 'Critical' END"


def alert_reason(columns: Collection[str]) -> str:
    """Concatenate the alert text of every flag in ``columns`` that is set."""
    reasons = ", ".join(
        f"IF({name} = 1, '{text}', NULL)"
        for name, text in ALERT_REASONS.items()
        if name in columns
    )
    return f"coalesce(nullif(concat_ws('; ', {reasons}), ''), '{NO_REASON}')"
