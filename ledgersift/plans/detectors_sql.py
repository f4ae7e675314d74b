"""DuckDB reference queries for the detector jobs that can be expressed in SQL."""

from ledgersift.plans.features_sql import (
    ACCOUNT_ZSCORES,
    COMPLIANCE_FLAGS,
    FEATURE_TABLE,
    TRANSACTIONS,
)

RISK_LEVEL = """
CASE WHEN device_id = 'UNKNOWN-DEVICE' THEN 'High' WHEN amount_gbp >= 10000 THEN 'Critical'
     WHEN score <= 0.30 THEN 'Low' WHEN score <= 0.45 THEN 'Medium' WHEN score <= 0.65 THEN 'High'
     ELSE 'Critical' END
"""
FENCE_SCORE = """
CASE WHEN amount_gbp > hi THEN least((amount_gbp - hi) / (hi - lo + 1e-9), 1)
     WHEN amount_gbp < lo THEN least((lo - amount_gbp) / (hi - lo + 1e-9), 1) ELSE 0 END
"""
IS_EXTREME = "round(abs(z), 10) > 3"


def iqr_fences_sql(source_sql: str, keys: str = "account_id") -> str:
    return f"""
    SELECT {keys}, transactions, a / 100 AS q1, b / 100 AS q3,
           (a - 1.5 * (b - a)) / 100 AS lo, (b + 1.5 * (b - a)) / 100 AS hi
    FROM (
        SELECT {keys}, count(*) AS transactions,
               quantile_cont(pence::DOUBLE, 0.25) AS a, quantile_cont(pence::DOUBLE, 0.75) AS b
        FROM ({source_sql}) WHERE account_id IS NOT NULL GROUP BY ALL)
    """


ZSCORE_PREDICTIONS = f"""
SELECT transaction_id, account_id, z AS amount_zscore, least(abs(z) / 10, 1) AS score_zscore,
       if({IS_EXTREME}, 1, 0) AS flag_zscore
FROM ({ACCOUNT_ZSCORES})
"""

# Transactions with the z-score detector's score, flag and risk level.
SCORED = f"""
SELECT *, {RISK_LEVEL} AS risk_level
FROM (SELECT *, round(least(abs(z) / 10, 1), 6) AS score, {IS_EXTREME} AS is_flagged FROM ({ACCOUNT_ZSCORES}))
"""

FENCES = iqr_fences_sql(TRANSACTIONS)

FENCE_PREDICTIONS = f"""
SELECT transaction_id, account_id, amount_gbp, lo, hi, {FENCE_SCORE} AS score_iqr, if(score_iqr > 0, 1, 0) AS flag_iqr
FROM ({TRANSACTIONS})
LEFT JOIN ({iqr_fences_sql(f"FROM ({TRANSACTIONS}) WHERE txn_ts < DATE '2024-04-01'")}) USING (account_id)
WHERE txn_ts >= DATE '2024-04-01'
"""

STATISTICAL_RISK_TIERS = f"""
SELECT transaction_id, score, if(score >= 0.45, 1, 0) AS is_anomaly, {RISK_LEVEL} AS risk_level,
       coalesce(nullif(concat_ws('; ',
           if({IS_EXTREME}, 'High z-score', NULL), if(score_iqr > 0, 'IQR outlier', NULL),
           if(flag_over_10k = 1, 'Amount ≥ £10,000', NULL), if(flag_unknown_device = 1, 'Unknown device', NULL),
           if(flag_high_vel_1h = 1, 'High velocity (1h)', NULL), if(flag_night_tx = 1, 'Night transaction', NULL),
           if(flag_foreign_tx = 1, 'Foreign currency', NULL)), ''), '—') AS alert_reason
FROM (
    SELECT *, {FENCE_SCORE} AS score_iqr, (least(abs(z) / 10, 1) + score_iqr) / 2 AS score
    FROM ({ACCOUNT_ZSCORES}) LEFT JOIN ({FENCES}) USING (account_id))
JOIN ({COMPLIANCE_FLAGS}) USING (transaction_id)
"""

ROBUST_SCALING = f"""
SELECT feature, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS center, quantile_cont(v, 0.75) AS q3,
       if(q3 - q1 > 1e-9, q3 - q1, 1) AS scale
FROM (SELECT COLUMNS(* EXCLUDE transaction_id)::DOUBLE FROM ({FEATURE_TABLE})) UNPIVOT (v FOR feature IN (COLUMNS(*)))
GROUP BY feature
"""

STANDARDISED_FEATURES = f"""
WITH vectors AS (
    SELECT transaction_id, [*COLUMNS(* EXCLUDE transaction_id)]::DOUBLE[] AS vector FROM ({FEATURE_TABLE})),
cells AS (SELECT transaction_id, generate_subscripts(vector, 1) AS place, unnest(vector) AS v FROM vectors),
moments AS (SELECT place, avg(v) AS mean, stddev_pop(v) AS std FROM cells GROUP BY place)
SELECT transaction_id, list(if(std > 1e-9, (v - mean) / std, 0) ORDER BY place) AS features
FROM cells JOIN moments USING (place) GROUP BY transaction_id
"""
