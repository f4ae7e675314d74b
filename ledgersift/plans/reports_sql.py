"""DuckDB queries for the reporting and profiling jobs."""

from ledgersift.plans.detectors_sql import SCORED
from ledgersift.plans.evaluation_sql import rounded_ratio
from ledgersift.plans.features_sql import TRANSACTIONS

RUN_SUMMARY = f"""
SELECT count(*) AS total_transactions, count(*) FILTER (is_flagged) AS anomalies_flagged,
       {rounded_ratio("100 * anomalies_flagged", "total_transactions", 2)} AS anomaly_rate_pct,
       count(*) FILTER (risk_level = 'Critical') AS critical_alerts,
       count(*) FILTER (risk_level = 'High') AS high_alerts,
       count(*) FILTER (risk_level = 'Medium') AS medium_alerts, critical_alerts + high_alerts AS critical_and_high,
       coalesce(sum(pence) FILTER (is_flagged), 0) / 100 AS total_flagged_gbp,
       count(DISTINCT account_id) FILTER (is_flagged) AS accounts_flagged
FROM ({SCORED})
"""

TOP_FLAGGED_ACCOUNTS = f"""
SELECT (row_number() OVER (ORDER BY count(*) DESC, account_id))::INT AS rank, account_id, count(*) AS alerts,
       sum(pence) / 100 AS total_gbp, max(score) AS max_score
FROM ({SCORED}) WHERE is_flagged GROUP BY account_id QUALIFY rank <= 10
"""

TOP_ALERTS = f"""
SELECT (row_number() OVER (ORDER BY score DESC, round(abs(z), 10) DESC, transaction_id))::INT AS rank,
       transaction_id, account_id, txn_ts, merchant, amount_gbp, currency, risk_level, z, score, anomaly_type
FROM ({SCORED}) WHERE is_flagged QUALIFY rank <= 20
"""

RISK_TIER_DISTRIBUTION = f"""
SELECT *, 100 * transactions / greatest(sum(transactions) OVER (), 1) AS share_pct,
       round_even(100 * transactions / greatest(sum(flagged) OVER (), 1), 0)::BIGINT AS bar_pct
FROM (
    SELECT risk_level, count(transaction_id) AS transactions, count(*) FILTER (is_flagged) AS flagged
    FROM (SELECT unnest(['Critical', 'High', 'Medium', 'Low']) AS risk_level)
    LEFT JOIN ({SCORED}) USING (risk_level) GROUP BY risk_level)
"""

DAILY_TIMELINE = f"""
WITH days AS (
    SELECT *, 100 * anomalies / total AS rate_pct, (row_number() OVER (ORDER BY txn_date) - 1)::INT AS day_index
    FROM (
        SELECT txn_ts::DATE AS txn_date, count(*) AS total, count(*) FILTER (is_flagged) AS anomalies
        FROM ({SCORED}) GROUP BY ALL)),
overall AS (
    SELECT avg(rate_pct) AS mean_rate_pct, max(day_index) AS last_index, max(anomalies) AS most,
           nullif(most - min(anomalies), 0) AS spread
    FROM days)
SELECT txn_date, total, anomalies, rate_pct, mean_rate_pct, day_index, day_index % 14 = 0 AS is_tick,
       if(spread > 0, 80 * day_index / last_index, NULL) AS spark_x, 24 * (most - anomalies) / spread AS spark_y
FROM days, overall
"""

ACCOUNT_RISK_LANDSCAPE = f"""
SELECT *, row_number() OVER (ORDER BY anomaly_count DESC, account_id) <= 8 AS is_top
FROM (
    SELECT account_id, count(*) AS total_txns, count(*) FILTER (is_flagged) AS anomaly_count,
           anomaly_count / total_txns AS anomaly_rate, max(score) AS max_score, sum(pence) / 100 AS total_gbp,
           0.4 * sqrt(total_gbp) + 20 AS bubble_size
    FROM ({SCORED}) WHERE account_id IS NOT NULL GROUP BY account_id)
"""

ALERT_HEATMAP = f"""
SELECT d::INT AS day_of_week, dayname(DATE '2024-01-01' + d::INT) AS day_name,
       {", ".join(f"count(*) FILTER (is_flagged AND hour(txn_ts) = {hour}) AS h{hour:02d}" for hour in range(24))}
FROM range(7) AS days(d) LEFT JOIN ({SCORED}) ON isodow(txn_ts) - 1 = d GROUP BY d
"""


def _histogram_sql(
    source_sql: str, scaled_int_expr: str, scale: int, num_bins: int
) -> str:
    return f"""
    WITH labelled AS (SELECT true_label, {scaled_int_expr} AS v FROM ({source_sql}) WHERE true_label IS NOT NULL),
    ranges AS (
        SELECT true_label, count(*) AS n, if(min(v) = max(v), min(v) - {scale // 2}, min(v)) AS low,
               if(min(v) = max(v), {scale}, max(v) - min(v)) AS span, unnest(range({num_bins}))::INT AS bin
        FROM labelled GROUP BY true_label)
    SELECT true_label, bin, (low + span * bin / {num_bins}) / {scale} AS bin_low,
           (low + span * (bin + 1) / {num_bins}) / {scale} AS bin_high,
           count(*) FILTER (least((v - low) * {num_bins} // span, {num_bins - 1}) = bin) AS transactions,
           transactions / (n * span / {num_bins * scale}) AS density
    FROM ranges JOIN labelled USING (true_label) GROUP BY true_label, bin, low, span, n
    """


SCORE_HISTOGRAM = f"""
SELECT *, (SELECT median(score) FROM ({SCORED})) AS median_score
FROM ({_histogram_sql(SCORED, "round(score * 1e6)::BIGINT", 1_000_000, 50)})
"""

AMOUNT_HISTOGRAM = (
    f"SELECT * EXCLUDE density FROM ({_histogram_sql(TRANSACTIONS, 'pence', 100, 60)})"
)

SCORE_BOX_BY_TIER = f"""
WITH scores AS (SELECT risk_level, round(score * 1e6) AS v FROM ({SCORED})),
boxes AS (
    SELECT risk_level, quantile_cont(v, 0.25) AS a, median(v) AS m, quantile_cont(v, 0.75) AS b,
           a - 1.5 * (b - a) AS lo, b + 1.5 * (b - a) AS hi
    FROM scores GROUP BY risk_level)
SELECT risk_level, count(*) AS transactions, a / 1e6 AS q1, m / 1e6 AS median, b / 1e6 AS q3,
       least(min(v) FILTER (v >= lo), a) / 1e6 AS whisker_low,
       greatest(max(v) FILTER (v <= hi), b) / 1e6 AS whisker_high,
       count(*) FILTER (v < lo OR v > hi) AS outliers
FROM scores JOIN boxes USING (risk_level) GROUP BY risk_level, a, m, b
"""

DATASET_OVERVIEW = f"""
SELECT (SELECT count(*) FROM bank_transactions) AS input_rows, count(*) AS transactions,
       count(DISTINCT account_id) AS accounts, count(*) - count(account_id) AS without_account,
       min(txn_ts) AS first_ts, max(txn_ts) AS last_ts, count(true_label) AS labelled,
       count(*) FILTER (true_label = 1) AS true_anomalies,
       if(labelled > 0, {rounded_ratio("100 * true_anomalies", "labelled", 1)}, NULL) AS anomaly_pct
FROM ({TRANSACTIONS})
"""

TOP_VALUE_COUNTS = f"""
WITH t AS ({TRANSACTIONS}),
listed(dimension, value, transactions) AS (
    (SELECT 'category', category, count(*) FROM t WHERE category IS NOT NULL GROUP BY 2 ORDER BY 3 DESC, 2 LIMIT 10)
    UNION ALL
    (SELECT 'currency', currency, count(*) FROM t GROUP BY 2 ORDER BY 3 DESC, 2 LIMIT 8)
    UNION ALL
    SELECT 'anomaly_type', anomaly_type, count(*) FROM t WHERE true_label = 1 AND anomaly_type IS NOT NULL GROUP BY 2)
SELECT dimension, (row_number() OVER (PARTITION BY dimension ORDER BY transactions DESC, value))::INT AS rank, value,
       transactions, 100 * transactions / sum(transactions) OVER (PARTITION BY dimension) AS share_pct
FROM listed
"""

HOURLY_LABEL_COUNTS = f"""
SELECT hour(txn_ts)::INT AS hour, true_label, count(*) AS transactions
FROM ({TRANSACTIONS}) WHERE true_label IS NOT NULL GROUP BY ALL
"""
