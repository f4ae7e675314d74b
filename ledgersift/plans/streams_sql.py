"""DuckDB queries for the expected output of the streaming jobs after all input has been processed."""

from ledgersift.plans.detectors_sql import FENCE_SCORE, FENCES
from ledgersift.plans.features_sql import (
    ACCOUNT_HISTORY_FEATURES,
    DEVICE_FEATURES,
    TRANSACTIONS,
    VELOCITY_AMOUNTS,
    VELOCITY_COUNTS,
)
from ledgersift.plans.loading_sql import IS_LATEST_MESSAGE, VALID_MESSAGES
from ledgersift.plans.rules_sql import ROUND_TRIPS

ON_TIME_TRANSACTIONS = f"FROM ({TRANSACTIONS}) WHERE account_id IS NOT NULL AND booked_at <= txn_ts + INTERVAL 72 HOUR"

VELOCITY_ALERTS = f"""
SELECT account_id, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS transactions,
       sum(pence) / 100 AS total_gbp, transactions >= 5 AS high_count, total_gbp >= 5000 AS high_amount
FROM (SELECT *, make_timestamp((floor(sec / 600)::BIGINT - unnest(range(6))) * 600000000) AS window_start {ON_TIME_TRANSACTIONS})
GROUP BY account_id, window_start HAVING high_count OR high_amount
"""

BACKFILLED_VELOCITY_ALERTS = f"""
SELECT account_id, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS transactions,
       count(*) FILTER (is_late) AS late_transactions, sum(pence) / 100 AS total_gbp,
       transactions >= 5 AS high_count, total_gbp >= 5000 AS high_amount,
       CASE WHEN transactions - late_transactions < 5 AND sum(if(is_late, 0, pence)) < 500000 THEN 'raised'
            WHEN late_transactions > 0 THEN 'corrected' ELSE 'kept' END AS backfill_action
FROM (
    SELECT *, make_timestamp((floor(sec / 600)::BIGINT - unnest(range(6))) * 600000000) AS window_start,
           booked_at > txn_ts + INTERVAL 72 HOUR AS is_late
    FROM ({TRANSACTIONS}) WHERE account_id IS NOT NULL)
GROUP BY account_id, window_start HAVING high_count OR high_amount
"""

ACCOUNT_PROFILES = f"""
SELECT account_id, count(*) AS transactions, avg(pence) / 100 AS mean_gbp,
       coalesce(stddev_samp(pence) / 100, 1) AS std_gbp,
       max(amount_gbp) AS max_gbp, last_ts, last(device_id ORDER BY txn_ts, transaction_id) AS last_device,
       count(*) FILTER (txn_ts >= last_ts - INTERVAL 72 HOUR) AS recent_count
FROM (SELECT *, max(txn_ts) OVER (PARTITION BY owner) AS last_ts FROM ({TRANSACTIONS}))
WHERE account_id IS NOT NULL GROUP BY account_id, last_ts
"""

ON_TIME_HISTORY_FEATURES = f"""
SELECT transaction_id, history.account_id, acct_mean, acct_max, vel_1h, vel_72h, amt_vel_1h, device_switched
FROM ({ACCOUNT_HISTORY_FEATURES}) AS history JOIN ({VELOCITY_COUNTS}) USING (transaction_id)
JOIN ({VELOCITY_AMOUNTS}) USING (transaction_id) JOIN ({DEVICE_FEATURES}) USING (transaction_id)
""".replace(TRANSACTIONS, ON_TIME_TRANSACTIONS)

BURST_EPISODES = f"""
WITH small AS (
    SELECT *, if(txn_ts <= lag(txn_ts) OVER (PARTITION BY owner ORDER BY txn_ts) + INTERVAL 10 MINUTE, 0, 1) AS opens
    {ON_TIME_TRANSACTIONS} AND pence <= 500)
SELECT account_id, min(txn_ts) AS first_ts, max(txn_ts) AS last_ts, count(*) AS payments, sum(pence) / 100 AS total_gbp
FROM (SELECT *, sum(opens) OVER (PARTITION BY owner ORDER BY txn_ts) AS episode FROM small)
GROUP BY account_id, episode HAVING payments >= 15
"""

ON_TIME_ROUND_TRIPS = f"""
SELECT out_id, account_id, out_gbp, return_id, return_gbp FROM ({ROUND_TRIPS})
""".replace(TRANSACTIONS, ON_TIME_TRANSACTIONS)

FENCE_ALERTS = f"""
SELECT message_id, transaction_id, account_id, amount_gbp, lo, hi, {FENCE_SCORE} AS score_iqr
FROM ({VALID_MESSAGES}) JOIN ({FENCES}) USING (account_id) WHERE amount_gbp NOT BETWEEN lo AND hi
"""

DAILY_COMPLIANCE = f"""
SELECT txn_ts::DATE AS txn_date, count(*) AS transactions, sum(pence) / 100 AS total_gbp,
       count(*) FILTER (pence >= 1000000) AS over_10k,
       count(*) FILTER (pence > 0 AND pence % 50000 = 0) AS round_amounts,
       count(*) FILTER (is_foreign) AS foreign_txns,
       count(*) FILTER (hour(txn_ts) <= 5 OR hour(txn_ts) = 23) AS night_txns
FROM (FROM ({VALID_MESSAGES}) QUALIFY {IS_LATEST_MESSAGE}) GROUP BY txn_date
"""
