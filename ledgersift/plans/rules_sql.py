"""DuckDB queries for the rule and network jobs, implemented with straightforward self-joins and recursive CTEs."""

from ledgersift.plans.features_sql import (
    PRECEDING_WINDOW,
    TRANSACTIONS,
    VELOCITY_AMOUNTS,
    VELOCITY_COUNTS,
)

LARGE_AMOUNTS = f"""
SELECT transaction_id, account_id, txn_ts, amount_gbp,
       count(*) OVER {PRECEDING_WINDOW} AS prior_count, max(amount_gbp) OVER {PRECEDING_WINDOW} AS prior_max
FROM ({TRANSACTIONS})
QUALIFY prior_count >= 5 AND pence >= 2 * max(pence) OVER {PRECEDING_WINDOW}
"""

VELOCITY_BURSTS = f"""
SELECT transaction_id, account_id, txn_ts, amount_gbp,
       count(if(pence <= 500, 1, NULL)) OVER past AS small_count,
       sum(if(pence <= 500, pence, 0)) OVER past / 100 AS small_gbp
FROM ({TRANSACTIONS})
WINDOW past AS (PARTITION BY owner ORDER BY sec RANGE BETWEEN 3600 PRECEDING AND CURRENT ROW)
QUALIFY small_count >= 15
"""

ROUND_TRIPS = f"""
WITH t AS ({TRANSACTIONS})
SELECT o.transaction_id AS out_id, o.account_id, o.txn_ts AS out_ts, o.amount_gbp AS out_gbp,
       r.transaction_id AS return_id, r.txn_ts AS return_ts, r.amount_gbp AS return_gbp,
       count(*) OVER (PARTITION BY o.transaction_id) AS return_count
FROM t AS o JOIN t AS r ON r.account_id = o.account_id AND r.merchant != o.merchant
WHERE o.pence BETWEEN 50000 AND 500000 AND r.pence * 100 BETWEEN o.pence * 97 AND o.pence * 100
  AND r.txn_ts > o.txn_ts AND r.txn_ts <= o.txn_ts + INTERVAL 8 HOUR
QUALIFY row_number() OVER (PARTITION BY o.transaction_id ORDER BY r.txn_ts, r.transaction_id) = 1
"""

NIGHT_FOREIGN_PAYMENTS = f"""
SELECT transaction_id, account_id, txn_ts, amount, currency, amount_gbp,
       coalesce(device_id LIKE 'UNKNOWN-DEVICE%', false) AS unknown_device
FROM ({TRANSACTIONS})
WHERE is_foreign AND txn_ts::TIME >= TIME '01:00:00' AND txn_ts::TIME < TIME '05:00:00' AND amount BETWEEN 1000 AND 8000
"""

STRUCTURED_PAYMENTS = f"""
SELECT transaction_id, account_id, txn_ts, amount_gbp,
       count(*) OVER past AS band_count, sum(pence) OVER past / 100 AS band_gbp
FROM ({TRANSACTIONS}) WHERE pence BETWEEN 900000 AND 999900
WINDOW past AS (PARTITION BY owner ORDER BY sec RANGE BETWEEN 518400 PRECEDING AND CURRENT ROW)
QUALIFY band_count >= 3
"""

ACCOUNT_TAKEOVERS = f"""
SELECT transaction_id, account_id, txn_ts, amount_gbp,
       coalesce(max(amount_gbp) OVER {PRECEDING_WINDOW}, amount_gbp) AS acct_max, device_id, ip_country
FROM ({TRANSACTIONS}) WHERE account_id IS NOT NULL
QUALIFY device_id LIKE 'UNKNOWN-DEVICE%' AND ip_country IS DISTINCT FROM 'GB' AND amount_gbp >= acct_max
"""

RULE_HITS = f"""
SELECT transaction_id, 'large_fraud' AS typology FROM ({LARGE_AMOUNTS})
UNION SELECT transaction_id, 'velocity_abuse' FROM ({VELOCITY_BURSTS})
UNION SELECT unnest([out_id, return_id]), 'round_trip' FROM ({ROUND_TRIPS})
UNION SELECT transaction_id, 'night_foreign' FROM ({NIGHT_FOREIGN_PAYMENTS})
UNION SELECT transaction_id, 'structuring' FROM ({STRUCTURED_PAYMENTS})
UNION SELECT transaction_id, 'account_takeover' FROM ({ACCOUNT_TAKEOVERS})
"""

RULE_BACKTEST = f"""
WITH t AS ({TRANSACTIONS}),
found AS (
    SELECT *, count(*) OVER (PARTITION BY transaction_id) AS rules FROM ({RULE_HITS}) JOIN t USING (transaction_id)),
names AS (
    SELECT unnest(['large_fraud', 'velocity_abuse', 'round_trip', 'night_foreign', 'structuring', 'account_takeover'])
        AS typology),
counts AS (
    SELECT typology, count(transaction_id) AS hits, count(*) FILTER (rules = 1) AS sole_hits,
           count(true_label) AS reviewed_hits, count(*) FILTER (true_label = 1) AS true_hits,
           (SELECT count(*) FROM t WHERE t.true_label = 1 AND t.anomaly_type = typology) AS type_total,
           count(*) FILTER (true_label = 1 AND anomaly_type = typology) AS type_caught
    FROM names LEFT JOIN found USING (typology) GROUP BY typology)
SELECT *, true_hits / greatest(reviewed_hits, 1) AS "precision", type_caught / greatest(type_total, 1) AS recall
FROM counts
"""

LIMIT_BACKTEST = f"""
WITH checks AS (
    SELECT setting_name, t.account_id, true_label, amount_gbp >= large_transaction_threshold AS is_large,
           pence > 0 AND pence % (round_amount_threshold::BIGINT * 100) = 0 AS is_round,
           vel_1h >= velocity_1h_threshold AS busy_hour, vel_24h >= velocity_24h_threshold AS busy_day,
           amt_vel_1h >= amount_velocity_1h_threshold AS costly_hour,
           is_large OR is_round OR busy_hour OR busy_day OR costly_hour AS is_alert
    FROM rule_settings, ({TRANSACTIONS}) AS t
    JOIN ({VELOCITY_COUNTS}) USING (transaction_id) JOIN ({VELOCITY_AMOUNTS}) USING (transaction_id))
SELECT setting_name, count(*) FILTER (is_large) AS large_hits, count(*) FILTER (is_round) AS round_hits,
       count(*) FILTER (busy_hour) AS vel_1h_hits, count(*) FILTER (busy_day) AS vel_24h_hits,
       count(*) FILTER (costly_hour) AS amt_1h_hits, count(*) FILTER (is_alert) AS alerts,
       count(DISTINCT account_id) FILTER (is_alert) AS alert_accounts,
       count(*) FILTER (is_alert AND true_label = 1) AS true_alerts
FROM rule_settings LEFT JOIN checks USING (setting_name) GROUP BY setting_name
"""

ALERT_CASES = f"""
WITH hits AS (
    SELECT *, if(txn_ts <= lag(txn_ts) OVER in_order + INTERVAL 24 HOUR, 0, 1) AS opens
    FROM (SELECT transaction_id, list(typology) AS rules FROM ({RULE_HITS}) GROUP BY ALL)
    JOIN ({TRANSACTIONS}) USING (transaction_id) WHERE account_id IS NOT NULL
    WINDOW in_order AS (PARTITION BY account_id ORDER BY txn_ts, transaction_id))
SELECT account_id, case_no, min(txn_ts) AS first_ts, max(txn_ts) AS last_ts, count(*) AS alerts,
       sum(pence) / 100 AS total_gbp, list_sort(list_distinct(flatten(list(rules)))) AS typologies
FROM (SELECT *, (sum(opens) OVER (PARTITION BY account_id ORDER BY txn_ts, transaction_id))::INT AS case_no FROM hits)
GROUP BY account_id, case_no
"""

DEVICE_RINGS = f"""
WITH RECURSIVE t AS ({TRANSACTIONS}),
uses AS (SELECT DISTINCT account_id, device_id FROM t WHERE account_id IS NOT NULL AND device_id LIKE 'DEV-%'),
links AS (
    SELECT a.account_id, b.account_id AS other, device_id
    FROM uses AS a JOIN uses AS b USING (device_id) WHERE a.account_id != b.account_id),
reached AS (
    SELECT account_id, other FROM links
    UNION SELECT reached.account_id, links.other FROM reached JOIN links ON links.account_id = reached.other),
members AS (SELECT account_id, min(other) AS ring_id FROM reached GROUP BY ALL),
devices AS (
    SELECT ring_id, count(DISTINCT device_id) AS shared_devices
    FROM members JOIN links USING (account_id) GROUP BY ALL),
sizes AS (
    SELECT ring_id, count(DISTINCT account_id) AS ring_accounts, count(*) FILTER (true_label = 1) AS ring_anomalies
    FROM members JOIN t USING (account_id) GROUP BY ALL)
SELECT account_id, ring_id, ring_accounts, shared_devices, ring_anomalies
FROM members JOIN devices USING (ring_id) JOIN sizes USING (ring_id)
"""

NETWORK_RISK = f"""
WITH RECURSIVE t AS (FROM ({TRANSACTIONS}) WHERE account_id IS NOT NULL AND merchant IS NOT NULL),
ends AS (
    SELECT 'account' AS node_type, account_id AS node, 'merchant' AS other_type, merchant AS other, true_label FROM t
    UNION ALL SELECT 'merchant', merchant, 'account', account_id, true_label FROM t),
steps AS (
    SELECT DISTINCT 0 AS step, node_type, node, 0::BIGINT AS transactions, 0::DOUBLE AS base_risk, 0::DOUBLE AS risk
    FROM ends
    UNION ALL
    SELECT step + 1, ends.node_type, ends.node, count(*), avg(if(true_label = 1, 1, 0)),
           avg(if(true_label = 1, 1, 0)) / 2 + avg(risk) / 2
    FROM ends JOIN steps ON steps.node_type = other_type AND steps.node = other
    WHERE step < 45 GROUP BY step, ends.node_type, ends.node)
SELECT * EXCLUDE step FROM steps WHERE step = 45
"""
