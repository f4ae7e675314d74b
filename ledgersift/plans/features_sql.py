"""DuckDB queries for the feature jobs, using simple windows partitioned by account."""

# Deduplicated transactions. ``owner`` is the partition key: the account ID, or the transaction ID if that is null.
TRANSACTIONS = """
SELECT *, round(amount_gbp * 100)::BIGINT AS pence, floor(epoch_us(txn_ts) / 1e6)::BIGINT AS sec,
       coalesce('account ' || account_id, 'alone ' || transaction_id) AS owner
FROM (SELECT DISTINCT * FROM bank_transactions)
"""

ACCOUNT_WINDOW = "PARTITION BY owner ORDER BY txn_ts, transaction_id"
PRECEDING_WINDOW = (
    f"({ACCOUNT_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
)

TEMPORAL_FEATURES = f"""
SELECT transaction_id, txn_ts::DATE AS txn_date, sec AS ts_unix, h::INT AS hour, d::INT AS day_of_week,
       dayname(txn_ts) AS day_name, month(txn_ts)::INT AS month, day(txn_ts)::INT AS day_of_month,
       (d >= 5)::INT AS is_weekend, (h <= 5 OR h = 23)::INT AS is_night, (h BETWEEN 6 AND 9)::INT AS is_morning,
       sin(2 * pi() * h / 24) AS hour_sin, cos(2 * pi() * h / 24) AS hour_cos,
       sin(2 * pi() * d / 7) AS dow_sin, cos(2 * pi() * d / 7) AS dow_cos
FROM (SELECT *, hour(txn_ts) AS h, isodow(txn_ts) - 1 AS d FROM ({TRANSACTIONS}))
"""

ACCOUNT_HISTORY_FEATURES = f"""
SELECT transaction_id, account_id, acct_mean, acct_std, acct_max,
       least(greatest(amount_gbp - acct_mean, -100000), 100000) AS amount_vs_mean,
       least(amount_gbp / if(acct_mean = 0, 1, acct_mean), 50) AS amount_mean_ratio
FROM (
    SELECT *, coalesce(avg(pence) OVER {PRECEDING_WINDOW} / 100, amount_gbp) AS acct_mean,
           coalesce(stddev_samp(pence) OVER {PRECEDING_WINDOW} / 100, 1) AS acct_std,
           coalesce(max(amount_gbp) OVER {PRECEDING_WINDOW}, amount_gbp) AS acct_max
    FROM ({TRANSACTIONS}))
"""

ACCOUNT_RUNNING_MEDIAN = f"""
SELECT transaction_id, account_id, middle / 100 AS acct_median, (pence - middle) / 100 AS amount_vs_median
FROM (SELECT *, coalesce(median(pence::DOUBLE) OVER {PRECEDING_WINDOW}, pence) AS middle FROM ({TRANSACTIONS}))
"""

RECENT_AMOUNT_FEATURES = f"""
SELECT transaction_id, account_id, rolling_7d_mean, rolling_7d_std,
       least(amount_gbp / if(rolling_7d_mean = 0, 1, rolling_7d_mean), 50) AS rolling_7d_ratio
FROM (
    SELECT *, coalesce(avg(pence) OVER seven / 100, amount_gbp) AS rolling_7d_mean,
           coalesce(stddev_samp(pence) OVER seven / 100, 1) AS rolling_7d_std
    FROM ({TRANSACTIONS}) WINDOW seven AS ({ACCOUNT_WINDOW} ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))
"""

ROLLING_WEEK_FEATURES = f"""
SELECT transaction_id, account_id, week_count, week_mean, week_std,
       least(amount_gbp / if(week_mean = 0, 1, week_mean), 50) AS week_ratio
FROM (
    SELECT *, count(*) OVER past AS week_count, coalesce(avg(pence) OVER past / 100, amount_gbp) AS week_mean,
           coalesce(stddev_samp(pence) OVER past / 100, 1) AS week_std
    FROM ({TRANSACTIONS})
    WINDOW past AS (PARTITION BY owner ORDER BY sec RANGE BETWEEN 604800 PRECEDING AND 1 PRECEDING))
"""

CATEGORY_AMOUNT_ZSCORE = f"""
WITH t AS ({TRANSACTIONS}),
groups AS (SELECT category, avg(pence) AS mean, stddev_pop(pence) AS std FROM t GROUP BY category)
SELECT transaction_id, category, mean / 100 AS category_mean, std / 100 AS category_std,
       if(std > 0, (pence - mean) / std, 0) AS cat_amount_zscore
FROM t LEFT JOIN groups USING (category)
"""

_VELOCITY_COUNT_EXPRS = ", ".join(
    f"if(account_id IS NULL, 1, count(*) OVER (PARTITION BY owner ORDER BY sec"
    f" RANGE BETWEEN {hours * 3600} PRECEDING AND 1 PRECEDING)) AS vel_{hours}h"
    for hours in (1, 6, 24, 72)
)
VELOCITY_COUNTS = f"""
SELECT transaction_id, account_id, {_VELOCITY_COUNT_EXPRS},
       if(account_id IS NULL, NULL,
          row_number() OVER (PARTITION BY owner, txn_ts::DATE ORDER BY txn_ts, transaction_id)) AS daily_tx_rank
FROM ({TRANSACTIONS})
"""

VELOCITY_AMOUNTS = f"""
WITH t AS ({TRANSACTIONS})
SELECT t.transaction_id, t.account_id,
       sum(if(u.transaction_id != t.transaction_id AND u.sec >= t.sec - 3600, u.pence, 0)) / 100 AS amt_vel_1h,
       sum(if(u.transaction_id != t.transaction_id, u.pence, 0)) / 100 AS amt_vel_24h
FROM t JOIN t AS u ON u.owner = t.owner AND u.sec BETWEEN t.sec - 86400 AND t.sec
WHERE u.txn_ts < t.txn_ts OR (u.txn_ts = t.txn_ts AND u.transaction_id <= t.transaction_id)
GROUP BY ALL
"""

NETWORK_FEATURES = f"""
WITH t AS ({TRANSACTIONS}),
spread AS (
    SELECT account_id, count(DISTINCT merchant) AS acct_merchant_diversity,
           count(DISTINCT ip_country) AS acct_ip_diversity
    FROM t GROUP BY ALL),
visits AS (
    SELECT account_id, merchant, count(*) AS merchant_acct_freq,
           first(transaction_id ORDER BY txn_ts, transaction_id) AS first_id
    FROM t GROUP BY ALL)
SELECT transaction_id, account_id, acct_merchant_diversity, acct_ip_diversity, merchant_acct_freq,
       if(first_id = transaction_id, 1, 0) AS is_new_merchant
FROM t LEFT JOIN spread USING (account_id) LEFT JOIN visits USING (account_id, merchant)
"""

ACCOUNT_ENTROPY = f"""
SELECT account_id, count(*) AS transactions,
       if(count(merchant) > 0, entropy(merchant), NULL) AS merchant_entropy,
       if(count(ip_country) > 0, entropy(ip_country), NULL) AS ip_entropy,
       if(count(pair) > 0, entropy(pair), NULL) AS joint_entropy
FROM (SELECT *, md5(merchant) || ip_country AS pair FROM ({TRANSACTIONS}))
WHERE account_id IS NOT NULL GROUP BY account_id
"""

DEVICE_FEATURES = f"""
WITH t AS (SELECT *, lag(device_id) OVER ({ACCOUNT_WINDOW}) AS prev_device FROM ({TRANSACTIONS})),
uses AS (SELECT account_id, device_id, count(device_id) AS n FROM t GROUP BY ALL),
usual AS (
    SELECT account_id, coalesce(first(device_id ORDER BY n DESC, device_id), 'N/A') AS acct_primary_device
    FROM uses GROUP BY ALL)
SELECT transaction_id, account_id, acct_primary_device, if(device_id = acct_primary_device, 1, 0) AS is_known_device,
       if(device_id = 'UNKNOWN-DEVICE', 1, 0) AS is_unknown_device, prev_device,
       if(prev_device IS NOT NULL AND device_id IS DISTINCT FROM prev_device, 1, 0) AS device_switched
FROM t LEFT JOIN usual USING (account_id)
"""

COMPLIANCE_FLAGS = f"""
SELECT *, flag_over_10k + flag_over_1k + flag_round_amount + flag_foreign_tx + flag_night_tx + flag_high_vel_1h
          + flag_high_vel_24h + flag_high_amt_1h + flag_unknown_device + flag_new_merchant + flag_foreign_ip
          + flag_ip_device_mismatch AS compliance_score
FROM (
    SELECT transaction_id, if(pence >= 1000000, 1, 0) AS flag_over_10k, if(pence >= 100000, 1, 0) AS flag_over_1k,
           if(pence > 0 AND pence % 50000 = 0, 1, 0) AS flag_round_amount, if(is_foreign, 1, 0) AS flag_foreign_tx,
           if(hour(txn_ts) <= 5 OR hour(txn_ts) = 23, 1, 0) AS flag_night_tx,
           if(vel_1h >= 5, 1, 0) AS flag_high_vel_1h, if(vel_24h >= 20, 1, 0) AS flag_high_vel_24h,
           if(amt_vel_1h >= 5000, 1, 0) AS flag_high_amt_1h, is_unknown_device AS flag_unknown_device,
           is_new_merchant AS flag_new_merchant, if(ip_country = 'GB', 0, 1) AS flag_foreign_ip,
           if(ip_country = 'GB', 0, is_known_device) AS flag_ip_device_mismatch
    FROM ({TRANSACTIONS})
    JOIN ({VELOCITY_COUNTS}) USING (transaction_id) JOIN ({VELOCITY_AMOUNTS}) USING (transaction_id)
    JOIN ({NETWORK_FEATURES}) USING (transaction_id) JOIN ({DEVICE_FEATURES}) USING (transaction_id))
"""

_CATEGORICAL_COLUMNS = ("merchant", "channel", "ip_country", "category")


def _label_encoding_sql(fit_predicate: str, transform_predicate: str) -> str:
    joins = " ".join(
        f"""LEFT JOIN (
            SELECT word, row_number() OVER (ORDER BY word) - 1 AS code
            FROM (SELECT DISTINCT coalesce({column}, 'None') AS word FROM bank_transactions WHERE {fit_predicate})
        ) AS {column}_codes ON {column}_codes.word = coalesce({column}, 'None')"""
        for column in _CATEGORICAL_COLUMNS
    )
    encoded_exprs = ", ".join(
        f"coalesce({column}_codes.code, -1) AS {column}_enc"
        for column in _CATEGORICAL_COLUMNS
    )
    return f"SELECT transaction_id, {encoded_exprs} FROM ({TRANSACTIONS}) {joins} WHERE {transform_predicate}"


CATEGORICAL_CODES = _label_encoding_sql("true", "true")

FITTED_CODE_LOOKUP = f"""
SELECT *, {" + ".join(f"if({column}_enc = -1, 1, 0)" for column in _CATEGORICAL_COLUMNS)} AS unseen_values
FROM ({_label_encoding_sql("txn_ts < DATE '2024-04-01'", "txn_ts >= DATE '2024-04-01'")})
"""

# Transactions with ``z``, the amount's z-score within its account.
ACCOUNT_ZSCORES = f"""
SELECT *, if(stddev_pop(pence) OVER own > 0, (pence - avg(pence) OVER own) / stddev_pop(pence) OVER own, 0) AS z
FROM ({TRANSACTIONS}) WINDOW own AS (PARTITION BY owner)
"""

FEATURES_WITH_NULLS = f"""
SELECT transaction_id, hour_sin, hour_cos, dow_sin, dow_cos, is_weekend, is_night, is_morning, month,
       amount_gbp, z AS amount_zscore, amount_vs_mean, amount_mean_ratio, rolling_7d_ratio, rolling_7d_std,
       cat_amount_zscore, vel_1h, vel_6h, vel_24h, vel_72h, amt_vel_1h, amt_vel_24h, daily_tx_rank,
       acct_merchant_diversity, acct_ip_diversity, merchant_acct_freq, is_new_merchant,
       merchant_enc, channel_enc, ip_country_enc, category_enc,
       is_known_device, is_unknown_device, device_switched, compliance_score
FROM ({ACCOUNT_ZSCORES})
JOIN ({TEMPORAL_FEATURES}) USING (transaction_id) JOIN ({ACCOUNT_HISTORY_FEATURES}) USING (transaction_id)
JOIN ({RECENT_AMOUNT_FEATURES}) USING (transaction_id) JOIN ({CATEGORY_AMOUNT_ZSCORE}) USING (transaction_id)
JOIN ({VELOCITY_COUNTS}) USING (transaction_id) JOIN ({VELOCITY_AMOUNTS}) USING (transaction_id)
JOIN ({NETWORK_FEATURES}) USING (transaction_id) JOIN ({CATEGORICAL_CODES}) USING (transaction_id)
JOIN ({DEVICE_FEATURES}) USING (transaction_id) JOIN ({COMPLIANCE_FLAGS}) USING (transaction_id)
"""

FEATURE_TABLE = f"""
SELECT * REPLACE (
    coalesce(daily_tx_rank, 0) AS daily_tx_rank, coalesce(acct_merchant_diversity, 0) AS acct_merchant_diversity,
    coalesce(acct_ip_diversity, 0) AS acct_ip_diversity, coalesce(merchant_acct_freq, 0) AS merchant_acct_freq)
FROM ({FEATURES_WITH_NULLS})
"""

FEATURE_STATISTICS = f"""
SELECT feature, count(v) AS value_count, round_even(avg(v), 3) AS mean, round_even(stddev_samp(v), 3) AS std,
       round_even(min(v), 3) AS min, round_even(max(v), 3) AS max
FROM (SELECT COLUMNS(* EXCLUDE transaction_id)::DOUBLE FROM ({FEATURES_WITH_NULLS}))
     UNPIVOT INCLUDE NULLS (v FOR feature IN (COLUMNS(*)))
GROUP BY feature
"""

REFRESHED_FEATURES = f"""
SELECT transaction_id, loads.account_id, acct_mean, acct_max, vel_24h, amt_vel_24h, is_new_merchant, device_switched,
       load_action
FROM (
    SELECT *, CASE WHEN booked_at >= DATE '2024-04-01' THEN 'inserted'
                   WHEN max(booked_at) OVER {PRECEDING_WINDOW} >= DATE '2024-04-01' THEN 'refreshed'
                   ELSE 'kept' END AS load_action
    FROM ({TRANSACTIONS})) AS loads
JOIN ({ACCOUNT_HISTORY_FEATURES}) USING (transaction_id)
JOIN ({VELOCITY_COUNTS}) USING (transaction_id) JOIN ({VELOCITY_AMOUNTS}) USING (transaction_id)
JOIN ({NETWORK_FEATURES}) USING (transaction_id) JOIN ({DEVICE_FEATURES}) USING (transaction_id)
"""
