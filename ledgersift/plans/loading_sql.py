"""DuckDB queries for the loading jobs."""

from ledgersift.plans.features_sql import TRANSACTIONS

# Multiply minor units by the FX rate scaled by 100,000, then round half-even to pence using integer arithmetic.
_PRODUCT = "(round(amount * 100)::HUGEINT * round(coalesce(rate, 1) * 100000)::HUGEINT)"
CONVERTED_PENCE = f"(({_PRODUCT} + 49999 + {_PRODUCT} // 100000 % 2) // 100000)::BIGINT"

VALID_MESSAGES = f"""
SELECT m.* REPLACE (coalesce(m.currency, 'GBP') AS currency), {CONVERTED_PENCE} AS pence, pence / 100 AS amount_gbp,
       coalesce(m.currency, 'GBP') != 'GBP' AS is_foreign
FROM (SELECT DISTINCT * FROM txn_feed) AS m LEFT JOIN fx_rates ON fx_rates.currency = m.currency
WHERE txn_ts IS NOT NULL AND account_id IS NOT NULL AND merchant IS NOT NULL AND amount > 0
"""

ENRICHED_MESSAGES = f"""
SELECT m.*, coalesce(category, 'Other') AS category, coalesce(account_type, 'unknown') AS account_type
FROM ({VALID_MESSAGES}) AS m LEFT JOIN merchants USING (merchant) LEFT JOIN accounts USING (account_id)
"""

IS_LATEST_MESSAGE = "row_number() OVER (PARTITION BY transaction_id ORDER BY received_at DESC, message_id DESC) = 1"

FEED_ENRICHMENT = f"""
SELECT message_id, transaction_id, account_id, account_type, merchant, category,
       amount, currency, amount_gbp, is_foreign
FROM ({ENRICHED_MESSAGES})
"""

MERGED_TRANSACTIONS = f"""
WITH ledger AS (SELECT DISTINCT * EXCLUDE booked_at FROM bank_transactions),
newest AS (SELECT * EXCLUDE (message_id, received_at, pence) FROM ({ENRICHED_MESSAGES}) QUALIFY {IS_LATEST_MESSAGE})
SELECT *, 'kept' AS merge_action FROM ledger ANTI JOIN newest USING (transaction_id)
UNION ALL BY NAME
SELECT newest.*, true_label, anomaly_type, if(ledger.txn_ts IS NULL, 'inserted', 'updated') AS merge_action
FROM newest LEFT JOIN ledger USING (transaction_id)
"""

FX_RECONCILIATION = f"""
SELECT currency, date_trunc('month', txn_ts)::DATE AS month_start, rate IS NOT NULL AS has_rate,
       count(*) AS transactions, count(*) FILTER (abs(pence - expected) > 1) AS mismatched,
       count(*) FILTER (abs(pence - expected) > 1 AND amount_gbp = amount) AS unconverted,
       sum(pence) / 100 AS booked_gbp, sum(expected) / 100 AS expected_gbp
FROM (SELECT *, {CONVERTED_PENCE} AS expected FROM ({TRANSACTIONS}) LEFT JOIN fx_rates USING (currency))
GROUP BY 1, 2, 3
"""

EXPORTED_TRANSACTIONS = """
SELECT nullif(transaction_id, '') AS transaction_id, txn_ts, nullif(account_id, '') AS account_id,
       nullif(account_type, '') AS account_type, nullif(merchant, '') AS merchant, nullif(category, '') AS category,
       amount, nullif(currency, '') AS currency, amount_gbp, nullif(channel, '') AS channel,
       nullif(location, '') AS location, is_foreign, nullif(device_id, '') AS device_id,
       nullif(ip_country, '') AS ip_country, true_label, nullif(anomaly_type, '') AS anomaly_type
FROM bank_transactions
"""
