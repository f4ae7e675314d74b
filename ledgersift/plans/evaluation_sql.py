"""DuckDB queries for the evaluation jobs."""

from ledgersift.plans.detectors_sql import SCORED, iqr_fences_sql
from ledgersift.plans.features_sql import TRANSACTIONS


def rounded_ratio(numerator: str, denominator: str, decimals: int) -> str:
    """Build SQL for a ratio of integers, rounded half-even. A zero denominator is treated as 1, so 0/0 yields 0."""
    return f"round_even(({numerator}) * {10**decimals} / greatest({denominator}, 1), 0) / {10**decimals}"


CONFUSION_METRICS = f"""
SELECT tp AS true_positives, fp AS false_positives, fn AS false_negatives, tn AS true_negatives,
       tp + fp AS total_flagged, [[tn, fp], [fn, tp]] AS confusion_matrix,
       {rounded_ratio("tp", "tp + fp", 4)} AS "precision", {rounded_ratio("tp", "tp + fn", 4)} AS recall,
       {rounded_ratio("2 * tp", "2 * tp + fp + fn", 4)} AS f1_score
FROM (
    SELECT count(*) FILTER (is_flagged AND true_label = 1) AS tp, count(*) FILTER (is_flagged AND true_label = 0) AS fp,
           count(*) FILTER (NOT is_flagged AND true_label = 1) AS fn,
           count(*) FILTER (NOT is_flagged AND true_label = 0) AS tn
    FROM ({SCORED}))
"""

ROC_PR_CURVES = f"""
WITH levels AS (
    SELECT score, count(*) FILTER (true_label = 1) AS pos, count(*) FILTER (true_label = 0) AS neg
    FROM ({SCORED}) WHERE true_label IS NOT NULL GROUP BY score)
SELECT row_number() OVER down AS point, score AS threshold,
       (sum(pos) OVER down)::BIGINT AS tp, (sum(neg) OVER down)::BIGINT AS fp,
       tp / nullif(sum(pos) OVER (), 0) AS tpr, fp / nullif(sum(neg) OVER (), 0) AS fpr, tp / (tp + fp) AS "precision"
FROM levels WINDOW down AS (ORDER BY score DESC)
UNION ALL SELECT 0, NULL, 0, 0, 0, 0, 1
"""

RANKING_METRICS = f"""
SELECT max(b.tp) AS positives, max(b.fp) AS negatives,
       round_even(positives / nullif(positives + negatives, 0), 4) AS baseline,
       round_even(sum((b.fpr - a.fpr) * (a.tpr + b.tpr) / 2), 4) AS roc_auc,
       round_even(sum((b.tpr - a.tpr) * b.precision), 4) AS avg_precision,
       round_even(sum((b.tpr - a.tpr) * (a.precision + b.precision) / 2), 4) AS pr_auc
FROM ({ROC_PR_CURVES}) AS b LEFT JOIN ({ROC_PR_CURVES}) AS a ON a.point = b.point - 1
"""

RECALL_BY_ANOMALY_TYPE = f"""
SELECT anomaly_type,
       array_to_string([upper(word[1]) || lower(word[2:])
                        FOR word IN string_split(replace(anomaly_type, '_', ' '), ' ')], ' ') AS type_label,
       count(*) AS n, count(*) FILTER (is_flagged) AS caught, {rounded_ratio("caught", "n", 3)} AS recall
FROM ({SCORED}) WHERE true_label = 1 AND anomaly_type IS NOT NULL GROUP BY anomaly_type
"""

THRESHOLD_SWEEP = f"""
WITH checks AS (
    SELECT pct::INT AS threshold_pct, round(score * 1e6) >= pct * 10000 AS hit, account_id, pence, true_label
    FROM range(5, 100, 5) AS thresholds(pct) LEFT JOIN ({SCORED}) ON true),
counts AS (
    SELECT threshold_pct, count(*) FILTER (hit) AS flagged, count(DISTINCT account_id) FILTER (hit) AS accounts_flagged,
           sum(if(hit, pence, 0)) / 100 AS flagged_gbp, count(*) FILTER (hit AND true_label = 1) AS tp,
           count(true_label) FILTER (hit) AS checked, count(*) FILTER (true_label = 1) AS positives,
           tp / greatest(checked, 1) AS "precision", tp / greatest(positives, 1) AS recall,
           2 * tp / greatest(checked + positives, 1) AS f1_score
    FROM checks GROUP BY threshold_pct)
SELECT * EXCLUDE (tp, checked, positives), row_number() OVER (ORDER BY f1_score DESC, threshold_pct DESC) = 1 AS is_best
FROM counts
"""

WALK_FORWARD_BACKTEST = f"""
WITH t AS (SELECT *, date_trunc('month', txn_ts)::DATE AS own_month FROM ({TRANSACTIONS})),
known AS (
    FROM t JOIN (SELECT DISTINCT own_month AS month_start FROM t) ON txn_ts < month_start AND booked_at < month_start),
fences AS ({iqr_fences_sql("FROM known", "account_id, month_start")}),
checks AS (
    SELECT own_month, true_label, lo, coalesce(amount_gbp NOT BETWEEN lo AND hi, false) AS hit
    FROM t LEFT JOIN fences ON fences.account_id = t.account_id AND month_start = own_month)
SELECT own_month AS month_start, (SELECT count(*) FROM fences WHERE fences.month_start = own_month) AS fitted_accounts,
       count(*) AS transactions, count(*) - count(lo) AS unscored, count(*) FILTER (hit) AS flagged,
       count(*) FILTER (hit AND true_label = 1) AS true_positives,
       count(*) FILTER (hit AND true_label = 0) AS false_positives,
       count(*) FILTER (NOT hit AND true_label = 1) AS false_negatives,
       true_positives / greatest(true_positives + false_positives, 1) AS "precision",
       true_positives / greatest(true_positives + false_negatives, 1) AS recall
FROM checks GROUP BY own_month
"""
