"""Backtesting of alternative thresholds for the compliance rules."""

from __future__ import annotations

from dataclasses import fields
from functools import reduce
from itertools import islice

from pyspark.sql import DataFrame, Row

from ledgersift.config import ComplianceLimits
from ledgersift.features.compliance import compliance_rules
from ledgersift.features.groups import with_feature_groups
from ledgersift.features.velocity import amounts_spent, transaction_counts
from ledgersift.functions.columns import double, named
from ledgersift.operators.timeline import build_account_timeline
from ledgersift.sources.tables import create_small_dataframe

# Maximum number of candidates inlined as a literal array in each pass over the transactions.
CANDIDATES_PER_PASS = 100

_LIMIT_COLUMNS = [field.name for field in fields(ComplianceLimits)]
_ADJUSTABLE_RULES = {
    "large_hits": "flag_over_10k",
    "round_hits": "flag_round_amount",
    "vel_1h_hits": "flag_high_vel_1h",
    "vel_24h_hits": "flag_high_vel_24h",
    "amt_1h_hits": "flag_high_amt_1h",
}
_COUNT_COLUMNS = (*_ADJUSTABLE_RULES, "alerts", "alert_accounts", "true_alerts")


def backtest_limits(transactions: DataFrame, candidates: DataFrame) -> DataFrame:
    """Count hits per rule, alerts (any rule), alerted accounts and true positives for each ``setting_name``."""
    spark = transactions.sparkSession
    timeline = build_account_timeline(transactions, "true_label")
    features_df = with_feature_groups(
        timeline, transaction_counts(1, 24), amounts_spent(1)
    ).result()
    result_dfs = [
        create_small_dataframe(
            spark,
            {"setting_name": "string", **dict.fromkeys(_COUNT_COLUMNS, "bigint")},
            [],
        )
    ]
    candidate_iter = candidates.toLocalIterator()
    while batch := list(islice(candidate_iter, CANDIDATES_PER_PASS)):
        result_dfs.append(_backtest_candidates(features_df, batch))
    return reduce(DataFrame.unionByName, result_dfs)


def _backtest_candidates(features: DataFrame, candidates: list[Row]) -> DataFrame:
    rules = compliance_rules({limit: limit for limit in _LIMIT_COLUMNS})
    hit_conditions = {column: rules[name] for column, name in _ADJUSTABLE_RULES.items()}
    candidate_literals = ", ".join(
        f"struct({index} AS candidate, {', '.join(f'{double(candidate[limit])} AS {limit}' for limit in _LIMIT_COLUMNS)})"
        for index, candidate in enumerate(candidates)
    )
    count_conditions = {
        **hit_conditions,
        "alerts": "true",
        "true_alerts": "true_label = 1",
    }
    totals_df = (
        features.selectExpr("*", f"inline(array({candidate_literals}))")
        .where(" OR ".join(hit_conditions.values()))
        .groupBy("candidate", "account_id")
        .agg(
            *named(
                **{
                    column: f"count_if({condition})"
                    for column, condition in count_conditions.items()
                }
            )
        )
        .groupBy("candidate")
        .agg(
            *named(
                alert_accounts="count(account_id)",
                **{column: f"sum({column})" for column in count_conditions},
            )
        )
    )
    indexed_names = enumerate(candidate.setting_name for candidate in candidates)
    settings_df = create_small_dataframe(
        features.sparkSession,
        {"candidate": "int", "setting_name": "string"},
        indexed_names,
    )
    return (
        settings_df.join(totals_df, "candidate", "left")
        .select("setting_name", *_COUNT_COLUMNS)
        .fillna(0)
    )
