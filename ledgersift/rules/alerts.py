"""Evaluate all six rules together, backtest them and group their alerts into cases."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgersift.features.groups import with_feature_groups
from ledgersift.functions.columns import derive, flag, named
from ledgersift.functions.money import ordinary_pence, oversized_pounds, pence_to_pounds
from ledgersift.functions.stats import safe_divide
from ledgersift.operators.slices import over
from ledgersift.operators.timeline import build_account_timeline
from ledgersift.rules.patterns import RULES
from ledgersift.rules.round_trip import find_round_trips
from ledgersift.session import run_in_parallel

ROUND_TRIP = "round_trip"
TYPOLOGIES = (*RULES, ROUND_TRIP)


def with_typologies(transactions: DataFrame, *extra_columns: str) -> DataFrame:
    """Return deduplicated transactions with a ``typologies`` column listing the rules that each one matches.

    Five rules share one pass over the accounts. A round trip flags its outgoing payment and the earliest return.
    """
    input_columns = [column for rule in RULES.values() for column in rule.reads]
    timeline, round_trips_df = run_in_parallel(
        transactions.sparkSession,
        lambda: build_account_timeline(transactions, *input_columns, *extra_columns),
        lambda: find_round_trips(transactions),
    )
    legs_df = round_trips_df.selectExpr(
        "explode(array(out_id, return_id)) AS transaction_id", "true AS is_leg"
    ).distinct()
    conditions = {name: rule.is_hit for name, rule in RULES.items()}
    rule_names_sql = ", ".join(
        f"IF({condition}, '{name}', NULL)" for name, condition in conditions.items()
    )
    evaluated_df = with_feature_groups(
        timeline, *(rule.figures for rule in RULES.values())
    ).rows.selectExpr(
        "transaction_id",
        "account_id",
        "txn_ts",
        "amount_gbp",
        *extra_columns,
        f"array({rule_names_sql}) AS typologies",
    )
    typologies_sql = (
        f"array_compact(array_append(typologies, IF(is_leg, '{ROUND_TRIP}', NULL)))"
    )
    return derive(
        evaluated_df.join(legs_df, "transaction_id", "left"), typologies=typologies_sql
    ).drop("is_leg")


def backtest_rules(transactions: DataFrame) -> DataFrame:
    """Compute each rule's total hits, exclusive hits, precision and recall on its target anomaly type."""

    def build_metrics_struct(name: str) -> str:
        is_hit = f"array_contains(typologies, '{name}')"
        is_target_type = f"true_label = 1 AND anomaly_type = '{name}'"
        count_conditions = {
            "hits": is_hit,
            "sole_hits": f"{is_hit} AND size(typologies) = 1",
            "reviewed_hits": f"{is_hit} AND true_label IS NOT NULL",
            "true_hits": f"{is_hit} AND true_label = 1",
            "type_total": is_target_type,
            "type_caught": f"{is_hit} AND {is_target_type}",
        }
        counts_sql = ", ".join(
            f"count_if({condition}) AS {column}"
            for column, condition in count_conditions.items()
        )
        return f"struct('{name}' AS typology, {counts_sql})"

    evaluated_df = with_typologies(transactions, "true_label", "anomaly_type")
    counts_df = evaluated_df.agg(
        *named(rules=f"array({', '.join(map(build_metrics_struct, TYPOLOGIES))})")
    ).selectExpr("inline(rules)")
    return derive(
        counts_df,
        precision=safe_divide("true_hits", "reviewed_hits"),
        recall=safe_divide("type_caught", "type_total"),
    )


def group_into_cases(transactions: DataFrame) -> DataFrame:
    """Sessionise each account's alerts into cases; a gap of more than 24 hours starts a new case.

    Alerts on the same date always share a case, so they are pre-aggregated by date. The sessionisation window
    then processes one row per day, regardless of how many alerts the account has.
    """
    account_window = over(["account_id"], ["first_ts"])
    # Encode the rules as a bitmask so that a simple aggregate can combine them per case.
    rule_bits = {
        name: 1 << position for position, name in enumerate(sorted(TYPOLOGIES))
    }
    bitmask_sql = " + ".join(
        f"IF(array_contains(typologies, '{name}'), {bit}, 0)"
        for name, bit in rule_bits.items()
    )
    rule_names_sql = ", ".join(
        f"IF(bit_or(rules) & {bit} > 0, '{name}', NULL)"
        for name, bit in rule_bits.items()
    )
    daily_df = (
        with_typologies(transactions.where("account_id IS NOT NULL"))
        .where("size(typologies) > 0")
        .groupBy("account_id", *named(txn_date="DATE(txn_ts)"))
        .agg(
            *named(first_ts="min(txn_ts)", last_ts="max(txn_ts)", alerts="count(*)"),
            *named(
                total=f"sum({ordinary_pence()})",
                huge=f"sum({oversized_pounds()})",
                rules=f"bit_or({bitmask_sql})",
            ),
        )
    )
    daily_df = derive(
        daily_df,
        continues=flag(
            f"first_ts <= lag(last_ts) {account_window} + INTERVAL 24 HOURS"
        ),
    )
    return (
        derive(daily_df, case_no=f"INT(sum(1 - continues) {account_window})")
        .groupBy("account_id", "case_no")
        .agg(
            *named(
                first_ts="min(first_ts)", last_ts="max(last_ts)", alerts="sum(alerts)"
            ),
            *named(
                total_gbp=f"{pence_to_pounds('sum(total)')} + sum(huge)",
                typologies=f"array_compact(array({rule_names_sql}))",
            ),
        )
    )
