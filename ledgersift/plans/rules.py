"""Jobs that detect known fraud patterns within individual accounts and across the network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgersift.graph.exposure import network_risk
from ledgersift.graph.rings import device_rings
from ledgersift.rules import patterns
from ledgersift.rules.alerts import backtest_rules, group_into_cases
from ledgersift.rules.limits import backtest_limits
from ledgersift.rules.round_trip import find_round_trips
from ledgersift.sources.tables import read_ledger, read_table


def rule_large_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect payments of at least twice the account's previous maximum."""
    return patterns.LARGE_AMOUNT.hits(read_ledger(spark, data_dir))


def rule_velocity_burst(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect transactions during card testing: many low-value payments within an hour."""
    return patterns.VELOCITY_BURST.hits(read_ledger(spark, data_dir))


def rule_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect round-trip payments that return through another merchant within eight hours."""
    return find_round_trips(read_ledger(spark, data_dir))


def rule_night_foreign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect high-value foreign payments made at night."""
    return patterns.NIGHT_FOREIGN.hits(read_ledger(spark, data_dir))


def rule_structuring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect repeated payments just below the reporting threshold."""
    return patterns.STRUCTURING.hits(read_ledger(spark, data_dir))


def rule_account_takeover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect payments from an unknown device and a foreign IP address that set an account's maximum amount."""
    return patterns.ACCOUNT_TAKEOVER.hits(read_ledger(spark, data_dir))


def rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hit count, overlap, precision and recall for each of the six rules."""
    return backtest_rules(read_ledger(spark, data_dir))


def compliance_threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the alerts that each candidate set of compliance thresholds would have raised."""
    return backtest_limits(
        read_ledger(spark, data_dir), read_table(spark, data_dir, "rule_settings")
    )


def alert_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each account's rule alerts into cases for investigation."""
    return group_into_cases(read_ledger(spark, data_dir))


def shared_device_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of accounts linked by shared devices."""
    return device_rings(read_ledger(spark, data_dir))


def merchant_network_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's and merchant's exposure to confirmed fraud."""
    return network_risk(read_ledger(spark, data_dir))
