"""Test jobs that have a SQL equivalent against their reference queries in DuckDB."""

import os

import pytest
from ledgersift.plans import (
    features,
    features_sql,
    reports,
    rules,
)
from tests.support import assert_same_rows, query_duckdb, to_records

TOLERANCES = {rules.merchant_network_risk: 1e-8}
DELIVERIES = 4
JOBS_AT_ONCE = 4


def test_engineered_transactions_include_all_feature_groups(spark, awkward_dir):
    rows = to_records(features.engineered_transactions(spark, awkward_dir))
    for query in (
        "SELECT DISTINCT * FROM bank_transactions",
        features_sql.FEATURES_WITH_NULLS,
        features_sql.TEMPORAL_FEATURES,
        features_sql.ACCOUNT_HISTORY_FEATURES,
        features_sql.ACCOUNT_RUNNING_MEDIAN,
        features_sql.RECENT_AMOUNT_FEATURES,
        features_sql.DEVICE_FEATURES,
        features_sql.COMPLIANCE_FLAGS,
    ):
        expected = query_duckdb(awkward_dir, query)
        assert_same_rows(
            [{name: row[name] for name in expected[0]} for row in rows], expected
        )
