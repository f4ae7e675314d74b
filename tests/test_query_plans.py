"""Tests for physical plan structure, catching performance problems that results on small data would not reveal."""

import re

import pytest

from ledgersift.config import ComplianceLimits, Tuning
from ledgersift.features.median import running_median
from ledgersift.features.stored_ledger import StoredLedger
from ledgersift.features.table import build_features, model_input
from ledgersift.plans import detectors, features, loading, reports, rules
from ledgersift.sources.tables import read_ledger
from tests.made_up import make_background_rows
from tests.support import assert_same_rows, shuffle_row_counts, spark_conf


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_all_34_features_use_one_shuffle_and_no_python_udfs(spark, medium_dir):
    plan = get_executed_plan(
        model_input(build_features(read_ledger(spark, medium_dir)).rows)
    )
    assert len(re.findall(r"\bExchange ", plan)) == 1
    assert "Python" not in plan and "Arrow" not in plan


def test_stored_ledger_features_need_no_shuffle_in_new_session(
    spark, small_dir, tmp_path
):
    StoredLedger(spark, str(tmp_path)).write(read_ledger(spark, small_dir))
    new_session = spark.newSession()
    limits = ComplianceLimits(velocity_1h_threshold=1)
    features_df = StoredLedger(new_session, str(tmp_path)).features(limits=limits).rows
    assert (
        not re.search(r"\bExchange ", get_executed_plan(features_df))
        and not new_session.catalog.listTables()
    )
    assert_same_rows(
        features_df, build_features(read_ledger(spark, small_dir), limits=limits).rows
    )


def test_stored_ledger_shuffles_only_aggregates_for_skewed_account(spark, tmp_path):
    ledger_df = make_background_rows(spark, 15_000).withColumnsRenamed(
        {"account_id": "own"}
    )
    ledger_df = ledger_df.selectExpr(
        "*", "IF(hash(own) % 3 = 0, 'HOT', left(own, 5)) AS account_id"
    ).drop("own")
    stored_ledger = StoredLedger(spark, str(tmp_path))
    with spark_conf(
        spark,
        {
            Tuning.MAX_SLICE_ROWS.key: "1000",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        stored_ledger.write(ledger_df)
        shuffle_counts = shuffle_row_counts(model_input(stored_ledger.features().rows))
    assert len(shuffle_counts) > 1 and sum(shuffle_counts) < 300


def test_running_median_is_added_without_reshuffling_features(spark, awkward_dir):
    ledger_df = read_ledger(spark, awkward_dir)
    with spark_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        features_df = features.engineered_transactions(spark, awkward_dir)
        assert "Exchange hashpartitioning(transaction_id" not in get_executed_plan(
            features_df
        )
    medians_df = running_median(ledger_df).drop("account_id")
    assert_same_rows(
        features_df, build_features(ledger_df).rows.join(medians_df, "transaction_id")
    )


def test_account_entropy_does_not_explode_rows(spark, awkward_dir):
    assert "Generate" not in get_executed_plan(
        features.account_entropy(spark, awkward_dir)
    )


def test_jobs_use_column_pruning_and_predicate_pushdown(spark, medium_dir):
    assert "merchant" not in get_executed_plan(
        detectors.zscore_detector(spark, medium_dir)
    )
    assert re.search(
        r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(amount_gbp",
        get_executed_plan(rules.rule_structuring(spark, medium_dir)),
    )


def test_device_counts_reuse_deduplication_shuffle(spark, medium_dir):
    features_df = features.device_features(spark, medium_dir)
    features_df.collect()
    assert (
        get_executed_plan(features_df).split("== Initial Plan ==")[0].count("FileScan")
        == 1
    )


@pytest.mark.parametrize(
    "job",
    [
        features.compliance_flags,
        features.account_running_median,
        detectors.statistical_risk_tiers,
        rules.rule_backtest,
        rules.compliance_threshold_backtest,
        reports.run_summary,
        loading.feed_enrichment,
    ],
    ids=lambda job: job.__name__,
)
def test_plan_has_no_cross_joins_or_unsliced_windows(strained, awkward_dir, job):
    plan = get_executed_plan(job(strained, awkward_dir))
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
    windows = re.findall(r"windowspecdefinition\((.*?), specifiedwindowframe", plan)
    assert all("_slice" in window for window in windows)
