"""Feature jobs. Each deduplicates its input and returns one row per transaction unless stated otherwise."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgersift.features import behaviour, network, velocity
from ledgersift.features.codes import (
    CATEGORICAL_COLUMNS,
    ENCODED_COLUMNS,
    UNSEEN_COUNT_SQL,
    fit_dictionaries,
    encode_categoricals,
)
from ledgersift.features.compliance import check_compliance
from ledgersift.features.device import DEVICE_SWITCH, with_device_flags
from ledgersift.features.groups import FeatureGroup, with_feature_groups
from ledgersift.features.median import running_median
from ledgersift.features.refresh import HistoryFeatureTable
from ledgersift.features.statistics import describe_features
from ledgersift.features.stored_ledger import StoredLedger
from ledgersift.features.table import (
    INPUT_COLUMNS,
    build_all_features,
    build_features,
    model_input,
)
from ledgersift.features.temporal import with_temporal_features
from ledgersift.functions.columns import derive
from ledgersift.operators.timeline import build_account_timeline
from ledgersift.plans.workspace import (
    HOLDOUT_START,
    IS_HISTORY,
    IS_HOLDOUT,
    ledger_fingerprint,
    output_path,
    state_path,
)
from ledgersift.sources.scratch import materialise, store
from ledgersift.sources.tables import deduplicate_transactions, read_ledger

_ID_COLUMNS = ("transaction_id", "account_id")


def _build_feature_group(
    spark: SparkSession, data_dir: str, group: FeatureGroup, *features: str
) -> DataFrame:
    return with_feature_groups(
        build_account_timeline(read_ledger(spark, data_dir)), group
    ).rows.select(*_ID_COLUMNS, *features)


def temporal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive date parts, time-of-day flags and cyclical encodings."""
    return with_temporal_features(
        deduplicate_transactions(read_ledger(spark, data_dir), "txn_ts")
    ).drop("txn_ts")


def account_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each amount with statistics over all of the account's prior transactions."""
    features = (
        "acct_mean",
        "acct_std",
        "acct_max",
        "amount_vs_mean",
        "amount_mean_ratio",
    )
    return _build_feature_group(spark, data_dir, behaviour.HISTORY, *features)


def account_running_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each amount with the exact median of the account's prior amounts."""
    return running_median(read_ledger(spark, data_dir))


def recent_amount_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each amount with rolling statistics over the account's previous seven transactions."""
    return _build_feature_group(
        spark,
        data_dir,
        behaviour.RECENT_AMOUNTS,
        "rolling_7d_mean",
        "rolling_7d_std",
        "rolling_7d_ratio",
    )


def rolling_week_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each amount with rolling statistics over the account's previous seven days."""
    return _build_feature_group(
        spark,
        data_dir,
        behaviour.PAST_WEEK,
        "week_count",
        "week_mean",
        "week_std",
        "week_ratio",
    )


def category_amount_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each amount's z-score within its merchant category."""
    ledger_df = read_ledger(spark, data_dir)
    transactions_df = deduplicate_transactions(ledger_df, "category", "amount_gbp")
    scored_df = behaviour.with_category_zscore(
        transactions_df,
        behaviour.fit_category_statistics(transactions_df),
        like=ledger_df,
    )
    return scored_df.select(
        "transaction_id",
        "category",
        "category_mean",
        "category_std",
        "cat_amount_zscore",
    )


def velocity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the account's transactions in the last 1, 6, 24 and 72 hours, and rank each within its day."""
    count_features = velocity.transaction_counts(*velocity.COUNT_HOURS)
    timeline = velocity.with_daily_rank(
        with_feature_groups(
            build_account_timeline(read_ledger(spark, data_dir)), count_features
        )
    )
    return timeline.rows.select(
        *_ID_COLUMNS, "vel_1h", "vel_6h", "vel_24h", "vel_72h", "daily_tx_rank"
    )


def velocity_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the account's spend over trailing 1-hour and 24-hour windows."""
    return _build_feature_group(
        spark,
        data_dir,
        velocity.amounts_spent(*velocity.AMOUNT_HOURS),
        "amt_vel_1h",
        "amt_vel_24h",
    )


def compliance_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the twelve compliance flags and their sum."""
    return check_compliance(read_ledger(spark, data_dir))


def network_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the account's distinct merchant and IP country counts, merchant frequency and new-merchant flag."""
    timeline = build_account_timeline(
        read_ledger(spark, data_dir), "merchant", "ip_country"
    )
    features_df = network.with_account_profile(
        network.with_merchant_frequency(timeline)
    ).rows
    return features_df.select(
        *_ID_COLUMNS,
        "acct_merchant_diversity",
        "acct_ip_diversity",
        "merchant_acct_freq",
        "is_new_merchant",
    )


def account_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per account with its merchant, IP country and joint entropy."""
    return network.account_entropy(read_ledger(spark, data_dir))


def approx_account_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct merchant and IP country counts from stored monthly sketches, one row per account."""
    sketches_df = network.monthly_diversity_sketches(read_ledger(spark, data_dir))
    return network.estimate_diversity(
        store(sketches_df, output_path(spark, data_dir, "diversity_sketches"))
    )


def device_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the account's primary device and flag known devices, unknown devices and device switches."""
    timeline = with_feature_groups(
        build_account_timeline(read_ledger(spark, data_dir), "device_id"), DEVICE_SWITCH
    )
    features_df = with_device_flags(network.with_account_profile(timeline)).rows
    return features_df.select(
        *_ID_COLUMNS,
        "acct_primary_device",
        "is_known_device",
        "is_unknown_device",
        "prev_device",
        "device_switched",
    )


def categorical_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode merchant, channel, IP country and category."""
    ledger_df = read_ledger(spark, data_dir)
    dictionaries_df = materialise(fit_dictionaries(ledger_df), "codes")
    return encode_categoricals(
        deduplicate_transactions(ledger_df, *CATEGORICAL_COLUMNS),
        dictionaries_df,
        like=ledger_df,
    ).select("transaction_id", *ENCODED_COLUMNS)


def fitted_code_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save label encodings on historical data, then encode the holdout set and count unseen values."""
    ledger_df = read_ledger(spark, data_dir)
    dictionaries_df = store(
        fit_dictionaries(ledger_df.where(IS_HISTORY)),
        output_path(spark, data_dir, "dictionaries"),
    )
    holdout_df = ledger_df.where(IS_HOLDOUT)
    encoded_df = encode_categoricals(
        deduplicate_transactions(holdout_df, *CATEGORICAL_COLUMNS),
        dictionaries_df,
        like=holdout_df,
    ).select("transaction_id", *ENCODED_COLUMNS)
    return derive(encoded_df, unseen_values=UNSEEN_COUNT_SQL)


def feature_table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the 34 model features to the feature table, overwriting any existing data."""
    features_df = build_features(
        read_ledger(spark, data_dir).select(*INPUT_COLUMNS)
    ).rows
    return store(model_input(features_df), output_path(spark, data_dir, "features"))


def stored_ledger_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the model features without a shuffle from an account-sorted copy, written once per ledger fingerprint."""
    stored_ledger = StoredLedger(
        spark,
        output_path(
            spark, data_dir, f"ordered_ledger/{ledger_fingerprint(spark, data_dir)}"
        ),
    )
    if stored_ledger.latest() is None:
        stored_ledger.write(read_ledger(spark, data_dir).select(*INPUT_COLUMNS))
    return model_input(stored_ledger.features().rows)


def engineered_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions with all features and flags for analysis, including those not used by any model."""
    return build_all_features(read_ledger(spark, data_dir)).rows


def feature_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per model feature with its count, mean, standard deviation, minimum and maximum."""
    return describe_features(
        build_features(read_ledger(spark, data_dir).select(*INPUT_COLUMNS)).rows
    )


def incremental_feature_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store history features for transactions booked before the holdout, then apply the rest incrementally."""
    ledger_df = read_ledger(spark, data_dir)
    feature_table = HistoryFeatureTable(spark, state_path(spark, "history_features"))
    feature_table.apply(ledger_df.where(f"booked_at < {HOLDOUT_START}"))
    feature_table.apply(ledger_df.where(f"booked_at >= {HOLDOUT_START}"))
    return feature_table.read()
