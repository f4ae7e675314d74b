"""A persisted table of history features, updated incrementally with each load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgersift.features.device import DEVICE_SWITCH
from ledgersift.features.groups import with_feature_groups
from ledgersift.features.network import with_merchant_frequency
from ledgersift.features.revision import DIGESTED_HISTORY, affected_timeline, as_digests
from ledgersift.features.velocity import amounts_spent, transaction_counts
from ledgersift.functions.clock import DAY
from ledgersift.functions.columns import derive
from ledgersift.sources.keyed import KeyedTable
from ledgersift.sources.scratch import ZSTD_OPTIONS, materialise, scratch_scope
from ledgersift.sources.tables import deduplicate_transactions

_INPUT_COLUMNS = ("account_id", "txn_ts", "amount_gbp", "merchant", "device_id")
_PASSTHROUGH_COLUMNS = ("merchant", "added_by")
# Transactions with a null account_id share no history, so they are partitioned by transaction_id.
_PARTITION_KEY = "coalesce(account_id, transaction_id)"
FEATURES = (
    "acct_mean",
    "acct_max",
    "vel_24h",
    "amt_vel_24h",
    "is_new_merchant",
    "device_switched",
)


class HistoryFeatureTable:
    """Incrementally maintained features that match a full recompute after any sequence of loads.

    The table is partitioned by account, so a load reads only the history of the accounts it contains.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._table = KeyedTable(spark, folder, ["transaction_id"], by=["owner"])

    def apply(self, batch: DataFrame) -> None:
        """Insert a load's new transactions and recompute features for the stored rows after them, in one commit."""
        with scratch_scope(batch.sparkSession):
            existing = self._table.fetch(derive(batch, owner=_PARTITION_KEY))
            version = self._table.following()
            new_df = deduplicate_transactions(batch, *_INPUT_COLUMNS)
            if existing is not None:
                new_df = new_df.join(existing, "transaction_id", "left_anti")
            new_df = as_digests(
                derive(
                    materialise(new_df, "load", ZSTD_OPTIONS), added_by=str(version)
                ),
                *_PASSTHROUGH_COLUMNS,
            )
            if existing is not None and new_df.isEmpty():
                return
            history = (
                None
                if existing is None
                else as_digests(existing, *_PASSTHROUGH_COLUMNS)
            )
            timeline = affected_timeline(
                history, new_df, DAY, by=["account_id", "merchant"]
            )
            timeline = with_feature_groups(
                timeline,
                DIGESTED_HISTORY,
                transaction_counts(24),
                amounts_spent(24),
                DEVICE_SWITCH,
            )
            recomputed = with_merchant_frequency(timeline).rows.where("is_due")
            upserts = recomputed.select(
                "transaction_id", *_INPUT_COLUMNS, *FEATURES, "added_by"
            )
            self._table.write(
                derive(upserts, changed_by=str(version), owner=_PARTITION_KEY)
            )

    def read(self) -> DataFrame:
        """Return the features and each row's ``load_action`` for the latest load. The initial load reports ``kept``."""
        latest_version = self._table.latest()
        if latest_version is None:
            raise FileNotFoundError(f"no load has been applied to {self._table.folder}")
        action_expr = (
            f"CASE WHEN changed_by = 0 OR changed_by < {latest_version} THEN 'kept'"
            " WHEN added_by = changed_by THEN 'inserted' ELSE 'refreshed' END"
        )
        return self._table.read().selectExpr(
            "transaction_id", "account_id", *FEATURES, f"{action_expr} AS load_action"
        )
