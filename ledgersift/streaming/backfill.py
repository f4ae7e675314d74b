"""Backfill velocity alerts with transactions that were booked too late for the live job."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgersift.functions.columns import derive
from ledgersift.sources.keyed import KeyedTable
from ledgersift.sources.scratch import materialise, scratch_scope
from ledgersift.sources.versioned import VersionedTable, VersionFolders
from ledgersift.streaming.velocity import (
    ACCOUNT_HOUR_KEY,
    WINDOW_KEY,
    VelocityAlerts,
    select_activity,
    get_affected_windows,
)

COLUMNS = (
    *(
        "account_id",
        "window_start",
        "window_end",
        "transactions",
        "late_transactions",
        "total_gbp",
    ),
    *("high_count", "high_amount", "backfill_action"),
)


class AlertBackfill:
    """Maintains a copy of the live job's alerts under ``folder``, updated with late-arriving transactions.

    Each load recomputes only the affected windows, from the transactions for those accounts and hours. The result
    is therefore independent of how loads are split or ordered, and an interrupted load is safe to retry. The
    live job's tables are never modified.
    """

    def __init__(self, live_job: VelocityAlerts, folder: str):
        self._live = live_job
        self._alerts = VersionedTable(live_job.spark, f"{folder}/alerts", WINDOW_KEY)
        self._late = KeyedTable(live_job.spark, f"{folder}/late", by=ACCOUNT_HOUR_KEY)
        self._followed = VersionFolders(live_job.spark, f"{folder}/followed")

    def apply(self, load_df: DataFrame) -> None:
        """Backfill the late rows in ``load_df`` regardless of age, ignoring on-time and already processed rows."""
        self._follow()
        with scratch_scope(load_df.sparkSession):
            late_df = materialise(
                select_activity(load_df).where("is_late").distinct(), "late"
            )
            if (processed_df := self._late.fetch(late_df)) is not None:
                late_df = materialise(
                    late_df.join(processed_df, "transaction_id", "left_anti"), "late"
                )
            if not late_df.isEmpty():
                self._upsert(late_df)
                self._late.write(late_df)

    def result(self) -> DataFrame:
        """Return one row per alerting window, with a ``backfill_action`` of raised, corrected or kept."""
        self._follow()
        return self._alerts.read().select(*COLUMNS)

    def _follow(self) -> None:
        """Sync with the live job: copy its alerts on the first run, then apply its new activity incrementally."""
        latest_version = self._live.activity.latest()
        synced_version = self._followed.following() - 1
        if self._alerts.latest() is None:
            snapshot_df = derive(
                self._live.result(), late_transactions="0L", backfill_action="'kept'"
            )
            self._alerts.replace(snapshot_df.select(*COLUMNS))
        elif (
            new_activity_df := self._live.activity.written_after(synced_version)
        ) is not None:
            with scratch_scope(new_activity_df.sparkSession):
                self._upsert(new_activity_df)
        if latest_version is not None and latest_version > synced_version:
            self._followed.commit(latest_version)

    def _upsert(self, activity_df: DataFrame) -> None:
        windows_df = self._live.recount(
            get_affected_windows(activity_df), activity_df, self._late
        ).where("high_count OR high_amount")
        action_expr = "IF(alerts_on_time, IF(late_transactions > 0, 'corrected', 'kept'), 'raised')"
        self._alerts.write(
            derive(windows_df, backfill_action=action_expr).select(*COLUMNS)
        )
