"""Streaming alerts for accounts that breach transaction count or spend velocity limits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgersift.config import ComplianceLimits
from ledgersift.functions.clock import HOUR, epoch_seconds
from ledgersift.functions.columns import derive, named, union_all
from ledgersift.functions.money import ordinary_pence, oversized_pounds, pence_to_pounds
from ledgersift.functions.stats import MEAN_PARTS, Moments
from ledgersift.operators.lookup import prefilter_by_keys
from ledgersift.operators.slices import over
from ledgersift.session import run_in_parallel
from ledgersift.sources.keyed import KeyedTable
from ledgersift.sources.scratch import materialise
from ledgersift.streaming.job import Sink
from ledgersift.streaming.lateness import IS_LATE, PunctualLedgerJob

WINDOW_MINUTES, SLIDE_MINUTES = 60, 10
WINDOW_KEY = ("account_id", "window_start")
ACCOUNT_HOUR_KEY = ("account_id", "hour")

# Offset, in slots, between the first and last slot of a window.
_PRECEDING_SLOTS = WINDOW_MINUTES // SLIDE_MINUTES - 1
_SLOT = f"floor({epoch_seconds()} / {60 * SLIDE_MINUTES})"
_WINDOW_STARTS = (
    f"explode(transform(sequence(slot - {_PRECEDING_SLOTS}, slot),"
    f" first -> TIMESTAMP_NTZ '1970-01-01 00:00:00' + first * INTERVAL {SLIDE_MINUTES} MINUTES))"
)


class VelocityAlerts(PunctualLedgerJob):
    """Emit one row per account and one-hour sliding window that breaches the count or amount limit.

    An alert is raised as soon as a window breaches a limit and is updated as more transactions arrive. The
    aggregates only increase, so alerts are never retracted.

    State is held in ``activity``: the on-time transactions, keyed by account and hour. Each micro-batch uses it to
    recompute the affected windows, however old they are, at a cost independent of the unaffected windows.
    """

    columns = {
        "account_id": "string",
        "window_start": "timestamp_ntz",
        "window_end": "timestamp_ntz",
        "transactions": "bigint",
        "total_gbp": "double",
        "high_count": "boolean",
        "high_amount": "boolean",
    }

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        limits: ComplianceLimits = ComplianceLimits(),
    ):
        super().__init__(spark, folder)
        self._limits = limits
        self._alerts = self.table("alerts", *WINDOW_KEY)
        self.activity = self.state("activity", ACCOUNT_HOUR_KEY)

    def main(self, ledger: DataFrame) -> Sink:
        return Sink(select_activity(ledger).where("NOT is_late"), self._advance)

    def written(self) -> DataFrame | None:
        return self._alerts.read()

    def prepare_for(self, rows: DataFrame, latest_arrival: str) -> bool:
        """Always return True: the job has no watermark, so it accepts rows in any order."""
        return True

    def recount(
        self, windows: DataFrame, incoming: DataFrame, *extra_tables: KeyedTable
    ) -> DataFrame:
        """Recompute the aggregates of ``windows`` from the stored activity, ``incoming`` rows and ``extra_tables``.

        ``alerts_on_time`` indicates whether the on-time transactions alone would raise an alert.
        """
        windows = materialise(windows, "windows")
        start_seconds = epoch_seconds("window_start")
        hour_keys = derive(
            windows,
            hour=f"explode(sequence(floor({start_seconds} / {HOUR}), ceil({start_seconds} / {HOUR})))",
        )
        stored = (table.fetch(hour_keys) for table in (self.activity, *extra_tables))
        transactions = union_all(
            incoming, *(df for df in stored if df is not None)
        ).distinct()
        sums = named(**{part: f"sum({value})" for part, value in MEAN_PARTS.items()})
        slot_totals = transactions.groupBy(
            "account_id", "is_late", *named(slot=_SLOT)
        ).agg(*sums)

        overall = Moments.named("sum({})")
        on_time = Moments.named("sum(IF(is_late, 0, {}))")
        aggregates = named(
            transactions=overall.n,
            late_transactions=f"{overall.n} - {on_time.n}",
            total_gbp=overall.total(),
            alerts_on_time=" OR ".join(
                self._breaches(on_time.n, on_time.total()).values()
            ),
        )
        window_slots = derive(slot_totals, window_start=_WINDOW_STARTS).join(
            windows, list(WINDOW_KEY), "left_semi"
        )
        return self._judged(window_slots.groupBy(*WINDOW_KEY).agg(*aggregates))

    def _advance(self, batch: DataFrame, batch_id: int) -> None:
        def write_alerts() -> None:
            activity = derive(batch, is_new="true")
            if (previous_activity := self._around(batch, batch_id)) is not None:
                activity = activity.unionByName(
                    derive(previous_activity, is_new="false")
                )
            self._alerts.write(self._alerting(activity).select(*self.columns), batch_id)

        run_in_parallel(
            self.spark, write_alerts, lambda: self.activity.write(batch, batch_id)
        )

    def _around(self, batch: DataFrame, batch_id: int) -> DataFrame | None:
        """Fetch stored activity that can share a window with the batch; for a large batch, all in its time range."""
        hour_keys = derive(batch, hour="explode(array(hour - 1, hour, hour + 1))")

        def prefilter_activity(
            stored: DataFrame, keys: DataFrame, on: Sequence[str]
        ) -> DataFrame:
            min_hour, max_hour = batch.selectExpr(
                "min(hour) - 1", "max(hour) + 1"
            ).first()
            return prefilter_by_keys(
                stored.where(stored["hour"].between(min_hour, max_hour)), keys, on
            )

        return self.activity.fetch(hour_keys, before=batch_id, keep=prefilter_activity)

    def _alerting(self, activity: DataFrame) -> DataFrame:
        """Return the windows that breach a limit and contain a transaction flagged ``is_new``."""
        by_transaction = activity.groupBy(
            "transaction_id", "account_id", "amount_gbp", *named(slot=_SLOT)
        )
        sums = named(
            n="count(*)",
            pence=f"sum({ordinary_pence()})",
            huge=f"sum({oversized_pounds()})",
        )
        any_new = named(is_new="bool_or(is_new)")
        slot_totals = (
            by_transaction.agg(*any_new)
            .groupBy("account_id", "slot")
            .agg(*sums, *any_new)
        )

        # To keep the explode small, keep only slots whose surrounding range, excluding refunds, breaches a limit.
        over_nearby_slots = over(
            ["account_id"],
            ["slot"],
            f"RANGE BETWEEN {_PRECEDING_SLOTS} PRECEDING AND {_PRECEDING_SLOTS} FOLLOWING",
        )
        spend_upper_bound = f"{pence_to_pounds(f'sum(greatest(pence, 0)) {over_nearby_slots}')} + sum(huge) {over_nearby_slots}"
        flagged_slots = derive(
            slot_totals,
            is_busy=" OR ".join(
                self._breaches(
                    f"sum(n) {over_nearby_slots}", spend_upper_bound
                ).values()
            ),
        )
        window_slots = derive(
            flagged_slots.where("is_busy"), window_start=_WINDOW_STARTS
        )
        aggregates = named(
            transactions="sum(n)",
            total_gbp=f"{pence_to_pounds('sum(pence)')} + sum(huge)",
        )
        windows = self._judged(
            window_slots.groupBy(*WINDOW_KEY).agg(*aggregates, *any_new)
        )
        return windows.where("is_new AND (high_count OR high_amount)")

    def _breaches(self, count_expr: str, total_expr: str) -> dict[str, str]:
        return {
            "high_count": f"{count_expr} >= {self._limits.velocity_1h_threshold}",
            "high_amount": f"{total_expr} >= {self._limits.amount_velocity_1h_threshold}",
        }

    def _judged(self, windows: DataFrame) -> DataFrame:
        window_end = f"window_start + INTERVAL {WINDOW_MINUTES} MINUTES"
        return derive(
            windows,
            window_end=window_end,
            **self._breaches("transactions", "total_gbp"),
        )


def select_activity(ledger: DataFrame) -> DataFrame:
    """Select the columns needed for window aggregation, dropping transactions with a null account."""
    columns = "transaction_id", "account_id", "txn_ts", "amount_gbp"
    derived_columns = named(hour=f"floor({epoch_seconds()} / {HOUR})", is_late=IS_LATE)
    return ledger.where("account_id IS NOT NULL").select(*columns, *derived_columns)


def get_affected_windows(activity: DataFrame) -> DataFrame:
    """Return the distinct keys of the windows that contain any of the given transactions."""
    return (
        derive(derive(activity, slot=_SLOT), window_start=_WINDOW_STARTS)
        .select(*WINDOW_KEY)
        .distinct()
    )
