"""Detect card-testing attacks and report each as one episode."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgersift.functions.clock import epoch_seconds
from ledgersift.functions.columns import derive, named
from ledgersift.functions.money import ordinary_pence, pence_to_pounds
from ledgersift.operators.slices import PRECEDING_FRAME, over
from ledgersift.operators.timeline import ACCOUNT_KEY
from ledgersift.rules.patterns import MIN_BURST_PAYMENTS, IS_SMALL_PAYMENT
from ledgersift.streaming.archive import ArchivingJob, Arrivals
from ledgersift.streaming.lateness import within_reach

SESSION_GAP_SECONDS = 600

_TOTAL_PENCE = f"sum({ordinary_pence()})"
_SLOT_AGGREGATES = {
    "first_ts": "min(txn_ts)",
    "last_ts": "max(txn_ts)",
    "payments": "count(*)",
    "pence": _TOTAL_PENCE,
}
_MERGE_AGGREGATES = {
    "first_ts": "min(first_ts)",
    "last_ts": "max(last_ts)",
    "payments": "sum(payments)",
    "pence": "sum(pence)",
}
_ORDER = ["first_ts", "payments DESC"]
_MAX_PRIOR_TS = f"max(last_ts) {over(ACCOUNT_KEY, _ORDER, PRECEDING_FRAME)}"
_IS_ATTACK = f"payments >= {MIN_BURST_PAYMENTS}"


class BurstEpisodes(ArchivingJob):
    """Emits one row per session with enough small payments to qualify as an attack, including open sessions.

    Payments are pre-aggregated by account and ten-minute slot, which is too short to contain a session gap. Only
    these aggregates (at most 144 per account per day) are sessionised together with the stored sessions.
    An extended session is written again, and the new row supersedes the earlier rows within its time range.
    """

    columns = {
        "account_id": "string",
        "first_ts": "timestamp_ntz",
        "last_ts": "timestamp_ntz",
        "payments": "bigint",
        "total_gbp": "double",
    }
    takes = IS_SMALL_PAYMENT

    def written(self) -> DataFrame | None:
        sessions_df = self.state("sessions", ACCOUNT_KEY).read()
        return (
            None
            if sessions_df is None
            else derive(
                _drop_superseded_sessions(sessions_df.where(_IS_ATTACK)),
                total_gbp=pence_to_pounds("pence"),
            )
        )

    def advance(self, arrivals: Arrivals) -> None:
        batch_df = arrivals.rows
        batch_id = arrivals.number
        sessions_table = self.state("sessions", ACCOUNT_KEY)
        partials_df = derive(_aggregate_by_slot(batch_df), is_new="true")
        if (
            stored_df := self.recall(sessions_table, arrivals, _aggregate_by_slot)
        ) is not None:
            partials_df = partials_df.unionByName(
                derive(_drop_superseded_sessions(stored_df), is_new="false")
            )
        flagged_df = derive(
            partials_df,
            starts=f"first_ts > {_MAX_PRIOR_TS} + INTERVAL {SESSION_GAP_SECONDS} SECONDS",
        )
        by_session = derive(
            flagged_df, chain=f"count_if(starts) {over(ACCOUNT_KEY, _ORDER)}"
        ).groupBy(*ACCOUNT_KEY, "chain")
        changed_df = (
            by_session.agg(*named(**_MERGE_AGGREGATES, is_new="any(is_new)"))
            .where("is_new")
            .select(*ACCOUNT_KEY, *_MERGE_AGGREGATES)
        )
        retention_filter = (
            f"{_IS_ATTACK} OR {within_reach(batch_df, SESSION_GAP_SECONDS, 'last_ts')}"
        )
        sessions_table.write(
            changed_df,
            batch_id,
            tidy=lambda df: _drop_superseded_sessions(df.where(retention_filter)),
        )


def _aggregate_by_slot(payments: DataFrame) -> DataFrame:
    by_slot = payments.groupBy(
        *ACCOUNT_KEY, *named(slot=f"floor({epoch_seconds()} / {SESSION_GAP_SECONDS})")
    )
    return by_slot.agg(*named(**_SLOT_AGGREGATES)).drop("slot")


def _drop_superseded_sessions(sessions_df: DataFrame) -> DataFrame:
    return (
        derive(sessions_df, outgrown=f"last_ts <= {_MAX_PRIOR_TS}")
        .where("outgrown IS NOT TRUE")
        .drop("outgrown")
    )
