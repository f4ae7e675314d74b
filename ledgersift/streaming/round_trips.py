"""Streaming round-trip matching, regardless of which of the two payments is booked first."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgersift.operators.timeline import ACCOUNT_KEY
from ledgersift.rules.round_trip import (
    IS_ROUND_TRIP_CANDIDATE,
    MAX_GAP_SECONDS,
    find_round_trips,
)
from ledgersift.session import run_in_parallel
from ledgersift.streaming.archive import ArchivingJob, Arrivals
from ledgersift.streaming.lateness import within_reach


class RoundTripMatches(ArchivingJob):
    """Emit one row per outgoing payment with a return, updating the match if an earlier return is booked later.

    Payments are buffered in a state table for as long as an on-time match can still arrive. A stream-stream join
    would retain the same rows, but would emit every pair for a high-volume account.
    """

    columns = {
        "out_id": "string",
        "account_id": "string",
        "out_gbp": "double",
        "return_id": "string",
        "return_gbp": "double",
    }
    takes = IS_ROUND_TRIP_CANDIDATE
    needs = ("merchant",)

    def written(self) -> DataFrame | None:
        return self.table("matches", "out_id").read()

    def advance(self, arrivals: Arrivals) -> None:
        batch, batch_id = arrivals.rows, arrivals.number
        buffered_payments = self.state("waiting", ACCOUNT_KEY)
        can_still_match = within_reach(batch, MAX_GAP_SECONDS)
        matches = _find_new_matches(
            batch, self.recall(buffered_payments, arrivals)
        ).select(*self.columns)
        run_in_parallel(
            self.spark,
            lambda: self.table("matches", "out_id").write(matches, batch_id),
            lambda: buffered_payments.write(
                batch, batch_id, tidy=lambda payments: payments.where(can_still_match)
            ),
        )


def _find_new_matches(
    batch: DataFrame, previous_payments: DataFrame | None
) -> DataFrame:
    """Return the round trips that involve a payment in this batch. All others have already been written."""
    if previous_payments is None:
        return find_round_trips(batch)
    matches = find_round_trips(previous_payments.unionByName(batch))
    for side in ("out", "return"):
        new_payments = batch.selectExpr(
            f"transaction_id AS {side}_id", f"true AS new_{side}"
        )
        matches = matches.join(new_payments, f"{side}_id", "left")
    return matches.where("new_out OR new_return")
