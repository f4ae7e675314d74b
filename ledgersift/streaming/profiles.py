"""Streaming job that maintains a profile for each account."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgersift.features.revision import as_digests, fold
from ledgersift.functions.columns import derive, named
from ledgersift.functions.stats import SQUARE_PARTS, Moments
from ledgersift.operators.lookup import lookup
from ledgersift.operators.timeline import ACCOUNT_KEY
from ledgersift.session import run_in_parallel
from ledgersift.sources.scratch import materialise
from ledgersift.streaming.job import Sink, StreamJob

RECENT = "INTERVAL 72 HOURS"

_EVENT_COLUMNS = ("transaction_id", "account_id", "txn_ts")
_PROFILE_EXPRESSIONS = {
    "transactions": "n",
    "mean_gbp": Moments.named().mean(),
    "std_gbp": Moments.named().sample_std(),
    "max_gbp": "amount_gbp",
    "last_ts": "txn_ts",
    "last_device": "device_id",
}


class AccountProfiles(StreamJob):
    """Track each account's amount statistics, last device and activity in the 72 hours up to its latest transaction.

    Late transactions are always included, so there is no watermark and deduplication state is kept indefinitely.
    Profiles store exact sums, so the merged result does not depend on arrival order. Each micro-batch reads and
    writes state only for the accounts it contains.
    """

    columns = {
        "account_id": "string",
        "transactions": "bigint",
        "mean_gbp": "double",
        "std_gbp": "double",
        "max_gbp": "double",
        "last_ts": "timestamp_ntz",
        "last_device": "string",
        "recent_count": "bigint",
    }

    def sinks(self, stream: DataFrame) -> dict[str, Sink]:
        deduplicated = as_digests(
            stream.where("account_id IS NOT NULL")
        ).dropDuplicates(["transaction_id"])
        return {"profiles": Sink(deduplicated, self._advance)}

    def written(self) -> DataFrame | None:
        return self.state("profiles", ACCOUNT_KEY, unique=True).read()

    def _advance(self, batch: DataFrame, batch_id: int) -> None:
        profiles = self.state("profiles", ACCOUNT_KEY, unique=True)
        recent_events = self.state("recent", ACCOUNT_KEY)

        def write_profiles() -> None:
            previous_state = (
                table.fetch(batch, before=batch_id)
                for table in (profiles, recent_events)
            )
            profiles.write(_compute_updated_profiles(batch, *previous_state), batch_id)

        run_in_parallel(
            self.spark,
            write_profiles,
            lambda: recent_events.write(
                batch.select(*_EVENT_COLUMNS), batch_id, _drop_expired_events
            ),
        )


def _compute_updated_profiles(
    batch: DataFrame, profiles: DataFrame | None, recent_events: DataFrame | None
) -> DataFrame:
    """Merge the batch with its accounts' stored ``profiles`` and ``recent_events`` and return the updated profiles."""
    digests = derive(batch, **SQUARE_PARTS)
    events = batch.select(*_EVENT_COLUMNS)
    if profiles is not None:
        digests = digests.unionByName(profiles.select(digests.columns))
        events = events.unionByName(recent_events)
    updated_profiles = materialise(
        fold(digests, **{part: f"sum({part})" for part in SQUARE_PARTS}), "profiles"
    )
    recent_counts = (
        _filter_recent_events(events, updated_profiles)
        .groupBy(*ACCOUNT_KEY)
        .agg(*named(recent_count="count(*)"))
    )
    return derive(
        updated_profiles.join(recent_counts, "account_id"), **_PROFILE_EXPRESSIONS
    )


def _filter_recent_events(moments: DataFrame, latest: DataFrame) -> DataFrame:
    """Return the events within the ``RECENT`` lookback from their account's ``txn_ts`` in ``latest``."""
    with_last_ts = lookup(
        moments, latest.selectExpr("account_id", "txn_ts AS last_ts"), ACCOUNT_KEY
    )
    return with_last_ts.where(f"txn_ts >= last_ts - {RECENT}").drop("last_ts")


def _drop_expired_events(moments: DataFrame) -> DataFrame:
    return _filter_recent_events(
        moments,
        materialise(
            moments.groupBy(*ACCOUNT_KEY).agg(*named(txn_ts="max(txn_ts)")), "latest"
        ),
    )
