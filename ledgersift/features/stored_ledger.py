"""A ledger that is bucketed and sorted on write, so that later feature builds do not shuffle its rows.

Transactions are deduplicated, bucketed by account and slice, and sorted by time. A few extra rows carry prior
history into each slice of a large account, and account and category statistics are stored in auxiliary tables.
A build with any limits, encodings or feature selection then runs as a scan and window functions in a single stage.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from ledgersift.config import ComplianceLimits
from ledgersift.features.groups import merge_measures
from ledgersift.features.table import (
    ACTIVITY_GROUPS,
    SPENDING_GROUPS,
    Features,
    FeatureInputs,
    build_features,
)
from ledgersift.operators.slices import SliceBoundaries
from ledgersift.operators.timeline import (
    ACCOUNT_KEY,
    TIME_ORDER,
    PartitionedTimeline,
    prepare_window_rows,
)
from ledgersift.session import run_in_parallel
from ledgersift.sources import files
from ledgersift.sources.bucketed import BucketSpec, read_bucketed, store_bucketed
from ledgersift.sources.scratch import ZSTD_OPTIONS, scratch_scope, store
from ledgersift.sources.versioned import VersionFolders


class StoredLedger(VersionFolders):
    """A versioned ledger stored under ``folder``. The bucket count is the shuffle partition count at write time."""

    def write(self, transactions: DataFrame) -> None:
        """Write ``transactions``, with all their columns, as a new version that replaces the previous one."""
        path = self.path(version := self.following())
        with scratch_scope(self.spark):
            deduped, timeline, profiles, categories, dictionaries = FeatureInputs.of(
                transactions
            )
            boundaries, df = timeline.cuts, prepare_window_rows(
                timeline, merge_measures(*SPENDING_GROUPS, *ACTIVITY_GROUPS)
            )
            bucket_spec = BucketSpec.like_shuffle(
                self.spark, boundaries.partition, boundaries.order
            )
            df = df.repartition(bucket_spec.count, *bucket_spec.keys)
            aux_tables = {
                "profiles": profiles,
                "categories": categories,
                "dictionaries": dictionaries,
                "cuts": boundaries.points,
            }
            run_in_parallel(
                self.spark,
                partial(
                    store_bucketed, df, f"{path}/rows", bucket_spec, **ZSTD_OPTIONS
                ),
                *(
                    partial(store, table, f"{path}/{name}")
                    for name, table in aux_tables.items()
                    if table is not None
                ),
            )
        files.write_json(
            self.spark,
            f"{path}/ledger.json",
            {"columns": deduped.columns, "most_cuts": boundaries.most},
        )
        self.commit(version)

    def features(
        self,
        dictionaries: DataFrame | None = None,
        limits: ComplianceLimits = ComplianceLimits(),
    ) -> Features:
        """Return the same result as ``build_features`` on the stored transactions."""
        return self._groundwork(dictionaries).features(limits)

    def transactions(self) -> DataFrame:
        """Return the stored, deduplicated transactions with their original columns."""
        return self._groundwork().unique

    def _groundwork(self, dictionaries: DataFrame | None = None) -> FeatureInputs:
        if (version := self.latest()) is None:
            raise FileNotFoundError(f"no ledger is stored in {self.folder}")
        path = self.path(version)

        def read_aux_table(name: str) -> DataFrame:
            return self.spark.read.parquet(f"{path}/{name}")

        columns, max_boundaries = files.read_json(
            self.spark, f"{path}/ledger.json"
        ).values()
        boundaries = SliceBoundaries(
            ACCOUNT_KEY,
            TIME_ORDER,
            read_aux_table("cuts") if max_boundaries else None,
            max_boundaries,
        )
        timeline = PartitionedTimeline.from_stored(
            read_bucketed(self.spark, f"{path}/rows"), boundaries
        )
        encodings = (
            read_aux_table("dictionaries") if dictionaries is None else dictionaries
        )
        deduped = timeline.base.select(*(f"`{name}`" for name in columns))
        return FeatureInputs(
            deduped,
            timeline,
            read_aux_table("profiles"),
            read_aux_table("categories"),
            encodings,
        )


# Either an unsorted DataFrame of transactions or a ledger already bucketed and sorted by account.
Ledger = DataFrame | StoredLedger


def get_transactions(ledger: Ledger) -> DataFrame:
    return ledger.transactions() if isinstance(ledger, StoredLedger) else ledger


def get_features(
    ledger: Ledger, dictionaries: DataFrame | None, limits: ComplianceLimits
) -> Features:
    if isinstance(ledger, StoredLedger):
        return ledger.features(dictionaries, limits)
    return build_features(ledger, dictionaries, limits)
