"""Versioned Parquet tables with atomic commits.

Each version is written to its own numbered folder and becomes visible only once an empty commit marker exists
for it. A job that fails midway therefore leaves the table unchanged. Rewriting a committed version is a no-op,
which makes replaying a streaming batch idempotent.

Later markers are grouped by hundreds into nested folders, so reads and writes list only a few small folders,
however long the table's history is.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgersift.operators.lookup import anti_join
from ledgersift.sources import files
from ledgersift.sources.scratch import ZSTD_OPTIONS, freeing_shuffles

VERSION_COLUMN = "_version"
# Compact stored versions once this many of similar or smaller size have accumulated.
COMPACTION_THRESHOLD = 8
MARKERS_PER_FOLDER = 100


@dataclass(frozen=True)
class VersionFolders:
    """Numbered version folders and their commit log under ``folder``."""

    spark: SparkSession
    folder: str

    def path(self, version: int) -> str:
        return f"{self.folder}/v{version:09d}"

    def committed(self) -> dict[int, int]:
        """Map each committed version, oldest first, to the first version it supersedes."""
        commits: dict[int, int] = {}
        while 0 not in commits and (
            earlier_commits := self._last_markers(min(commits, default=math.inf))
        ):
            commits = earlier_commits | commits
        return commits

    def latest(self) -> int | None:
        return max(self._last_markers(), default=None)

    def following(self) -> int:
        return max(self._last_markers(), default=-1) + 1

    def commit(self, version: int, start_version: int = 0) -> None:
        range_starts = {
            version - version % MARKERS_PER_FOLDER**level for level in range(1, 5)
        } - {0}
        prefix = "".join(f"{start:09d}/" for start in sorted(range_starts))
        files.write_bytes(
            self.spark,
            f"{self.folder}/_commits/{prefix}{version:09d}.{start_version}",
            b"",
        )

    def _last_markers(
        self, before: float = math.inf, subfolder: str = "_commits"
    ) -> dict[int, int]:
        """Return the latest commit marker below ``before`` and the earlier ones in its folder, oldest first."""
        names = [
            entry.name
            for entry in files.glob_entries(
                self.spark, f"{self.folder}/{subfolder}/[0-9]*"
            )
        ]
        for name in filter(str.isdigit, reversed(names)):
            if int(name) < before and (
                markers := self._last_markers(before, f"{subfolder}/{name}")
            ):
                return markers
        parsed_markers = (
            map(int, name.split(".")) for name in names if not name.isdigit()
        )
        return {
            version: start_version
            for version, start_version in parsed_markers
            if version < before
        }


@dataclass(frozen=True)
class VersionedTable(VersionFolders):
    """A single-writer versioned table. If ``keys`` is set, writes are upserts on those keys."""

    keys: Sequence[str] = ()

    def read(self, before: int | None = None) -> DataFrame | None:
        """Read the latest snapshot, or the one preceding version ``before``. Return ``None`` if there is none."""
        live_versions = self._live(before)
        return self._combine(live_versions) if live_versions else None

    def written_after(self, version: int) -> DataFrame | None:
        """Return rows inserted or updated after ``version``. Compaction may cause older rows to be included."""
        later_versions = [v for v in self._live(None) if v > version]
        return self._combine(later_versions) if later_versions else None

    def write(
        self,
        rows: DataFrame,
        version: int | None = None,
        tidy: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> None:
        """Append ``rows``, or upsert them if ``keys`` is set (they must then be unique by key).

        Recent versions are periodically compacted into the write, starting at the first that is no larger than all
        later ones combined. Each row is thus rewritten O(log n) times, and a small write never pays to rewrite a
        large table. ``tidy`` may filter or aggregate the rows being written, for example to drop expired ones.
        """
        version = self.following() if version is None else version
        live_versions = self._live(version)
        sizes = (
            [self._layout(v)["bytes"] for v in live_versions]
            if len(live_versions) >= COMPACTION_THRESHOLD
            else []
        )
        compact_from = next(
            (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])),
            len(live_versions),
        )
        if len(live_versions) - compact_from < COMPACTION_THRESHOLD:
            compact_from = len(live_versions)
        else:
            stored_df = self._combine(live_versions[compact_from:])
            rows = (
                self._overlay(stored_df, rows)
                if self.keys
                else rows.unionByName(stored_df)
            )
        self._add(
            tidy(rows),
            version,
            live_versions[compact_from - 1] + 1 if compact_from else 0,
        )

    def replace(self, rows: DataFrame, version: int | None = None) -> None:
        """Overwrite the whole table with ``rows``."""
        self._add(rows, self.following() if version is None else version, 0)

    def _add(self, rows: DataFrame, version: int, start_version: int) -> None:
        if version in self._last_markers(version + 1):
            return
        versioned_df = rows.withColumn(VERSION_COLUMN, F.lit(version))
        path = self.path(version)
        with freeing_shuffles(self.spark):
            layout = self._store(versioned_df, path)
            layout |= {
                "schema": versioned_df.schema.jsonValue(),
                "bytes": files.total_bytes(self.spark, path),
            }
            files.write_json(self.spark, f"{path}/_layout.json", layout)
            self.commit(version, start_version)

    def _store(self, rows: DataFrame, path: str) -> dict[str, Any]:
        """Write a version's data files and return the layout metadata needed to read them."""
        files.overwrite_writer(rows, path).options(**ZSTD_OPTIONS).parquet(path)
        return {}

    def _layout(self, version: int) -> dict[str, Any]:
        return files.read_json(self.spark, f"{self.path(version)}/_layout.json")

    def _schema(self, version: int) -> StructType:
        return StructType.fromJson(self._layout(version)["schema"])

    def _live(self, before: int | None) -> list[int]:
        """Return the versions that have not been superseded by a later one."""
        live_versions = []
        upper_bound = math.inf if before is None else before
        while upper_bound > 0 and (markers := self._last_markers(upper_bound)):
            for version, start_version in reversed(markers.items()):
                if version < upper_bound:
                    live_versions = [version, *live_versions]
                    upper_bound = start_version
        return live_versions

    def _combine(
        self,
        versions: Sequence[int],
        scan: Callable[[Sequence[int]], DataFrame] | None = None,
    ) -> DataFrame:
        is_full_scan = scan is None
        scan = scan or self._scan
        if not self.keys or len(versions) == 1:
            return scan(versions).drop(VERSION_COLUMN)
        row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(self.keys)} ORDER BY {VERSION_COLUMN} DESC)"
        changes_df = scan(versions[1:])
        if len(versions) > 2:
            changes_df = (
                changes_df.withColumn("_age", F.expr(row_number_expr))
                .where("_age = 1")
                .drop("_age")
            )
        if is_full_scan:
            return changes_df.unionByName(
                anti_join(scan(versions[:1]), scan(versions[1:]), self.keys)
            ).drop(VERSION_COLUMN)
        return self._overlay(scan(versions[:1]), changes_df).drop(VERSION_COLUMN)

    def _scan(self, versions: Sequence[int]) -> DataFrame:
        return self._files(
            [self.path(version) for version in versions], self._schema(versions[-1])
        )

    def _files(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *folders, recursiveFileLookup=True
        )

    def _overlay(self, stored_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        return changes_df.unionByName(
            stored_df.join(changes_df.select(*self.keys), list(self.keys), "left_anti")
        )
