"""Versioned Parquet tables with exactly-once batch writes, for incremental and streaming jobs.

Versions are consecutive and start at 0. Writing an existing version is a no-op, so replaying a batch after a
restart is idempotent. Committed data is immutable, so readers always see a complete version.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct

from catchment.sources.snapshots import SnapshotStore

# Number of versions between full snapshots of an upsert table. This bounds read amplification.
_COMPACTION_INTERVAL = 8

# An append table compacts this many directories, each spanning the same number of versions, into one.
_FOLDERS_PER_MERGE = 4


class _VersionedTable:
    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self._versions = SnapshotStore(spark, folder, schema, "version")

    def version(self) -> int:
        """Return the current version, or -1 before the first write."""
        latest = self._versions.latest()
        return -1 if latest is None else latest

    def has(self, version: int) -> bool:
        """Return whether ``version`` has been committed."""
        return self._versions.is_complete(version)

    def notes(self, version: int) -> dict[str, Any]:
        """Return the metadata committed with ``version``, or an empty dict for version -1."""
        return self._versions.notes(version) if version >= 0 else {}

    def _is_due(self, version: int) -> bool:
        if version > 0 and not self.has(version - 1):
            raise ValueError(
                f"cannot write {self._versions.path(version)} before the version that precedes it"
            )
        return not self.has(version)


class AppendTable(_VersionedTable):
    """An append-only versioned table with tiered compaction.

    The directory of every 4th version also includes the previous 3 versions, that of every 16th the previous 15,
    and so on, which keeps read and write amplification logarithmic. ``combine`` reduces rows during compaction and
    reads, for tables in which later rows supersede earlier ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        combine: Callable[[DataFrame], DataFrame] | None = None,
    ):
        super().__init__(spark, folder, schema)
        self._combine = combine or (lambda df: df)

    def append(self, df: DataFrame, version: int) -> None:
        """Append ``df`` as ``version``. Do nothing if that version is already committed."""
        if self._is_due(version):
            if versions_to_compact := set(self._folders(version - 1)) - set(
                self._folders(version)
            ):
                df = self._combine(
                    self._versions.load_all(versions_to_compact).unionByName(df)
                )
            self._save(version, df)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version``, which defaults to the current version."""
        return self._combine(
            self._versions.load_all(
                self._folders(self.version() if version is None else version)
            )
        )

    def superseded(self) -> list[str]:
        """List the directories not needed to read or replay the current version, for a retention job to delete."""
        current_version = self.version()
        live_versions = {
            *self._folders(current_version),
            *self._folders(current_version - 1),
        }
        return [
            self._versions.path(version)
            for version in range(current_version)
            if version not in live_versions
        ]

    def _save(self, version: int, df: DataFrame) -> None:
        self._versions.save(version, df)

    @staticmethod
    def _folders(version: int) -> list[int]:
        """Return the versions whose directories together contain every row up to ``version`` exactly once."""
        folder_versions, span = [], 1
        while version >= 0:
            while (version + 1) % (span * _FOLDERS_PER_MERGE) == 0:
                span *= _FOLDERS_PER_MERGE
            folder_versions.append(version)
            version -= span
        return folder_versions


class UpsertTable(_VersionedTable):
    """A merge-on-read table with one row per non-null key. Most versions store only the changed rows."""

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, keys: Sequence[str]
    ):
        super().__init__(spark, folder, schema)
        self._keys = list(keys)

    def upsert(
        self,
        updates_df: DataFrame,
        version: int,
        metadata: Mapping[str, Any] | None = None,
    ) -> None:
        """Upsert ``updates_df``, which must have one row per key. Do nothing if ``version`` is already committed."""
        if not self._is_due(version):
            return
        if version > 0 and version % _COMPACTION_INTERVAL == 0:
            updates_df = self._overlay(self.read(version - 1), updates_df)
        self._versions.save(version, updates_df, metadata)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version``, which defaults to the current version."""
        target = self.version() if version is None else version
        if target < 0:
            return self._versions.load_all([])
        base = target - target % _COMPACTION_INTERVAL
        base_df = self._versions.load(base)
        return (
            base_df
            if base == target
            else self._overlay(base_df, self._newest(range(base + 1, target + 1)))
        )

    def superseded(self) -> list[str]:
        """List the directories not needed to read the current version, for a retention job to delete."""
        latest = max(self.version(), 0)
        return [
            self._versions.path(version)
            for version in range(latest - latest % _COMPACTION_INTERVAL)
        ]

    def _newest(self, versions: range) -> DataFrame:
        if len(versions) == 1:
            return self._versions.load(versions[0])
        deltas = (
            self._versions.load(version).withColumns(
                {"_row": struct("*"), "_version": lit(version)}
            )
            for version in versions
        )
        latest_df = (
            reduce(DataFrame.union, deltas)
            .groupBy(*self._keys)
            .agg(max_by("_row", "_version").alias("_row"))
        )
        return latest_df.select("_row.*")

    def _overlay(self, base_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return (
            base_df.join(updates_df, self._keys, "anti")
            .unionByName(updates_df)
            .select(*base_df.columns)
        )
