"""Numbered Parquet snapshots that persist across applications, so jobs can resume after a restart."""

import json
import re
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from catchment import folders
from catchment.plans.lineage import write_counted

_COMMIT_MARKER = "_complete.json"


class SnapshotStore:
    """A single-writer store of snapshots in ``<folder>/<prefix>-00000``, ``<prefix>-00001``, and so on.

    A snapshot is committed by its marker file, which is written last. If the job is interrupted at any point,
    each snapshot is therefore either complete or ignored.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str, prefix: str):
        self._spark = spark
        self._folder = folder
        self._schema = StructType.fromDDL(schema)
        self._label = prefix

    def path(self, snapshot_id: int) -> str:
        """Return the directory of a snapshot."""
        return f"{self._folder}/{self._label}-{snapshot_id:05d}"

    def is_complete(self, snapshot_id: int) -> bool:
        """Return whether the snapshot has been committed."""
        return folders.exists(self._spark, f"{self.path(snapshot_id)}/{_COMMIT_MARKER}")

    def latest(self) -> int | None:
        """Return the id of the latest committed snapshot, or ``None`` if there is none."""
        pattern = re.compile(rf"{re.escape(self._label)}-(\d+)")
        matches = map(
            pattern.fullmatch, folders.list_child_names(self._spark, self._folder)
        )
        snapshot_ids = sorted(
            (int(match[1]) for match in matches if match), reverse=True
        )
        return next(filter(self.is_complete, snapshot_ids), None)

    def save(
        self,
        snapshot_id: int,
        df: DataFrame,
        metadata: Mapping[str, Any] | None = None,
        **metrics: Column,
    ) -> None:
        """Write ``df`` as a snapshot, along with small JSON ``metadata`` and ``metrics`` aggregated over its rows."""
        commit_metadata = dict(metadata or {})
        with self.writing(snapshot_id, commit_metadata) as path:
            commit_metadata |= write_counted(df.to(self._schema), path, **metrics)

    @contextmanager
    def writing(self, snapshot_id: int, metadata: Mapping[str, Any]) -> Iterator[str]:
        """Yield the directory to write a snapshot to, and commit on success. Fail if it is already committed."""
        if self.is_complete(snapshot_id):
            raise FileExistsError(f"{self.path(snapshot_id)} is already complete")
        folders.backup_if_exists(self._spark, self.path(snapshot_id))
        yield self.path(snapshot_id)
        folders.write_note(
            self._spark,
            f"{self.path(snapshot_id)}/{_COMMIT_MARKER}",
            json.dumps(metadata),
        )

    def notes(self, snapshot_id: int) -> dict[str, Any]:
        """Return the metadata and metrics saved with a snapshot, including its row ``count``."""
        return json.loads(
            folders.read_text_file(
                self._spark, f"{self.path(snapshot_id)}/{_COMMIT_MARKER}"
            )
        )

    def load(self, snapshot_id: int) -> DataFrame:
        """Read one snapshot, failing if it is missing or uncommitted."""
        if not self.is_complete(snapshot_id):
            raise FileNotFoundError(
                f"{self.path(snapshot_id)} is missing or incomplete"
            )
        return self.load_all([snapshot_id])

    def load_all(self, snapshot_ids: Iterable[int]) -> DataFrame:
        """Read several snapshots as one DataFrame. The caller must ensure that they are committed."""
        paths = [self.path(snapshot_id) for snapshot_id in snapshot_ids]
        return self._spark.read.schema(self._schema).parquet(*paths)
