"""Truncate lineage by writing tables to the cluster's shared checkpoint directory.

A materialized table survives executor loss and keeps the query plan of an iterative job from growing.
Unlike ``DataFrame.checkpoint``, it is compressed, supports column pruning, and gives the optimizer
accurate size statistics.
"""

import tempfile
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast, expr

from catchment.folders import UniqueFolder
from catchment.settings import BROADCAST_ROWS

_SUCCESS_MARKER_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

# Scratch root directories, keyed by (application ID, checkpoint directory).
_scratch_roots: dict[tuple[str, str], UniqueFolder] = {}


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver process and can therefore access its local filesystem."""
    return spark.sparkContext.master == "local" or spark.sparkContext.master.startswith(
        "local["
    )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave that unset."""
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if is_local_mode(spark):
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")


def create_scratch_folder(spark: SparkSession, label: str) -> UniqueFolder:
    """Return a new scratch folder in shared storage that lasts until it is removed or the application exits."""
    checkpoint_dir = get_checkpoint_dir(spark)
    cache_key = (spark.sparkContext.applicationId, checkpoint_dir)
    if cache_key not in _scratch_roots:
        root = UniqueFolder(spark, f"{checkpoint_dir}/catchment")
        root.create()
        root.remove_at_exit()
        _scratch_roots[cache_key] = root
    return UniqueFolder(spark, f"{_scratch_roots[cache_key].path}/{label}")


@dataclass(frozen=True)
class CountedFrame:
    """A DataFrame with its exact row count, used to decide whether to broadcast it in a join."""

    rows: DataFrame
    count: int


@dataclass(frozen=True)
class MaterializedFrame(CountedFrame):
    """A DataFrame stored in a scratch folder, with the metrics observed during the write."""

    metrics: Mapping[str, Any]
    folder: UniqueFolder

    def discard(self) -> None:
        """Delete the underlying files. ``rows`` cannot be read afterwards."""
        self.folder.remove()


def write_counted(rows: DataFrame, path: str, **metrics: Column) -> dict[str, Any]:
    """Write Parquet to a new directory and return the row ``count`` and ``metrics`` observed in the same pass."""
    observation = Observation()
    metric_exprs = [
        expr("count(*) AS count"),
        *(metric.alias(name) for name, metric in metrics.items()),
    ]
    rows.observe(observation, *metric_exprs).write.option(
        _SUCCESS_MARKER_KEY, "false"
    ).parquet(path)
    return observation.get


def materialize(rows: DataFrame, **metrics: Column) -> MaterializedFrame:
    """Materialize ``rows`` to scratch storage, computing the ``metrics`` aggregates during the write."""
    spark = rows.sparkSession
    folder = create_scratch_folder(spark, "rows")
    observed = write_counted(rows, folder.path, **metrics)
    return MaterializedFrame(
        spark.read.schema(rows.schema).parquet(folder.path),
        observed["count"],
        observed,
        folder,
    )


@contextmanager
def materialized(rows: DataFrame) -> Iterator[MaterializedFrame]:
    """Context manager version of :func:`materialize` that deletes the files on exit."""
    frame = materialize(rows)
    try:
        yield frame
    finally:
        frame.discard()


def materialize_and_release(
    previous: MaterializedFrame | Sequence[MaterializedFrame],
    rows: DataFrame,
    **metrics: Column,
) -> MaterializedFrame:
    """Materialize ``rows`` (e.g. the next iteration's state), then discard the ``previous`` frames it derives from."""
    result = materialize(rows, **metrics)
    for frame in [previous] if isinstance(previous, MaterializedFrame) else previous:
        frame.discard()
    return result


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage. Unlike :func:`materialize`, this preserves partitioning and order."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(
            create_scratch_folder(spark, "checkpoints").path
        )
    return rows.checkpoint()


def union_materialized(frames: Sequence[MaterializedFrame]) -> CountedFrame:
    """Union materialized frames that share a schema, using a single scan."""
    first_df = frames[0].rows
    union_df = first_df.sparkSession.read.schema(first_df.schema).parquet(
        *(frame.folder.path for frame in frames)
    )
    return CountedFrame(union_df, sum(frame.count for frame in frames))


def is_broadcastable(spark: SparkSession, count: int) -> bool:
    """Return whether ``count`` narrow rows fit within the broadcast threshold."""
    return count <= BROADCAST_ROWS.of(spark)


def broadcast_if_small(rows: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint if ``max_rows``, a guaranteed upper bound on the row count, is within the threshold."""
    return broadcast(rows) if is_broadcastable(rows.sparkSession, max_rows) else rows


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` in memory or on disk and unpersist on exit. Spark recomputes any lost partitions."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
