"""Bucketed append table for streaming state, which a micro-batch can join against without shuffling the history."""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, pmod

from catchment.folders import qualify_path
from catchment.plans.lineage import CountedFrame, broadcast_if_small, is_broadcastable
from catchment.plans.skew import HotKeys, find_hot_keys
from catchment.settings import SHUFFLE_PARTITIONS, SLICE_ROWS
from catchment.sources.versioned import AppendTable

# Spark's limit on the number of buckets per table.
_MAX_BUCKETS = 100_000


class BucketedAppendTable(AppendTable):
    """An append table whose large version directories are bucketed and sorted by ``keys``.

    With a single key column, hot keys are salted to spread their rows across buckets. These directories are Spark
    bucketed tables, registered in the session catalog only while being written or opened.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        combine: Callable[[DataFrame], DataFrame] | None = None,
    ):
        super().__init__(spark, folder, schema, combine)
        self._spark = spark
        self._stored_schema = f"{schema}, _slice bigint"
        self._keys = list(keys)
        self._bucket_keys = [*keys, "_slice"]

    def join(self, probe: CountedFrame, version: int) -> DataFrame:
        """Inner join the table as of ``version`` with ``probe``, which must have one row per join key.

        A small probe side is broadcast, and only matching buckets are read. A large one is shuffled to match the
        bucketing. A version directory is shuffled only if it is smaller than the probe side or than one bucket.
        ``combine`` is not applied.
        """
        joined = [
            self._join_folder(probe, folder_version)
            for folder_version in self._folders(version)
        ]
        return (
            reduce(DataFrame.union, joined)
            if joined
            else self.read(-1).join(probe.rows.limit(0), self._keys)
        )

    def _join_folder(self, probe: CountedFrame, version: int) -> DataFrame:
        metadata = self.notes(version)
        path = self._versions.path(version)
        num_buckets = metadata.get("buckets", 1)
        can_broadcast = is_broadcastable(self._spark, probe.count)
        if num_buckets == 1 or (can_broadcast and probe.count >= num_buckets):
            return self._versions.load(version).join(
                broadcast_if_small(probe.rows, probe.count), self._keys
            )

        salted_df = probe.rows.withColumn("_slice", lit(0).cast("bigint"))
        if metadata["has_hot_keys"]:
            hot_keys = HotKeys(
                self._keys[0], self._spark.read.parquet(f"{path}/_hot/keys")
            )
            salted_df = hot_keys.replicate(probe.rows, "_slice")
        reader = self._spark.read.schema(self._stored_schema)
        if can_broadcast:
            bucket_ids = (
                salted_df.select(pmod(F.hash(*self._bucket_keys), lit(num_buckets)))
                .distinct()
                .collect()
            )
            file_suffixes = ",".join(f"{bucket_id:05d}" for (bucket_id,) in bucket_ids)
            pruned_df = reader.parquet(path, pathGlobFilter=f"*_{{{file_suffixes}}}.*")
            return pruned_df.drop("_slice").join(broadcast(probe.rows), self._keys)
        if metadata["count"] <= probe.count:
            return (
                reader.parquet(path).join(salted_df, self._bucket_keys).drop("_slice")
            )

        bucket_cols = ", ".join(self._bucket_keys)
        bucket_spec = f"CLUSTERED BY ({bucket_cols}) SORTED BY ({bucket_cols}) INTO {num_buckets} BUCKETS"
        with self._table_name() as name:
            ddl = f"CREATE TABLE {name} ({self._stored_schema}) USING parquet {bucket_spec} LOCATION {{path}}"
            self._spark.sql(ddl, path=qualify_path(self._spark, path))
            return (
                self._spark.table(name)
                .join(salted_df.hint("merge"), self._bucket_keys)
                .drop("_slice")
            )

    def _save(self, version: int, df: DataFrame) -> None:
        count = df.count()
        buckets = min(
            math.ceil(count / SLICE_ROWS.of(self._spark)),
            SHUFFLE_PARTITIONS.of(self._spark),
            _MAX_BUCKETS,
        )
        if buckets <= 1:
            super()._save(version, df)
            return
        hot_keys = find_hot_keys(df, self._keys[0]) if len(self._keys) == 1 else None
        salted_df = (
            hot_keys.scatter(df, "_slice")
            if hot_keys
            else df.withColumn("_slice", lit(0).cast("bigint"))
        )
        metadata = {"count": count, "buckets": buckets, "has_hot_keys": bool(hot_keys)}
        with self._versions.writing(
            version, metadata
        ) as path, self._table_name() as name:
            writer = salted_df.repartition(buckets, *self._bucket_keys).write.bucketBy(
                buckets, self._bucket_keys
            )
            writer.sortBy(self._bucket_keys).saveAsTable(
                name, "parquet", path=qualify_path(self._spark, path)
            )
            if hot_keys:
                hot_keys.table.write.parquet(f"{path}/_hot/keys")

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a unique name for an external table and drop the table on exit. Its data files are kept."""
        name = f"catchment_buckets_{uuid4().hex}"
        try:
            yield name
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {name}")
