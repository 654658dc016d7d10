"""Handle data skew by detecting keys with too many rows for one task and salting them."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    expr,
    least,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from catchment.plans.lineage import materialize
from catchment.settings import SHUFFLE_PARTITIONS, SLICE_ROWS

# Expected number of sampled rows for a key exactly at the hot-key threshold.
_SAMPLES_PER_SLICE = 100


def compute_row_salt(df: DataFrame) -> Column:
    """Return a deterministic salt, hashed from each row's values and input partition ID.

    Including the partition ID spreads out even large numbers of exact duplicates. Unlike a random salt, it is
    stable across task retries, so no rows are lost or duplicated. Columns that Spark cannot hash are excluded.
    """
    hashable_cols = [
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    return xxhash64(*hashable_cols, spark_partition_id())


@dataclass(frozen=True)
class HotKeys:
    """The hot keys of the column ``key``. ``table`` holds each one's salt bucket count, or is None if there are none."""

    key: str
    table: DataFrame | None

    def __bool__(self) -> bool:
        return self.table is not None

    def hot_rows(self, df: DataFrame) -> DataFrame:
        """Return the rows with a hot key."""
        return df.join(broadcast(self.table), self._matches(), "semi")

    def ordinary_rows(self, df: DataFrame) -> DataFrame:
        """Return the rows without a hot key."""
        return df.join(broadcast(self.table), self._matches(), "anti")

    def scatter(self, df: DataFrame, salt_col: str) -> DataFrame:
        """Assign each row to one of its key's salt buckets, adding the bucket number as ``salt_col``."""
        return self._with_slices(df).select(
            *df.columns, pmod(compute_row_salt(df), "_slices").alias(salt_col)
        )

    def replicate(self, df: DataFrame, salt_col: str) -> DataFrame:
        """Replicate each row across all of its key's salt buckets, adding the bucket number as ``salt_col``."""
        all_salts = expr("explode(sequence(0L, _slices - 1))")
        return self._with_slices(df).select(*df.columns, all_salts.alias(salt_col))

    def _matches(self) -> Column:
        return col(self.key).eqNullSafe(col("_hot_key"))

    def _with_slices(self, df: DataFrame) -> DataFrame:
        return df.join(broadcast(self.table), self._matches(), "left").fillna(
            {"_slices": 1}
        )


def select_hot_keys(bucket_counts_df: DataFrame) -> DataFrame | None:
    """Materialize the keys that need more than one salt bucket (``_slices``), or return None if there are none.

    With P shuffle partitions, at most P keys can exceed the average partition size, and more than a few
    buckets per partition does not reduce skew further. The result is therefore capped at P rows for any input.
    """
    spark = bucket_counts_df.sparkSession
    num_partitions = SHUFFLE_PARTITIONS.of(spark)
    top_keys_df = (
        bucket_counts_df.where("_slices > 1")
        .orderBy(desc("_slices"))
        .limit(num_partitions)
    )
    hot_keys = materialize(
        top_keys_df.withColumn("_slices", least("_slices", lit(4 * num_partitions)))
    )
    if hot_keys.count:
        return hot_keys.rows
    hot_keys.discard()
    return None


def find_hot_keys(df: DataFrame, key: str) -> HotKeys:
    """Estimate the hot keys from a small sample. The estimate affects only the query plan, never the result."""
    rows_per_bucket = SLICE_ROWS.of(df.sparkSession)
    samples_per_bucket = min(rows_per_bucket, _SAMPLES_PER_SLICE)
    sample_df = df.select(col(key).alias("_hot_key")).sample(
        samples_per_bucket / rows_per_bucket, seed=0
    )
    bucket_counts_df = sample_df.groupBy("_hot_key").agg(
        expr(f"ceil(count(*) / {samples_per_bucket}) AS _slices")
    )
    return HotKeys(key, select_hot_keys(bucket_counts_df))
