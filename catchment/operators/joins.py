"""Equi-joins that handle data skew by salting hot keys."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    percentile_approx,
    pmod,
    struct,
    xxhash64,
)

from catchment.functions.arrays import array_literal, find_range_index
from catchment.plans.lineage import CountedFrame, is_broadcastable
from catchment.plans.skew import HotKeys, find_hot_keys, select_hot_keys
from catchment.settings import SHUFFLE_PARTITIONS, SLICE_ROWS

_SALT_COLUMNS = ["_down", "_across"]

# Minimum expected number of sampled rows on the larger side of a key at the hot-key threshold.
_SAMPLES_PER_HOT_SIDE = 10


def inner_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join ``left`` and ``right`` on ``key``. Null keys never match.

    A key with too many matches for one task is salted on both sides, forming a grid in which each pair of
    salt buckets is joined in its own task. Adaptive query execution cannot handle this case, because it sees
    only the input sizes, while a key duplicated on both sides multiplies the output.
    """
    left, right, salt_grid = _salt_join_inputs(left, right, key)
    if salt_grid is None:
        return left.join(right, key)
    join_keys = [key, *_SALT_COLUMNS]
    if not salt_grid.where("least(lefts, rights) > 1").isEmpty():
        # The output is much larger than the inputs, so repartition by the salted key even if the inputs look small.
        left, right = (
            side.repartition(SHUFFLE_PARTITIONS.of(side.sparkSession), *join_keys)
            for side in (left, right)
        )
    return left.join(right, join_keys).drop(*_SALT_COLUMNS)


def sorted_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Like :func:`inner_join`, but sorted ascending by a numeric ``key``. Shuffles only the inputs, never the output.

    Both inputs are range-partitioned on the same boundaries, and each partition is sort-merge joined. A hot key's
    salt buckets span several partitions.
    """
    left, right, salt_grid = _salt_join_inputs(left, right, key)
    salt_cols = [] if salt_grid is None else _SALT_COLUMNS
    range_key = col(key).cast("double") + (
        pmod(xxhash64(*salt_cols), lit(1 << 20)) / (1 << 20) if salt_cols else 0
    )
    num_partitions = SHUFFLE_PARTITIONS.of(left.sparkSession)
    quantiles = array_literal(
        (i / num_partitions for i in range(num_partitions)), "double"
    )
    range_keys_df = left.select(range_key.alias("place")).union(right.select(range_key))
    (lower_bounds,) = range_keys_df.agg(
        percentile_approx("place", quantiles, max(1_000, 10 * num_partitions))
    ).first()
    left, right = (
        side.withColumn(
            "_range", find_range_index(range_key, lower_bounds or [0])
        ).repartitionById(num_partitions, "_range")
        for side in (left, right)
    )
    joined = left.join(right.hint("merge"), ["_range", key, *salt_cols])
    return joined.sortWithinPartitions("_range", key).drop("_range", *salt_cols)


def _salt_join_inputs(
    left: DataFrame, right: DataFrame, key: str
) -> tuple[DataFrame, DataFrame, DataFrame | None]:
    """Return both salted inputs and the salt grid, or the unchanged inputs and None if there are no hot keys."""
    salt_grid = _build_salt_grid(left, right, key)
    if salt_grid is not None:
        left_buckets = HotKeys(
            key, salt_grid.selectExpr("_hot_key", "_down AS _slices")
        )
        right_buckets = HotKeys(
            key, salt_grid.selectExpr("_hot_key", "ceil(_slices / _down) AS _slices")
        )
        left = right_buckets.replicate(left_buckets.scatter(left, "_down"), "_across")
        right = left_buckets.replicate(right_buckets.scatter(right, "_across"), "_down")
    return left, right, salt_grid


def _build_salt_grid(left: DataFrame, right: DataFrame, key: str) -> DataFrame | None:
    """Return each hot key's number of grid cells and the number of left salt buckets that minimizes replication.

    Row counts are estimated from a sample. A key with more than ``SLICE_ROWS`` matches must have more than
    sqrt(``SLICE_ROWS``) rows on one side, which determines the sample fraction.
    """
    fraction = min(
        1.0, _SAMPLES_PER_HOT_SIDE / math.sqrt(SLICE_ROWS.of(left.sparkSession))
    )
    tagged_keys = (
        left.select(key, lit(True))
        .union(right.select(key, lit(False)))
        .toDF("_hot_key", "is_left")
    )
    sample = tagged_keys.where("_hot_key IS NOT NULL").sample(fraction, seed=0)
    estimated_counts = sample.groupBy("_hot_key").agg(
        expr(f"greatest(count_if(is_left) / {fraction}D, 1) AS lefts"),
        expr(f"greatest(count_if(NOT is_left) / {fraction}D, 1) AS rights"),
    )
    num_cells = expr(f"ceil(lefts * rights / {SLICE_ROWS.of(left.sparkSession)})")
    hot_keys = select_hot_keys(estimated_counts.withColumn("_slices", num_cells))
    if hot_keys is None:
        return None
    return hot_keys.withColumn(
        "_down", expr("least(_slices, ceil(sqrt(_slices * lefts / rights)))")
    )


def lookup_join(
    df: DataFrame,
    lookup: CountedFrame,
    key: str,
    how: str = "inner",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` with ``lookup``, which must have at most one row per key.

    A small lookup is broadcast. A large one is shuffled, with the row for each hot key replicated to all of that
    key's salt buckets. ``how`` is ``inner``, ``left`` or ``anti``. If given, ``keys_like`` is used to detect hot
    keys; it should have the same keys as ``df`` and be cheaper to scan.
    """
    if is_broadcastable(df.sparkSession, lookup.count):
        return df.join(broadcast(lookup.rows), key, how)
    hot_keys = find_hot_keys(df if keys_like is None else keys_like, key)
    if not hot_keys:
        return df.join(lookup.rows, key, how)
    replicated_lookup = hot_keys.replicate(lookup.rows, "_slice")
    return (
        hot_keys.scatter(df, "_slice")
        .join(replicated_lookup, [key, "_slice"], how)
        .drop("_slice")
    )


def union_tagged(key: str, **inputs: DataFrame) -> DataFrame:
    """Union DataFrames with different schemas that share the column ``key``.

    Each output row has its ``key``, a ``tag`` with the zero-based index of its input, and one struct column per
    input, named after that input. Only the struct for the row's own input is non-null.
    """
    result = None
    for tag, (name, df) in enumerate(inputs.items()):
        record = struct(*(column for column in df.columns if column != key))
        tagged = df.select(key, lit(tag).alias("tag"), record.alias(name))
        result = (
            tagged
            if result is None
            else result.unionByName(tagged, allowMissingColumns=True)
        )
    return result
