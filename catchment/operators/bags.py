"""Collect each key's values into sorted lists.

A list is stored in a single row, and a row cannot exceed 2 GB. The chunked variants therefore split a key's list
into rows of bounded size, and work for groups of any size. The whole-list variants are for consumers that need
exactly one row per key. No aggregate or join in this library depends on either.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    collect_list,
    expr,
    flatten,
    isnotnull,
    sort_array,
    struct,
)

from catchment.functions.arrays import coalesce_to_empty_array
from catchment.operators.ordering import add_row_number_per_group
from catchment.plans.skew import HotKeys, find_hot_keys

CHUNK_SIZE = 1_000


def collect_sorted_chunks(
    df: DataFrame,
    key: str,
    value: str,
    chunk_size: int = CHUNK_SIZE,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Collect each key's non-null values, including duplicates, into consecutive chunks in ascending order.

    Returns ``key``, ``piece`` (the zero-based chunk index) and ``value`` as a list. Only a key's last chunk can
    have fewer than ``chunk_size`` values.
    """
    non_null_df = df.select(key, value).where(isnotnull(value))
    numbered = add_row_number_per_group(non_null_df, key, [value], "_place", hot)
    chunk_index = expr(f"(_place - 1) DIV {chunk_size} AS piece")
    return numbered.groupBy(key, chunk_index).agg(
        sort_array(collect_list(value)).alias(value)
    )


def concat_chunks(chunks: DataFrame, key: str, value: str) -> DataFrame:
    """Concatenate each key's chunks in order, returning one row per key."""
    sorted_chunks = sort_array(collect_list(struct("piece", value)))
    return chunks.groupBy(key).agg(flatten(sorted_chunks.getField(value)).alias(value))


def collect_sorted_lists(df: DataFrame, key: str, value: str) -> DataFrame:
    """Collect each key's non-null values into one ascending list in ``value``, omitting keys that have none.

    A hot key's values are sorted and chunked across many tasks; only the final concatenation runs in a single task.
    """

    def collect_sorted(values_df: DataFrame) -> DataFrame:
        return values_df.groupBy(key).agg(sort_array(collect_list(value)).alias(value))

    df = df.select(key, value).where(isnotnull(value))
    hot = find_hot_keys(df, key)
    if not hot:
        return collect_sorted(df)
    chunks = collect_sorted_chunks(hot.hot_rows(df), key, value, hot=hot)
    return collect_sorted(hot.ordinary_rows(df)).unionByName(
        concat_chunks(chunks, key, value)
    )


def cogroup_chunks(
    left: DataFrame, right: DataFrame, key: str, chunk_size: int = CHUNK_SIZE
) -> DataFrame:
    """Full outer join the sorted chunks of both inputs on non-null key and chunk index.

    Each input must have ``key`` and exactly one value column, and the value columns must have different names.
    A side with no matching chunk gets an empty list.
    """
    left_chunks, right_chunks = (
        collect_sorted_chunks(*_prepare_cogroup_input(df, key), chunk_size)
        for df in (left, right)
    )
    return _outer_join_chunks(left_chunks, right_chunks, [key, "piece"])


def cogroup(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Like :func:`cogroup_chunks`, but return one row with two complete lists per key."""
    left_lists, right_lists = (
        collect_sorted_lists(*_prepare_cogroup_input(df, key)) for df in (left, right)
    )
    return _outer_join_chunks(left_lists, right_lists, [key])


def _prepare_cogroup_input(df: DataFrame, key: str) -> tuple[DataFrame, str, str]:
    (value,) = (column for column in df.columns if column != key)
    return df.where(isnotnull(key)), key, value


def _outer_join_chunks(
    left: DataFrame, right: DataFrame, join_keys: list[str]
) -> DataFrame:
    joined = left.join(right, join_keys, "full")
    return joined.select(
        *join_keys,
        *(
            coalesce_to_empty_array(column).alias(column)
            for column in joined.columns
            if column not in join_keys
        ),
    )
