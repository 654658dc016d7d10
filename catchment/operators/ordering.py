"""Sorting, row numbering and top-n selection that never process a whole table or a hot group in a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    raise_error,
    spark_partition_id,
    when,
)

from catchment.functions.arrays import array_literal
from catchment.functions.tasks import row_index_in_partition
from catchment.plans.lineage import checkpoint_rows, materialize
from catchment.plans.skew import HotKeys, find_hot_keys, compute_row_salt

Keys = Sequence[Column | str]


def sort_balanced(df: DataFrame, order_by: Keys) -> DataFrame:
    """Sort globally, salting ties so that a hot value can be split across adjacent partitions."""
    return (
        df.withColumn("_spread", compute_row_salt(df))
        .orderBy(*order_by, "_spread")
        .drop("_spread")
    )


def add_row_number(
    df: DataFrame, order_by: Keys, output_col: str = "position"
) -> DataFrame:
    """Add a global 1-based row number, ordered by ``order_by``.

    Each range partition is numbered locally, then offset by the row count of the preceding partitions. The
    partitions are materialized because Spark would choose different range boundaries if it sorted again.
    """
    return _numbered(materialize(_range_partition(df, order_by)).rows, output_col)


def sort_with_row_number(
    df: DataFrame, order_by: Keys, output_col: str = "position"
) -> DataFrame:
    """Like :func:`add_row_number`, but also return the rows in that order, without a second sort."""
    return _numbered(checkpoint_rows(_range_partition(df, order_by)), output_col)


def _range_partition(df: DataFrame, order_by: Keys) -> DataFrame:
    return sort_balanced(df, order_by).withColumns(
        {"_range": spark_partition_id(), "_place": row_index_in_partition()}
    )


def _numbered(partitioned_df: DataFrame, output_col: str) -> DataFrame:
    partition_sizes = dict(partitioned_df.groupBy("_range").count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=1,
    )
    row_number = array_literal(offsets, "bigint")[col("_range")] + col("_place")
    return partitioned_df.select("*", row_number.alias(output_col)).drop(
        partitioned_df["_range"], partitioned_df["_place"]
    )


def add_row_number_per_group(
    df: DataFrame,
    key: str,
    order_by: Keys,
    output_col: str = "position",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add a 1-based row number within each ``key``, ordered by ``order_by``.

    Hot keys are numbered with a range sort across many tasks, and all other keys with a window function.
    """
    hot = find_hot_keys(df, key) if hot is None else hot
    window_row_number = (
        F.row_number().over(Window.partitionBy(key).orderBy(*order_by)).cast("bigint")
    )
    if not hot:
        return df.withColumn(output_col, window_row_number)

    globally_numbered = add_row_number(hot.hot_rows(df), [key, *order_by], "_overall")
    group_offsets = globally_numbered.groupBy(col(key).alias("_key")).agg(
        F.min("_overall").alias("_first")
    )
    numbered_hot_rows = globally_numbered.join(
        broadcast(group_offsets), col(key).eqNullSafe(col("_key"))
    ).select(*df.columns, expr("_overall - _first + 1").alias(output_col))
    return (
        hot.ordinary_rows(df)
        .withColumn(output_col, window_row_number)
        .unionByName(numbered_hot_rows)
    )


def get_top_n(
    df: DataFrame, order_by: Keys, n: int, output_col: str = "position"
) -> DataFrame:
    """Return the top ``n`` rows by ``order_by``, numbered from 1. Each task emits only its local top ``n``."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn(output_col, F.row_number().over(Window.orderBy(*order_by)))
    )


def add_row_number_bounded(
    df: DataFrame,
    order_by: Keys,
    max_rows: int,
    description: str,
    output_col: str = "position",
) -> DataFrame:
    """Add a 1-based row number to a small table, ordered by ``order_by``.

    Reading more than ``max_rows`` rows raises an error, whose message uses ``description`` to name the rows.
    """
    checked_row_number = when(col(output_col) <= max_rows, col(output_col)).otherwise(
        raise_error(f"more than {max_rows} {description}")
    )
    return get_top_n(df, order_by, max_rows + 1, output_col).withColumn(
        output_col, checked_row_number
    )


def get_top_n_per_group(
    df: DataFrame, group_by: Keys, order_by: Keys, n: int, output_col: str = "position"
) -> DataFrame:
    """Return the top ``n`` rows of each group by ``order_by``, numbered from 1.

    Each task emits only its local top ``n`` rows per group, so hot groups are truncated before the shuffle.
    Spark applies this optimization automatically for a small ``n``; for a larger one it is done explicitly here.
    """

    def filter_top_n(candidates: DataFrame, partition_by: Keys) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_by).orderBy(*order_by)
        )
        return candidates.withColumn(output_col, row_number).where(col(output_col) <= n)

    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = filter_top_n(
            df.withColumn("_task", spark_partition_id()), [*group_by, "_task"]
        ).drop("_task", output_col)
    return filter_top_n(df, group_by)
