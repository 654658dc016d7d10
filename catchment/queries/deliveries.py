"""Simulate daily incremental loads into a running-sums table by replaying stored batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from catchment.operators.running_sums import RunningSums


def merge_batches_with_retry(
    table: RunningSums, df: DataFrame, aggregate_fn: Callable[[DataFrame], DataFrame]
) -> None:
    """Backfill all earlier batches, then merge the latest batch twice to simulate a scheduler retry."""
    latest_batch_no = lit(df.agg(F.max("batch_no")).first()[0])
    table.merge(df.where(col("batch_no") < latest_batch_no), aggregate_fn)
    for _ in range(2):
        table.merge(df.where(col("batch_no") == latest_batch_no), aggregate_fn)
