"""Replay a stored table as a stream, to backfill a streaming job or validate it against a batch job."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from catchment.streaming.runner import read_parquet_stream


def replay_as_stream(
    df: DataFrame, order_col: str, input_dir: str, num_chunks: int = 2
) -> Iterator[DataFrame]:
    """Append ``df`` to ``input_dir`` in chunks, yielding a stream over that directory after each chunk.

    Chunks are ascending ranges of the non-null integer column ``order_col``, so rows with the same value arrive
    together. A caller that runs its query to completion after each chunk stops and restarts it between chunks.
    """
    min_value, max_value = df.agg(F.min(order_col), F.max(order_col)).fillna(0).first()
    pending = df
    for chunk_no in range(1, num_chunks + 1):
        within_upper_bound = (
            col(order_col)
            <= min_value + (max_value - min_value) * chunk_no // num_chunks
        )
        pending.where(within_upper_bound).write.mode("append").parquet(input_dir)
        pending = df.where(~within_upper_bound)
        yield read_parquet_stream(df.sparkSession, input_dir, df.schema.toDDL())
