"""Helpers for reading file streams and running ``foreachBatch`` queries."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from catchment.plans.lineage import materialized

# State grows unbounded without a watermark, so keep it off-heap in RocksDB unless the session overrides this.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_parquet_stream(
    spark: SparkSession, input_dir: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files arriving in ``input_dir`` as a stream with an explicit schema."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_dir)


def create_stream_writer(
    stream: DataFrame, checkpoint_dir: str, interval: str | None
) -> DataStreamWriter:
    """Create a writer that triggers every ``interval`` or, if it is None, processes the available data and stops."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return stream.writeStream.option("checkpointLocation", checkpoint_dir).trigger(
        **trigger
    )


def for_each_batch(
    stream: DataFrame,
    folder: str,
    batch_fn: Callable[[DataFrame, int], None],
    interval: str | None,
) -> StreamingQuery:
    """Call ``batch_fn`` with each micro-batch and its ID. The last micro-batch may be replayed after a restart."""
    return (
        create_stream_writer(stream, f"{folder}/checkpoint", interval)
        .foreachBatch(batch_fn)
        .start()
    )


def for_each_update(
    aggregated_df: DataFrame,
    folder: str,
    batch_fn: Callable[[DataFrame, int], None],
    interval: str | None,
) -> StreamingQuery:
    """Like :func:`for_each_batch`, but for a streaming aggregation: ``batch_fn`` receives only the updated groups."""

    def process_batch(updates: DataFrame, batch_id: int) -> None:
        # Evaluating the micro-batch updates the state store. Materialize it so that this happens exactly once,
        # regardless of how ``batch_fn`` uses it.
        with materialized(updates) as batch:
            batch_fn(batch.rows, batch_id)

    with _with_default_settings(aggregated_df.sparkSession, _STATE_DEFAULTS):
        return (
            create_stream_writer(aggregated_df, f"{folder}/checkpoint", interval)
            .outputMode("update")
            .foreachBatch(process_batch)
            .start()
        )


@contextmanager
def _with_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` not already set. A streaming query copies the session config on start."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
