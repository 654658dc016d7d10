"""Streaming aggregation over readings with columns ``key_id``, ``val`` and ``seen_at``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count
from pyspark.sql.streaming import StreamingQuery

from catchment.functions.times import utc_hour
from catchment.operators.averages import filter_valid_readings
from catchment.sources.versioned import UpsertTable
from catchment.streaming.runner import for_each_update


class HourlyAverages:
    """Maintains ``n`` and ``mean`` per ``key_id`` and UTC ``hour_start`` in ``table``, including late-arriving rows."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        schema = "key_id bigint, hour_start timestamp, n bigint, mean double"
        self.table = UpsertTable(
            spark, f"{folder}/table", schema, ["key_id", "hour_start"]
        )

    def start(self, readings: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the streaming query, or resume it from its checkpoint."""
        hourly_averages = (
            filter_valid_readings(readings)
            .where("seen_at IS NOT NULL")
            .groupBy("key_id", utc_hour("seen_at").alias("hour_start"))
            .agg(count("*").alias("n"), avg("val").alias("mean"))
        )
        return for_each_update(
            hourly_averages, self._folder, self.table.upsert, interval
        )
