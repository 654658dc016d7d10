"""Performance settings read from the Spark session config. They affect query plans but never results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer Spark config option with a default value."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the value configured in ``spark``, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# Skew threshold: a key with more rows than this is a hot key, and is salted into slices of about this size.
SLICE_ROWS = Setting("spark.catchment.sliceRows", 250_000)

# Broadcast threshold: a narrow table is broadcast only if its row count is known and does not exceed this.
BROADCAST_ROWS = Setting("spark.catchment.broadcastRows", 1_000_000)

# Target number of edges per block when splitting a large graph. Each block must fit in one task's memory.
BLOCK_EDGES = Setting("spark.catchment.blockLinks", 2_000_000)

SHUFFLE_PARTITIONS = Setting("spark.sql.shuffle.partitions", 200)
