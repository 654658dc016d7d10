"""Uniform random shuffle into exactly sized shards, using a hypergeometric communication matrix (Gustedt, 2003).

The input is split into *blocks* of consecutive rows, and each shard is split into *cells* of consecutive slots.
The matrix gives the number of rows each block sends to each cell, sampled from the distribution that a uniform
permutation induces. Each block randomly assigns its rows to cells according to its matrix row, a single exchange
moves them, and each cell permutes the rows it receives. Block and cell sizes are bounded regardless of table size,
and the full matrix is never materialized: each task derives the matrix rows it needs from the seed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import arrow_udf, col, expr, lit, row_number, xxhash64

from catchment.folders import publishing
from catchment.functions.arrays import array_literal
from catchment.llm.columns import pack_row, unpack_row
from catchment.operators.joins import lookup_join
from catchment.plans.lineage import CountedFrame, materialize
from catchment.sources.tables import create_local_dataframe


def sample_hypergeometric(
    rng: np.random.Generator, counts: np.ndarray, sample_size: int
) -> np.ndarray:
    """Draw ``sample_size`` items without replacement from per-category ``counts`` and return the sampled counts.

    Items are selected by Bernoulli trials, and further trials correct any surplus or shortfall. Every step treats
    all items equally, so the distribution is exact. NumPy's own sampler is limited to 10**9 items.
    """
    sampled = np.zeros_like(counts)
    while shortfall := sample_size - sampled.sum():
        candidates = counts - sampled if shortfall > 0 else sampled
        sampled += np.sign(shortfall) * rng.binomial(
            candidates, abs(shortfall) / candidates.sum()
        )
    return sampled


def _split_evenly(totals: np.ndarray, num_parts: int) -> np.ndarray:
    """Split each of ``totals`` into ``num_parts`` sizes that differ by at most one, largest first."""
    return (totals[:, None] + np.arange(num_parts)[::-1]) // num_parts


@dataclass(frozen=True)
class ShuffleConfig:
    """Shuffle parameters. The same config and input files give the same result on any cluster."""

    shards: int
    seed: int = 0
    block_rows: int = 1 << 16
    cell_rows: int = 1 << 15

    def __post_init__(self) -> None:
        if min(self.shards, self.block_rows, self.cell_rows) < 1 or self.seed < 0:
            raise ValueError(
                "shards, block_rows and cell_rows must be positive, and the seed not negative"
            )

    def cell_sizes(self, num_rows: int) -> np.ndarray:
        """Return the exact size of every cell, as a matrix with one row per shard."""
        (shard_sizes,) = _split_evenly(np.array([num_rows]), self.shards)
        return _split_evenly(shard_sizes, max(1, -(-shard_sizes[0] // self.cell_rows)))

    def matrix_row(self, num_rows: int, block: int) -> np.ndarray:
        """Return the number of rows that ``block`` sends to each cell.

        The block range is bisected repeatedly, and each split divides the cell capacity between the two halves
        using its own seed. All blocks therefore agree on the matrix, and each needs only O(log n) draws.
        """
        capacity = self.cell_sizes(num_rows).ravel()
        low, high = 0, -(-num_rows // self.block_rows)
        while high - low > 1:
            middle = (low + high) // 2
            rng = np.random.default_rng([self.seed, low, high])
            left_capacity = sample_hypergeometric(
                rng, capacity, (middle - low) * self.block_rows
            )
            capacity, low, high = (
                (left_capacity, low, middle)
                if block < middle
                else (capacity - left_capacity, middle, high)
            )
        return capacity

    def destinations(self, num_rows: int, block: int) -> np.ndarray:
        """Return the destination cell of each row in ``block``, randomly assigned according to its matrix row."""
        rows_per_cell = self.matrix_row(num_rows, block)
        rng = np.random.default_rng([self.seed, block, block + 1])
        return rng.permutation(
            np.repeat(np.arange(len(rows_per_cell), dtype=np.int32), rows_per_cell)
        )


def shard_table(spark: SparkSession, path: str, config: ShuffleConfig) -> DataFrame:
    """Assign each row of the Parquet table at ``path`` a ``shard`` and a ``slot``, contiguous from 0 per shard.

    Shard row counts differ by at most one. Rows are identified by file position rather than by value, so nulls,
    long texts, duplicate rows and hot keys have no effect, and a retried task assigns the same rows to the same
    cells. Existing ``shard`` or ``slot`` columns are replaced. An empty table returns no rows.
    """
    table = spark.read.parquet(path)
    metadata = table.metadataColumn("_metadata")
    packed = pack_row(
        table, file=metadata["file_path"], row_index=metadata["row_index"]
    )

    # Collects only one entry per file, like the file listing that Spark already holds on the driver.
    file_row_counts = dict(sorted(packed.groupBy("file").count().collect()))
    *row_offsets, num_rows = accumulate(file_row_counts.values(), initial=0)
    file_offsets = create_local_dataframe(
        spark,
        "file string, first_row bigint",
        {"file": list(file_row_counts), "first_row": row_offsets},
    )

    @arrow_udf("int")
    def assign_cells(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cached_destinations = lru_cache(maxsize=2)(config.destinations)
        for row_numbers in batches:
            blocks, positions = np.divmod(row_numbers.to_numpy(), config.block_rows)
            cells = np.empty(len(row_numbers), np.int32)
            for block in np.unique(blocks).tolist():
                cells[blocks == block] = cached_destinations(num_rows, block)[
                    positions[blocks == block]
                ]
            yield pa.array(cells)

    cell_sizes = config.cell_sizes(num_rows)
    numbered = lookup_join(
        packed, CountedFrame(file_offsets, len(file_row_counts)), "file"
    ).selectExpr("row", "first_row + row_index AS n")
    repartitioned = numbered.withColumn("cell", assign_cells("n")).repartitionById(
        cell_sizes.size, "cell"
    )
    slot_offsets = array_literal(
        (cell_sizes.cumsum(axis=1) - cell_sizes).ravel().tolist(), "bigint"
    )
    cell_window = Window.partitionBy("shard", "cell").orderBy(
        xxhash64(lit(config.seed), "n")
    )
    return unpack_row(
        repartitioned.withColumn("shard", expr(f"int(cell DIV {cell_sizes.shape[1]})")),
        shard=col("shard"),
        slot=slot_offsets[col("cell")] + row_number().over(cell_window) - 1,
    )


def shard_rows(df: DataFrame, config: ShuffleConfig) -> DataFrame:
    """Apply :func:`shard_table` to a DataFrame, materializing it first to give each row a stable position."""
    return shard_table(df.sparkSession, materialize(df).folder.path, config)


def write_shards(sharded: DataFrame, path: str, *, replace: bool = False) -> DataFrame:
    """Write one ``shard=<n>`` partition per shard and read them back. File name order matches slot order."""
    spark = sharded.sparkSession
    with publishing(spark, path, replace=replace) as staging_path:
        sharded.write.partitionBy("shard").parquet(staging_path)
    return spark.read.schema(sharded.schema).parquet(path)
