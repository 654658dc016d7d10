"""Readers for text files. A path may be a file, a glob or a directory, which is read recursively."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, length

from catchment.operators.ordering import add_row_number_bounded
from catchment.plans.lineage import broadcast_if_small, materialize
from catchment.sources.layouts import ADJACENCY, LineLayout, RecordLayout


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per line, with columns ``file``, ``block``, ``sequence`` and ``line``.

    ``block`` is the byte offset at which the task started reading the file, and ``sequence`` increases within a
    block. Their values depend on how Spark splits the file, but the order they define does not.
    """
    return spark.read.text(path, recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS sequence",
        "value AS line",
    )


def get_line_sort_keys() -> list[Column | str]:
    """Return sort keys that put :func:`read_lines` rows in input order, ``part-99999`` before ``part-100000``."""
    return [length("file"), "file", "block", "sequence"]


def read_numbered_lines(
    spark: SparkSession, path: str, *, across_files: bool = False
) -> DataFrame:
    """Read one row per line, with ``file_id`` (the file path), ``line_no`` (zero-based per file) and ``line``.

    Offsets come from a prefix sum of per-block line counts, so a large file is numbered in parallel.
    With ``across_files``, numbering continues from one file to the next in file name order.
    """
    lines_df = materialize(read_lines(spark, path)).rows
    blocks_df = lines_df.groupBy("file", "block").agg(
        count("*").alias("size"), F.min("sequence").alias("first")
    )
    window = (
        Window.orderBy(*get_line_sort_keys()[:-1])
        if across_files
        else Window.partitionBy("file").orderBy("block")
    )
    preceding_lines = F.sum("size").over(window) - col("size")
    offsets = materialize(
        blocks_df.select(
            "file", "block", (preceding_lines - col("first")).alias("shift")
        )
    )
    return lines_df.join(
        broadcast_if_small(offsets.rows, offsets.count), ["file", "block"]
    ).selectExpr("file AS file_id", "sequence + shift AS line_no", "line")


def add_byte_splits(lines_df: DataFrame, group_col: str, split_bytes: int) -> DataFrame:
    """Add a ``split`` index to materialized :func:`read_lines` rows that have their line size in ``bytes``.

    ``group_col`` identifies the file, or sequence of files, that a line belongs to. Each group is split every
    ``split_bytes``, or in half if that is smaller. A line is assigned to the split in which the previous line ends.
    Sizes are summed per block, so a large file is split in parallel, independently of Spark's input partitioning.
    """
    if split_bytes < 1:
        raise ValueError("split_bytes must be positive")
    sizes_df = lines_df.groupBy(group_col, "file", "block").agg(
        F.sum("bytes").alias("bytes")
    )
    offset = F.sum("bytes").over(
        Window.partitionBy(group_col).orderBy(*get_line_sort_keys()[:-1])
    ) - col("bytes")
    split_size = expr(
        f"greatest(least(sum(bytes) OVER (PARTITION BY {group_col}) DIV 2, {split_bytes}), 1) AS size"
    )
    blocks = materialize(
        sizes_df.select("file", "block", offset.alias("before"), split_size)
    )
    line_start_sql = (
        "before + sum(bytes) OVER (PARTITION BY file, block ORDER BY sequence) - bytes"
    )
    joined_df = lines_df.join(
        broadcast_if_small(blocks.rows, blocks.count), ["file", "block"]
    )
    return joined_df.selectExpr(
        *lines_df.columns, f"greatest({line_start_sql} - 1, 0) DIV size AS split"
    )


def read_small_file(spark: SparkSession, path: str, max_lines: int) -> DataFrame:
    """Read a side input as ``file``, zero-based ``line_no`` and ``line``. The query fails beyond ``max_lines``."""
    lines_df = add_row_number_bounded(
        read_lines(spark, path), get_line_sort_keys(), max_lines, f"lines in {path}"
    )
    return lines_df.selectExpr("file", "bigint(position - 1) AS line_no", "line")


def scan_strict(spark: SparkSession, path: str, layout: LineLayout) -> DataFrame:
    """Read typed rows, failing the query on an empty line or a missing or malformed field."""
    return layout.strict(read_lines(spark, path).select("line"))


def scan_lenient(
    spark: SparkSession, path: str, layout: RecordLayout, *, skip_blank: bool = False
) -> DataFrame:
    """Read typed rows, setting missing or malformed fields to null."""
    return layout.lenient(read_lines(spark, path).select("line"), skip_blank=skip_blank)


def scan_untyped(spark: SparkSession, path: str, layout: RecordLayout) -> DataFrame:
    """Read the layout's columns as strings, setting empty or missing fields to null."""
    return scan_lenient(spark, path, layout.untyped())


def scan_adjacency(spark: SparkSession, path: str) -> DataFrame:
    """Read valid adjacency lines as ``id`` and ``adjacent``, preserving neighbour order and duplicates."""
    return ADJACENCY.accepted(read_lines(spark, path).select("line"))


def read_key_values(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the numeric ``key<TAB>value`` lines written by a job."""
    return spark.read.csv(path, schema, sep="\t")
