"""Writers for text and Parquet output directories.

Each writer publishes its output only after the write completes, and fails if the path exists unless ``replace``
is set. Sort order is preserved across part files when they are read in file name order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, lit, when

from catchment.folders import publishing
from catchment.functions.formatting import format_delimited, format_key_value
from catchment.functions.tasks import row_index_in_partition
from catchment.operators.joins import lookup_join
from catchment.plans.lineage import materialize

_BYTE_ORDER_MARK = "\ufeff"


def format_text_lines(
    df: DataFrame, line: Column | str, *cols: str, starts_file: Column | bool = False
) -> DataFrame:
    """Select ``cols`` and a ``line`` column for the text writer.

    Readers strip a byte-order mark (BOM) at the start of a file. To preserve a line that starts with that character,
    an extra BOM is prepended if the line is the first in its partition or ``starts_file`` is true.
    """
    is_first = (row_index_in_partition() == 0) | starts_file
    needs_bom = col("is_first") & col("line").startswith(_BYTE_ORDER_MARK)
    escaped_line = when(needs_bom, concat(lit(_BYTE_ORDER_MARK), "line")).otherwise(
        col("line")
    )
    return (
        df.select(*cols, line, is_first)
        .toDF(*cols, "line", "is_first")
        .select(*cols, escaped_line.alias("line"))
    )


def write_lines(
    df: DataFrame, path: str, line: Column | str, *, replace: bool = False
) -> None:
    """Write one line of text per row."""
    with publishing(df.sparkSession, path, replace=replace) as staging_path:
        format_text_lines(df, line).write.text(staging_path)


def write_delimited(
    df: DataFrame, path: str, *, separator: str = ",", replace: bool = False
) -> None:
    """Write all columns as delimited text without a header or quoting. Nulls become empty fields."""
    write_lines(
        df, path, format_delimited(*df.columns, separator=separator), replace=replace
    )


def write_key_value(
    df: DataFrame,
    path: str,
    key: Column | str,
    value: Column | str,
    *,
    replace: bool = False
) -> None:
    """Write ``key<TAB>value`` lines, or only the key when the value is null."""
    write_lines(df, path, format_key_value(key, value), replace=replace)


def write_partitioned(
    df: DataFrame, path: str, partition_col: str, *, replace: bool = False
) -> None:
    """Write Parquet partitioned by ``partition_col``, so that each partition can be read independently.

    The rows are computed and shuffled once. Adaptive query execution then uses the actual partition sizes to write
    a small partition as one file and split a large one across many tasks.
    """
    with publishing(df.sparkSession, path, replace=replace) as staging_path:
        df.hint("rebalance", partition_col).write.partitionBy(partition_col).parquet(
            staging_path
        )


def restore_files(df: DataFrame, path: str, *, replace: bool = False) -> None:
    """Write a table of ``file_id``, ``line_no`` and ``line`` back to text files, in line order.

    Each file becomes a ``file_id=<id>`` directory of ordered part files, so large files are written in parallel.
    """
    starts_file = False
    if df.where(col("line").startswith(_BYTE_ORDER_MARK)).count():
        first_line_numbers = materialize(
            df.groupBy("file_id").agg(F.min("line_no").alias("first_line_no"))
        )
        df = lookup_join(df, first_line_numbers, "file_id")
        starts_file = expr("line_no = first_line_no")
    sorted_df = format_text_lines(
        df.orderBy("file_id", "line_no"), "line", "file_id", starts_file=starts_file
    )
    with publishing(df.sparkSession, path, replace=replace) as staging_path:
        sorted_df.write.partitionBy("file_id").text(staging_path)
