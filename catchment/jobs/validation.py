"""Validate raw text input before running a job in strict mode."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from catchment.folders import publishing
from catchment.plans.lineage import cached, materialize
from catchment.sources import layouts
from catchment.sources.text import read_numbered_lines

LAYOUTS = {
    "point_lines": layouts.POINT,
    "edge_lines": layouts.EDGE,
    "reading_lines": layouts.READING,
    "employee_lines": layouts.EMPLOYEE,
    "department_lines": layouts.DEPARTMENT,
    "adjacency_lines": layouts.ADJACENCY,
}


def validate_lines(
    datasets: Mapping[str, DataFrame], quarantine: str, *, replace: bool = False
) -> DataFrame:
    """Count lines by file and validation result, and write malformed lines to ``quarantine`` as Parquet.

    ``datasets`` maps names in :data:`LAYOUTS` to DataFrames of ``file_id``, ``line_no`` and ``line``. Returns one
    row per ``dataset``, ``file_id`` and ``verdict``, with the line count ``n`` and the ``first_line_no``.
    """
    is_malformed = col("verdict") != layouts.OK
    result_cols = [
        "dataset",
        "file_id",
        "line_no",
        "verdict",
        when(is_malformed, col("line")).alias("line"),
    ]
    validated = (
        LAYOUTS[name].check(lines).withColumn("dataset", lit(name))
        for name, lines in datasets.items()
    )
    results = reduce(
        DataFrame.union, (lines.select(*result_cols) for lines in validated)
    )
    with publishing(
        results.sparkSession, quarantine, replace=replace
    ) as staging_path, cached(results):
        results.where(is_malformed).hint("rebalance").write.parquet(staging_path)
        report = results.groupBy("dataset", "file_id", "verdict").agg(
            count("*").alias("n"), F.min("line_no").alias("first_line_no")
        )
        return materialize(report).rows


def validate_files(
    spark: SparkSession,
    dataset: str,
    path: str,
    quarantine: str,
    *,
    replace: bool = False,
) -> DataFrame:
    """Validate text files against a dataset's layout, quarantine malformed lines and count them per file."""
    if dataset not in LAYOUTS:
        raise ValueError(
            f"unknown dataset {dataset!r}; choose from {', '.join(LAYOUTS)}"
        )
    return validate_lines(
        {dataset: read_numbered_lines(spark, path)}, quarantine, replace=replace
    )
