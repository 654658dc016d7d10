"""Compute the average per key from files of ``key,value`` lines."""

from pyspark.sql import DataFrame, SparkSession

from catchment.functions.formatting import format_key_value
from catchment.jobs.run import running
from catchment.operators.averages import mean_per_key
from catchment.sources.layouts import READING
from catchment.sources.text import read_lines


def average_per_key(
    spark: SparkSession,
    readings: str,
    output: str,
    *,
    strict: bool = False,
    replace: bool = False
) -> DataFrame:
    """Average the values of each key, and write key<TAB>mean lines in ascending key order."""
    with running(spark, output, strict=strict, replace=replace) as run:
        means = mean_per_key(
            run.accept("readings", read_lines(spark, readings), READING)
        )
        run.write(means.orderBy("key_id"), format_key_value("key_id", "mean"))
    return means
