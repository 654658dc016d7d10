"""Look up built-in queries by name and save their results."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from catchment.folders import publishing
from catchment.queries import (
    clusters,
    degrees,
    files,
    kmeans,
    partitioning,
    readings,
    staff,
    streams,
    structure,
)

_MODULES = (
    kmeans,
    clusters,
    partitioning,
    degrees,
    structure,
    staff,
    readings,
    files,
    streams,
)


def get_all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def save_query(
    spark: SparkSession, name: str, data_dir: str, output: str, *, replace: bool = False
) -> DataFrame:
    """Run a built-in query on a directory of Parquet tables and write the result as Parquet."""
    queries = get_all_queries()
    if name not in queries:
        raise ValueError(f"unknown query {name!r}; choose from {', '.join(queries)}")
    with publishing(spark, output, replace=replace) as staging_path:
        result_df = queries[name](spark, data_dir)
        result_df.write.parquet(staging_path)
    return spark.read.schema(result_df.schema).parquet(output)
