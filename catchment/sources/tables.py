"""Helpers to load Parquet tables from a data directory and create small DataFrames from local data."""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Schema for text files stored as a table, with one row per line.
LINES_SCHEMA = "file_id bigint, line_no bigint, line string"

SCHEMAS = {
    "points": "point_id bigint, x double, y double, batch_no int",
    "centroids": "cid bigint, x double, y double",
    "graph_edges": "src bigint, dst bigint, seen_at timestamp, batch_no int",
    "graph_vertices": "id bigint, split_id bigint, line_no bigint",
    "readings": "key_id bigint, val double, seen_at timestamp, batch_no int",
    "point_lines": LINES_SCHEMA,
    "centroid_lines": "line_no bigint, line string",
    "adjacency_lines": LINES_SCHEMA,
    "edge_lines": LINES_SCHEMA,
    "reading_lines": LINES_SCHEMA,
    "employee_lines": LINES_SCHEMA,
    "department_lines": LINES_SCHEMA,
}


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, with its declared schema if it has one."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")


def create_local_dataframe(
    spark: SparkSession, schema: str, columns: Mapping[str, Sequence | np.ndarray]
) -> DataFrame:
    """Create a DataFrame from driver-side data, such as a fitted model. The optimizer knows its exact size."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    arrays = [pa.array(columns[field.name], field.type) for field in arrow_schema]
    return spark.createDataFrame(
        pa.Table.from_arrays(arrays, schema=arrow_schema), spark_schema
    )
