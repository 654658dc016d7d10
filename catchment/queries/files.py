"""Queries that validate, load and export text files and catalog tables."""

from pyspark.sql import DataFrame, SparkSession

from catchment.functions.formatting import (
    format_tuple,
    format_delimited,
    format_key_value,
)
from catchment.jobs import validation
from catchment.jobs.ranking import overwrite_edge_table
from catchment.queries.dataset import Dataset
from catchment.sources import sinks, text
from catchment.sources.catalog import TextTable
from catchment.sources.layouts import DEPARTMENT, EDGE, EMPLOYEE, POINT, READING


def validate_input_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw lines by file and parse status, writing malformed lines to a quarantine directory."""
    data = Dataset(spark, data_dir)
    tables = {name: data.table(name) for name in validation.LAYOUTS}
    return validation.validate_lines(tables, data.new_folder("quarantine"))


def split_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each point line into typed columns, setting malformed fields to null."""
    return POINT.lenient(Dataset(spark, data_dir).table("point_lines"))


def format_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each edge in every output format: ``a,b``, ``a b``, ``(a,b)`` and ``a<TAB>b``."""
    return (
        Dataset(spark, data_dir)
        .table("graph_edges")
        .select(
            format_delimited("src", "dst").alias("with_comma"),
            format_delimited("src", "dst", separator=" ").alias("with_space"),
            format_tuple("src", "dst").alias("in_brackets"),
            format_key_value("src", "dst").alias("with_tab"),
        )
    )


def scan_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every line of the edge files, setting malformed fields to null."""
    return text.scan_lenient(
        spark, Dataset(spark, data_dir).as_files("edge_lines"), EDGE
    )


def scan_untyped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every line of the employee files, with all fields as strings."""
    return text.scan_untyped(
        spark, Dataset(spark, data_dir).as_files("employee_lines"), EMPLOYEE
    )


def scan_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the vertex ID and neighbours from each well-formed line of the adjacency files."""
    return text.scan_adjacency(
        spark, Dataset(spark, data_dir).as_files("adjacency_lines")
    )


def sink_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the edge table as ``src,dst,batch_no`` lines and read them back."""
    data = Dataset(spark, data_dir)
    output_dir = data.new_folder()
    sinks.write_delimited(
        data.table("graph_edges").select("src", "dst", "batch_no"), output_dir
    )
    return text.read_lines(spark, output_dir).select("line")


def sink_key_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the readings with a non-null key as ``key<TAB>value`` lines and read them back losslessly."""
    data = Dataset(spark, data_dir)
    output_dir = data.new_folder()
    sinks.write_key_value(
        data.table("readings").where("key_id IS NOT NULL"), output_dir, "key_id", "val"
    )
    return text.read_key_values(spark, output_dir, READING.schema)


def sink_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the vertex table as ``(id,split_id)`` lines and read them back."""
    data = Dataset(spark, data_dir)
    output_dir = data.new_folder()
    sinks.write_lines(data.listed(), output_dir, format_tuple("id", "split_id"))
    return text.read_lines(spark, output_dir).select("line")


def table_recreate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the catalog table ``department_list`` if it exists, rebuild it from the department files and read it."""
    data = Dataset(spark, data_dir)
    table = TextTable(spark, "department_list", DEPARTMENT, data.new_folder("tables"))
    table.recreate()
    table.load(data.as_files("department_lines"))
    return table.read()


def table_load_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the reading files into the catalog table ``reading_list`` twice and return its rows."""
    data = Dataset(spark, data_dir)
    table = TextTable(spark, "reading_list", READING, data.new_folder("tables"))
    input_dir = data.as_files("reading_lines")
    table.create_if_missing()
    table.load(input_dir)
    table.load(input_dir)
    return table.read()


def edge_table_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the edge files into the catalog table ``edges``, overwrite it with a second load and return its rows."""
    data = Dataset(spark, data_dir)
    input_dir = data.as_files("edge_lines")
    storage_dir = data.new_folder("tables")
    overwrite_edge_table(spark, input_dir, storage=storage_dir)
    return overwrite_edge_table(spark, input_dir, storage=storage_dir)
