"""Rank nodes by in-degree from files of ``src,dst`` lines. Malformed fields become null and do not fail the job."""

from pyspark.sql import DataFrame, SparkSession

from catchment.operators.graph.degrees import rank_by_in_degree
from catchment.sources.catalog import TextTable
from catchment.sources.layouts import EDGE, INTEGER, RecordLayout
from catchment.sources.sinks import write_delimited
from catchment.sources.text import scan_lenient

_ID_NODE_LAYOUT = RecordLayout(id=INTEGER, node=INTEGER)


def rank_files(
    spark: SparkSession, graph: str, output: str, *, replace: bool = False
) -> DataFrame:
    """Rank all nodes by in-degree, and write node,cnt lines globally sorted by rank across the output files."""
    ranking = rank_by_in_degree(scan_lenient(spark, graph, EDGE, skip_blank=True))
    write_delimited(ranking, output, replace=replace)
    return ranking


def rank_table(
    spark: SparkSession, graph: str, *, table: str = "graph", storage: str | None = None
) -> DataFrame:
    """Recreate an (id, node) table from edge files, and rank its nodes by in-degree."""
    edge_table = TextTable(spark, table, _ID_NODE_LAYOUT, storage)
    edge_table.recreate()
    edge_table.load(graph, skip_blank=True)
    return rank_by_in_degree(edge_table.read(), "node")


def overwrite_edge_table(
    spark: SparkSession, graph: str, *, table: str = "edges", storage: str | None = None
) -> DataFrame:
    """Overwrite a (src, dst) table with the contents of edge files, creating the table if it does not exist."""
    edge_table = TextTable(spark, table, EDGE, storage)
    edge_table.create_if_missing()
    edge_table.load(graph, skip_blank=True)
    return edge_table.read()
