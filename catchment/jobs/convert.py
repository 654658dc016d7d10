"""Convert between the adjacency-list and edge-list text formats, so any graph job can read any graph."""

from pyspark.sql import DataFrame, SparkSession

from catchment.functions.formatting import format_adjacency_line, format_delimited
from catchment.jobs.run import running
from catchment.operators.graph.adjacency import (
    MAX_NEIGHBOURS_PER_LINE,
    build_adjacency_chunks,
    explode_adjacency_lists,
)
from catchment.sources.layouts import ADJACENCY, EDGE
from catchment.sources.sinks import write_lines
from catchment.sources.text import read_lines


def write_edge_list(
    lines: DataFrame,
    output: str,
    *extra_cols: str,
    strict: bool = False,
    replace: bool = False,
) -> DataFrame:
    """Write adjacency lines (``file``, ``line``) as ``src,dst`` lines, and return the edges with ``extra_cols``."""
    with running(lines.sparkSession, output, strict=strict, replace=replace) as run:
        edges = explode_adjacency_lists(
            run.accept("graph", lines, ADJACENCY, *extra_cols), *extra_cols
        )
        run.write(edges, format_delimited("src", "dst"))
    return edges


def write_adjacency(
    edges: DataFrame,
    output: str,
    *,
    line_neighbours: int = MAX_NEIGHBOURS_PER_LINE,
    replace: bool = False,
) -> DataFrame:
    """Write edges as ``id,n1,n2,...`` lines, and return the result of :func:`build_adjacency_chunks`.

    Adjacency lists longer than ``line_neighbours`` span multiple lines. The partitioning jobs merge them again, but
    count each line separately when selecting seeds from the start of a split.
    """
    chunks = build_adjacency_chunks(edges, line_neighbours)
    write_lines(
        chunks, output, format_adjacency_line("id", "adjacent"), replace=replace
    )
    return chunks


def adjacency_to_edges(
    spark: SparkSession,
    graph: str,
    output: str,
    *,
    strict: bool = False,
    replace: bool = False,
) -> DataFrame:
    """Convert adjacency files into edge-list files that the in-degree jobs can read."""
    return write_edge_list(
        read_lines(spark, graph), output, strict=strict, replace=replace
    )


def edges_to_adjacency(
    spark: SparkSession,
    graph: str,
    output: str,
    *,
    line_neighbours: int = MAX_NEIGHBOURS_PER_LINE,
    strict: bool = False,
    replace: bool = False,
) -> DataFrame:
    """Convert edge-list files into adjacency files that the partitioning jobs can read.

    See :func:`write_adjacency` for how adjacency lists longer than ``line_neighbours`` are handled.
    """
    with running(spark, output, strict=strict, replace=replace) as run:
        chunks = build_adjacency_chunks(
            run.accept("graph", read_lines(spark, graph), EDGE), line_neighbours
        )
        run.write(chunks, format_adjacency_line("id", "adjacent"))
    return chunks
