"""Vertex degree and ranking queries. Duplicate edges and self-loops are counted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from catchment.jobs import ranking as jobs
from catchment.operators.graph import degrees
from catchment.operators.graph.pagerank import compute_pagerank as pagerank_scores
from catchment.operators.ordering import sort_with_row_number
from catchment.queries.dataset import Dataset
from catchment.sources.layouts import INTEGER, RecordLayout
from catchment.sources.text import read_numbered_lines

_NODE_COUNT_LAYOUT = RecordLayout(node=INTEGER, cnt=INTEGER)


def in_degree_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the destination nodes of the edge table by descending in-degree."""
    return degrees.rank_by_in_degree(Dataset(spark, data_dir).table("graph_edges"))


def in_degree_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ranking job on the edge files. ``position`` is the 1-based line number across its output files."""
    data = Dataset(spark, data_dir)
    output_dir = data.new_folder()
    jobs.rank_files(spark, data.as_files("edge_lines"), output_dir)
    ranking_df = _NODE_COUNT_LAYOUT.lenient(
        read_numbered_lines(spark, output_dir, across_files=True)
    )
    return ranking_df.selectExpr("line_no + 1 AS position", "node", "cnt")


def in_degree_ranking_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recreate the catalog table ``graph`` from the edge files and rank its nodes by in-degree."""
    data = Dataset(spark, data_dir)
    return jobs.rank_table(
        spark, data.as_files("edge_lines"), storage=data.new_folder("tables")
    )


def order_by_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the source nodes by descending out-degree and add each one's ``position``."""
    out_degrees_df = degrees.compute_in_degrees(Dataset(spark, data_dir).edges(), "src")
    return sort_with_row_number(out_degrees_df, [desc("cnt"), "node"])


def in_degree_top_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 nodes by in-degree with their share of all edges."""
    return degrees.get_top_nodes(Dataset(spark, data_dir).table("graph_edges"))


def in_degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the in-degree distribution over all vertices, to assess the graph's skew."""
    data = Dataset(spark, data_dir)
    return degrees.compute_in_degree_distribution(data.listed(), data.edges())


def vertex_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vertex's in-degree and out-degree, with and without duplicate edges."""
    data = Dataset(spark, data_dir)
    return degrees.compute_vertex_degrees(data.listed(), data.edges())


def approx_distinct_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each node's number of distinct sources, i.e. its in-degree ignoring duplicate edges."""
    return degrees.estimate_distinct_sources(Dataset(spark, data_dir).edges())


def approx_heavy_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters that receive at least 0.2% of all edges, without counting every node."""
    return degrees.find_frequent_destinations(
        Dataset(spark, data_dir).table("graph_edges")
    )


def pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vertex's PageRank using ten iterations and a damping factor of 0.85."""
    data = Dataset(spark, data_dir)
    return pagerank_scores(data.listed(), data.edges())
