"""Queries for graph structure analysis and format conversion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat, size

from catchment.functions.arrays import first_element, tail
from catchment.jobs import convert
from catchment.operators.graph import (
    adjacency,
    components,
    degrees,
    distances,
    edges,
    strong,
    triangles,
)
from catchment.queries.dataset import Dataset


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the edge columns, destination first, renamed to ``node``, ``source`` and ``delivery``."""
    edges_df = Dataset(spark, data_dir).table("graph_edges")
    return edges_df.selectExpr("dst AS node", "src AS source", "batch_no AS delivery")


def explode_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the adjacency lists into one ``src``, ``dst`` row per neighbour."""
    return adjacency.explode_adjacency_lists(
        Dataset(spark, data_dir).adjacency()
    ).select("src", "dst")


def array_ops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each adjacency list's head, tail, degree and dead-end flag, and the list with its vertex id prepended."""
    return (
        Dataset(spark, data_dir)
        .adjacency()
        .select(
            "file_id",
            "line_no",
            first_element("adjacent").alias("first_neighbour"),
            tail("adjacent").alias("other_neighbours"),
            size("adjacent").alias("degree"),
            (size("adjacent") == 0).alias("is_dead_end"),
            concat(array("id"), "adjacent").alias("neighbourhood"),
        )
    )


def adjacency_to_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the adjacency lines as an edge list and return each edge with its position in the input."""
    dataset = Dataset(spark, data_dir)
    lines_df = dataset.table("adjacency_lines").withColumn(
        "file", col("file_id").cast("string")
    )
    return convert.write_edge_list(lines_df, dataset.new_folder(), "file_id", "line_no")


def edges_to_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the edge table as adjacency files and return each vertex's full neighbour list in ascending order."""
    dataset = Dataset(spark, data_dir)
    return adjacency.concat_adjacency_chunks(
        convert.write_adjacency(dataset.edges(), dataset.new_folder())
    )


def adjacency_merge_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed neighbour list per vertex, concatenating the lists of duplicate ids in file order."""
    return adjacency.merge_adjacency_lists(Dataset(spark, data_dir).adjacency())


def in_neighbour_bags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each vertex's in-neighbours in chunks of 1,000 to bound the row size for high-degree vertices."""
    return adjacency.build_in_neighbour_chunks(Dataset(spark, data_dir).edges())


def graph_symmetrize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the directed multigraph to a simple undirected graph, so partitions can expand in both directions."""
    return edges.symmetrize(Dataset(spark, data_dir).edges())


def graph_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null-endpoint edges, duplicate edges and self-loops, and missing, duplicate and isolated vertices."""
    dataset = Dataset(spark, data_dir)
    return degrees.build_integrity_report(
        dataset.listed(), dataset.table("graph_edges")
    )


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components. A component without a seed can never be assigned to a partition."""
    dataset = Dataset(spark, data_dir)
    return components.connected_components(
        dataset.listed(), dataset.edges(), dataset.seeds()
    )


def strongly_connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the strongly connected components, within which labels can propagate between any two vertices."""
    dataset = Dataset(spark, data_dir)
    return strong.find_strong_components(dataset.listed(), dataset.edges())


def vertex_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vertex's triangle count and clustering coefficient, to distinguish dense communities from hubs."""
    dataset = Dataset(spark, data_dir)
    return triangles.count_vertex_triangles(dataset.listed(), dataset.edges())


def landmark_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest-path distances, up to eight hops, from the ten vertices with most distinct out-neighbours."""
    edges_df = Dataset(spark, data_dir).edges()
    return distances.compute_landmark_distances(
        edges_df, distances.select_landmarks(edges_df)
    )


def approx_vertex_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many vertices are reachable from each vertex within three hops, to guide seed selection."""
    dataset = Dataset(spark, data_dir)
    return distances.estimate_reach(dataset.listed(), dataset.edges())
