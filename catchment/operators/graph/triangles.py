"""Triangle counting that avoids enumerating a hub's neighbour pairs (Suri and Vassilvitskii, 2011).

Each edge is oriented towards its higher-degree endpoint. With m edges, every out-degree is then at most
sqrt(2m), and each triangle is found exactly once, as a common out-neighbour of an edge's two endpoints.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr

from catchment.operators.graph.edges import (
    join_endpoint_labels,
    to_undirected_edges,
    get_listed_and_self_loop_ids,
)
from catchment.plans.lineage import CountedFrame, materialize, materialize_and_release


def count_vertex_triangles(listed_vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each vertex's ``id``, counts of distinct ``neighbours`` and ``triangles``, and clustering ``coefficient``.

    Edge direction, duplicate edges and self-loops are ignored. The coefficient is 0 with fewer than two neighbours.
    """
    undirected_edges = materialize(to_undirected_edges(edges))
    endpoints = undirected_edges.rows.selectExpr(
        "explode(array(src, dst)) AS id", "1L AS neighbours"
    )
    degree_increments = endpoints.union(
        get_listed_and_self_loop_ids(listed_vertices, edges).selectExpr("id", "0L")
    )
    degrees = materialize(
        degree_increments.groupBy("id").agg(F.sum("neighbours").alias("neighbours"))
    )

    oriented_df = join_endpoint_labels(
        undirected_edges.rows, degrees, "neighbours"
    ).selectExpr(
        "if(src_neighbours <= dst_neighbours, src, dst) AS src",
        "if(src_neighbours <= dst_neighbours, dst, src) AS dst",
    )
    oriented_edges = materialize_and_release(undirected_edges, oriented_df)
    adjacency_lists = materialize(
        oriented_edges.rows.groupBy(col("src").alias("id")).agg(
            collect_list("dst").alias("above")
        )
    )

    # The adjacency lists hold one entry per edge, so use the edge count as their size estimate.
    edges_with_adjacency = join_endpoint_labels(
        oriented_edges.rows,
        CountedFrame(adjacency_lists.rows, oriented_edges.count),
        "above",
    )
    triangles = edges_with_adjacency.selectExpr(
        "src", "dst", "explode(array_intersect(src_above, dst_above)) AS third"
    )
    triangle_vertices = triangles.selectExpr(
        "explode(array(src, dst, third)) AS id", "0L AS neighbours", "1L AS triangles"
    )
    grouped = triangle_vertices.union(degrees.rows.selectExpr("*", "0L")).groupBy("id")
    vertex_counts = grouped.agg(
        F.sum("neighbours").alias("neighbours"), F.sum("triangles").alias("triangles")
    )
    coefficient = expr(
        "if(neighbours < 2, 0D, 2D * triangles / (neighbours * (neighbours - 1D)))"
    )
    return materialize_and_release(
        [degrees, oriented_edges, adjacency_lists], vertex_counts
    ).rows.withColumn("coefficient", coefficient)
