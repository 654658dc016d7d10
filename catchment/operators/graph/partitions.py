"""Metrics and refinement for a graph partitioning, given as ``id``, ``centroid`` and ``depth`` per labelled vertex."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit

from catchment.operators.graph.degrees import compute_in_degrees
from catchment.operators.graph.edges import (
    EdgeIndex,
    join_endpoint_labels,
    get_all_vertex_ids,
    materialize_neighbour_table,
)
from catchment.operators.graph.traversal import UNASSIGNED, add_unreached_vertices
from catchment.operators.ordering import get_top_n_per_group
from catchment.plans.lineage import CountedFrame, materialize, materialize_and_release


def compute_partition_sizes(assignments: DataFrame) -> DataFrame:
    """Return each partition's ``centroid`` and ``size``, counting unlabelled vertices under -1."""
    return (
        assignments.fillna({"centroid": UNASSIGNED})
        .groupBy("centroid")
        .agg(count("*").alias("size"))
    )


def compute_growth_by_round(labels: DataFrame) -> DataFrame:
    """Return the number of vertices ``added`` and the cumulative ``size`` per ``centroid`` and ``depth``."""
    depth_counts = labels.groupBy("centroid", "depth").agg(count("*").alias("added"))
    return depth_counts.withColumn(
        "size", F.sum("added").over(Window.partitionBy("centroid").orderBy("depth"))
    )


def label_edges(edges: DataFrame, labels: CountedFrame) -> DataFrame:
    """Add ``src_centroid`` and ``dst_centroid`` to each edge, with -1 for an unlabelled endpoint."""
    return join_endpoint_labels(edges, labels, "centroid").fillna(
        UNASSIGNED, ["src_centroid", "dst_centroid"]
    )


def build_quotient_graph(edges: DataFrame, labels: CountedFrame) -> DataFrame:
    """Return the ``edge_count`` and ``distinct_edges`` for each ordered pair of labels connected by an edge."""
    edge_counts = materialize(
        edges.groupBy("src", "dst").agg(count("*").alias("copies"))
    ).rows
    return (
        label_edges(edge_counts, labels)
        .groupBy("src_centroid", "dst_centroid")
        .agg(F.sum("copies").alias("edge_count"), count("*").alias("distinct_edges"))
    )


def compute_edge_cut(
    vertices: DataFrame, edges: DataFrame, labels: CountedFrame
) -> DataFrame:
    """Return each partition's ``size``, ``internal``, ``outgoing`` and ``incoming`` edge counts, and ``cut_share``.

    ``cut_share`` is the fraction of the partition's edge endpoints that belong to cross-partition edges.
    """
    pair_counts = (
        label_edges(edges, labels).groupBy("src_centroid", "dst_centroid").count()
    )
    endpoints = pair_counts.selectExpr(
        "posexplode(array(src_centroid, dst_centroid)) AS (side, centroid)",
        "src_centroid != dst_centroid AS crosses",
        "count",
    )
    edge_counts = endpoints.groupBy("centroid").agg(
        expr("sum(count) FILTER (WHERE side = 0 AND NOT crosses) AS internal"),
        expr("sum(count) FILTER (WHERE side = 0 AND crosses) AS outgoing"),
        expr("sum(count) FILTER (WHERE side = 1 AND crosses) AS incoming"),
    )
    sizes = compute_partition_sizes(
        add_unreached_vertices(labels.rows, get_all_vertex_ids(vertices, edges))
    )
    cut_fraction = expr(
        "try_divide(outgoing + incoming, 2 * internal + outgoing + incoming)"
    )
    return (
        sizes.join(edge_counts, "centroid", "left")
        .fillna(0)
        .withColumn("cut_share", cut_fraction)
    )


def find_halo_vertices(edges: DataFrame, labels: CountedFrame) -> DataFrame:
    """Return ``id``, ``centroid``, ``copies`` and ``foreign_edges`` for vertices with in-edges from other partitions.

    ``copies`` is the number of those partitions. Edges from unlabelled vertices are ignored.
    """
    return (
        label_edges(edges, labels)
        .where(f"src_centroid NOT IN ({UNASSIGNED}, dst_centroid)")
        .groupBy(
            col("dst").alias("id"),
            col("dst_centroid").alias("centroid"),
            "src_centroid",
        )
        .count()
        .groupBy("id", "centroid")
        .agg(count("*").alias("copies"), F.sum("count").alias("foreign_edges"))
    )


def get_top_vertices_per_partition(
    edges: DataFrame, labels: DataFrame, n: int = 10
) -> DataFrame:
    """Return each partition's top ``n`` vertices by in-degree: ``centroid``, ``position``, ``id`` and ``cnt``."""
    in_degrees = (
        compute_in_degrees(edges)
        .withColumnRenamed("node", "id")
        .join(labels.select("id", "centroid"), "id")
    )
    ranked = get_top_n_per_group(in_degrees, ["centroid"], [desc("cnt"), "id"], n)
    return ranked.select("centroid", "position", "id", "cnt")


def refine_labels(edges: DataFrame, labels: DataFrame, rounds: int = 3) -> DataFrame:
    """Run synchronous label propagation: each round, every non-seed takes its neighbours' most frequent label.

    Neighbours are the distinct other labelled vertices, in either direction. On a tie, a vertex keeps its
    label if it is among the most frequent, and otherwise takes the smallest. Returns ``id``, ``first_centroid``
    and ``centroid``.
    """
    state = materialize(
        labels.selectExpr("id", "centroid AS first_centroid", "centroid")
    )
    with materialize_neighbour_table(edges) as neighbours, EdgeIndex(
        neighbours.rows.drop("weight")
    ) as index:
        for _ in range(rounds):
            # A vertex's own label counts as half a vote, so it breaks ties but cannot override a majority.
            messages = index.follow(state.rows.select("id", "centroid"), state.count)
            vote_counts = (
                state.rows.withColumn("votes", lit(1))
                .unionByName(
                    messages.selectExpr("id", "centroid", "2 AS votes"),
                    allowMissingColumns=True,
                )
                .groupBy("id", "centroid")
                .agg(
                    expr("sum(votes) AS votes"),
                    expr("max(first_centroid) AS first_centroid"),
                )
            )
            majority_labels = vote_counts.groupBy("id").agg(
                expr("max(first_centroid) AS first_centroid"),
                expr("min(struct(-votes, centroid)).centroid AS winner"),
            )
            updated_labels = majority_labels.where(
                "first_centroid IS NOT NULL"
            ).selectExpr(
                "id",
                "first_centroid",
                "if(id = first_centroid, id, winner) AS centroid",
            )
            state = materialize_and_release(state, updated_labels)
    return state.rows
