"""Vertex degree statistics. All counts use map-side partial aggregation, so a hub shuffles one row per task."""

import math
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    least,
    length,
    spark_partition_id,
)

from catchment.operators.graph.edges import drop_incomplete_edges
from catchment.operators.ordering import get_top_n
from catchment.plans.lineage import materialize
from catchment.sources.tables import create_local_dataframe

# 2**13 registers give a standard error of about 1%; counts of small sets are nearly exact.
_SOURCE_SKETCH_BITS = 13

# Per-task frequent-items sketches are first merged in this many groups, so that no single task merges them all.
_SKETCH_MERGE_GROUPS = 1_024


def compute_in_degrees(edges: DataFrame, dst_col: str = "dst") -> DataFrame:
    """Return each ``node`` in ``dst_col`` and its row count ``cnt``. A null destination gives a row with count 0."""
    return edges.groupBy(col(dst_col).alias("node")).agg(count(dst_col).alias("cnt"))


def rank_by_in_degree(edges: DataFrame, dst_col: str = "dst") -> DataFrame:
    """Return :func:`compute_in_degrees` sorted by ``cnt`` descending, then ``node`` ascending."""
    return compute_in_degrees(edges, dst_col).orderBy(desc("cnt"), "node")


def get_top_nodes(raw_edges: DataFrame, n: int = 100) -> DataFrame:
    """Return the top ``n`` nodes by in-degree, with their ``share`` of rows that have a ``dst`` and its running sum."""
    edges_with_dst = raw_edges.where("dst IS NOT NULL")
    total = edges_with_dst.count()
    running_total = F.sum("cnt").over(Window.orderBy("position"))
    return get_top_n(
        compute_in_degrees(edges_with_dst), [desc("cnt"), "node"], n
    ).select(
        "position",
        "node",
        "cnt",
        (col("cnt") / total).alias("share"),
        (running_total / total).alias("running_share"),
    )


def _aggregate_vertex_counts(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each vertex's degree counts and ``listings``, its number of rows in ``vertices``."""
    edge_counts = edges.groupBy("src", "dst").agg(count("*").alias("copies"))
    endpoints = edge_counts.selectExpr(
        "posexplode(array(src, dst)) AS (side, id)", "copies", "src = dst AS is_loop"
    )
    vertex_rows = endpoints.unionByName(vertices.select("id"), allowMissingColumns=True)
    return vertex_rows.groupBy("id").agg(
        expr("sum(if(side = 1, copies, 0)) AS in_degree"),
        expr("sum(if(side = 0, copies, 0)) AS out_degree"),
        expr("count_if(side = 1) AS in_neighbours"),
        expr("count_if(side = 0) AS out_neighbours"),
        expr("sum(if(side = 0 AND is_loop, copies, 0)) AS self_loops"),
        expr("count_if(side IS NULL) AS listings"),
    )


def compute_vertex_degrees(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each vertex's degree and distinct neighbour count in each direction, and its self-loop count."""
    return _aggregate_vertex_counts(vertices, edges).drop("listings")


def build_integrity_report(vertices: DataFrame, raw_edges: DataFrame) -> DataFrame:
    """Return one row of data quality counts for a graph. ``raw_edges`` includes rows with a null endpoint."""
    incomplete_count = raw_edges.where("src IS NULL OR dst IS NULL").count()
    totals = _aggregate_vertex_counts(
        vertices, drop_incomplete_edges(raw_edges)
    ).selectExpr(
        f"{incomplete_count}L AS broken_rows",
        "sum(out_degree) AS edge_count",
        "sum(out_degree - out_neighbours) AS repeated_edges",
        "sum(self_loops) AS self_loops",
        "count_if(listings > 0) AS listed",
        "count_if(listings > 1) AS listed_again",
        "count_if(in_degree + out_degree = 0) AS isolated",
        "count_if(listings = 0) AS unlisted",
        "count_if(in_degree > 0 AND out_degree = 0) AS dead_ends",
    )
    return totals.fillna(0)


def compute_directed_degrees(
    vertices: DataFrame, edges: DataFrame, endpoint_col: str
) -> DataFrame:
    """Return each vertex's ``id`` and ``degree``, possibly 0: out-degree for ``src``, in-degree for ``dst``."""
    opposite_col = "dst" if endpoint_col == "src" else "src"
    endpoints = edges.selectExpr(
        f"posexplode(array({opposite_col}, {endpoint_col})) AS (counts, id)"
    )
    return (
        endpoints.union(vertices.selectExpr("0 AS counts", "id"))
        .groupBy("id")
        .agg(F.sum("counts").alias("degree"))
    )


def compute_in_degree_distribution(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each observed ``in_degree``, its number of ``nodes``, and the share of vertices with at least that degree.

    The running total's window is partitioned into power-of-two degree bands, of which there are at most 64.
    """
    histogram = materialize(
        compute_directed_degrees(vertices, edges, "dst")
        .groupBy(col("degree").alias("in_degree"))
        .agg(count("*").alias("nodes"))
        .withColumn("band", length(F.bin("in_degree")))
    ).rows
    band_counts = dict(
        sorted(histogram.groupBy("band").sum("nodes").collect(), reverse=True)
    )
    *counts_above, total = accumulate(band_counts.values(), initial=0)
    band_offsets = create_local_dataframe(
        edges.sparkSession,
        "band int, above bigint",
        {"band": list(band_counts), "above": counts_above},
    )
    cumulative_count = col("above") + F.sum("nodes").over(
        Window.partitionBy("band").orderBy(desc("in_degree"))
    )
    return histogram.join(broadcast(band_offsets), "band").select(
        "in_degree", "nodes", (cumulative_count / total).alias("share_at_least")
    )


def estimate_distinct_sources(edges: DataFrame) -> DataFrame:
    """Return each ``node``'s exact in-degree ``cnt`` and a HyperLogLog estimate of its distinct ``sources``."""
    estimate = hll_sketch_estimate(hll_sketch_agg("src", _SOURCE_SKETCH_BITS))
    return edges.groupBy(col("dst").alias("node")).agg(
        count("*").alias("cnt"), least(estimate, count("*")).alias("sources")
    )


def find_frequent_destinations(
    raw_edges: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Return ``node`` and estimated ``cnt`` for destinations in at least ``min_share`` of the rows, in one pass.

    Uses a fixed-size frequent-items sketch instead of exact counts. The error is at most ``min_share / 4``
    times the row count, so every qualifying node is returned, and none below half of ``min_share``.
    """
    # A sketch of m items has an error below 3.5/m of its rows, and retains every item above that by a further 1/m.
    sketch_size = math.ceil(4.5 / (min_share / 4))
    sketches = materialize(
        raw_edges.where("dst IS NOT NULL")
        .withColumn("merge_group", spark_partition_id() % _SKETCH_MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            expr(f"approx_top_k(dst, {sketch_size}, {sketch_size}) AS frequent"),
            count("*").alias("total"),
        ),
        total=expr("coalesce(sum(total), 0)"),
    )
    return (
        sketches.rows.selectExpr("inline(frequent) AS (node, cnt)")
        .groupBy("node")
        .agg(F.sum("cnt").alias("cnt"))
        .where(col("cnt") >= sketches.metrics["total"] * min_share * 3 / 4)
    )
