"""Label propagation over the remaining long chains of a graph, using path contraction to avoid one round per hop.

A vertex with a single in-neighbour is only reachable through that neighbour, so it inherits the label of its
*anchor*: the nearest ancestor that is not such a vertex. Pointer doubling finds all anchors in O(log n) steps.
Labels then propagate between anchors only, over shortcut edges weighted by the length of the chains they replace.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, lit

from catchment.operators.graph.edges import EdgeIndex
from catchment.operators.joins import lookup_join
from catchment.plans.lineage import (
    CountedFrame,
    MaterializedFrame,
    materialize,
    materialized,
    materialize_and_release,
)


def propagate_labels_over_chains(
    edges: DataFrame, frontier: DataFrame
) -> MaterializedFrame:
    """Return ``id``, ``centroid`` and ``depth`` for every vertex reachable from the labelled ``frontier``.

    Frontier vertices must have no incoming edges.
    """
    source_bounds = (
        edges.where("src != dst")
        .groupBy("dst")
        .agg(F.min("src").alias("first"), F.max("src").alias("last"))
    )
    chain_vertices = _resolve_chain_anchors(
        source_bounds.where("first = last").selectExpr(
            "dst AS id", "first AS anchor", "1 AS hops"
        )
    )

    def key_chains_by(join_key: str) -> CountedFrame:
        return CountedFrame(
            chain_vertices.rows.withColumnRenamed("id", join_key), chain_vertices.count
        )

    edges_to_anchors = lookup_join(edges, key_chains_by("dst"), "dst", "anti")
    shortcuts = lookup_join(
        edges_to_anchors, key_chains_by("src"), "src", "left", keys_like=edges
    ).selectExpr(
        "coalesce(anchor, src) AS src", "dst", "coalesce(hops, 0) + 1 AS length"
    )
    with materialized(
        shortcuts.groupBy("src", "dst").agg(F.min("length").alias("length"))
    ) as contracted_edges:
        anchors = _relax_shortest_paths(contracted_edges.rows, frontier)

    anchor_labels = CountedFrame(
        anchors.rows.selectExpr("id AS anchor", "centroid", "depth"), anchors.count
    )
    chain_labels = lookup_join(chain_vertices.rows, anchor_labels, "anchor").selectExpr(
        "id", "centroid", "depth + hops AS depth"
    )
    non_frontier_labels = anchors.rows.join(frontier, "id", "anti").select(
        "id", "centroid", "depth"
    )
    return materialize_and_release(
        [chain_vertices, anchors], chain_labels.union(non_frontier_labels)
    )


def _resolve_chain_anchors(parents: DataFrame) -> MaterializedFrame:
    """Resolve each ``id``'s final ``anchor`` and total ``hops``. Cycles have no anchor and stay disconnected."""
    state = materialize(parents.withColumn("moved", lit(True)))
    for _ in range(state.count.bit_length()):
        next_pointers = CountedFrame(
            state.rows.selectExpr("id AS anchor", "anchor AS next", "hops AS more"),
            state.count,
        )
        # Cap the hop count; it can only exceed the number of vertices on a cycle.
        doubled = lookup_join(state.rows, next_pointers, "anchor", "left").selectExpr(
            "id",
            "coalesce(next, anchor) AS anchor",
            f"int(least(hops + coalesce(more, 0L), {state.count + 1})) AS hops",
            "next IS NOT NULL AS moved",
        )
        prev_moved_count = state.metrics.get("moved", state.count)
        state = materialize_and_release(state, doubled, moved=count_if("moved"))
        # Each step resolves some vertices of every unfinished chain, so an unchanged count means only cycles remain.
        if state.metrics["moved"] in (0, prev_moved_count):
            break
    return state


def _relax_shortest_paths(edges: DataFrame, sources: DataFrame) -> MaterializedFrame:
    """Relax edges weighted by ``length`` until no vertex's (depth, label) pair improves."""
    state = materialize(sources.withColumn("is_new", lit(True)), new=count("*"))
    with EdgeIndex(edges) as index:
        while state.metrics["new"]:
            messages = index.follow(state.rows.where("is_new"), state.metrics["new"])
            current_labels = state.rows.selectExpr(
                "id", "centroid", "depth", "false AS is_new"
            )
            candidates = current_labels.union(
                messages.selectExpr("id", "centroid", "depth + length", "true")
            )
            best = candidates.groupBy("id").agg(
                expr("min(struct(depth, centroid, is_new)) AS best")
            )
            labels = best.select("id", "best.centroid", "best.depth", "best.is_new")
            state = materialize_and_release(state, labels, new=count_if("is_new"))
    return state
