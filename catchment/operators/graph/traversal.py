"""Graph partitioning by multi-source breadth-first search (BFS).

A vertex's label, ``centroid``, is the seed that reaches it in the fewest directed hops, with ties broken by the
smallest seed id. Its ``depth`` is that number of hops. Both are null for unreached vertices.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, expr

from catchment.operators.graph.chains import propagate_labels_over_chains
from catchment.operators.graph.edges import EdgeIndex
from catchment.operators.joins import lookup_join
from catchment.operators.ordering import Keys, get_top_n_per_group
from catchment.plans.lineage import (
    CountedFrame,
    MaterializedFrame,
    broadcast_if_small,
    union_materialized,
    is_broadcastable,
    materialize,
    materialized,
    materialize_and_release,
)

# A function that joins the given rows with a large persisted table.
Lookup = Callable[[CountedFrame], DataFrame]

STATE_SCHEMA = "id bigint, centroid bigint, depth int"

# Sentinel for "no label" in reports, so it cannot be used as a seed id.
UNASSIGNED = -1

SEEDS_PER_SPLIT = 10
DEFAULT_ROUNDS = 8

# Number of layer-by-layer BFS rounds, enough to label the majority of vertices in most graphs.
_LAYERED_ROUNDS = 16


def select_seeds(
    listed_vertices: DataFrame,
    per_split: int = SEEDS_PER_SPLIT,
    split: str = "split_id",
    order: Keys = ("line_no",),
) -> DataFrame:
    """Return the distinct ``id`` values in the first ``per_split`` rows of each split."""
    top_rows = get_top_n_per_group(listed_vertices, [split], order, per_split, "_place")
    return top_rows.where(col("id") != UNASSIGNED).select("id").distinct()


def init_seed_labels(seeds: DataFrame) -> DataFrame:
    """Label each seed with its own id at depth 0."""
    return seeds.selectExpr("id", "id AS centroid", "0 AS depth")


def add_unreached_vertices(labels: DataFrame, vertices: DataFrame) -> DataFrame:
    """Return the full state: ``labels`` plus one unlabelled row for every other ``id`` in ``vertices``."""
    return (
        labels.unionByName(vertices.select("id"), allowMissingColumns=True)
        .groupBy("id")
        .agg(expr("min(centroid) AS centroid"), expr("min(depth) AS depth"))
    )


def assigned(state: DataFrame) -> DataFrame:
    """Return the vertices that have a label."""
    return state.where("centroid IS NOT NULL")


def closest_label(candidates: DataFrame) -> DataFrame:
    """Select each vertex's labelled candidate with the minimum depth, breaking ties by the smallest label."""
    best = (
        assigned(candidates)
        .groupBy("id")
        .agg(expr("min(struct(depth, centroid)) AS best"))
    )
    return best.select("id", "best.centroid", "best.depth")


def advance_frontier(
    state: CountedFrame, frontier_size: int, edge_index: EdgeIndex, depth: int
) -> DataFrame:
    """Run the BFS round that reaches ``depth`` and return the updated full state.

    Only the ``frontier_size`` vertices labelled in the previous round send their label, and existing labels never
    change. A small frontier avoids shuffling the edges, and a small candidate set avoids shuffling a large state.
    """
    if not frontier_size:
        return state.rows
    spark = state.rows.sparkSession
    messages = edge_index.follow(
        state.rows.where(f"depth = {depth - 1}"), frontier_size
    )
    candidates = messages.selectExpr("id", "centroid AS offer", "depth + 1 AS depth")
    if is_broadcastable(spark, frontier_size) and not is_broadcastable(
        spark, state.count
    ):
        best_candidates = materialize(
            candidates.groupBy("id", "depth").agg(F.min("offer").alias("offer"))
        )
        candidates = best_candidates.rows
        if is_broadcastable(spark, best_candidates.count):
            affected, unaffected = (
                state.rows.join(broadcast(candidates.select("id")), "id", how)
                for how in ("semi", "anti")
            )
            return unaffected.union(_merge_candidate_labels(affected, candidates))
    return _merge_candidate_labels(state.rows, candidates)


def _merge_candidate_labels(state: DataFrame, candidates: DataFrame) -> DataFrame:
    return (
        state.unionByName(candidates, allowMissingColumns=True)
        .groupBy("id")
        .agg(
            expr("coalesce(min(centroid), min(offer)) AS centroid"),
            expr("min(depth) AS depth"),
        )
    )


def breadth_first_search(
    edges: DataFrame, start: DataFrame, agg_exprs: Sequence[Column], rounds: int | None
) -> CountedFrame:
    """Run BFS from ``start`` and return one row per vertex reached within ``rounds`` hops.

    ``start`` has ``id``, ``depth`` and the columns to propagate. ``agg_exprs`` aggregates those columns over the
    senders that reach a vertex first. Each round expands only the frontier and materializes only the next
    layer. The search stops early at an empty layer, which is the only stop condition if ``rounds`` is None.
    """
    return union_materialized(
        _compute_bfs_layers(
            edges, start, agg_exprs, math.inf if rounds is None else rounds
        )
    )


def _compute_bfs_layers(
    edges: DataFrame, start: DataFrame, agg_exprs: Sequence[Column], rounds: float
) -> list[MaterializedFrame]:
    """Return the materialized BFS layers, beginning with ``start``."""
    layers = [materialize(start)]
    with EdgeIndex(edges) as edge_index:
        while layers[-1].count and len(layers) <= rounds:
            messages = edge_index.follow(layers[-1].rows, layers[-1].count)
            reached = messages.groupBy("id").agg(
                *agg_exprs, expr("min(depth) + 1 AS depth")
            )
            visited = union_materialized(layers)
            visited_ids = broadcast_if_small(visited.rows.select("id"), visited.count)
            layers.append(materialize(reached.join(visited_ids, "id", "anti")))
    return layers


def propagate_labels(
    edges: DataFrame, seeds: DataFrame, rounds: int | None = DEFAULT_ROUNDS
) -> CountedFrame:
    """Return ``id``, ``centroid`` and ``depth`` for every vertex reachable from the seeds, listed or not.

    After the first ``_LAYERED_ROUNDS`` layers, the search drops edges into visited vertices and contracts each
    chain of vertices with a single in-neighbour into one edge.
    """
    max_depth = math.inf if rounds is None else rounds
    layers = _compute_bfs_layers(
        edges,
        init_seed_labels(seeds),
        [expr("min(centroid) AS centroid")],
        min(max_depth, _LAYERED_ROUNDS),
    )
    visited = union_materialized(layers)
    if max_depth <= _LAYERED_ROUNDS or not layers[-1].count:
        return visited
    edges_to_unvisited = lookup_join(
        edges,
        CountedFrame(visited.rows.selectExpr("id AS dst"), visited.count),
        "dst",
        "anti",
    )
    with materialized(edges_to_unvisited) as remaining_edges:
        deep_labels = propagate_labels_over_chains(
            remaining_edges.rows, layers[-1].rows
        )
    return union_materialized(
        [
            *layers,
            (
                deep_labels
                if rounds is None
                else materialize_and_release(
                    deep_labels, deep_labels.rows.where(f"depth <= {rounds}")
                )
            ),
        ]
    )


def find_contested_vertices(
    edges: DataFrame, seeds: DataFrame, rounds: int | None = DEFAULT_ROUNDS
) -> DataFrame:
    """Return ``id``, ``depth``, ``smallest_seed`` and ``largest_seed`` for vertices with multiple nearest seeds.

    Only the minimum and maximum seed ids are propagated, never the full set of seeds.
    """
    start = seeds.selectExpr(
        "id", "id AS smallest_seed", "id AS largest_seed", "0 AS depth"
    )
    agg_exprs = [
        expr("min(smallest_seed) AS smallest_seed"),
        expr("max(largest_seed) AS largest_seed"),
    ]
    reached = breadth_first_search(edges, start, agg_exprs, rounds).rows
    return reached.where("smallest_seed < largest_seed").select(
        "id", "depth", "smallest_seed", "largest_seed"
    )


def compute_seed_paths(
    edges: DataFrame, seeds: DataFrame, rounds: int = DEFAULT_ROUNDS
) -> DataFrame:
    """Return each labelled vertex's ``id``, ``centroid``, ``parent`` and shortest ``path`` from its seed.

    The parent is the smallest in-neighbour in the previous layer that has the same label.
    """
    agg_exprs = [
        expr("min(centroid) AS centroid"),
        expr("array_append(min_by(path, struct(centroid, sender)), id) AS path"),
    ]
    reached = breadth_first_search(
        edges,
        init_seed_labels(seeds).withColumn("path", array("id")),
        agg_exprs,
        rounds,
    ).rows
    return reached.selectExpr(
        "id", "centroid", "try_element_at(path, -2) AS parent", "path"
    )


def compute_label_updates(
    candidates: DataFrame,
    lookup_labels: Lookup,
    lookup_out_edges: Lookup,
    rounds: int = DEFAULT_ROUNDS,
) -> MaterializedFrame:
    """Return the new and changed labels, given the ``candidates`` from edges added to a correctly labelled graph.

    Adding edges can only decrease a vertex's (depth, label) pair, so it is enough to propagate improvements until
    convergence. ``lookup_labels`` joins distinct ``id`` values with their previous labels, and ``lookup_out_edges``
    joins rows with distinct ``src`` with all their edges. Only these two lookups read the rest of the graph.
    """
    updates = []
    while True:
        with materialized(
            closest_label(candidates.where(f"depth <= {rounds}"))
        ) as best_candidates:
            known_labels = lookup_labels(
                CountedFrame(best_candidates.rows.select("id"), best_candidates.count)
            )
            if updates:
                known_labels = known_labels.unionByName(
                    union_materialized(updates).rows
                )
            existing = known_labels.selectExpr(
                "id AS held_id", "centroid AS held_centroid", "depth AS held_depth"
            )
            not_improved_expr = "id = held_id AND (held_depth < depth OR held_depth = depth AND held_centroid <= centroid)"
            improved = materialize(
                best_candidates.rows.join(existing, expr(not_improved_expr), "anti"),
                shallowest=F.min("depth"),
            )
        updates.append(improved)
        if not improved.count or improved.metrics["shallowest"] == rounds:
            return materialize_and_release(
                updates, closest_label(union_materialized(updates).rows)
            )
        messages = lookup_out_edges(
            CountedFrame(improved.rows.withColumnRenamed("id", "src"), improved.count)
        )
        candidates = messages.selectExpr("dst AS id", "centroid", "depth + 1 AS depth")
