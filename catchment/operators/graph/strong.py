"""Strongly connected components via forward-backward colouring and bypassing of low-degree vertices.

Each vertex computes the minimum hash of its ancestors and of its descendants, including itself. If the two are
equal, it belongs to the component of the vertex with that hash. Vertices with different hash pairs cannot share
a component, so the edges between them are dropped and the remaining subgraphs are coloured again.

Colouring takes one iteration per hop. If it converges too slowly, low-degree vertices are bypassed: those whose
in-neighbours can be connected directly to their out-neighbours without increasing the edge count. Each pass removes
a constant fraction of them, which shrinks chains, cycles and trees geometrically. A bypassed vertex belongs to a
component if and only if it had edges both from and to that component.

Colouring traverses each edge many times. For a large graph, two breadth-first searches that traverse each edge once
first find the vertices on a short cycle with a high-degree pivot. These are contracted into the pivot, which
usually leaves few edges.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, desc, expr

from catchment.operators.graph.edges import (
    EdgeIndex,
    join_endpoint_labels,
    get_all_vertex_ids,
    reverse_edges,
)
from catchment.operators.graph.traversal import breadth_first_search
from catchment.operators.joins import lookup_join
from catchment.plans.lineage import (
    MaterializedFrame,
    union_materialized,
    is_broadcastable,
    materialize,
    materialized,
    materialize_and_release,
)
from catchment.sources.tables import create_local_dataframe

# Initial iteration limit for colouring. The limit doubles each time a colouring fails to converge.
_FIRST_PATIENCE = 32

# Pivot search: number of most frequent endpoints considered, approximate edge sample size, and maximum BFS depth.
_PIVOT_CANDIDATES = 100
_PIVOT_SAMPLE_SIZE = 100_000
_PIVOT_HOPS = 16

# Explodes each edge into one row per endpoint.
_EXPLODE_ENDPOINTS_EXPR = "inline(array((src AS id, dst AS other, true AS is_out), (dst AS id, src AS other, false AS is_out)))"


def find_strong_components(listed_vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each vertex's ``id``, its ``component`` (the smallest member id) and the component's ``size``."""
    graph = materialize(edges.where("src != dst").distinct())
    assignments = [
        materialize(graph.rows.selectExpr("src AS id", "src AS name").limit(0))
    ]
    bypassed_batches = []
    max_iterations = _FIRST_PATIENCE
    pivot_component = None
    if graph.count and not is_broadcastable(edges.sparkSession, graph.count):
        pivot_component = _find_pivot_component(graph)
        graph = materialize_and_release(
            graph, _contract_vertices(graph.rows, pivot_component)
        )
    while graph.count:
        colours = _colour(graph.rows, max_iterations)
        if colours.metrics["changed"]:
            for _ in range(max_iterations // 2):
                bypassed = _select_bypassable_vertices(
                    graph.rows, len(bypassed_batches)
                )
                if not bypassed.count:
                    break
                bypassed_batches.append(bypassed)
                graph = materialize_and_release(
                    graph, _bypass_vertices(graph.rows, bypassed)
                )
            max_iterations *= 2
        else:
            assignments.append(
                materialize(
                    colours.rows.where("above = below").selectExpr(
                        "id", "above AS name"
                    )
                )
            )
            with materialized(
                colours.rows.where("above != below").selectExpr(
                    "id", "(above, below) AS pair"
                )
            ) as unresolved:
                same_colour_edges = join_endpoint_labels(
                    graph.rows, unresolved, "pair"
                ).where("src_pair = dst_pair")
                graph = materialize_and_release(
                    graph, same_colour_edges.select("src", "dst")
                )
        colours.discard()

    for bypassed in reversed(bypassed_batches):
        neighbours = _add_component_names(
            bypassed.rows.selectExpr("id AS vertex", "other AS id", "is_out"),
            assignments,
        )
        directions = neighbours.groupBy("vertex", "name").agg(
            expr("min(is_out) != max(is_out) AS is_both")
        )
        assignments.append(
            materialize_and_release(
                bypassed, directions.where("is_both").selectExpr("vertex AS id", "name")
            )
        )
    if pivot_component:
        pivot_members = _add_component_names(
            pivot_component.rows.where("id != pivot").selectExpr(
                "id AS vertex", "pivot AS id"
            ),
            assignments,
        )
        assignments.append(
            materialize_and_release(
                pivot_component, pivot_members.selectExpr("vertex AS id", "name")
            )
        )

    members = materialize_and_release(
        [graph, *assignments],
        _add_component_names(
            get_all_vertex_ids(listed_vertices, edges).distinct(), assignments
        ),
    ).rows
    component_stats = members.groupBy("name").agg(
        F.min("id").alias("component"), count("*").alias("size")
    )
    return lookup_join(members, materialize(component_stats), "name").drop("name")


def _add_component_names(
    df: DataFrame, assignments: list[MaterializedFrame]
) -> DataFrame:
    """Add each ``id``'s component ``name``, the hash of one member vertex. Distinct ids have distinct hashes."""
    return lookup_join(df, union_materialized(assignments), "id", "left").withColumn(
        "name", expr("nvl(name, xxhash64(id))")
    )


def _find_pivot_component(graph: MaterializedFrame) -> MaterializedFrame:
    """Pick a high-degree ``pivot`` and return each ``id`` that reaches it and is reachable from it within the hop limit."""
    sample = graph.rows.sample(
        min(1.0, _PIVOT_SAMPLE_SIZE / graph.count), seed=0
    ).selectExpr(_EXPLODE_ENDPOINTS_EXPR)
    candidates = (
        sample.groupBy("id")
        .count()
        .orderBy(desc("count"), "id")
        .limit(_PIVOT_CANDIDATES)
    )
    endpoints = graph.rows.selectExpr(_EXPLODE_ENDPOINTS_EXPR).join(
        broadcast(candidates), "id", "semi"
    )
    degree_products = endpoints.groupBy("id").agg(
        expr("double(count_if(is_out)) * count_if(NOT is_out) AS ways")
    )
    pivot = degree_products.orderBy(desc("ways"), "id").first().id
    start = create_local_dataframe(
        graph.rows.sparkSession,
        f"id {endpoints.dtypes[0][1]}, depth int",
        {"id": [pivot], "depth": [0]},
    )
    descendants, ancestors = (
        breadth_first_search(edges, start, [], _PIVOT_HOPS)
        for edges in (graph.rows, reverse_edges(graph.rows))
    )
    members = lookup_join(descendants.rows.select("id"), ancestors, "id").select("id")
    return materialize(members.crossJoin(broadcast(start.selectExpr("id AS pivot"))))


def _contract_vertices(
    graph: DataFrame, pivot_component: MaterializedFrame
) -> DataFrame:
    """Replace each vertex of ``pivot_component`` with its ``pivot``, dropping self-loops and duplicate edges."""
    contracted = join_endpoint_labels(graph, pivot_component, "pivot").selectExpr(
        "nvl(src_pivot, src) AS src", "nvl(dst_pivot, dst) AS dst"
    )
    return contracted.where("src != dst").distinct()


def _colour(graph: DataFrame, patience: int) -> MaterializedFrame:
    """Compute each ``id``'s minimum ancestor hash (``above``) and minimum descendant hash (``below``).

    Runs at most ``patience`` iterations. The result has converged if the ``changed`` metric is 0.
    """
    endpoints = graph.selectExpr(_EXPLODE_ENDPOINTS_EXPR)
    changed_count = count_if("changed")
    initial_state = (
        endpoints.select("id")
        .distinct()
        .selectExpr("id", "xxhash64(id) AS above", "above AS below", "true AS changed")
    )
    state = materialize(initial_state, changed=changed_count)
    with EdgeIndex(endpoints.toDF("src", "dst", "is_out")) as edge_index:
        for _ in range(patience):
            if not state.metrics["changed"]:
                break
            messages = edge_index.follow(
                state.rows.where("changed"), state.metrics["changed"]
            )
            incoming = messages.selectExpr(
                "id",
                "if(is_out, above, NULL)",
                "if(is_out, NULL, below)",
                "NULL",
                "NULL",
            )
            current = state.rows.selectExpr(
                "id", "above", "below", "above AS old_above", "below AS old_below"
            )
            min_hashes = (
                current.union(incoming)
                .groupBy("id")
                .agg(*(F.min(name).alias(name) for name in current.columns[1:]))
            )
            updated = min_hashes.selectExpr(
                "id",
                "above",
                "below",
                "above < old_above OR below < old_below AS changed",
            )
            state = materialize_and_release(state, updated, changed=changed_count)
    return state


def _select_bypassable_vertices(graph: DataFrame, seed: int) -> MaterializedFrame:
    """Return the incident edges (``id``, ``other``, ``is_out``) of an independent set of bypassable vertices."""
    endpoints = graph.selectExpr(_EXPLODE_ENDPOINTS_EXPR)
    degree_flags = endpoints.groupBy("id").agg(
        expr("double(count_if(is_out)) * count_if(NOT is_out) <= count(*) AS is_thin")
    )
    with materialized(degree_flags.where("is_thin")) as bypassable:
        incident_edges = join_endpoint_labels(
            endpoints.toDF("src", "dst", "is_out"), bypassable, "is_thin"
        ).where("src_is_thin")
        tiebreak_expr = f"dst_is_thin IS NOT NULL AND xxhash64({seed}, dst) < xxhash64({seed}, src) AS gives_way"
        candidates = materialize(
            incident_edges.selectExpr(
                "src AS id", "dst AS other", "is_out", tiebreak_expr
            )
        )
    excluded_ids = candidates.rows.where("gives_way").select("id").distinct()
    return materialize_and_release(
        candidates, candidates.rows.join(excluded_ids, "id", "anti").drop("gives_way")
    )


def _bypass_vertices(graph: DataFrame, bypassed: MaterializedFrame) -> DataFrame:
    """Replace each two-hop path through a bypassed vertex with a direct edge."""
    in_edges, out_edges = (
        bypassed.rows.where(col("is_out") == is_out) for is_out in (False, True)
    )
    removed_edges = in_edges.selectExpr("other AS src", "id AS dst").union(
        out_edges.select("id", "other")
    )
    shortcut_edges = (
        in_edges.selectExpr("id", "other AS src")
        .join(out_edges.selectExpr("id", "other AS dst"), "id")
        .drop("id")
    )
    return (
        graph.join(removed_edges, ["src", "dst"], "anti")
        .union(shortcut_edges.where("src != dst"))
        .distinct()
    )
