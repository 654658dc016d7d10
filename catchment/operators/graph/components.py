"""Connected components by randomized contraction (Bögeholz, Brand and Todor, 2020).

At each level, every vertex is relabelled with the minimum hash of its own label and its neighbours' labels.
Vertices that share a label are connected, and are contracted into one vertex of the next level's graph. That graph
is smaller by a constant factor in expectation, so even a long chain needs only logarithmically many levels.
For a fixed level the hash is a permutation of the 64-bit integers, so unrelated vertices never collide.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, xxhash64

from catchment.operators.graph.edges import (
    join_endpoint_labels,
    to_undirected_edges,
    get_listed_and_self_loop_ids,
)
from catchment.operators.joins import lookup_join
from catchment.plans.lineage import (
    CountedFrame,
    MaterializedFrame,
    materialize,
    materialize_and_release,
)


def connected_components(
    vertices: DataFrame, edges: DataFrame, seeds: DataFrame
) -> DataFrame:
    """Return each vertex's ``id`` and ``component``, the smallest id in its weakly connected component.

    Also returns the component's ``size`` and the number of ``seeds`` it contains.
    """
    levels = _contract_graph(edges)
    vertex_rows = get_listed_and_self_loop_ids(vertices, edges).selectExpr(
        "id", "bigint(NULL) AS name", "0 AS is_seed"
    )
    vertex_rows = vertex_rows.union(
        seeds.selectExpr("id", "NULL AS name", "1 AS is_seed")
    )
    if levels:
        vertex_rows = vertex_rows.union(
            _resolve_final_labels(levels).selectExpr("id", "name", "0 AS is_seed")
        )
    label = coalesce(
        F.max("name"), _relabel_isolated_vertex(col("id"), range(len(levels)))
    )
    members = materialize_and_release(
        levels,
        vertex_rows.groupBy("id").agg(
            label.alias("name"), F.max("is_seed").alias("is_seed")
        ),
    ).rows

    component_stats = members.groupBy("name").agg(
        F.min("id").alias("component"),
        count("*").alias("size"),
        F.sum("is_seed").alias("seeds"),
    )
    return lookup_join(
        members.select("id", "name"), materialize(component_stats), "name"
    ).drop("name")


def compute_component_labels(edges: DataFrame) -> MaterializedFrame:
    """Return the ``id`` and component label (``name``) of every vertex that has a neighbour other than itself."""
    levels = _contract_graph(edges)
    return materialize_and_release(
        levels,
        (
            _resolve_final_labels(levels)
            if levels
            else edges.selectExpr("src AS id", "src AS name").limit(0)
        ),
    )


def _relabel_isolated_vertex(label: Column, levels: range) -> Column:
    """Return the label of an isolated vertex after applying the hash of each of ``levels``."""
    return reduce(lambda acc, level: xxhash64(lit(level), acc), levels, label)


def _contract_graph(edges: DataFrame) -> list[MaterializedFrame]:
    """Contract the graph until no edges remain. Per level, map each non-isolated ``id`` to its new label (``name``)."""
    levels = []
    graph = materialize(to_undirected_edges(edges))
    while graph.count:
        level = len(levels)
        candidate_labels = graph.rows.selectExpr(
            "explode(array(src, dst)) AS id",
            f"least(xxhash64({level}, src), xxhash64({level}, dst)) AS name",
        )
        levels.append(
            materialize(candidate_labels.groupBy("id").agg(expr("min(name) AS name")))
        )
        contracted_edges = join_endpoint_labels(
            graph.rows, levels[-1], "name"
        ).selectExpr("src_name AS src", "dst_name AS dst")
        graph = materialize_and_release(graph, to_undirected_edges(contracted_edges))
    graph.discard()
    return levels


def _resolve_final_labels(levels: list[MaterializedFrame]) -> DataFrame:
    """Compose the label mappings from the last (smallest) level backwards, so each table is joined once."""
    final_labels = levels[-1].rows
    for level in reversed(range(len(levels) - 1)):
        next_level_labels = CountedFrame(
            final_labels.selectExpr("id AS name", "name AS final"),
            levels[level + 1].count,
        )
        isolated_label = _relabel_isolated_vertex(
            col("name"), range(level + 1, len(levels))
        )
        final_labels = lookup_join(
            levels[level].rows, next_level_labels, "name", "left"
        ).select("id", coalesce("final", isolated_label).alias("name"))
    return final_labels
