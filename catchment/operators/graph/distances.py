"""Shortest-path distances from landmarks, and approximate k-hop reach."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    posexplode,
)

from catchment.operators.graph.edges import EdgeIndex, get_all_vertex_ids, reverse_edges
from catchment.operators.graph.link_blocks import (
    should_use_blocks,
    placed,
    merge_hub_partials,
)
from catchment.plans.lineage import (
    cached,
    union_materialized,
    materialize,
    materialize_and_release,
)
from catchment.sources.tables import create_local_dataframe

# Each landmark takes one bit of a signed 64-bit bitmask.
MAX_LANDMARKS = 63

# 2**9 registers give a standard error of under 5%, and take about as much space as 16 narrow rows.
_REACH_SKETCH_BITS = 9
_REACH_SKETCH_ROWS = 16

# A task sorts one sketch per edge of its block, so the blocks are this many times smaller than usual.
_REACH_EXTRA_PRECISION = 4


def select_landmarks(edges: DataFrame, n: int = 10) -> list[int]:
    """Return the ``n`` sources with the most distinct destinations, breaking ties by smallest id."""
    out_degrees = edges.distinct().groupBy("src").count()
    return [row.src for row in out_degrees.orderBy(desc("count"), "src").take(n)]


def compute_landmark_distances(
    edges: DataFrame, landmarks: list[int], max_hops: int = 8
) -> DataFrame:
    """Return ``landmark``, ``id`` and ``hops`` for each landmark and each vertex it reaches within ``max_hops``.

    Runs a single multi-source BFS. Each frontier vertex sends a bitmask of the landmarks that have just reached
    it, so an edge is traversed once per round rather than once per landmark.
    """
    if len(set(landmarks)) != len(landmarks) or len(landmarks) > MAX_LANDMARKS:
        raise ValueError(f"landmarks must be distinct and at most {MAX_LANDMARKS}")
    initial_frontier = {
        "id": landmarks,
        "arrived": [1 << bit for bit in range(len(landmarks))],
        "hops": [0] * len(landmarks),
    }
    frontiers = [
        materialize(
            create_local_dataframe(
                edges.sparkSession,
                "id bigint, arrived bigint, hops int",
                initial_frontier,
            ).coalesce(1)
        )
    ]
    with EdgeIndex(edges) as index:
        while frontiers[-1].count and len(frontiers) <= max_hops:
            messages = index.follow(frontiers[-1].rows, frontiers[-1].count).selectExpr(
                "id", "arrived", "0L AS known", "hops"
            )
            visited = union_materialized(frontiers).rows.selectExpr(
                "id", "0L AS arrived", "arrived AS known", "hops"
            )
            updates = (
                messages.union(visited)
                .groupBy("id")
                .agg(
                    expr("bit_or(arrived) & ~bit_or(known) AS arrived"),
                    expr("max(hops) + 1 AS hops"),
                )
            )
            frontiers.append(materialize(updates.where("arrived != 0")))
    exploded_landmarks = posexplode(lit(landmarks).cast("array<bigint>")).alias(
        "place", "landmark"
    )
    distances = (
        union_materialized(frontiers)
        .rows.select("*", exploded_landmarks)
        .where("getbit(arrived, place) = 1")
    )
    return distances.select("landmark", "id", "hops")


def estimate_reach(vertices: DataFrame, edges: DataFrame, hops: int = 3) -> DataFrame:
    """Return each vertex's ``id`` and ``reach``, the estimated number of vertices within ``hops``, itself included.

    Implements HyperANF (Boldi, Rosa and Vigna, 2011). Each vertex holds a HyperLogLog sketch of its reachable set,
    and merges in the sketches of its out-neighbours every round. Reachable pairs are never enumerated.
    """
    if hops < 1:
        raise ValueError("reach needs at least one hop")
    if should_use_blocks(edges):
        return _estimate_reach_in_blocks(vertices, edges, hops)
    # Add a self-loop to every vertex so that its own sketch carries over to the next round.
    self_loops = get_all_vertex_ids(vertices, edges).selectExpr(
        "id AS src", "id AS dst"
    )
    edges_with_loops = materialize(edges.union(self_loops).distinct())
    initial_sketch = hll_sketch_agg("dst", _REACH_SKETCH_BITS).alias("sketch")
    state = materialize(
        edges_with_loops.rows.groupBy(col("src").alias("id")).agg(initial_sketch)
    )
    with EdgeIndex(reverse_edges(edges_with_loops.rows)) as index:
        for _ in range(hops - 1):
            messages = index.follow(state.rows, state.count * _REACH_SKETCH_ROWS)
            state = materialize_and_release(
                state,
                messages.groupBy("id").agg(hll_union_agg("sketch").alias("sketch")),
            )
    edges_with_loops.discard()
    return state.rows.select("id", hll_sketch_estimate("sketch").alias("reach"))


def _estimate_reach_in_blocks(
    vertices: DataFrame, edges: DataFrame, hops: int
) -> DataFrame:
    """Run HyperANF on a large graph. Each sketch is shuffled once to each block that needs it, and merged there."""
    sketch_union = hll_union_agg("sketch")
    group_cols = ["block", "src", "is_hub"]
    with (
        placed(vertices, edges, _REACH_EXTRA_PRECISION) as graph,
        cached(
            graph.layout.deal(graph.edges()).sortWithinPartitions("block", "dst")
        ) as block_edges,
    ):
        # Spark only uses a cache's partitioning once the cache is materialized.
        block_edges.count()
        routing_table = block_edges.select("dst", "block").distinct()
        partial_sketches = block_edges.groupBy(*group_cols).agg(
            hll_sketch_agg("dst", _REACH_SKETCH_BITS).alias("sketch")
        )
        for _ in range(hops - 1):
            sketches = partial_sketches.selectExpr("src AS dst", "sketch").repartition(
                graph.layout.count, "dst"
            )
            replicas = (
                sketches.groupBy("dst")
                .agg(sketch_union.alias("sketch"))
                .join(routing_table.hint("shuffle_hash"), "dst")
            )
            messages = block_edges.join(
                graph.layout.deal(replicas).hint("merge"), ["block", "dst"]
            )
            partial_sketches = messages.groupBy(*group_cols).agg(
                sketch_union.alias("sketch")
            )
        estimate_exprs = [
            "src AS id",
            "is_hub",
            "hll_sketch_estimate(sketch) AS reach",
            "if(is_hub, sketch, NULL) AS sketch",
        ]
        estimates = materialize(partial_sketches.selectExpr(*estimate_exprs))
    return merge_hub_partials(estimates.rows, reach=hll_sketch_estimate(sketch_union))
