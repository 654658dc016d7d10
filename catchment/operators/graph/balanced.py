"""Balanced graph partitioning: partitions of nearly equal size with a small edge cut.

Partitions are initialized from spectral communities and rebalanced to meet the size limits. Balanced label
propagation (Ugander and Backstrom, 2013) then moves each vertex to the partition it has the most edges to,
subject to those limits.
"""

import math
from collections.abc import Callable
from functools import partial
from itertools import accumulate, permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, desc, expr

from catchment.operators.graph import spectral
from catchment.operators.graph.edges import (
    EdgeIndex,
    get_listed_and_self_loop_ids,
    materialize_neighbour_table,
)
from catchment.operators.graph.link_blocks import (
    CachedEdgeBlocks,
    should_use_blocks,
    placed,
)
from catchment.operators.ordering import add_row_number, add_row_number_per_group
from catchment.plans.lineage import (
    CountedFrame,
    materialize,
    materialized,
    materialize_and_release,
)
from catchment.plans.skew import HotKeys
from catchment.settings import SLICE_ROWS
from catchment.sources.tables import create_local_dataframe


def compute_balanced_partitions(
    listed_vertices: DataFrame,
    edges: DataFrame,
    k: int = 10,
    slack: float = 0.03,
    rounds: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Return each vertex's ``id`` and ``partition``, numbered from 0 to ``k`` - 1.

    Partition sizes are within a fraction ``slack`` of the mean size, with the limits rounded outwards to integers.
    """
    if should_use_blocks(edges):
        with placed(
            listed_vertices, edges
        ) as graph, graph.blocks() as blocks, materialized(
            blocks.vertices()
        ) as vertices:
            embedding = spectral.compute_embedding_in_blocks(
                vertices, blocks, k, seed=seed
            )
            return _balance_partitions(
                embedding,
                partial(_count_neighbour_labels_by_block, blocks, vertices.rows, k),
                k,
                slack,
                rounds,
                seed,
            )
    with materialize_neighbour_table(edges) as neighbours, EdgeIndex(
        neighbours.rows
    ) as index:
        embedding = spectral.compute_embedding(
            get_listed_and_self_loop_ids(listed_vertices, edges),
            neighbours,
            index,
            k,
            seed=seed,
        )
        return _balance_partitions(
            embedding, partial(_count_neighbour_labels, index), k, slack, rounds, seed
        )


def _balance_partitions(
    embedding: spectral.Embedding,
    count_labels: Callable[[CountedFrame], DataFrame],
    k: int,
    slack: float,
    rounds: int,
    seed: int,
) -> DataFrame:
    communities = spectral.cluster_embedding(embedding, k, seed).withColumnRenamed(
        embedding.axes[-1], "side"
    )
    initial = materialize(
        communities.select("id", "community", "side"),
        sizes=_sum_by_index("community", k),
    )
    size_limits = math.floor(initial.count / k * (1 - slack)), math.ceil(
        initial.count / k * (1 + slack)
    )
    state = materialize_and_release(
        initial,
        _rebalance_communities(
            initial.rows, np.array(initial.metrics["sizes"]), size_limits
        ),
    )
    for iteration in range(rounds):
        proposals = materialize_and_release(
            state,
            _propose_moves(state, count_labels(state), k, seed + iteration),
            routes=_sum_by_index("route", k * k),
        )
        state = materialize_and_release(
            proposals,
            _apply_moves(
                proposals.rows,
                np.reshape(proposals.metrics["routes"], (k, k)),
                size_limits,
            ),
        )
    return state.rows


def _count_neighbour_labels(index: EdgeIndex, state: CountedFrame) -> DataFrame:
    """Return rows whose ``weight`` sums to the edge count between each ``id`` and each ``neighbour`` partition."""
    return index.follow(state.rows, state.count).selectExpr(
        "id", "partition AS neighbour", "weight"
    )


def _count_neighbour_labels_by_block(
    blocks: CachedEdgeBlocks, vertices: DataFrame, k: int, state: CountedFrame
) -> DataFrame:
    """Like :func:`_count_neighbour_labels`, but pre-aggregated within each block."""

    def count_in_block(block, labels):
        flat_indices = (
            block.per_link(np.arange(len(block.receivers)) * k)
            + labels[0].astype(np.int64)[block.slots]
        )
        edge_counts = np.bincount(flat_indices, block.weights).astype(np.int64)
        receiver_idx, partitions = np.divmod(np.flatnonzero(edge_counts), k)
        return pa.table(
            {
                "id": block.receivers[receiver_idx],
                "neighbour": partitions,
                "weight": edge_counts[edge_counts > 0],
            }
        )

    messages = blocks.post(
        state.rows.join(vertices.select("id", "block").hint("shuffle_hash"), "id")
    )
    return blocks.deliver(
        messages, count_in_block, "id bigint, neighbour bigint, weight bigint"
    )


def _sum_by_index(column: str, k: int, sum_expr: str = "1") -> Column:
    """Build an array aggregate with the sum of ``sum_expr`` for each value of ``column`` from 0 to ``k`` - 1."""
    return array(
        *(
            expr(f"coalesce(sum(if({column} = {value}, {sum_expr}, 0)), 0)")
            for value in range(k)
        )
    )


def _rebalance_communities(
    communities: DataFrame, sizes: np.ndarray, size_limits: tuple[int, int]
) -> DataFrame:
    """Map communities to partitions, moving surplus vertices (highest ``side``) from large ones to small ones."""
    target_sizes = sizes.clip(*size_limits)
    for partition in range(len(sizes)):
        target_sizes[partition] = np.clip(
            target_sizes[partition] + sizes.sum() - target_sizes.sum(), *size_limits
        )
    retained_counts = np.minimum(sizes, target_sizes)
    deficits = target_sizes - retained_counts

    # With vertices sorted by community, assign each contiguous run to one partition.
    runs = []
    for community, surplus in enumerate(sizes - retained_counts):
        runs.append((retained_counts[community], community))
        while surplus:
            destination = int(deficits.argmax())
            num_moved = min(surplus, deficits[destination])
            runs.append((num_moved, destination))
            surplus -= num_moved
            deficits[destination] -= num_moved
    lengths, partition_ids = zip(*runs)
    cases = " ".join(
        f"WHEN position <= {end} THEN {partition_id}"
        for end, partition_id in zip(accumulate(lengths), partition_ids)
    )
    return add_row_number(communities, ["community", "side", "id"]).selectExpr(
        "id", f"CASE {cases} END AS partition"
    )


def _propose_moves(
    state: CountedFrame, label_counts: DataFrame, k: int, seed: int
) -> DataFrame:
    """Return each vertex's ``partition``, its proposed ``target`` and the potential ``gain`` in internal edges.

    ``route`` encodes the (partition, target) pair. A random quarter of the vertices is skipped, so that two
    neighbours do not swap partitions indefinitely.
    """
    return (
        state.rows.unionByName(label_counts, allowMissingColumns=True)
        .groupBy("id")
        .agg(
            expr("max(partition) AS partition"),
            _sum_by_index("neighbour", k, "weight").alias("ties"),
        )
        .selectExpr(
            "*",
            "array_max(ties) - ties[partition] AS gain",
            f"pmod(xxhash64({seed}, id), 4) > 0 AS plays",
        )
        .selectExpr(
            "id",
            "partition",
            "if(gain > 0 AND plays, int(array_position(ties, array_max(ties))) - 1, partition) AS target",
            "gain",
        )
        .withColumn("route", expr(f"partition * {k} + target"))
    )


def _apply_moves(
    proposals: DataFrame, move_counts: np.ndarray, size_limits: tuple[int, int]
) -> DataFrame:
    """Apply proposed moves in descending order of gain, up to the quota for each pair of partitions."""
    spark = proposals.sparkSession
    quota_data = {
        "route": np.arange(move_counts.size),
        "quota": _compute_move_quotas(move_counts, *size_limits).ravel(),
    }
    quotas = create_local_dataframe(spark, "route int, quota bigint", quota_data)
    slices = -(
        -(move_counts - np.diag(move_counts.diagonal())).ravel() // SLICE_ROWS.of(spark)
    )
    hot_key_data = {
        "_hot_key": np.flatnonzero(slices > 1),
        "_slices": slices[slices > 1],
    }
    hot_keys = HotKeys(
        "route",
        (
            create_local_dataframe(spark, "_hot_key int, _slices bigint", hot_key_data)
            if slices.max() > 1
            else None
        ),
    )

    moves = proposals.where("target != partition")
    ranked_moves = add_row_number_per_group(
        moves, "route", [desc("gain"), "id"], hot=hot_keys
    ).join(broadcast(quotas), "route")
    unchanged = proposals.where("target = partition").select("id", "partition")
    return unchanged.union(
        ranked_moves.selectExpr(
            "id", "if(position <= quota, target, partition) AS partition"
        )
    )


def _compute_move_quotas(
    move_counts: np.ndarray, min_size: int, max_size: int
) -> np.ndarray:
    """Return the move quota for each pair of partitions: equal swaps, then one-way moves within the size limits."""
    sizes = move_counts.sum(axis=1)
    quotas = np.minimum(move_counts, move_counts.T)
    # One move can free capacity for another, so make several passes over the partition pairs.
    for _ in range(len(sizes)):
        for source, target in permutations(range(len(sizes)), 2):
            capacity = min(sizes[source] - min_size, max_size - sizes[target])
            extra_moves = min(
                move_counts[source, target] - quotas[source, target], capacity
            )
            quotas[source, target] += extra_moves
            sizes[source] -= extra_moves
            sizes[target] += extra_moves
    return quotas
