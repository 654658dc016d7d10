"""Tests that the plans for large inputs match the baseline results while shuffling far less data."""

import random
from collections import Counter
from itertools import combinations, pairwise
from unittest.mock import Mock

import numpy as np
import pytest

from catchment.operators.clustering import dbscan
from catchment.operators.graph import balanced, distances, spectral, strong
from catchment.operators.graph.edges import (
    EdgeIndex,
    get_listed_and_self_loop_ids,
    materialize_neighbour_table,
)
from catchment.operators.graph.link_blocks import placed
from catchment.plans.lineage import materialize, materialized
from catchment.settings import BLOCK_EDGES, BROADCAST_ROWS, SLICE_ROWS
from catchment.sources.tables import create_local_dataframe
from tests import brute_force
from tests.support import configured, collect_sorted_rows, measure_shuffle_bytes

# 40 cliques of 30 vertices, a hub adjacent to all of them, a path with a duplicate edge and extreme IDs, and a self-loop.
HUB_VERTEX = -7
CLIQUE_EDGES = [
    pair
    for start in range(0, 4_000, 100)
    for pair in combinations(range(start, start + 30), 2)
]
HUB_EDGES = [
    (vertex, HUB_VERTEX) if vertex % 3 else (HUB_VERTEX, vertex)
    for vertex in range(4_000)
    if vertex % 100 < 30
]
EDGES = [
    *CLIQUE_EDGES,
    *HUB_EDGES,
    *pairwise([29, 5_000, 5_001, 5_000, 5_001, 2**63 - 1, -(2**63)]),
    (6_000, 6_000),
]
LISTED_VERTICES = [0, 0, HUB_VERTEX, 7_000]
VERTICES = sorted({*LISTED_VERTICES, *(vertex for pair in EDGES for vertex in pair)})

BLOCKED_PLAN_CONF = {BROADCAST_ROWS.key: "1000", BLOCK_EDGES.key: "10000"}


def make_graph_dfs(spark, pairs):
    edges_df = create_local_dataframe(
        spark, "src long, dst long", dict(zip(["src", "dst"], zip(*pairs)))
    )
    return (
        create_local_dataframe(spark, "id long", {"id": LISTED_VERTICES}),
        materialize(edges_df.coalesce(2)).rows,
    )


@pytest.fixture(scope="module")
def graph(spark):
    return make_graph_dfs(spark, EDGES)


def test_blocked_embedding_matches_join_based_embedding(spark):
    # Duplicate edges do not affect the embedding, but raise the hub's degree enough for sampling to detect it.
    graph = make_graph_dfs(spark, EDGES + HUB_EDGES)

    def collect_keys_and_gram_matrix(embedding):
        rows = collect_sorted_rows(embedding.rows)
        vectors = np.array([row[2:] for row in rows])
        return [row[:2] for row in rows], vectors @ vectors.T

    with materialize_neighbour_table(graph[1]) as neighbours, EdgeIndex(
        neighbours.rows
    ) as index:
        expected = collect_keys_and_gram_matrix(
            spectral.compute_embedding(
                get_listed_and_self_loop_ids(*graph), neighbours, index, 3, rounds=13
            )
        )
    with configured(spark, BLOCKED_PLAN_CONF), placed(
        *graph
    ) as placement, placement.blocks() as blocks:
        with materialized(blocks.vertices()) as vertices:
            actual = collect_keys_and_gram_matrix(
                spectral.compute_embedding_in_blocks(vertices, blocks, 3, rounds=13)
            )
    assert (placement.layout.count, placement.layout.hubs.tolist()) == (4, [HUB_VERTEX])
    assert actual[0] == expected[0]
    assert np.abs(actual[1] - expected[1]).max() < 1e-4


def test_single_community_graph_is_distributed_across_blocks(spark):
    with configured(spark, BLOCKED_PLAN_CONF), placed(
        *make_graph_dfs(spark, combinations(range(270), 2))
    ) as placement:
        block_sizes = Counter(row.block for row in placement.edges().collect())
    assert len(block_sizes) == 8 and max(block_sizes.values()) < block_sizes.total() / 3


def test_spectral_clustering_shuffles_less_than_one_vector_per_edge_in_total(
    spark, graph
):
    with configured(spark, BLOCKED_PLAN_CONF):
        assignments, shuffle_bytes = measure_shuffle_bytes(
            spark,
            lambda: collect_sorted_rows(spectral.compute_spectral_clusters(*graph)),
        )
    assert [vertex for vertex, _ in assignments] == VERTICES
    assert {community for _, community in assignments} == set(range(10))
    assert shuffle_bytes < 80 * len(EDGES)


def test_blocked_partitioning_is_balanced_with_low_shuffle_volume(spark, graph):
    with configured(spark, BLOCKED_PLAN_CONF):
        assignments, shuffle_bytes = measure_shuffle_bytes(
            spark,
            lambda: collect_sorted_rows(balanced.compute_balanced_partitions(*graph)),
        )
    partition_by_vertex = dict(assignments)
    assert [vertex for vertex, _ in assignments] == VERTICES
    assert all(
        117 <= size <= 125 for size in Counter(partition_by_vertex.values()).values()
    )
    assert sum(
        partition_by_vertex[src] != partition_by_vertex[dst] for src, dst in EDGES
    ) < 0.2 * len(EDGES)
    assert shuffle_bytes < 100 * len(EDGES)


def test_blocked_neighbour_label_counts_are_exact(spark, graph):
    partition_by_vertex = {vertex: vertex % 3 for vertex in VERTICES}
    columns = {"id": VERTICES, "partition": list(partition_by_vertex.values())}
    state = materialize(
        create_local_dataframe(spark, "id long, partition int", columns)
    )
    with configured(spark, BLOCKED_PLAN_CONF), placed(
        *graph
    ) as placement, placement.blocks() as blocks:
        label_counts_df = balanced._count_neighbour_labels_by_block(
            blocks, blocks.vertices(), 3, state
        )
        actual = collect_sorted_rows(
            label_counts_df.groupBy("id", "neighbour").sum("weight")
        )
    expected_counts = Counter(
        (vertex, partition_by_vertex[neighbour])
        for pair in EDGES
        for vertex, neighbour in (pair, pair[::-1])
        if vertex != neighbour
    )
    assert actual == sorted((*key, weight) for key, weight in expected_counts.items())


def density_clusters_of(spark, points):
    columns = {"point_id": np.arange(len(points)), "x": points[:, 0], "y": points[:, 1]}
    return collect_sorted_rows(
        dbscan.run_dbscan(
            create_local_dataframe(spark, "point_id long, x double, y double", columns),
            1.0,
        )
    )


def test_tiled_dbscan_matches_brute_force_without_shuffling_point_pairs(spark):
    points = np.random.default_rng(1).uniform(-22, 22, (3_000, 2)).round(1)
    actual, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: density_clusters_of(spark, points)
    )
    assert actual == brute_force.dbscan_clusters(dict(enumerate(points)), 1.0)
    assert shuffle_bytes < 60 * len(points)


def test_oversized_tile_falls_back_to_joins_and_merges_with_adjacent_tiles(
    spark, monkeypatch
):
    rng = np.random.default_rng(2)
    points = np.vstack([rng.uniform(-15, 15, (1_400, 2)), rng.normal(3, 0.1, (600, 2))])
    monkeypatch.setattr(
        dbscan, "_cluster_by_joins", Mock(wraps=dbscan._cluster_by_joins)
    )
    with configured(spark, {SLICE_ROWS.key: "500"}):
        actual = density_clusters_of(spark, points)
    assert actual == brute_force.dbscan_clusters(dict(enumerate(points)), 1.0)
    assert 600 < dbscan._cluster_by_joins.call_args.args[0].count() < 1_200


def test_giant_strong_component_is_contracted_before_colouring(spark, monkeypatch):
    rng = random.Random(3)
    giant_component_edges = [
        (rng.randrange(200), rng.randrange(200)) for _ in range(3_000)
    ]
    pairs = [
        *giant_component_edges,
        *pairwise([5, *range(-20, -12), 6]),
        *pairwise([7, 300, 301, 302, 300]),
        (400, 8),
    ]
    colour_input_counts = []
    original_colour = strong._colour
    monkeypatch.setattr(strong, "_PIVOT_HOPS", 4)
    monkeypatch.setattr(
        strong,
        "_colour",
        lambda df, *args: colour_input_counts.append(df.count())
        or original_colour(df, *args),
    )
    with configured(spark, BLOCKED_PLAN_CONF):
        actual = collect_sorted_rows(
            strong.find_strong_components(*make_graph_dfs(spark, pairs))
        )
    assert actual == brute_force.strong_components(
        pairs, {*LISTED_VERTICES, *(vertex for pair in pairs for vertex in pair)}
    )
    assert max(colour_input_counts) < 20


def test_blocked_reach_estimates_are_accurate_without_shuffling_a_sketch_per_edge(
    spark, graph
):
    with configured(spark, BLOCKED_PLAN_CONF):
        estimates, shuffle_bytes = measure_shuffle_bytes(
            spark, lambda: collect_sorted_rows(distances.estimate_reach(*graph))
        )
    adjacency = brute_force.build_adjacency(EDGES)
    assert [vertex for vertex, _ in estimates] == VERTICES
    for vertex, estimate in estimates:
        exact_reach = len(brute_force.compute_hop_distances(vertex, adjacency, 3))
        assert abs(estimate - exact_reach) <= (
            0.2 * exact_reach if exact_reach > 40 else 0
        )
    assert shuffle_bytes < 50 * len(EDGES)
