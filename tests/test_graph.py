"""Tests for graph operators on small graphs, using hand-computed and brute-force expected results."""

import random
from collections import Counter
from itertools import combinations, pairwise
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import raise_error

from catchment.jobs import partition
from catchment.operators.graph import (
    adjacency,
    balanced,
    components,
    degrees,
    distances,
    partitions,
    spectral,
    strong,
    traversal,
)
from catchment.operators.graph.edges import EdgeIndex
from catchment.operators.graph.pagerank import compute_pagerank
from catchment.plans import lineage
from catchment.plans.lineage import CountedFrame, materialize
from catchment.settings import BROADCAST_ROWS
from tests import brute_force
from tests.support import configured, get_executed_plan, collect_sorted_rows

# Vertex 3 is equidistant from seeds 1 and 2, vertex 6 is closer to seed 2, and vertices 8 and 9 are unreachable.
TWO_SEED_GRAPH = [
    (1, 3),
    (1, 3),
    (2, 3),
    (2, 4),
    (3, 3),
    (3, 5),
    (4, 2),
    (4, 6),
    (5, 6),
    (6, 7),
    (8, 1),
]


def make_edges_df(spark, pairs):
    return materialize(
        spark.createDataFrame(list(pairs), "src long, dst long").coalesce(2)
    ).rows


def ids(spark, values):
    return materialize(
        spark.createDataFrame([(value,) for value in values], "id long").coalesce(1)
    ).rows


def sizes(spark, pairs, vertices, seeds, rounds=8):
    labels = traversal.propagate_labels(
        make_edges_df(spark, pairs), ids(spark, seeds), rounds
    )
    return dict(
        partitions.compute_partition_sizes(
            traversal.add_unreached_vertices(labels.rows, ids(spark, vertices))
        ).collect()
    )


def generate_random_edges(seed, vertices=60, edges=90):
    rng = random.Random(seed)
    return [(rng.randrange(vertices), rng.randrange(vertices)) for _ in range(edges)]


@pytest.mark.parametrize(
    ("rounds", "expected"),
    [(1, {1: 2, 2: 2, -1: 5}), (2, {1: 3, 2: 3, -1: 3}), (None, {1: 3, 2: 4, -1: 2})],
)
def test_labels_respect_direction_and_max_depth_and_break_ties_by_smallest_seed(
    spark, rounds, expected
):
    assert sizes(spark, TWO_SEED_GRAPH, range(1, 10), [1, 2], rounds) == expected


def test_zero_is_valid_seed_and_unlisted_vertices_are_counted_if_reached(spark):
    assert sizes(spark, [(0, 8), (2, 9)], [0, 2], [0]) == {0: 2, -1: 1}


def test_duplicate_and_reserved_ids_count_toward_seed_limit(spark):
    vertex_rows = [(5, 1, 30), (-1, 1, 10), (5, 1, 20), (6, 1, 40), (7, 2, 99)]
    vertices_df = spark.createDataFrame(
        vertex_rows, "id long, split_id long, line_no long"
    )
    assert collect_sorted_rows(traversal.select_seeds(vertices_df, 3)) == [(5,), (7,)]


def test_pruning_settled_edges_in_deep_traversal_preserves_labels(
    spark, cluster_plans, monkeypatch
):
    monkeypatch.setattr(traversal, "_LAYERED_ROUNDS", 3)
    pairs = (
        generate_random_edges(1)
        + list(pairwise([0, *range(100, 110), 0]))
        + [(105, 101)] * 50
    )
    labels = traversal.propagate_labels(
        make_edges_df(spark, pairs), ids(spark, [0, 1, 2]), rounds=None
    )
    assert collect_sorted_rows(labels.rows) == brute_force.compute_labels(
        pairs, [0, 1, 2], 99
    )


def test_thousand_edge_chain_converges_in_tens_of_rounds(spark, monkeypatch):
    chain = range(1001)
    shortcut = [30, *range(2000, 2040), 500]
    cycle = [3000, 3001, 3002, 3000]
    pairs = [
        *pairwise(chain),
        *pairwise(shortcut),
        *pairwise(cycle),
        (3001, 900),
        (700, 700),
        (800, 600),
        (-5, 1),
    ]
    monkeypatch.setattr(lineage, "write_counted", Mock(wraps=lineage.write_counted))
    labels = traversal.propagate_labels(
        make_edges_df(spark, pairs), ids(spark, [0, -5]), rounds=None
    )
    assert collect_sorted_rows(labels.rows) == brute_force.compute_labels(
        pairs, [0, -5], 1000
    )
    assert lineage.write_counted.call_count < 45


@pytest.mark.parametrize(("seed", "rounds"), [(3, None), (4, 6)])
def test_labels_with_chain_contraction_match_brute_force(
    spark, monkeypatch, seed, rounds
):
    monkeypatch.setattr(traversal, "_LAYERED_ROUNDS", 1)
    pairs = generate_random_edges(seed, vertices=300, edges=450)
    labels = traversal.propagate_labels(
        make_edges_df(spark, pairs), ids(spark, range(8)), rounds
    )
    assert collect_sorted_rows(labels.rows) == brute_force.compute_labels(
        pairs, range(8), rounds or 300
    )


def test_checkpointed_round_with_small_frontier_does_not_shuffle_edges_or_large_state(
    spark, tmp_path
):
    pairs = [
        *TWO_SEED_GRAPH,
        (7, 5_000),
        *((vertex, vertex + 1) for vertex in range(100, 2_000)),
    ]
    edges_df = make_edges_df(spark, pairs)
    snapshots = partition.open_round_snapshots(spark, str(tmp_path))
    partition.save_initial_state(snapshots, spark.range(2_000), ids(spark, [1, 2]))
    with configured(
        spark, {BROADCAST_ROWS.key: "50", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        with EdgeIndex(edges_df) as index:
            plan = get_executed_plan(
                traversal.advance_frontier(
                    CountedFrame(snapshots.load(0), 2_000),
                    snapshots.notes(0)["frontier"],
                    index,
                    1,
                )
            )
            assert not index._is_laid_out()
        partition.resume_to_round(snapshots, edges_df, 5)
        state_df = partition.resume_to_round(
            snapshots, edges_df.where(raise_error("the edges were read").isNull()), 7
        )
    assert plan.count("Exchange hashpartitioning") == 1
    assert (
        plan.index("LeftAnti")
        < plan.index("Exchange hashpartitioning")
        < plan.index("LeftSemi")
    )
    assert [snapshots.notes(round_no)["frontier"] for round_no in range(8)] == [
        2,
        2,
        2,
        1,
        1,
        0,
        0,
        0,
    ]
    assert (
        collect_sorted_rows(traversal.assigned(state_df))
        == brute_force.compute_labels(pairs, [1, 2], 7)
        and state_df.count() == 2_001
    )


def test_contested_vertices_match_per_seed_bfs(spark):
    pairs = generate_random_edges(2, edges=140)
    seeds = range(6)
    hops_by_seed = {
        seed: brute_force.compute_hop_distances(
            seed, brute_force.build_adjacency(pairs), 8
        )
        for seed in seeds
    }
    nearest_seeds = [
        (
            vertex,
            depth,
            [seed for seed in seeds if hops_by_seed[seed].get(vertex) == depth],
        )
        for vertex, _, depth in brute_force.compute_labels(pairs, seeds, 8)
    ]
    expected = [
        (vertex, depth, tied_seeds[0], tied_seeds[-1])
        for vertex, depth, tied_seeds in nearest_seeds
        if len(tied_seeds) > 1
    ]
    assert expected
    assert (
        collect_sorted_rows(
            traversal.find_contested_vertices(
                make_edges_df(spark, pairs), ids(spark, seeds)
            )
        )
        == expected
    )


def test_new_edge_relabels_downstream_vertices_within_max_depth(spark):
    old_edges = [(1, 10), (10, 11), (11, 12), (12, 13), (13, 14), (2, 20), (20, 21)]
    new_edges = [(2, 11), (1, 20)]
    labels = traversal.propagate_labels(
        make_edges_df(spark, old_edges), ids(spark, [1, 2]), 3
    )
    updates = traversal.compute_label_updates(
        spark.createDataFrame(
            [(dst, src, 1) for src, dst in new_edges], traversal.STATE_SCHEMA
        ),
        lambda lookup_ids: labels.rows.join(lookup_ids.rows, "id"),
        lambda frontier: make_edges_df(spark, old_edges + new_edges).join(
            frontier.rows, "src"
        ),
        3,
    )
    assert collect_sorted_rows(updates.rows) == [
        (11, 2, 1),
        (12, 2, 2),
        (13, 2, 3),
        (20, 1, 1),
        (21, 1, 2),
    ]


def test_large_frontier_joins_evenly_partitioned_edges_without_reshuffling_them(
    spark, cluster_plans
):
    with EdgeIndex(
        make_edges_df(
            spark, [(0, n) for n in range(600)] + [(n, 0) for n in range(300)]
        )
    ) as index:
        index.follow(spark.range(300), 300).count()
        partition_ids_df = index.follow(spark.range(300), 300).selectExpr(
            "spark_partition_id()"
        )
        plan_above_cache = get_executed_plan(partition_ids_df).split(
            "InMemoryRelation"
        )[0]
        partition_sizes = Counter(partition_ids_df.collect())
    assert "SortMergeJoin" in plan_above_cache
    assert "Exchange" not in plan_above_cache and "Sort [" not in plan_above_cache
    assert partition_sizes.total() == 900 and max(partition_sizes.values()) < 450


def test_in_degree_ranking_counts_duplicates_and_self_loops_and_breaks_ties_by_node(
    spark,
):
    edges_df = make_edges_df(
        spark, [(1, 2), (1, 2), (2, 2), (3, None), (None, 9), (1, 4)]
    )
    assert degrees.rank_by_in_degree(edges_df).collect() == [
        (2, 3),
        (4, 1),
        (9, 1),
        (None, 0),
    ]


def test_in_degree_ranking_prunes_columns_and_aggregates_before_shuffle(spark):
    plan = get_executed_plan(
        degrees.rank_by_in_degree(make_edges_df(spark, TWO_SEED_GRAPH))
    )
    assert "ReadSchema: struct<dst:bigint>" in plan
    assert plan.index("Exchange hashpartitioning") < plan.index("partial_count")


def test_long_chain_contracts_to_one_component_in_few_levels(spark):
    chain_df = make_edges_df(spark, pairwise(range(300)))
    assert len(components._contract_graph(chain_df)) < 20
    components_df = components.connected_components(
        ids(spark, [999]), chain_df, ids(spark, [5, 6])
    )
    assert collect_sorted_rows(components_df) == [
        *((vertex, 0, 300, 2) for vertex in range(300)),
        (999, 999, 1, 0),
    ]


def test_contracting_cycles_and_chains_preserves_strong_components(spark, monkeypatch):
    monkeypatch.setattr(strong, "_FIRST_PATIENCE", 4)
    bidirectional_chain = [*pairwise(range(200, 215)), *pairwise(range(214, 199, -1))]
    pairs = [
        *generate_random_edges(5, 30, 60),
        *pairwise([*range(100, 120), 100, *range(300, 310), 200]),
        *bidirectional_chain,
    ]
    components_df = strong.find_strong_components(
        ids(spark, [999]), make_edges_df(spark, pairs)
    )
    assert collect_sorted_rows(components_df) == brute_force.strong_components(
        pairs, {999, *(vertex for pair in pairs for vertex in pair)}
    )


def test_pagerank_redistributes_dangling_vertex_scores(spark):
    scores = dict(
        compute_pagerank(
            ids(spark, [3]), make_edges_df(spark, [(1, 2)]), rounds=1
        ).collect()
    )
    base_score = 0.15 / 3 + 0.85 * (2 / 3) / 3
    assert scores == pytest.approx(
        {1: base_score, 2: base_score + 0.85 / 3, 3: base_score}
    )


def test_landmark_count_must_fit_in_one_bitset(spark):
    with pytest.raises(ValueError, match="at most 63"):
        distances.compute_landmark_distances(make_edges_df(spark, []), list(range(64)))


def test_long_adjacency_list_is_chunked_and_sink_vertex_gets_empty_list(spark):
    chunks_df = adjacency.build_adjacency_chunks(
        make_edges_df(spark, [(1, 2), (1, 1), (1, 2)]), 2
    )
    assert collect_sorted_rows(chunks_df) == [(1, 0, [1, 2]), (1, 1, [2]), (2, 0, [])]


def ring_of_cliques(clique_sizes):
    cliques = [
        range(100 * index, 100 * index + size)
        for index, size in enumerate(clique_sizes)
    ]
    bridges = [
        (clique[0], next_clique[1])
        for clique, next_clique in pairwise([*cliques, cliques[0]])
    ]
    return [pair for clique in cliques for pair in combinations(clique, 2)] + bridges


def test_spectral_clustering_recovers_planted_communities(spark, cluster_plans):
    assignments = collect_sorted_rows(
        spectral.compute_spectral_clusters(
            ids(spark, []), make_edges_df(spark, ring_of_cliques([8, 12, 16, 10])), k=4
        )
    )
    assert (
        len({(vertex // 100, community) for vertex, community in assignments})
        == len({c for _, c in assignments})
        == 4
    )


def test_partitions_stay_balanced_with_skewed_community_sizes(spark, cluster_plans):
    pairs = [*ring_of_cliques([50, 20, 8]), (777, 777)]
    partition_by_vertex = dict(
        balanced.compute_balanced_partitions(
            ids(spark, [888]), make_edges_df(spark, pairs), k=4, slack=0.1
        ).collect()
    )
    assert len(partition_by_vertex) == 80
    assert all(
        18 <= size <= 22 for size in Counter(partition_by_vertex.values()).values()
    )
