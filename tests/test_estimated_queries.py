"""Tests that approximate, sampling and model-fitting queries meet their stated accuracy against brute-force results."""

from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

import numpy as np
import pytest

from catchment.queries import (
    clusters,
    degrees,
    kmeans,
    partitioning,
    readings,
    structure,
)
from catchment.queries.dataset_sql import CENTROIDS, EDGES, POINTS, READINGS, VERTICES
from tests import brute_force
from tests.datasets import write_dataset
from tests.support import (
    CLUSTER_PLAN_CONF,
    configured,
    collect_sorted_rows,
    run_duckdb_sql,
)

QUERIES = [
    partitioning.graph_partition_balanced,
    partitioning.graph_spectral_clusters,
    clusters.approx_cluster_radius,
    clusters.cluster_sample,
    degrees.approx_distinct_sources,
    degrees.approx_heavy_destinations,
    kmeans.kmeans_bisecting,
    kmeans.kmeans_learned_start,
    kmeans.kmeans_sampled_fit,
    readings.approx_key_median,
    structure.approx_vertex_reach,
]


class DatasetCase:
    """A dataset's valid rows loaded into memory, along with the sorted ``results`` of every query on it."""

    def __init__(self, spark, folder: str):
        self.folder = folder
        with ThreadPoolExecutor(5) as pool:
            self.results = dict(
                zip(
                    QUERIES,
                    pool.map(
                        lambda query: sorted(query(spark, folder).collect()), QUERIES
                    ),
                )
            )

    def rows(self, sql: str) -> list[tuple]:
        return [
            tuple(row.values()) for row in run_duckdb_sql(sql, self.folder).to_pylist()
        ]

    @cached_property
    def point_ids(self) -> np.ndarray:
        return np.array(
            self.rows(f"WITH {POINTS} SELECT point_id FROM pts ORDER BY point_id")
        ).ravel()

    @cached_property
    def points(self) -> np.ndarray:
        return np.array(
            self.rows(f"WITH {POINTS} SELECT x, y FROM pts ORDER BY point_id")
        )

    @cached_property
    def centres(self) -> np.ndarray:
        return np.array(self.rows(f"WITH {CENTROIDS} SELECT x, y FROM c0 ORDER BY cid"))

    @cached_property
    def given_cids(self) -> np.ndarray:
        cids = np.array(
            self.rows(f"WITH {CENTROIDS} SELECT cid FROM c0 ORDER BY cid")
        ).ravel()
        return cids[brute_force.nearest(self.points, self.centres)]

    @cached_property
    def five_step_cost(self) -> float:
        return brute_force.compute_cost(
            self.points, brute_force.kmeans(self.points, self.centres)
        )

    @cached_property
    def edges(self) -> list[tuple[int, int]]:
        return self.rows(f"WITH {EDGES} SELECT * FROM edges")

    @cached_property
    def vertices(self) -> list[int]:
        return sorted(
            vertex
            for (vertex,) in self.rows(
                f"WITH {EDGES}, {VERTICES} SELECT id FROM vertices"
            )
        )


@pytest.fixture(scope="module")
def ordinary(spark, data_root) -> DatasetCase:
    return DatasetCase(spark, str(data_root / "sf0.01"))


@pytest.fixture(scope="module")
def awkward(spark, awkward_data) -> DatasetCase:
    with configured(spark, CLUSTER_PLAN_CONF):
        return DatasetCase(spark, awkward_data)


@pytest.fixture(params=["ordinary", "awkward"])
def case(request) -> DatasetCase:
    return request.getfixturevalue(request.param)


def assert_quantiles(estimates, probabilities, values):
    assert list(estimates) == sorted(estimates)
    for estimate, probability in zip(estimates, probabilities, strict=True):
        assert estimate in values
        assert np.sum(values < estimate) <= (probability + 0.005) * len(values)
        assert np.sum(values <= estimate) >= (probability - 0.005) * len(values)


def assert_sse_covers_all_points(model, points):
    centres = np.array([(row.x, row.y) for row in model])
    labels = brute_force.nearest(points, centres)
    expected_sse = np.bincount(labels, np.square(points - centres[labels]).sum(axis=1))
    assert [row.n for row in model] == np.bincount(labels).tolist()
    assert min(row.n for row in model) >= 1
    assert [row.sse for row in model] == pytest.approx(expected_sse.tolist())


def edge_cut_fraction(edges, partition_by_vertex):
    return np.mean(
        [partition_by_vertex[src] != partition_by_vertex[dst] for src, dst in edges]
    )


def test_cluster_radius_rank_error_is_within_half_percent(case):
    distances = np.sqrt(
        brute_force.squared_distances(case.points, case.centres).min(axis=1)
    )
    result = case.results[clusters.approx_cluster_radius]
    assert {row.cid: row.n for row in result} == Counter(case.given_cids.tolist())
    for row in result:
        assert_quantiles(
            [row.p50, row.p90, row.p99],
            [0.5, 0.9, 0.99],
            distances[case.given_cids == row.cid],
        )


def test_key_quartile_rank_error_is_within_half_percent(case):
    values_by_key = defaultdict(list)
    for key, value in case.rows(f"WITH {READINGS} SELECT key_id, val FROM usable"):
        values_by_key[key].append(value)
    result = case.results[readings.approx_key_median]
    assert {row.key_id: row.n for row in result} == {
        key: len(values) for key, values in values_by_key.items()
    }
    for row in result:
        assert row.mean == pytest.approx(np.mean(values_by_key[row.key_id]))
        assert_quantiles(
            [row.p25, row.p50, row.p75],
            [0.25, 0.5, 0.75],
            np.array(values_by_key[row.key_id]),
        )


def test_distinct_source_counts_are_within_five_percent(case):
    exact_counts = Counter(dst for _, dst in set(case.edges))
    result = case.results[degrees.approx_distinct_sources]
    assert {row.node: row.cnt for row in result} == Counter(
        dst for _, dst in case.edges
    )
    for row in result:
        assert 1 <= row.sources <= row.cnt
        assert abs(row.sources - exact_counts[row.node]) <= max(
            1, 0.05 * exact_counts[row.node]
        )


def test_heavy_destinations_include_all_heavy_hitters_and_exclude_infrequent_nodes(
    case,
):
    counts = Counter(
        dst for (dst,) in case.rows("SELECT dst FROM graph_edges WHERE dst IS NOT NULL")
    )
    total = counts.total()
    estimates = dict(case.results[degrees.approx_heavy_destinations])
    assert {
        node for node, count in counts.items() if count >= 0.002 * total
    } <= estimates.keys()
    for node, estimate in estimates.items():
        assert counts[node] >= 0.001 * total
        assert abs(estimate - counts[node]) <= 0.0005 * total


def test_vertex_reach_approximates_three_hop_neighbourhood_size(case):
    adjacency = brute_force.build_adjacency(case.edges)
    vertices, estimates = np.array(case.results[structure.approx_vertex_reach]).T
    assert vertices.tolist() == case.vertices
    exact_reach = np.array(
        [
            len(brute_force.compute_hop_distances(vertex, adjacency, 3))
            for vertex in case.vertices
        ]
    )
    error = np.abs(estimates - exact_reach)
    assert np.mean(error <= np.maximum(2, 0.2 * exact_reach)) >= 0.95
    assert np.all(
        (error <= 3) | ((estimates <= 2 * exact_reach) & (exact_reach <= 2 * estimates))
    )
    assert np.all(estimates[exact_reach == 1] == 1)


def test_cluster_sample_has_exact_size_and_is_deterministic_and_unbiased(spark, case):
    sample = case.results[clusters.cluster_sample]
    assert sample == collect_sorted_rows(clusters.cluster_sample(spark, case.folder))
    sizes = Counter(case.given_cids.tolist())
    population = set(
        zip(case.point_ids.tolist(), *case.points.T.tolist(), case.given_cids.tolist())
    )
    assert len({row[:4] for row in sample} & population) == len(sample)
    assert Counter(row[3:] for row in sample) == {
        (cid, n / min(n, 100)): min(n, 100) for cid, n in sizes.items()
    }

    medians = {
        cid: np.median(case.point_ids[case.given_cids == cid])
        for cid, n in sizes.items()
        if n > 100
    }
    in_lower_half = [
        point_id <= medians[cid] for point_id, _, _, cid, _ in sample if cid in medians
    ]
    assert not in_lower_half or abs(
        np.mean(in_lower_half) - 0.5
    ) <= 0.01 + 2.5 / np.sqrt(len(in_lower_half))


def test_sampled_fit_sse_is_close_to_full_fit(case):
    model = case.results[kmeans.kmeans_sampled_fit]
    assert_sse_covers_all_points(model, case.points)
    assert {row.cid for row in model} <= set(case.given_cids.tolist())
    assert sum(row.sse for row in model) <= 1.25 * case.five_step_cost


def test_learned_initialisation_sse_is_close_to_baseline(case):
    model = case.results[kmeans.kmeans_learned_start]
    assert [row.cid for row in sorted(model, key=lambda row: (row.x, row.y))] == list(
        range(100)
    )
    assert_sse_covers_all_points(model, case.points)
    assert [row.baseline_sse for row in model] == pytest.approx(
        [case.five_step_cost] * 100
    )
    assert sum(row.sse for row in model) <= 1.5 * case.five_step_cost


def test_bisecting_kmeans_builds_full_binary_tree_with_low_sse(case):
    point_ids, leaves = zip(*case.results[kmeans.kmeans_bisecting])
    assert list(point_ids) == case.point_ids.tolist()
    assert len(set(leaves)) == 100
    internal_nodes = {leaf[:length] for leaf in leaves for length in range(len(leaf))}
    assert not internal_nodes & set(leaves)
    assert {node + branch for node in internal_nodes for branch in "01"} == (
        internal_nodes | set(leaves)
    ) - {""}

    positions = list(map(tuple, case.points.tolist()))
    assert len(set(zip(positions, leaves))) == len(set(positions))
    groups = [case.points[np.array(leaves) == leaf] for leaf in set(leaves)]
    assert (
        sum(np.square(group - group.mean(axis=0)).sum() for group in groups)
        <= 1.5 * case.five_step_cost
    )


def test_balanced_partitions_cover_all_vertices_evenly(case):
    rows = case.results[partitioning.graph_partition_balanced]
    assert [vertex for vertex, _ in rows] == case.vertices
    sizes = Counter(partition for _, partition in rows)
    assert sorted(sizes) == list(range(10))
    assert all(
        abs(size - len(rows) / 10) < 0.03 * len(rows) / 10 + 1
        for size in sizes.values()
    )


def test_balanced_partitions_have_low_edge_cut(ordinary):
    rows = ordinary.results[partitioning.graph_partition_balanced]
    # Random partitioning cuts 90% of edges, and about 20% of this graph's edges point to hubs from across the graph.
    assert edge_cut_fraction(ordinary.edges, dict(rows)) < 0.3


def test_spectral_communities_have_high_modularity(ordinary):
    rows = ordinary.results[partitioning.graph_spectral_clusters]
    assert [vertex for vertex, _ in rows] == ordinary.vertices
    community_by_vertex = dict(rows)
    assert set(community_by_vertex.values()) == set(range(10))
    volumes = np.bincount(
        [community_by_vertex[vertex] for edge in ordinary.edges for vertex in edge]
    ) / (2 * len(ordinary.edges))
    assert (
        1
        - edge_cut_fraction(ordinary.edges, community_by_vertex)
        - np.square(volumes).sum()
        > 0.55
    )


def test_queries_return_no_rows_for_empty_tables(spark, tmp_path):
    assert DatasetCase(spark, write_dataset(tmp_path, {})).results == dict.fromkeys(
        QUERIES, []
    )
