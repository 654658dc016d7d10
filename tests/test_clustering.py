"""Tests for k-means and its variants, using inputs small enough to verify by hand."""

from math import isnan, nan

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from catchment.operators.clustering import (
    assignment,
    density,
    hierarchy,
    kernels,
    lloyd,
    mixture,
    reports,
    variants,
)
from catchment.operators.clustering import centroids as centroids_module
from catchment.operators.clustering.blocks import PointBlocks, filter_finite_points
from catchment.operators.clustering.centroids import Centroids, ModelHistory
from catchment.operators.clustering.dbscan import run_dbscan
from catchment.operators.clustering.sums import merge_partial_sums
from catchment.sources.tables import load_table
from tests import brute_force
from tests.support import mock_fail_once, get_executed_plan, collect_sorted_rows


def make_points_df(spark, positions):
    rows = [(point_id, float(x), float(y)) for point_id, (x, y) in enumerate(positions)]
    return spark.createDataFrame(rows, "point_id long, x double, y double").coalesce(3)


def make_centroids(*positions):
    return Centroids(np.arange(len(positions)), np.array(positions, float))


@pytest.fixture(scope="module")
def cloud():
    return np.random.default_rng(1).normal(size=(120, 2)) * [3, 1]


coordinate_strategy = st.one_of(
    st.integers(-3, 3).map(float),
    st.integers(-3, 3).map(lambda offset: 1e9 + offset / 8),
    st.floats(allow_nan=False, allow_infinity=False),
)
matrix_strategy = st.lists(
    st.tuples(coordinate_strategy, coordinate_strategy), min_size=1, max_size=12
).map(np.array)


@settings(deadline=None, max_examples=400, database=None)
@given(
    matrix_strategy,
    matrix_strategy,
    st.builds(kernels.AssignmentRule, st.booleans(), st.booleans()),
)
def test_find_nearest_centres_matches_brute_force(points, centres, rule):
    with np.errstate(over="ignore"):
        costs = brute_force.squared_distances(points, centres)
    distances = costs if rule.squared else np.sqrt(costs)
    expected = [
        np.flatnonzero(row == row.min())[-1 if rule.last_wins else 0]
        for row in distances
    ]
    nearest_indices, nearest_costs = kernels.find_nearest_centres(points, centres, rule)
    assert nearest_indices.tolist() == expected
    assert nearest_costs.tolist() == costs[np.arange(len(points)), expected].tolist()


@pytest.mark.parametrize(
    ("rule", "winner"), [(kernels.LOWEST_ID, 0), (kernels.HIGHEST_ID, 1)]
)
def test_ties_are_broken_by_assignment_rule(spark, rule, winner):
    assigned_df = assignment.assign_clusters(
        make_points_df(spark, [(1, 0), (nan, 0)]), make_centroids((0, 0), (2, 0)), rule
    )
    assert collect_sorted_rows(assigned_df.drop("x", "y")) == [
        (0, winner, 1.0),
        (1, None, None),
    ]


def test_assignment_plan_has_pushdown_single_udf_evaluation_and_no_shuffle(
    spark, awkward_data
):
    points_df = filter_finite_points(load_table(spark, awkward_data, "points"))
    plan = get_executed_plan(
        assignment.assign_clusters(points_df, make_centroids((0, 0)))
        .where("distance > 1")
        .select("cid")
    )
    assert "Exchange" not in plan
    assert plan.count("ArrowEvalPython") == 1
    assert "ReadSchema: struct<x:double,y:double>" in plan
    assert "GreaterThan(x,-Infinity)" in plan


def test_empty_cluster_is_dropped_or_reported_as_nan(spark):
    points_df = make_points_df(spark, [(1, 1), (3, 3)])
    initial_centroids = make_centroids((0, 0), (100, 100))
    assert collect_sorted_rows(lloyd.single_step(points_df, initial_centroids)) == [
        (0, 2.0, 2.0, 2, 1)
    ]
    non_empty, empty = collect_sorted_rows(
        lloyd.single_step_keeping_empty(points_df, initial_centroids)
    )
    assert non_empty == (0, 2.0, 2.0, 2, 2)
    assert isnan(empty[1]) and isnan(empty[2]) and empty[3:] == (0, 1)


@pytest.mark.parametrize(
    "one_step", [lloyd.single_step, lloyd.single_step_keeping_empty]
)
def test_only_identical_centroids_are_merged(spark, one_step):
    centroids = make_centroids((0, 0), (-0.0, 0), (0.5, 9))
    assert collect_sorted_rows(
        one_step(make_points_df(spark, [(0, 1), (0.5, 8)]), centroids)
    ) == [(1, 0.0, 1.0, 1, 2), (2, 0.5, 8.0, 1, 1)]


def test_merge_partial_sums_computes_weighted_mean(spark):
    partial_sums_df = spark.createDataFrame(
        [(0, 10.0, 0.0, 1), (0, 6.0, 0.0, 3)], ["cid", "sum_x", "sum_y", "n"]
    )
    assert collect_sorted_rows(merge_partial_sums(partial_sums_df)) == [
        (0, 4.0, 0.0, 4)
    ]


@pytest.mark.parametrize("partitions", [1, 7])
def test_fit_is_independent_of_partitioning(spark, cloud, partitions):
    model = lloyd.fit(
        make_points_df(spark, cloud).repartition(partitions), make_centroids(*cloud[:6])
    )
    assert model.moved().positions == pytest.approx(
        brute_force.kmeans(cloud, cloud[:6])
    )


def test_collect_rejects_too_many_centroids(spark, monkeypatch):
    monkeypatch.setattr(centroids_module, "MAX_CENTROIDS", 2)
    with pytest.raises(ValueError, match="more than 2"):
        Centroids.collect(spark.range(3).selectExpr("id AS cid", "0D AS x", "0D AS y"))


def test_fit_until_converged_resumes_from_last_checkpoint(
    spark, cloud, tmp_path, monkeypatch
):
    points_df = make_points_df(spark, cloud)
    initial_centroids = make_centroids(*cloud[:4])
    uninterrupted = collect_sorted_rows(
        variants.fit_until_converged(
            points_df, initial_centroids, str(tmp_path / "unbroken")
        )
    )

    monkeypatch.setattr(lloyd, "step", mock_step := mock_fail_once(lloyd.step, after=2))
    with pytest.raises(InterruptedError):
        variants.fit_until_converged(
            points_df, initial_centroids, str(tmp_path / "stopped")
        )
    assert ModelHistory(spark, str(tmp_path / "stopped")).latest().number == 2
    resumed = collect_sorted_rows(
        variants.fit_until_converged(
            points_df, initial_centroids, str(tmp_path / "stopped")
        )
    )

    assert np.array(resumed) == pytest.approx(np.array(uninterrupted))
    *_, steps_run, converged = resumed[0]
    assert converged and mock_step.call_count == steps_run + 1
    with pytest.raises(ValueError, match="other starting centroids"):
        variants.fit_until_converged(
            points_df, make_centroids((0, 0)), str(tmp_path / "stopped")
        )


def test_empty_clusters_are_reseeded_from_farthest_distinct_points_until_exhausted(
    spark,
):
    points_df = make_points_df(spark, [(0, 5), (0, 5), (-3, 4), (1, 0)])
    initial_centroids = make_centroids((0, 0), (90, 0), (91, 0), (92, 0), (93, 0))
    assert collect_sorted_rows(
        variants.fit_with_reseeding(points_df, initial_centroids, steps=1)
    ) == [
        (0, -0.5, 3.5, 4, 0),
        (1, -3.0, 4.0, 0, 1),
        (2, 0.0, 5.0, 0, 1),
        (3, 1.0, 0.0, 0, 1),
        (4, 93.0, 0.0, 0, 1),
    ]


def test_fit_per_batch_uses_multiple_passes_above_centroid_limit(spark, monkeypatch):
    monkeypatch.setattr(variants, "_CENTROIDS_PER_PASS", 2)
    points_df = spark.range(3).selectExpr(
        "int(id * 10) AS batch_no", "double(id * id) AS x", "0D AS y"
    )
    fitted_df = variants.fit_per_batch(points_df, make_centroids((9, 9)), steps=1)
    assert collect_sorted_rows(fitted_df) == [
        (0, 0, 0.0, 0.0, 1, None),
        (10, 0, 1.0, 0.0, 1, 1.0),
        (20, 0, 4.0, 0.0, 1, 3.0),
    ]


def test_fit_on_sample_captures_single_distant_outlier(spark):
    positions = np.vstack(
        [np.random.default_rng(2).normal(size=(5_000, 2)), [(1e7, 0)]]
    )
    initial_centroids = make_centroids((-1, 0), (1, 0))
    model = variants.fit_on_sample(make_points_df(spark, positions), initial_centroids)
    assert model.costs.sum() <= 1.25 * brute_force.compute_cost(
        positions, brute_force.kmeans(positions, initial_centroids.positions)
    )


def test_silhouette_scores_match_brute_force(spark, cloud):
    positions = np.vstack([cloud, [(50, 50)]])
    centres = np.array([(-3, 0), (0, 0), (3, 0), (40, 40), (900, 0)])
    labels = brute_force.nearest(positions, centres)
    distances = brute_force.squared_distances(positions, positions)

    def compute_silhouette(i):
        same_cluster = labels == labels[i]
        if same_cluster.sum() == 1:
            return 0.0
        intra_distance = distances[i, same_cluster].sum() / (same_cluster.sum() - 1)
        inter_distance = min(
            distances[i, labels == other_cid].mean()
            for other_cid in set(labels[~same_cluster])
        )
        return (inter_distance - intra_distance) / max(intra_distance, inter_distance)

    expected = [
        np.mean([compute_silhouette(i) for i in np.flatnonzero(labels == cid)])
        for cid in range(4)
    ]
    result = collect_sorted_rows(
        reports.compute_silhouette_scores(
            make_points_df(spark, positions), make_centroids(*centres)
        )
    )
    assert [score for _, _, score in result] == pytest.approx(expected)


def test_single_cluster_has_zero_silhouette_and_no_neighbours(spark):
    points_df = make_points_df(spark, [(0, 0), (1, 1)])
    single_centroid = make_centroids((0, 0))
    assert collect_sorted_rows(
        reports.compute_silhouette_scores(points_df, single_centroid)
    ) == [(0, 2, 0.0)]
    assert (
        collect_sorted_rows(
            reports.find_neighbouring_clusters(points_df, single_centroid)
        )
        == []
    )


@pytest.mark.parametrize("far", [1e5, 1e140])
def test_gaussian_mixture_gives_outlier_full_weight_and_drops_empty_component(
    spark, far
):
    points_df = make_points_df(spark, [(0, 0), (0, 0), (0, 0), (far, 0)])
    components = collect_sorted_rows(
        mixture.fit_gaussian_mixture(
            points_df, make_centroids((0, 0), (far / 1_000, 0), (-500, 0))
        )
    )
    assert np.array(components) == pytest.approx(
        np.array([(0, 0, 0, 1e-6, 0.75), (1, far, 0, 1e-6, 0.25)])
    )


@pytest.mark.parametrize("distinct", [1, 5])
def test_bisecting_tree_has_one_leaf_per_distinct_point_below_leaf_limit(
    spark, distinct
):
    points_df = make_points_df(spark, [(0.1 * (n % distinct), 0.7) for n in range(30)])
    tree = hierarchy.fit_bisecting_tree(points_df, leaves=10)
    assert tree.label(points_df).select("x", "leaf").distinct().count() == distinct
    assert tree.nodes.count() == 2 * distinct - 1
    assert tree.nodes.where("path = ''").select("x", "n").first() == pytest.approx(
        (0.05 * (distinct - 1), 30)
    )


def test_finds_density_peaks_outside_densest_cells(spark, monkeypatch):
    monkeypatch.setattr(density, "_CELLS_PER_PEAK", 1)
    gradient_points = [
        (2 * cell + 0.5, -0.5) for cell in range(5) for _ in range(9 - cell)
    ]
    outliers = [(2.0**54, 0), (2.0**54 + 4, 0), (1e300, 0)]
    peaks = collect_sorted_rows(
        density.find_density_peaks(
            make_points_df(spark, gradient_points + outliers), k=4
        )
    )
    assert peaks == [
        (0, 0.5, -0.5, 9),
        *((cid, x, y, 1) for cid, (x, y) in enumerate(outliers, start=1)),
    ]


@pytest.mark.parametrize("offset", [0, 1e6, 1e8])
def test_gaussian_mixture_variance_uses_updated_mean_after_large_shift(spark, offset):
    noise = np.random.default_rng(2).normal(size=(400, 2))
    points = np.vstack([noise[:200] + [offset, 3], 2 * noise[200:] + [offset, -3]])
    means = np.array([(0.0, 50.0), (0.0, -50.0)])
    variances = np.ones(2)
    weights = np.full(2, 0.5)
    components = np.array(
        collect_sorted_rows(
            mixture.fit_gaussian_mixture(
                make_points_df(spark, points), make_centroids(*means)
            )
        )
    )
    for _ in range(5):
        log_probs = np.log(weights / variances) - brute_force.squared_distances(
            points, means
        ) / (2 * variances)
        posteriors = np.exp(log_probs - log_probs.max(axis=1, keepdims=True))
        posteriors /= posteriors.sum(axis=1, keepdims=True)
        means = posteriors.T @ points / posteriors.sum(axis=0)[:, None]
        weights = posteriors.mean(axis=0)
        variances = (
            (posteriors * brute_force.squared_distances(points, means)).sum(axis=0)
            / posteriors.sum(axis=0)
            / 2
        )
    assert components[:, 1:] == pytest.approx(
        np.column_stack([means, variances, weights]), rel=1e-7
    )


def test_sample_has_exact_size_and_unbiased_weights_across_partitions(spark):
    blocks = PointBlocks.of(
        spark.range(0, 80_000, 1, 8).selectExpr("double(id DIV 20000) AS x", "0D AS y")
    )
    sample, weights = blocks.sample(lambda block: 1 + block[:, 0], 2_000)
    assert len(sample) == 2_000
    assert np.bincount(sample[:, 0].astype(int), weights) == pytest.approx(
        [20_000] * 4, rel=0.2
    )
    small_blocks = PointBlocks.of(make_points_df(spark, [(1, 1)] * 3))
    assert small_blocks.sample(lambda block: block[:, 0], 3)[1].tolist() == [1, 1, 1]


def test_dbscan_matches_brute_force_including_cells_connected_only_by_interior_points(
    spark,
):
    rng = np.random.default_rng(3)
    corner = np.array(
        [(0.01, 0.01), (0.02, 0.02), (0.49, 0.01), (0.01, 0.49), (0.4, 0.4)]
    )
    connected = np.vstack([corner, 1.5 - corner]) + 50
    disconnected = np.vstack([corner * 0.9, 1.5 - corner * 0.9]) + 60
    random_points = np.vstack(
        [rng.normal(size=(400, 2)), rng.uniform(-12, 12, (600, 2)).round(1)]
    )
    points = np.vstack(
        [
            random_points,
            connected,
            disconnected,
            [(1e150, -0.0), (1e150, 0.0)] * 3,
            [(1e150, 2.0)],
        ]
    )
    result = collect_sorted_rows(run_dbscan(make_points_df(spark, points), 1.0))
    assert result == brute_force.dbscan_clusters(dict(enumerate(points)), 1.0)
    assert [cluster for _, _, cluster in result[1000:1020:5]] == [
        1000,
        1000,
        1010,
        1015,
    ]
