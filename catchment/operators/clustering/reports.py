"""Clustering quality reports for a set of centroids and a table of points with finite coordinates."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    expr,
    lit,
    percentile_approx,
    xxhash64,
)

from catchment.operators.clustering import kernels, lloyd
from catchment.operators.clustering.assignment import (
    assign_clusters,
    nearest_centroid,
    with_second_nearest,
)
from catchment.operators.clustering.blocks import XY_COLUMNS, PointBlocks
from catchment.operators.clustering.centroids import Centroids
from catchment.operators.clustering.lloyd import DEFAULT_STEPS
from catchment.operators.ordering import get_top_n_per_group
from catchment.sources.tables import create_local_dataframe

# The rank error of an approximate quantile is at most the cluster size divided by this value.
_QUANTILE_ACCURACY = 2_000


def cost_per_step(
    points: DataFrame, start: Centroids, steps: int = DEFAULT_STEPS
) -> DataFrame:
    """Report each ``step``'s pre-update ``sse``, points ``reassigned``, remaining ``clusters`` and ``max_shift``."""
    with PointBlocks.of(points).cached() as blocks:
        history = [
            result
            for result in lloyd.run_steps(blocks, start, steps)
            if result.counts.any()
        ]
        reassignments = _count_reassignments(
            blocks, [result.start for result in history]
        )
    columns = {
        "step": range(1, len(history) + 1),
        "sse": [result.costs.sum() for result in history],
        "reassigned": [None, *reassignments][: len(history)],
        "clusters": [len(result.moved()) for result in history],
        "max_shift": [result.max_shift() for result in history],
    }
    schema = (
        "step int, sse double, reassigned bigint, clusters bigint, max_shift double"
    )
    return create_local_dataframe(points.sparkSession, schema, columns)


def _count_reassignments(
    blocks: PointBlocks, models: Sequence[Centroids]
) -> np.ndarray:
    """Count the points that change cluster between consecutive models, without storing per-point labels."""
    model_arrays = [(model.ids, model.positions) for model in models]

    def count_in_block(block):
        labels = (
            ids[kernels.find_nearest_centres(block, centres)[0]]
            for ids, centres in model_arrays
        )
        return np.array(
            [np.count_nonzero(before != after) for before, after in pairwise(labels)]
        )

    return blocks.total(count_in_block, (max(0, len(models) - 1),)).astype(np.int64)


def cost_by_k(
    points: DataFrame, start: Centroids, ks: Sequence[int], steps: int = DEFAULT_STEPS
) -> DataFrame:
    """For each ``k``, fit from the first ``k`` centroids and report the remaining ``clusters`` and their ``sse``.

    All fits share the same passes over the points.
    """
    models = [start.where(np.arange(len(start)) < k) for k in ks]
    with PointBlocks.of(points).cached() as blocks:
        for _ in range(steps):
            models = [result.moved() for result in lloyd.step_models(blocks, models)]
        fits = {
            k: fit
            for k, fit in zip(ks, lloyd.step_models(blocks, models))
            if len(fit.start)
        }
    columns = {
        "k": list(fits),
        "clusters": [len(fit.start) for fit in fits.values()],
        "sse": [fit.costs.sum() for fit in fits.values()],
    }
    return create_local_dataframe(
        points.sparkSession, "k int, clusters bigint, sse double", columns
    )


def _get_assigned_points(
    points: DataFrame, centroids: Centroids, *extra_columns: str
) -> DataFrame:
    return assign_clusters(points.select(*extra_columns, *XY_COLUMNS), centroids).where(
        "cid IS NOT NULL"
    )


def compute_cluster_dispersion(points: DataFrame, centroids: Centroids) -> DataFrame:
    """Return each cluster's size ``n``, ``sse``, ``mean_distance``, ``radius`` and bounding box."""
    bounds = [
        agg_fn(axis).alias(f"{name}_{axis}")
        for axis in XY_COLUMNS
        for name, agg_fn in (("min", F.min), ("max", F.max))
    ]
    return (
        _get_assigned_points(points, centroids)
        .groupBy("cid")
        .agg(
            count("*").alias("n"),
            expr("sum(distance * distance) AS sse"),
            avg("distance").alias("mean_distance"),
            F.max("distance").alias("radius"),
            *bounds,
        )
    )


def compute_radius_quantiles(points: DataFrame, centroids: Centroids) -> DataFrame:
    """Return each cluster's exact size ``n`` and approximate distance percentiles ``p50``, ``p90`` and ``p99``."""
    radii = percentile_approx("distance", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return (
        _get_assigned_points(points, centroids)
        .groupBy("cid")
        .agg(count("*").alias("n"), radii.alias("q"))
        .selectExpr("cid", "n", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99")
    )


def find_outliers(
    points: DataFrame, centroids: Centroids, threshold: float = 3.0
) -> DataFrame:
    """Find points farther from their centroid than ``threshold`` times the cluster's root-mean-square distance.

    Returns ``point_id``, ``cid``, ``distance`` and ``score``, the ratio of the distance to the RMS distance.
    """
    fit = lloyd.step(PointBlocks.of(points), centroids).occupied()
    rms_distances = fit.start.to_frame(
        points.sparkSession, spread=np.sqrt(fit.costs / fit.counts)
    ).select("cid", "spread")
    return (
        _get_assigned_points(points, centroids, "point_id")
        .join(broadcast(rms_distances), "cid")
        .where(f"spread > 0 AND distance > {threshold} * spread")
        .selectExpr("point_id", "cid", "distance", "distance / spread AS score")
    )


def compute_silhouette_scores(points: DataFrame, centroids: Centroids) -> DataFrame:
    """Return each cluster's size ``n`` and mean ``silhouette``, using squared distances over all points.

    A point's mean squared distance to a cluster's points is its squared distance to their mean plus their
    variance, so two passes give the exact value without computing pairwise distances.
    """
    with PointBlocks.of(points).cached() as blocks:
        fit = lloyd.step(blocks, centroids).occupied()
        centres = fit.start.positions
        means = fit.means().positions
        sizes = fit.counts
        variances = (fit.costs / sizes - np.square(means - centres).sum(axis=1)).clip(
            min=0
        )

        def sum_block_scores(block):
            labels = kernels.find_nearest_centres(block, centres)[0]
            intra_dist, inter_dist = np.empty((2, len(block)))
            for rows in kernels.iter_chunk_slices(block, means):
                cluster_dists = (
                    kernels.squared_distances(block[rows], means) + variances
                )
                assigned_idx = np.arange(len(cluster_dists)), labels[rows]
                intra_dist[rows] = cluster_dists[assigned_idx]
                cluster_dists[assigned_idx] = np.inf
                inter_dist[rows] = cluster_dists.min(axis=1)
            intra_dist *= sizes[labels] / np.maximum(sizes[labels] - 1, 1)
            max_dist = np.maximum(intra_dist, inter_dist)
            is_defined = (sizes[labels] > 1) & (max_dist > 0) & (len(sizes) > 1)
            return np.bincount(
                labels[is_defined],
                (inter_dist - intra_dist)[is_defined] / max_dist[is_defined],
                len(sizes),
            )

        totals = blocks.total(sum_block_scores, (len(sizes),))
    return fit.start.to_frame(
        points.sparkSession, n=sizes, silhouette=totals / sizes
    ).drop(*XY_COLUMNS)


def find_neighbouring_clusters(points: DataFrame, centroids: Centroids) -> DataFrame:
    """Return the point count ``n`` and ``mean_margin`` per nearest ``cid`` and second-nearest ``runner_up_cid``."""
    return (
        with_second_nearest(points.select(*XY_COLUMNS), centroids)
        .groupBy("cid", "runner_up_cid")
        .agg(count("*").alias("n"), avg("margin").alias("mean_margin"))
    )


def compute_cluster_transitions(
    points: DataFrame, before: Centroids, after: Centroids
) -> DataFrame:
    """Return the point count ``n`` per ``from_cid`` and ``to_cid``, and its ``share`` of the source cluster."""
    return (
        points.select(
            nearest_centroid(before).cid.alias("from_cid"),
            nearest_centroid(after).cid.alias("to_cid"),
        )
        .dropna()
        .groupBy("from_cid", "to_cid")
        .agg(count("*").alias("n"))
        .withColumn("share", col("n") / F.sum("n").over(Window.partitionBy("from_cid")))
    )


def sample_per_cluster(
    points: DataFrame, centroids: Centroids, size: int = 100, seed: int = 0
) -> DataFrame:
    """Sample ``size`` points uniformly from each cluster, keeping all points of smaller clusters.

    The points with the lowest hashes of ``point_id`` are selected, so the sample is deterministic. A sampled
    point's ``weight`` is the number of points it represents.
    """
    fit = lloyd.step(PointBlocks.of(points), centroids).occupied()
    weights = fit.start.to_frame(
        points.sparkSession, weight=np.maximum(fit.counts / size, 1)
    ).select("cid", "weight")
    hashed = _get_assigned_points(points, centroids, "point_id").withColumn(
        "ticket", xxhash64(lit(seed), "point_id")
    )
    sampled = get_top_n_per_group(hashed.drop("distance"), ["cid"], ["ticket"], size)
    return sampled.join(broadcast(weights), "cid").select(
        "point_id", *XY_COLUMNS, "cid", "weight"
    )
