"""Cluster assignment and evaluation queries.

Initial centroids come from the ``centroids`` table. Fitted centroids are the result of five k-means iterations
starting from them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from catchment.functions import numbers
from catchment.operators.clustering import assignment, lloyd, reports, sums
from catchment.operators.clustering.blocks import XY_COLUMNS
from catchment.operators.clustering.centroids import Centroids
from catchment.operators.clustering.kernels import HIGHEST_ID_SQUARED
from catchment.operators.running_sums import RunningSums
from catchment.queries.dataset import Dataset
from catchment.queries.deliveries import merge_batches_with_retry
from catchment.sources.layouts import POINT

_K_VALUES = (10, 25, 50, 75, 100)


def _fit_centroids(data: Dataset) -> Centroids:
    return lloyd.fit(data.points(), data.centroids()).moved()


def _compute_partial_sums_by(
    part: str, points: DataFrame, centroids: Centroids
) -> DataFrame:
    return sums.compute_partial_sums(
        assignment.assign_clusters(
            points.select(part, *XY_COLUMNS), centroids, HIGHEST_ID_SQUARED
        ),
        part,
    )


def nearest_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each point's nearest initial centroid and the distance to it. Both are null for non-finite points."""
    data = Dataset(spark, data_dir)
    return assignment.assign_clusters(data.table("points"), data.centroids()).select(
        "point_id", "cid", "distance"
    )


def centroid_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each point with an array of all initial centroids and its distance to each."""
    data = Dataset(spark, data_dir)
    return assignment.with_centroid_distances(
        data.points().select("point_id", *XY_COLUMNS), data.centroids()
    )


def centroid_nearest_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten data points nearest to each initial centroid, as representative examples."""
    data = Dataset(spark, data_dir)
    return assignment.find_nearest_points(data.points(), data.centroids())


def euclidean_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each point's Euclidean ``distance`` from the origin."""
    distance = numbers.euclidean_distance(
        [col(axis) for axis in XY_COLUMNS], [lit(0.0)] * len(XY_COLUMNS)
    )
    return (
        Dataset(spark, data_dir).points().select("point_id", distance.alias("distance"))
    )


def squared_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each point's ``squared_distance`` from the global mean. These sum to the k-means cost for k = 1."""
    points_df = Dataset(spark, data_dir).points()
    mean = [
        lit(value).cast("double")
        for value in points_df.groupBy().avg(*XY_COLUMNS).first()
    ]
    squared_dist = numbers.squared_distance([col(axis) for axis in XY_COLUMNS], mean)
    return points_df.select("point_id", squared_dist.alias("squared_distance"))


def cluster_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and count of the points assigned to each initial centroid."""
    data = Dataset(spark, data_dir)
    return sums.compute_cluster_means(
        assignment.assign_clusters(data.points(), data.centroids())
    )


def partial_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mergeable partial sums and counts per point file and initial centroid."""
    data = Dataset(spark, data_dir)
    return _compute_partial_sums_by(
        "file_id", POINT.accepted(data.table("point_lines")), data.centroids()
    )


def merge_partial_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the per-file partial sums into overall cluster means."""
    return sums.merge_partial_sums(partial_sums(spark, data_dir))


def cluster_partial_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mergeable partial sums and counts per batch and initial centroid."""
    data = Dataset(spark, data_dir)
    return _compute_partial_sums_by("batch_no", data.points(), data.centroids())


def cluster_sums_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest batch into a running-sums table and return the resulting cluster means."""
    data = Dataset(spark, data_dir)
    centroids = data.centroids()
    table = RunningSums(spark, data.new_folder("sums"), "cid", ["sum_x", "sum_y"])
    merge_batches_with_retry(
        table,
        data.points(),
        lambda points: _compute_partial_sums_by("batch_no", points, centroids),
    )
    return table.read().selectExpr(
        "cid", "sum_x / n AS x", "sum_y / n AS y", "n", "last_batch_no"
    )


def kmeans_cost_per_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cost, reassignments and centroid shift for each of the five iterations, to check convergence."""
    data = Dataset(spark, data_dir)
    return reports.cost_per_step(data.points(), data.centroids())


def kmeans_cost_by_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the k-means cost for 10, 25, 50, 75 and 100 clusters, to help choose k."""
    data = Dataset(spark, data_dir)
    return reports.cost_by_k(data.points(), data.centroids(), _K_VALUES)


def cluster_spread_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size, dispersion and bounding box of each fitted cluster."""
    data = Dataset(spark, data_dir)
    return reports.compute_cluster_dispersion(data.points(), _fit_centroids(data))


def cluster_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean silhouette score of each fitted cluster, a measure of cluster separation."""
    data = Dataset(spark, data_dir)
    return reports.compute_silhouette_scores(data.points(), _fit_centroids(data))


def cluster_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find points whose distance to their fitted centroid exceeds three times the cluster's RMS distance."""
    data = Dataset(spark, data_dir)
    return reports.find_outliers(data.points(), _fit_centroids(data))


def cluster_neighbour_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count points per pair of nearest and second-nearest fitted clusters, to identify merge candidates."""
    data = Dataset(spark, data_dir)
    return reports.find_neighbouring_clusters(data.points(), _fit_centroids(data))


def cluster_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how cluster assignments change between the initial and fitted centroids."""
    data = Dataset(spark, data_dir)
    return reports.compute_cluster_transitions(
        data.points(), data.centroids(), _fit_centroids(data)
    )


def cluster_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to 100 random points per initial centroid, with weights, for plotting and inspection."""
    data = Dataset(spark, data_dir)
    return reports.sample_per_cluster(data.points(), data.centroids())


def approx_cluster_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the radii containing 50%, 90% and 99% of the points assigned to each initial centroid."""
    data = Dataset(spark, data_dir)
    return reports.compute_radius_quantiles(data.points(), data.centroids())
