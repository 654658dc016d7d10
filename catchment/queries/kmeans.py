"""Clustering queries. Non-finite points and centroids are ignored, and duplicate points are all counted."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from catchment.functions.numbers import is_finite_vector
from catchment.jobs import kmeans as jobs
from catchment.jobs import models
from catchment.operators.clustering import dbscan, lloyd, mixture, variants
from catchment.operators.clustering.blocks import PointBlocks
from catchment.operators.clustering.centroids import MAX_CENTROIDS, Centroids
from catchment.operators.ordering import add_row_number_bounded
from catchment.queries.dataset import Dataset

_VECTOR_CLUSTERS = 10
_VECTOR_LENGTH = 64

# The squared DBSCAN radius is this value divided by the point count, so the expected number of neighbours
# stays constant as the data grows.
_DENSITY_AREA = 10_000


def _restore_line_numbers(dataset: Dataset, model: DataFrame) -> DataFrame:
    """Replace ``cid``, a line's zero-based index in the centroid file, with its ``line_no``, which may have gaps."""
    lines = add_row_number_bounded(
        dataset.table("centroid_lines"), ["line_no"], MAX_CENTROIDS, "centroid lines"
    )
    line_no_lookup = lines.selectExpr("position - 1 AS cid", "line_no")
    return (
        model.join(broadcast(line_no_lookup), "cid")
        .withColumn("cid", col("line_no"))
        .drop("line_no")
    )


def _run_job_from_files(
    dataset: Dataset, job: Callable[[SparkSession, str, str, str], DataFrame]
) -> DataFrame:
    model = job(
        dataset.spark,
        dataset.as_files("point_lines"),
        dataset.as_centroid_file(),
        dataset.new_folder(),
    )
    return _restore_line_numbers(dataset, model)


def kmeans_step_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one iteration with text input and output. Ties go to the last centroid; empty clusters are dropped."""
    return _run_job_from_files(Dataset(spark, data_dir), jobs.one_step)


def kmeans_step_combined_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one iteration on text files and return every distinct centroid, with NaN for empty clusters."""
    return _run_job_from_files(Dataset(spark, data_dir), jobs.one_step_keeping_empty)


def kmeans_five_steps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five iterations with text input and output. Ties go to the first centroid."""
    return _run_job_from_files(Dataset(spark, data_dir), jobs.fit)


def scan_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a centroid file in line order and count each centroid's assigned points (``n``) to check initialization."""
    dataset = Dataset(spark, data_dir)
    centroids = jobs.read_centroids(spark, dataset.as_centroid_file())
    counts = lloyd.step(PointBlocks.of(dataset.points()), centroids).counts
    return _restore_line_numbers(dataset, centroids.to_frame(spark, n=counts))


def kmeans_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one iteration on the typed tables, dropping empty clusters."""
    dataset = Dataset(spark, data_dir)
    return lloyd.single_step(dataset.points(), dataset.centroids())


def kmeans_step_combined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one iteration on the typed tables, returning NaN for empty clusters."""
    dataset = Dataset(spark, data_dir)
    return lloyd.single_step_keeping_empty(dataset.points(), dataset.centroids())


def kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five iterations on the typed tables and return ``cid``, ``x``, ``y`` and the final cluster size ``n``."""
    dataset = Dataset(spark, data_dir)
    return lloyd.fit(dataset.points(), dataset.centroids()).to_frame(spark)


def kmeans_label_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the centroids, then write every point with its cluster and its distance to the centroid."""
    labelled_df = models.label_points(
        spark, data_dir, Dataset(spark, data_dir).new_folder()
    )
    return labelled_df.select("point_id", "cid", "distance")


def kmeans_until_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Iterate until no centroid moves more than 0.01, at most 20 times, saving the model after each iteration."""
    dataset = Dataset(spark, data_dir)
    return models.converge(
        spark, data_dir, dataset.new_folder("models"), dataset.new_folder()
    )


def kmeans_per_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a separate five-iteration model for each batch to measure centroid drift."""
    dataset = Dataset(spark, data_dir)
    return variants.fit_per_batch(dataset.points(), dataset.centroids())


def kmeans_refill_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five iterations, keeping all clusters by reseeding empty ones at the points farthest from their centroids."""
    dataset = Dataset(spark, data_dir)
    return variants.fit_with_reseeding(dataset.points(), dataset.centroids())


def kmeans_sampled_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit centroids on a bounded sample, then compute ``n`` and ``sse`` over all points."""
    dataset = Dataset(spark, data_dir)
    result = variants.fit_on_sample(dataset.points(), dataset.centroids())
    return result.start.to_frame(spark, n=result.counts, sse=result.costs)


def kmeans_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five iterations on the finite 64-dimensional embeddings, seeded with the ten lowest by ``vec_id``."""
    vectors = (
        Dataset(spark, data_dir)
        .table("embeddings")
        .where(is_finite_vector("embedding", _VECTOR_LENGTH))
    )
    seed_vectors = (
        vectors.orderBy("vec_id")
        .limit(_VECTOR_CLUSTERS)
        .withColumnRenamed("vec_id", "cid")
    )
    initial_centroids = Centroids.collect(seed_vectors, ["embedding"])
    return lloyd.fit(vectors, initial_centroids, columns=["embedding"]).to_frame(
        spark, "centre"
    )


def kmeans_learned_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train 100 centroids from the points alone and write them to a centroid file.

    ``baseline_sse`` is the cost after five iterations from the input centroids, for comparison with the total ``sse``.
    """
    dataset = Dataset(spark, data_dir)
    with PointBlocks.of(dataset.points()).cached() as blocks:
        trained = models.train_and_write_centroids(
            blocks, dataset.new_folder("centroids")
        )
        baseline = lloyd.step(
            blocks, lloyd.run_steps(blocks, dataset.centroids())[-1].moved()
        )
    baseline_sse = pa.scalar(
        baseline.costs.sum() if len(baseline.start) else None, pa.float64()
    )
    return trained.start.to_frame(
        spark,
        n=trained.counts,
        sse=trained.costs,
        baseline_sse=pa.repeat(baseline_sse, len(trained.start)),
    )


def kmeans_bisecting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each point's ``leaf`` in a bisecting k-means tree of 100 clusters. The tree is saved as Parquet."""
    return models.cluster_tree(
        spark, data_dir, Dataset(spark, data_dir).new_folder("tree")
    )


def gaussian_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Gaussian mixture with per-component weight and variance in five iterations from the input centroids."""
    dataset = Dataset(spark, data_dir)
    return mixture.fit_gaussian_mixture(dataset.points(), dataset.centroids())


def density_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run DBSCAN, which, unlike k-means, needs no cluster count or initial centroids and separates out noise."""
    points = Dataset(spark, data_dir).points()
    return dbscan.run_dbscan(points, _DENSITY_AREA / max(points.count(), 1))


def grid_start_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select up to 100 initial centroids at the density peaks of the points and write them to a centroid file."""
    return models.grid_centroids(
        spark, data_dir, Dataset(spark, data_dir).new_folder("centroids")
    )
