"""Jobs that read a directory of Parquet tables and save a model, or data partitioned by a model."""

from pyspark.sql import DataFrame, SparkSession

from catchment.folders import publishing
from catchment.jobs import kmeans, partition
from catchment.operators.clustering import density, hierarchy, lloyd, seeding, variants
from catchment.operators.clustering.blocks import PointBlocks, filter_finite_points
from catchment.operators.clustering.centroids import Centroids
from catchment.operators.graph import traversal
from catchment.operators.graph.edges import drop_incomplete_edges
from catchment.sources.tables import load_table

DEFAULT_NUM_CLUSTERS = 100


def _load_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_finite_points(load_table(spark, data_dir, "points"))


def _start(spark: SparkSession, data_dir: str) -> Centroids:
    return Centroids.collect(load_table(spark, data_dir, "centroids"))


def grid_centroids(
    spark: SparkSession,
    data_dir: str,
    output: str,
    *,
    clusters: int = DEFAULT_NUM_CLUSTERS,
    cell_size: float = 2.0,
    replace: bool = False,
) -> DataFrame:
    """Write the density peaks of the points as a centroid file for initializing the k-means jobs."""
    peaks = density.find_density_peaks(
        _load_points(spark, data_dir), clusters, cell_size
    )
    Centroids.collect(peaks).write(spark, output, replace=replace)
    return peaks


def train_and_write_centroids(
    blocks: PointBlocks,
    output: str,
    *,
    clusters: int = DEFAULT_NUM_CLUSTERS,
    replace: bool = False,
) -> lloyd.Step:
    """Train centroids on cached points, write them as a centroid file, and return them with their fit metrics."""
    fit_result = seeding.fit_kmeans_parallel(blocks, clusters)
    fit_result.start.write(blocks.rows.sparkSession, output, replace=replace)
    return fit_result


def learn_centroids(
    spark: SparkSession,
    data_dir: str,
    output: str,
    *,
    clusters: int = DEFAULT_NUM_CLUSTERS,
    replace: bool = False,
) -> DataFrame:
    """Train centroids from scratch, and write them as a centroid file for initializing the k-means jobs."""
    with PointBlocks.of(_load_points(spark, data_dir)).cached() as blocks:
        fit_result = train_and_write_centroids(
            blocks, output, clusters=clusters, replace=replace
        )
    return fit_result.start.to_frame(spark, n=fit_result.counts, sse=fit_result.costs)


def converge(
    spark: SparkSession,
    data_dir: str,
    state: str,
    output: str,
    *,
    tolerance: float = 0.01,
    max_steps: int = 20,
    replace: bool = False,
) -> DataFrame:
    """Run k-means until convergence, and write the result as a centroid file. An interrupted run can be resumed.

    Returns the result of :func:`variants.fit_until_converged`, which checkpoints each step in ``state``.
    """
    points = _load_points(spark, data_dir)
    initial_centroids = _start(spark, data_dir)
    fitted = variants.fit_until_converged(
        points, initial_centroids, state, tolerance, max_steps
    )
    Centroids.collect(fitted).write(spark, output, replace=replace)
    return fitted


def cluster_tree(
    spark: SparkSession,
    data_dir: str,
    output: str,
    *,
    clusters: int = DEFAULT_NUM_CLUSTERS,
    replace: bool = False,
) -> DataFrame:
    """Fit a binary tree of clusters, and write its nodes and each point's leaf assignment as Parquet.

    ``<output>/tree`` contains the nodes of a :class:`hierarchy.ClusterTree`. ``<output>/points``, which is returned,
    contains ``point_id`` and ``leaf``.
    """
    points = _load_points(spark, data_dir)
    with publishing(spark, output, replace=replace) as staging_path:
        tree = hierarchy.fit_bisecting_tree(points, clusters)
        tree.nodes.coalesce(1).write.parquet(f"{staging_path}/tree")
        leaf_assignments = tree.label(points).select("point_id", "leaf")
        leaf_assignments.write.parquet(f"{staging_path}/points")
    return spark.read.schema(leaf_assignments.schema).parquet(f"{output}/points")


def label_points(
    spark: SparkSession,
    data_dir: str,
    output: str,
    *,
    steps: int = lloyd.DEFAULT_STEPS,
    replace: bool = False,
) -> DataFrame:
    """Fit and write the centroids, along with the labelled points as Parquet partitioned by cluster."""
    points = load_table(spark, data_dir, "points")
    return kmeans.fit_and_label_points(
        points, _start(spark, data_dir), output, steps=steps, replace=replace
    )


def export_partitions(
    spark: SparkSession,
    data_dir: str,
    output: str,
    *,
    seeds_per_split: int = traversal.SEEDS_PER_SPLIT,
    rounds: int = traversal.DEFAULT_ROUNDS,
    replace: bool = False,
) -> DataFrame:
    """Partition the graph, and write its labelled vertices and one Parquet directory of edges per partition."""
    vertices = load_table(spark, data_dir, "graph_vertices")
    edges = drop_incomplete_edges(load_table(spark, data_dir, "graph_edges"))
    labels = traversal.propagate_labels(
        edges, traversal.select_seeds(vertices, seeds_per_split), rounds
    )
    return partition.export_partitions(vertices, edges, labels, output, replace=replace)
