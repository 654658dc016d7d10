"""k-means jobs over files of ``x,y`` lines. A centroid's ``cid`` is its zero-based line number in the centroid file."""

from pyspark.sql import DataFrame, SparkSession

from catchment.folders import publishing
from catchment.functions.formatting import format_tuple, format_delimited
from catchment.jobs.run import Run, running
from catchment.operators.clustering import lloyd
from catchment.operators.clustering.assignment import assign_clusters
from catchment.operators.clustering.blocks import XY_COLUMNS, filter_finite_points
from catchment.operators.clustering.centroids import MAX_CENTROIDS, Centroids
from catchment.sources.layouts import POINT
from catchment.sources.sinks import write_partitioned
from catchment.sources.text import read_lines, read_small_file


def read_centroids(spark: SparkSession, path: str) -> Centroids:
    """Read a centroid file, skipping malformed lines."""
    valid_rows = POINT.accepted(read_small_file(spark, path, MAX_CENTROIDS))
    return Centroids.collect(valid_rows.withColumnRenamed("line_no", "cid"))


def _read_inputs(
    spark: SparkSession, run: Run, points: str, centroids: str
) -> tuple[DataFrame, Centroids]:
    centroid_rows = run.accept(
        "centroids", read_small_file(spark, centroids, MAX_CENTROIDS), POINT, "line_no"
    )
    initial_centroids = Centroids.collect(
        centroid_rows.withColumnRenamed("line_no", "cid")
    )
    return run.accept("points", read_lines(spark, points), POINT), initial_centroids


def _to_single_sorted_partition(model: DataFrame, sort_col: str) -> DataFrame:
    return model.coalesce(1).sortWithinPartitions(sort_col)


def one_step(
    spark: SparkSession,
    points: str,
    centroids: str,
    output: str,
    *,
    strict: bool = False,
    replace: bool = False,
) -> DataFrame:
    """Run one k-means step and write the new centroids as x,y lines; empty clusters are dropped.

    Returns the result of :func:`lloyd.single_step`. The output file is sorted by ``position``.
    """
    with running(spark, output, strict=strict, replace=replace) as run:
        new_centroids = lloyd.single_step(*_read_inputs(spark, run, points, centroids))
        run.write(
            _to_single_sorted_partition(new_centroids, "position"),
            format_delimited(*XY_COLUMNS),
        )
    return new_centroids


def one_step_keeping_empty(
    spark: SparkSession,
    points: str,
    centroids: str,
    output: str,
    *,
    strict: bool = False,
    replace: bool = False,
) -> DataFrame:
    """Run one k-means step and write every centroid as an x,y line, using NaN,NaN for empty clusters.

    Returns the result of :func:`lloyd.single_step_keeping_empty`. The output file is sorted by ``position``.
    """
    with running(spark, output, strict=strict, replace=replace) as run:
        new_centroids = lloyd.single_step_keeping_empty(
            *_read_inputs(spark, run, points, centroids)
        )
        run.write(
            _to_single_sorted_partition(new_centroids, "position"),
            format_delimited(*XY_COLUMNS),
        )
    return new_centroids


def fit(
    spark: SparkSession,
    points: str,
    centroids: str,
    output: str,
    *,
    steps: int = lloyd.DEFAULT_STEPS,
    strict: bool = False,
    replace: bool = False,
) -> DataFrame:
    """Run a fixed number of k-means steps and write the remaining centroids as (x,y) lines.

    Returns ``cid``, ``x``, ``y`` and ``n``, the number of points assigned to each centroid in the last step.
    """
    with running(spark, output, strict=strict, replace=replace) as run:
        valid_points, initial_centroids = _read_inputs(spark, run, points, centroids)
        fitted = lloyd.fit(
            valid_points, initial_centroids, steps, once_read=run.release_inputs
        ).to_frame(spark)
        run.write(_to_single_sorted_partition(fitted, "cid"), format_tuple(*XY_COLUMNS))
    return fitted


def fit_and_label_points(
    points: DataFrame,
    initial: Centroids,
    output: str,
    *,
    steps: int = lloyd.DEFAULT_STEPS,
    replace: bool = False,
) -> DataFrame:
    """Fit k-means from the ``initial`` centroids, and write the model and labelled points. Returns the labelled points.

    ``<output>/centroids`` can initialize a later run. ``<output>/points`` is partitioned by cluster, with
    non-finite points kept under a null ``cid``.
    """
    spark = points.sparkSession
    with publishing(spark, output, replace=replace) as staging_path:
        fitted = lloyd.fit(filter_finite_points(points), initial, steps).moved()
        fitted.write(spark, f"{staging_path}/centroids")
        labelled = assign_clusters(points, fitted)
        write_partitioned(labelled, f"{staging_path}/points", "cid")
    return spark.read.schema(labelled.schema).parquet(f"{output}/points")
