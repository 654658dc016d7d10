"""Assign points to centroids and compute point-to-centroid distances without shuffling the points."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr, lit

from catchment.operators.clustering import kernels
from catchment.operators.clustering.blocks import XY_COLUMNS
from catchment.operators.clustering.centroids import Centroids
from catchment.operators.clustering.kernels import LOWEST_ID, AssignmentRule
from catchment.operators.ordering import get_top_n_per_group


def _apply_arrow_udf(func, return_type: str, columns: Sequence[str]) -> Column:
    # Mark as nondeterministic so Catalyst does not inline the UDF into a later filter and evaluate it twice.
    return arrow_udf(func, return_type).asNondeterministic()(*columns)


def nearest_centroid(
    centroids: Centroids,
    rule: AssignmentRule = LOWEST_ID,
    columns: Sequence[str] = XY_COLUMNS,
) -> Column:
    """Return a struct column with the nearest centroid's ``cid`` and the Euclidean ``distance`` to it.

    Both fields are null if the point has a non-finite coordinate or there are no centroids.
    """
    ids, centres = centroids.ids, centroids.positions
    if not len(centroids):
        return expr("named_struct('cid', bigint(NULL), 'distance', double(NULL))")

    def find_nearest(*coordinates: pa.Array) -> pa.Array:
        points = kernels.as_matrix(coordinates)
        invalid_mask = ~np.isfinite(points).all(axis=1)
        labels, costs = kernels.find_nearest_centres(points, centres, rule)
        fields = [
            pa.array(ids[labels], mask=invalid_mask),
            pa.array(np.sqrt(costs), mask=invalid_mask),
        ]
        return pa.StructArray.from_arrays(fields, ["cid", "distance"])

    return _apply_arrow_udf(find_nearest, "cid bigint, distance double", columns)


def assign_clusters(
    points: DataFrame,
    centroids: Centroids,
    rule: AssignmentRule = LOWEST_ID,
    columns: Sequence[str] = XY_COLUMNS,
) -> DataFrame:
    """Add the ``cid`` and ``distance`` columns computed by :func:`nearest_centroid`."""
    assigned_df = points.withColumn(
        "_nearest", nearest_centroid(centroids, rule, columns)
    )
    return assigned_df.select(*points.columns, "_nearest.*")


def with_second_nearest(points: DataFrame, centroids: Centroids) -> DataFrame:
    """Add ``cid``, ``runner_up_cid`` and ``margin``, the difference in distance to the two nearest centroids.

    Returns no rows if there are fewer than two centroids.
    """
    ids, centres = centroids.ids, centroids.positions

    def find_two_nearest(*coordinates: pa.Array) -> pa.Array:
        points = kernels.as_matrix(coordinates)
        indices = np.empty((2, len(points)), np.intp)
        margins = np.empty(len(points))
        for chunk in kernels.iter_chunk_slices(points, centres):
            distances = np.sqrt(kernels.squared_distances(points[chunk], centres)).clip(
                max=np.finfo(float).max
            )
            indices[0, chunk], indices[1, chunk], margins[chunk] = (
                kernels.find_two_smallest(distances)
            )
        return pa.StructArray.from_arrays(
            [*ids[indices], margins], ["cid", "runner_up_cid", "margin"]
        )

    two_nearest = _apply_arrow_udf(
        find_two_nearest, "cid bigint, runner_up_cid bigint, margin double", XY_COLUMNS
    )
    return (
        points.where(lit(len(centroids) > 1))
        .withColumn("_both", two_nearest)
        .select(*points.columns, "_both.*")
    )


def with_centroid_distances(points: DataFrame, centroids: Centroids) -> DataFrame:
    """Add ``candidates``, an array with the ``distance``, ``x`` and ``y`` of every centroid, ordered by id."""
    centres = centroids.positions

    def append_candidates(batches):
        for batch in filter(len, batches):
            block = kernels.as_matrix([batch["x"], batch["y"]])
            for chunk in kernels.iter_chunk_slices(block, centres):
                distances = np.sqrt(kernels.squared_distances(block[chunk], centres))
                fields = [distances.ravel(), *np.tile(centres.T, len(distances))]
                candidates = pa.StructArray.from_arrays(fields, ["distance", "x", "y"])
                yield batch[chunk].append_column(
                    "candidates", kernels.to_list_array(candidates, len(distances))
                )

    schema = f"{points.schema.toDDL()}, candidates array<struct<distance: double, x: double, y: double>>"
    return points.mapInArrow(append_candidates, schema)


def find_nearest_points(
    points: DataFrame, centroids: Centroids, n: int = 10
) -> DataFrame:
    """Return the ``n`` nearest points to each centroid as ``cid``, ``position``, ``point_id`` and ``distance``.

    Ties are broken by lowest ``point_id``. Each task keeps a running top ``n`` per centroid, and only those
    candidates are shuffled.
    """
    ids, centres = centroids.ids, centroids.positions

    def get_partition_top_n(batches):
        # One sorted row per centroid. Once a row is full, its last column is the cutoff for new candidates.
        distances = np.empty((len(ids), 0))
        top_ids = np.empty((len(ids), 0), np.int64)
        for batch in filter(len, batches):
            point_ids = batch["point_id"].to_numpy()
            block = kernels.as_matrix([batch["x"], batch["y"]])
            for chunk in kernels.iter_chunk_slices(block, centres):
                new_distances = np.sqrt(
                    kernels.squared_distances(centres, block[chunk])
                )
                new_ids = point_ids[chunk]
                if distances.shape[1] == n:
                    cutoff = distances[:, -1:]
                    cutoff_id = top_ids[:, -1:]
                    is_candidate = (
                        (new_distances < cutoff)
                        | ((new_distances == cutoff) & (new_ids < cutoff_id))
                    ).any(axis=0)
                    new_distances = new_distances[:, is_candidate]
                    new_ids = new_ids[is_candidate]
                if len(new_ids):
                    distances = np.hstack([distances, new_distances])
                    top_ids = np.hstack(
                        [top_ids, np.broadcast_to(new_ids, new_distances.shape)]
                    )
                    order = np.lexsort((top_ids, distances))[:, :n]
                    distances = np.take_along_axis(distances, order, 1)
                    top_ids = np.take_along_axis(top_ids, order, 1)
        yield pa.record_batch(
            {
                "cid": ids.repeat(top_ids.shape[1]),
                "point_id": top_ids.ravel(),
                "distance": distances.ravel(),
            }
        )

    candidates_df = points.select("point_id", *XY_COLUMNS).mapInArrow(
        get_partition_top_n, "cid bigint, point_id bigint, distance double"
    )
    ranked_df = get_top_n_per_group(candidates_df, ["cid"], ["distance", "point_id"], n)
    return ranked_df.select("cid", "position", "point_id", "distance")
