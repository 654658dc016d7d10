"""Variants of Lloyd's algorithm: to convergence, per batch, with empty-cluster reseeding and on a sample."""

import hashlib
from itertools import batched

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lag, lit

from catchment.functions.numbers import euclidean_distance
from catchment.operators.clustering import kernels, lloyd
from catchment.operators.clustering.blocks import XY_COLUMNS, PointBlocks
from catchment.operators.clustering.centroids import Centroids, ModelHistory, SavedModel
from catchment.operators.clustering.lloyd import DEFAULT_STEPS, Step
from catchment.operators.clustering.seeding import find_farthest_points
from catchment.plans.lineage import union_materialized, materialize
from catchment.sources.tables import create_local_dataframe

# Limit on the centroids, across all batches, that a per-batch fit processes in one pass.
_CENTROIDS_PER_PASS = 50_000

_BATCH_MODEL_SCHEMA = "batch_no int, cid bigint, x double, y double, n bigint"


def fit_until_converged(
    points: DataFrame,
    start: Centroids,
    folder: str,
    tolerance: float = 0.01,
    max_steps: int = 20,
) -> DataFrame:
    """Iterate until no centroid moves farther than ``tolerance``, or until ``max_steps`` is reached.

    The model is checkpointed to ``folder`` after each step, and a later call resumes from the latest checkpoint.
    Returns ``cid``, ``x``, ``y``, ``n``, ``steps_run`` and ``converged``.
    """
    spark = points.sparkSession
    history = ModelHistory(spark, folder)
    start_hash = hashlib.sha256(
        start.ids.tobytes() + start.positions.tobytes()
    ).hexdigest()
    model = history.latest() or SavedModel(
        0, start, np.zeros(len(start), np.int64), {"origin": start_hash}
    )
    if model.notes["origin"] != start_hash:
        raise ValueError(f"{folder} holds a run from other starting centroids")

    def has_converged() -> bool:
        return model.number > 0 and model.notes["max_shift"] <= tolerance

    with PointBlocks.of(points).cached() as blocks:
        while model.number < max_steps and not has_converged():
            result = lloyd.step(blocks, model.centroids).occupied()
            metadata = {"origin": start_hash, "max_shift": result.max_shift()}
            model = SavedModel(
                model.number + 1, result.moved(), result.counts, metadata
            )
            history.save(model)
    status_columns = {"steps_run": lit(model.number), "converged": lit(has_converged())}
    return model.centroids.to_frame(spark, n=model.counts).withColumns(status_columns)


def fit_with_reseeding(
    points: DataFrame, start: Centroids, steps: int = DEFAULT_STEPS
) -> DataFrame:
    """Run Lloyd steps, reseeding empty clusters at the points farthest from any centroid instead of dropping them.

    Returns ``cid``, ``x``, ``y``, the point count ``n`` from the last step, and ``empty_steps``.
    """
    centroids = start
    counts = np.zeros(len(start), np.int64)
    empty_steps = np.zeros(len(start), np.int32)
    with PointBlocks.of(points).cached() as blocks:
        for _ in range(steps):
            result = lloyd.step(blocks, centroids)
            counts, is_empty = result.counts, result.counts == 0
            positions = np.where(
                is_empty[:, None], centroids.positions, result.means().positions
            )
            if is_empty.any():
                new_centres = find_farthest_points(
                    blocks, centroids, int(is_empty.sum())
                )
                positions[np.flatnonzero(is_empty)[: len(new_centres)]] = new_centres
            empty_steps += is_empty
            centroids = Centroids(start.ids, positions)
    return centroids.to_frame(points.sparkSession, n=counts, empty_steps=empty_steps)


def fit_per_batch(
    points: DataFrame, start: Centroids, steps: int = DEFAULT_STEPS
) -> DataFrame:
    """Fit a separate model per batch, returning ``batch_no``, ``cid``, ``x``, ``y``, ``n`` and ``drift``.

    The fits share passes over the data, and each batch stays distributed across tasks regardless of its size.
    ``drift`` is the distance from the centroid's position in the most recent earlier batch that contains it.
    """
    batch_numbers = (
        row.batch_no for row in points.select("batch_no").distinct().toLocalIterator()
    )
    batch_groups = batched(
        batch_numbers, max(1, _CENTROIDS_PER_PASS // max(1, len(start)))
    )
    with PointBlocks.of(points, ["batch_no", *XY_COLUMNS]).cached(
        kernels.by_first_column
    ) as blocks:
        fitted = [
            materialize(_fit_batches(blocks, group, start, steps))
            for group in batch_groups
        ]
    models = (
        union_materialized(fitted).rows
        if fitted
        else points.sparkSession.createDataFrame([], _BATCH_MODEL_SCHEMA)
    )

    window = Window.partitionBy("cid").orderBy("batch_no")
    drift = euclidean_distance(
        [col(axis) for axis in XY_COLUMNS],
        [lag(axis).over(window) for axis in XY_COLUMNS],
    )
    return models.select("batch_no", "cid", *XY_COLUMNS, "n", drift.alias("drift"))


def _fit_batches(
    blocks: PointBlocks, deliveries: tuple[int, ...], start: Centroids, steps: int
) -> DataFrame:
    def get_batch_points(block, index):
        start_row, end_row = np.searchsorted(
            block[:, 0], [deliveries[index], deliveries[index] + 0.5]
        )
        return block[start_row:end_row, 1:]

    results = lloyd.step_models(
        blocks, [start] * len(deliveries), points_for=get_batch_points
    )
    for _ in range(steps - 1):
        results = lloyd.step_models(
            blocks, [result.moved() for result in results], points_for=get_batch_points
        )
    models = [result.moved() for result in results]
    positions = np.vstack([model.positions for model in models])
    columns = {
        "batch_no": np.repeat(deliveries, [len(model) for model in models]),
        "cid": np.concatenate([model.ids for model in models]),
        "x": positions[:, 0],
        "y": positions[:, 1],
        "n": np.concatenate([result.occupied().counts for result in results]),
    }
    return create_local_dataframe(
        blocks.rows.sparkSession, _BATCH_MODEL_SCHEMA, columns
    )


def fit_on_sample(
    points: DataFrame,
    start: Centroids,
    steps: int = DEFAULT_STEPS,
    samples_per_cluster: int = 100,
    seed: int = 0,
) -> Step:
    """Approximate ``steps`` Lloyd steps in three passes, and return the fit evaluated on all points.

    The first step is exact and gives each point's fraction of its cluster's size and cost. Points are sampled in
    proportion to these fractions, so that neither small clusters nor distant outliers are missed. The remaining
    steps run on that weighted sample, whose size is at most ``samples_per_cluster`` times the number of centroids.
    """
    centres = start.positions
    with PointBlocks.of(points).cached() as blocks:
        first_step = lloyd.step(blocks, start)
        if not first_step.counts.any():
            return first_step.occupied()
        sizes = first_step.counts
        cluster_costs = first_step.costs.clip(min=np.finfo(float).tiny)

        def compute_importance(block):
            labels, costs = kernels.find_nearest_centres(block, centres)
            return np.fmin(1 / sizes[labels] + costs / cluster_costs[labels], 2)

        sample, weights = blocks.sample(
            compute_importance, samples_per_cluster * len(start), seed
        )
        return lloyd.step(
            blocks,
            lloyd.fit_weighted_summary(sample, weights, first_step.moved(), steps - 1),
        ).occupied()
