"""Lloyd's algorithm: assign each point to its nearest centroid, then update each centroid to its cluster's mean."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from catchment.operators.clustering import kernels
from catchment.operators.clustering.blocks import XY_COLUMNS, PointBlocks
from catchment.operators.clustering.centroids import Centroids
from catchment.operators.clustering.kernels import (
    HIGHEST_ID,
    HIGHEST_ID_SQUARED,
    LOWEST_ID,
    AssignmentRule,
)

DEFAULT_STEPS = 5


@dataclass(frozen=True, eq=False)
class Step:
    """The result of one k-means iteration.

    For each centroid in ``start``, holds the count, the sum of squared distances and the coordinate sums
    of its assigned points.
    """

    start: Centroids
    counts: np.ndarray
    costs: np.ndarray
    sums: np.ndarray

    def occupied(self) -> "Step":
        """Return this result with empty clusters dropped."""
        non_empty = self.counts > 0
        return Step(
            self.start.where(non_empty),
            self.counts[non_empty],
            self.costs[non_empty],
            self.sums[non_empty],
        )

    def means(self) -> Centroids:
        """Return the mean of each cluster, which is NaN for empty clusters."""
        with np.errstate(invalid="ignore"):
            return Centroids(self.start.ids, self.sums / self.counts[:, None])

    def moved(self) -> Centroids:
        """Return the updated centroids for the next iteration, dropping empty clusters."""
        return self.occupied().means()

    def max_shift(self) -> float:
        """Return the maximum distance moved by the centroid of any non-empty cluster."""
        shifts = self.moved().positions - self.occupied().start.positions
        return float(np.sqrt(np.square(shifts).sum(axis=1)).max(initial=0.0))

    def to_frame(
        self, spark: SparkSession, columns: Sequence[str] | str = XY_COLUMNS
    ) -> DataFrame:
        """Return the updated centroids and their cluster sizes ``n`` as a DataFrame."""
        return self.moved().to_frame(spark, columns, n=self.occupied().counts)


def step_models(
    blocks: PointBlocks,
    models: Sequence[Centroids],
    rule: AssignmentRule = LOWEST_ID,
    points_for: Callable[[np.ndarray, int], np.ndarray] | None = None,
) -> list[Step]:
    """Run one iteration of several independent models in a single pass over the data.

    Each model uses all points, unless ``points_for(block, model_index)`` is given to select a subset.
    """
    centre_sets = [model.positions for model in models]

    def compute_block_totals(block):
        return np.vstack(
            [
                kernels.compute_cluster_totals(
                    points_for(block, index) if points_for else block, centres, rule
                )
                for index, centres in enumerate(centre_sets)
            ]
        )

    end_offsets = np.cumsum([len(model) for model in models])
    totals = blocks.total(
        compute_block_totals, (end_offsets[-1], centre_sets[0].shape[1] + 2)
    )
    return [
        Step(
            model,
            model_totals[:, 0].astype(np.int64),
            model_totals[:, 1],
            model_totals[:, 2:],
        )
        for model, model_totals in zip(models, np.split(totals, end_offsets[:-1]))
    ]


def step(
    blocks: PointBlocks, centroids: Centroids, rule: AssignmentRule = LOWEST_ID
) -> Step:
    """Run one iteration. The returned costs evaluate ``centroids`` before the update."""
    return step_models(blocks, [centroids], rule)[0]


def single_step(points: DataFrame, start: Centroids) -> DataFrame:
    """Run one iteration on a DataFrame of finite points, breaking ties by highest id and dropping empty clusters.

    Returns ``cid``, ``x``, ``y``, ``n`` and ``position``, the rank by initial coordinates in descending order.
    """
    result = step(PointBlocks.of(points), start, HIGHEST_ID).occupied()
    return result.means().to_frame(
        points.sparkSession, n=result.counts, position=result.start.descending_places()
    )


def single_step_keeping_empty(points: DataFrame, start: Centroids) -> DataFrame:
    """Like :func:`single_step`, but compare squared distances and keep empty clusters with NaN coordinates.

    Centroids are deduplicated by position, keeping the highest id.
    """
    result = step(PointBlocks.of(points), start.without_copies(), HIGHEST_ID_SQUARED)
    return result.means().to_frame(
        points.sparkSession, n=result.counts, position=result.start.descending_places()
    )


def run_steps(
    blocks: PointBlocks,
    start: Centroids,
    steps: int = DEFAULT_STEPS,
    once_read: Callable[[], None] | None = None,
) -> list[Step]:
    """Run a fixed number of iterations, breaking ties by lowest id and permanently dropping empty clusters.

    The ``once_read`` callback runs after the first pass, when cached blocks no longer need their source data.
    """
    if steps < 1:
        raise ValueError("k-means needs at least one step")
    history = [step(blocks, start)]
    if once_read:
        once_read()
    while len(history) < steps:
        history.append(step(blocks, history[-1].moved()))
    return history


def fit(
    points: DataFrame,
    start: Centroids,
    steps: int = DEFAULT_STEPS,
    columns: Sequence[str] = XY_COLUMNS,
    once_read: Callable[[], None] | None = None,
) -> Step:
    """Run :func:`run_steps` on a DataFrame of finite points, reading it only once, and return the last step."""
    with PointBlocks.of(points, columns).cached() as blocks:
        return run_steps(blocks, start, steps, once_read)[-1]


def fit_weighted_summary(
    points: np.ndarray, weights: np.ndarray, start: Centroids, steps: int
) -> Centroids:
    """Run Lloyd's algorithm locally on a weighted summary whose size depends only on the number of clusters."""
    for _ in range(steps):
        totals = kernels.compute_cluster_totals(
            points, start.positions, weights=weights
        )
        start = Step(start, totals[:, 0], totals[:, 1], totals[:, 2:]).moved()
    return start
