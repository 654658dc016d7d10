"""Spherical Gaussian mixture model: soft clustering with per-component weights and variances."""

import numpy as np
from pyspark.sql import DataFrame

from catchment.operators.clustering import kernels
from catchment.operators.clustering.blocks import PointBlocks
from catchment.operators.clustering.centroids import Centroids

# Components whose total responsibility is below this threshold are dropped.
MIN_TOTAL_RESPONSIBILITY = 1e-3
MIN_VARIANCE = 1e-6

# Below this value, exp() is effectively 0 and slow to compute.
_MIN_LOG_PROBABILITY = -700.0

# Cap distances at 1e150 (1e300 squared), since a single overflow would turn every total into NaN.
_MAX_COST = 1e300

# Subtracting a number this many times larger than the result loses three digits of precision. Above this ratio,
# the step recomputes the variance around the new means.
_MAX_CANCELLATION = 1e3


def fit_gaussian_mixture(
    points: DataFrame, start: Centroids, steps: int = 5
) -> DataFrame:
    """Fit a mixture by expectation-maximization, initialized at ``start`` with unit variance and equal weights.

    Returns ``cid``, the mean ``x`` and ``y``, ``variance`` and ``weight`` of each remaining component.
    """
    components = start
    variances = np.ones(len(start))
    weights = np.full(len(start), 1 / max(1, len(start)))
    with PointBlocks.of(points).cached() as blocks:
        for _ in range(steps):
            model = components.positions, variances, weights
            stats = _compute_sufficient_statistics(
                blocks, *model, about=components.positions
            )
            is_active = stats[:, 0] >= MIN_TOTAL_RESPONSIBILITY
            soft_counts, means = (
                stats[is_active, 0],
                stats[is_active, 2:] / stats[is_active, :1],
            )
            # Squared distances are relative to the old means; subtract the squared shift to recentre them.
            squared_shifts = np.square(means - components.positions[is_active]).sum(
                axis=1
            )
            mean_costs = stats[is_active, 1] / soft_counts - squared_shifts
            if not np.all(
                squared_shifts
                <= _MAX_CANCELLATION * np.maximum(mean_costs, MIN_VARIANCE)
            ):
                new_positions = components.positions.copy()
                new_positions[is_active] = means
                mean_costs = (
                    _compute_sufficient_statistics(blocks, *model, about=new_positions)[
                        is_active, 1
                    ]
                    / soft_counts
                )
            variances = np.maximum(mean_costs / 2, MIN_VARIANCE)
            components, weights = (
                Centroids(components.ids[is_active], means),
                soft_counts / soft_counts.sum(),
            )
    return components.to_frame(points.sparkSession, variance=variances, weight=weights)


def _compute_sufficient_statistics(
    blocks: PointBlocks,
    means: np.ndarray,
    variances: np.ndarray,
    weights: np.ndarray,
    about: np.ndarray,
) -> np.ndarray:
    """Return each component's total responsibility and its weighted sums of squared distance to ``about``, x and y."""
    shape = (len(means), 4)
    log_coefficients = np.log(weights / variances)

    def compute_block_stats(block):
        stats = np.zeros(shape)
        for rows in kernels.iter_chunk_slices(block, means):
            costs = kernels.squared_distances(block[rows], means).clip(max=_MAX_COST)
            log_probs = log_coefficients - costs / (2 * variances)
            # Subtract the row maximum so that a distant point's responsibilities do not all underflow.
            log_probs -= log_probs.max(axis=1, keepdims=True)
            is_significant = log_probs > _MIN_LOG_PROBABILITY
            resp = np.zeros_like(log_probs)
            resp[is_significant] = np.exp(log_probs[is_significant])
            resp /= resp.sum(axis=1, keepdims=True)
            if about is not means:
                costs = kernels.squared_distances(block[rows], about).clip(
                    max=_MAX_COST
                )
            stats += np.column_stack(
                [resp.sum(axis=0), (resp * costs).sum(axis=0), resp.T @ block[rows]]
            )
        return stats

    return blocks.total(compute_block_stats, shape)
