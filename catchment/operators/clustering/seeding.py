"""Centroid initialization for k-means fits that have no starting centroids."""

import math

import numpy as np

from catchment.operators.clustering import kernels, lloyd
from catchment.operators.clustering.blocks import PointBlocks
from catchment.operators.clustering.centroids import Centroids
from catchment.operators.clustering.lloyd import Step

# Number of distance-weighted sampling passes, and candidates sampled per pass for each requested centroid.
_SAMPLING_PASSES = 3
_OVERSAMPLING_FACTOR = 2
_MIN_CANDIDATES = 64

# Number of restarts when reclustering the candidates into k centroids, and Lloyd steps per restart.
_NUM_RESTARTS = 4
_REFINEMENT_STEPS = 10


def find_farthest_points(
    blocks: PointBlocks, centroids: Centroids, n: int
) -> np.ndarray:
    """Return up to ``n`` distinct positions, in descending order of distance to their nearest centroid."""
    centres = centroids.positions
    farthest = blocks.best(
        lambda block: np.sqrt(kernels.find_nearest_centres(block, centres)[1]), n
    )
    return farthest.reshape(-1, centres.shape[1])


def fit_kmeans_parallel(
    blocks: PointBlocks, k: int, steps: int = 3, seed: int = 0
) -> Step:
    """Fit ``k`` non-empty clusters, or one per distinct position if there are fewer than ``k``.

    This follows k-means|| (Bahmani et al., 2012). A few passes sample candidates in proportion to their squared
    distance from earlier candidates. The points are summarized by the mean and size of each candidate's cluster,
    the summary is reclustered into ``k`` centroids, and ``steps`` Lloyd steps refine these on all points.

    Returns the evaluated fit. Its ``start`` holds the centroids, numbered from 0 by ascending coordinates.
    """
    candidates = _sample_candidates(
        blocks, max(_OVERSAMPLING_FACTOR * k, _MIN_CANDIDATES), seed
    )
    candidate_fit = lloyd.step(blocks, Centroids.numbered(candidates)).occupied()
    if not len(candidate_fit.start):
        return candidate_fit
    start = _recluster_candidates(
        candidate_fit.moved().positions,
        candidate_fit.counts,
        k,
        np.random.default_rng(seed),
    )
    return _reseed_empty_clusters(
        blocks, lloyd.run_steps(blocks, start, steps)[-1].moved().positions, k
    )


def _sample_candidates(
    blocks: PointBlocks, samples_per_pass: int, seed: int
) -> np.ndarray:
    candidates = blocks.best(
        lambda block: kernels.create_block_rng(block, seed).random(len(block)),
        samples_per_pass,
    )

    # Taking the largest ratios of weight to an exponential variate gives a weighted sample without replacement.
    def compute_priorities(block):
        variates = kernels.create_block_rng(block, seed, len(candidates)).exponential(
            size=len(block)
        )
        return kernels.find_nearest_centres(block, candidates)[1] / variates

    for _ in range(_SAMPLING_PASSES if len(candidates) else 0):
        candidates = np.unique(
            np.vstack([candidates, blocks.best(compute_priorities, samples_per_pass)]),
            axis=0,
        )
    return candidates


def _recluster_candidates(
    summary: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> Centroids:
    models = (
        lloyd.fit_weighted_summary(
            summary,
            weights,
            _init_kmeans_plus_plus(summary, weights, k, rng),
            _REFINEMENT_STEPS,
        )
        for _ in range(_NUM_RESTARTS)
    )
    return min(
        models,
        key=lambda centroids: weights
        @ kernels.find_nearest_centres(summary, centroids.positions)[1],
    )


def _init_kmeans_plus_plus(
    summary: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> Centroids:
    """Run greedy k-means++: repeatedly sample a few rows by cost and add the one that minimizes the total cost."""
    selected = [np.argmax(weights / rng.exponential(size=len(summary)))]
    costs = kernels.squared_distances(summary[selected], summary)[0]
    while len(selected) < k and costs.any():
        variates = rng.exponential(size=len(summary))
        trial_indices = np.argsort(-weights * costs / variates)[
            : 2 + 2 * math.ceil(math.log(k))
        ]
        trial_costs = np.minimum(
            costs, kernels.squared_distances(summary[trial_indices], summary)
        )
        best_trial = np.argmin(trial_costs @ weights)
        selected.append(trial_indices[best_trial])
        costs = trial_costs[best_trial]
    return Centroids.numbered(summary[selected])


def _reseed_empty_clusters(blocks: PointBlocks, positions: np.ndarray, k: int) -> Step:
    """Reseed missing or empty clusters at the farthest points. A centroid placed on a point cannot become empty."""
    while True:
        fit = lloyd.step(blocks, Centroids.numbered(positions)).occupied()
        positions = fit.start.positions
        new_centres = (
            find_farthest_points(blocks, fit.start, k - len(positions))
            if len(positions) < k
            else positions[:0]
        )
        new_centres = new_centres[
            kernels.find_nearest_centres(new_centres, positions)[1] > 0
        ]
        if not len(new_centres):
            return Step(Centroids.numbered(positions), fit.counts, fit.costs, fit.sums)
        positions = np.vstack([positions, new_centres])
