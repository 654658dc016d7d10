"""Hierarchical clustering as a binary tree, so that users can choose the cluster granularity.

Bisecting the points directly takes several passes per level, and an early split through a dense region
cannot be undone. Instead, k-means first fits one cluster per leaf, and those clusters are then split
recursively into groups. The number of passes is independent of the tree depth.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from catchment.operators.clustering.assignment import assign_clusters
from catchment.operators.clustering.blocks import PointBlocks
from catchment.operators.clustering.centroids import Centroids
from catchment.operators.clustering.seeding import fit_kmeans_parallel
from catchment.sources.tables import create_local_dataframe

_NODE_SCHEMA = "path string, x double, y double, n bigint, cid bigint"


@dataclass(frozen=True)
class ClusterTree:
    """A cluster tree. ``nodes`` holds each node's binary ``path`` from the root, mean ``x`` and ``y``, and size ``n``.

    For leaf nodes, ``cid`` references a centroid in ``leaves``; for internal nodes it is null.
    """

    leaves: Centroids
    nodes: DataFrame

    def label(self, points: DataFrame) -> DataFrame:
        """Add each finite point's ``leaf`` path. Prefixes of the path identify its ancestor clusters."""
        leaf_paths = self.nodes.where("cid IS NOT NULL").selectExpr(
            "cid", "path AS leaf"
        )
        return (
            assign_clusters(points, self.leaves)
            .join(broadcast(leaf_paths), "cid")
            .select(*points.columns, "leaf")
        )


def fit_bisecting_tree(
    points: DataFrame, leaves: int = 100, seed: int = 0
) -> ClusterTree:
    """Fit a tree with ``leaves`` non-empty leaves, or one per distinct position if there are fewer."""
    with PointBlocks.of(points).cached() as blocks:
        leaf_clusters = fit_kmeans_parallel(blocks, leaves, seed=seed)
    means = leaf_clusters.means().positions

    nodes = []
    stack = [("", np.arange(len(means)))] if len(means) else []
    while stack:
        path, members = stack.pop()
        size = leaf_clusters.counts[members].sum()
        x, y = leaf_clusters.sums[members].sum(axis=0) / size
        cid = leaf_clusters.start.ids[members[0]] if len(members) == 1 else None
        nodes.append({"path": path, "x": x, "y": y, "n": size, "cid": cid})
        if len(members) > 1:
            children = _find_best_split(means[members], leaf_clusters.counts[members])
            stack += [
                (path + bit, members[child]) for bit, child in zip("01", children)
            ]

    columns = {
        name: [node[name] for node in nodes] for name in ("path", "x", "y", "n", "cid")
    }
    return ClusterTree(
        leaf_clusters.start,
        create_local_dataframe(points.sparkSession, _NODE_SCHEMA, columns),
    )


def _find_best_split(positions: np.ndarray, weights: np.ndarray) -> list[np.ndarray]:
    """Return the indices on each side of the principal-axis split that most reduces the sum of squared distances."""
    centred = positions - np.average(positions, axis=0, weights=weights)
    centred /= np.abs(centred).max() or 1.0
    principal_axis = np.linalg.eigh(
        centred.T @ (centred * weights[:, None])
    ).eigenvectors[:, -1]
    order = np.argsort(centred @ principal_axis, kind="stable")
    left_weights = np.cumsum(weights[order], dtype=float)[:-1]
    left_sums = np.cumsum(centred[order] * weights[order, None], axis=0)[:-1]
    gains = np.square(left_sums).sum(axis=1) / (
        left_weights * (weights.sum() - left_weights)
    )
    return np.split(order, [gains.argmax() + 1])
