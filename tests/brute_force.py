"""Brute-force, in-memory reference implementations used to verify the distributed algorithms."""

from collections import defaultdict
from collections.abc import Collection, Iterable

import numpy as np

Edge = tuple[int, int]


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the matrix of squared distances from each point to each centroid."""
    return np.square(points[:, None, :] - centroids[None, :, :]).sum(axis=2)


def nearest(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centroid, breaking ties by lowest index."""
    return np.sqrt(squared_distances(points, centroids)).argmin(axis=1)


def compute_cost(points: np.ndarray, centroids: np.ndarray) -> float:
    """Return the sum of squared distances from the points to their nearest centroids."""
    return squared_distances(points, centroids).min(axis=1).sum()


def kmeans(points: np.ndarray, centroids: np.ndarray, steps: int = 5) -> np.ndarray:
    """Return the centroids after ``steps`` Lloyd iterations, dropping empty clusters."""
    for _ in range(steps):
        labels = nearest(points, centroids)
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
    return centroids


def build_adjacency(edges: Iterable[Edge]) -> dict[int, set[int]]:
    """Map each vertex to its out-neighbours."""
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
    return adjacency


def compute_hop_distances(
    source: int, adjacency: dict[int, set[int]], max_hops: int
) -> dict[int, int]:
    """Return the BFS distance from ``source`` to each vertex within ``max_hops`` hops."""
    distances, frontier = {source: 0}, {source}
    for depth in range(1, max_hops + 1):
        frontier = {
            dst for src in frontier for dst in adjacency[src]
        } - distances.keys()
        if not frontier:
            break
        distances |= dict.fromkeys(frontier, depth)
    return distances


def compute_labels(
    edges: Iterable[Edge], seeds: Iterable[int], rounds: int
) -> list[tuple[int, int, int]]:
    """Return sorted (id, nearest seed, depth) rows, running a separate BFS from each seed."""
    adjacency = build_adjacency(edges)
    candidates_by_vertex = defaultdict(list)
    for seed in seeds:
        for vertex, depth in compute_hop_distances(seed, adjacency, rounds).items():
            candidates_by_vertex[vertex].append((depth, seed))
    return sorted(
        (vertex, *reversed(min(candidates)))
        for vertex, candidates in candidates_by_vertex.items()
    )


def strong_components(
    edges: Iterable[Edge], vertices: Collection[int]
) -> list[tuple[int, int, int]]:
    """Return sorted (id, smallest member id, size) rows describing each vertex's strongly connected component."""
    adjacency = build_adjacency(edges)
    reachable = {
        vertex: compute_hop_distances(vertex, adjacency, len(vertices))
        for vertex in vertices
    }
    components = {
        vertex: [other for other in reachable[vertex] if vertex in reachable[other]]
        for vertex in vertices
    }
    return sorted(
        (vertex, min(members), len(members)) for vertex, members in components.items()
    )


def dbscan_clusters(
    points: dict[int, np.ndarray], squared_radius: float
) -> list[tuple]:
    """Run DBSCAN on the full pairwise distance matrix and return sorted (id, kind, cluster) rows."""
    ids = np.array(list(points))
    positions = np.array(list(points.values()))
    is_neighbour = squared_distances(positions, positions) <= squared_radius
    is_core = is_neighbour.sum(axis=1) >= 5
    core_neighbours = {
        point_id: set(ids[row & is_core].tolist())
        for point_id, row in zip(points, is_neighbour)
    }
    cluster_by_core = {}
    for core in sorted(ids[is_core].tolist()):
        if core not in cluster_by_core:
            cluster_by_core |= dict.fromkeys(
                compute_hop_distances(core, core_neighbours, len(ids)), core
            )
    kinds = {
        point_id: (
            "core" if point_id in cluster_by_core else "border" if cores else "noise"
        )
        for point_id, cores in core_neighbours.items()
    }
    return sorted(
        (point_id, kinds[point_id], min(map(cluster_by_core.get, cores), default=None))
        for point_id, cores in core_neighbours.items()
    )
