"""Density-based clustering of one spatial tile, whose bounded number of points is processed by a single task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from catchment.plans.parcels import find_run_starts

# Points within the radius of each other are at most this many cells apart along each axis.
CELL_SEARCH_RADIUS = 3

_PAIR_BATCH_SIZE = 1 << 18


def cluster_tile(
    ids: np.ndarray,
    x: np.ndarray,
    y: np.ndarray,
    cell_size: float,
    squared_radius: float,
    min_points: int,
) -> tuple[np.ndarray, pa.ListArray]:
    """Return each point's core flag and the labels of all clusters with a core point within its radius.

    A cluster's label is its smallest core point id. ``cell_size`` is the side length of a grid cell, and must be
    small enough that all points in a cell are within the radius of each other.
    """
    columns = _compress_cell_indices(x, cell_size)
    rows = _compress_cell_indices(y, cell_size)
    height = rows.max() + CELL_SEARCH_RADIUS + 1
    keys = columns * height + rows
    order = np.lexsort((y, x, keys))
    run_starts = find_run_starts(x[order], y[order])
    point_counts = np.diff(run_starts, append=len(order))
    min_ids = np.minimum.reduceat(ids[order], run_starts)
    position_of = np.empty_like(order)
    position_of[order] = np.arange(len(run_starts)).repeat(point_counts)
    keys, x, y = (column[order[run_starts]] for column in (keys, x, y))
    cell_starts = find_run_starts(keys)
    cell_of = keys[cell_starts].searchsorted(keys)
    left_cells, right_cells = _find_neighbouring_cell_pairs(
        keys[cell_starts], height, cell_starts, x, y, squared_radius
    )

    def iter_neighbour_pairs(
        left, right, pair_filter, max_per_cell=None
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield pairs of ``left`` and ``right`` positions that are within the radius.

        Only searches the cell pairs selected by ``pair_filter``, using up to ``max_per_cell`` positions per cell.
        """
        ranges = []
        for positions, cells in (
            (left, left_cells[pair_filter]),
            (right, right_cells[pair_filter]),
        ):
            bounds = cell_of[positions].searchsorted(np.arange(len(cell_starts) + 1))
            ranges += [bounds[cells], np.diff(bounds).clip(max=max_per_cell)[cells]]
        for left_idx, right_idx in _iter_cross_pairs(*ranges):
            a, b = left[left_idx], right[right_idx]
            within_radius = (
                np.square(x[a] - x[b]) + np.square(y[a] - y[b]) <= squared_radius
            )
            yield a[within_radius], b[within_radius]

    all_positions = np.arange(len(keys))
    is_dense = np.add.reduceat(point_counts, cell_starts) >= min_points
    neighbour_counts = np.zeros(len(keys), np.int64)
    for a, b in iter_neighbour_pairs(
        all_positions, all_positions, ~is_dense[left_cells]
    ):
        np.add.at(neighbour_counts, a, point_counts[b])
    is_core = is_dense[cell_of] | (neighbour_counts >= min_points)

    # A few random core points connect most cells. Grow the sample only for unconnected pairs, until it is exhaustive.
    cores = np.random.default_rng(0).permutation(all_positions[is_core])
    cores = cores[np.argsort(cell_of[cores], kind="stable")]
    core_counts, roots = np.bincount(
        cell_of[cores], minlength=len(cell_starts)
    ), np.arange(len(cell_starts))
    pending = np.flatnonzero(
        (left_cells < right_cells)
        & (core_counts[left_cells] > 0)
        & (core_counts[right_cells] > 0)
    )
    sample_size = 1
    while len(pending):
        for a, b in iter_neighbour_pairs(cores, cores, pending, sample_size):
            roots = _union_components(roots, cell_of[a], cell_of[b])
        a, b = left_cells[pending], right_cells[pending]
        pending = pending[
            (roots[a] != roots[b])
            & (np.maximum(core_counts[a], core_counts[b]) > sample_size)
        ]
        sample_size = 4 * sample_size
    labels = np.full(len(cell_starts), np.iinfo(np.int64).max)
    np.minimum.at(labels, roots[cell_of[cores]], min_ids[cores])

    neighbour_pairs = [
        (cores, cores),
        *iter_neighbour_pairs(all_positions[~is_core], cores, ~is_dense[left_cells]),
    ]
    membership_keys = np.unique(
        np.concatenate(
            [a * len(cell_starts) + roots[cell_of[b]] for a, b in neighbour_pairs]
        )
    )
    members, clusters = np.divmod(membership_keys, len(cell_starts))
    label_lists = pa.ListArray.from_arrays(
        members.searchsorted(np.arange(len(keys) + 1)), labels[clusters]
    )
    return is_core[position_of], label_lists.take(position_of)


def _compress_cell_indices(values: np.ndarray, cell_size: float) -> np.ndarray:
    """Return compact cell indices along one axis, capping gaps at ``CELL_SEARCH_RADIUS + 1`` cells."""
    with np.errstate(over="ignore"):
        lower_bounds = np.floor(values / cell_size) * cell_size
        edges, inverse = np.unique(
            np.where(np.isfinite(lower_bounds), lower_bounds, values),
            return_inverse=True,
        )
        gaps = np.minimum(
            np.diff(edges, prepend=edges[0]) / cell_size, CELL_SEARCH_RADIUS + 1
        )
    return gaps.astype(np.int64).cumsum()[inverse]


def _find_neighbouring_cell_pairs(
    cell_keys: np.ndarray,
    height: int,
    cell_starts: np.ndarray,
    x: np.ndarray,
    y: np.ndarray,
    squared_radius: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ordered cell pairs, including self-pairs, whose points' bounding boxes are within the radius."""
    offsets = np.arange(-CELL_SEARCH_RADIUS, CELL_SEARCH_RADIUS + 1)
    neighbour_keys = np.add.outer(
        np.add.outer(offsets * height, offsets).ravel(), cell_keys
    )
    indices = cell_keys.searchsorted(neighbour_keys)
    exists = cell_keys.take(indices, mode="clip") == neighbour_keys
    left, right = exists.nonzero()[1], indices[exists]
    bounds = (
        (np.minimum.reduceat(axis, cell_starts), np.maximum.reduceat(axis, cell_starts))
        for axis in (x, y)
    )
    dx, dy = (
        np.maximum(low[left] - high[right], low[right] - high[left]).clip(min=0)
        for low, high in bounds
    )
    within_radius = dx * dx + dy * dy <= squared_radius
    return left[within_radius], right[within_radius]


def _iter_cross_pairs(
    left_starts: np.ndarray,
    left_sizes: np.ndarray,
    right_starts: np.ndarray,
    right_sizes: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the Cartesian product of each left index range with its right range, in batches of bounded size."""
    ends = np.cumsum(left_sizes * right_sizes)
    for start in range(0, ends.max(initial=0), _PAIR_BATCH_SIZE):
        pair_idx = np.arange(start, min(start + _PAIR_BATCH_SIZE, ends[-1]))
        range_idx = ends.searchsorted(pair_idx, "right")
        left_offsets, right_offsets = np.divmod(
            ends[range_idx] - 1 - pair_idx, right_sizes[range_idx]
        )
        yield left_starts[range_idx] + left_offsets, right_starts[
            range_idx
        ] + right_offsets


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union each pair of ``left`` and ``right`` cells, and return the smallest cell in each cell's component."""
    while not np.array_equal(a := roots[left], b := roots[right]):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots
