"""NumPy kernels that Spark tasks apply to one block of points at a time. Points and centres are matrix rows."""

import sys
import zlib
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value, so executors need NumPy and Arrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum elements of a points-by-centres matrix to process at once, sized to fit in the CPU cache.
_MAX_CHUNK_ELEMENTS = 1 << 15


class AssignmentRule(NamedTuple):
    """Tie-breaking options for choosing the nearest centre.

    ``squared`` compares squared distances. This only affects ties: distinct values can round to the same square root.
    """

    last_wins: bool = False
    squared: bool = False


LOWEST_ID = AssignmentRule()
HIGHEST_ID = AssignmentRule(last_wins=True)
HIGHEST_ID_SQUARED = AssignmentRule(last_wins=True, squared=True)


def as_matrix(columns: Sequence[pa.Array]) -> np.ndarray:
    """Stack numeric or fixed-length list columns into a matrix. Nulls become NaN."""
    flattened = (
        column.flatten() if pa.types.is_list(column.type) else column
        for column in columns
    )
    arrays = [
        values.to_numpy(zero_copy_only=False).reshape(len(columns[0]), -1).T
        for values in flattened
    ]
    return np.vstack(arrays, dtype=np.float64).T


def iter_chunk_slices(points: np.ndarray, centres: np.ndarray) -> Iterator[slice]:
    """Yield row slices of ``points``, sized to bound the memory of their distance matrix to ``centres``."""
    chunk_size = max(1, _MAX_CHUNK_ELEMENTS // max(1, len(centres)))
    return (
        slice(start, start + chunk_size) for start in range(0, len(points), chunk_size)
    )


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Compute ``dx*dx + dy*dy + ...`` from each point to each centre, with the same rounding as SQL."""
    total = np.zeros((len(points), len(centres)))
    with np.errstate(over="ignore"):
        for axis in range(centres.shape[1]):
            deltas = points[:, axis, None] - np.ascontiguousarray(centres[:, axis])
            total += np.square(deltas, out=deltas)
    return total


def find_two_smallest(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices of each row's two smallest scores (lowest index on ties) and their margin. Mutates ``scores``."""
    flat_scores = scores.reshape(-1, copy=False)
    row_offsets = np.arange(0, scores.size, scores.shape[1])
    first = scores.argmin(axis=1)
    min_scores = flat_scores[row_offsets + first]
    flat_scores[row_offsets + first] = np.inf
    second = scores.argmin(axis=1)
    return first, second, flat_scores[row_offsets + second] - min_scores


def find_nearest_centres(
    points: np.ndarray, centres: np.ndarray, rule: AssignmentRule = LOWEST_ID
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest centre and the squared distance to it.

    Matrix multiplication ranks the centres quickly but rounds differently from the direct formula. Points whose
    two nearest centres are within that rounding error of each other are recomputed with the direct formula.
    """
    float_info = np.finfo(np.float64)
    with np.errstate(over="ignore", invalid="ignore"):
        labels, margins = _find_nearest_by_matmul(points, centres)
        magnitude = np.square(points).sum(axis=1) + np.square(centres).sum(axis=1).max()
        ambiguous = np.flatnonzero(
            ~(
                margins
                > 8 * (centres.shape[1] + 4) * magnitude * float_info.eps
                + float_info.tiny
            )
        )
        for chunk in iter_chunk_slices(ambiguous, centres):
            labels[ambiguous[chunk]] = _find_nearest_exact(
                points[ambiguous[chunk]], centres, rule
            )
        return labels, sum(
            np.square(point_coords - centre_coords.take(labels))
            for point_coords, centre_coords in zip(points.T, centres.T)
        )


def _find_nearest_by_matmul(
    points: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest centre by ``|c|**2 - 2 p.c`` and the margin to the second nearest."""
    coefficients = np.vstack([-2 * centres.T, np.square(centres).sum(axis=1)])
    augmented_points = np.column_stack([points, np.ones(len(points))])
    labels = np.empty(len(points), np.intp)
    margins = np.empty(len(points))
    for chunk in iter_chunk_slices(points, centres):
        labels[chunk], _, margins[chunk] = find_two_smallest(
            augmented_points[chunk] @ coefficients
        )
    return labels, margins


def _find_nearest_exact(
    points: np.ndarray, centres: np.ndarray, rule: AssignmentRule
) -> np.ndarray:
    distances = squared_distances(points, centres)
    if not rule.squared:
        np.sqrt(distances, out=distances)
    if rule.last_wins:
        return len(centres) - 1 - distances[:, ::-1].argmin(axis=1)
    return distances.argmin(axis=1)


def compute_cluster_totals(
    points: np.ndarray,
    centres: np.ndarray,
    rule: AssignmentRule = LOWEST_ID,
    weights: np.ndarray | float = 1.0,
) -> np.ndarray:
    """Return one row of weighted totals per centre: point count, sum of squared distances, then coordinate sums."""
    if not len(points) or not len(centres):
        return np.zeros((len(centres), centres.shape[1] + 2))
    labels, costs = find_nearest_centres(points, centres, rule)
    terms = [np.ones(len(points)), costs, *points.T]
    return np.column_stack(
        [np.bincount(labels, term * weights, len(centres)) for term in terms]
    )


def smallest_distinct_rows(rows: np.ndarray, n: int) -> np.ndarray:
    """Return the first ``n`` distinct rows in lexicographic order, normalizing -0.0 to 0.0."""
    cutoff = np.unique(rows[:, 0])[:n].max()
    return np.unique(rows[rows[:, 0] <= cutoff] + 0.0, axis=0)[:n]


def by_first_column(block: np.ndarray) -> np.ndarray:
    """Sort rows by the first column, so that rows with the same key form a contiguous slice."""
    return block[np.argsort(block[:, 0], kind="stable")]


def create_block_rng(block: np.ndarray, *seeds: int) -> np.random.Generator:
    """Create a random generator seeded by the block's content, so that task retries are deterministic."""
    return np.random.default_rng([*seeds, zlib.crc32(block.tobytes(order="F"))])


def pack_block(block: np.ndarray) -> pa.RecordBatch:
    """Serialize a block as a single row with ``width`` and ``cells`` columns."""
    return pa.record_batch(
        {"width": [block.shape[1]], "cells": [block.tobytes(order="F")]}
    )


def unpack_blocks(
    batches: Iterator[pa.RecordBatch], packed: bool
) -> Iterator[np.ndarray]:
    """Yield the non-empty blocks from batches that hold either :func:`pack_block` rows or one point per row."""
    for batch in batches:
        if packed:
            for width, payload in zip(batch["width"].to_pylist(), batch["cells"]):
                yield np.frombuffer(payload.as_buffer()).reshape(width, -1).T
        elif len(batch):
            yield as_matrix(batch.columns)


def to_list_array(values: pa.Array, num_lists: int) -> pa.ListArray:
    """Split ``values`` into ``num_lists`` lists of equal length."""
    return pa.ListArray.from_arrays(
        np.arange(num_lists + 1) * (len(values) // max(num_lists, 1)), values
    )
