"""Bit-sliced Hamming distance search over 64-bit fingerprints.

Fingerprints are transposed into bit planes, in blocks of 64: word p of a block holds bit p of each fingerprint, one
per lane. A single XOR compares one bit of a probe with a whole block, and the 64 distance counters fit in a few words.
"""

from collections.abc import Iterator

import numpy as np

from catchment.llm.batches import expand_ranges, chunk_by_size

BITS = LANES = 64

_ALL_LANES_MASK = np.uint64(2**LANES - 1)
_LOWER_LANE_MASKS = np.array([2**lane - 1 for lane in range(LANES + 1)], np.uint64)

_EARLY_EXIT_INTERVAL = 8
_COMPARISON_BATCH_SIZE = 1 << 14


def unpack_bits(values: np.ndarray) -> np.ndarray:
    """Unpack each value into a row of 64 bits, least significant bit first."""
    return np.unpackbits(
        values.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, BITS)


def pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack every 64 bits, in row-major order, into one value. Inverse of :func:`unpack_bits`."""
    return np.packbits(bits, axis=None, bitorder="little").view("<u8")


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into bit planes, with one row per bit and one column per block."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % LANES))
    return pack_bits(unpack_bits(padded).T).reshape(BITS, -1)


def find_hamming_matches(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe with the selected lanes of its block, returning each match's comparison index and lane.

    Counter i holds bit i of every lane's distance. The counters are biased so that a lane overflows exactly when its
    distance exceeds ``radius``, which masks it out. A comparison exits early once it has no active lanes.
    """
    counter_bits = max(radius.bit_length(), 1)
    bias = 2**counter_bits - 1 - radius
    counters = np.zeros((counter_bits, len(probes)), np.uint64)
    counters[[bit for bit in range(counter_bits) if bias >> bit & 1]] = _ALL_LANES_MASK
    comparisons = np.arange(len(probes))

    for first_plane in range(0, BITS, _EARLY_EXIT_INTERVAL):
        for plane in range(first_plane, first_plane + _EARLY_EXIT_INTERVAL, 2):
            diff_a, diff_b = (
                planes[bit, blocks] ^ (probes >> bit & 1) * _ALL_LANES_MASK
                for bit in (plane, plane + 1)
            )
            # A carry-save adder sums two planes at once, so only its carry propagates to the higher counters.
            partial_sum = diff_a ^ diff_b
            carry = diff_a & diff_b | partial_sum & counters[0]
            counters[0] ^= partial_sum
            for counter in counters[1:]:
                counter[:], carry = counter ^ carry, counter & carry
            lane_masks = lane_masks & ~carry
        active = np.flatnonzero(lane_masks)
        comparisons, probes, blocks, lane_masks = (
            comparisons[active],
            probes[active],
            blocks[active],
            lane_masks[active],
        )
        counters = counters[:, active]
        if not len(active):
            break
    match_indices, match_lanes = np.nonzero(unpack_bits(lane_masks))
    return comparisons[match_indices], match_lanes


def find_pairs_within_radius(
    fingerprints: np.ndarray, bucket_sizes: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of all same-bucket pairs within Hamming distance ``radius``. Buckets are stored contiguously."""
    planes = to_bit_planes(fingerprints)
    starts = np.arange(1, len(fingerprints) + 1)
    stops = np.repeat(np.cumsum(bucket_sizes), bucket_sizes)
    first_blocks = starts // LANES
    block_counts = np.where(starts < stops, (stops - 1) // LANES - first_blocks + 1, 0)
    for chunk in chunk_by_size(block_counts, _COMPARISON_BATCH_SIZE):
        probe_indices, blocks = expand_ranges(first_blocks[chunk], block_counts[chunk])
        probe_indices += chunk.start
        start_mask, stop_mask = (
            _LOWER_LANE_MASKS[np.clip(bound[probe_indices] - blocks * LANES, 0, LANES)]
            for bound in (starts, stops)
        )
        matches, lanes = find_hamming_matches(
            planes, fingerprints[probe_indices], blocks, stop_mask & ~start_mask, radius
        )
        yield probe_indices[matches], blocks[matches] * LANES + lanes


def find_spanning_edges(
    fingerprints: np.ndarray, bucket_sizes: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return edges with the same connected components as :func:`find_pairs_within_radius`.

    Union-find reduces the pairs to at most one edge per distinct fingerprint.
    """
    distinct, node_ids = np.unique(fingerprints, return_inverse=True)
    root = np.arange(len(distinct))
    for left, right in find_pairs_within_radius(fingerprints, bucket_sizes, radius):
        left, right = node_ids[left], node_ids[right]
        while (needs_union := root[left] != root[right]).any():
            left = root[left[needs_union]]
            right = root[right[needs_union]]
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparent := root[root], root):
                root = grandparent
    non_roots = np.flatnonzero(root != np.arange(len(root)))
    return distinct[non_roots], distinct[root[non_roots]]
