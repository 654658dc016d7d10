"""Byte-level prediction by partial matching (PPM) with escape method C and full exclusion (Moffat, 1990).

For a context seen T times and followed by D distinct bytes, a byte seen n times has probability n / (T + D).
The remaining D / (T + D) is the probability of escaping to the context one byte shorter, which excludes the bytes
already predicted by the longer context. Escaping from the empty context gives a uniform distribution over the
remaining bytes.

Each n-gram packs a byte and its context into one integer, with the predicted byte in the least significant position.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from catchment.llm.batches import SLICE_BYTES

MAX_ORDER = 6

# Pads the context at the start of a text. This byte never occurs in valid UTF-8.
_START_SYMBOL = 0xFF

# Code lengths are summed as fixed-point integers at this scale, so totals do not depend on how texts are batched.
_UNITS_PER_BIT = 1 << 24


def _low_bytes(keys: np.ndarray, count: int) -> np.ndarray:
    return keys & ((1 << 8 * count) - 1)


def _lookup_sorted(
    keys: np.ndarray, values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up ``queries`` in the sorted ``keys``. Return a found mask and the values, using 0 for missing keys."""
    indices = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    found = keys[indices] == queries
    return found, np.where(found, values[indices], 0.0)


@dataclass(frozen=True)
class _ContextLevel:
    """One level of a context tree, with the cost in bits of each observed n-gram and of each context's escape."""

    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray


class ContextTree:
    """A static PPM model for one language, built from the ``counts`` of its ``ngrams`` at the highest ``order``.

    Because the counts are fixed, exclusions are precomputed and included in the escape costs.
    """

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int):
        self._levels: list[_ContextLevel] = []
        for depth in range(order + 1):
            level_ngrams, inverse = np.unique(
                _low_bytes(ngrams, depth + 1), return_inverse=True
            )
            level_counts = np.bincount(inverse, counts)
            contexts, context_ids, num_distinct = np.unique(
                level_ngrams >> 8, return_inverse=True, return_counts=True
            )
            totals = np.bincount(context_ids, level_counts) + num_distinct
            excluded_prob = np.bincount(context_ids, np.exp2(-self.bits(level_ngrams)))
            escape_prob = num_distinct / totals / (1 - excluded_prob)
            self._levels.append(
                _ContextLevel(
                    level_ngrams,
                    -np.log2(level_counts / totals[context_ids]),
                    contexts,
                    -np.log2(escape_prob),
                )
            )

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length of each n-gram's last byte, using the longest context in which it was observed."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for depth, level in reversed(list(enumerate(self._levels))):
            suffixes = _low_bytes(ngrams[pending], depth + 1)
            found, cost = _lookup_sorted(level.grams, level.gram_bits, suffixes)
            bits[pending] += cost
            pending = pending[~found]
            bits[pending] += _lookup_sorted(
                level.contexts, level.escape_bits, suffixes[~found] >> 8
            )[1]
        bits[pending] += 8
        return bits


def _iter_ngrams(texts: Sequence[bytes], order: int) -> Iterator[np.ndarray]:
    """Yield bounded chunks of n-grams from the concatenated texts, each text followed by ``order`` padding bytes."""
    padding = bytes([_START_SYMBOL]) * order
    data = np.frombuffer(padding + padding.join(texts) + padding, np.uint8)
    for start in range(order, len(data), SLICE_BYTES):
        stop = min(start + SLICE_BYTES, len(data))
        ngrams = np.zeros(stop - start, np.int64)
        for lag in range(order, -1, -1):
            ngrams <<= 8
            ngrams |= data[start - lag : stop - lag]
        yield ngrams


def count_ngrams(
    texts: Sequence[bytes], order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield n-grams and their partial counts per chunk. The same n-gram may appear in multiple chunks."""
    for ngrams in _iter_ngrams(texts, order):
        yield np.unique(
            ngrams[_low_bytes(ngrams, 1) != _START_SYMBOL], return_counts=True
        )


def compute_code_lengths(
    texts: Sequence[bytes], trees: Sequence[ContextTree], order: int
) -> np.ndarray:
    """Return a matrix of code lengths in bits, with one row per full text and one column per context tree."""
    bounds = np.cumsum([0, *(len(text) + order for text in texts)])
    scaled_bits = np.zeros((len(texts), len(trees)), np.int64)
    for ngrams in _iter_ngrams(texts, order):
        dict_encoded = pa.array(ngrams).dictionary_encode()
        unique_ngrams = dict_encoded.dictionary.to_numpy()
        inverse = dict_encoded.indices.to_numpy().astype(np.intp)
        scale = np.where(
            _low_bytes(unique_ngrams, 1) == _START_SYMBOL, 0, _UNITS_PER_BIT
        )
        chunk_bounds = np.clip(bounds, 0, len(ngrams))
        text_indices = np.flatnonzero(np.diff(chunk_bounds))
        for tree_index, tree in enumerate(trees):
            costs = np.rint(tree.bits(unique_ngrams) * scale).astype(np.int64)
            scaled_bits[text_indices, tree_index] += np.add.reduceat(
                costs[inverse], chunk_bounds[text_indices]
            )
        bounds -= len(ngrams)
    return scaled_bits / _UNITS_PER_BIT
