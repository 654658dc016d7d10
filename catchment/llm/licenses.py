"""License detection using winnowing fingerprints (Schleimer, Wilkerson and Aiken, 2003) and sequence alignment.

Texts and templates are tokenized into words, defined here as lowercased alphanumeric runs, so line breaks,
punctuation and comment markers are ignored. An inverted index maps each fingerprint to its positions in the
templates. When enough of a template's fingerprints fall near the same diagonal, the candidate is verified with a
banded alignment around that diagonal.
"""

import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, sort_array

from catchment.llm.alignment import Alignment, align
from catchment.llm.batches import expand_ranges, map_texts, chunk_by_size
from catchment.llm.license_templates import TEMPLATES, LicenseTemplate

# A text and a template that share GRAM + WINDOW - 1 consecutive words are guaranteed to share a fingerprint.
GRAM, WINDOW = 2, 2

MIN_COVERAGE = 0.8

# A candidate must match this fraction of a template's fingerprints, scaled by min_coverage squared.
_MIN_VOTE_FRACTION = 0.3

# ID for out-of-vocabulary words, which appear in no template.
_UNKNOWN_WORD_ID = -1

_POSTINGS_AT_ONCE = 1 << 20

_MATCH_TYPE = "struct<license: string, template: int, coverage: double, start: bigint, end: bigint>"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    *,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Scan each full text and return ``doc_id``, its ``matches`` sorted by position, and their distinct ``licenses``.

    Each match contains the ``license``, the ``template`` index, the ``coverage`` (the fraction of template words
    matched in order) and a zero-based code point span from ``start`` to ``end`` (exclusive). Overlapping matches
    are resolved by highest alignment score, then highest coverage, then lowest template index.

    Null or empty texts have no matches. Each input row produces one output row, including duplicates and rows with
    a null ``doc_id``. Other columns are ignored. The template index is sent to every task, so there is no shuffle.
    """
    index = TemplateIndex(templates, min_coverage)
    matches_df = map_texts(
        docs,
        lambda: lambda texts: [index.scan(texts.to_pylist())],
        f"matches array<{_MATCH_TYPE}>",
    )
    return matches_df.withColumn(
        "licenses", sort_array(array_distinct("matches.license"))
    )


class TokenizedText(NamedTuple):
    """Lowercased words encoded as UTF-32, with their start and end offsets."""

    spellings: pa.LargeBinaryArray
    starts: np.ndarray
    ends: np.ndarray


def split_words(text: str) -> TokenizedText:
    """Tokenize a text into lowercased alphanumeric runs."""
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    lowercase_table = np.zeros(code_points.max(initial=0) + 1, np.uint32)
    lowercase_table[code_points] = 1
    for code_point in np.flatnonzero(lowercase_table).tolist():
        lowercase_table[code_point] = (
            ord(chr(code_point).lower()[0]) if chr(code_point).isalnum() else 0
        )
    normalized = lowercase_table[code_points]
    in_word = normalized != 0
    starts, ends = (
        np.flatnonzero(np.diff(in_word, prepend=False, append=False)).reshape(-1, 2).T
    )
    offsets = (
        np.cumulative_sum(ends - starts, include_initial=True) * normalized.itemsize
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(normalized[in_word])]
    return TokenizedText(
        pa.Array.from_buffers(pa.large_binary(), len(starts), buffers), starts, ends
    )


def winnow(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and hashes of the n-grams that have the minimum hash in at least one sliding window."""
    num_ngrams = len(words) - GRAM + 1
    if num_ngrams < WINDOW:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    hashes = np.zeros(num_ngrams, np.uint64)
    for offset in range(GRAM):
        hashes = (
            hashes
            ^ hashes >> 29
            ^ words[offset : offset + num_ngrams].astype(np.uint64)
        ) * 0x9E3779B97F4A7C15
    windows = np.lib.stride_tricks.sliding_window_view(hashes, WINDOW)
    min_positions = windows.argmin(axis=1) + np.arange(len(windows))
    selected = min_positions[np.diff(min_positions, prepend=-1) > 0]
    return selected, hashes[selected]


class _Match(NamedTuple):
    """A match from word ``first`` to ``last``, inclusive. Each unmatched template word lowers ``score``."""

    score: int
    coverage: float
    template: int
    first: int
    last: int


class TemplateIndex:
    """Templates encoded as word IDs, with an inverted index of their fingerprint positions sorted by hash."""

    def __init__(self, templates: Sequence[LicenseTemplate], min_coverage: float):
        template_words = [
            split_words(template.text).spellings for template in templates
        ]
        if not template_words or min(map(len, template_words)) < GRAM + WINDOW - 1:
            raise ValueError(
                f"there must be templates, each of at least {GRAM + WINDOW - 1} words"
            )
        self._licenses = [template.license for template in templates]
        self._min_coverage = min_coverage
        self._vocabulary = pa.concat_arrays(template_words).unique()
        self._patterns = [self._numbered(words) for words in template_words]
        self._required = [
            _get_required_positions(template.text) for template in templates
        ]
        self._bands = np.array(
            [max(2, len(pattern) // 4) for pattern in self._patterns]
        )

        positions, hashes = zip(*map(winnow, self._patterns))
        counts = np.array([len(template_hashes) for template_hashes in hashes])
        self._votes_needed = np.maximum(
            1, np.ceil(counts * _MIN_VOTE_FRACTION * min_coverage**2)
        )
        sort_order = np.argsort(np.concatenate(hashes))
        self._hashes = np.concatenate(hashes)[sort_order]
        self._positions = np.concatenate(positions)[sort_order]
        self._templates = np.repeat(np.arange(len(counts)), counts)[sort_order]

    def scan(self, texts: list[str]) -> list[list[dict]]:
        """Return the license matches for each text."""
        words = split_words("\n".join(texts))
        word_ids = self._numbered(words.spellings)
        text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
        bounds = np.searchsorted(words.starts, text_starts)

        cached_verify = lru_cache(maxsize=4096)(self._verify)
        verified_matches = set()
        for text_id, template, diagonal in self._candidates(word_ids, bounds):
            length = len(self._patterns[template])
            band = self._bands[template]
            window = np.full(length + 2 * band, _UNKNOWN_WORD_ID, word_ids.dtype)
            offset = diagonal - band
            start = max(offset, bounds[text_id])
            stop = min(offset + len(window), bounds[text_id + 1])
            window[start - offset : stop - offset] = word_ids[start:stop]
            if alignment := cached_verify(template, window.tobytes()):
                first = offset + alignment.in_window[0]
                last = offset + alignment.in_window[-1]
                num_matched = len(alignment.in_pattern)
                verified_matches.add(
                    _Match(
                        alignment.score - (length - num_matched),
                        num_matched / length,
                        template,
                        first,
                        last,
                    )
                )

        matches = [[] for _ in texts]
        for match in _remove_overlapping_matches(verified_matches, len(word_ids)):
            text_id = np.searchsorted(bounds, match.first, "right") - 1
            matches[text_id].append(
                {
                    "license": self._licenses[match.template],
                    "template": match.template,
                    "coverage": match.coverage,
                    "start": words.starts[match.first] - text_starts[text_id],
                    "end": words.ends[match.last] - text_starts[text_id],
                }
            )
        return matches

    def _numbered(self, words: pa.Array) -> np.ndarray:
        return (
            pc.index_in(words, self._vocabulary).fill_null(_UNKNOWN_WORD_ID).to_numpy()
        )

    def _candidates(
        self, word_ids: np.ndarray, bounds: np.ndarray
    ) -> Iterator[list[int]]:
        """Yield each [text, template, diagonal] with enough votes. The diagonal is the template's implied start word."""
        positions, hashes = winnow(word_ids)
        posting_starts = np.searchsorted(self._hashes, hashes)
        posting_counts = np.searchsorted(self._hashes, hashes, "right") - posting_starts
        # Process hits in chunks, padded to include all neighboring hits that can vote for the same diagonals.
        padding = max(map(len, self._patterns)) + self._bands.max()
        for chunk in chunk_by_size(posting_counts, _POSTINGS_AT_ONCE):
            padded_chunk = slice(max(chunk.start - padding, 0), chunk.stop + padding)
            hits, postings = expand_ranges(
                posting_starts[padded_chunk], posting_counts[padded_chunk]
            )
            hit_positions = positions[padded_chunk][hits]
            template_ids = self._templates[postings]
            text_ids = np.searchsorted(bounds, hit_positions, "right") - 1
            diagonals = hit_positions - self._positions[postings]

            # Build a composite key, spaced so that votes cannot cross between texts or templates.
            keys = (text_ids * len(self._patterns) + template_ids) * (
                len(word_ids) + 2 * padding
            ) + diagonals
            unique_keys, first_hits, votes = np.unique(
                keys, return_index=True, return_counts=True
            )
            cum_votes = np.cumulative_sum(votes, include_initial=True)
            bands = self._bands[template_ids[first_hits]]
            band_votes = (
                cum_votes[unique_keys.searchsorted(unique_keys + bands, "right")]
                - cum_votes[unique_keys.searchsorted(unique_keys - bands)]
            )
            selected = first_hits[
                band_votes >= self._votes_needed[template_ids[first_hits]]
            ]
            yield from np.column_stack(
                [text_ids[selected], template_ids[selected], diagonals[selected]]
            ).tolist()

    def _verify(self, template: int, window_bytes: bytes) -> Alignment | None:
        """Align a template with a window. Return None if coverage is too low or a required word is missing."""
        pattern = self._patterns[template]
        required = self._required[template]
        window = np.frombuffer(window_bytes, pattern.dtype)
        if not set(pattern[required].tolist()).issubset(window.tolist()):
            return None
        alignment = align(pattern, window)
        meets_coverage = (
            alignment.score
            and len(alignment.in_pattern) / len(pattern) >= self._min_coverage
        )
        return (
            alignment
            if meets_coverage and set(required).issubset(alignment.in_pattern)
            else None
        )


def _get_required_positions(template: str) -> list[int]:
    starts = split_words(template).starts
    spans = (
        np.searchsorted(starts, match.span())
        for match in re.finditer(r"\{[^{}]*\}", template)
    )
    return [position for start, stop in spans for position in range(start, stop)]


def _remove_overlapping_matches(matches: set[_Match], words: int) -> list[_Match]:
    """Greedily select the best non-overlapping matches and return them sorted by position."""
    is_covered, selected = np.zeros(words, bool), []
    for match in sorted(
        matches, key=lambda m: (-m.score, -m.coverage, m.template, m.first, m.last)
    ):
        span = is_covered[match.first : match.last + 1]
        if not span.any():
            span[:] = True
            selected.append(match)
    return sorted(selected, key=lambda m: m.first)
