"""Banded local alignment of two word sequences (Smith and Waterman, 1981)."""

from typing import NamedTuple

import numpy as np

_MATCH, _MISMATCH, _GAP = 2, -1, -1


class Alignment(NamedTuple):
    """An alignment score and the positions of the matched words in each sequence, in ascending order."""

    score: int
    in_pattern: list[int]
    in_window: list[int]


def align(pattern: np.ndarray, window: np.ndarray) -> Alignment:
    """Return the best local alignment in which word i of ``pattern`` can only match words i to i + w of ``window``.

    Here w is ``len(window) - len(pattern)``. A match scores 2, and a substitution, deletion or insertion costs 1.
    """
    band_width = len(window) - len(pattern) + 1
    is_match = (
        np.lib.stride_tricks.sliding_window_view(window, band_width) == pattern[:, None]
    )
    match_scores = np.where(is_match, _MATCH, _MISMATCH)
    gap_penalties = _GAP * np.arange(band_width)

    # scores[i + 1, d] is the best score of an alignment that ends at pattern word i and window word i + d.
    scores = np.zeros((len(pattern) + 1, band_width + 1), np.int64)
    for row, row_match_scores in enumerate(match_scores):
        candidates = np.maximum(
            np.maximum(scores[row, :-1] + row_match_scores, scores[row, 1:] + _GAP), 0
        )
        scores[row + 1, :-1] = (
            np.maximum.accumulate(candidates - gap_penalties) + gap_penalties
        )

    row, column = divmod(int(scores.argmax()), band_width + 1)
    best = Alignment(int(scores[row, column]), [], [])
    while score := scores[row, column]:
        if score == scores[row - 1, column] + match_scores[row - 1, column]:
            row -= 1
            if is_match[row, column]:
                best.in_pattern.append(row)
                best.in_window.append(row + column)
        elif score == scores[row - 1, column + 1] + _GAP:
            row, column = row - 1, column + 1
        else:
            column -= 1
    return Alignment(best.score, best.in_pattern[::-1], best.in_window[::-1])
