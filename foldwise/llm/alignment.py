"""Winnowing and banded local alignment of word sequences, for use on executors."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_MATCH_SCORE, _EDIT_COST = 2, 1


class Alignment(NamedTuple):
    """A word span ``[start, end)`` of a text, with its score and match count against a template."""

    score: int = 0
    matched: int = 0
    start: int = 0
    end: int = 0


def winnow(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the distinct indices of each sliding window's minimum; short input is one window."""
    windows = sliding_window_view(hashes, min(window_size, len(hashes)))
    return np.unique(windows.argmin(axis=1) + np.arange(len(windows)))


def banded_alignment(
    template: Sequence[int], text: Sequence[int], diagonal: int, band: int
) -> Alignment:
    """Return the best local (Smith-Waterman) alignment within ``band`` words of a diagonal.

    On the diagonal, template word i aligns with text word ``diagonal + i``. Each cell stores the
    score, match count and start index of its best path, so no traceback is needed.
    """
    best, empty_cell = Alignment(), (0, 0, 0)
    prev_row: dict[int, tuple[int, int, int]] = {}
    for centre, word in enumerate(template, diagonal):
        row = {}
        for j in range(max(centre - band, 0), min(centre + band + 1, len(text))):
            score, matched, start = prev_row.get(j - 1, empty_cell)
            if text[j] == word:
                row[j] = (score + _MATCH_SCORE, matched + 1, start if score else j)
                if row[j][0] > best.score:
                    best = Alignment(*row[j], j + 1)
                continue
            score, matched, start = max(
                (score, matched, start),
                prev_row.get(j, empty_cell),
                row.get(j - 1, empty_cell),
            )
            if score > _EDIT_COST:
                row[j] = (score - _EDIT_COST, matched, start)
        prev_row = row
    return best
