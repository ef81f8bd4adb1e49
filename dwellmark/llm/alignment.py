"""Local alignment of two word sequences (Smith and Waterman, 1981)."""

from typing import NamedTuple

import numpy as np

from dwellmark.llm.arrays import sizes_to_offsets

# Per-word match score, mismatch penalty and gap penalty.
MATCH, MISMATCH, GAP = 2, 1, 1


class Alignment(NamedTuple):
    """The score of the best alignment and its word span in the passage."""

    score: int
    start: int
    end: int


def align(
    query: np.ndarray, passage: np.ndarray, min_score: int = 1
) -> Alignment | None:
    """Return the best local alignment, or None if it scores below ``min_score``. Ties go to the earliest in the passage."""
    if (
        _score_upper_bound(query, passage) < min_score
        or _score_upper_bound(passage, query) < min_score
    ):
        return None
    score, query_end, passage_end = _best_cell(query, passage)
    if score < min_score:
        return None
    _, _, length = _best_cell(query[:query_end][::-1], passage[:passage_end][::-1])
    return Alignment(score, passage_end - length, passage_end)


def _score_upper_bound(reference: np.ndarray, words: np.ndarray) -> int:
    """Return an upper bound on the score: the best subarray of ``words`` if every word in ``reference`` matched."""
    sorted_reference = np.sort(reference)
    in_reference = sorted_reference.searchsorted(
        words, "right"
    ) > sorted_reference.searchsorted(words)
    prefix_sums = sizes_to_offsets(np.where(in_reference, MATCH, -min(MISMATCH, GAP)))
    return int((prefix_sums - np.minimum.accumulate(prefix_sums)).max())


def _best_cell(query: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the maximum score in the scoring matrix with its row and column, keeping one row in memory at a time."""
    row = np.zeros(len(passage) + 1, np.int64)
    gap_costs = GAP * np.arange(len(row))
    best = (0, 0, 0)
    for row_index, word in enumerate(query, 1):
        diagonal_scores = row[:-1] + np.where(passage == word, MATCH, -MISMATCH)
        row[1:] = np.maximum(np.maximum(diagonal_scores, row[1:] - GAP), 0)
        # Horizontal gaps: take the running maximum of earlier cells minus the gap penalty for the distance.
        row = np.maximum.accumulate(row + gap_costs) - gap_costs
        col_index = int(row.argmax())
        if (row[col_index], -col_index) > (best[0], -best[2]):
            best = (int(row[col_index]), row_index, col_index)
    return best
