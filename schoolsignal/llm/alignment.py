"""Word-level sequence alignment: banded edit distance and Smith-Waterman local alignment."""

from __future__ import annotations

import numpy as np

# Local alignment scoring: match reward, mismatch penalty and gap penalty.
MATCH, MISMATCH, GAP = 2, 1, 1
NARROWEST_BAND, WIDEST_BLOCK = 64, 1024


def is_within_edit_distance(words: np.ndarray, other: np.ndarray, limit: int) -> bool:
    """Return whether the Levenshtein distance between two sequences is at most ``limit``.

    Near-duplicates are resolved using two diagonals or a narrow band, which widens only as needed.
    """
    shorter, longer = sorted((words, other), key=len)
    if _single_gap_edit_cost(longer, shorter) <= limit:
        return True
    band = min(NARROWEST_BAND, limit)
    while not _is_within_banded_distance(longer.tolist(), shorter.tolist(), band):
        if band == limit:
            return False
        band = min(4 * band, limit)
    return True


def local_alignment(pattern: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best Smith-Waterman score and the alignment's start and end in ``passage``."""
    score, pattern_end, end = _best_cell(pattern, passage)
    length = _best_cell(pattern[:pattern_end][::-1], passage[:end][::-1])[2]
    return score, end - length, end


def _best_cell(pattern: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the score, row and column of the first top-scoring cell, vectorized by row."""
    gap_costs = GAP * np.arange(len(passage) + 1, dtype=np.int32)
    row, best = np.zeros_like(gap_costs), (0, 0, 0)
    for row_index, word in enumerate(pattern, 1):
        diagonal_scores = row[:-1] + np.where(passage == word, MATCH, -MISMATCH)
        row[1:] = np.maximum(np.maximum(diagonal_scores, row[1:] - GAP), 0)
        row = np.maximum.accumulate(row + gap_costs) - gap_costs
        column = int(row.argmax())
        if row[column] > best[0]:
            best = (int(row[column]), row_index, column)
    return best


def _single_gap_edit_cost(longer: np.ndarray, shorter: np.ndarray) -> int:
    """Return the lowest edit cost using substitutions and one gap for the length difference."""
    length_diff = len(longer) - len(shorter)
    prefix_mismatches = longer[: len(shorter)] != shorter
    suffix_mismatches = longer[length_diff:] != shorter
    return (
        length_diff
        + suffix_mismatches.sum()
        + (np.cumsum(prefix_mismatches) - np.cumsum(suffix_mismatches)).min(initial=0)
    )


def _is_within_banded_distance(
    longer: list[int], shorter: list[int], limit: int
) -> bool:
    """Return whether the edit distance is at most ``limit``, computing only reachable diagonals.

    Each column of the band is encoded as two bit vectors holding the positive and negative deltas
    between adjacent rows (Myers, 1999). The band shifts down after each block of columns.
    """
    length_diff = len(longer) - len(shorter)
    if length_diff > limit:
        return False
    band_margin = (limit - length_diff) // 2
    block_size = min(max(limit, NARROWEST_BAND), WIDEST_BLOCK)
    top = bottom = top_distance = pos_deltas = neg_deltas = 0

    def distance_at(row: int) -> int:
        prefix_mask = (1 << (row - top)) - 1
        return (
            top_distance
            + (pos_deltas & prefix_mask).bit_count()
            - (neg_deltas & prefix_mask).bit_count()
        )

    for block_start in range(0, len(shorter), block_size):
        block = shorter[block_start : block_start + block_size]
        diagonal = block_start + len(block) + length_diff
        new_top = max(block_start - band_margin, 0)
        new_bottom = min(diagonal + band_margin, len(longer))
        pos_deltas |= (1 << (new_bottom - top)) - (1 << (bottom - top))
        top_distance = distance_at(new_top) + len(block)
        vert_pos = pos_deltas >> (new_top - top)
        vert_neg = neg_deltas >> (new_top - top)
        top, bottom = new_top, new_bottom

        band_mask = (1 << (bottom - top)) - 1
        match_masks = dict.fromkeys(block, 0)
        for row, word in enumerate(longer[top:bottom]):
            if word in match_masks:
                match_masks[word] |= 1 << row
        for word in block:
            match_or_neg = match_masks[word] | vert_neg
            diag_zero = (
                ((match_or_neg & vert_pos) + vert_pos) ^ vert_pos
            ) | match_or_neg
            horiz_pos = (vert_neg | (band_mask ^ (diag_zero | vert_pos))) << 1 | 1
            vert_pos = (
                (vert_pos & diag_zero) << 1 | (band_mask ^ (diag_zero | horiz_pos))
            ) & band_mask
            vert_neg = horiz_pos & diag_zero & band_mask
        pos_deltas, neg_deltas = vert_pos, vert_neg
        # Exit early: distances never decrease along the diagonal that ends in the final cell.
        if distance_at(diagonal) > limit:
            return False
    return True
