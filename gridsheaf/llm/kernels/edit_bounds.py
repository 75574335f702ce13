"""Vectorised edit distance threshold check for filtering batches of text pairs."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Start with a short stride because most runs of matching symbols end within it.
_FIRST_STRIDE, _STRIDE = 16, 512
_UNREACHED = -2


def pairs_within_edits(
    symbols: np.ndarray,
    bounds: np.ndarray,
    left_idx: np.ndarray,
    right_idx: np.ndarray,
    max_edits: np.ndarray,
) -> np.ndarray:
    """Return whether each pair of ragged array items has an edit distance of at most ``max_edits``.

    Tracks the furthest-reaching point on each diagonal (Ukkonen, 1985) for all pairs at once. A
    pair leaves the active set as soon as it is fully aligned or exhausts its edit budget.
    """
    padded = np.concatenate([symbols, np.zeros(_STRIDE, symbols.dtype)])
    windows = sliding_window_view(padded, _STRIDE)
    lengths = np.diff(bounds)
    is_match = np.zeros(len(max_edits), bool)
    active = np.arange(len(max_edits))
    # Column ``c`` holds the row from which to extend matches along diagonal ``c - edits``.
    start_rows = np.zeros((len(max_edits), 1), np.int32)
    edits = 0
    while len(active):
        a = left_idx[active]
        b = right_idx[active]
        budget = max_edits[active] - edits
        n_a, n_b = lengths[a], lengths[b]
        min_diagonal = np.maximum(n_b - n_a - budget, -np.minimum(edits, n_a))
        n_diagonals = np.maximum(
            np.minimum(n_b - n_a + budget, np.minimum(edits, n_b)) - min_diagonal + 1, 0
        )
        pair = np.repeat(np.arange(len(active)), n_diagonals)
        diagonal = (
            np.arange(len(pair))
            + (min_diagonal - np.cumsum(n_diagonals) + n_diagonals)[pair]
        )
        last_row = np.minimum(n_a[pair], n_b[pair] - diagonal)
        row = np.minimum(start_rows[pair, diagonal + edits], last_row)
        pos_a = bounds[a][pair] + row
        pos_b = bounds[b][pair] + row + diagonal
        equal = np.flatnonzero(padded[pos_a] == padded[pos_b])
        row[equal] += _common_prefix_lengths(
            windows, pos_a[equal], pos_b[equal], last_row[equal] - row[equal]
        )
        at_end = np.flatnonzero(row == last_row)
        is_match[
            active[pair[at_end][diagonal[at_end] == (n_b - n_a)[pair[at_end]]]]
        ] = True

        furthest = np.full((len(active), 2 * edits + 5), _UNREACHED, np.int32)
        furthest[pair, diagonal + edits + 2] = row
        still_active = ~is_match[active] & (budget > 0)
        active = active[still_active]
        furthest = furthest[still_active]
        edits = edits + 1
        start_rows = np.maximum(
            np.maximum(furthest[:, 1:-1], furthest[:, 2:]) + 1, furthest[:, :-2]
        )
    return is_match


def _common_prefix_lengths(
    windows: np.ndarray, pos_a: np.ndarray, pos_b: np.ndarray, max_lengths: np.ndarray
) -> np.ndarray:
    """Return the common prefix length at each pair of offsets, capped at ``max_lengths``."""
    lengths = np.zeros(len(max_lengths), np.int64)
    active = np.arange(len(max_lengths))
    stride = _FIRST_STRIDE
    while len(active):
        n_matched = lengths[active]
        chunks = windows[:, :stride]
        mismatches = (
            chunks[pos_a[active] + n_matched] != chunks[pos_b[active] + n_matched]
        )
        n_equal = mismatches.argmax(axis=1)
        all_equal = (n_equal == 0) & ~mismatches[:, 0]
        lengths[active] = n_matched + np.where(all_equal, stride, n_equal)
        active = active[all_equal & (n_matched + stride < max_lengths[active])]
        stride = _STRIDE
    return np.minimum(lengths, max_lengths)
