"""Suffix arrays, longest common prefix (LCP) arrays and longest previous factors for pieces that share a core.

A piece is a run of overlapping fixed-length windows that contain the same core substring (their minimizer).
The input holds only the bytes to the left and right of the core, which total ``flank`` bytes per window.
Identical windows have their core at the same offset, so pieces are stored as matrix rows with their cores
aligned, and only suffixes that start in the same column are compared.
"""

from collections.abc import Iterator, Sequence

import numpy as np

UNIQUE, FIRST_COPY, LATER_COPY = 0, 1, 2


def compute_window_states(
    group_ids: np.ndarray,
    left_flanks: Sequence[bytes],
    right_flanks: Sequence[bytes],
    flank: int,
) -> np.ndarray:
    """Return a matrix of window states with one row per piece and ``flank + 1`` columns.

    ``group_ids`` identifies each piece's core and must be ascending, with each group's pieces in text order.
    A piece's first window is in column ``flank - len(left)``. Cells without a window are ``UNIQUE``.
    """
    padded = b"".join(
        left.rjust(flank, b"\0") + right.ljust(flank, b"\0")
        for left, right in zip(left_flanks, right_flanks)
    )
    rows = np.frombuffer(padded, np.uint8).reshape(len(group_ids), 2 * flank)
    first_column = flank - np.array([len(left) for left in left_flanks])
    last_column = np.array([len(right) for right in right_flanks])

    states = np.full((len(group_ids), flank + 1), UNIQUE, np.uint8)
    for column, suffix_array, lcp in iter_suffix_arrays(group_ids, rows, flank):
        valid_ranks = np.flatnonzero(
            (first_column[suffix_array] <= column)
            & (column <= last_column[suffix_array])
        )
        piece_indices = suffix_array[valid_ranks]
        duplicates, sources = find_longest_previous_factors(
            piece_indices, np.minimum.reduceat(lcp, valid_ranks), flank
        )
        states[sources, column] = FIRST_COPY
        states[duplicates, column] = LATER_COPY
    return states


def iter_suffix_arrays(
    group_ids: np.ndarray, rows: np.ndarray, start: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(column, suffix_array, lcp)`` for each column from ``start`` down to 0.

    Only the first suffix array is built by string comparison. Each of the others is induced from the column
    to its right by a stable sort on one byte. ``lcp`` holds each suffix's common prefix length with the next
    suffix, which is 0 across group boundaries.
    """
    sort_keys = np.hstack(
        [group_ids.astype(">u4").view(np.uint8).reshape(-1, 4), rows[:, start:]]
    )
    suffix_array = np.argsort(sort_keys.view(f"S{sort_keys.shape[1]}").ravel())
    suffixes = rows[suffix_array, start:]
    prefix_lengths = np.logical_and.accumulate(
        suffixes[:-1] == suffixes[1:], axis=1
    ).sum(axis=1)
    lcp = np.append(prefix_lengths * (group_ids[:-1] == group_ids[1:]), 0)
    yield start, suffix_array, lcp

    for column in reversed(range(start)):
        byte_keys = group_ids * 256 + rows[suffix_array, column]
        permutation = np.argsort(byte_keys, kind="stable")
        matches_next = np.append(np.diff(byte_keys[permutation]) == 0, False)
        suffix_array = suffix_array[permutation]
        lcp = (np.minimum.reduceat(lcp, permutation) + 1) * matches_next
        yield column, suffix_array, lcp


def find_longest_previous_factors(
    suffix_array: np.ndarray, lcp: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return positions with a longest previous factor of at least ``min_length``, and the earlier positions they match.

    ``lcp`` holds each entry's common prefix length with the next entry. A suffix's longest match with any
    earlier suffix is found at its previous or next smaller value (PSV or NSV) in ``suffix_array``.
    """
    psv_lcp, psv = _find_previous_smaller(suffix_array, np.roll(lcp, 1), min_length)
    nsv_lcp, nsv = (
        values[::-1]
        for values in _find_previous_smaller(suffix_array[::-1], lcp[::-1], min_length)
    )
    sources = np.concatenate([psv[psv_lcp >= min_length], nsv[nsv_lcp >= min_length]])
    return suffix_array[np.maximum(psv_lcp, nsv_lcp) >= min_length], sources


def _find_previous_smaller(
    suffix_array: np.ndarray, lcp: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find each entry's previous smaller value by pointer jumping, and return the match lengths and those values.

    ``lcp`` holds each entry's common prefix length with the preceding entry. A search stops early once its
    match length drops below ``min_length``.
    """
    pointers = np.arange(len(suffix_array)) - 1
    match_lengths = lcp.copy()
    active = np.flatnonzero(match_lengths >= min_length)
    while len(active := active[suffix_array[pointers[active]] > suffix_array[active]]):
        skipped = pointers[active]
        match_lengths[active], pointers[active] = (
            np.minimum(match_lengths[active], match_lengths[skipped]),
            pointers[skipped],
        )
        active = active[match_lengths[active] >= min_length]
    return match_lengths, suffix_array[pointers]
