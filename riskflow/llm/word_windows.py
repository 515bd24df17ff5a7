"""Sliding word windows, their digests, and anchor selection by winnowing.

A window's *anchor* is its minimum-hash n-gram, where n is two fifths of the window width. Identical windows have
identical anchors, so a window whose anchor is selected nowhere else is unique. Adjacent windows usually share an anchor.
"""

from typing import NamedTuple

import numpy as np

from riskflow.llm.arrays import concat_ranges
from riskflow.llm.blocks import mix64

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSITION_MASK = np.uint64(2**32 - 1)


class Windows(NamedTuple):
    """Start word index, anchor word index and anchor hash per window. Windows never cross document boundaries."""

    starts: np.ndarray
    anchors: np.ndarray
    anchor_hashes: np.ndarray


def winnow(word_hashes: np.ndarray, doc_offsets: np.ndarray, width: int) -> Windows:
    """Return all windows of ``width`` words with their anchors. Ties resolve to the leftmost anchor."""
    starts = concat_ranges(
        doc_offsets[:-1], np.maximum(np.diff(doc_offsets) - width + 1, 0)
    )
    ngram_size = max(1, width * 2 // 5)
    ngram_hashes = word_hashes
    for offset in range(1, ngram_size):
        ngram_hashes = ngram_hashes[:-1] * _HASH_MULTIPLIER + word_hashes[offset:]
    rolling_min = ngram_hashes & ~_POSITION_MASK | np.arange(
        len(ngram_hashes), dtype=np.uint64
    )
    for _ in range(width - ngram_size):
        rolling_min = np.minimum(rolling_min[:-1], rolling_min[1:])
    anchors = (rolling_min[starts] & _POSITION_MASK).view(np.int64)
    return Windows(starts, anchors, ngram_hashes[anchors].view(np.int64))


def compute_window_digests(
    word_hashes: np.ndarray, starts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the high and low halves of a 128-bit digest of the ``width`` words at each start index."""
    high, low = np.zeros((2, len(starts)), np.uint64)
    for offset in range(width):
        positional_hashes = mix64(word_hashes[starts + offset] + np.uint64(offset))
        high += positional_hashes
        low += mix64(positional_hashes)
    return high.view(np.int64), low.view(np.int64)
