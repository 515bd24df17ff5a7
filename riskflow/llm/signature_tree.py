"""Signature trees over token sets, and a dual-tree traversal for set similarity joins.

Each leaf stores one set as a bitmap. Each internal node stores the bitwise OR of its descendants' bitmaps and
their minimum and maximum set sizes, which give an upper bound on the overlap between sets in two subtrees.
"""

from fractions import Fraction
from typing import NamedTuple

import numpy as np

from riskflow.llm.arrays import offsets_to_row_indices

_FAN_OUT = 4
_WORD_BATCH_SIZE = 1 << 20


class Level(NamedTuple):
    """The nodes at one tree height. The children of node ``i`` start at index ``_FAN_OUT * i`` in the level below."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray

    def parents(self) -> "Level":
        child_offsets = np.arange(0, len(self.smallest), _FAN_OUT)
        return Level(
            np.bitwise_or.reduceat(self.bitmaps, child_offsets),
            np.minimum.reduceat(self.smallest, child_offsets),
            np.maximum.reduceat(self.largest, child_offsets),
        )


class SignatureTree:
    """A tree over the sets indexed by ``members``, sorted by bitmap so that similar sets share a node."""

    def __init__(self, members: np.ndarray, bitmaps: np.ndarray, sizes: np.ndarray):
        self.members = members[
            np.argsort(bitmaps[members].view(f"S{8 * bitmaps.shape[1]}").ravel())
        ]
        self.levels = [
            Level(bitmaps[self.members], sizes[self.members], sizes[self.members])
        ]
        while len(self.levels[-1].smallest) > 1:
            self.levels.append(self.levels[-1].parents())


def build_bitmaps(tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Encode each set as a row of 64-bit words, with one bit per token that occurs in at least two sets.

    Tokens never share a bit, so the popcount of the AND of two rows is their exact intersection size.
    Tokens that split the sets most evenly are assigned the leading bits.
    """
    n_sets = len(offsets) - 1
    _, token_ids, frequencies = np.unique(
        tokens, return_inverse=True, return_counts=True
    )
    shared_ids = np.flatnonzero(frequencies > 1)
    token_to_bit = np.full(len(frequencies), -1)
    token_to_bit[
        shared_ids[np.argsort(np.abs(2 * frequencies[shared_ids] - n_sets))]
    ] = np.arange(len(shared_ids))

    bitmaps = np.zeros((n_sets, 8 * (len(shared_ids) // 64 + 1)), np.uint8)
    has_bit = token_to_bit[token_ids] >= 0
    bits = token_to_bit[token_ids[has_bit]]
    np.bitwise_or.at(
        bitmaps,
        (offsets_to_row_indices(offsets)[has_bit], bits // 8),
        (128 >> bits % 8).astype(np.uint8),
    )
    return bitmaps.view(np.uint64)


def find_similar_pairs(
    left_tree: SignatureTree, right_tree: SignatureTree, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return member pairs with a Jaccard similarity of at least ``threshold``. A self-join returns each pair once."""
    left = np.zeros(1, np.int64)
    right = np.zeros(1, np.int64)
    left_height = len(left_tree.levels) - 1
    right_height = len(right_tree.levels) - 1
    while True:
        if left_tree is right_tree and left_height == right_height:
            is_ordered = left <= right if left_height else left < right
            left, right = left[is_ordered], right[is_ordered]
        is_candidate = _may_reach_threshold(
            left_tree.levels[left_height],
            left,
            right_tree.levels[right_height],
            right,
            threshold,
        )
        left = left[is_candidate]
        right = right[is_candidate]
        if left_height > right_height:
            left_height -= 1
            left, right = _expand_children(left_tree.levels[left_height], left, right)
        elif right_height:
            right_height -= 1
            right, left = _expand_children(right_tree.levels[right_height], right, left)
        else:
            return left_tree.members[left], right_tree.members[right]


def _expand_children(
    child_level: Level, nodes: np.ndarray, paired_nodes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    children = (nodes[:, None] * _FAN_OUT + np.arange(_FAN_OUT)).ravel()
    in_bounds = children < len(child_level.smallest)
    return children[in_bounds], np.repeat(paired_nodes, _FAN_OUT)[in_bounds]


def _may_reach_threshold(
    left_level: Level,
    left: np.ndarray,
    right_level: Level,
    right: np.ndarray,
    threshold: Fraction,
) -> np.ndarray:
    """Check whether each node pair's Jaccard upper bound meets the threshold. The bound is exact for two leaves."""
    overlap = np.minimum(left_level.largest[left], right_level.largest[right])
    batch_size = max(1, _WORD_BATCH_SIZE // left_level.bitmaps.shape[1])
    for start in range(0, len(left), batch_size):
        batch = slice(start, start + batch_size)
        n_shared_bits = np.bitwise_count(
            left_level.bitmaps[left[batch]] & right_level.bitmaps[right[batch]]
        ).sum(axis=1, dtype=np.int64)
        overlap[batch] = np.minimum(overlap[batch], n_shared_bits)
    union = (
        np.maximum(left_level.smallest[left], overlap)
        + np.maximum(right_level.smallest[right], overlap)
        - overlap
    )
    return overlap * threshold.denominator >= union * threshold.numerator
