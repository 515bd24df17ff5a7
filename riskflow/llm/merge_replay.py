"""Vectorised byte-pair encoding (BPE) of a batch of words.

All words are concatenated into one linked list of tokens. An inverted index maps each mergeable pair to the
positions where it occurs. Merges are processed in rank order; each is applied at all its positions at once,
and only the adjacent pairs are looked up and reindexed.
"""

import heapq
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from riskflow.llm.arrays import counts_to_offsets, changes, row_sums
from riskflow.llm.blocks import TextBlock

_NO_RANK = 2**31 - 1


class MergeTable(NamedTuple):
    """Lookup table of all token pairs that concatenate to another token. The merged token's id is the merge rank.

    ``interrupts`` flags tokens that take part in a merge of lower rank than their own.
    """

    byte_ids: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    interrupts: np.ndarray

    @classmethod
    def of(cls, tokens: Sequence[bytes]) -> "MergeTable":
        ids = {token: token_id for token_id, token in enumerate(tokens)}
        merges = [
            (ids[token[:split]], ids[token[split:]], rank)
            for token, rank in ids.items()
            for split in range(1, len(token))
            if token[:split] in ids and token[split:] in ids
        ]
        left, right, ranks = np.array(sorted(merges), np.int64).reshape(-1, 3).T
        interrupts = np.zeros(len(tokens), bool)
        interrupts[left[ranks < left]] = interrupts[right[ranks < right]] = True
        byte_ids = np.array([ids[bytes([byte])] for byte in range(256)], np.int32)
        pairs = np.append(left << 32 | right, np.iinfo(np.int64).max)
        return cls(
            byte_ids, pairs, np.append(ranks, _NO_RANK).astype(np.int32), interrupts
        )

    def rank(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        pair_keys = np.asarray(left, np.int64) << 32 | right
        indices = self.pairs.searchsorted(pair_keys)
        return np.where(self.pairs[indices] == pair_keys, self.ranks[indices], _NO_RANK)


def encode_words(words: TextBlock, table: MergeTable) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token ids of all words and each word's offsets into them.

    Equivalent to repeatedly merging each word's lowest-ranked pair (leftmost on ties) until no merge applies.
    """
    tokens = _MergeReplay(words, table).run()
    is_token = tokens != _NO_RANK
    return tokens[is_token], counts_to_offsets(
        row_sums(is_token, words.bounds, np.int64)
    )


class _MergeReplay:
    def __init__(self, words: TextBlock, table: MergeTable):
        self.words, self.table = words, table
        self.tokens = table.byte_ids[words.data]
        self.tokens[words.ends] = _NO_RANK
        positions = np.arange(len(self.tokens), dtype=np.int32)
        self.before = positions - 1
        self.after = positions + 1
        self.pending = np.full(len(positions), _NO_RANK, np.int32)
        self.index: dict[int, list[np.ndarray]] = {}
        self.queue: list[int] = []
        self._post(positions[self.tokens != _NO_RANK])

    def run(self) -> np.ndarray:
        while self.queue:
            rank = heapq.heappop(self.queue)
            postings = np.concatenate(self.index.pop(rank))
            if len(
                valid_positions := np.sort(postings[self.pending[postings] == rank])
            ):
                self._merge(rank, valid_positions)
        return self.tokens

    def _post(self, positions: np.ndarray) -> None:
        """Index the pairs starting at ``positions``. Stale entries stay in the index and are skipped on read."""
        self.pending[positions] = ranks = self.table.rank(
            self.tokens[positions], self.tokens[self.after[positions]]
        )
        order = ranks.argsort()
        ranks, positions = ranks[order], positions[order]
        starts = np.flatnonzero(changes(ranks)).tolist()
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(ranks)]
        ):
            if rank != _NO_RANK:
                if rank not in self.index:
                    heapq.heappush(self.queue, rank)
                self.index.setdefault(rank, []).append(positions[start:end])

    def _merge(self, rank: int, positions: np.ndarray) -> None:
        left_positions = self._without_overlaps(positions)
        if self.table.interrupts[rank]:
            left_positions = self._until_interrupted(rank, left_positions)
        right_positions = self.after[left_positions]
        next_positions = self.after[right_positions]
        (
            self.tokens[left_positions],
            self.after[left_positions],
            self.before[next_positions],
        ) = (rank, next_positions, left_positions)
        self.tokens[right_positions] = self.pending[right_positions] = self.pending[
            left_positions
        ] = _NO_RANK

        prev_positions = self.before[left_positions]
        unmerged = np.append(True, prev_positions[1:] != left_positions[:-1]) & (
            self.tokens[prev_positions] != _NO_RANK
        )
        self._post(
            np.concatenate(
                [
                    left_positions,
                    prev_positions[unmerged],
                    positions[self.pending[positions] == rank],
                ]
            )
        )

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Keep every other pair in each run of overlapping pairs (e.g. ``aaaa``), starting from the left."""
        overlaps = self.after[positions[:-1]] == positions[1:]
        if not overlaps.any():
            return positions
        indices = np.arange(len(positions))
        return positions[
            (indices - np.maximum.accumulate(indices * ~np.append(False, overlaps))) % 2
            == 0
        ]

    def _until_interrupted(self, rank: int, left_positions: np.ndarray) -> np.ndarray:
        """Keep each word's merges through the first that creates a lower-ranked pair, which takes priority over the rest."""
        right_positions = self.after[left_positions]
        prev_positions = self.before[left_positions]
        prev_tokens = np.where(
            prev_positions == np.roll(right_positions, 1),
            rank,
            self.tokens[prev_positions],
        )
        new_ranks = np.minimum(
            self.table.rank(prev_tokens, rank),
            self.table.rank(rank, self.tokens[self.after[right_positions]]),
        )
        word_indices = self.words.text_at(left_positions)
        last_interrupted_word = np.maximum.accumulate(
            np.where(new_ranks < rank, word_indices, -1)
        )
        return left_positions[
            np.append(True, last_interrupted_word[:-1] != word_indices[1:])
        ]
