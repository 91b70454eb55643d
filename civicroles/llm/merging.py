"""Vectorised byte-pair encoding (BPE) merges over a batch of sequences.

The sequences are stored in one ragged array. Each iteration merges the lowest-ranked pair of every
sequence, taking the leftmost on ties, and drops sequences with no mergeable pair from the active set.
The sequence with the most merges determines the iteration count, and no iteration loops over sequences in Python.
"""

import heapq
from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pandas as pd

from civicroles.llm.ragged import Ragged

NO_RANK = 2**31 - 1
# Vectorised merging is quadratic in sequence length. Longer sequences use a heap, with the same merges and order.
MAX_ARRAY_LENGTH = 512

_LOW_32_BITS_MASK = 2**32 - 1


class MergeTable:
    """The BPE merge rules of a vocabulary, given as rows of (left id, right id, rank, merged id)."""

    def __init__(self, merges: Sequence[tuple[int, int, int, int]]):
        left, right, rank, merged = np.array(merges, np.int64).reshape(-1, 4).T
        self._pairs = pd.Index(left << 32 | right)
        # Looking up an unknown pair returns index -1, which selects the appended sentinel.
        self._ranks = np.append(rank, NO_RANK)
        self._merged = np.append(merged, -1)

    def merge(self, sequences: Ragged) -> Ragged:
        """Return each sequence's symbols after applying all possible merges."""
        symbols = sequences.values.astype(np.int64)
        lengths = sequences.lengths
        valid = np.ones(len(symbols), bool)
        is_batched = (lengths > 1) & (lengths <= MAX_ARRAY_LENGTH)
        self._merge_together(
            symbols,
            valid,
            np.flatnonzero(sequences.per_value(is_batched)),
            lengths[is_batched],
        )
        for row in np.flatnonzero(lengths > MAX_ARRAY_LENGTH):
            span = slice(*sequences.offsets[row : row + 2])
            symbols[span] = self._merge_alone(symbols[span].tolist())
            valid[span] = symbols[span] >= 0
        return Ragged.of_lengths(
            symbols[valid].astype(np.int32), sequences.with_values(valid).sums()
        )

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pairs.get_indexer(left << 32 | right)

    def _merge_together(
        self,
        symbols: np.ndarray,
        valid: np.ndarray,
        positions: np.ndarray,
        lengths: np.ndarray,
    ) -> None:
        """Merge a batch of sequences in place, given their ``lengths`` and their ``positions`` in ``symbols``."""
        merged_ids = np.empty(len(symbols), np.int64)

        def rank_pairs(
            left: np.ndarray, right: np.ndarray, is_pair: np.ndarray | bool
        ) -> np.ndarray:
            """Record merged ids and pack rank and position into keys; a sequence's minimum key is its next merge."""
            rule_indices = np.where(
                is_pair, self._find(symbols[left], symbols[right]), -1
            )
            merged_ids[left] = self._merged[rule_indices]
            return self._ranks[rule_indices] << 32 | left

        has_next = np.ones(len(positions), bool)
        has_next[np.cumsum(lengths) - 1] = False
        keys = rank_pairs(positions, np.roll(positions, -1), has_next)
        while len(lengths):
            ends = np.cumsum(lengths)
            min_keys = np.minimum.reduceat(keys, ends - lengths)
            can_merge = min_keys >> 32 != NO_RANK
            idx = np.flatnonzero(keys == np.repeat(min_keys, lengths))[can_merge]
            keep_mask = np.repeat(can_merge, lengths)
            keep_mask[idx + 1] = False
            ends = ends[can_merge]
            lengths = lengths[can_merge]
            pos = min_keys[can_merge] & _LOW_32_BITS_MASK

            symbols[pos] = merged_ids[pos]
            valid[keys[idx + 1] & _LOW_32_BITS_MASK] = False
            keys[idx] = rank_pairs(
                pos, keys.take(idx + 2, mode="clip") & _LOW_32_BITS_MASK, idx + 2 < ends
            )
            has_prev = idx > ends - lengths
            keys[idx[has_prev] - 1] = rank_pairs(
                keys[idx[has_prev] - 1] & _LOW_32_BITS_MASK, pos[has_prev], True
            )
            keys, lengths = keys[keep_mask], lengths - 1

    @cached_property
    def _by_pair(self) -> dict[int, tuple[int, int]]:
        return dict(
            zip(self._pairs.tolist(), zip(self._ranks.tolist(), self._merged.tolist()))
        )

    def _merge_alone(self, symbols: list[int]) -> list[int]:
        """Apply all merges to one sequence using a min-heap, marking removed symbols with -1."""
        size, by_pair = len(symbols), self._by_pair
        prev_pos = memoryview(np.arange(-1, size))
        next_pos = memoryview(np.arange(1, size + 1))

        def rank_pair(pos: int) -> int:
            if pos < 0 or symbols[pos] < 0 or next_pos[pos] == size:
                return -1
            rule = by_pair.get(symbols[pos] << 32 | symbols[next_pos[pos]])
            return rule[0] << 32 | pos if rule else -1

        heap = sorted(key for key in map(rank_pair, range(size)) if key >= 0)
        while heap:
            key = heapq.heappop(heap)
            if rank_pair(pos := key & _LOW_32_BITS_MASK) != key:
                continue
            right_pos = next_pos[pos]
            symbols[pos], symbols[right_pos] = (
                by_pair[symbols[pos] << 32 | symbols[right_pos]][1],
                -1,
            )
            next_pos[pos] = next_pos[right_pos]
            prev_pos[next_pos[pos]] = pos
            for key in (rank_pair(prev_pos[pos]), rank_pair(pos)):
                if key >= 0:
                    heapq.heappush(heap, key)
        return symbols
