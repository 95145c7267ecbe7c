"""Apply BPE merges to a batch of words using an index of pair occurrences.

All words are stored in one linked list of symbols. The index maps each mergeable pair's rank to the
positions where it occurs. Ranks are processed in ascending order. Each step merges all occurrences
of one pair and adds only the newly created pairs to the index.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np

from blockmill.llm import arrays

_REMOVED = -1


@dataclass(frozen=True)
class MergeTable:
    """BPE merge rules. Row r of `rules` holds the left, right and merged token ids for rank r."""

    rules: np.ndarray
    sorted_pairs: np.ndarray
    sorted_ranks: np.ndarray

    @classmethod
    def of(cls, rules: list[tuple[int, int, int]]) -> MergeTable:
        table = np.array(rules, np.int64).reshape(-1, 3)
        ranks = np.arange(len(table))
        last_producing_rank = np.full(table.max(initial=0) + 1, -1)
        np.maximum.at(last_producing_rank, table[:, 2], ranks)
        if (last_producing_rank[table[:, :2]] >= ranks[:, None]).any():
            raise ValueError("A merge ranks before one that makes its parts")
        pair_keys = table[:, 0] << 32 | table[:, 1]
        order = np.argsort(pair_keys)
        return cls(table, pair_keys[order], np.append(order, -1))

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the rank of each pair, or -1 if it has no merge rule."""
        return self.sorted_ranks[
            arrays.find_in_sorted(self.sorted_pairs, left << 32 | right)
        ]

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge each segment's symbols until no rule applies. Returns the token ids and offsets."""
        index = _PairIndex(self, symbols, offsets)
        while index.active_ranks:
            index.merge_lowest_rank()
        keep_mask = index.symbols[:-1] != _REMOVED
        return index.symbols[:-1][keep_mask], arrays.lengths_to_offsets(
            arrays.sum_segments(keep_mask, offsets)
        )


class _PairIndex:
    def __init__(self, table: MergeTable, symbols: np.ndarray, offsets: np.ndarray):
        self.table = table
        # Both ends of every word link to a shared sentinel node, whose symbol never merges.
        sentinel = len(symbols)
        self.symbols = np.append(symbols.astype(np.int64), _REMOVED)
        self.following = np.arange(1, sentinel + 2)
        self.preceding = np.arange(-1, sentinel)
        self.following[offsets - 1] = sentinel
        self.preceding[offsets] = sentinel
        self.occurrences: dict[int, list[np.ndarray]] = {}
        self.active_ranks: list[int] = []
        self._add(np.arange(sentinel))

    def _add(self, positions: np.ndarray) -> None:
        """Index the mergeable pairs starting at `positions` by rank."""
        ranks = self.table.ranks(
            self.symbols[positions], self.symbols[self.following[positions]]
        )
        mergeable = np.flatnonzero(ranks >= 0)
        order = mergeable[np.argsort(ranks[mergeable])]
        ranks, positions = ranks[order], positions[order]
        starts = np.flatnonzero(np.diff(ranks, prepend=-1)).tolist()
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(ranks)]
        ):
            if rank not in self.occurrences:
                self.occurrences[rank] = []
                heapq.heappush(self.active_ranks, rank)
            self.occurrences[rank].append(positions[start:end])

    def merge_lowest_rank(self) -> None:
        rank = heapq.heappop(self.active_ranks)
        left, right, merged = self.table.rules[rank].tolist()
        candidates = arrays.distinct(np.concatenate(self.occurrences.pop(rank)))
        # An entry is stale if an earlier merge consumed either of its symbols.
        positions = candidates[
            (self.symbols[candidates] == left)
            & (self.symbols[self.following[candidates]] == right)
        ]
        if not len(positions):
            return
        if left == right:
            positions = self._without_overlaps(positions)
        right_positions = self.following[positions]
        self.symbols[positions], self.symbols[right_positions] = merged, _REMOVED
        self.following[positions] = self.following[right_positions]
        self.preceding[self.following[positions]] = positions
        self._add(np.concatenate([self.preceding[positions], positions]))

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Keep every other pair in a run of identical symbols, starting from the left."""
        indices = np.arange(len(positions))
        is_run_start = np.append(True, self.following[positions[:-1]] != positions[1:])
        return positions[
            (indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0
        ]
