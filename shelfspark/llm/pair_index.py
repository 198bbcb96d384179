"""Vectorised BPE merging over many words, using an inverted index from symbol pairs to their positions."""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np

from shelfspark.llm.arrays import run_start_mask

# Sentinel that separates words and replaces a symbol that was merged into its left neighbour.
NO_SYMBOL = -1


@dataclass(frozen=True)
class MergeTable:
    """BPE merge rules, indexed by rank and by pair.

    Attributes:
        rules: the left, right and merged token for each rank.
        pairs, ranks: the packed pairs in ascending order, and the rank of each.
    """

    rules: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray

    @classmethod
    def of(cls, rules: np.ndarray) -> MergeTable:
        """Build a merge table from rules in rank order.

        Raises:
            ValueError: if a merge produces a token that an earlier merge uses. A single pass over the ranks
                would then differ from greedily merging the highest-priority pair in each word.
        """
        producer_ranks = np.full(rules.max() + 1, -1)
        np.maximum.at(producer_ranks, rules[:, 2], np.arange(len(rules)))
        if (producer_ranks[rules[:, :2]].max(axis=1) >= np.arange(len(rules))).any():
            raise ValueError("merges must come after those that make their parts")
        pairs = _pack_pairs(rules[:, 0], rules[:, 1])
        order = np.argsort(pairs)
        return cls(rules, pairs[order], order.astype(np.min_scalar_type(len(rules))))

    def apply(self, symbols: np.ndarray) -> None:
        """Apply the merges to ``symbols`` in place. Each word must have :data:`NO_SYMBOL` on both sides.

        A merged token takes the position of its first symbol.
        """
        _PairIndex(self, symbols).sweep()


class _PairIndex:
    """A doubly linked list of symbols, with an index from each merge rank to its pair's start positions.

    Only ranks that occur are visited. Stale entries are dropped lazily when their rank is processed.
    """

    _BLOCK = 500_000

    def __init__(self, merges: MergeTable, symbols: np.ndarray):
        self.merges, self.symbols = merges, symbols
        self.following = np.arange(1, len(symbols) + 1, dtype=np.int32)
        self.preceding = self.following - 2
        self.positions: dict[int, list[np.ndarray]] = {}
        self.active: list[int] = []
        for start in range(0, len(symbols) - 1, self._BLOCK):
            self._add(
                np.arange(
                    start, min(start + self._BLOCK, len(symbols) - 1), dtype=np.int32
                )
            )

    def sweep(self) -> None:
        symbols = self.symbols
        following = self.following
        preceding = self.preceding
        while self.active:
            rank = heapq.heappop(self.active)
            left_token, right_token, merged_token = self.merges.rules[rank].tolist()
            left_pos = np.concatenate(self.positions.pop(rank))
            left_pos = left_pos[
                (symbols[left_pos] == left_token)
                & (symbols[following[left_pos]] == right_token)
            ]
            if not len(left_pos):
                continue
            if left_token == right_token:
                left_pos = self._every_other(np.unique(left_pos))
            right_pos = following[left_pos]
            next_pos = following[right_pos]
            symbols[left_pos], symbols[right_pos] = merged_token, NO_SYMBOL
            following[left_pos], preceding[next_pos] = next_pos, left_pos
            self._add(np.concatenate([preceding[left_pos], left_pos]))

    def _add(self, left_pos: np.ndarray) -> None:
        pairs = _pack_pairs(
            self.symbols[left_pos], self.symbols[self.following[left_pos]]
        )
        pair_indices = self.merges.pairs.searchsorted(pairs)
        is_merge = self.merges.pairs.take(pair_indices, mode="clip") == pairs
        ranks = self.merges.ranks[pair_indices[is_merge]]
        order = ranks.argsort(kind="stable")
        ranks = ranks[order]
        left_pos = left_pos[is_merge][order]
        starts = np.flatnonzero(run_start_mask(ranks)).tolist()
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(ranks)]
        ):
            if rank not in self.positions:
                heapq.heappush(self.active, rank)
            self.positions.setdefault(rank, []).append(left_pos[start:end])

    def _every_other(self, left_pos: np.ndarray) -> np.ndarray:
        """Select non-overlapping pairs, left to right, within each run of a repeated symbol."""
        indices = np.arange(len(left_pos))
        is_run_start = np.append(True, self.following[left_pos[:-1]] != left_pos[1:])
        return left_pos[
            (indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0
        ]


def _pack_pairs(left_tokens: np.ndarray, right_tokens: np.ndarray) -> np.ndarray:
    return left_tokens.astype(np.int64) << 32 | right_tokens
