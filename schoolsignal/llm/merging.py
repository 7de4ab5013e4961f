"""Vectorized byte-pair encoding (BPE) merges, applied in rounds over a flat array of symbols."""

from __future__ import annotations

import heapq
from collections.abc import Iterable

import numpy as np
import pandas as pd

from schoolsignal.llm.arrays import RaggedArray, group_offsets

NO_MERGE = np.iinfo(np.int32).max
# Each round scans the whole word, so a word of n symbols could cost O(n^2). The few words still
# merging after this many rounds fall back to a heap-based algorithm that gives the same result.
ROUNDS_BEFORE_HEAP = 48


class MergeTable:
    """BPE rules mapping symbol pairs to a merged symbol and a rank. Lower ranks merge first."""

    def __init__(self, merges: Iterable[tuple[int, int, int, int]]) -> None:
        """Index ``(left, right, merged, rank)`` rows, keeping the last row for duplicate pairs."""
        rules = {(left, right): (left, right, *rest) for left, right, *rest in merges}
        left, right, merged, rank = (
            np.array(list(rules.values()), np.int64).reshape(-1, 4).T
        )
        self._pairs = pd.Index(left << 32 | right)
        # Unknown pairs resolve to index -1, which selects this trailing sentinel.
        self._merged = np.append(merged, -1).astype(np.int32)
        self._rank = np.append(rank, NO_MERGE).astype(np.int32)
        creation_rank = np.full(np.max([left, right, merged], initial=0) + 1, -1)
        np.maximum.at(creation_rank, merged, rank)
        # If no merge enables one of equal or lower rank, a pair can merge everywhere in one round.
        self._in_order = bool(
            np.all(np.maximum(creation_rank[left], creation_rank[right]) < rank)
        )

    def merge(self, words: RaggedArray) -> RaggedArray:
        """Apply all merges to each word, with the same result as applying them sequentially."""
        symbols = words.values.astype(np.int32)
        word_ids = words.owners().astype(np.int32)
        pairs = self._pairs_at(symbols, word_ids, np.arange(len(symbols)))
        finished = [(symbols[:0], word_ids[:0])]
        for _ in range(ROUNDS_BEFORE_HEAP):
            if not len(symbols):
                break
            offsets = group_offsets(word_ids)
            ranks = self._rank[pairs]
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, offsets[:-1]), np.diff(offsets)
            )
            is_active = min_ranks != NO_MERGE
            finished.append((symbols[~is_active], word_ids[~is_active]))

            merge_positions = self._leftmost(
                np.flatnonzero((ranks == min_ranks) & is_active), word_ids
            )
            symbols[merge_positions] = self._merged[pairs[merge_positions]]
            is_active[merge_positions + 1] = False
            is_stale = np.zeros(len(symbols), bool)
            is_stale[merge_positions] = True
            active = np.flatnonzero(is_active)
            symbols = symbols[active]
            word_ids = word_ids[active]
            pairs = pairs[active]
            is_stale = is_stale[active]

            is_stale[:-1] |= is_stale[1:]
            stale_positions = np.flatnonzero(is_stale)
            pairs[stale_positions] = self._pairs_at(symbols, word_ids, stale_positions)

        unfinished_words = RaggedArray(symbols, group_offsets(word_ids))
        for word, word_id in zip(
            unfinished_words, word_ids[unfinished_words.offsets[:-1]]
        ):
            merged_word = self._merge_by_heap(word)
            finished.append((merged_word, np.full(len(merged_word), word_id)))
        symbols, word_ids = (np.concatenate(part) for part in zip(*finished))
        lengths = np.bincount(word_ids, minlength=len(words))
        return RaggedArray.of_lengths(
            symbols[np.argsort(word_ids, kind="stable")], lengths
        )

    def _pairs_at(
        self, symbols: np.ndarray, word_ids: np.ndarray, places: np.ndarray
    ) -> np.ndarray:
        """Return the rule index of the within-word pair starting at each position, or -1."""
        next_positions = np.minimum(places + 1, len(symbols) - 1)
        rule_indices = self._pairs.get_indexer(
            symbols[places].astype(np.int64) << 32 | symbols[next_positions]
        )
        rule_indices[
            (word_ids[places] != word_ids[next_positions]) | (places == next_positions)
        ] = -1
        return rule_indices

    def _leftmost(self, places: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Select which of each word's lowest-rank positions to merge in this round."""
        if not self._in_order:
            return places[group_offsets(word_ids[places])[:-1]]
        # Pairs overlap in a run like "aaaaa", so merge every other pair, starting from the left.
        indices = np.arange(len(places))
        run_offsets = group_offsets(places - indices)
        return places[
            (indices - np.repeat(run_offsets[:-1], np.diff(run_offsets))) % 2 == 0
        ]

    def _merge_by_heap(self, word: np.ndarray) -> np.ndarray:
        size, symbols = len(word), word.copy()
        positions = np.arange(size)
        prev_pos, next_pos = positions - 1, positions + 1
        pairs = self._pairs_at(symbols, np.zeros(size, bool), positions)
        heap = (self._rank[pairs].astype(np.int64) * size + positions)[
            pairs >= 0
        ].tolist()
        heapq.heapify(heap)
        while heap:
            rank, pos = divmod(heapq.heappop(heap), size)
            if self._rank[pairs[pos]] != rank:
                continue
            removed_pos = next_pos[pos]
            symbols[pos], symbols[removed_pos], pairs[removed_pos] = (
                self._merged[pairs[pos]],
                -1,
                -1,
            )
            next_pos[pos], pairs[pos] = next_pos[removed_pos], -1
            if next_pos[pos] < size:
                prev_pos[next_pos[pos]] = pos
            for left, right in ((int(prev_pos[pos]), pos), (pos, next_pos[pos])):
                if left >= 0 and right < size:
                    pair = int(symbols[left]) << 32 | int(symbols[right])
                    pairs[left] = (
                        self._pairs.get_loc(pair) if pair in self._pairs else -1
                    )
                    if pairs[left] >= 0:
                        heapq.heappush(heap, int(self._rank[pairs[left]]) * size + left)
        return symbols[symbols >= 0]
