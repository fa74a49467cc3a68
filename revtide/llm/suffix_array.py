"""A suffix array over the word ids of one shard, with vectorized search for many sequences at once."""

from collections.abc import Iterator
from itertools import count

import numpy as np

from revtide.llm.batches import run_start_mask

# Marks the end of a text and never matches, not even itself. Every sequence must end with it.
SENTINEL = 0


class SuffixArray:
    def __init__(self, words: np.ndarray):
        self.words = words
        self.order = _sort_suffixes(words)

    def search(
        self, queries: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Binary-search every suffix of ``queries``, extending the match by one word per step.

        For each length from 1, yields the length, the start positions of the suffixes that still match, and for each
        the range of ``order`` containing its occurrences. A suffix is last yielded with its longest match.
        """
        starts = np.flatnonzero(queries != SENTINEL)
        low = np.zeros_like(starts)
        high = np.full_like(starts, len(self.order))
        for depth in count():
            targets = queries[starts + depth]
            low = self._first_not_below(targets, depth, low, high)
            high = self._first_not_below(targets + 1, depth, low, high)
            is_match = (low < high) & (targets != SENTINEL)
            if not is_match.any():
                return
            starts = starts[is_match]
            low = low[is_match]
            high = high[is_match]
            yield depth + 1, starts, low, high

    def places(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Return the suffix positions in the given ranges of ``order``, concatenated."""
        sizes = high - low
        return self.order[
            np.repeat(high - np.cumsum(sizes), sizes) + np.arange(sizes.sum())
        ]

    def _first_not_below(
        self, targets: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            mid = (low[active] + high[active]) // 2
            is_below = self.words[self.order[mid] + depth] < targets[active]
            low[active[is_below]] = mid[is_below] + 1
            high[active[~is_below]] = mid[~is_below]
            active = active[low[active] < high[active]]
        return low


def _sort_suffixes(words: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling: each pass orders the still-tied suffixes by a prefix twice as long."""
    order = np.argsort(words, kind="stable")
    rank = np.empty_like(order)
    tied = np.arange(len(words))
    is_run_start = run_start_mask(words[order]) | (words[order] == SENTINEL)
    depth = 1
    while len(tied):
        rank[order[tied]] = np.maximum.accumulate(tied * is_run_start)
        tied = tied[~(is_run_start & np.append(is_run_start[1:], True))]
        suffixes = order[tied]
        keys = rank[suffixes] * len(words) + rank[suffixes + depth]
        key_order = np.argsort(keys)
        order[tied], is_run_start = suffixes[key_order], run_start_mask(keys[key_order])
        depth *= 2
    return order
