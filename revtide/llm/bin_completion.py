"""Bin packing by bin completion (Korf, "An improved algorithm for optimal bin packing", 2003).

Best fit decreasing provides the initial solution. A branch-and-bound search for one with fewer bins then takes the
largest remaining item and branches on the undominated completions of its bin, least waste first. A branch is pruned
as soon as its wasted capacity exceeds what a better solution allows.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Sequence

Bins = list[list[int]]


def pack_bins(sizes: Sequence[int], capacity: int, max_steps: int) -> Bins:
    """Pack sizes into the fewest bins found within ``max_steps`` completions. Optimal if the search ends earlier."""
    best = best_fit_decreasing(sizes, capacity)
    min_bins = lower_bound(sizes, capacity)
    step_budget = iter(range(max_steps))
    while len(best) > min_bins and (
        improved := _complete_bins(sorted(sizes), capacity, len(best) - 1, step_budget)
    ):
        best = improved
    return best


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> Bins:
    """Place each item, largest first, into the fullest bin that can hold it."""
    bins, residuals = [], []
    for size in sorted(sizes, reverse=True):
        position = bisect_left(residuals, (size,))
        if position == len(residuals):
            residuals.append((capacity, len(bins)))
            bins.append([])
        residual, bin_index = residuals.pop(position)
        bins[bin_index].append(size)
        insort(residuals, (residual - size, bin_index))
    return bins


def lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the bin count, from the total size plus the unavoidable waste next to large items."""
    items = sorted(sizes)
    waste = carry = n_consumed = 0
    for large_item in reversed(items[bisect_right(items, capacity // 2) :]):
        residual = capacity - large_item
        n_fitting = bisect_right(items, residual)
        carry += sum(items[n_consumed:n_fitting])
        waste = waste + max(residual - carry, 0)
        carry = max(carry - residual, 0)
        n_consumed = n_fitting
    return -(-(sum(items) + waste) // capacity)


def _complete_bins(
    items: list[int], capacity: int, max_bins: int, step_budget: Iterator[int]
) -> Bins | None:
    """Search depth-first for a packing of the sorted items into at most ``max_bins`` bins."""
    slack = max_bins * capacity - sum(items)
    bins, branches = [], []
    while items:
        branches.append(
            _iter_bin_completions(items[-1], items[:-1], capacity, slack, step_budget)
        )
        while (completion := next(branches[-1], None)) is None:
            branches.pop()
            if not bins:
                return None
            slack += capacity - sum(bins[-1])
            for item in bins.pop():
                insort(items, item)
        bins.append(completion)
        slack -= capacity - sum(completion)
        for item in completion:
            del items[bisect_left(items, item)]
    return bins


def _iter_bin_completions(
    largest: int,
    candidates: list[int],
    capacity: int,
    slack: int,
    step_budget: Iterator[int],
) -> Iterator[list[int]]:
    """Yield the undominated bins that contain ``largest`` and waste at most ``slack``, fullest first."""
    residual = capacity - largest
    candidates = candidates[: bisect_right(candidates, residual)]
    if candidates and candidates[-1] == residual:
        candidates = [residual]
    target_sums = range(residual, max(residual - slack, 0) - 1, -1)
    for subset, _ in zip(_iter_subsets_by_sum(candidates, target_sums), step_budget):
        if not _is_dominated(subset, candidates, residual - sum(subset)):
            yield [largest, *subset]


def _iter_subsets_by_sum(
    items: list[int], target_sums: range
) -> Iterator[tuple[int, ...]]:
    """Yield the distinct subsets of sorted items that add up to each descending target sum, larger items first."""
    # Bit s of reachable_sums[n] is set if some subset of the first n items adds up to s.
    reachable_sums = [1]
    range_mask = (2 << target_sums.start) - 1
    for item in items:
        next_sums = (reachable_sums[-1] | reachable_sums[-1] << item) & range_mask
        reachable_sums.append(
            reachable_sums[-1] if next_sums == reachable_sums[-1] else next_sums
        )
    for target in target_sums:
        stack = [(target, len(items), ())]
        while stack:
            remaining, end, subset = stack.pop()
            end = bisect_right(items, remaining, hi=end)
            if not remaining:
                yield subset
            elif reachable_sums[end] >> remaining & 1:
                item = items[end - 1]
                stack.append((remaining, bisect_left(items, item), subset))
                stack.append((remaining - item, end - 1, (*subset, item)))


def _is_dominated(subset: tuple[int, ...], items: list[int], waste: int) -> bool:
    """Check whether an unused item could be added, or replace several items or a smaller one without adding waste."""
    subset_sums, multi_item_sums = 1, 0
    for item in subset:
        multi_item_sums |= (subset_sums - 1) << item
        subset_sums |= subset_sums << item
    dominating_sizes = multi_item_sums
    for gain in range(1, waste + 1):
        dominating_sizes |= subset_sums << gain
    used_counts = Counter(subset)
    return any(
        bisect_right(items, item) - bisect_left(items, item) > used_counts[item]
        for item in set(items)
        if dominating_sizes >> item & 1
    )
