"""Bin packing by bin completion (Korf, "A New Algorithm for Optimal Bin Packing", 2002).

Items of equal size are interchangeable, so bins are lists of sizes. Sets of sizes are stored as integer bitmasks.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from math import ceil

import numpy as np


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Put each item, largest first, into the fullest bin that has room for it."""
    bins: list[list[int]] = []
    bins_by_free_space: defaultdict[int, list[list[int]]] = defaultdict(list)
    free_space_mask = 0
    for size in sorted(sizes, reverse=True):
        if feasible_mask := free_space_mask >> size:
            free_space = size + _lowest_set_bit(feasible_mask)
            best_bin = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space, best_bin = capacity, []
            bins.append(best_bin)
        best_bin.append(size)
        bins_by_free_space[free_space - size].append(best_bin)
        free_space_mask |= 1 << (free_space - size)
    return bins


def complete_bins(
    sizes: Sequence[int], capacity: int, max_steps: int
) -> list[list[int]]:
    """Pack items of size 1 to ``capacity`` into the fewest bins found within ``max_steps`` search steps.

    The result is optimal if the search finishes before the limit, and is never worse than best-fit decreasing.
    """
    return _BranchAndBoundSearch(sizes, capacity, max_steps).run()


def _lowest_set_bit(mask: int) -> int:
    return (mask & -mask).bit_length() - 1


class _BranchAndBoundSearch:
    """Depth-first branch and bound, where each level completes the bin containing the largest remaining item.

    The generators backtrack in place: they remove items from ``_stock`` before yielding and restore them on resume.
    """

    def __init__(self, sizes: Sequence[int], capacity: int, max_steps: int) -> None:
        self._capacity = capacity
        self._total = sum(sizes)
        self._steps_left = max_steps
        self._incumbent = best_fit_decreasing(sizes, capacity)
        self._filled: list[list[int]] = []
        self._waste = 0
        self._stock = [0] * (capacity + 1)
        self._in_stock = 0
        # Per size below half capacity: total space in gaps of that size left by large items, minus items of that size.
        self._unmatched_room = np.zeros(capacity // 2 + 1, np.int64)
        for size, count in Counter(sizes).items():
            self._restock(size, count)

    def run(self) -> list[list[int]]:
        """Run the search and return the best packing found."""
        waste_lower_bound = self._unavoidable_waste()
        stack = [self._fillings()]
        while (
            stack
            and self._steps_left > 0
            and waste_lower_bound <= self._waste + self._affordable_waste()
        ):
            if not next(stack[-1], False):
                stack.pop()
            elif self._in_stock:
                stack.append(self._fillings())
            else:
                self._incumbent = list(self._filled)
        return self._incumbent

    def _fillings(self) -> Iterator[bool]:
        """Try each undominated completion of the largest item's bin within the waste bound, fullest first."""
        largest = self._in_stock.bit_length() - 1
        free_space = self._capacity - largest
        self._restock(largest, -1)
        for slack in range(min(free_space, self._affordable_waste()) + 1):
            for completion in self._subsets(free_space - slack, largest):
                if not self._is_dominated(completion, slack):
                    self._filled.append([largest, *completion])
                    self._waste += slack
                    if self._unavoidable_waste() <= self._affordable_waste():
                        yield True
                    self._waste -= slack
                    self._filled.pop()
        self._restock(largest, 1)

    def _subsets(self, total: int, max_size: int) -> Iterator[list[int]]:
        """Yield the subsets of remaining items that sum to ``total``, fewest items first."""
        self._steps_left -= 1
        for count in range(ceil(total / max_size), total // self._smallest() + 1):
            if self._steps_left > 0:
                yield from self._subsets_of(count, total, max_size)

    def _subsets_of(self, count: int, total: int, max_size: int) -> Iterator[list[int]]:
        """Yield the subsets of ``count`` items that sum to ``total``.

        Subsets of similarly sized items come first, which saves small items for filling gaps in later bins.
        """
        self._steps_left -= 1
        if count == 0:
            yield from [[]] * (total == 0)
            return
        low = max(ceil(total / count), 1)
        high = max(min(max_size, total - (count - 1) * self._smallest()), 0)
        candidate_mask = (self._in_stock & ((2 << high) - 1)) >> low << low
        while candidate_mask and self._steps_left > 0:
            size = _lowest_set_bit(candidate_mask)
            candidate_mask ^= 1 << size
            for copies in range(
                max(total - count * (size - 1), 1),
                min(self._stock[size], total // size) + 1,
            ):
                self._restock(size, -copies)
                for smaller_items in self._subsets_of(
                    count - copies, total - size * copies, size - 1
                ):
                    yield [size] * copies + smaller_items
                self._restock(size, copies)

    def _smallest(self) -> int:
        return _lowest_set_bit(self._in_stock | 2 << self._capacity)

    def _is_dominated(self, completion: list[int], slack: int) -> bool:
        """Check whether a remaining item could be added, or replace a smaller item or several no larger in total."""
        subset_sums, multi_item_sums = 1, 0
        for size in completion:
            multi_item_sums |= (subset_sums - 1) << size
            subset_sums |= subset_sums << size
        sums_within_slack = subset_sums << 1 if slack else 0
        covered_slack = 1
        while covered_slack < slack:
            sums_within_slack |= sums_within_slack << min(
                covered_slack, slack - covered_slack
            )
            covered_slack *= 2
        return bool((multi_item_sums | sums_within_slack) & self._in_stock)

    def _affordable_waste(self) -> int:
        """Return how much more space a packing can waste and still improve on the incumbent."""
        return (len(self._incumbent) - 1) * self._capacity - self._total - self._waste

    def _unavoidable_waste(self) -> int:
        """Return a lower bound on waste beside large items, assuming the items that fit can be split fractionally."""
        return int(self._unmatched_room.cumsum().max())

    def _restock(self, size: int, delta: int) -> None:
        previous_count = self._stock[size]
        self._stock[size] = previous_count + delta
        if previous_count == 0 or previous_count == -delta:
            self._in_stock ^= 1 << size
        free_space = self._capacity - size
        if size < free_space:
            self._unmatched_room[size] -= size * delta
        elif free_space < size:
            self._unmatched_room[free_space] += free_space * delta
