"""Bin packing on a histogram of lengths: Martello-Toth reduction, then best-fit decreasing.

Items of equal length are interchangeable, so both steps process identical bins in bulk.
Time and memory usage depend on the bin capacity rather than the number of items.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Mapping
from operator import itemgetter
from typing import NamedTuple


class Bins(NamedTuple):
    """A group of `count` identical bins, each containing items of the given `lengths`."""

    lengths: tuple[int, ...]
    count: int


def plan_bins(histogram: Mapping[int, int], capacity: int) -> list[Bins]:
    """Pack `histogram[length]` items of each length. Lengths must be between 1 and `capacity`."""
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    fixed_bins, remaining = reduce_by_dominance(histogram, capacity)
    return fixed_bins + best_fit_decreasing(remaining, capacity)


def reduce_by_dominance(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[Bins], Counter]:
    """Return bins of up to three items that belong to an optimal packing, and the remaining items.

    Packing pattern A dominates B if B's items can be grouped so that each group is no longer than
    a distinct item of A (Martello and Toth, 1990). A pattern that dominates all others containing
    a given item stays dominant as items are removed, so it is applied as many times as possible.
    """
    remaining, fixed_bins = +Counter(histogram), []
    while True:
        previous_count = len(fixed_bins)
        for length in sorted(remaining, reverse=True):
            while remaining[length] and (
                pattern := _find_dominant_filling(length, remaining, capacity)
            ):
                item_counts = Counter(pattern)
                num_bins = min(
                    remaining[item] // count for item, count in item_counts.items()
                )
                remaining -= {
                    item: count * num_bins for item, count in item_counts.items()
                }
                fixed_bins.append(Bins(pattern, num_bins))
        if len(fixed_bins) == previous_count:
            return fixed_bins, remaining


def _find_dominant_filling(
    length: int, remaining: Counter, capacity: int
) -> tuple[int, ...] | None:
    free_space = capacity - length
    candidates = sorted(
        item
        for item, count in remaining.items()
        if item <= free_space
        for _ in range(min(3, count - (item == length)))
    )
    if not candidates:
        return (length,)
    largest = candidates[-1]
    if largest == free_space:
        return length, largest
    if len(candidates) >= 3 and sum(candidates[:3]) <= free_space:
        return None
    # At most two more items fit. Pair each candidate with the largest preceding one that fits.
    pairs = [
        (item, candidates[num_fitting - 1])
        for index, item in enumerate(candidates)
        if (num_fitting := bisect_right(candidates, free_space - item, hi=index))
    ]
    larger_pairs = [pair for pair in pairs if sum(pair) > largest]
    if not larger_pairs:
        return length, largest
    if larger_pairs[-1][0] == largest and all(
        second <= larger_pairs[-1][1] for _, second in larger_pairs
    ):
        return length, *larger_pairs[-1]
    return None


def best_fit_decreasing(histogram: Mapping[int, int], capacity: int) -> list[Bins]:
    """Assign each item, longest first, to the fullest bin with enough free space.

    That bin remains the best fit for items of the same length, so it takes as many as will fit.
    """
    bins_by_space: list[tuple[int, Bins]] = []

    def add_bins(lengths: tuple[int, ...], count: int) -> None:
        if lengths and count:
            insort(
                bins_by_space,
                (capacity - sum(lengths), Bins(lengths, count)),
                key=itemgetter(0),
            )

    for length, num_items in sorted(histogram.items(), reverse=True):
        while num_items:
            index = bisect_left(bins_by_space, length, key=itemgetter(0))
            free_space, bins = (
                bins_by_space.pop(index)
                if index < len(bins_by_space)
                else (capacity, Bins((), num_items))
            )
            items_per_bin = min(num_items, free_space // length)
            num_bins = min(bins.count, num_items // items_per_bin)
            add_bins(bins.lengths + (length,) * items_per_bin, num_bins)
            add_bins(bins.lengths, bins.count - num_bins)
            num_items -= items_per_bin * num_bins
    return [bins for _, bins in bins_by_space]
