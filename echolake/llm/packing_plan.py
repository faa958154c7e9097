"""Bin packing on a length histogram: Martello and Toth's reduction, then best-fit decreasing.

Items of equal length are interchangeable, so both steps process identical bins in bulk. Running
time and plan size depend on the capacity rather than on the number of items.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np


class BinPattern(NamedTuple):
    """A group of ``bins`` identical bins, whose ``contents`` are ``(length, item count)`` pairs."""

    contents: tuple[tuple[int, int], ...]
    bins: int


def plan_bins(histogram: Mapping[int, int], capacity: int) -> list[BinPattern]:
    """Build a packing plan from the item count for each length from 1 to ``capacity``."""
    fixed_patterns, remainder = pack_dominant_sets(histogram, capacity)
    return fixed_patterns + best_fit(remainder, capacity)


def pack_dominant_sets(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[BinPattern], dict[int, int]]:
    """Return bins of up to three items that belong to an optimal packing, and the remaining items.

    Set A dominates set B if B can be partitioned into subsets that each fit in the space of a
    separate item of A. A set that dominates all feasible sets containing one of its items can be
    fixed as a bin. Removing items only eliminates alternatives, so the set is reused until its
    items run out, and the search repeats until no dominant set is found.
    """
    counts = np.zeros(capacity + 1, np.int64)
    counts[list(histogram)] = list(histogram.values())
    patterns: list[BinPattern] = []
    while True:
        prev_n_patterns = len(patterns)
        for length in np.flatnonzero(counts)[::-1].tolist():
            while counts[length] and (
                items := _find_dominant_set(length, counts, capacity)
            ):
                required = Counter(items)
                n_bins = min(
                    int(counts[item]) // per_bin for item, per_bin in required.items()
                )
                np.subtract.at(counts, items, n_bins)
                patterns.append(BinPattern(tuple(required.items()), n_bins))
        if len(patterns) == prev_n_patterns:
            return patterns, {
                length: int(counts[length])
                for length in np.flatnonzero(counts).tolist()
            }


def best_fit(histogram: Mapping[int, int], capacity: int) -> list[BinPattern]:
    """Assign each item, longest first, to the fullest bin it fits in (best-fit decreasing)."""
    # Groups of identical bins, sorted by free space. Start with enough empty bins for any outcome.
    groups = [(capacity, BinPattern((), sum(histogram.values()) + 1))]
    for length, n_items in sorted(histogram.items(), reverse=True):
        while n_items:
            free_space, (contents, n_bins) = groups.pop(bisect_left(groups, (length,)))
            # The best-fit bin remains the best fit until no more items of this length fit in it.
            per_bin = min(free_space // length, n_items)
            n_filled = min(n_bins, n_items // per_bin)
            insort(
                groups,
                (
                    free_space - per_bin * length,
                    BinPattern((*contents, (length, per_bin)), n_filled),
                ),
            )
            if n_filled < n_bins:
                insort(groups, (free_space, BinPattern(contents, n_bins - n_filled)))
            n_items -= per_bin * n_filled
    return [pattern for _, pattern in groups if pattern.contents]


def _find_dominant_set(length: int, counts: np.ndarray, capacity: int) -> list[int]:
    """Return the lengths in a dominant set containing this item, or ``[]`` if none is detected."""
    free_space = capacity - length
    other_counts = counts[: free_space + 1] - (np.arange(free_space + 1) == length)
    # The checks below need at most three items of each length.
    candidates = np.repeat(np.arange(free_space + 1), np.minimum(other_counts, 3))
    if len(candidates) == 0:
        return [length]
    largest = int(candidates[-1])
    if (
        largest == free_space
        or len(candidates) == 1
        or candidates[:2].sum() > free_space
    ):
        return [length, largest]
    if len(candidates) > 2 and candidates[:3].sum() <= free_space:
        return []

    # At most two more items fit. Pair each candidate with the largest earlier one that still fits.
    n_fitting = np.searchsorted(candidates, free_space - candidates, "right")
    pair_indices = np.minimum(n_fitting, np.arange(len(candidates))) - 1
    pair_sums = np.where(pair_indices >= 0, candidates + candidates[pair_indices], 0)
    if pair_sums.max() <= largest:
        return [length, largest]
    # The largest candidate's pair dominates, unless two items between its members fit together.
    between = candidates[pair_indices[-1] + 1 : -1]
    if pair_indices[-1] >= 0 and (len(between) < 2 or between[:2].sum() > free_space):
        return [length, largest, int(candidates[pair_indices[-1]])]
    return []
