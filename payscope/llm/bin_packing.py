"""Best-fit decreasing bin packing, and lower bounds on the bin count for checking optimality."""

from collections import defaultdict

import numpy as np

_DUAL_FEASIBLE_PARAMS = range(1, 21)


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return the 0-based bin index of each item. Equal-length items are placed in input order."""
    assignments = np.empty(len(lengths), np.int64)
    n_bins = 0
    # Open bins keyed by free space, and a bitmask of the free-space values that have a bin.
    bins_by_space, space_mask = defaultdict(list), 0
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist(), strict=True):
        if fit_mask := space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_space[free_space].pop()
            if not bins_by_space[free_space]:
                space_mask ^= 1 << free_space
        else:
            bin_id = n_bins
            free_space = capacity
            n_bins = n_bins + 1
        assignments[item] = bin_id
        if free_space := free_space - length:
            bins_by_space[free_space].append(bin_id)
            space_mask |= 1 << free_space
    return assignments


def bin_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Compute a lower bound on the number of bins required (Fekete and Schepers 2001).

    A dual-feasible function transforms lengths so that items that fit in a bin still do, so the
    transformed total also gives a bound. This tries the identity and rounding to k-ths of a bin,
    each combined with every cutoff. A cutoff discards shorter items, and counts an item as a full
    bin if it leaves less than the cutoff free.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    size_maps = [sizes]
    for k in _DUAL_FEASIBLE_PARAMS:
        quotient, remainder = np.divmod(sizes * (k + 1), capacity)
        size_maps.append(np.where(remainder == 0, sizes * k, quotient * capacity))
    cutoffs = np.arange(1, (capacity + 1) // 2 + 1)
    n_large_items = len(lengths) - np.cumsum(counts)[capacity - cutoffs]
    bound = 0
    for size_map in size_maps:
        prefix_sums = np.cumsum(counts * size_map)
        medium_totals = prefix_sums[capacity - cutoffs] - prefix_sums[cutoffs - 1]
        bound = max(
            bound, int((n_large_items - (-medium_totals // size_map[capacity])).max())
        )
    return bound
