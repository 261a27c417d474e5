"""Bin packing within a single task: best-fit decreasing followed by swap-based local search.

Items are indices into a list of ``sizes``, and a bin is a list of items.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left, insort
from collections.abc import Sequence
from itertools import chain, combinations

Bin = list[int]


def best_fit(sizes: Sequence[int], capacity: int) -> list[Bin]:
    """Assign each item, largest first, to the fullest bin with enough remaining capacity."""
    bins: list[Bin] = []
    open_bins: list[tuple[int, int]] = []
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        index = bisect_left(open_bins, (sizes[item],))
        if index == len(open_bins):
            free_space, bin_id = capacity, len(bins)
            bins.append([])
        else:
            free_space, bin_id = open_bins.pop(index)
        bins[bin_id].append(item)
        if free_space > sizes[item]:
            insort(open_bins, (free_space - sizes[item], bin_id))
    return bins


def improve(bins: list[Bin], sizes: Sequence[int], capacity: int) -> None:
    """Exchange items between underfull bins, in place, until no improving exchange remains.

    A bin receives one item from a less loaded bin in exchange for zero (a move), one or two smaller
    items. Every exchange increases the sum of squared loads, which guarantees termination and
    consolidates free space so that bins can be emptied.
    """
    while _run_exchange_pass(bins, sizes, capacity):
        pass


def _run_exchange_pass(bins: list[Bin], sizes: Sequence[int], capacity: int) -> bool:
    """Fill underfull bins, fullest first, from less loaded ones; return whether any changed."""
    loads = [sum(sizes[item] for item in items) for items in bins]
    heap = sorted(
        (-load, bin_id) for bin_id, load in enumerate(loads) if 0 < load < capacity
    )
    item_to_bin = {item: bin_id for _, bin_id in heap for item in bins[bin_id]}
    candidates = sorted((sizes[item], item) for item in item_to_bin)
    improved = False
    while heap:
        priority, dst = heapq.heappop(heap)
        if -priority != loads[dst]:
            heapq.heappush(heap, (-loads[dst], dst))
            continue
        for item in bins[dst]:
            del candidates[bisect_left(candidates, (sizes[item], item))]
        while exchange := _find_best_exchange(
            bins[dst], capacity - loads[dst], candidates, sizes
        ):
            gain, index, outgoing = exchange
            _, incoming = candidates.pop(index)
            src = item_to_bin[incoming]
            bins[src].remove(incoming)
            bins[dst].append(incoming)
            for item in outgoing:
                bins[dst].remove(item)
                bins[src].append(item)
                item_to_bin[item] = src
                insort(candidates, (sizes[item], item))
            loads[dst] += gain
            loads[src] -= gain
            improved = True
    return improved


def _find_best_exchange(
    items: Bin, free_space: int, candidates: list[tuple[int, int]], sizes: Sequence[int]
) -> tuple[int, int, tuple[int, ...]] | None:
    """Return (gain, candidate index, outgoing items) for the best exchange that fits, or None."""
    if free_space == 0:
        return None
    # The first and last item of each size are enough to form every pairwise sum.
    first, last = (
        {sizes[item]: item for item in order} for order in (reversed(items), items)
    )
    representatives = sorted({*first.values(), *last.values()})
    best, best_gain = None, 0
    for outgoing in chain(
        [()], combinations(representatives, 1), combinations(representatives, 2)
    ):
        freed = sum(sizes[item] for item in outgoing)
        index = bisect_left(candidates, (freed + free_space + 1,)) - 1
        if index >= 0 and (gain := candidates[index][0] - freed) > best_gain:
            best, best_gain = (gain, index, outgoing), gain
            if gain == free_space:
                break
    return best
