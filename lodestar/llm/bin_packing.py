"""Pack indivisible items into as few bins of one capacity as best-fit-decreasing finds."""

from __future__ import annotations

import random
from collections.abc import Sequence


class FreeSpace:
    """Bins ordered by the room left in them: a search tree kept balanced by random priorities."""

    def __init__(self) -> None:
        self._root: list | None = None  # a node is [key, priority, smaller, larger]
        self._random = random.Random(5)

    def _split(self, node, key):
        """The keys below ``key`` and the others."""
        if node is None:
            return None, None
        if node[0] < key:
            node[3], rest = self._split(node[3], key)
            return node, rest
        rest, node[2] = self._split(node[2], key)
        return rest, node

    def _join(self, low, high):
        if low is None or high is None:
            return low or high
        if low[1] > high[1]:
            low[3] = self._join(low[3], high)
            return low
        high[2] = self._join(low, high[2])
        return high

    def add(self, room: int, bin_number: int) -> None:
        low, high = self._split(self._root, (room, bin_number))
        self._root = self._join(self._join(low, [(room, bin_number), self._random.random(), None, None]), high)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the room and number of the fullest bin that still has room for ``size``."""
        low, high = self._split(self._root, (size, -1))
        if high is None:
            self._root = low
            return None
        node, above = high, None
        while node[2] is not None:
            node, above = node[2], node
        if above is None:
            high = node[3]
        else:
            above[2] = node[3]
        self._root = self._join(low, high)
        return node[0]


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> tuple[list[int], int]:
    """A bin number for each item, and the number of bins; an item above capacity has its own bin.

    Larger items come first, equal ones in the order given, and each enters the fullest bin that has
    room for it.
    """
    free, bins, n_bins = FreeSpace(), [0] * len(sizes), 0
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        room, number = free.take_tightest(sizes[item]) or (max(capacity, sizes[item]), n_bins)
        n_bins = max(n_bins, number + 1)
        bins[item] = number
        free.add(room - sizes[item], number)
    return bins, n_bins


def spread_evenly(sizes: Sequence[int], n_bins: int) -> list[int]:
    """Bins for exactly ``n_bins`` bins as even as best-fit-decreasing makes them.

    Uses the smallest capacity (to a thousandth of a bin) that needs no more than ``n_bins`` bins.
    Items larger than an equal share of what is left get a bin of their own first.
    """
    out, order = [0] * len(sizes), sorted(range(len(sizes)), key=lambda i: -sizes[i])
    total, alone = sum(sizes), 0
    while alone < min(n_bins - 1, len(order)) and sizes[order[alone]] * (n_bins - alone) > total:
        out[order[alone]] = alone
        total -= sizes[order[alone]]
        alone += 1
    rest = order[alone:]
    if not rest:
        return out
    left, parts = n_bins - alone, [sizes[i] for i in rest]
    low = max(parts[0], -(-total // left))
    bins, needed = best_fit_decreasing(parts, low)
    if needed > left:
        high = low + parts[0]
        while (found := best_fit_decreasing(parts, high))[1] > left:
            high *= 2
        bins = found[0]
        while high - low > max(1, low // 1000):
            middle = (low + high) // 2
            tried, needed = best_fit_decreasing(parts, middle)
            if needed > left:
                low = middle
            else:
                high, bins = middle, tried
    for i, number in zip(rest, bins):
        out[i] = alone + number
    return out
