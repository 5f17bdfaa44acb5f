"""Best-fit decreasing bin packing over a histogram of item lengths.

Items are processed longest first, and each is assigned to the open bin with the smallest remaining
capacity that fits it. A segment tree over the remaining capacities finds that bin in logarithmic
time (Ding et al., "Fewer truncations improve language modeling", 2024).

Items of equal length are interchangeable, as are bins with equal remaining capacity. Placing them
in batches gives the same packing as placing them individually, but runtime and plan size depend
only on the capacity C: each length adds at most two bin ranges, and a bin holds fewer than sqrt(2C)
distinct lengths, so there are at most 2C * sqrt(2C) placements.
"""

from collections import defaultdict
from collections.abc import Mapping
from typing import NamedTuple


class Placement(NamedTuple):
    """An assignment of equal-length items ``[first_item, stop_item)`` to consecutive bins.

    Starting at ``first_bin``, each bin receives ``per_bin`` items at offset ``used``.
    """

    length: int
    first_item: int
    stop_item: int
    first_bin: int
    per_bin: int
    used: int


class OpenBins:
    """Ranges of open bins, indexed by remaining capacity per bin."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._by_room: dict[int, list[range]] = defaultdict(list)

    def add(self, free_space: int, bins: range) -> None:
        if free_space and bins:
            self._by_room[free_space].append(bins)
            self._update(free_space)

    def take_tightest(self, length: int) -> tuple[int, range] | None:
        """Pop the best-fit ``(free_space, bins)`` for ``length``, or return None if no bin fits."""
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < length)
        free_space = node - self._leaves
        bins = self._by_room[free_space].pop()
        self._update(free_space)
        return free_space, bins

    def _update(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._most_room[node] = free_space if self._by_room[free_space] else 0
        while node := node // 2:
            self._most_room[node] = max(
                self._most_room[2 * node], self._most_room[2 * node + 1]
            )


def best_fit_decreasing(counts: Mapping[int, int], capacity: int) -> list[Placement]:
    """Pack ``counts[length]`` items of each length into bins. Item and bin indices start at 0."""
    open_bins = OpenBins(capacity)
    num_bins = 0
    placements = []
    for length, count in sorted(counts.items(), reverse=True):
        num_placed = 0
        while remaining := count - num_placed:
            best_fit = open_bins.take_tightest(length)
            free_space, bins = best_fit or (
                capacity,
                range(num_bins, num_bins + remaining),
            )
            # A bin remains the best fit after receiving an item, so add as many items as fit.
            per_bin = min(free_space // length, remaining)
            filled_bins = bins[: remaining // per_bin]
            stop_item = num_placed + per_bin * len(filled_bins)
            placements.append(
                Placement(
                    length,
                    num_placed,
                    stop_item,
                    filled_bins.start,
                    per_bin,
                    capacity - free_space,
                )
            )
            open_bins.add(free_space - per_bin * length, filled_bins)
            if best_fit:
                open_bins.add(free_space, bins[len(filled_bins) :])
            num_bins = max(num_bins, filled_bins.stop)
            num_placed = stop_item
    return placements
