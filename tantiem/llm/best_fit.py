"""Best-fit decreasing bin packing of pieces into windows, computed from a length histogram.

Pieces of equal length are interchangeable, as are windows with equal free space. Both are
therefore processed in runs, so the cost depends on the window size rather than the corpus size.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple


class Placement(NamedTuple):
    """Assignment of a run of equal-length pieces to consecutive windows.

    Covers ``pieces`` pieces starting at ``first_rank``. Each window, starting at ``first_window``,
    holds ``per_window`` of them, packed contiguously from ``first_offset``.
    """

    length: int
    first_rank: int
    pieces: int
    first_window: int
    per_window: int
    first_offset: int


def best_fit_decreasing(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[Placement]:
    """Assign each piece, longest first, to the window with the least free space that fits it.

    A window that just received a piece remains the best fit while another one fits, so it is
    filled in a single step. Each length adds at most two runs of windows, and filling a run uses
    more than half of its free space. There are therefore at most
    ``2 * capacity * (log2(capacity) + 2)`` placements, regardless of the number of pieces.
    """
    windows = _WindowSegmentTree(capacity)
    num_windows = 0
    for length in sorted(length_counts, reverse=True):
        rank = 0
        while remaining := length_counts[length] - rank:
            free_space = windows.tightest(length)
            if free_space is None:
                free_space = capacity
                first_window = num_windows
                run_length = -(-remaining // (capacity // length))
                num_windows += run_length
            else:
                first_window, run_length = windows.take(free_space)
            per_window = min(free_space // length, remaining)
            num_used = min(run_length, remaining // per_window)
            yield Placement(
                length,
                rank,
                num_used * per_window,
                first_window,
                per_window,
                capacity - free_space,
            )
            windows.add(free_space - per_window * length, first_window, num_used)
            windows.add(free_space, first_window + num_used, run_length - num_used)
            rank += num_used * per_window


class _WindowSegmentTree:
    """Max segment tree that indexes runs of consecutive windows by their free space.

    A leaf stores its index if any window has that much free space, otherwise 0. An internal node
    stores the maximum of its children.
    """

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._greatest = [0] * (2 * self._leaves)
        self._runs: dict[int, list[tuple[int, int]]] = defaultdict(list)

    def tightest(self, length: int) -> int | None:
        """Return the smallest free space of any open window that fits ``length``, or None."""
        if self._greatest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._greatest[2 * node] < length)
        return node - self._leaves

    def add(self, free_space: int, first_window: int, run_length: int) -> None:
        if free_space and run_length:
            self._runs[free_space].append((first_window, run_length))
            self._update(free_space)

    def take(self, free_space: int) -> tuple[int, int]:
        run = self._runs[free_space].pop()
        self._update(free_space)
        return run

    def _update(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._greatest[node] = free_space if self._runs[free_space] else 0
        while node := node // 2:
            self._greatest[node] = max(
                self._greatest[2 * node], self._greatest[2 * node + 1]
            )
