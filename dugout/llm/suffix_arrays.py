"""Build suffix arrays by grouping suffixes on their Lyndon prefixes, without recursion or renaming.

Implements Baier, "Linear-time Suffix Sorting" (2016). The algorithm must process groups
sequentially, so it is vectorized across many short texts, called *lanes*: each step processes one
group from every lane with a few array operations.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from dugout.llm.arrays import (
    counts_to_offsets,
    counts_to_run_ids,
    concat_ranges,
    find_runs,
    mark_run_starts,
)


class _LyndonStep(NamedTuple):
    """One finalized group per lane, holding suffixes with the same longest Lyndon prefix."""

    members: np.ndarray
    slots: np.ndarray
    # A member's prefix is followed by zero or more repeats, then by the smaller suffix ``tail``.
    # ``level`` is the first slot of the member's group plus the number of those repeats.
    level: np.ndarray
    tail: np.ndarray


def build_suffix_arrays(data: np.ndarray, lane_sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated suffix arrays of all lanes, as indices into ``data``."""
    # Prefix each lane with a sentinel smaller than any byte. It also terminates the previous lane.
    symbols = np.insert(data + np.uint16(1), counts_to_offsets(lane_sizes)[:-1], 0)
    ranks = np.zeros(len(symbols) + 1, np.int32)
    # Tails are in lower groups, so in ascending order each group can be sorted by its tails' ranks.
    for step in reversed(list(_lyndon_groups(symbols, lane_sizes + 1))):
        order = (step.level * np.int64(len(symbols)) + ranks[step.tail]).argsort()
        ranks[step.members[order]] = step.slots
    is_byte = symbols > 0
    positions = np.empty(len(symbols), np.int32)
    positions[ranks[:-1][is_byte]] = np.arange(len(data))
    return positions[is_byte]


def _lyndon_groups(
    symbols: np.ndarray, lane_sizes: np.ndarray
) -> Iterator[_LyndonStep]:
    """Yield the groups of all lanes in descending order.

    Unprocessed suffixes form a doubly linked list in text order. When the highest group is
    unlinked, the left neighbour of each run of its members is their previous smaller suffix. The
    run extends that suffix's prefix, which promotes it above the rest of its own group.
    """
    groups = _SuffixGroups(symbols, lane_sizes)
    left = np.arange(-1, len(symbols), dtype=np.int32)
    right = left + 2
    lane_offsets = counts_to_offsets(lane_sizes)
    min_slots = lane_offsets[:-1] + 1
    group_ends = lane_offsets[1:]
    while (is_active := group_ends > min_slots).any():
        min_slots = min_slots[is_active]
        group_ends = group_ends[is_active]
        group_starts, members = groups.ending_at(group_ends)
        is_run_start = np.ones(len(members), bool)
        is_run_start[1:] = left[members[1:]] != members[:-1]
        run_starts, run_lengths = find_runs(is_run_start)
        run_ends = run_starts + run_lengths - 1
        previous_smaller = left[members[run_starts]]
        tail = right[members[run_ends]]
        right[previous_smaller], left[tail] = tail, previous_smaller
        groups.lift(previous_smaller, run_lengths)

        sizes = group_ends - group_starts
        group_ends = group_starts
        level = (
            group_starts.repeat(sizes)
            + run_ends.repeat(run_lengths)
            - np.arange(len(members))
        )
        slots = concat_ranges(group_starts, sizes).astype(np.int32)
        yield _LyndonStep(
            members, slots, level.astype(np.int32), tail.repeat(run_lengths)
        )


class _SuffixGroups:
    """Groups of suffixes, each a range of suffix array slots identified by its first slot."""

    def __init__(self, symbols: np.ndarray, lane_sizes: np.ndarray):
        tables = np.zeros((5, len(symbols)), np.int32)
        (
            self._group_of,
            self._size,
            self._by_last_slot,
            self._list_start,
            self._list_size,
        ) = tables
        # Member lists are append-only: suffixes that have changed group are skipped on read.
        self._lists = np.zeros(2 * len(symbols), np.int32)
        self._n_listed = 0
        keys = counts_to_run_ids(lane_sizes) << 9 | symbols
        order = keys.argsort()
        run_starts, sizes = find_runs(mark_run_starts(keys[order]))
        self._open(run_starts, sizes, order, run_starts)

    def ending_at(self, end_slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the groups with the given exclusive end slots, and their members in text order."""
        groups = self._by_last_slot[end_slots - 1]
        sizes = self._list_size[groups]
        entries = self._lists[concat_ranges(self._list_start[groups], sizes)]
        return groups, np.sort(entries[self._group_of[entries] == groups.repeat(sizes)])

    def lift(self, suffixes: np.ndarray, run_lengths: np.ndarray) -> None:
        """Split suffixes into new groups at the end of their old ones, by ascending run length."""
        keys = self._group_of[suffixes].astype(np.int64) << 32 | run_lengths
        order = keys.argsort()
        keys = keys[order]
        run_starts, n_moved = find_runs(mark_run_starts(keys >> 32))
        old_groups = keys[run_starts] >> 32
        self._size[old_groups] = n_remaining = self._size[old_groups] - n_moved
        slots = old_groups + n_remaining
        is_nonempty = n_remaining > 0
        self._by_last_slot[slots[is_nonempty] - 1] = old_groups[is_nonempty]
        run_starts, sizes = find_runs(mark_run_starts(keys))
        self._open(
            concat_ranges(slots, n_moved)[run_starts],
            sizes,
            suffixes[order],
            run_starts,
        )

    def _open(
        self,
        groups: np.ndarray,
        sizes: np.ndarray,
        members: np.ndarray,
        offsets: np.ndarray,
    ) -> None:
        self._group_of[members] = groups.repeat(sizes)
        self._size[groups] = self._list_size[groups] = sizes
        self._by_last_slot[groups + sizes - 1] = groups
        self._list_start[groups] = self._n_listed + offsets
        self._lists[self._n_listed : self._n_listed + len(members)] = members
        self._n_listed += len(members)
