"""Non-recursive suffix array construction by Lyndon prefix grouping (Baier's GSACA, CPM 2016).

Phase 1 groups suffixes by first byte and processes the groups in descending order. Each member's
prefix is appended to that of its previous smaller suffix, which moves to a new group just above
its old one. In the end, each group holds the suffixes that share the same longest Lyndon prefix.
Phase 2 processes the groups in ascending order and sorts each by the suffix after that prefix,
which has already been ranked.

A text's groups must be processed sequentially, so the work is vectorized across independent
texts: every NumPy operation below handles the current group of each text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from exdate.llm.arrays import concat_ranges, run_lengths, run_starts
from exdate.session import register_module_by_value

register_module_by_value(__name__)


class _GroupBatch(NamedTuple):
    """Finalized groups, one per text, with members arranged in runs of consecutive prefixes."""

    starts: np.ndarray
    sizes: np.ndarray
    members: np.ndarray
    repeats: np.ndarray
    successors: np.ndarray


class _SuffixGroups:
    """An ordered partition of the suffixes. Each group is identified by its starting rank.

    Member lists are stored in an append-only pool with lazy deletion: a moved suffix stays in its
    old list. It will have been visited by the time that list is read, so it is skipped then.
    """

    def __init__(self, n_positions: int) -> None:
        self.of, self.size, self.ending_at, self._list, self._listed = np.zeros(
            (5, n_positions), np.int32
        )
        self._pool = np.zeros(2 * n_positions, np.int32)
        self._used = 0

    def create(
        self, members: np.ndarray, offsets: np.ndarray, starts: np.ndarray
    ) -> None:
        """Create groups at ranks ``starts`` from the runs of ``members`` at ``offsets``."""
        sizes = run_lengths(offsets, len(members))
        self.of[members] = starts.repeat(sizes)
        self.size[starts] = self._listed[starts] = sizes
        self.ending_at[starts + sizes] = starts
        self._list[starts] = self._used + offsets
        self._pool[self._used : self._used + len(members)] = members
        self._used += len(members)

    def listed(self, starts: np.ndarray) -> np.ndarray:
        """Return all current and former members of these groups, in text order per group."""
        return self._pool[
            concat_ranges(self._list[starts], self._listed[starts])
        ].astype(np.intp)

    def promote(self, suffixes: np.ndarray, repeats: np.ndarray) -> None:
        """Move suffixes to new groups above their old ones, ordered by appended prefix count."""
        keys = self.of[suffixes].astype(np.int64) << 32 | repeats
        order = keys.argsort(kind="stable")
        keys = keys[order]
        group_offsets = run_starts(keys >> 32)
        old_starts = keys[group_offsets] >> 32
        n_moved = run_lengths(group_offsets, len(keys))
        self.size[old_starts] = n_remaining = self.size[old_starts] - n_moved
        self.ending_at[(old_starts + n_remaining)[n_remaining > 0]] = old_starts[
            n_remaining > 0
        ]
        offsets = run_starts(keys)
        shifts = (old_starts + n_remaining - group_offsets).repeat(n_moved)
        self.create(suffixes[order], offsets, offsets + shifts[offsets])


def build_suffix_arrays(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build a separate suffix array for each text ``data[offsets[i]:offsets[i + 1]]``.

    The same slice of the result holds that text's sorted suffixes, as positions in ``data``.
    """
    text_ids = np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))
    # Reserve a position on each side of every text for a sentinel, the smallest suffix.
    positions = np.arange(1, len(data) + 1, dtype=np.int32) + text_ids
    group_batches = list(
        _iter_lyndon_groups(text_ids.astype(np.int64) << 8 | data, positions, offsets)
    )
    rank = np.zeros(len(data) + len(offsets), np.int32)
    while group_batches:
        starts, sizes, members, repeats, successors = group_batches.pop()
        # Fewer repeats of the prefix sort first, since the suffix after them is smaller than it.
        remaining = (repeats.cumsum() - 1).repeat(repeats) - np.arange(len(members))
        keys = (starts.repeat(sizes) + remaining) << 32 | rank[successors].repeat(
            repeats
        )
        rank[members[keys.argsort()]] = concat_ranges(starts, sizes) + 1
    order = np.empty(len(data), np.int32)
    order[rank[positions] - 1] = np.arange(len(data), dtype=np.int32)
    return order


def _iter_lyndon_groups(
    symbols: np.ndarray, positions: np.ndarray, offsets: np.ndarray
) -> Iterator[_GroupBatch]:
    n_positions = len(positions) + len(offsets)
    groups = _SuffixGroups(n_positions)
    symbols = np.sort(symbols << 32 | positions)
    group_starts = run_starts(symbols >> 32)
    groups.create(symbols & 0xFFFFFFFF, group_starts, group_starts)
    del symbols
    unvisited = np.zeros(n_positions, bool)
    unvisited[positions] = True
    # Unvisited positions form a doubly linked list, so a suffix's neighbours are its previous and
    # next smaller suffixes, unless they belong to its own group.
    prev_pos = np.arange(-1, n_positions - 1, dtype=np.int32)
    next_pos = prev_pos + 2
    low, high = offsets[:-1], offsets[1:]
    while (is_active := high > low).any():
        low = low[is_active]
        high = groups.ending_at[high[is_active]].astype(np.intp)
        members = groups.listed(high)
        members = members[unvisited[members]]
        unvisited[members] = False
        parents = prev_pos[members].astype(np.intp)
        is_head = np.ones(len(members), bool)
        np.not_equal(parents[1:], members[:-1], out=is_head[1:])
        heads = is_head.nonzero()[0]
        repeats = run_lengths(heads, len(members))
        parents = parents[heads]
        successors = next_pos[members[heads + repeats - 1]]
        next_pos[parents], prev_pos[successors] = successors, parents
        yield _GroupBatch(
            high,
            groups.size[high],
            members.astype(np.int32),
            repeats.astype(np.int32),
            successors,
        )
        not_sentinel = unvisited[parents]
        groups.promote(parents[not_sentinel], repeats[not_sentinel])
