"""Linear-time suffix array construction by grouping suffixes on their Lyndon prefixes.

Implements Baier, "Linear-time Suffix Sorting: A New Approach for Suffix Array Construction"
(2016), which needs no recursion or alphabet renaming. Suffixes are initially grouped by first
byte. Phase 1 processes the groups in descending order: each member finds the previous suffix in a
smaller group and extends its known prefix, and those suffixes move to new groups. Afterwards, the
members of a group share their longest Lyndon prefix. Phase 2 induces the order within each group
in one ascending pass, following the same pointers from the suffixes that are already sorted.

Both phases are sequential within a text, so the implementation is vectorised across texts: each
array operation processes the next group of every text in the batch.
"""

import numpy as np

from hyeto.llm.arrays import RaggedArray, concat_ranges, runs


def build_suffix_arrays(texts: RaggedArray) -> RaggedArray:
    """Return the suffix array of each row of bytes, as positions in ``texts.values``."""
    # Insert a sentinel that sorts below every byte after each text and before the first one.
    symbols = np.insert(texts.values.astype(np.uint16) + 1, texts.offsets, 0)
    sentinels = texts.offsets + np.arange(len(texts) + 1)
    text_indices = np.arange(len(texts) + 1, dtype=np.min_scalar_type(len(texts)))
    text_ids = np.repeat(text_indices, np.diff(sentinels, prepend=-1))

    groups = _SuffixGroups(text_ids, symbols)
    prev_smaller = _refine_groups(groups, sentinels)
    order = _induce_suffix_order(groups.first_slot, prev_smaller, sentinels)
    order = order[symbols[order] > 0]
    return RaggedArray(order - text_ids[order], texts.offsets)


class _SuffixGroups:
    """Ordered suffix groups, each a contiguous range of slots identified by its first slot.

    A text's slots cover the same range as its positions, with its sentinel in the lowest slot.
    """

    def __init__(self, text_ids: np.ndarray, symbols: np.ndarray):
        self.suffix_in = np.lexsort((symbols, text_ids))
        starts, sizes = runs(text_ids, symbols[self.suffix_in])
        self.slot, self.first_slot = np.empty((2, len(symbols)), np.intp)
        self.slot[self.suffix_in] = np.arange(len(symbols))
        self.first_slot[self.suffix_in] = np.repeat(starts, sizes)
        self.end = np.empty(len(symbols), np.intp)
        self.end[starts] = starts + sizes

    def promote(self, suffixes: np.ndarray, child_counts: np.ndarray) -> None:
        """Move suffixes to new groups directly above their old ones, by ascending child count."""
        keys = self.first_slot[suffixes] << 32 | child_counts
        order = np.argsort(keys, kind="stable")
        suffixes, keys = suffixes[order], keys[order]
        old_groups = keys >> 32
        ranks = np.arange(len(keys))

        first, last = _run_bounds(old_groups)
        sources = self.slot[suffixes]
        targets = self.end[old_groups] - 1 - last + ranks
        self.end[old_groups] = split_slots = targets[first]
        self.suffix_in[sources] = -1
        displaced = self.suffix_in[targets]
        displaced = displaced.compress(displaced >= 0)
        free_slots = sources.compress(sources < split_slots)
        self.suffix_in[free_slots], self.slot[displaced] = displaced, free_slots
        self.suffix_in[targets], self.slot[suffixes] = suffixes, targets

        first, last = _run_bounds(keys)
        self.first_slot[suffixes] = new_groups = targets[first]
        self.end[new_groups] = targets[last] + 1


def _run_bounds(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of the run of equal values containing each element."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    boundaries = is_boundary.nonzero()[0]
    run_ids = is_boundary[:-1].astype(np.intp).cumsum()
    return boundaries[run_ids - 1], boundaries[run_ids] - 1


def _refine_groups(groups: _SuffixGroups, sentinels: np.ndarray) -> np.ndarray:
    """Split the groups by Lyndon prefix and return each position's previous smaller suffix."""
    prev_smaller = np.zeros(len(groups.slot), np.intp)
    high, low = sentinels[1:], sentinels[:-1] + 1
    while (active := high > low).any():
        high, low = high[active], low[active]
        starts = groups.first_slot[groups.suffix_in[high]]
        members = np.sort(groups.suffix_in[concat_ranges(starts, high + 1 - starts)])
        group_ids = np.repeat(starts, high + 1 - starts)

        candidates = members - 1
        pending = np.flatnonzero(groups.first_slot[candidates] > group_ids)
        while len(pending):
            candidates[pending] = jump_targets = prev_smaller[candidates[pending]]
            pending = pending.compress(
                groups.first_slot[jump_targets] > group_ids[pending]
            )

        # A member whose pointer resolves to the preceding member shares that member's parent.
        first_children = np.flatnonzero(groups.first_slot[candidates] != group_ids)
        parents = candidates[first_children]
        child_counts = np.diff(first_children, append=len(members))
        prev_smaller[members] = np.repeat(parents, child_counts)
        groups.promote(parents, child_counts)
        high = starts - 1
    return prev_smaller


def _induce_suffix_order(
    first_slot: np.ndarray, prev_smaller: np.ndarray, sentinels: np.ndarray
) -> np.ndarray:
    """Scan the sorted suffixes, inserting those whose Lyndon prefix ends where each one starts."""
    order = np.empty_like(first_slot)
    next_slot = np.arange(len(first_slot))
    order[first_slot[sentinels]] = sentinels
    pending = np.ones(len(first_slot), bool)
    pending[sentinels] = False
    slots = sentinels[:-1] + 1
    last_slots = sentinels[1:]
    while len(slots):
        suffixes = order[slots] - 1
        while len(suffixes := suffixes.compress(pending[suffixes])):
            group_ids = first_slot[suffixes]
            free_slots = next_slot[group_ids]
            order[free_slots], next_slot[group_ids], pending[suffixes] = (
                suffixes,
                free_slots + 1,
                False,
            )
            suffixes = prev_smaller[suffixes]
        active = slots < last_slots
        slots = slots[active] + 1
        last_slots = last_slots[active]
    return order
