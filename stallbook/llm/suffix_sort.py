"""Non-recursive suffix array construction that groups suffixes by Lyndon prefix.

See Baier, "Linear-time suffix sorting: a new approach for suffix array construction" (CPM 2016), and for the second
phase Bertram, Ellert and Fischer, "Lyndon words accelerate suffix sorting" (ESA 2021).

The groups of a single text must be processed sequentially. To amortize NumPy call overhead, many texts are sorted in
lockstep: each step processes the next group of every text.
"""

import numpy as np

from stallbook.llm.arrays import flag_run_starts, lengths_to_offsets, ranges, find_runs


def build_suffix_arrays(data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated suffix arrays of the byte strings concatenated in `data`, as indices into `data`."""
    # Prefix each text with a sentinel smaller than any byte, which also terminates the previous text.
    symbols = np.insert(data.astype(np.int16) + 1, lengths_to_offsets(lengths), 0)
    is_sentinel = symbols == 0
    text_ids = is_sentinel.cumsum()

    groups = _SuffixGroups(text_ids * 257 + symbols)
    slots_by_step, remainders = _group_by_lyndon_prefix(groups, is_sentinel)
    suffix_array = _order_within_groups(groups, slots_by_step, remainders)

    suffix_array = suffix_array[~is_sentinel]
    return suffix_array - text_ids[suffix_array]


class _SuffixGroups:
    """Suffix groups in ascending order. Each is a contiguous range of suffix array slots, keyed by its first slot."""

    def __init__(self, keys: np.ndarray):
        self.suffix_at = keys.argsort()
        starts, sizes = find_runs(flag_run_starts(keys[self.suffix_at]))
        self.slot_of, self.group_of, self.end_of = np.empty((3, len(keys)), np.intp)
        self.slot_of[self.suffix_at] = np.arange(len(keys))
        self.group_of[self.suffix_at] = starts.repeat(sizes)
        self.end_of[starts] = starts + sizes

    def promote(self, suffixes: np.ndarray, levels: np.ndarray) -> None:
        """Move suffixes into new groups, one per level, directly after the rest of their current group."""
        keys = self.group_of[suffixes] << 32 | levels
        sort_order = keys.argsort(kind="stable")
        suffixes = suffixes[sort_order]
        keys = keys[sort_order]

        starts, promoted_counts = find_runs(flag_run_starts(keys >> 32))
        old_groups = keys[starts] >> 32
        new_ends = self.end_of[old_groups] - promoted_counts
        self.end_of[old_groups] = new_ends
        new_slots = ranges(new_ends, promoted_counts)
        boundaries = new_ends.repeat(promoted_counts)

        starts, sizes = find_runs(flag_run_starts(keys))
        new_groups = new_slots[starts]
        self.group_of[suffixes] = new_groups.repeat(sizes)
        self.end_of[new_groups] = new_groups + sizes

        # Move unpromoted suffixes out of the new slots and into the vacated ones.
        displaced = self.suffix_at[new_slots]
        old_slots = self.slot_of[suffixes]
        self._seat(
            displaced[self.group_of[displaced] < boundaries],
            old_slots[old_slots < boundaries],
        )
        self._seat(suffixes, new_slots)

    def _seat(self, suffixes: np.ndarray, slots: np.ndarray) -> None:
        self.suffix_at[slots] = suffixes
        self.slot_of[suffixes] = slots


def _group_by_lyndon_prefix(
    groups: _SuffixGroups, is_sentinel: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray]:
    """Refine the groups in descending order until the suffixes in each share the same longest Lyndon prefix.

    Unvisited positions form a linked list in which a suffix's predecessor is its previous smaller suffix. The
    predecessor's prefix is extended by each adjacent repeat of the visited prefix, and it is promoted accordingly.
    Returns the slots visited in each step, and each suffix's remainder after all leading repeats of its Lyndon prefix.
    """
    prev_pos = np.arange(len(is_sentinel)) - 1
    next_pos = np.arange(len(is_sentinel)) + 1
    slots_by_step = []
    last_slots = np.flatnonzero(is_sentinel)[1:] - 1
    while len(last_slots := last_slots[~is_sentinel[last_slots]]):
        first_slots = groups.group_of[groups.suffix_at[last_slots]]
        slots_by_step.append(ranges(first_slots, last_slots - first_slots + 1))
        members = groups.suffix_at[slots_by_step[-1]]
        members.sort()

        predecessors = prev_pos[members]
        is_run_start = np.ones(len(members), bool)
        is_run_start[1:] = predecessors[1:] != members[:-1]
        run_starts, run_lengths = find_runs(is_run_start)
        prev_smaller = predecessors[run_starts]
        next_smaller = next_pos[members[run_starts + run_lengths - 1]]
        next_pos[prev_smaller], prev_pos[next_smaller] = next_smaller, prev_smaller
        groups.promote(prev_smaller, run_lengths)

        # Suffixes with more repeats of the prefix sort later.
        groups.group_of[members] -= ranges(1 - run_lengths, run_lengths)
        next_pos[members] = next_smaller.repeat(run_lengths)
        last_slots = first_slots - 1
    return slots_by_step, next_pos


def _order_within_groups(
    groups: _SuffixGroups, slots_by_step: list[np.ndarray], remainders: np.ndarray
) -> np.ndarray:
    """Sort each group by remainder rank, lowest group first. Remainders are in lower groups, so are already ranked."""
    suffix_array = groups.suffix_at
    rank = np.zeros(len(remainders), np.intp)
    for slots in reversed(slots_by_step):
        members = suffix_array[slots]
        members = members[
            (groups.group_of[members] << 32 | rank[remainders[members]]).argsort(
                kind="stable"
            )
        ]
        suffix_array[slots], rank[members] = members, slots
    return suffix_array
