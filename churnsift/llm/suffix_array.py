"""Non-recursive, linear-time suffix array construction by grouping (GSACA).

The algorithm is from Baier, "Linear-time Suffix Sorting - A New Approach for Suffix Array
Construction" (2016). A group is a range of suffix array slots, identified by its first slot.
The empty suffix, at position ``len(text)``, is the only member of group 0. As the last item of each
list it is also at index -1, so it acts as a sentinel that ends every leftward traversal.
"""

import numpy as np


def suffix_array(text: bytes) -> np.ndarray:
    """Return the start positions of all non-empty suffixes, in lexicographic order."""
    group_of, previous_smaller = lyndon_groups(text)
    return np.array(_emit_groups(group_of, previous_smaller)[1:], np.int64)


def lyndon_groups(text: bytes) -> tuple[list[int], list[int]]:
    """Return each suffix's group and a pointer to the nearest earlier position in a lower group.

    Suffixes are initially grouped by their first byte, then refined until they are grouped by their
    longest Lyndon prefix. Groups are processed in descending order. A group's prefix is final by
    the time it is processed, and is appended to the prefixes of the suffixes its members point to.
    Those suffixes then move to new groups directly above their previous ones.
    """
    group_of, members, ends = _first_byte_groups(text)
    n_slots = len(group_of)
    previous_smaller = [-1] * n_slots
    for group in range(n_slots - 1, 0, -1):
        positions = members[group]
        if positions is None:
            continue
        members[group] = None
        # Sort key per pointer target: its group, minus ``n_slots`` per pointer after the first.
        sort_keys = {}
        for position in positions:
            if group_of[position] == group:
                left = position - 1
                while group_of[left] >= group:
                    left = previous_smaller[left]
                previous_smaller[position] = left
                sort_keys[left] = (
                    sort_keys[left] - n_slots if left in sort_keys else group_of[left]
                )
        subgroups = {}
        for left, key in sort_keys.items():
            if key in subgroups:
                subgroups[key].append(left)
            else:
                subgroups[key] = [left]
        # More pointers mean a longer, and so larger, prefix. Those suffixes get the highest slots.
        for key in sorted(subgroups) if len(subgroups) > 1 else subgroups:
            moved, old_group = subgroups[key], key % n_slots
            old_end = ends[old_group]
            ends[old_group] = new_group = old_end - len(moved)
            ends[new_group], members[new_group] = old_end, moved
            for left in moved:
                group_of[left] = new_group
    return group_of, previous_smaller


def _first_byte_groups(
    text: bytes,
) -> tuple[list[int], list[list[int] | None], list[int]]:
    """Return each suffix's group, and each group's members (in text order) and exclusive end."""
    symbols = np.frombuffer(text, np.uint8)
    counts = np.bincount(symbols, minlength=256)
    starts = np.cumsum(counts) - counts + 1
    by_symbol = [len(text), *np.argsort(symbols, kind="stable").tolist()]
    members = [None] * len(by_symbol)
    ends = [1] * len(by_symbol)
    for start, count in zip(starts[counts > 0].tolist(), counts[counts > 0].tolist()):
        members[start], ends[start] = by_symbol[start : start + count], start + count
    return [*starts[symbols].tolist(), 0], members, ends


def _emit_groups(group_of: list[int], previous_smaller: list[int]) -> list[int]:
    """Sort each group by the suffixes that follow its members' common prefix.

    Those suffixes are smaller, so an ascending scan visits them first. Following the pointers finds
    the prefixes that end just before a suffix. Placed suffixes are marked by setting group 0.
    """
    order = [len(group_of) - 1] * len(group_of)
    next_slot = list(range(len(group_of)))
    for suffix in order:
        position = suffix - 1
        while group := group_of[position]:
            order[next_slot[group]] = position
            next_slot[group] += 1
            group_of[position] = 0
            position = previous_smaller[position]
    return order
