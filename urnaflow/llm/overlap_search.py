"""T-occurrence search: which sets share at least T members with a given one.

Sets are indexed by inverted lists. A search merges the short lists of the given
set's members, and looks up what it met there in the long ones by binary search
(DivideSkip): with L lists left out, a set that shares T members still occurs in
T - L of the others.
"""

from __future__ import annotations

import numpy as np

#: Weighs the cost of a binary search against that of merging, when long lists are told from short ones.
LONG_LISTS = 0.01

#: Members looked up in long lists at a time.
STEP = 1 << 22


def least_overlap(size: np.ndarray | int, other: np.ndarray | int, percent: int) -> np.ndarray | int:
    """Members that sets of these sizes share at least if their Jaccard similarity reaches `percent`."""
    return -(-percent * (size + other) // (100 + percent))


class InvertedLists:
    """Sets of 64-bit numbers, each sorted, by member."""

    def __init__(self, sets: list[np.ndarray]):
        self.sets, self.sizes = sets, np.array([len(x) for x in sets], np.int64)
        members = np.concatenate([*sets, np.zeros(0, np.uint64)])
        owners = np.repeat(np.arange(len(sets)), self.sizes)
        order = np.argsort(members, kind="stable")
        members, self.owners = members[order], owners[order]
        first = np.flatnonzero(np.append(True, members[1:] != members[:-1])[: len(members)])
        self.members, self.bounds = members[first], np.append(first, len(members))
        #: Each list's number and owner in one number, which rises over all lists.
        self.places = np.repeat(np.arange(len(first)), np.diff(self.bounds)) * len(sets) + self.owners

    def similar(self, wanted: np.ndarray, percent: int) -> np.ndarray:
        """Numbers of the sets whose Jaccard similarity with the set `wanted` reaches `percent`."""
        none, need = np.zeros(0, np.int64), -(-percent * len(wanted) // 100)
        if not len(self.members) or not len(wanted):
            return none
        lists = np.searchsorted(self.members, wanted)
        lists = lists[self.members[np.minimum(lists, len(self.members) - 1)] == wanted]
        if len(lists) < need:
            return none
        lengths = self.bounds[lists + 1] - self.bounds[lists]
        lists, lengths = (x[np.argsort(lengths, kind="stable")] for x in (lists, lengths))
        long = min(need - 1, int(need / (LONG_LISTS * np.log2(lengths[-1] + 1) + 1)))
        short, lengths = lists[: len(lists) - long], lengths[: len(lists) - long]
        inside = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        met = np.sort(self.owners[np.repeat(self.bounds[short], lengths) + inside], kind="stable")
        first = np.flatnonzero(np.append(True, met[1:] != met[:-1]))
        found, shared = met[first], np.diff(first, append=len(met))
        needed = np.maximum(least_overlap(len(wanted), self.sizes[found], percent), need)
        close = shared + long >= needed
        found, shared, needed = found[close], shared[close], needed[close]
        if long:
            at = lists[len(lists) - long :] * len(self.sets)
            for k in range(0, len(found), max(1, STEP // long)):
                sought = at[:, None] + found[k : k + max(1, STEP // long)]
                place = np.minimum(np.searchsorted(self.places, sought), len(self.places) - 1)
                shared[k : k + sought.shape[1]] += (self.places[place] == sought).sum(axis=0)
        return found[shared >= needed]


def similar_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first set that it reaches through similar ones.

    Sets that have been reached leave the index, so a large group of similar sets costs no search of all its pairs.
    """
    group, left = np.arange(len(sets)), np.arange(len(sets))
    lists, waiting = InvertedLists(sets), np.ones(len(sets), bool)
    for start in range(len(sets)):
        if not waiting[start]:
            continue
        waiting[start], reached = False, [start]
        while reached:
            near = left[lists.similar(sets[reached.pop()], percent)]
            near = near[waiting[near]]
            waiting[near], group[near] = False, start
            reached.extend(near.tolist())
            if 2 * waiting[left].sum() < len(left):
                left = left[waiting[left]]
                lists = InvertedLists([sets[k] for k in left])
    return group
