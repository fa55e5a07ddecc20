"""T-occurrence search: which sets share enough elements, answered from inverted lists.

A set of n elements can only reach Jaccard similarity s with sets that share at least
``s * n`` of its elements. The search merges the set's short inverted lists, keeps the
owners that occur often enough to still get there, and looks those few up in the long
lists by binary search (DivideSkip). Long lists are never walked.
"""

from __future__ import annotations

import math

import numpy as np

SKIP_WEIGHT = 0.01


class InvertedLists:
    """Inverted lists over some of the sets: for each element the sets that hold it, ascending."""

    def __init__(self, sets: list[np.ndarray], members: np.ndarray):
        self.members = members
        owners = np.repeat(members, [len(sets[i]) for i in members])
        elements = np.concatenate([sets[i] for i in members]) if len(members) else np.zeros(0, np.uint64)
        order = np.argsort(elements, kind="stable")
        self.elements, self.owners = elements[order], owners[order]

    def search(self, wanted: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Sets that share ``least`` (at least 1) or more elements with ``wanted``, and how many they share."""
        starts = np.searchsorted(self.elements, wanted, side="left")
        lengths = np.searchsorted(self.elements, wanted, side="right") - starts
        used = lengths > 0
        starts, lengths = starts[used], lengths[used]
        if len(starts) < least:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        by_length = np.argsort(lengths, kind="stable")
        starts, lengths = starts[by_length], lengths[by_length]
        skipped = min(least - 1, int(least / (SKIP_WEIGHT * math.log2(lengths[-1] + 1) + 1)))
        skipped = skipped if lengths[-1] > 16 else 0
        short = len(starts) - skipped
        total = int(lengths[:short].sum())
        jumps = np.repeat(starts[:short] - np.cumsum(lengths[:short]) + lengths[:short], lengths[:short])
        merged = np.sort(self.owners[jumps + np.arange(total)])
        heads = np.flatnonzero(np.r_[True, merged[1:] != merged[:-1]]) if total else np.zeros(0, np.int64)
        found, counts = merged[heads], np.diff(np.r_[heads, total])
        enough = counts >= least - skipped
        found, counts = found[enough], counts[enough]
        for start, length in zip(starts[short:].tolist(), lengths[short:].tolist()):
            if not len(found):
                break
            owners = self.owners[start:start + length]
            at = np.minimum(np.searchsorted(owners, found), length - 1)
            counts = counts + (owners[at] == found)
        enough = counts >= least
        return found[enough], counts[enough]


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first set of its group: those joined by links of ``percent`` similarity or more.

    A group is explored from set to set. Each set is searched only among sets that no link
    has reached yet, and the lists are rebuilt as those become fewer, so a large group of
    near copies costs little more than one pass over it.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    group = np.full(len(sets), -1, np.int64)
    waiting = np.flatnonzero(sizes > 0)
    lists = InvertedLists(sets, waiting)
    left = len(waiting)
    for seed in range(len(sets)):
        if group[seed] >= 0:
            continue
        group[seed] = seed
        left -= bool(sizes[seed])
        reached = [seed] if sizes[seed] else []
        while reached and left:
            if left < len(lists.members) // 2:
                lists = InvertedLists(sets, lists.members[group[lists.members] < 0])
            at = reached.pop()
            found, shared = lists.search(sets[at], -(-percent * int(sizes[at]) // 100))
            union = sizes[at] + sizes[found] - shared
            fresh = found[(group[found] < 0) & (100 * shared >= percent * union)]
            group[fresh] = seed
            left -= len(fresh)
            reached.extend(fresh.tolist())
    return group
