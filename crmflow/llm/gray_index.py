"""Hierarchical index of 64-bit fingerprints in Gray order, searched against itself.

Neighbours in Gray order share most of their bits.  Runs of eight neighbours
form a node that stores the bits all of them share; runs of eight nodes form a
node of the next level, and so on up to one root per group.  Two nodes whose
shared bits already differ in too many places cannot hold a near pair, so all
their members are skipped at once; otherwise the search goes down a level,
where more bits are shared and more differences add up.
"""

from __future__ import annotations

import numpy as np

FAN_OUT = 8
#: Node pairs taken down a level at a time; bounds the memory of a search.
SLICE = 1 << 14
ALL_BITS = np.uint64(0xFFFFFFFFFFFFFFFF)


class GrayIndex:
    """``values`` (unsigned 64-bit) sorted by ``groups`` and by Gray rank within a group."""

    def __init__(self, values: np.ndarray, groups: np.ndarray):
        n_groups = len(np.unique(groups))
        low, high = values, values
        self.levels = [(np.full(len(values), ALL_BITS), values, None, None)]
        while len(groups) > n_groups:
            place = np.arange(len(groups))
            new = np.r_[True, groups[1:] != groups[:-1]]
            place -= np.maximum.accumulate(np.where(new, place, 0))
            first = np.flatnonzero(place % FAN_OUT == 0)
            low, high = np.bitwise_and.reduceat(low, first), np.bitwise_or.reduceat(high, first)
            self.levels.append((~(low ^ high), low, first, np.diff(np.r_[first, len(groups)])))
            groups = groups[first]
        self.n_groups = n_groups

    def near_pairs(self, max_bits: int):
        """Yield arrays (a, b) of places, a < b, whose values are in one group and differ in at most ``max_bits``."""
        top = len(self.levels) - 1
        if top == 0:
            return
        roots = np.arange(self.n_groups)
        stack = [(top, roots[i : i + SLICE], roots[i : i + SLICE]) for i in range(0, self.n_groups, SLICE)]
        while stack:
            level, a, b = stack.pop()
            _, _, first, count = self.levels[level]
            shared, bits, _, _ = self.levels[level - 1]
            sizes = count[a] * count[b]
            pair = np.repeat(np.arange(len(a)), sizes)
            place = np.arange(len(pair)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            width = count[b][pair]
            left, right = first[a][pair] + place // width, first[b][pair] + place % width
            keep = left < right if level == 1 else left <= right
            left, right = left[keep], right[keep]
            differ = np.bitwise_count((bits[left] ^ bits[right]) & shared[left] & shared[right])
            left, right = left[differ <= max_bits], right[differ <= max_bits]
            if level == 1:
                if len(left):
                    yield left, right
            else:
                stack += [(level - 1, left[i : i + SLICE], right[i : i + SLICE]) for i in range(0, len(left), SLICE)]


def smallest_linked(n: int, pairs) -> np.ndarray:
    """For each of ``n`` places the smallest place it is linked to, directly or not."""
    label = np.arange(n)
    for a, b in pairs:
        while True:
            x, y = label[a], label[b]
            apart = x != y
            if not apart.any():
                break
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
            while (label[label] != label).any():
                label = label[label]
    return label
