"""Trie of words by how often each letter group occurs, to find words that differ by one letter.

A word is described by its letter-group counts.  The trie branches on the
count of the first group, then of the second, and so on; a leaf holds all words
with the same counts.  One edit adds at most one letter and takes away at most
one, so a depth-first search may spend one surplus and one deficit on its way
down.  The few words left at the leaves are compared letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Frequent letters are groups of their own; every other character joins the group given by its code point.
GROUPS = ("e", "t", "a", "o", "i", "n", "s", "r", "h", "l", "dé", "cu", "mf", "pg", "wy", "b", "v", "k", "xjqz")
#: Characters compared at once; longer words are compared one pair at a time.
WIDTH = 32
#: A leaf of more words is cut into several, so that no pair of leaves has many pairs of words.
LEAF_WORDS = 256
#: Node pairs taken down a level at a time; bounds the memory of a search.
SLICE = 1 << 16

GROUP_OF = np.arange(0x110000) % len(GROUPS)
for number, letters in enumerate(GROUPS):
    GROUP_OF[[ord(c) for c in letters]] = number


def one_edit_apart(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced character turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)) :] == b[at + 1 :]


def end_keys(codes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` characters from each of ``starts``."""
    out = np.zeros(len(starts), np.uint64)
    for i in range(length):
        out = out * np.uint64(0x9E3779B97F4A7C15) + codes[starts + i]
    return out


def child_pairs(first_a, count_a, first_b, count_b) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pairs of children for each pair of nodes: number of the node pair, child of a, child of b."""
    sizes = count_a * count_b
    pair = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(pair)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    width = count_b[pair]
    return pair, first_a[pair] + place // width, first_b[pair] + place % width


class LetterTrie:
    """Trie of distinct words of at least ``min_chars`` characters; ``order`` gives each place its word's number."""

    def __init__(self, words: list[str], min_chars: int):
        codes = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        row = np.repeat(np.arange(len(words)), lengths)
        counts = np.bincount(row * len(GROUPS) + GROUP_OF[codes], minlength=len(words) * len(GROUPS)).reshape(-1, len(GROUPS))
        self.order = np.lexsort(counts.T[::-1])
        counts = counts[self.order]
        self.words, self.lengths = words, lengths[self.order]
        starts = (np.cumsum(lengths) - lengths)[self.order]
        wide = codes.astype(np.uint64)
        # An edit leaves either the first or the last letters as they are.
        head = min_chars // 2
        self.head = end_keys(wide, starts, head)
        self.tail = end_keys(wide, starts + self.lengths - (min_chars - head), min_chars - head)
        column = np.arange(WIDTH)
        inside = column < self.lengths[:, None]
        last = len(codes) - 1
        self.forward = np.where(inside, codes[np.minimum(starts[:, None] + column, last)], 0)
        self.backward = np.where(inside, codes[np.maximum((starts + self.lengths - 1)[:, None] - column, 0)], 0)
        #: Per level: the nodes' counts, and where their children begin and how many there are.
        self.levels = []
        new = np.arange(len(words)) == 0
        nodes = np.zeros(1, np.int64)
        for group in [*counts.T, None]:
            if group is None:
                place = np.arange(len(words))
                group = np.zeros(len(words), np.int64)
                new = new | ((place - np.maximum.accumulate(np.where(new, place, 0))) % LEAF_WORDS == 0)
            else:
                new = new | np.r_[True, group[1:] != group[:-1]]
            below = np.flatnonzero(new)
            first = np.searchsorted(below, nodes)
            self.levels.append((group[below], first, np.diff(np.r_[first, len(below)])))
            nodes = below
        self.leaves = nodes, np.diff(np.r_[nodes, len(words)])

    def near_pairs(self, other: LetterTrie) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield numbers (a, b) of words that are one edit apart, a of this trie and b of ``other``.

        A trie searched against itself gives each pair once.
        """
        zero = np.zeros(1, np.int64)
        stack = [(0, zero, zero, zero, zero)]
        while stack:
            level, a, b, surplus, deficit = stack.pop()
            if level == len(self.levels):
                yield self._verified(other, a, b)
                continue
            (value_a, first_a, count_a), (value_b, first_b, count_b) = self.levels[level], other.levels[level]
            pair, a, b = child_pairs(first_a[a], count_a[a], first_b[b], count_b[b])
            more = value_a[a] - value_b[b]
            surplus, deficit = surplus[pair] + np.maximum(more, 0), deficit[pair] + np.maximum(-more, 0)
            keep = (surplus <= 1) & (deficit <= 1)
            if self is other:
                keep &= a <= b
            left = [x[keep] for x in (a, b, surplus, deficit)]
            stack += [(level + 1, *(x[i : i + SLICE] for x in left)) for i in range(0, len(left[0]), SLICE)]

    def _verified(self, other: LetterTrie, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The words of pairs of leaves that are one edit apart."""
        (first_a, count_a), (first_b, count_b) = self.leaves, other.leaves
        found = []
        ends = np.cumsum(count_a[a] * count_b[b])
        cuts = np.searchsorted(ends, np.arange(0, ends[-1] if len(ends) else 0, 8 * SLICE), side="right")
        for some_a, some_b in zip(np.split(a, cuts[1:]), np.split(b, cuts[1:])):
            _, x, y = child_pairs(first_a[some_a], count_a[some_a], first_b[some_b], count_b[some_b])
            keep = (self.head[x] == other.head[y]) | (self.tail[x] == other.tail[y])
            if self is other:
                keep &= x < y
            x, y = x[keep], y[keep]
            longest = np.maximum(self.lengths[x], other.lengths[y])
            equal = (self.forward[x] != other.forward[y]).argmax(axis=1) + (self.backward[x] != other.backward[y]).argmax(axis=1)
            near = equal >= longest - 1
            for i in np.flatnonzero(longest > WIDTH).tolist():
                near[i] = one_edit_apart(self.words[self.order[x[i]]], other.words[other.order[y[i]]])
            found.append((self.order[x[near]], other.order[y[near]]))
        return tuple(np.concatenate(side) for side in zip(*found)) if found else (np.zeros(0, np.int64),) * 2
