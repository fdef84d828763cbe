"""Find which of a few thousand shingle sets are connected by high Jaccard similarity.

A signature tree sorts sets by size; its nodes hold the OR of their sets' bitmaps and
their size range. Two trees are traversed together, and a pair of nodes is dropped when
even the largest possible overlap is too small, or when all its sets are connected already.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

FANOUT = 8
CHUNK = 1 << 15


@dataclass
class Level:
    """Nodes of one height: bitmaps, size ranges, and the most shingles that share bits in one set."""

    bits: np.ndarray
    least: np.ndarray
    most: np.ndarray
    hidden: np.ndarray


def _tree(sets: list[np.ndarray], order: np.ndarray, width: int) -> list[Level]:
    sizes = np.array([len(sets[i]) for i in order])
    bits = np.zeros((len(order), width // 64), np.uint64)
    for row, i in enumerate(order):
        bit = sets[i] % np.uint64(width)
        np.bitwise_or.at(bits[row], (bit >> np.uint64(6)).astype(np.int64), np.uint64(1) << (bit & np.uint64(63)))
    levels = [Level(bits, sizes, sizes, sizes - np.bitwise_count(bits).sum(axis=1, dtype=np.int64))]
    while len(levels[-1].least) > FANOUT:
        below = levels[-1]
        at = np.arange(0, len(below.least), FANOUT)
        levels.append(Level(np.bitwise_or.reduceat(below.bits, at), np.minimum.reduceat(below.least, at),
                            np.maximum.reduceat(below.most, at), np.maximum.reduceat(below.hidden, at)))
    return levels


class Groups:
    """Union-find over set numbers."""

    def __init__(self, size: int):
        self.parent = np.arange(size)

    def find(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = i = self.parent[self.parent[i]]
        return i

    def join(self, i: int, j: int) -> None:
        i, j = self.find(i), self.find(j)
        self.parent[max(i, j)] = min(i, j)

    def roots(self) -> np.ndarray:
        while True:
            up = self.parent[self.parent]
            if (up == self.parent).all():
                return up
            self.parent = up


def _link_to_centres(sets: list[np.ndarray], percent: int, groups: Groups) -> None:
    """Connect sets to central ones first: an original and its copies need no pair among the copies.

    The most central set has the most common shingles. Stops when a centre finds no partner.
    """
    flat = np.concatenate(sets)
    sizes = np.array([len(s) for s in sets])
    bounds = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    _, number, often = np.unique(flat, return_inverse=True, return_counts=True)
    central = np.add.reduceat(often[number], bounds) / sizes
    open_sets = np.ones(len(sets), bool)
    while open_sets.any():
        centre = int(np.argmax(np.where(open_sets, central, -1)))
        has = np.zeros(len(often), bool)
        has[number[bounds[centre]:bounds[centre] + sizes[centre]]] = True
        overlap = np.add.reduceat(has[number].astype(np.int64), bounds)
        near = overlap * (100 + percent) >= percent * (sizes + sizes[centre])
        for i in np.flatnonzero(near):
            groups.join(centre, int(i))
        fresh = (near & open_sets).sum()
        open_sets &= ~near
        if fresh < 2 + len(sets) // 100:
            return


def connect_similar(sets: list[np.ndarray], side: np.ndarray, percent: int) -> np.ndarray:
    """Number the connected groups of non-empty sorted ``sets``.

    Sets x and y are linked when 100 * |x & y| >= percent * |x | y|. ``side`` is 0 or 1 per set;
    if both occur, links within a side may be missing and are left to other calls. Returns for
    every set the number of the first set of its group.
    """
    groups = Groups(len(sets))
    if len(sets) > 2 * FANOUT:
        _link_to_centres(sets, percent, groups)
    order = np.argsort([len(s) for s in sets], kind="stable")
    width = 512
    while width < min(8192, 4 * len(sets[order[-1]])):
        width *= 2
    halves = [order[side[order] == s] for s in np.unique(side)]
    trees = [_tree(sets, half, width) for half in halves]
    left, right, rows, cols = trees[0], trees[-1], halves[0], halves[-1]
    height = max(len(left), len(right)) - 1
    tops = [np.arange(len(t[min(height, len(t) - 1)].least)) for t in (left, right)]
    stack = [(height, np.repeat(tops[0], len(tops[1])), np.tile(tops[1], len(tops[0])))]
    while stack:
        level, a, b = stack.pop()
        if len(a) > CHUNK:
            stack += [(level, a[i:i + CHUNK], b[i:i + CHUNK]) for i in range(0, len(a), CHUNK)]
            continue
        la, lb = min(level, len(left) - 1), min(level, len(right) - 1)
        x, y = left[la], right[lb]
        if left is right:
            a, b = a[a <= b], b[a <= b]
        needed = -(-percent * (x.least[a] + y.least[b]) // (100 + percent))
        keep = np.minimum(x.most[a], y.most[b]) >= needed
        keep &= 100 * np.minimum(x.most[a], y.most[b]) >= percent * np.maximum(x.least[a], y.least[b])
        a, b, needed = a[keep], b[keep], needed[keep]
        shared = np.bitwise_count(x.bits[a] & y.bits[b]).sum(axis=1, dtype=np.int64)
        keep = shared + np.minimum(x.hidden[a], y.hidden[b]) >= needed
        a, b = a[keep], b[keep]
        root = groups.roots()
        if level:
            low = [np.minimum.reduceat(root[half], np.arange(0, len(half), FANOUT ** at)) for half, at in ((rows, la), (cols, lb))]
            top = [np.maximum.reduceat(root[half], np.arange(0, len(half), FANOUT ** at)) for half, at in ((rows, la), (cols, lb))]
            joined = (low[0][a] == top[0][a]) & (low[1][b] == top[1][b]) & (low[0][a] == low[1][b])
            a, b = a[~joined], b[~joined]
            for nodes, at, tree in ((0, la, left), (1, lb, right)):
                if at == level:  # go down on this side
                    parents = (a, b)[nodes]
                    children = parents[:, None] * FANOUT + np.arange(FANOUT)
                    real = children < len(tree[level - 1].least)
                    other = np.repeat((b, a)[nodes][:, None], FANOUT, axis=1)[real]
                    a, b = (children[real], other) if nodes == 0 else (other, children[real])
            stack.append((level - 1, a, b))
            continue
        i, j = rows[a], cols[b]
        for p, q in zip(*(v[root[i] != root[j]].tolist() for v in (i, j))):
            if groups.find(p) != groups.find(q):
                overlap = len(np.intersect1d(sets[p], sets[q], assume_unique=True))
                if overlap * (100 + percent) >= percent * (len(sets[p]) + len(sets[q])):
                    groups.join(p, q)
    return groups.roots()
