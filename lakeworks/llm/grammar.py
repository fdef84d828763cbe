"""Re-Pair: compress a sequence by replacing its most frequent pair of neighbours, again and again."""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass


@dataclass(frozen=True)
class Grammar:
    """Symbols below ``terminals`` stand for themselves, symbol ``terminals + i`` for ``pairs[i]``.

    The last symbol derives the whole sequence. ``lengths`` has one entry per pair.
    """

    terminals: int
    pairs: list[tuple[int, int]]
    lengths: list[int]


def repair(sequence: Sequence[int], terminals: int) -> Grammar:
    """The grammar of a sequence of two or more numbers below ``terminals``.

    Of equally frequent pairs the one seen first goes first, which keeps the derivation of a
    repeated passage shallow. What is left once no pair occurs twice is joined to a balanced tree.
    """
    symbols = list(sequence)
    end = len(symbols)
    after, before = list(range(1, end + 1)), list(range(-1, end - 1))
    places: dict[tuple[int, int], list[int]] = defaultdict(list)
    for at, pair in enumerate(zip(symbols, symbols[1:])):
        places[pair].append(at)
    queue = [(-len(found), number, pair) for number, (pair, found) in enumerate(places.items()) if len(found) > 1]
    heapq.heapify(queue)
    number, pairs = len(places), []
    while queue:
        count, age, pair = heapq.heappop(queue)
        left, right = pair
        valid, taken = [], -1
        for at in places.pop(pair):  # later replacements and overlaps have made some places void
            if symbols[at] == left and at != taken and (follower := after[at]) < end and symbols[follower] == right:
                valid.append(at)
                taken = follower if left == right else -1
        if len(valid) < 2:
            continue
        if len(valid) < -count and queue and (-len(valid), age) > queue[0][:2]:
            places[pair] = valid
            heapq.heappush(queue, (-len(valid), age, pair))
            continue
        new = terminals + len(pairs)
        pairs.append(pair)
        for at in valid:
            gone = after[at]
            symbols[at], symbols[gone] = new, -1
            after[at] = following = after[gone]
            if following < end:
                before[following] = at
        fresh = defaultdict(list)
        for at in valid:
            if (previous := before[at]) >= 0:
                fresh[symbols[previous], new].append(previous)
            if (following := after[at]) < end and symbols[following] != new:
                fresh[new, symbols[following]].append(at)
        for pair, found in fresh.items():
            if len(found) > 1:
                number += 1
                places[pair] = found
                heapq.heappush(queue, (-len(found), number, pair))
    rest = [symbol for symbol in symbols if symbol >= 0]
    while len(rest) > 1:
        joined = []
        for at in range(0, len(rest) - 1, 2):
            joined.append(terminals + len(pairs))
            pairs.append((rest[at], rest[at + 1]))
        rest = joined + rest[len(joined) * 2:]
    lengths: list[int] = []
    for pair in pairs:
        lengths.append(sum(1 if symbol < terminals else lengths[symbol - terminals] for symbol in pair))
    return Grammar(terminals, pairs, lengths)
