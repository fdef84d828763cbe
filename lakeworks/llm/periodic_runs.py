"""Find stretches of a text that repeat the same words over and over, and collapse them.

A run is a stretch of words with a smallest period q that is at least three periods and 24 words
long and that no neighbouring word extends. Every eight neighbouring words inside a run occur
again in it, so only stretches made of repeated eight-word sequences are searched. Each is
compressed to a grammar. A run lies across the joint of exactly one smallest symbol that holds it
whole: runs across each symbol's joint are computed once and carried to all its places, and
pieces of one run that longer symbols complete are merged into it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeworks.llm.grammar import repair
from lakeworks.llm.shared import whole_text

SHORTEST, PERIODS = 24, 3
# Words in a row that occur again within every run.
WINDOW = 8
# Neighbours of a joint that recur one period away on its longer side.
ANCHOR = 4
MIXERS = [np.int64(m) for m in (0x9E3779B97F4A7C1, 0x2545F4914F6CDD1D, 0x5851F42D4C957F2D)]
RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"
Run = tuple[int, int, int]  # start, end, period


def repeated_stretches(words: list[bytes]) -> list[tuple[int, int]]:
    """Longest stretches in which every window of eight words occurs twice or more in the text."""
    if len(words) < SHORTEST:
        return []
    keys = np.fromiter(map(hash, words), np.int64, len(words))
    with np.errstate(over="ignore"):
        for step, mixer in zip((1, 2, 4), MIXERS):
            keys = (keys[:-step] ^ (keys[:-step] >> 29)) * mixer + keys[step:]
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    repeated = np.zeros(len(keys) + 2, dtype=np.int8)
    repeated[1 + order[1:][same]] = repeated[1 + order[:-1][same]] = 1
    change = np.diff(repeated)
    starts, ends = np.flatnonzero(change == 1), np.flatnonzero(change == -1) + WINDOW - 1
    return [(int(s), int(e)) for s, e in zip(starts, ends) if e - s >= SHORTEST]


def _equal_ahead(text: np.ndarray, at: int, period: int, end: int) -> int:
    """The first place from ``at`` on whose word differs from the one a period later, or where that ends."""
    step = 16
    while at < end - period:
        until = min(at + step, end - period)
        differs = text[at:until] != text[at + period:until + period]
        if differs.any():
            return at + int(differs.argmax())
        at, step = until, step * 4
    return at


def _equal_behind(text: np.ndarray, at: int, period: int, start: int) -> int:
    """The first place of the stretch before ``at`` whose words all equal those a period later."""
    step = 16
    while at > start:
        until = max(at - step, start)
        differs = (text[until:at] != text[until + period:at + period])[::-1]
        if differs.any():
            return at - int(differs.argmax())
        at, step = until, step * 4
    return at


def runs_across(text: np.ndarray, anchors: np.ndarray, start: int, joint: int, end: int) -> list[Run]:
    """Runs within ``start`` to ``end`` that reach over ``joint``, cut where the stretch ends.

    ``anchors`` numbers the sequences of four words. At least half of a run lies on one side of the
    joint; there the four words next to the joint recur one period away.
    """
    longest = (end - start) // PERIODS
    recurring: list[tuple[int, int]] = []  # a period, and the first of the four words that recur after it
    if joint + ANCHOR <= end:
        ahead = anchors[joint + 1:min(joint + longest, end - ANCHOR) + 1]
        recurring += [(at + 1, joint) for at in np.flatnonzero(ahead == anchors[joint]).tolist()]
    if (last := joint - ANCHOR) >= start:
        first = max(start, last - longest)
        recurring += [(last - first - at, first + at) for at in np.flatnonzero(anchors[first:last] == anchors[last]).tolist()]
    found: list[Run] = []
    for period, at in sorted(recurring):
        if any(period % p == 0 and s <= at and at + period + ANCHOR <= e for s, e, p in found):
            continue  # inside a run of this period, or of one that divides it
        left = _equal_behind(text, at, period, start)
        right = _equal_ahead(text, at, period, end) + period
        if right - left >= max(SHORTEST, PERIODS * period) and not any(s <= left and right <= e for s, e, _ in found):
            found.append((left, right, period))
    return found


def _runs_of_stretch(text: np.ndarray) -> list[Run]:
    """All runs of a stretch of word numbers, by way of its grammar."""
    terminals = int(text.max()) + 1
    grammar = repair(text.tolist(), terminals)
    keys = np.zeros(len(text) - ANCHOR + 1, dtype=np.int64)
    for step in range(ANCHOR):  # sequences of words get exact numbers, two words at a time
        keys = np.unique(keys * terminals + text[step:len(text) - ANCHOR + 1 + step], return_inverse=True)[1]
    places: dict[int, list[np.ndarray]] = defaultdict(list)
    places[terminals + len(grammar.pairs) - 1] = [np.zeros(1, dtype=np.int64)]
    pieces: dict[int, list[tuple[int, int]]] = defaultdict(list)
    for number in range(len(grammar.pairs) - 1, -1, -1):
        length = grammar.lengths[number]
        if length < SHORTEST:
            continue
        starts = np.concatenate(places.pop(terminals + number))
        left, right = grammar.pairs[number]
        head = 1 if left < terminals else grammar.lengths[left - terminals]
        places[left].append(starts)
        places[right].append(starts + head)
        first = int(starts[0])
        for begin, end, period in runs_across(text, keys, first, first + head, first + length):
            pieces[period] += [(s, s + end - begin) for s in (starts + (begin - first)).tolist()]
    runs: list[Run] = []
    for period, found in pieces.items():
        found.sort()
        begin, end = found[0]
        for s, e in found[1:]:
            if s <= end - period:
                end = max(end, e)
            else:
                runs.append((begin, end, period))
                begin, end = s, e
        runs.append((begin, end, period))
    return runs


def find_runs(words: list[bytes]) -> list[Run]:
    """All runs of a text's words as (start, end, period), by start and then period."""
    runs: list[Run] = []
    for start, end in repeated_stretches(words):
        numbers: dict[bytes, int] = {}
        text = np.array([numbers.setdefault(word, len(numbers)) for word in words[start:end]], dtype=np.int64)
        runs += [(start + s, start + e, period) for s, e, period in _runs_of_stretch(text)]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapse(words: list[bytes], runs: list[Run]) -> bytes:
    """The words joined by one space, without those that a run repeats after its first period."""
    if runs:
        depth = np.zeros(len(words) + 1, dtype=np.int64)
        for start, end, period in runs:
            depth[start + period] += 1
            depth[end] -= 1
        words = [words[at] for at in np.flatnonzero(np.cumsum(depth[:-1]) == 0)]
    return b" ".join(words)


def periodic_runs(text: Column) -> Column:
    """A text's runs and the text without their repetitions, as a struct of ``runs`` and ``collapsed``."""

    @F.pandas_udf(f"runs {RUNS}, collapsed binary")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for content in texts:
                words = content.split()  # of bytes: at the space and the characters tab to carriage return
                runs = find_runs(words)
                rows.append(([{"start": s, "length": e - s, "period": p} for s, e, p in runs], collapse(words, runs)))
            yield pd.DataFrame(rows, columns=["runs", "collapsed"])

    return search(text.cast("binary"))


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Every document's periodic runs, and its text with one period of each run left.

    Words are separated by space and the characters tab to carriage return. Null and empty texts have
    no words and no runs. Returns one row per row of ``docs``: doc_id, runs (start, length and period in
    words, by start and then period) and collapsed.
    """
    return docs.select("doc_id", periodic_runs(whole_text()).alias("found")).select(
        "doc_id", "found.runs", F.col("found.collapsed").cast("string").alias("collapsed"))


def run_report(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the run with most repetitions, and digests of runs and collapsed text.

    Of runs with equally many repetitions the one that starts first counts, then the shorter period;
    without runs its columns are null. ``runs_sha256`` covers a line ``start,length,period`` per run.
    """
    better = lambda a, b: a.length * b.period > b.length * a.period
    runs = F.col("runs")
    longest = F.aggregate(runs, F.get(runs, F.lit(0)), lambda best, run: F.when(better(run, best), run).otherwise(best))
    lines = F.transform(runs, lambda r: F.concat_ws(",", r.start, r.length, r.period))
    return collapse_runs(docs).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", "longest.length", "longest.period",
        F.expr("longest.length * 1000 div longest.period").alias("exponent_milli"),
        F.sha2(F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
