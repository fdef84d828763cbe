"""Periodic runs against a search of every period, on made-up words with planted repetitions."""

from __future__ import annotations

import hashlib
import random

import pytest

from lakeworks.llm.grammar import repair
from lakeworks.llm.periodic_runs import collapse_runs, find_runs, run_report


def brute_force_runs(words: list) -> list[tuple[int, int, int]]:
    """Compare every word with the one a period later, for every period."""
    runs = []
    for period in range(1, len(words) // 3 + 1):
        start = 0
        for at in range(len(words) - period + 1):
            if at + period == len(words) or words[at] != words[at + period]:
                end = at + period
                if end - start >= max(24, 3 * period) and not any(s <= start and end <= e for s, e, _ in runs):
                    runs.append((start, end, period))
                start = at + 1
    return sorted(runs, key=lambda run: (run[0], run[2]))


def planted_words(draw: random.Random) -> list[bytes]:
    words: list[int] = []
    for _ in range(draw.randint(1, 5)):
        base = [draw.randrange(draw.choice([1, 2, 3, 40])) for _ in range(draw.randint(1, 12))]
        words += (base * draw.randint(1, 14))[:draw.randint(1, 90)]
        if draw.random() < 0.3:
            words += words[-draw.randint(1, 60):] * draw.randint(1, 3)
    return [str(word).encode() for word in words[:400]]


def test_runs_equal_brute_force():
    draw, found = random.Random(11), 0
    for _ in range(500):
        words = planted_words(draw)
        assert find_runs(words) == (expected := brute_force_runs(words))
        found += len(expected)
    assert found > 500


def test_grammar_derives_its_sequence():
    draw = random.Random(2)
    for size in (2, 3, 50, 400):
        sequence = [draw.randrange(3) for _ in range(size)]
        grammar = repair(sequence, 3)
        derive = lambda s: [s] if s < 3 else [x for part in grammar.pairs[s - 3] for x in derive(part)]
        assert derive(2 + len(grammar.pairs)) == sequence and grammar.lengths[-1] == size


@pytest.mark.parametrize("length", [23, 24])
def test_shortest_run(length):
    assert len(find_runs([b"a"] * length)) == (length == 24)


def test_report(spark):
    ten = " ".join(map(str, range(10)))
    rows = [(1, f"start {ten}\n{ten}\t{ten} {ten} end", 0), (2, None, 0), (3, " \n", 0), (3, "x y  z", 0),
            (None, "b " * 200_000, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    collapsed = {r.collapsed: r.runs for r in collapse_runs(docs).collect()}
    assert collapsed == {f"start {ten} end": [(1, 40, 10)], "": [], "x y z": [], "b": [(0, 200_000, 1)]}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    found = {(r.doc_id, r.n_runs): tuple(r)[2:] for r in run_report(docs).collect() if r.doc_id != 3}
    assert found == {
        (1, 1): (1, 40, 10, 4000, digest("1,40,10\n"), digest(f"start {ten} end")),
        (2, 0): (None, None, None, None, digest(""), digest("")),
        (None, 1): (0, 200_000, 1, 200_000_000, digest("0,200000,1\n"), digest("b"))}
    assert run_report(docs.limit(0)).count() == 0


def test_report_prefers_most_repetitions(spark):
    text = " ".join(["a b"] * 15 + ["c"] * 30 + ["d"] * 30)
    row = run_report(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (3, 30, 30, 1, 30_000)
