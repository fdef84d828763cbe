"""Vector search and whitening against brute force over small and odd tables."""

from __future__ import annotations

import math

import numpy as np
import pytest

from lakeworks.llm.spectrum import Spectrum
from lakeworks.llm.vector_search import nearest_vectors
from lakeworks.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, label int, rank int, score string"


def random_rows(count: int, length: int, seed: int = 3) -> list[tuple]:
    """Made-up vectors around a few centres, with copies, nulls and non-finite entries among them."""
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(4, length))
    vectors = [(centres[i % 4] + draw.normal(size=length) * 0.2).tolist() for i in range(count)]
    for i in range(0, count, 3):
        vectors[i] = vectors[0]
    vectors[5], vectors[7], vectors[8] = None, [None] * length, [math.nan] + [0.0] * (length - 1)
    vectors[10] = [math.inf] * length
    return [(i, v, 0, 1, "s") for i, v in enumerate(vectors)]


def usable(rows: list[tuple]) -> dict[int, np.ndarray]:
    return {i: np.float32(v).astype(float) for i, v, *_ in rows
            if v is not None and None not in v and np.isfinite(v).all()}


@pytest.mark.parametrize("k", [1, 5, 400])
def test_search_equals_brute_force(spark, k):
    rows = random_rows(300, 12)
    whole = {i: np.floor(v * 256).astype(int) for i, v in usable(rows).items()}
    expected = []
    for query in (i for i in whole if i % 10 == 0):
        scores = sorted((-int(whole[query] @ v), i) for i, v in whole.items() if i != query)[:k]
        expected += [(query, rank, i, -score) for rank, (score, i) in enumerate(scores, 1)]
    found = nearest_vectors(spark.createDataFrame(rows, SCHEMA), every=10, k=k)
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_search_on_odd_rows(spark):
    rows = [(0, [1.0, 0.0], 0, 0, ""), (0, [1.0, 0.0], 0, 0, ""), (1, [3e38, 1.0], 0, 0, ""),
            (2, [1.0], 0, 0, ""), (None, [1.0, 1.0], 0, 0, ""), (3, [0.5, 9.0], 0, 0, ""), (50, [], 0, 0, "")]
    found = nearest_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 2**63 - 1), (0, 2, 3, 32768)]
    assert nearest_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_spectrum_follows_rows_and_merges():
    draw = np.random.default_rng(1)
    rows = np.floor(draw.normal(size=(60, 9)) * [9, 9, 5, 5, 3, 0, 1, 1, 1]) + 1000
    rows[:20] = rows[0]
    whole, other = Spectrum(9), Spectrum(9)
    for row in rows[:35]:
        whole.add(row)
    for row in rows[35:]:
        other.add(row)
    whole.merge(other)
    centred = rows - rows.mean(axis=0)
    assert np.allclose(whole.vectors.T @ whole.vectors, np.eye(9), atol=1e-12)
    assert np.allclose(whole.vectors * whole.values @ whole.vectors.T, centred.T @ centred, atol=1e-8)


def test_whitening_equals_direct_decomposition(spark):
    rows = random_rows(4500, 6)  # more than one task's rows
    whole = {i: np.floor(v * 64).astype(int) + 1_000_000 for i, v in usable(rows).items()}
    fitted = np.array(sorted({tuple(v.tolist()) for v in whole.values()}))
    count, sums = len(fitted), fitted.sum(axis=0)
    variances, axes = np.linalg.eigh(np.cov(fitted.T, bias=True))
    found = {}
    for row in whiten(spark.createDataFrame(rows, SCHEMA), components=4).collect():
        found[row.vec_id, row.component] = row
        assert row.n == count and row.identity_error < 1e-9
    assert len(found) == 4 * len(whole)
    for component in range(1, 5):
        variance, axis = variances[-component], axes[:, -component]
        expected = np.array([(v - sums / count) @ axis / np.sqrt(variance) for v in whole.values()])
        got = np.array([found[i, component].whitened for i in whole])
        assert np.allclose(got, expected * np.sign(expected[1] * got[1]), atol=1e-8)
        assert found[1, component].explained == pytest.approx(variance / variances.sum(), rel=1e-9)
    for i, v in whole.items():
        assert found[i, 1].deviation == sum((count * int(x) - int(s)) ** 2 for x, s in zip(v, sums))


def test_whitening_without_variance(spark):
    same = [(i, [1.0, 2.0], 0, 0, "") for i in range(3)]
    found = whiten(spark.createDataFrame([*same, (None, [1.0, 2.0], 0, 0, ""), (9, [1.0], 0, 0, "")], SCHEMA)).collect()
    assert len(found) == 8 and {(r.n, r.deviation, r.whitened, r.explained) for r in found} == {(1, 0, None, None)}
    line = whiten(spark.createDataFrame([(1, [0.0, 0.0], 0, 0, ""), (2, [1.0, 0.0], 0, 0, "")], SCHEMA)).collect()
    assert sorted((r.vec_id, r.component, r.whitened and abs(r.whitened)) for r in line) == [
        (1, 1, 1.0), (1, 2, None), (2, 1, 1.0), (2, 2, None)]
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == 0
