"""Whitened vectors against numpy on the distinct vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from casewise.llm import whitening

SCHEMA = "vec_id long, vector array<long>, n int, key int, `a.b` int"


@pytest.mark.parametrize("by_count", [False, True])
def test_components_are_uncorrelated_over_distinct_vectors(spark, by_count):
    rng = np.random.default_rng(8)
    spread = np.linalg.qr(rng.normal(size=(7, 7)))[0] * [90, 50, 30, 20, 9, 4, 0]  # the last direction has no variance
    x = np.floor(rng.normal(size=(300, 7)) @ spread.T).astype(int) + 10**9
    x[:, 6] = x[:, 0] + 5
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(1000 + i, x[0].tolist()) for i in range(200)]
    odd = [(2000, None), (2001, []), (2002, [None, *[1] * 6]), (2003, [1, 2]), (None, x[1].tolist()), (5, x[5].tolist())]
    found = whitening.whiten(spark.createDataFrame([(*r, 1, 2, 3) for r in rows + odd], SCHEMA), 16, by_count).collect()
    every = [r for r in rows + odd if r[0] not in (2000, 2001, 2002, 2003)]
    assert sorted(str(r.vec_id) for r in found) == sorted(str(r[0]) for r in every)
    fit = np.array([v for _, v in every]) if by_count else np.unique(x, axis=0)
    exact = fit - 10**9
    n = len(fit)
    variance, axes = np.linalg.eigh(np.cov(exact.T, bias=True))
    variance, axes = variance[::-1][:6], axes[:, ::-1][:, :6]
    mean = exact.mean(axis=0)
    of = dict(rows)
    for r in found:
        v = np.array(of.get(r.vec_id, x[1])) - 10**9
        want = (v - mean) @ axes / np.sqrt(variance)
        assert np.abs(r.whitened) == pytest.approx(np.abs(want), abs=1e-8)
        assert r.n == n and r.deviation == sum((n * int(a) - int(s)) ** 2 for a, s in zip(v, exact.sum(axis=0), strict=True))
    assert found[0].explained == pytest.approx(variance / np.trace(np.cov(exact.T, bias=True)), rel=1e-9)
    assert 0 < found[0].identity_error < 1e-9


def test_few_or_no_vectors(spark):
    one = spark.createDataFrame([(1, [3, 4], 1, 2, 3), (2, [3, 4], 1, 2, 3)], SCHEMA)
    assert {(r.vec_id, tuple(r.whitened), r.deviation, r.n) for r in whitening.whiten(one).collect()} == {(1, (), 0, 1), (2, (), 0, 1)}
    assert whitening.whiten(one.limit(0)).collect() == []
    far = spark.createDataFrame([(1, [0, 0], 1, 2, 3), (2, [2**32, 0], 1, 2, 3)], SCHEMA)
    assert {r.deviation for r in whitening.whiten(far).collect()} == {None}


def test_components_on_a_grid(spark):
    rows = spark.createDataFrame([([0.5, -0.51],), ([float("nan"), 1.0],), ([None, 1.0],), (None,), ([float("inf")],)], "v array<float>")
    assert [r[0] for r in rows.select(whitening.grid(F.col("v"), 2, 10)).collect()] == [[11, 8], None, None, None, None]
