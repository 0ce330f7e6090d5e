"""Best matches against the scores of all pairs."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from casewise.llm import jobs, topk_search

SCHEMA = "vec_id long, vector array<double>, rank int"


@pytest.mark.parametrize("block", [topk_search.CANDIDATES, 60])
@pytest.mark.parametrize("spread", [2, 100])  # 2: many equal scores
def test_matches_equal_those_of_all_pairs(spark, monkeypatch, block, spread):
    monkeypatch.setattr(topk_search, "CANDIDATES", block)
    monkeypatch.setattr(topk_search, "QUERIES", block)
    rng = random.Random(13)
    vectors = {i: [float(rng.randrange(-spread, spread)) for _ in range(6)] for i in range(400)}
    vectors |= {i: vectors[1] for i in range(400, 420)}
    odd = [(None, [1.0] * 6, 0), (900, None, 0), (901, [], 0), (902, [None] + [1.0] * 5, 0), (903, [float("nan")] * 6, 0),
           (904, [float("inf")] * 6, 0), (5, vectors[5], 0)]
    rows = spark.createDataFrame([(i, v, 0) for i, v in vectors.items()] + odd, SCHEMA)
    found = topk_search.top_k(rows, F.col("vec_id") % 7 == 0, 5).collect()
    want = set()
    for q in vectors:
        if q % 7 == 0:
            best = sorted((-sum(a * b for a, b in zip(vectors[q], v, strict=True)), i) for i, v in vectors.items() if i != q)[:5]
            want |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert len(found) == len(want) and {tuple(r) for r in found} == want


def test_fewer_rows_than_asked_for(spark):
    rows = spark.createDataFrame([(0, [1.0, 2.0], 0), (7, [3.0, -1.0], 0), (1, [1.0], 0)], SCHEMA)
    found = topk_search.top_k(rows, F.col("vec_id") % 7 == 0, 5).collect()
    assert sorted(map(tuple, found)) == [(0, 1, 7, 1), (7, 1, 0, 1)]
    assert topk_search.top_k(rows.limit(0), F.lit(True), 5).count() == 0


def test_vectors_that_are_not_finite_take_no_part_in_the_job(spark, tmp_path):
    odd = [(100, [float("nan"), 1.0]), (150, [float("inf"), 1.0]), (3, [float("inf"), 0.0]), (4, [1.0, float("-inf")]), (5, [float("nan"), 9.0])]
    rows = [(0, [1.0, 0.5]), (50, [-1.0, 2.0]), (1, [0.25, 0.25]), (2, [-3.0, 0.0])]
    spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = jobs.nearest_vectors(spark, str(tmp_path)).collect()
    want = set()
    for q, x in rows[:2]:
        best = sorted((-round(sum(a * b for a, b in zip(x, y, strict=True)) * 65536), i) for i, y in rows if i != q)
        want |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert {tuple(r) for r in found} == want
