"""Links and groups of vectors against the cosines of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from casewise.llm import vector_links

SCHEMA = "vec_id long, embedding array<double>, label int, id int, x int, `a.b` int"


def expected(rows: list[tuple], min_cosine: float) -> dict:
    """(links, smallest id reached) by row number, from all pairs."""
    def usable(r) -> bool:
        return r[0] is not None and r[2] is not None and bool(r[1]) and None not in r[1] and bool(np.isfinite(r[1]).all()) and any(r[1])

    found = [set() for _ in rows]
    for i, a in enumerate(rows):
        for j, b in enumerate(rows):
            if i != j and usable(a) and usable(b) and a[2] == b[2] and len(a[1]) == len(b[1]):
                x, y = np.array(a[1]), np.array(b[1])
                if x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= min_cosine:
                    found[i].add(j)
    out = []
    for i, r in enumerate(rows):
        seen, todo = {i}, [i]
        while todo:
            new = found[todo.pop()] - seen
            seen |= new
            todo += new
        out.append((r[0], len(found[i]), None if r[0] is None else min(rows[j][0] for j in seen)))
    return sorted(out, key=str)


@pytest.mark.parametrize("part", [vector_links.PART, 40])
def test_links_equal_those_of_all_pairs(spark, monkeypatch, part):
    monkeypatch.setattr(vector_links, "PART", part)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 24))
    # near the limit, so that chains form: a links with b, b with c, but not a with c
    rows = [(int(i), (centres[rng.integers(12)] + rng.normal(size=24) * rng.choice([0.1, 0.25, 0.4])).tolist(), int(rng.integers(3)))
            for i in rng.permutation(260)]
    rows += [(1000 + i, [3 * c for c in rows[0][1]] if i % 2 else rows[0][1], rows[0][2]) for i in range(30)]
    nan, inf = float("nan"), float("inf")
    rows += [(None, rows[0][1], rows[0][2]), (2001, None, 1), (2002, [], 1), (2003, [0.0] * 24, 1), (2004, [None] + [1.0] * 23, 1),
             (2005, [nan] * 24, 1), (2006, [inf] * 24, 1), (2007, rows[1][1], None), (2008, rows[1][1], None),
             (2009, [1e-200, 1e-200], 1), (2010, [1e200, 1e200], 1), (2011, [1.0], 1), (2012, [-2.0], 1), rows[5], rows[5]]
    vectors = spark.createDataFrame([(*r, 1, 2, 3) for r in rows], SCHEMA)
    found = vector_links.near_vectors(vectors, 0.93).collect()
    with np.errstate(all="ignore"):
        rows = [(r[0], [1.0, 1.0], r[2]) if r[0] in (2009, 2010) else r for r in rows]
        assert sorted(((r.vec_id, r.n_links, r.component_id) for r in found), key=str) == expected(rows, 0.93)
    assert all(r.kept == (r.vec_id == r.component_id) for r in found if r.vec_id is not None)
    assert max(r.n_links for r in found) > 30


def test_no_rows(spark):
    assert vector_links.near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
