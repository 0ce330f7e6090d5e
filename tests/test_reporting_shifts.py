"""Cuts of made-up series against all ways to cut them."""

from __future__ import annotations

import datetime
import itertools
import math
import random

import numpy as np

from casewise.operators.reporting_shifts import cut_series, reporting_shifts
from test_signals import made_up_cases


def cheapest(counts: list[int], price: float) -> list[int]:
    n, ways = len(counts), []
    for k in range(n):
        for cuts in itertools.combinations(range(1, n), k):
            edges = [0, *cuts, n]
            sums = [(sum(counts[a:b]), b - a) for a, b in itertools.pairwise(edges)]
            ways.append((sum(-s * math.log(s / q) for s, q in sums if s) + price * k, edges[:-1]))
    least = min(w[0] for w in ways)
    return min((w[1] + [n] for w in ways if w[0] < least + 1e-6))[:-1]


def test_cuts_are_the_cheapest_and_earliest():
    rng = random.Random(6)
    for _ in range(150):
        counts = [rng.choice([0, 0, 1, 2, 30]) for _ in range(rng.randrange(1, 9))]
        price = rng.choice([0.5, 2.0, 8.0])
        assert cut_series(np.array(counts), price) == cheapest(counts, price), counts


def test_jumps_are_found_and_flat_series_stay_whole(spark):
    reports = [(m, ["flat", *(["jump"] if m >= 7 else [])], []) for m in (1, 4, 7, 10) for _ in range(20)]
    found = {(r.generic_name, r.segment): tuple(r)[2:] for r in reporting_shifts(
        made_up_cases(spark, [*reports, (None, ["flat", "undated"], []), (1, ["", None, "jump"], [])])).collect()}
    day = {m: datetime.date(2020, m, 1) for m in (1, 4, 7, 10)}
    assert found == {
        ("flat", 1): (day[1], day[10], 80, 20.0),
        ("jump", 1): (day[1], day[4], 1, 0.5), ("jump", 2): (day[7], day[10], 40, 20.0)}
