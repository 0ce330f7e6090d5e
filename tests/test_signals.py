"""Signals on a few made-up reports and against plain reference SQL."""

from __future__ import annotations

import datetime

import pytest

from casewise.operators import signals
from casewise.operators import sql as reference
from casewise.plans import signals as jobs
from casewise.sources.store import CaseTables
from made_up import table
from oracle import duck_rows, normalized


def made_up_cases(spark, reports: list[tuple]) -> CaseTables:
    """Reports given as (quarter's month, suspect names, terms)."""
    def ids(column: int):
        return [(f"r{n:03}", k, x) for n, r in enumerate(reports) for k, x in enumerate(r[column])]

    return CaseTables(
        reports=table(spark, "case_reports", [
            {"safety_report_id": f"r{n:03}", "receipt_date": r[0] and datetime.date(2020, r[0], 9)} for n, r in enumerate(reports)]),
        patients=table(spark, "case_patients", []),
        drugs=table(spark, "case_drugs", [
            {"safety_report_id": i, "drug_seq": k, "generic_name": x, "drug_role": "1"} for i, k, x in ids(1)]),
        reactions=table(spark, "case_reactions", [
            {"safety_report_id": i, "reaction_seq": k, "reaction_term": x} for i, k, x in ids(2)]),
    )


@pytest.mark.parametrize("places", [signals.TERMS_PER_PLACE, 1])
def test_counts_and_ratios_of_pairs(spark, monkeypatch, places):
    monkeypatch.setattr(signals, "TERMS_PER_PLACE", places)
    cases = made_up_cases(spark, [
        *[(1, ["x", "x"], ["Pain", "Pain", "Rash"])] * 3, (1, ["x", "y"], ["Rash"]), *[(1, ["y"], ["Pain"])] * 2,
        *[(None, ["y", ""], ["Cough", None])] * 4, (1, ["x"], []), (1, [None], ["Pain"]), (1, ["z"], ["Pain"])])
    found = {r[:2]: tuple(r[2:]) for r in signals.disproportionality_signals(cases).collect()}
    assert found == {
        ("x", "Pain"): (3, 1, 3, 4, pytest.approx((3 / 4) / (3 / 7)), pytest.approx(4.0)),
        ("x", "Rash"): (4, 0, 0, 7, None, None),
        ("y", "Cough"): (4, 3, 0, 4, None, None)}


def test_signals_begin_and_end_with_the_reports_of_others(spark):
    # the pair's third report comes in January, others without it from April on
    pair, other, both = (["x"], ["Pain"]), (["y"], ["Rash"]), (["y"], ["Pain"])
    cases = made_up_cases(spark, [
        *[(1, *pair)] * 3, (1, *other), *[(4, *other)] * 9, *[(7, *both)] * 90, *[(None, *pair)] * 5])
    found = {r[:2]: tuple(r[2:]) for r in signals.emerging_signals(cases).collect()}
    n, a, d = 13, 3, 10
    chi2 = n * (a * d - n / 2) ** 2 / (3 * 10 * 3 * 10)
    assert found[("x", "Pain")] == (datetime.date(2020, 4, 1), 3, None, pytest.approx(chi2), False)


@pytest.mark.parametrize("job", ["disproportionality_signals", "emerging_signals"])
def test_signals_match_reference_sql(spark, tables_dir, job):
    found = getattr(jobs, job)(spark, tables_dir)
    columns, expected = duck_rows(tables_dir, reference.load(job))
    assert found.columns == columns
    got, want = normalized(found.collect()), normalized(expected)
    assert len(got) == len(want)
    for g, w in zip(got, want, strict=True):
        assert g == pytest.approx(w, rel=1e-9) if all(isinstance(x, float) for x in w) else [
            pytest.approx(x, rel=1e-9) if isinstance(x, float) else x for x in w] == list(g)
