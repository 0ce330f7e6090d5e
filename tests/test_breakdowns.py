"""Breakdowns and bundles on a few made-up cases, with the rows that each must give."""

from __future__ import annotations

import datetime
import json
from decimal import Decimal

import pytest

from casewise.operators import analytics, audits, breakdowns, integrity, profiles
from casewise.sources.store import CaseTables
from made_up import table

Q1, Q2 = datetime.date(2024, 1, 1), datetime.date(2024, 4, 1)


@pytest.fixture(scope="module")
def catalog(spark):
    return table(spark, "drug_catalog", [
        {"ordinal": 0, "slug": "dru", "label": "Dru (genx)"}, {"ordinal": 1, "slug": "none", "label": "None"}])


@pytest.fixture(scope="module")
def cases(spark):
    def drug(report, seq, generic, role, label, product=None, indication=None):
        return {"safety_report_id": report, "drug_seq": seq, "generic_name": generic, "drug_role": role,
                "drug_role_label": label, "medicinal_product": product, "indication": indication}

    return CaseTables(
        reports=table(spark, "case_reports", [
            {"safety_report_id": "r1", "receipt_date": datetime.date(2024, 2, 9), "serious": True},
            {"safety_report_id": "r2", "receipt_date": datetime.date(2024, 5, 1), "serious": None}]),
        patients=table(spark, "case_patients", [
            {"safety_report_id": "r1", "age_years": Decimal(17), "sex": None},
            {"safety_report_id": "r2", "age_years": None, "sex": "unknown"}]),
        drugs=table(spark, "case_drugs", [
            drug("r1", 0, "drugx", "1", "suspect", "Pill", " pain "), drug("r1", 1, "Drux", "2", "concomitant", "pill"),
            drug("r2", 0, "druid", "1", "suspect", None, ""), drug("gone", 0, "other", "1", "suspect", "PILL", "pain")]),
        reactions=table(spark, "case_reactions", [
            {"safety_report_id": "r1", "reaction_seq": i, "reaction_term": t} for i, t in enumerate(["Pain", "PAIN ", "Rash", None])]),
    )


def rows(df) -> set[tuple]:
    return {tuple(r) for r in df.collect()}


def test_breakdowns_per_drug(cases, catalog):
    assert rows(breakdowns.age_band_distribution(cases, catalog)) == {("dru", "0-17", 1, 1), ("dru", "unknown", 1, 0)}
    assert rows(breakdowns.drug_role_mix(cases, catalog)) == {("dru", "1", "suspect", 2, 2), ("dru", "2", "concomitant", 1, 1)}
    assert [(s, n, i.lower(), c) for s, n, i, c in rows(breakdowns.indication_counts(cases, catalog))] == [("dru", 1, "pain", 1)]
    assert rows(breakdowns.slug_match_names(cases, catalog)) == {("dru", "drugx", 1, 1), ("dru", "drux", 1, 0), ("dru", "druid", 1, 1)}
    assert rows(breakdowns.quarterly_growth(cases, catalog)) == {("dru", Q1, 1, 0, None), ("dru", Q2, 1, 1, 0.0)}
    assert rows(analytics.sex_distribution(cases, catalog, merge_unknown=True)) == {("dru", "unknown", 2)}
    assert rows(breakdowns.top_reactions_by_quarter(cases, catalog)) == {
        ("dru", Q1, 1, "PAIN ", 1), ("dru", Q1, 2, "Pain", 1), ("dru", Q1, 3, "Rash", 1)}


def test_spellings_of_terms_and_products(cases):
    assert rows(audits.reaction_term_variants(cases)) == {("pain", "Pain", 1), ("pain", "PAIN ", 1)}
    found = [(p.lower(), *rest) for p, *rest in rows(audits.product_generic_map(cases))]
    assert found == [("pill", 3, 3, "Drux", pytest.approx(1 / 3))]


def test_overview_is_one_row(cases, catalog):
    (row,) = profiles.overview(cases, catalog).collect()
    assert (row.kpis.total_reports, row.kpis.serious_reports) == (2, 1)
    assert [(s.slug, s.total_reports) for s in row.summary] == [("dru", 2), ("none", 0)]
    assert [(d["drug"], d["count"]) for d in row.top_drugs] == [("Dru", 2), ("None", 0)]


def test_purge_takes_the_rows_of_a_report(cases):
    ids = cases.reports.where("safety_report_id = 'r1'").select("safety_report_id")
    left = integrity.purge_reports(cases, ids).as_dict()
    assert {name: df.count() for name, df in left.items()} == {
        "case_reports": 1, "case_patients": 1, "case_drugs": 2, "case_reactions": 0}
