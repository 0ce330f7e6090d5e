"""Searches for drug names in landed reports, with and without an index, on made-up payloads."""

from __future__ import annotations

import json

import pytest

from casewise.operators.landing_audits import reported_names, search_reports
from casewise.plans import loading
from casewise.sources import landed as L
from casewise.sources.name_index import NameIndex

TERMS = "term_id int, list_name string, list_pos int, brand string, generic string"


def report(report_id, *drugs) -> str:
    entries = [{"openfda": {"brand_name": brand, "generic_name": generic}} for brand, generic in drugs]
    return json.dumps({"safetyreportid": report_id, "patient": {"drug": entries}})


BATCHES = {
    1: [report("9", (["Alpha  Forte"], ["mild acid"])),
        report("10", (["ALPHA\tforte xr"], [])),
        report("11", (["alphaforte"], ["acid mild"])),
        report("9", (["alpha forte"], ["mild acid"])),
        report(None, (["alpha forte"], [])),
        "[]", "cut {"],
    2: [report("2", (["other"], ["Very Mild Acid Salt"]), (["forte alpha alpha forte"], None)),
        json.dumps({"safetyreportid": "3", "patient": {"drug": {"openfda": {"generic_name": ["mild mild acid", None]}}}}),
        report("4", (["mild acid"], ["alpha forte"])),
        '{"safetyreportid": "5", "patient": null}'],
}
#: The third term is found nowhere, the fourth by its generic name only.
SEARCHED = [(1, "alpha forte", "no such"), (2, "no such", "mild acid"), (3, "forte xr alpha", "salt very"), (4, None, "acid")]
FOUND = {(1, 1, "10"), (1, 2, "2"), (1, 3, "9"), (2, 1, "2"), (2, 2, "3"), (2, 3, "9"),
         (4, 1, "11"), (4, 2, "2"), (4, 3, "3"), (4, 4, "9")}


@pytest.fixture
def landed(spark):
    rows = [(b, f"batch{b}", pos, text) for b, batch in BATCHES.items() for pos, text in enumerate(batch)]
    return spark.createDataFrame(rows, "batch_id long, batch_name string, record_pos int, payload string")


@pytest.fixture
def terms(spark):
    return spark.createDataFrame([(i, "main", i, brand, generic) for i, brand, generic in SEARCHED], TERMS)


def test_names_match_as_whole_words(landed, terms):
    records = L.with_variant(landed)
    assert {tuple(r) for r in search_reports(records, terms).collect()} == FOUND
    assert {tuple(r) for r in search_reports(records, terms, cap=2).collect()} == {r for r in FOUND if r[1] <= 2}


def test_index_finds_the_same_reports(spark, landed, terms, tmp_path):
    index = NameIndex(spark, str(tmp_path / "index"))
    index.add_batches(landed.where("batch_id = 1"))
    assert {r.safety_report_id for r in index.search(terms).collect()} == {"9", "10", "11"}
    index.add_batches(landed.where("batch_id = 2"))
    index.add_batches(landed.where("batch_id = 2"))  # as after a stop
    assert {tuple(r) for r in index.search(terms).collect()} == FOUND
    assert {tuple(r) for r in index.search(terms, cap=2).collect()} == {r for r in FOUND if r[1] <= 2}


def test_index_over_all_landed_batches(spark, small_dir):
    found = loading.indexed_report_search(spark, small_dir).collect()
    assert found and sorted(found) == sorted(loading.search_reports_by_term(spark, small_dir).collect())


def test_names_are_found_in_one_parse(landed):
    names = reported_names(L.with_variant(landed), "batch_id")
    assert names._jdf.queryExecution().optimizedPlan().toString().count("parseJson") == 1


def test_names_are_read_without_copying_drug_entries(spark):
    payloads = [
        '{"safetyreportid": "a", "patient": {"drug": {"openfda": {"brand_name": ["One", null, 2], "generic_name": "x"}}}}',
        '{"safetyreportid": "b", "patient": {"drug": [1, null, {"openfda": []}, {"openfda": {"generic_name": ["Two", ["y"]]}}]}}',
        '{"safetyreportid": "c", "patient": {"drug": "z"}}',
    ]
    names = reported_names(L.with_variant(spark.createDataFrame([(p,) for p in payloads], "payload string")))
    assert sorted(names.collect()) == [
        ("a", "brand", "2"), ("a", "brand", "One"), ("b", "generic", "Two"), ("b", "generic", '["y"]')]
    assert "variant_get(e" not in names._jdf.queryExecution().optimizedPlan().toString()
