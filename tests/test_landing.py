"""Landed records: small made-up payloads and the rows that each must give."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest

from casewise.operators import load, normalize, plain_reports
from casewise.sources import landed as L

LANDED = "batch_id long, batch_name string, search_term string, record_pos int, landed_at timestamp, payload string"


def landed(spark, *batches: list[str]):
    rows = [(b, f"batch{b}", "term", pos, None, payload) for b, batch in enumerate(batches, 1) for pos, payload in enumerate(batch)]
    return spark.createDataFrame(rows, LANDED)


KINDS = {
    '{"safetyreportid": "A 1 "}': ("object", "A 1 "),
    '{"safetyreportid": 12345678901234567890}': ("object", "12345678901234567890"),
    '{"safetyreportid": 123}': ("object", "123"),
    '{"safetyreportid": 123.0}': ("object", None),
    '{"safetyreportid": "a", "safetyreportid": "b"}': ("object", "b"),
    '{"safetyreportid": true}': ("object", "True"),
    '{"safetyreportid": null}': ("object", None),
    '{"safetyreportid": ["x"]}': ("object", None),
    "{}": ("object", None),
    " [1, 2]": ("array", None),
    '"text"': ("string", None),
    "-1.5": ("number", None),
    "false": ("boolean", None),
    "null": ("null", None),
    '{"safetyreportid": "cut': ("invalid", None),
    "": ("invalid", None),
    '{"safetyreportid": "a"} more': ("invalid", None),
    '{"safetyreportid": "a"}}': ("invalid", None),
    '{"safetyreportid": "a"}, {"safetyreportid": "b"}': ("invalid", None),
}


def test_kind_and_id_of_each_payload(spark):
    records = landed(spark, list(KINDS))
    found = L.scan_landed_records(records.unionByName(records)).collect()
    assert len(found) == len(KINDS), "exact copies count once"
    payloads = list(KINDS)
    assert {payloads[r.record_pos]: (r.kind, r.safety_report_id) for r in found} == KINDS


#: Payload and disposition, in load order over two batches; "stored" is an id that the tables already have.
DISPOSITIONS = [
    [
        ("[1]", "error_shape"),
        ("not json", "error_shape"),
        ('{"safetyreportid": ""}', "skipped_no_id"),
        ('{"safetyreportid": 0}', "skipped_no_id"),
        ('{"patient": 1}', "skipped_no_id"),
        ('{"safetyreportid": "a", "patient": null}', "error_shape"),
        ('{"safetyreportid": "a", "patient": {"drug": "x"}}', "error_shape"),
        ('{"safetyreportid": "a", "patient": {"drug": [{"openfda": null}]}}', "error_shape"),
        ('{"safetyreportid": "a", "patient": {"drug": [{"openfda": {"generic_name": []}}]}}', "error_shape"),
        ('{"safetyreportid": "a", "patient": {"reaction": ["x"]}}', "error_shape"),
        ('{"safetyreportid": "a"}', "loaded"),
        ('{"safetyreportid": "a"}', "skipped_duplicate"),
        ('{"safetyreportid": "0"}', "loaded"),
        ('{"safetyreportid": "stored"}', "skipped_existing"),
        ('{"safetyreportid": "b", "patient": {"patientonsetage": "99999"}}', "error_overflow"),
    ],
    [
        ('{"safetyreportid": "a"}', "skipped_existing"),
        ('{"safetyreportid": "A"}', "loaded"),
        ('{"safetyreportid": "b", "patient": {"patientonsetage": "99"}}', "loaded"),
    ],
]


def test_each_record_gets_the_first_disposition_that_holds(spark):
    parsed = L.parse_landed(landed(spark, *[[p for p, _ in batch] for batch in DISPOSITIONS]))
    stored = spark.createDataFrame([("stored",)], "safety_report_id string")
    found = {(r.batch_id, r.record_pos): r.disposition for r in load.classify_records(parsed, stored).collect()}
    assert found == {(b, pos): want for b, batch in enumerate(DISPOSITIONS, 1) for pos, (_, want) in enumerate(batch)}


REPORT = """{
  "safetyreportid": "r1", "serious": "1", "seriousnessdeath": "2", "receiptdate": "20240229", "receivedate": "20230229",
  "occurcountry": "DE", "primarysource": {"qualification": "1"},
  "patient": {
    "patientsex": "2", "patientonsetage": "41.25", "patientweight": "-3",
    "drug": [
      {"medicinalproduct": "Some Drug", "drugcharacterization": "1", "drugindication": "Pain",
       "openfda": {"generic_name": ["SOMEDRUG"], "manufacturer_name": ["Maker A", "Maker B"]}},
      {"medicinalproduct": "OTHER", "drugcharacterization": "2"}],
    "reaction": {"reactionmeddrapt": "Headache", "reactionoutcome": "1"}}}"""


@pytest.fixture(scope="module")
def report(spark):
    return L.parse_landed(landed(spark, [REPORT])).cache()


def test_report_header(report):
    row = normalize.flatten_report_headers(report).first()
    assert (row.safety_report_id, row.serious, row.serious_death, row.serious_other) == ("r1", True, False, None)
    assert (row.receipt_date, row.receive_date) == (datetime.date(2024, 2, 29), None), "no such day in 2023"
    assert (row.reporter_country, row.reporter_qualification, row.outcome) == ("DE", "physician", None)


def test_codes_count_only_as_written(spark):
    values = ['"1"', "1", "1.0", "true", "null"]
    payloads = [
        f'{{"safetyreportid": "r", "serious": {v}, "patient": {{"patientsex": {v}, "drug": {{"drugcharacterization": {v}}}}}}}'
        for v in values
    ]
    parsed = L.parse_landed(landed(spark, payloads))
    flags = {r.record_pos: r.serious for r in normalize.flatten_report_headers(parsed).collect()}
    sexes = {r.record_pos: r.sex for r in normalize.flatten_patients(parsed).collect()}
    roles = {r.record_pos: r.drug_role_label == "suspect" for r in normalize.explode_drugs(parsed).collect()}
    assert [flags[i] for i in range(5)] == [True, True, False, False, None]
    assert [sexes[i] == "male" for i in range(5)] == [True, True, False, False, False]
    assert [roles[i] for i in range(5)] == [True, True, False, False, False]


def test_report_patient(report):
    row = normalize.flatten_patients(report).first()
    assert (row.safety_report_id, row.sex, row.weight_kg) == ("r1", "female", None), "a weight below 0 is none"
    assert row.age_years in (Decimal("41.2"), Decimal("41.3"))


def test_report_drugs(report):
    rows = sorted(normalize.explode_drugs(report).collect(), key=lambda r: r.drug_seq)
    assert [(r.medicinal_product, r.generic_name.lower(), r.manufacturer_name, r.drug_role, r.drug_role_label, r.indication) for r in rows] == [
        ("Some Drug", "somedrug", "Maker A", "1", "suspect", "Pain"), ("OTHER", "other", None, "2", "concomitant", None)]


def test_a_single_reaction_counts_as_a_list_of_one(report):
    rows = normalize.explode_reactions(report).collect()
    assert [(r.reaction_seq, r.reaction_term, r.outcome) for r in rows] == [(0, "Headache", "recovered")]


def test_first_seen_record_of_each_batch(spark):
    batch = ['{"safetyreportid": "a"}', '{"safetyreportid": "b"}', '{"safetyreportid": "a"}', '{"safetyreportid": "a"}']
    found = load.dedup_first_seen(L.parse_landed(landed(spark, batch, batch[:1]))).collect()
    assert sorted((r.batch_id, r.safety_report_id, r.record_pos, r.later_copies) for r in found) == [
        (1, "a", 0, 2), (1, "b", 1, 0), (2, "a", 0, 0)]


def test_only_ids_that_are_not_stored_are_new(spark):
    batches = ['{"safetyreportid": "a"}', '{"safetyreportid": "b"}', '{"safetyreportid": "a"}', "{}"], ['{"safetyreportid": "a"}']
    stored = spark.createDataFrame([("b",), ("A",), ("a ",)], "safety_report_id string")
    found = load.new_reports_only(load.dedup_first_seen(L.parse_landed(landed(spark, *batches))), stored).collect()
    assert sorted(map(tuple, found)) == [(1, 0, "a"), (2, 0, "a")], "ids must be the same text; earlier batches do not count"


def test_counters_of_each_batch_and_in_total(spark):
    parsed = L.parse_landed(landed(spark, *[[p for p, _ in batch] for batch in DISPOSITIONS]))
    stored = spark.createDataFrame([("stored",)], "safety_report_id string")
    found = load.audit_batches(load.classify_records(parsed, stored)).collect()
    assert {tuple(r) for r in found} == {
        (1, "batch1", 15, 2, 5, 8), (2, "batch2", 3, 2, 1, 0), (None, None, 18, 4, 6, 8)}


def test_single_values_are_read_by_code_that_the_jvm_compiles(spark):
    records = L.with_variant(landed(spark, ['{"safetyreportid": "a", "receiptdate": "20200131", "serious": 1}']))
    parsed = normalize.parse_records(records, text_col="payload").drop("drugs", "reactions", "shape_ok")
    assert [(r.receipt_date, r.serious) for r in parsed.collect()] == [(datetime.date(2020, 1, 31), True)]
    code = parsed._jdf.queryExecution().debug().codegenToSeq()
    sizes = [code.apply(i)._3().maxMethodCodeSize() for i in range(code.size())]
    assert sizes and all(0 < size <= 8000 for size in sizes), "larger methods are interpreted"


#: Made-up payloads and whether the values that a load needs are strings where they belong.
PLAIN = {
    REPORT: False,
    REPORT.replace('{"reactionmeddrapt": "Headache", "reactionoutcome": "1"}', "[]"): True,
    '{"safetyreportid": "a", "serious": null, "other": [1, null], "patient": {"drug": [{"openfda": {}}]}}': True,
    '{"safetyreportid": "a", "safetyreportid": "b", "receiptdate": ""}': True,
    '{"safetyreportid": "a", "patient": {"drug": [{}, null]}}': False,
    '{"safetyreportid": "a", "patient": {"drug": [{"drugcharacterization": null}]}}': False,
    '{"safetyreportid": "a", "patient": {"drug": [{"openfda": {"generic_name": []}}]}}': False,
    '{"safetyreportid": "a", "patient": null}': False,
    '{"safetyreportid": "a", "serious": {"x": "1"}}': False,
    '{"safetyreportid" : 5}': False,
    r'{"safety\u0072eportid": 5}': False,
    "{\"safetyreportid\": 'a'}": False,
    '{"safetyreportid": "a", "sender": NaN}': False,
    '{"safetyreportid": "a"}}': False,
    '{"safetyreportid": "a"} more': False,
    "null": False,
}


def test_plain_reports_give_the_rows_of_the_general_way(spark):
    records = landed(spark, list(PLAIN))
    read = records.select("payload", plain_reports.is_plain(plain_reports.read_plain(records.payload)))
    assert {r[0]: r[1] for r in read.collect()} == PLAIN
    general = normalize.parse_records(L.with_variant(records), keep=L.BATCH_COLUMNS, text_col="payload")
    found = L.parse_landed(records).select(*general.columns)
    assert sorted(found.collect(), key=lambda r: r.record_pos) == sorted(general.collect(), key=lambda r: r.record_pos)


def test_records_are_spread_evenly_for_parsing(spark):
    parts = L.spread(landed(spark, [REPORT])).rdd.getNumPartitions()
    assert parts == int(spark.conf.get("spark.sql.shuffle.partitions"))
