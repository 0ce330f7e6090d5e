"""Properties of the incremental load, its restart, the streams and the raw archive."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from casewise.plans import loading
from casewise.session import work_folder
from casewise.sources import archive
from casewise.sources import landed as L
from casewise.sources.store import CaseStore

LANDED = "batch_id long, batch_name string, search_term string, record_pos int, landed_at timestamp, payload string"


def landed(spark, *batches: list[str]):
    at = datetime.datetime(2024, 5, 1, 12)
    rows = [(b, f"batch{b}", "term", pos, at, p) for b, batch in enumerate(batches, 1) for pos, p in enumerate(batch)]
    return spark.createDataFrame(rows, LANDED)


def report(name: str) -> str:
    return f'{{"safetyreportid": "{name}", "receiptdate": "20240105", "seriousnessdeath": "1"}}'


def ids(store: CaseStore) -> list[str]:
    return sorted(r[0] for r in store.table("case_reports").select("safety_report_id").collect())


def test_counters_add_up_and_rerun_adds_nothing(spark):
    store = CaseStore(spark, work_folder(spark, "prop-store"))
    records = landed(spark, [report("a"), report("b"), report("a"), "[]"], [report("b"), report("c")])
    before = datetime.datetime.now()
    first = {r.batch_id: r for r in loading.load_landed(store, records).collect()}
    assert [tuple(first[b])[3:7] for b in (1, 2)] == [(4, 2, 1, 1), (2, 1, 1, 0)]
    assert ids(store) == ["a", "b", "c"]
    stamps = [r[0] for r in store.table("case_reports").select("created_at").collect()]
    assert all(before <= s <= datetime.datetime.now() for s in stamps), "load times are this moment in any time zone"
    again = loading.load_landed(store, records).collect()
    assert sum(r.rows_loaded for r in again) == 0
    assert ids(store) == ["a", "b", "c"]
    assert store.runs().count() == 4
    assert {r.table_name: r.rows for r in loading.table_counts(store.reset()).collect()}["case_reports"] == 0


def test_stopped_load_is_recorded_and_finished(spark, tmp_path):
    records = landed(spark, [report("a")], [report("a"), report("b")], [report("b"), report("c")])
    root = str(tmp_path)
    records.write.parquet(f"{root}/landed_records.parquet")
    empty = CaseStore(spark, work_folder(spark, "prop-base"))
    for name in CaseStore.TABLES:
        empty.table(name).write.parquet(f"{root}/{name}.parquet")
    runs = sorted(loading.resume_stopped_load(spark, root).collect())
    assert [(r.batch_id, r.attempt, r.status) for r in runs] == [
        (1, 1, "complete"), (2, 1, "error"), (2, 2, "complete"), (3, 1, "complete")]
    assert [tuple(r)[4:8] for r in runs] == [(1, 1, 0, 0), (2, 0, 0, None), (2, 1, 1, 0), (2, 1, 1, 0)]
    assert [r.error_message is None for r in runs] == [True, False, True, True]
    assert len({r.etl_run_id for r in runs}) == 4


def test_filters_on_parsed_values_do_not_parse_again(spark):
    records = L.with_variant(landed(spark, [report("a"), "bad"]))
    named = records.where(F.expr("v is not null and try_variant_get(v, '$.safetyreportid', 'string') = 'a'"))
    assert named.count() == 1
    assert named._jdf.queryExecution().optimizedPlan().toString().count("parseJson") == 1


def test_each_table_reads_only_its_columns_of_the_parsed_records(spark):
    plans = {}

    class WatchedStore(CaseStore):
        def append(self, name, df):
            plans[name] = df._jdf.queryExecution().executedPlan().toString()
            super().append(name, df)

    loading.load_landed(WatchedStore(spark, work_folder(spark, "prop-store")), landed(spark, [report("a")]))
    assert "drugs" in plans["case_drugs"]
    assert not any("drugs" in plans[name] for name in ("case_reports", "case_patients", "case_reactions"))


def test_archived_texts_are_shuffled_once(spark):
    records = landed(spark, [report("a"), "cut {", report("b")], ["[]"])
    elements = archive.array_elements(records.unionByName(records))
    assert elements.count() == 4, "copies count once"
    assert elements._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1


def test_archive_gives_back_every_payload(spark):
    """Line breaks, cut or trailing text, strings and quotes are made up to break an array."""
    batches = [
        ['{"a": 1,\n "b": [1,\r\n2]}', '{"a": 1} trailing', '{"cut": "', '"text"', "[1, 2],", "", 'say "hi"\n', "1.0"],
        ["{}"],
    ]
    path = work_folder(spark, "prop-archive")
    written = archive.archive_batches(landed(spark, *batches), path).collect()
    assert sorted((r.batch_id, r.records) for r in written) == [(1, 8), (2, 1)]
    archive.archive_batches(landed(spark, [], ["[]"]), path)
    found = {(r.batch_name, r.record_pos): r.payload for r in archive.read_archive(spark, path).collect()}
    assert found == {("batch1", i): p for i, p in enumerate(batches[0])} | {("batch2", 0): "[]"}
    whole = spark.read.text(path, wholetext=True).select(F.try_parse_json("value").isNotNull()).collect()
    assert [r[0] for r in whole] == [True, True], "each file is one JSON array"
