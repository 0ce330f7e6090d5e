"""Case reviews on a few made-up cases, and risk scores on stored ones."""

from __future__ import annotations

import datetime
import json
from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from casewise import schemas
from casewise.operators import case_review, case_versions, risk
from casewise.plans import reviews
from casewise.sources.store import CaseTables, read_case_tables
from made_up import table


@pytest.fixture(scope="module")
def cases(spark):
    def drug(report, seq, name, role):
        return {"safety_report_id": report, "drug_seq": seq, "generic_name": name, "drug_role": role}

    return CaseTables(
        reports=table(spark, "case_reports", [
            {"safety_report_id": r, "serious_death": r == "r1", "serious_other": True} for r in ("r1", "r2", "r3", "r4")]),
        patients=table(spark, "case_patients", [{"safety_report_id": "r1", "sex": "male"}]),
        drugs=table(spark, "case_drugs", [
            drug("r1", 1, "b", "2"), drug("r1", 0, "c", "1"), drug("r1", 2, "c", "1"),
            drug("r2", 0, "a", "2"), drug("r2", 1, "b", "1"),
            drug("r3", 0, "d", "1"), drug("r3", 1, "e", "1"), drug("r3", 2, "", "2"), drug("r3", 3, None, "2"),
            drug("gone", 0, "d", "1"), drug("gone", 1, "a", "2")]),
        reactions=table(spark, "case_reactions", [
            {"safety_report_id": "r1", "reaction_seq": 1, "reaction_term": "Pain"},
            {"safety_report_id": "r1", "reaction_seq": 0, "reaction_term": None}]),
    )


def test_line_listing_keeps_order_and_repeated_entries(cases):
    rows = {r.safety_report_id: r for r in case_review.case_line_listing(cases).collect()}
    assert sorted(rows) == ["r1", "r2", "r3", "r4"]
    assert (rows["r1"].sex, rows["r1"].criteria) == ("male", ["death", "other"])
    assert [d.generic_name for d in rows["r1"].drugs] == ["c", "b", "c"]
    assert [x.reaction_term for x in rows["r1"].reactions] == [None, "Pain"]
    assert (rows["r4"].sex, rows["r4"].drugs, rows["r4"].reactions) == (None, [], [])


def test_names_of_one_role_are_not_connected(cases):
    found = {tuple(r) for r in case_review.co_medication_components(cases).collect()}
    assert found == {("a", "a", 3), ("b", "a", 3), ("c", "a", 3), ("d", "d", 1), ("e", "e", 1)}


def test_long_chains_are_one_component(spark):
    n = 40
    nodes = spark.range(n).toDF("node")
    links = spark.range(n - 1).selectExpr("id AS a", "id + 1 AS b")
    assert {r.component for r in case_review.connected(nodes, links).collect()} == {0}


def test_same_case_under_two_ids(spark):
    def child(report, seq, column, value, **more):
        return {"safety_report_id": report, column: value, ("drug_seq" if column == "generic_name" else "reaction_seq"): seq, **more}

    ids = ["a", "b", "c", "d", "e"]
    tables = CaseTables(
        reports=table(spark, "case_reports", [{"safety_report_id": r} for r in ids]),
        patients=table(spark, "case_patients", [
            {"safety_report_id": r, "age_years": Decimal(41 if r != "c" else 42), "sex": None if r in "de" else "male"} for r in ids]),
        drugs=table(spark, "case_drugs", [child(r, 0, "generic_name", n, drug_role="1") for r, n in zip(ids, ["X", "x ", "x", "x", "x"])]),
        reactions=table(spark, "case_reactions", [child(r, i, "reaction_term", t) for r in ids for i, t in enumerate(["Pain", "Rash"])]),
    )
    assert sorted(tuple(r) for r in case_review.near_duplicate_cases(tables).collect()) == [("a", "a", None, 2), ("a", "b", None, 2)]


def test_spellings_of_one_concept(spark):
    terms = ["Oedema peripheral", "Peripheral edema", "peripheral edemas", "Peripheral edema", "Pruritus", "Abscess", "--", "", None]
    tables = CaseTables(None, None, None, table(spark, "case_reactions", [
        {"safety_report_id": "r", "reaction_seq": i, "reaction_term": t} for i, t in enumerate(terms)]))
    found = {r.reaction_term: (r.concept, r.reactions) for r in case_review.reaction_term_clusters(tables).collect()}
    assert found == {
        "Oedema peripheral": ("Peripheral edema", 1), "Peripheral edema": ("Peripheral edema", 2),
        "peripheral edemas": ("Peripheral edema", 1), "Pruritus": ("Pruritus", 1), "Abscess": ("Abscess", 1),
        "--": ("--", 1), "": ("", 1)}


def test_risk_scores_rank_held_out_reports(spark, small_dir):
    tables = read_case_tables(spark, small_dir)
    scored = risk.seriousness_risk(tables)
    assert risk.held_out_auc(scored) >= 0.65
    low, high, n = scored.selectExpr("min(score)", "max(score)", "count(score)").first()
    assert 0 <= low <= high <= 1 and n == tables.reports.count()
    unlabelled = replace(tables, reports=tables.reports.where("safety_report_id LIKE '%7'"))
    assert {r.score for r in risk.seriousness_risk(unlabelled).collect()} == {0.5}, "held-out reports teach nothing"


def test_follow_ups_replace_whole_reports(spark, tmp_path):
    def record(name, date, *drugs):
        listed = [{"medicinalproduct": d, "drugcharacterization": "1"} for d in drugs]
        return json.dumps({"safetyreportid": name, "receiptdate": date, "patient": {"drug": listed}})

    day = datetime.date(2024, 1, 5)
    stored = CaseTables(
        reports=table(spark, "case_reports", [
            {"safety_report_id": r, "receipt_date": d} for r, d in (("old", day), ("same", day), ("undated", None), ("alone", day))]),
        patients=table(spark, "case_patients", [{"safety_report_id": "old", "sex": "male"}]),
        drugs=table(spark, "case_drugs", [{"safety_report_id": r, "drug_seq": i, "generic_name": "x"} for r in ("old", "same", "new") for i in range(3)]),
        reactions=table(spark, "case_reactions", [{"safety_report_id": "old", "reaction_seq": 0}]),
    )
    payloads = [
        record("old", "20240301", "a", "b"), record("old", "20240301", "c"), record("old", "20240201"),
        record("same", "20240105", "a"), record("undated", "20200101"), record("new", None, "a"), "[]"]
    landed = spark.createDataFrame(
        [(1, "batch", "term", i, None, p) for i, p in enumerate(payloads)], schemas.LANDED_RECORDS.simpleString()[7:-1])
    folder = str(tmp_path / "refreshed")
    found = {tuple(r) for r in reviews.refresh_tables(stored, landed, folder).collect()}
    assert found == {
        ("old", "replaced", datetime.date(2024, 3, 1), 1, 0), ("same", "kept", day, 3, 0),
        ("undated", "replaced", datetime.date(2020, 1, 1), 0, 0), ("new", "inserted", None, 1, 0)}
    after = read_case_tables(spark, folder)
    assert after.reports.count() == 5 and after.patients.where("safety_report_id = 'old'").first().sex != "male"
    again = reviews.refresh_tables(after, landed, str(tmp_path / "again"))
    assert {r.action for r in again.collect()} == {"kept"}


def test_refreshed_tables_read_only_their_columns_of_the_newest_versions(spark, tmp_path, monkeypatch):
    plans = []
    refresh = case_versions.refresh

    def watched(tables, decided, created_at):
        done = refresh(tables, decided, created_at)
        plans.extend(t._jdf.queryExecution().executedPlan().toString() for t in (done.tables.patients, done.tables.drugs))
        return done

    monkeypatch.setattr(case_versions, "refresh", watched)
    stored = CaseTables(*[table(spark, f"case_{name}", []) for name in ("reports", "patients", "drugs", "reactions")])
    landed = spark.createDataFrame(
        [(1, "batch", "term", 0, None, '{"safetyreportid": "a"}')], schemas.LANDED_RECORDS.simpleString()[7:-1])
    assert [r.action for r in reviews.refresh_tables(stored, landed, str(tmp_path / "new")).collect()] == ["inserted"]
    assert ["drugs" in plan for plan in plans] == [False, True]


def test_misspelled_terms_join_the_right_one(spark):
    # made-up counts: frequent terms, slips in them, and rare or short terms that only look alike
    counts = {"Headache": 60, "Haedache": 2, "Headach": 1, "Hedache": 3, "Headacke": 4, "Dysphagia": 30, "Dysphasia": 20,
              "Rash": 50, "Rush": 1, "Hypotension": 60, "Hypertension": 3, "Cough": 30, "Coughs": 2}
    rows = [{"safety_report_id": f"{t}{n}", "reaction_seq": 0, "reaction_term": t} for t, c in counts.items() for n in range(c)]
    empty = {"reports": table(spark, "case_reports", []), "patients": table(spark, "case_patients", []), "drugs": table(spark, "case_drugs", [])}
    found = case_review.reaction_term_clusters(CaseTables(reactions=table(spark, "case_reactions", rows), **empty)).collect()
    assert {r.reaction_term: r.reactions for r in found} == counts
    joined = {r.reaction_term: r.concept for r in found if r.reaction_term != r.concept}
    assert joined == {**dict.fromkeys(["Haedache", "Headach", "Hedache", "Headacke"], "Headache"), "Coughs": "Cough"}


def test_follow_ups_with_one_changed_detail_are_found(spark, small_dir):
    """Copies of stored reports under new ids, each with one detail made up anew."""
    stored = read_case_tables(spark, small_dir)
    told = stored.reports.join(stored.patients.where("age_years is not null").select("safety_report_id"), "safety_report_id", "left_semi").where(
        "receive_date is not null and reporter_country is not null")
    some = told.join(stored.drugs.where("drug_role = '1' and generic_name <> ''"), "safety_report_id", "left_semi").join(
        stored.reactions.where("reaction_term <> ''"), "safety_report_id", "left_semi").select("safety_report_id")
    ids = [r[0] for r in some.orderBy("safety_report_id").collect()][::5]
    which = F.substring("safety_report_id", 2, 1)

    def copies(name: str, rows, column: str, change: str, value):
        mine = spark.createDataFrame([(i, f"f{n % 4}-{i}") for n, i in enumerate(ids)], "safety_report_id string, new string")
        made = rows.join(mine, "safety_report_id").withColumn("safety_report_id", F.col("new")).drop("new")
        return rows.unionByName(made.withColumn(column, F.when(which == change, value).otherwise(F.col(column))))

    tables = CaseTables(
        copies("reports", stored.reports, "receive_date", "0", F.date_add("receive_date", 40)),
        copies("patients", stored.patients, "age_years", "1", F.lit(None)),
        copies("drugs", stored.drugs, "generic_name", "2", F.lit("another name")),
        copies("reactions", stored.reactions, "reaction_term", "3", F.lit("Another term")))
    groups = {r.safety_report_id: r.case_group for r in case_review.near_duplicate_cases(tables).collect()}
    found = [i for n, i in enumerate(ids) if groups.get(i) and groups[i] == groups.get(f"f{n % 4}-{i}")]
    assert len(ids) > 30 and len(found) >= 0.9 * len(ids)
    others = {i for i in groups if "-" not in i and i not in ids}
    assert len(others) <= 0.02 * stored.reports.count()
