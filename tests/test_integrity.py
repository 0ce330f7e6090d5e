"""The integrity audit on made-up tables that break every rule."""

from __future__ import annotations

from casewise.operators.integrity import check_integrity
from casewise.sources.store import CaseTables
from made_up import table


def test_each_broken_rule_is_counted(spark):
    def rows(name, position, *given):
        columns = ["safety_report_id", *([position] if position else []), "etl_run_id"]
        return table(spark, name, [dict(zip(columns, r, strict=True)) for r in given])

    tables = CaseTables(
        reports=rows("case_reports", None, ("a", 1), ("a", 1), ("a", 7), ("b", None), ("c", 1), ("c", 2), (None, 8)),
        patients=rows("case_patients", None, ("a", 1), ("a", 1), ("x", 1), (None, 1)),
        drugs=rows("case_drugs", "drug_seq", ("a", 0, 1), ("a", 1, 1), ("a", 1, 9), ("x", 0, 9), ("x", 0, None), (None, 0, 1), (None, 0, 1)),
        reactions=rows("case_reactions", "reaction_seq", ("a", 0, 1), ("b", 0, 2)))
    runs = table(spark, "load_runs", [{"etl_run_id": 1}, {"etl_run_id": 2}, {"etl_run_id": 2}])
    found = {(r.table_name, r.check): r.violations for r in check_integrity(tables, runs).collect()}
    assert found == {
        ("case_reports", "null_key"): 1, ("case_reports", "duplicate_key"): 2, ("case_reports", "orphan"): 0, ("case_reports", "unknown_run"): 2,
        ("case_patients", "null_key"): 1, ("case_patients", "duplicate_key"): 1, ("case_patients", "orphan"): 2, ("case_patients", "unknown_run"): 0,
        ("case_drugs", "null_key"): 2, ("case_drugs", "duplicate_key"): 3, ("case_drugs", "orphan"): 4, ("case_drugs", "unknown_run"): 2,
        ("case_reactions", "null_key"): 0, ("case_reactions", "duplicate_key"): 0, ("case_reactions", "orphan"): 0, ("case_reactions", "unknown_run"): 0,
    }
    empty = CaseTables(*[df.limit(0) for df in tables.as_dict().values()])
    assert [r.violations for r in check_integrity(empty, runs).collect()] == [0] * 16
