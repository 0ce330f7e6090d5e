"""Breakdowns and audits agree with plain reference SQL on every table set."""

from __future__ import annotations

import pytest

from casewise.operators import sql as reference
from casewise.plans import bundles, reports
from oracle import assert_same

JOBS = {
    "kpis_suspect_only": reports.kpis_suspect_only,
    "reporter_mix": reports.reporter_mix,
    "country_breakdown": reports.country_breakdown,
    "seriousness_criteria": reports.seriousness_criteria,
    "polypharmacy_distribution": reports.polypharmacy_distribution,
    "receipt_lag": reports.receipt_lag,
    "serious_rate_trend": reports.serious_rate_trend,
    "manufacturer_counts": reports.manufacturer_counts,
    "duplicate_drug_mentions": reports.duplicate_drug_mentions,
    "case_completeness": reports.case_completeness,
    "interrupted_runs": reports.interrupted_runs,
    "run_row_reconciliation": reports.run_row_reconciliation,
    "load_history": reports.load_history,
    "check_integrity": bundles.check_integrity,
}


@pytest.mark.parametrize("job", sorted(JOBS))
def test_job_matches_reference_sql(spark, tables_dir, job):
    assert_same(JOBS[job](spark, tables_dir), tables_dir, reference.load(job))
