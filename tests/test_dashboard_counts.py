"""Counts kept by changes against full recounts of the tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from casewise.operators import analytics
from casewise.operators.dashboard_counts import DashboardCounts
from casewise.plans import bundles
from casewise.plans.loading import load_landed
from casewise.sources import landed as L
from casewise.sources.store import CaseStore, CaseTables, read_case_tables, read_catalog

FIGURES = ["slug", "total_reports", "serious_reports", "death_reports", "pct_serious", "top_reaction", "top_reaction_n"]


def recount(tables: CaseTables, catalog) -> set[tuple]:
    top = analytics.top_reactions(tables, catalog, limit=1).select(
        "slug", F.col("reaction_term").alias("top_reaction"), F.col("n").alias("top_reaction_n"))
    return {tuple(r) for r in analytics.report_kpis(tables, catalog).where("slug is not null").join(top, "slug", "left").select(*FIGURES).collect()}


@pytest.fixture
def store(spark, small_dir, tmp_path):
    return CaseStore(spark, str(tmp_path / "store"), base=small_dir)


def test_changes_add_up_to_a_recount(spark, small_dir, store, tmp_path):
    catalog = read_catalog(spark, small_dir)
    counts = DashboardCounts(str(tmp_path / "counts"), catalog)
    landed = L.read_landed(spark, small_dir)
    batches = sorted(r.batch_id for r in landed.select("batch_id").distinct().collect())
    some = landed.where(F.col("batch_id") <= batches[len(batches) // 2])

    def now() -> set[tuple]:
        rows = counts.history().select("run", "purge", *FIGURES).collect()
        last = max((r.run, r.purge) for r in rows)
        return {tuple(r)[2:] for r in rows if (r.run, r.purge) == last}

    counts.start(store.tables())
    assert now() == recount(read_case_tables(spark, small_dir), catalog)
    load_landed(store, some)
    counts.add_runs(store)
    loaded = now()
    assert loaded == recount(store.tables(), catalog)
    load_landed(store, some)  # nothing new
    counts.add_runs(store)
    assert now() == loaded
    # the reports of each drug's top reaction go, so that other terms come up
    tops = [r[5] for r in loaded if r[5]]
    gone = store.tables().reactions.where(F.col("reaction_term").isin(tops)).select("safety_report_id")
    counts.take_back(store.tables(), gone)
    purged = bundles.write_purged(store.tables(), gone)
    assert now() == recount(purged, catalog) != loaded


def test_every_step_has_every_drug(spark, small_dir):
    rows = bundles.maintain_drug_dashboard(spark, small_dir).collect()
    slugs = {r.slug for r in read_catalog(spark, small_dir).collect()}
    batches = L.read_landed(spark, small_dir).select("batch_id").distinct().count()
    assert {(r.step, r.slug) for r in rows} == {(s, x) for s in range(batches + 2) for x in slugs}
    assert len(rows) == (batches + 2) * len(slugs)
    assert {r.step for r in rows if r.batch_id is None} == {0, batches + 1}
    by_step = sorted({(r.step, r.batch_id) for r in rows if r.batch_id is not None})
    assert [b for _, b in by_step] == sorted(b for _, b in by_step)
