"""Runnable breakdown and audit jobs of ``(spark, root)`` over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casewise.operators import analytics as A
from casewise.operators import approx, audits, breakdowns
from casewise.sources.store import read_case_tables, read_catalog, read_runs


def _t(spark, root):
    return read_case_tables(spark, root)


def _c(spark, root):
    return read_catalog(spark, root)


def kpis_suspect_only(spark: SparkSession, root: str) -> DataFrame:
    return breakdowns.kpis_suspect_only(_t(spark, root), _c(spark, root))


def top_reactions_distinct_reports(spark: SparkSession, root: str) -> DataFrame:
    return A.top_reactions(_t(spark, root), _c(spark, root), distinct_reports=True)


def sex_distribution_merged(spark: SparkSession, root: str) -> DataFrame:
    return A.sex_distribution(_t(spark, root), _c(spark, root), merge_unknown=True)


def alias_catalog_kpis(spark: SparkSession, root: str) -> DataFrame:
    return breakdowns.alias_catalog_kpis(_t(spark, root), _c(spark, root))


def reaction_outcome_mix(spark: SparkSession, root: str) -> DataFrame:
    return breakdowns.reaction_outcome_mix(_t(spark, root), _c(spark, root))


def age_band_distribution(spark: SparkSession, root: str) -> DataFrame:
    return breakdowns.age_band_distribution(_t(spark, root), _c(spark, root))


def reporter_mix(spark: SparkSession, root: str) -> DataFrame:
    return breakdowns.reporter_mix(_t(spark, root), _c(spark, root))


def country_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return breakdowns.country_breakdown(_t(spark, root), _c(spark, root))


def seriousness_criteria(spark: SparkSession, root: str) -> DataFrame:
    return breakdowns.seriousness_criteria(_t(spark, root), _c(spark, root))


def indication_counts(spark: SparkSession, root: str) -> DataFrame:
    return breakdowns.indication_counts(_t(spark, root), _c(spark, root))


def manufacturer_counts(spark: SparkSession, root: str) -> DataFrame:
    return breakdowns.manufacturer_counts(_t(spark, root))


def polypharmacy_distribution(spark: SparkSession, root: str) -> DataFrame:
    return breakdowns.polypharmacy_distribution(_t(spark, root))


def receipt_lag(spark: SparkSession, root: str) -> DataFrame:
    return breakdowns.receipt_lag(_t(spark, root))


def quarterly_growth(spark: SparkSession, root: str) -> DataFrame:
    return breakdowns.quarterly_growth(_t(spark, root), _c(spark, root))


def serious_rate_trend(spark: SparkSession, root: str) -> DataFrame:
    return breakdowns.serious_rate_trend(_t(spark, root))


def top_reactions_by_quarter(spark: SparkSession, root: str) -> DataFrame:
    return breakdowns.top_reactions_by_quarter(_t(spark, root), _c(spark, root))


def drug_role_mix(spark: SparkSession, root: str) -> DataFrame:
    return breakdowns.drug_role_mix(_t(spark, root), _c(spark, root))


def slug_match_names(spark: SparkSession, root: str) -> DataFrame:
    return breakdowns.slug_match_names(_t(spark, root), _c(spark, root))


def reaction_term_variants(spark: SparkSession, root: str) -> DataFrame:
    return audits.reaction_term_variants(_t(spark, root))


def product_generic_map(spark: SparkSession, root: str) -> DataFrame:
    return audits.product_generic_map(_t(spark, root))


def duplicate_drug_mentions(spark: SparkSession, root: str) -> DataFrame:
    return audits.duplicate_drug_mentions(_t(spark, root))


def case_completeness(spark: SparkSession, root: str) -> DataFrame:
    return audits.case_completeness(_t(spark, root))


def load_history(spark: SparkSession, root: str) -> DataFrame:
    return audits.load_history(read_runs(spark, root), _t(spark, root).reports)


def interrupted_runs(spark: SparkSession, root: str) -> DataFrame:
    return audits.interrupted_runs(read_runs(spark, root), _t(spark, root).reports)


def run_row_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return audits.run_row_reconciliation(read_runs(spark, root), _t(spark, root))


def approx_distinct_reports(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_distinct_reports(_t(spark, root), _c(spark, root))


def approx_top_reactions(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_top_reactions(_t(spark, root), _c(spark, root))


def approx_age_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_age_quantiles(_t(spark, root), _c(spark, root))
