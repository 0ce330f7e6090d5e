"""Runnable case review jobs of ``(spark, root)`` over the stored case tables."""

from __future__ import annotations

import datetime
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.operators import case_review, case_versions, risk
from casewise.session import saved_columns, work_folder
from casewise.sources import landed as L
from casewise.sources.store import CaseTables, read_case_tables, table_path

log = logging.getLogger(__name__)


def case_line_listing(spark: SparkSession, root: str) -> DataFrame:
    return case_review.case_line_listing(read_case_tables(spark, root))


def co_medication_components(spark: SparkSession, root: str) -> DataFrame:
    return case_review.co_medication_components(read_case_tables(spark, root))


def near_duplicate_cases(spark: SparkSession, root: str) -> DataFrame:
    return case_review.near_duplicate_cases(read_case_tables(spark, root))


def reaction_term_clusters(spark: SparkSession, root: str) -> DataFrame:
    return case_review.reaction_term_clusters(read_case_tables(spark, root))


def seriousness_risk_model(spark: SparkSession, root: str) -> DataFrame:
    """Score every stored report; the log tells how well held-out reports are ranked."""
    scored = risk.seriousness_risk(read_case_tables(spark, root))
    log.warning("area under the ROC curve over held-out reports: %s", risk.held_out_auc(scored))
    return scored.select("safety_report_id", "score")


def refresh_tables(tables: CaseTables, landed: DataFrame, folder: str) -> DataFrame:
    """Write ``tables`` as the landed follow-ups leave them to ``folder``, a new
    folder of tables, and return what was done with each landed report."""
    spark = landed.sparkSession
    newest = case_versions.newest_versions(saved_columns(L.parse_landed(landed, keep_payload=False), "parsed-records"))
    decided = saved_columns(case_versions.decide(newest, tables.reports), "newest-versions")
    now = F.lit(datetime.datetime.now(datetime.timezone.utc))
    done = case_versions.refresh(tables, decided, now)
    for name, table in done.tables.as_dict().items():
        table.write.parquet(table_path(folder, name))
    return case_versions.summarize(done.actions, read_case_tables(spark, folder))


def refresh_case_versions(spark: SparkSession, root: str) -> DataFrame:
    return refresh_tables(read_case_tables(spark, root), L.read_landed(spark, root), work_folder(spark, "refreshed"))
