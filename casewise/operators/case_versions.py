"""Bringing stored reports up to date with the follow-ups that have landed."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewise.operators import load, normalize
from casewise.sources.store import CaseTables

INSERTED, REPLACED, KEPT = "inserted", "replaced", "kept"


@dataclass(frozen=True)
class Refresh:
    """The case tables after a refresh, and what was done with each landed id."""

    tables: CaseTables
    actions: DataFrame


def newest_versions(parsed: DataFrame, batch: str = "batch_id", pos: str = "record_pos") -> DataFrame:
    """The usable record with the latest receipt date per report id.

    A missing date is earlier than any other; of equal dates the record that
    landed last counts. Records with overflowing measures are not usable.
    """
    usable = load.passed_shape(parsed).where(~F.col("overflow"))
    # NULL sorts before every date inside a struct
    newest = usable.groupBy("safety_report_id").agg(F.max(F.struct("receipt_date", batch, pos)).alias("newest"))
    return usable.join(newest.select(f"newest.{batch}", f"newest.{pos}"), [batch, pos])


def decide(newest: DataFrame, reports: DataFrame) -> DataFrame:
    """``newest`` with the ``action`` that each record calls for."""
    stored = reports.select("safety_report_id", F.col("receipt_date").alias("_date"), F.lit(True).alias("_stored"))
    later = F.col("receipt_date").isNotNull() & (F.col("_date").isNull() | (F.col("receipt_date") > F.col("_date")))
    action = F.when(F.col("_stored").isNull(), INSERTED).when(later, REPLACED).otherwise(KEPT)
    return newest.join(stored, "safety_report_id", "left").withColumn("action", action).drop("_date", "_stored")


def refresh(tables: CaseTables, decided: DataFrame, created_at: Column) -> Refresh:
    """Replace every row of superseded reports and add the new reports.

    ``decided`` comes from :func:`decide` and is read once per table, so it should
    be saved. All four tables drop and gain rows for the same ids, so no
    report mixes two versions. New rows belong to no load run.
    """
    changed = decided.where(F.col("action") != KEPT)
    ids = changed.select("safety_report_id")
    stamps = [created_at.alias("created_at"), F.lit(None).cast("long").alias("etl_run_id")]

    def renewed(old: DataFrame, new: DataFrame) -> DataFrame:
        return old.join(ids, "safety_report_id", "left_anti").unionByName(new.select("*", *stamps))

    return Refresh(
        CaseTables(
            reports=renewed(tables.reports, changed.select(*normalize.HEADER_COLUMNS)),
            patients=renewed(tables.patients, changed.select(*normalize.PATIENT_COLUMNS)),
            drugs=renewed(tables.drugs, normalize.explode_drugs(changed, [], with_id=True)),
            reactions=renewed(tables.reactions, normalize.explode_reactions(changed, [], with_id=True)),
        ),
        decided.select("safety_report_id", "action"),
    )


def summarize(actions: DataFrame, tables: CaseTables) -> DataFrame:
    """Per landed id its action, and the receipt date and numbers of rows now stored."""

    def rows(table: DataFrame, name: str) -> DataFrame:
        return table.groupBy("safety_report_id").agg(F.count(F.lit(1)).alias(name))

    none = F.lit(0).cast("long")
    return (
        actions.join(tables.reports.select("safety_report_id", "receipt_date"), "safety_report_id")
        .join(rows(tables.drugs, "drug_rows"), "safety_report_id", "left")
        .join(rows(tables.reactions, "reaction_rows"), "safety_report_id", "left")
        .select(
            "safety_report_id", "action", "receipt_date", F.coalesce("drug_rows", none).alias("drug_rows"),
            F.coalesce("reaction_rows", none).alias("reaction_rows"))
    )
