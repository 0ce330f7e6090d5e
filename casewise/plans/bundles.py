"""Runnable bundle, export and table-maintenance jobs of ``(spark, root)``."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casewise.operators import integrity, profiles
from casewise.operators.dashboard_counts import DashboardCounts
from casewise.plans.loading import load_landed
from casewise.session import reliable_checkpoint, work_folder
from casewise.sources.landed import read_landed
from casewise.sources.store import CaseStore, CaseTables, read_case_tables, read_catalog, read_runs


def drug_profiles(spark: SparkSession, root: str) -> DataFrame:
    return profiles.drug_profiles(read_case_tables(spark, root), read_catalog(spark, root))


def overview_bundle(spark: SparkSession, root: str) -> DataFrame:
    return profiles.overview(read_case_tables(spark, root), read_catalog(spark, root))


def export_drug_documents(spark: SparkSession, root: str) -> DataFrame:
    """Write one JSON document file per catalog drug and return them as read back."""
    docs = profiles.drug_documents(read_case_tables(spark, root), read_catalog(spark, root))
    out = work_folder(spark, "drug-documents")
    # one file per slug: the documents are partitioned by slug and written by slug
    docs.repartition("slug").write.mode("overwrite").partitionBy("slug").text(out)
    return spark.read.text(out).select("slug", F.col("value").alias("document"))


def check_integrity(spark: SparkSession, root: str) -> DataFrame:
    return integrity.check_integrity(read_case_tables(spark, root), read_runs(spark, root))


PURGE_BEFORE = datetime.date(2013, 1, 1)


def outdated(tables: CaseTables) -> DataFrame:
    """Ids of the reports received before 2013."""
    return tables.reports.where(F.col("receipt_date") < F.lit(PURGE_BEFORE)).select("safety_report_id")


def write_purged(tables: CaseTables, ids: DataFrame) -> CaseTables:
    """Write the tables without the reports ``ids`` to a new folder and read them back."""
    spark = ids.sparkSession
    out = work_folder(spark, "purged")
    for name, df in integrity.purge_reports(tables, ids).as_dict().items():
        df.write.mode("overwrite").parquet(f"{out}/{name}.parquet")
    return read_case_tables(spark, out)


def purge_reports(spark: SparkSession, root: str) -> DataFrame:
    """Purge every report received before 2013 with its children and count rows before and after."""
    tables = read_case_tables(spark, root)
    rows = []
    written = write_purged(tables, outdated(tables)).as_dict()
    for name, before in tables.as_dict().items():
        b = before.agg(F.count(F.lit(1)).alias("rows_before"))
        a = written[name].agg(F.count(F.lit(1)).alias("rows_after"))
        rows.append(
            b.join(a, how="cross").select(
                F.lit(name).alias("table_name"), "rows_before",
                (F.col("rows_before") - F.col("rows_after")).alias("rows_removed"), "rows_after",
            )
        )
    result = rows[0]
    for r in rows[1:]:
        result = result.unionByName(r)
    return result


def maintain_drug_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """Each catalog drug's figures before the landed batches load, after each of
    them, and after the outdated reports are purged."""
    store = CaseStore(spark, work_folder(spark, "case-store"), base=root)
    counts = DashboardCounts(f"{store.root}/dashboard_counts", read_catalog(spark, root))
    counts.start(store.tables())
    load_landed(store, read_landed(spark, root))
    counts.add_runs(store)
    tables = store.tables()
    ids = reliable_checkpoint(outdated(tables))
    counts.take_back(tables, ids)
    write_purged(tables, ids)
    batches = store.own_runs().select(F.col("etl_run_id").alias("run"), F.lit(0).alias("purge"), "batch_id")
    step = F.dense_rank().over(Window.orderBy("run", "purge")) - 1  # one row per batch and drug
    return counts.history().join(batches, ["run", "purge"], "left").select(
        step.cast("int").alias("step"), "batch_id", "slug", "total_reports", "serious_reports", "death_reports",
        "pct_serious", "top_reaction", "top_reaction_n")
