"""Key and reference rules of the stored tables: an audit and a cascading purge.

Parquet enforces no keys, so the rules the relational store declared (non-null
unique report ids, one patient per report, child rows keyed by report and
position, children pointing at a stored report, rows pointing at a known run)
are checked by a job, and deleting a report is a rewrite of all four tables
without it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewise.sources.store import CaseTables

TABLE_KEYS = {
    "case_reports": ["safety_report_id"],
    "case_patients": ["safety_report_id"],
    "case_drugs": ["safety_report_id", "drug_seq"],
    "case_reactions": ["safety_report_id", "reaction_seq"],
}


def check_integrity(tables: CaseTables, runs: DataFrame) -> DataFrame:
    """16 rows of (table_name, check, violations): null_key, duplicate_key,
    orphan and unknown_run for each case table.

    A table is grouped once by its key, and all four counts come from the groups.
    """
    stored = tables.reports.select("safety_report_id").where(F.col("safety_report_id").isNotNull()).distinct()
    stored = stored.withColumn("_stored", F.lit(True))
    known = runs.select("etl_run_id").distinct().withColumn("_known", F.lit(True))
    checked = []
    for name, df in tables.as_dict().items():
        unknown = F.col("etl_run_id").isNotNull() & F.col("_known").isNull()
        keys = df.select(*TABLE_KEYS[name], "etl_run_id").join(known, "etl_run_id", "left").groupBy(*TABLE_KEYS[name]).agg(
            F.count(F.lit(1)).alias("rows"), F.count_if(unknown).alias("unknown"))
        missing = F.lit(False)
        if name != "case_reports":
            keys, missing = keys.join(stored, "safety_report_id", "left"), F.col("_stored").isNull()
        counts = {
            "null_key": F.sum(F.when(F.col("safety_report_id").isNull(), F.col("rows"))),
            "duplicate_key": F.count_if(F.col("rows") > 1),
            "orphan": F.sum(F.when(missing, F.col("rows"))),
            "unknown_run": F.sum("unknown"),
        }
        checked.append(keys.agg(*[F.coalesce(c, F.lit(0)).alias(check) for check, c in counts.items()])
                       .unpivot([], list(counts), "check", "violations")
                       .select(F.lit(name).alias("table_name"), "check", "violations"))
    return reduce(DataFrame.unionByName, checked)


def purge_reports(tables: CaseTables, ids: DataFrame) -> CaseTables:
    """The four tables without the reports in ``ids`` (column
    ``safety_report_id``) and all their patient, drug and reaction rows."""
    gone = ids.select("safety_report_id").distinct()
    return tables.map(lambda df: df.join(gone, "safety_report_id", "left_anti").select(*df.columns))
