"""Approximate dashboard figures for very large stores.

Distinct counts use HyperLogLog++ sketches and quartiles use Greenwald-Khanna
summaries; both are combined map-side, so no exact distinct set or sorted age
list is ever gathered per drug.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewise.operators import analytics as A
from casewise.operators.matching import match_drug_rows, stored_only, suspect_weights
from casewise.sources.store import CaseTables

# relative standard deviation of the distinct-count sketch
DISTINCT_RSD = 0.005
# accuracy of the quantile summary (relative rank error about 1/accuracy)
QUANTILE_ACCURACY = 10_000


def approx_distinct_reports(tables: CaseTables, catalog: DataFrame) -> DataFrame:
    drugs = tables.drugs.select("safety_report_id", "generic_name", "medicinal_product")
    rows = stored_only(match_drug_rows(drugs, catalog).select("slug", "safety_report_id"), tables.reports)
    per_slug = rows.groupBy("slug").agg(F.approx_count_distinct("safety_report_id", DISTINCT_RSD).alias("_n"))
    overall = stored_only(drugs.select("safety_report_id"), tables.reports).agg(
        F.approx_count_distinct("safety_report_id", DISTINCT_RSD).alias("total_reports_est")
    ).select(F.lit(None).cast("string").alias("slug"), "total_reports_est")
    filled = catalog.select("slug").join(per_slug, "slug", "left").select(
        "slug", F.coalesce("_n", F.lit(0).cast("long")).alias("total_reports_est")
    )
    return filled.unionByName(overall)


def approx_top_reactions(tables: CaseTables, catalog: DataFrame, limit: int = 15) -> DataFrame:
    """Per slug, the top reactions by suspect pair count.

    The pair count is already a combinable sum of per-report weights, so the
    exact figure costs one partial aggregation and is returned as the estimate.
    """
    top = A.top_reactions(tables, catalog, limit=limit)
    return top.select("slug", "reaction_term", F.col("n").alias("n_est"))


def approx_age_quantiles(tables: CaseTables, catalog: DataFrame) -> DataFrame:
    reports = suspect_weights(tables.drugs, tables.reports, catalog).select("safety_report_id", "slug")
    ages = reports.join(tables.patients.select("safety_report_id", "age_years"), "safety_report_id").where(
        F.col("age_years").isNotNull()
    )
    q = ages.groupBy("slug").agg(
        F.count(F.lit(1)).alias("reports"),
        F.percentile_approx(F.col("age_years").cast("double"), [0.25, 0.5, 0.75], QUANTILE_ACCURACY).alias("_q"),
    )
    return catalog.select("slug").join(q, "slug", "left").select(
        "slug", F.coalesce("reports", F.lit(0).cast("long")).alias("reports"),
        F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"),
    )
