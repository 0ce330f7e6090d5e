"""Data-quality and load audits of the stored tables and the run log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casewise.functions.text import WHITESPACE_RUN, clean_name
from casewise.sources.store import CaseTables


def reaction_term_variants(tables: CaseTables) -> DataFrame:
    """Raw reaction terms whose canonical form (lower case, white space runs
    made one space, trimmed) has two or more distinct raw spellings."""
    counted = (
        tables.reactions.where(F.col("reaction_term").isNotNull())
        .groupBy(F.col("reaction_term").alias("variant"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("canonical", F.lower(F.trim(F.regexp_replace("variant", WHITESPACE_RUN, " "))))
    )
    spellings = F.count(F.lit(1)).over(Window.partitionBy("canonical"))
    return counted.withColumn("_n", spellings).where(F.col("_n") >= 2).select("canonical", "variant", "rows")


def product_generic_map(tables: CaseTables) -> DataFrame:
    rows = tables.drugs.where(F.col("medicinal_product").isNotNull()).select(
        clean_name(F.col("medicinal_product")).alias("product"), "generic_name"
    ).where(F.col("product").isNotNull() & (F.col("product") != ""))
    per_pair = rows.groupBy("product", "generic_name").agg(F.count(F.lit(1)).alias("c"))
    named = per_pair.where(F.col("generic_name").isNotNull())
    best = (
        named.groupBy("product")
        .agg(F.count(F.lit(1)).alias("generics"))
    )
    ranked = named.withColumn(
        "_r", F.row_number().over(Window.partitionBy("product").orderBy(F.desc("c"), F.asc("generic_name")))
    ).where(F.col("_r") == 1).select("product", F.col("generic_name").alias("top_generic"), F.col("c").alias("_top"))
    totals = per_pair.groupBy("product").agg(F.sum("c").alias("rows"))
    return (
        totals.join(best.select("product", "generics"), "product", "left")
        .join(ranked, "product", "left")
        .select(
            "product", "rows", F.coalesce("generics", F.lit(0).cast("long")).alias("generics"), "top_generic",
            (F.coalesce("_top", F.lit(0)).cast("double") / F.col("rows").cast("double")).alias("top_share"),
        )
    )


def duplicate_drug_mentions(tables: CaseTables) -> DataFrame:
    per = (
        tables.drugs.where(F.col("generic_name").isNotNull())
        .groupBy("safety_report_id", "generic_name")
        .agg(F.count(F.lit(1)).alias("c"), F.count_if(F.col("drug_role") == "1").alias("s"))
        .where(F.col("c") > 1)
    )
    return per.groupBy("generic_name").agg(
        F.count(F.lit(1)).alias("reports"),
        F.sum(F.col("c") - 1).cast("long").alias("extra_rows"),
        F.sum(F.greatest(F.col("s") - 1, F.lit(0))).cast("long").alias("suspect_extra_rows"),
    )


def case_completeness(tables: CaseTables) -> DataFrame:
    def has(df, cond=None):
        df = df if cond is None else df.where(cond)
        return df.select("safety_report_id").distinct()

    flags = (
        tables.reports.select("safety_report_id", "receipt_date", "serious", "reporter_country")
        .join(has(tables.patients).withColumn("_p", F.lit(True)), "safety_report_id", "left")
        .join(has(tables.drugs).withColumn("_d", F.lit(True)), "safety_report_id", "left")
        .join(has(tables.drugs, F.col("drug_role") == "1").withColumn("_s", F.lit(True)), "safety_report_id", "left")
        .join(has(tables.reactions).withColumn("_r", F.lit(True)), "safety_report_id", "left")
        .join(has(tables.reactions, F.col("reaction_term").isNotNull()).withColumn("_t", F.lit(True)),
              "safety_report_id", "left")
    )
    checks = [
        ("no_patient_row", F.col("_p").isNull()),
        ("no_drug_rows", F.col("_d").isNull()),
        ("no_suspect_drug", F.col("_s").isNull()),
        ("no_reaction_rows", F.col("_r").isNull()),
        ("no_reaction_term", F.col("_t").isNull()),
        ("null_receipt_date", F.col("receipt_date").isNull()),
        ("null_serious", F.col("serious").isNull()),
        ("null_country", F.col("reporter_country").isNull()),
    ]
    counts = flags.agg(*[F.count_if(c).alias(n) for n, c in checks])
    stack = ", ".join(f"'{n}', `{n}`" for n, _ in checks)
    return counts.selectExpr(f"stack({len(checks)}, {stack}) as (check, reports)")


def _stored_per_run(df: DataFrame, name: str) -> DataFrame:
    return df.where(F.col("etl_run_id").isNotNull()).groupBy("etl_run_id").agg(F.count(F.lit(1)).alias(name))


def load_history(runs: DataFrame, reports: DataFrame) -> DataFrame:
    stored = _stored_per_run(reports, "_stored")
    joined = runs.join(stored, "etl_run_id", "left")
    s = F.col("status")
    return joined.groupBy("drug_name").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(s == "complete").alias("complete_runs"),
        F.count_if(s == "started").alias("started_runs"),
        F.count_if(s == "error").alias("error_runs"),
        F.sum("rows_loaded").cast("long").alias("rows_loaded"),
        F.sum("rows_skipped").cast("long").alias("rows_skipped"),
        F.coalesce(F.sum("_stored"), F.lit(0)).cast("long").alias("reports_stored"),
        F.max("completed_at").alias("last_completed_at"),
    )


def interrupted_runs(runs: DataFrame, reports: DataFrame) -> DataFrame:
    stored = _stored_per_run(reports, "reports_stored")
    return runs.where(F.col("status") == "started").join(stored, "etl_run_id", "left").select(
        "etl_run_id", "drug_name", "started_at", "rows_extracted",
        F.coalesce("reports_stored", F.lit(0).cast("long")).alias("reports_stored"),
    )


def run_row_reconciliation(runs: DataFrame, tables: CaseTables) -> DataFrame:
    zero = F.lit(0).cast("long")
    out = runs.select("etl_run_id", "status", "rows_loaded")
    for name, df in (("reports_stored", tables.reports), ("patients_stored", tables.patients),
                     ("drugs_stored", tables.drugs), ("reactions_stored", tables.reactions)):
        out = out.join(_stored_per_run(df, name), "etl_run_id", "left").withColumn(name, F.coalesce(name, zero))
    return out.withColumn(
        "consistent",
        (F.col("reports_stored") == F.col("rows_loaded")) & (F.col("patients_stored") == F.col("reports_stored")),
    )
