"""Per-drug breakdowns of the stored reports: who reports, where, how serious,
how old the patients are, what indications and outcomes, and how the trends move.

They share one building block, the distinct (slug, report) pairs of stored
reports with a matching suspect row (:func:`suspect_reports`), or the
per-report suspect weight when a figure counts joined rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casewise.functions.text import clean_name, pct_half_up
from casewise.operators import analytics as A
from casewise.operators.matching import matching_suspects, stored_only, suspect_weights
from casewise.sources.store import CaseTables


def suspect_reports(tables: CaseTables, catalog: DataFrame) -> DataFrame:
    """Distinct (safety_report_id, slug) of stored reports with a matching suspect row."""
    return suspect_weights(tables.drugs, tables.reports, catalog).select("safety_report_id", "slug")


def kpis_suspect_only(tables: CaseTables, catalog: DataFrame) -> DataFrame:
    return A.report_kpis(tables, catalog, roles=["1"])


def alias_catalog(catalog: DataFrame) -> DataFrame:
    """Catalog rows with match text ``_alias``: the slug, plus the label's
    bracketed part lower-cased and trimmed when the label has one."""
    label = F.col("label")
    inner = F.when(
        F.instr(label, "(") > 0,
        F.trim(F.lower(F.regexp_extract(label, r"\(([^)]*)\)?", 1))),
    )
    aliases = F.array_compact(F.array(F.col("slug"), F.nullif(inner, F.lit(""))))
    return catalog.select("slug", "ordinal", F.explode(F.array_distinct(aliases)).alias("_alias"))


def alias_catalog_kpis(tables: CaseTables, catalog: DataFrame) -> DataFrame:
    kpis = A.report_kpis(tables, catalog, aliases=alias_catalog(catalog))
    return kpis.where(F.col("slug").isNotNull())


def reaction_outcome_mix(tables: CaseTables, catalog: DataFrame) -> DataFrame:
    weights = suspect_weights(tables.drugs, tables.reports, catalog)
    counted = (
        weights.join(tables.reactions.select("safety_report_id", "outcome"), "safety_report_id")
        .groupBy("slug", "outcome")
        .agg(F.sum("w").alias("n"))
    )
    total = F.sum("n").over(Window.partitionBy("slug"))
    return counted.select("slug", "outcome", "n", (F.col("n").cast("double") / total.cast("double")).alias("share"))


AGE_BANDS = [(18, "0-17"), (45, "18-44"), (65, "45-64"), (120, "65-119")]


def age_band(age):
    band = F.when(age.isNull(), F.lit("unknown"))
    for upper, label in AGE_BANDS:
        band = band.when(age < upper, F.lit(label))
    return band.otherwise(F.lit("implausible"))


def age_band_distribution(tables: CaseTables, catalog: DataFrame) -> DataFrame:
    pairs = suspect_reports(tables, catalog).join(
        tables.reports.select("safety_report_id", "serious"), "safety_report_id"
    ).join(tables.patients.select("safety_report_id", "age_years"), "safety_report_id", "left")
    return pairs.groupBy("slug", age_band(F.col("age_years")).alias("age_band")).agg(
        F.count(F.lit(1)).alias("reports"), F.count_if(F.col("serious")).alias("serious_reports")
    )


def _by_report_column(tables: CaseTables, catalog: DataFrame, column: str, deaths: bool = False) -> DataFrame:
    pairs = suspect_reports(tables, catalog).join(
        tables.reports.select("safety_report_id", column, "serious", "serious_death"), "safety_report_id"
    )
    aggs = [F.count(F.lit(1)).alias("reports"), F.count_if(F.col("serious")).alias("serious_reports")]
    if deaths:
        aggs.append(F.count_if(F.col("serious_death")).alias("death_reports"))
    return pairs.groupBy("slug", column).agg(*aggs)


def reporter_mix(tables: CaseTables, catalog: DataFrame) -> DataFrame:
    return _by_report_column(tables, catalog, "reporter_qualification")


def country_breakdown(tables: CaseTables, catalog: DataFrame) -> DataFrame:
    return _by_report_column(tables, catalog, "reporter_country", deaths=True)


CRITERIA = [
    ("serious", "serious"), ("death", "serious_death"), ("hospitalization", "serious_hospitalization"),
    ("lifethreat", "serious_lifethreat"), ("disability", "serious_disability"),
    ("congenital", "serious_congenital"), ("other", "serious_other"),
]


def seriousness_criteria(tables: CaseTables, catalog: DataFrame) -> DataFrame:
    pairs = suspect_reports(tables, catalog).join(tables.reports, "safety_report_id")
    counted = pairs.groupBy("slug").agg(
        F.count(F.lit(1)).alias("reports"), *[F.count_if(F.col(src)).alias(name) for name, src in CRITERIA]
    )
    zero = F.lit(0).cast("long")
    names = ["reports"] + [n for n, _ in CRITERIA]
    return catalog.select("slug").join(counted, "slug", "left").select(
        "slug", *[F.coalesce(F.col(n), zero).alias(n) for n in names]
    )


def indication_counts(tables: CaseTables, catalog: DataFrame, limit: int = 10) -> DataFrame:
    rows = matching_suspects(
        tables.drugs.select("safety_report_id", "generic_name", "medicinal_product", "drug_role", "indication"),
        catalog,
    )
    rows = stored_only(rows, tables.reports).select("slug", clean_name(F.col("indication")).alias("indication"))
    counted = (
        rows.where(F.col("indication").isNotNull() & (F.col("indication") != ""))
        .groupBy("slug", "indication")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return A._ranked(counted, ["slug"], [F.desc("n"), F.asc("indication")], limit).select(
        "slug", "rank", "indication", "n"
    )


def manufacturer_counts(tables: CaseTables) -> DataFrame:
    rows = stored_only(
        tables.drugs.where((F.col("drug_role") == "1") & F.col("manufacturer_name").isNotNull()).select(
            "safety_report_id", "manufacturer_name", "generic_name"
        ),
        tables.reports,
    )
    reports = (
        rows.select("manufacturer_name", "safety_report_id").distinct()
        .join(tables.reports.select("safety_report_id", "serious"), "safety_report_id")
        .groupBy("manufacturer_name")
        .agg(F.count(F.lit(1)).alias("reports"), F.count_if(F.col("serious")).alias("serious_reports"))
    )
    products = (
        rows.where(F.col("generic_name").isNotNull()).select("manufacturer_name", "generic_name").distinct()
        .groupBy("manufacturer_name").agg(F.count(F.lit(1)).alias("products"))
    )
    return reports.join(products, "manufacturer_name", "left").select(
        "manufacturer_name", "reports", "serious_reports",
        F.coalesce("products", F.lit(0).cast("long")).alias("products"),
    )


def polypharmacy_distribution(tables: CaseTables) -> DataFrame:
    per_report = tables.drugs.groupBy("safety_report_id").agg(F.count(F.lit(1)).alias("_n"))
    joined = tables.reports.select("safety_report_id", "serious", "serious_death").join(
        per_report, "safety_report_id", "left"
    )
    return joined.groupBy(F.coalesce("_n", F.lit(0)).cast("int").alias("n_drugs")).agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_if(F.col("serious")).alias("serious_reports"),
        F.count_if(F.col("serious_death")).alias("death_reports"),
    )


def receipt_lag(tables: CaseTables) -> DataFrame:
    r = tables.reports.where(F.col("receive_date").isNotNull() & F.col("receipt_date").isNotNull())
    lag = F.datediff("receipt_date", "receive_date")
    return r.groupBy(F.year("receipt_date").alias("receipt_year")).agg(
        F.count(F.lit(1)).alias("reports"),
        F.avg(lag).cast("double").alias("mean_lag_days"),
        F.max(lag).cast("int").alias("max_lag_days"),
        F.count_if(lag < 0).alias("negative_lags"),
    )


def quarterly_growth(tables: CaseTables, catalog: DataFrame) -> DataFrame:
    trend = A.quarterly_trend(tables, catalog)
    prev = trend.select(
        "slug", F.add_months("quarter", 3).alias("quarter"), F.col("n").alias("prev_n")
    )
    joined = trend.join(prev, ["slug", "quarter"], "left").withColumn(
        "prev_n", F.coalesce("prev_n", F.lit(0).cast("long"))
    )
    diff = F.col("n") - F.col("prev_n")
    # growth may be negative: round half away from zero on the magnitude
    magnitude = pct_half_up(F.abs(diff), F.col("prev_n"))
    growth = F.when(diff < 0, -magnitude).otherwise(magnitude)
    return joined.select("slug", "quarter", "n", "prev_n", growth.alias("growth_pct"))


def serious_rate_trend(tables: CaseTables) -> DataFrame:
    r = tables.reports.where(F.col("receipt_date").isNotNull())
    counted = r.groupBy(F.trunc("receipt_date", "quarter").alias("quarter")).agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_if(F.col("serious")).alias("serious_reports"),
        F.count_if(F.col("serious").isNull()).alias("unknown_serious"),
    )
    return counted.withColumn("pct_serious", pct_half_up(F.col("serious_reports"), F.col("reports")))


def top_reactions_by_quarter(tables: CaseTables, catalog: DataFrame, limit: int = 3) -> DataFrame:
    weights = suspect_weights(tables.drugs, tables.reports, catalog)
    dated = tables.reports.where(F.col("receipt_date").isNotNull()).select(
        "safety_report_id", F.trunc("receipt_date", "quarter").alias("quarter")
    )
    reactions = tables.reactions.where(F.col("reaction_term").isNotNull()).select("safety_report_id", "reaction_term")
    counted = (
        weights.join(dated, "safety_report_id")
        .join(reactions, "safety_report_id")
        .groupBy("slug", "quarter", "reaction_term")
        .agg(F.sum("w").alias("n"))
    )
    return A._ranked(counted, ["slug", "quarter"], [F.desc("n"), F.asc("reaction_term")], limit).select(
        "slug", "quarter", "rank", "reaction_term", "n"
    )


def drug_role_mix(tables: CaseTables, catalog: DataFrame) -> DataFrame:
    from casewise.operators.matching import match_drug_rows

    rows = stored_only(
        match_drug_rows(
            tables.drugs.select("safety_report_id", "generic_name", "medicinal_product", "drug_role",
                                "drug_role_label"),
            catalog,
        ),
        tables.reports,
    )
    return rows.groupBy("slug", "drug_role", "drug_role_label").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("safety_report_id").alias("reports")
    )


def slug_match_names(tables: CaseTables, catalog: DataFrame) -> DataFrame:
    from casewise.operators.matching import match_drug_rows

    rows = match_drug_rows(tables.drugs.select("generic_name", "medicinal_product", "drug_role"), catalog)
    names = rows.select(
        "slug", "drug_role",
        F.array_distinct(F.array_compact(F.array(
            F.when(F.lower("generic_name").contains(F.col("slug")), F.lower("generic_name")),
            F.when(F.lower("medicinal_product").contains(F.col("slug")), F.lower("medicinal_product")),
        ))).alias("_names"),
    )
    return names.select("slug", "drug_role", F.explode("_names").alias("matched_name")).groupBy(
        "slug", "matched_name"
    ).agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("drug_role") == "1").alias("suspect_rows"))
