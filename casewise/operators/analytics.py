"""Drug-safety analytics over the stored case tables.

Counting follows the stored data model: report-level figures count distinct
reports, while reaction, sex and trend figures count joined rows, so a report
listing a drug twice counts twice. Joined-row counts are never built as pairs:
suspect rows are first reduced to a per-report weight ``w`` and child rows are
summed by ``w`` (see :func:`casewise.operators.matching.suspect_weights`).

Every per-drug job takes the catalog and returns a leading ``slug`` column, so
one job serves all catalog drugs. Where several jobs run together, the catalog is
matched once and handed to each as ``matches`` or ``weights``. Top-k lists are ranked with ``row_number``
over a per-slug window, which Spark plans with a partial group limit before the
shuffle; ties are always broken by name so results are deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casewise.functions.text import EM_DASH, pct_half_up, round_half_even, title_case, title_or_dash
from casewise.operators.matching import (
    match_drug_rows,
    stored_only,
    suspect_weights,
)
from casewise.schemas import CONCOMITANT, SUSPECT
from casewise.sources.store import CaseTables

KPI_COLUMNS = ["total_reports", "serious_reports", "death_reports", "pct_serious"]


def _ranked(df: DataFrame, part: list[str], order: list, limit: int | None) -> DataFrame:
    w = Window.partitionBy(*part).orderBy(*order) if part else Window.orderBy(*order)
    out = df.withColumn("rank", F.row_number().over(w))
    return out.where(F.col("rank") <= limit) if limit is not None else out


def _kpi_aggs() -> list:
    return [
        F.count(F.lit(1)).alias("total_reports"),
        F.count_if(F.col("serious")).alias("serious_reports"),
        F.count_if(F.col("serious_death")).alias("death_reports"),
    ]


def _with_pct(df: DataFrame) -> DataFrame:
    return df.withColumn("pct_serious", pct_half_up(F.col("serious_reports"), F.col("total_reports")))


def report_kpis(tables: CaseTables, catalog: DataFrame | None = None, roles: list[str] | None = None,
                aliases: DataFrame | None = None, matches: DataFrame | None = None) -> DataFrame:
    """Distinct reports, serious reports, deaths and percent serious.

    One row per catalog slug counting the stored reports with a matching drug
    row (any role unless ``roles`` is given), plus a row with slug NULL over
    reports with any drug row. A slug with no match gives 0, 0, 0, NULL.
    ``aliases`` (slug, ordinal, _alias) matches each slug by several texts;
    ``matches`` (safety_report_id, slug) are the matches where already known.
    """
    drugs = tables.drugs.select("safety_report_id", "generic_name", "medicinal_product", "drug_role")
    if roles is not None:
        drugs = drugs.where(F.col("drug_role").isin(roles))
    reports = tables.reports.select("safety_report_id", "serious", "serious_death")

    overall = _with_pct(
        reports.join(drugs.select("safety_report_id"), "safety_report_id", "left_semi")
        .agg(*_kpi_aggs())
        .select(F.lit(None).cast("string").alias("slug"), "*")
    )
    if catalog is None:
        return overall.select("slug", *KPI_COLUMNS)

    # join first, then de-duplicate (id, slug): the join's partitioning on id is reused
    if matches is None:
        matches = match_drug_rows(drugs, aliases, "_alias") if aliases is not None else match_drug_rows(drugs, catalog)
    pairs = (
        matches.select("safety_report_id", "slug")
        .join(reports, "safety_report_id")
        .dropDuplicates(["safety_report_id", "slug"])
    )
    per_slug = pairs.groupBy("slug").agg(*_kpi_aggs())
    filled = (
        catalog.select("slug", "ordinal")
        .join(per_slug, "slug", "left")
        .select(
            "slug",
            *[F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c) for c in KPI_COLUMNS[:3]],
        )
    )
    return _with_pct(filled).unionByName(overall).select("slug", *KPI_COLUMNS)


def report_counts_by_drug(tables: CaseTables) -> DataFrame:
    """Distinct reports and serious reports per generic name of suspect rows.

    NULL and '' are separate groups. Largest report count first.
    """
    pairs = (
        tables.drugs.where(F.col("drug_role") == SUSPECT)
        .select("safety_report_id", "generic_name")
        .join(tables.reports.select("safety_report_id", "serious"), "safety_report_id")
        .dropDuplicates(["safety_report_id", "generic_name"])
    )
    return pairs.groupBy("generic_name").agg(
        F.count(F.lit(1)).alias("report_count"),
        F.count_if(F.col("serious")).alias("serious_count"),
    )


def top_reactions(tables: CaseTables, catalog: DataFrame, limit: int = 15,
                  distinct_reports: bool = False, weights: DataFrame | None = None) -> DataFrame:
    """Per slug, the ``limit`` reaction terms with most (reaction row, matching
    suspect row) pairs; with ``distinct_reports`` the count is of distinct reports."""
    weights = suspect_weights(tables.drugs, tables.reports, catalog) if weights is None else weights
    reactions = tables.reactions.where(F.col("reaction_term").isNotNull()).select("safety_report_id", "reaction_term")
    joined = weights.join(reactions, "safety_report_id")
    if distinct_reports:
        counted = joined.groupBy("slug", "reaction_term").agg(F.count_distinct("safety_report_id").alias("n"))
    else:
        counted = joined.groupBy("slug", "reaction_term").agg(F.sum("w").alias("n"))
    return _ranked(counted, ["slug"], [F.desc("n"), F.asc("reaction_term")], limit).select(
        "slug", "rank", "reaction_term", "n"
    )


def quarterly_trend(tables: CaseTables, catalog: DataFrame, weights: DataFrame | None = None) -> DataFrame:
    """Matching suspect rows per slug and calendar quarter of receipt date."""
    weights = suspect_weights(tables.drugs, tables.reports, catalog) if weights is None else weights
    dated = tables.reports.where(F.col("receipt_date").isNotNull()).select(
        "safety_report_id", F.trunc("receipt_date", "quarter").alias("quarter")
    )
    return weights.join(dated, "safety_report_id").groupBy("slug", "quarter").agg(F.sum("w").alias("n"))


def co_medications(tables: CaseTables, catalog: DataFrame, limit: int = 12,
                   weights: DataFrame | None = None) -> DataFrame:
    """Per slug, the ``limit`` concomitant generic names in most reports where
    the slug's drug is a suspect. The drug itself is not excluded."""
    weights = suspect_weights(tables.drugs, tables.reports, catalog) if weights is None else weights
    suspect_reports = weights.select("safety_report_id", "slug")
    concomitant = (
        tables.drugs.where((F.col("drug_role") == CONCOMITANT) & F.col("generic_name").isNotNull())
        .select("safety_report_id", F.col("generic_name").alias("co_drug"))
        .dropDuplicates()
    )
    counted = (
        suspect_reports.join(concomitant, "safety_report_id")
        .groupBy("slug", "co_drug")
        .agg(F.count(F.lit(1)).alias("co_occurrences"))
    )
    return _ranked(counted, ["slug"], [F.desc("co_occurrences"), F.asc("co_drug")], limit).select(
        "slug", "rank", "co_drug", "co_occurrences"
    )


def sex_distribution(tables: CaseTables, catalog: DataFrame, merge_unknown: bool = False,
                     weights: DataFrame | None = None) -> DataFrame:
    """Matching suspect rows per slug and stored patient sex.

    Grouping is on the stored value, so NULL and ``unknown`` are two groups
    that both read ``unknown`` unless ``merge_unknown`` joins them.
    """
    weights = suspect_weights(tables.drugs, tables.reports, catalog) if weights is None else weights
    patients = tables.patients.select("safety_report_id", "sex")
    if merge_unknown:
        patients = patients.withColumn("sex", F.coalesce(F.col("sex"), F.lit("unknown")))
    counted = weights.join(patients, "safety_report_id").groupBy("slug", "sex").agg(F.sum("w").alias("n"))
    return counted.select("slug", F.coalesce(F.col("sex"), F.lit("unknown")).alias("sex"), "n")


def _suspect_weights_by_report(tables: CaseTables, key: list[str] | None = None) -> DataFrame:
    """Per stored report (and ``key`` columns), the number of suspect rows."""
    key = key or []
    suspects = tables.drugs.where(F.col("drug_role") == SUSPECT).select("safety_report_id", *key)
    return stored_only(suspects, tables.reports).groupBy("safety_report_id", *key).agg(F.count(F.lit(1)).alias("w"))


def reaction_heatmap(tables: CaseTables, top: int = 10) -> DataFrame:
    """Pair counts per (suspect generic name, reaction term) for the ``top``
    commonest terms over all reaction rows. Long and sparse; NULL name kept."""
    common = (
        tables.reactions.where(F.col("reaction_term").isNotNull())
        .groupBy("reaction_term")
        .agg(F.count(F.lit(1)).alias("c"))
        .orderBy(F.desc("c"), F.asc("reaction_term"))
        .limit(top)
        .select("reaction_term")
    )
    # at most ``top`` rows: a bounded broadcast
    reactions = tables.reactions.select("safety_report_id", "reaction_term").join(
        F.broadcast(common), "reaction_term", "left_semi"
    )
    weights = _suspect_weights_by_report(tables, ["generic_name"])
    return (
        weights.join(reactions, "safety_report_id")
        .groupBy("generic_name", "reaction_term")
        .agg(F.sum("w").alias("n"))
    )


def drug_summary(tables: CaseTables, catalog: DataFrame, matches: DataFrame | None = None) -> DataFrame:
    """One display row per catalog drug: name and class from the label, reports,
    percent serious, deaths and the title-cased top reaction (em dash if none)."""
    kpis = report_kpis(tables, catalog, matches=matches).where(F.col("slug").isNotNull())
    weights = matches.where("w > 0") if matches is not None else None
    top1 = top_reactions(tables, catalog, limit=1, weights=weights).select("slug", F.col("reaction_term").alias("_top"))
    label = F.col("label")
    has_paren = F.instr(label, "(") > 0
    before = F.substring_index(label, "(", 1)
    after = F.expr("substr(label, instr(label, '(') + 1)")
    return (
        catalog.join(kpis, "slug", "left")
        .join(top1, "slug", "left")
        .select(
            "slug",
            "ordinal",
            F.trim(before).alias("name"),
            F.when(has_paren, F.trim(F.replace(after, F.lit(")"), F.lit("")))).otherwise(F.lit("")).alias("drug_class"),
            F.coalesce("total_reports", F.lit(0).cast("long")).alias("total_reports"),
            F.coalesce("pct_serious", F.lit(0.0)).alias("pct_serious"),
            F.coalesce("death_reports", F.lit(0).cast("long")).alias("deaths"),
            F.coalesce(title_case(F.col("_top")), F.lit(EM_DASH)).alias("top_reaction"),
        )
    )


def top_drugs(summary: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` drugs with most reports (ties by catalog order) and their share
    of the largest count, rounded half-even to 1 decimal; NULL if that is 0."""
    top = summary.orderBy(F.desc("total_reports"), F.asc("ordinal")).limit(n)
    w = Window.orderBy(F.desc("total_reports"), F.asc("ordinal"))
    ranked = top.withColumn("rank", F.row_number().over(w)).withColumn(
        "_max", F.max("total_reports").over(Window.partitionBy())
    )
    ratio = F.col("total_reports").cast("double") / F.col("_max").cast("double") * 100.0
    return ranked.select(
        "rank",
        F.col("name").alias("drug"),
        F.col("total_reports").alias("count"),
        F.when(F.col("_max") == 0, F.lit(None).cast("double")).otherwise(round_half_even(ratio, 1)).alias("pct"),
    )


def top_reactions_overall(tables: CaseTables, limit: int = 10) -> DataFrame:
    """The ``limit`` terms with most (reaction row, suspect row) pairs over all
    drugs, title-cased, with the count as a percent of all stored reports."""
    weights = _suspect_weights_by_report(tables)
    reactions = tables.reactions.where(F.col("reaction_term").isNotNull()).select("safety_report_id", "reaction_term")
    counted = weights.join(reactions, "safety_report_id").groupBy("reaction_term").agg(F.sum("w").alias("count"))
    top = counted.orderBy(F.desc("count"), F.asc("reaction_term")).limit(limit)
    total = tables.reports.agg(F.count(F.lit(1)).alias("_total"))
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("count"), F.asc("reaction_term"))))
    # one-row aggregate: a bounded broadcast
    ratio = F.col("count").cast("double") / F.col("_total").cast("double") * 100.0
    return ranked.join(F.broadcast(total), how="inner").select(
        "rank",
        title_case(F.col("reaction_term")).alias("reaction"),
        "count",
        round_half_even(ratio, 2).alias("pct"),
    )


def recent_events(tables: CaseTables, limit: int = 8) -> DataFrame:
    """The ``limit`` newest (report, suspect product, reaction) triples for display.

    Triples are ordered by receipt date (newest first), then report id, drug
    position and reaction position. Each qualifying report yields at least one
    triple, so only the ``limit`` newest qualifying reports and, within them,
    the first ``limit`` drug and reaction rows can appear: the pairing is done
    on that bounded set only.
    """
    drugs = tables.drugs.where(
        (F.col("drug_role") == SUSPECT) & F.col("medicinal_product").isNotNull()
    ).select("safety_report_id", "drug_seq", "medicinal_product")
    reactions = tables.reactions.where(F.col("reaction_term").isNotNull()).select(
        "safety_report_id", "reaction_seq", "reaction_term"
    )
    candidates = (
        tables.reports.where(F.col("receipt_date").isNotNull())
        .select("safety_report_id", "receipt_date", "serious", "serious_death")
        .join(drugs.select("safety_report_id"), "safety_report_id", "left_semi")
        .join(reactions.select("safety_report_id"), "safety_report_id", "left_semi")
        .orderBy(F.desc("receipt_date"), F.asc("safety_report_id"))
        .limit(limit)
    )
    ids = F.broadcast(candidates.select("safety_report_id"))
    first_drugs = _ranked(drugs.join(ids, "safety_report_id", "left_semi"), ["safety_report_id"],
                          [F.asc("drug_seq")], limit).drop("rank")
    first_reactions = _ranked(reactions.join(ids, "safety_report_id", "left_semi"), ["safety_report_id"],
                              [F.asc("reaction_seq")], limit).drop("rank")
    triples = candidates.join(first_drugs, "safety_report_id").join(first_reactions, "safety_report_id")
    order = [F.desc("receipt_date"), F.asc("safety_report_id"), F.asc("drug_seq"), F.asc("reaction_seq")]
    top = triples.orderBy(*order).limit(limit).withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return top.select(
        "rank",
        title_or_dash(F.col("medicinal_product")).alias("drug"),
        title_or_dash(F.col("reaction_term")).alias("reaction"),
        F.date_format("receipt_date", "yyyy-MM-dd").alias("date"),
        F.coalesce("serious", F.lit(False)).alias("serious"),
        F.coalesce("serious_death", F.lit(False)).alias("fatal"),
        F.lit(None).cast("string").alias("outcome"),
    )
