"""Page bundles: every catalog drug's profile and the global overview.

Each part is a small per-slug (or global) result of the analytics; the parts
are gathered into arrays with ``collect_list`` over at most a few dozen rows
per slug (top-k lists, quarters, sex groups), sorted inside the array, and
joined on ``slug``. One job builds every drug's bundle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewise.operators import analytics as A
from casewise.operators.matching import report_matches
from casewise.session import reliable_checkpoint
from casewise.sources.store import CaseTables


def kpi_struct() -> F.Column:
    return F.struct(*[F.col(c).alias(c) for c in A.KPI_COLUMNS])


def _gathered(df: DataFrame, order: list[str], fields: list[str], name: str) -> DataFrame:
    """Per slug, ``fields`` as an array of structs sorted by ``order``."""
    sort_struct = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                           F.struct(*[F.col(c).alias(c) for c in fields]).alias("_v"))
    return df.groupBy("slug").agg(
        F.transform(F.array_sort(F.collect_list(sort_struct)), lambda x: x["_v"]).alias(name)
    )


def _empty_if_null(name: str, element: str) -> F.Column:
    return F.coalesce(F.col(name), F.array().cast(f"array<{element}>")).alias(name)


def drug_profiles(tables: CaseTables, catalog: DataFrame) -> DataFrame:
    """One row per catalog slug: kpis, top_reactions, trend, comeds, sexes."""
    matches = reliable_checkpoint(report_matches(tables.drugs, tables.reports, catalog))
    weights = matches.where("w > 0")
    kpis = A.report_kpis(tables, catalog, matches=matches).where(F.col("slug").isNotNull()).select("slug", kpi_struct().alias("kpis"))
    tops = _gathered(A.top_reactions(tables, catalog, weights=weights), ["rank"], ["reaction_term", "n"], "top_reactions")
    trend = _gathered(A.quarterly_trend(tables, catalog, weights=weights), ["quarter"], ["quarter", "n"], "trend")
    comeds = _gathered(A.co_medications(tables, catalog, weights=weights), ["rank"], ["co_drug", "co_occurrences"], "comeds")
    sexes = _gathered(A.sex_distribution(tables, catalog, weights=weights), ["sex", "n"], ["sex", "n"], "sexes")
    return (
        catalog.select("slug")
        .join(kpis, "slug", "left")
        .join(tops, "slug", "left")
        .join(trend, "slug", "left")
        .join(comeds, "slug", "left")
        .join(sexes, "slug", "left")
        .select(
            "slug",
            "kpis",
            _empty_if_null("top_reactions", "struct<reaction_term:string,n:bigint>"),
            _empty_if_null("trend", "struct<quarter:date,n:bigint>"),
            _empty_if_null("comeds", "struct<co_drug:string,co_occurrences:bigint>"),
            _empty_if_null("sexes", "struct<sex:string,n:bigint>"),
        )
    )


def _one_array(df: DataFrame, order: str, fields: list[str], name: str) -> DataFrame:
    item = F.struct(F.col(order).alias("_o"), F.struct(*[F.col(c).alias(c) for c in fields]).alias("_v"))
    return df.agg(F.transform(F.array_sort(F.collect_list(item)), lambda x: x["_v"]).alias(name))


def overview(tables: CaseTables, catalog: DataFrame) -> DataFrame:
    """The overview bundle as exactly one row of structs and arrays."""
    kpis = A.report_kpis(tables).select(kpi_struct().alias("kpis"))
    # the summary feeds two parts of the bundle: at most one row per catalog drug
    matches = reliable_checkpoint(report_matches(tables.drugs, tables.reports, catalog))
    summary_df = reliable_checkpoint(A.drug_summary(tables, catalog, matches))
    summary = _one_array(summary_df, "ordinal", summary_df.columns, "summary")
    top = A.top_drugs(summary_df)
    top_drugs = _one_array(top, "rank", top.columns, "top_drugs")
    reactions = A.top_reactions_overall(tables)
    top_reactions = _one_array(reactions, "rank", reactions.columns, "top_reactions")
    recent_df = A.recent_events(tables)
    recent = _one_array(recent_df, "rank", recent_df.columns, "recent")
    # every part is a one-row aggregate, so these joins pair single rows
    return (
        kpis.join(summary, how="cross")
        .join(top_drugs, how="cross")
        .join(top_reactions, how="cross")
        .join(recent, how="cross")
    )


def drug_documents(tables: CaseTables, catalog: DataFrame) -> DataFrame:
    """(slug, document): each catalog drug's KPIs, reactions, co-medications and
    timeline as one JSON object; empty parts are empty lists."""
    profiles = drug_profiles(tables, catalog)
    doc = F.struct(
        F.col("kpis").alias("kpis"),
        F.col("top_reactions").alias("reactions"),
        F.col("comeds").alias("comeds"),
        F.transform(
            "trend", lambda t: F.struct(F.date_format(t["quarter"], "yyyy-MM-dd").alias("quarter"), t["n"].alias("n"))
        ).alias("timeline"),
    )
    return profiles.select("slug", F.to_json(doc, {"ignoreNullFields": "false"}).alias("document"))
