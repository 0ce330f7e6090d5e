"""Matching stored drug rows to catalog slugs.

A drug row matches a slug when its lower-cased generic name or product name
contains the slug as a substring. Drug tables repeat few names many times, so
the distinct name pairs are matched, by an equi-join of their substrings with
the catalog, and the hits are joined back to the drug rows on the names. No
name is compared with every slug, and the plan is the same for any catalog.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewise.schemas import SUSPECT


def _name(column: str) -> Column:
    """A lower-cased name; a missing one contains nothing, like an empty one."""
    return F.coalesce(F.lower(column), F.lit(""))


def _substrings(name: Column) -> Column:
    """All parts of ``name`` as long as one of ``_lengths``."""
    return F.flatten(F.transform(
        F.filter("_lengths", lambda n: n <= F.length(name)),
        lambda n: F.transform(F.sequence(F.lit(1), F.length(name) - n + 1), lambda i: F.substr(name, i, n))))


def match_drug_rows(drugs: DataFrame, catalog: DataFrame, slug_col: str = "slug") -> DataFrame:
    """Drug rows paired with every catalog slug they match, with ``slug`` and ``ordinal``.

    A row matching two slugs appears twice, once per slug, however many aliases
    of a slug it matches. ``catalog`` needs ``slug`` and ``ordinal`` (``slug_col``
    names the match text when it differs).
    """
    cat = catalog.select(F.col(slug_col).alias("_match"), "slug", "ordinal").where(F.col("_match") != "")
    lengths = cat.agg(F.collect_set(F.length("_match")).alias("_lengths"))  # one row
    names = drugs.select(_name("generic_name").alias("_g"), _name("medicinal_product").alias("_p")).distinct()
    pieces = names.join(F.broadcast(lengths)).select(
        "_g", "_p", F.explode(F.array_distinct(F.concat(_substrings(F.col("_g")), _substrings(F.col("_p"))))).alias("_match"))
    hits = pieces.join(cat, "_match").select("_g", "_p", "slug", "ordinal").distinct()
    return drugs.join(
        hits, (_name("generic_name") == F.col("_g")) & (_name("medicinal_product") == F.col("_p"))
    ).drop("_g", "_p")


def matching_suspects(drugs: DataFrame, catalog: DataFrame, slug_col: str = "slug") -> DataFrame:
    """Suspect drug rows (role exactly '1') paired with the slugs they match."""
    return match_drug_rows(drugs.where(F.col("drug_role") == SUSPECT), catalog, slug_col)


def stored_only(df: DataFrame, reports: DataFrame) -> DataFrame:
    """Rows whose ``safety_report_id`` is a stored report (semi-join)."""
    return df.join(reports.select("safety_report_id"), "safety_report_id", "left_semi")


def report_matches(drugs: DataFrame, reports: DataFrame, catalog: DataFrame) -> DataFrame:
    """(safety_report_id, slug, w) of stored reports with a matching row in any role;
    w is the number of matching suspect rows. Jobs that need several figures of
    the same catalog take them all from this one match."""
    rows = match_drug_rows(drugs.select("safety_report_id", "generic_name", "medicinal_product", "drug_role"), catalog)
    return stored_only(rows, reports).groupBy("safety_report_id", "slug").agg(
        F.count_if(F.col("drug_role") == SUSPECT).alias("w"))


def suspect_weights(drugs: DataFrame, reports: DataFrame, catalog: DataFrame) -> DataFrame:
    """(safety_report_id, slug, w): w is the number of matching suspect rows of the
    report. Summing ``w`` over a join with a child table gives the same count as
    pairing every child row with every suspect row, without building the pairs."""
    rows = matching_suspects(drugs.select("safety_report_id", "generic_name", "medicinal_product", "drug_role"), catalog)
    return (
        stored_only(rows, reports)
        .groupBy("safety_report_id", "slug")
        .agg(F.count(F.lit(1)).alias("w"))
    )
