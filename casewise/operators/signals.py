"""Signal detection: drugs and reactions reported together more often than expected.

For a suspect generic name and a reaction term, the two-by-two table of reports
is a (both), b (the name only), c (the term only) and d (neither). It is made over
the stored reports that have a named suspect drug and a reaction term; names and
terms compare as exact text and count once per report.

Only pairs with at least :data:`MIN_REPORTS` reports are of interest. A name or
term in fewer reports cannot be part of one, so such names and terms go before any
pair is made. The terms of a report with very many are dealt to several places, so
that no task has to pair all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewise.schemas import SUSPECT
from casewise.session import reliable_checkpoint
from casewise.sources.store import CaseTables

#: Fewest reports of a pair that can be a signal.
MIN_REPORTS = 3
#: Usual criteria of a signal.
MIN_PRR = 2
MIN_CHI2 = 4
#: Terms of a report that are paired in one place.
TERMS_PER_PLACE = 500


def _mentions(tables: CaseTables, dated: bool) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The reports to count (with their quarter, if ``dated``), and their names and terms."""
    names = tables.drugs.where((F.col("drug_role") == SUSPECT) & (F.col("generic_name") != "")).select(
        "safety_report_id", F.col("generic_name").alias("item")).distinct()
    terms = tables.reactions.where(F.col("reaction_term").isNotNull()).select(
        "safety_report_id", F.col("reaction_term").alias("item")).distinct()
    places = F.ceil(F.count(F.lit(1)) / TERMS_PER_PLACE).cast("int").alias("places")
    quarter = F.trunc("receipt_date", "quarter") if dated else F.lit(None).cast("date")
    reports = tables.reports.select("safety_report_id", quarter.alias("quarter"))
    if dated:
        reports = reports.where(F.col("quarter").isNotNull())
    counted = reliable_checkpoint(
        reports.join(terms.groupBy("safety_report_id").agg(places), "safety_report_id")
        .join(names.select("safety_report_id"), "safety_report_id", "left_semi"))
    return counted, *(reliable_checkpoint(rows.join(counted, "safety_report_id")) for rows in (names, terms))


def _by_quarter(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Reports per ``keys``: their number ``n``, and ``per_quarter`` with those of each quarter."""
    counts = rows.groupBy(*keys, "quarter").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy(*keys).agg(
        F.sum("n").alias("n"), F.collect_list(F.struct("quarter", "n")).alias("per_quarter")
    ).where(F.col("n") >= MIN_REPORTS)


def _pairs(tables: CaseTables, dated: bool) -> tuple[DataFrame, DataFrame]:
    """The counted reports, and every pair in enough of them with its own counts
    (``n``, ``per_quarter``), those of its name (``name_``) and of its term (``term_``)."""
    counted, names, terms = _mentions(tables, dated)
    name_counts, term_counts = (reliable_checkpoint(_by_quarter(rows, ["item"])) for rows in (names, terms))
    frequent_names = names.join(name_counts.select("item"), "item", "left_semi").select(
        "safety_report_id", "quarter", F.col("item").alias("generic_name"),
        F.explode(F.sequence(F.lit(0), F.col("places") - 1)).alias("place"))
    frequent_terms = terms.join(term_counts.select("item"), "item", "left_semi").select(
        "safety_report_id", F.col("item").alias("reaction_term"), F.pmod(F.hash("item"), F.col("places")).alias("place"))
    pairs = _by_quarter(frequent_names.join(frequent_terms, ["safety_report_id", "place"]), ["generic_name", "reaction_term"])
    for side, counts, key in (("name", name_counts, "generic_name"), ("term", term_counts, "reaction_term")):
        pairs = pairs.join(counts.toDF(key, f"{side}_n", f"{side}_per_quarter"), key)
    return counted, pairs


def _ratio(part: Column, whole: Column) -> Column:
    return F.try_divide(part.cast("double"), F.nullif(whole.cast("double"), F.lit(0.0)))


def prr(a: Column, b: Column, c: Column, d: Column) -> Column:
    """Proportional reporting ratio; NULL if there are no reports without the name, or none of them has the term."""
    return F.try_divide(_ratio(a, a + b), F.nullif(_ratio(c, c + d), F.lit(0.0)))


def ror(a: Column, b: Column, c: Column, d: Column) -> Column:
    """Reporting odds ratio; NULL if the name or the term is never reported without the other."""
    return _ratio(a.cast("double") * d, b.cast("double") * c)


def chi_squared(a: Column, b: Column, c: Column, d: Column) -> Column:
    """Chi-squared with Yates' correction; NULL if a row or column of the table is empty."""
    a, b, c, d = (x.cast("double") for x in (a, b, c, d))
    n = a + b + c + d
    apart = F.greatest(F.lit(0.0), F.abs(a * d - b * c) - n / 2)
    return _ratio(n * apart * apart, (a + b) * (c + d) * (a + c) * (b + d))


def disproportionality_signals(tables: CaseTables) -> DataFrame:
    """The two-by-two table, PRR and ROR of every pair with enough reports."""
    counted, pairs = _pairs(tables, dated=False)
    total = counted.agg(F.count(F.lit(1)).alias("total"))  # one row
    a, name, term = F.col("n"), F.col("name_n"), F.col("term_n")
    counts = pairs.join(F.broadcast(total)).select(
        "generic_name", "reaction_term", a.alias("a"), (name - a).alias("b"), (term - a).alias("c"),
        (F.col("total") - name - term + a).alias("d"))
    table = [F.col(x) for x in "abcd"]
    return counts.select("*", prr(*table).alias("prr"), ror(*table).alias("ror"))


def _running(per_quarter: str) -> Column:
    """Reports up to the end of each quarter of the calendar."""
    return F.transform("quarters", lambda q: F.aggregate(
        F.filter(per_quarter, lambda x: x["quarter"] <= q), F.lit(0).cast("long"), lambda sum_, x: sum_ + x["n"]))


def emerging_signals(tables: CaseTables) -> DataFrame:
    """When each pair first met the criteria of a signal, and whether it still does.

    The counts of a quarter cover all reports received up to its end. They are
    looked at in every quarter in which any counted report came in, as a pair can
    become a signal, or cease to be one, by the reports of others. A missing PRR
    meets its criterion, and a missing chi-squared does not. The calendar has a few
    hundred quarters at most, so that running counts fit in a row.
    """
    counted, pairs = _pairs(tables, dated=True)
    per_quarter = counted.groupBy("quarter").agg(F.count(F.lit(1)).alias("n"))
    calendar = per_quarter.agg(F.array_sort(F.collect_list(F.struct("quarter", "n"))).alias("all_per_quarter")).select(
        "all_per_quarter", F.transform("all_per_quarter", lambda x: x["quarter"]).alias("quarters"))  # one row
    known = pairs.join(F.broadcast(calendar)).select(
        "generic_name", "reaction_term", "quarters", "per_quarter",
        *[_running(f"{of}_per_quarter").alias(of) for of in ("name", "term", "all")])
    history = known.select(
        "generic_name", "reaction_term", "quarters", "name", "term", "all", F.posexplode(_running("per_quarter")).alias("i", "a")
    ).where(F.col("a") >= MIN_REPORTS)
    name, term, total = (F.get(of, F.col("i")) for of in ("name", "term", "all"))
    counts = history.select(
        "generic_name", "reaction_term", F.get("quarters", F.col("i")).alias("quarter"), F.element_at("quarters", -1).alias("last"),
        "a", (name - F.col("a")).alias("b"), (term - F.col("a")).alias("c"), (total - name - term + F.col("a")).alias("d"))
    table = [F.col(x) for x in "abcd"]
    signals = counts.select(
        "generic_name", "reaction_term", "quarter", "last", "a", prr(*table).alias("prr"), chi_squared(*table).alias("chi2")
    ).where((F.col("prr").isNull() | (F.col("prr") >= MIN_PRR)) & (F.col("chi2") >= MIN_CHI2))
    return signals.groupBy("generic_name", "reaction_term").agg(
        F.min(F.struct("quarter", "a", "prr", "chi2")).alias("first"), (F.max("quarter") == F.max("last")).alias("active")
    ).select("generic_name", "reaction_term", F.col("first.quarter").alias("first_quarter"), "first.a", "first.prr", "first.chi2", "active")
