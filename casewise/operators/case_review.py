"""Whole cases for review, and groups of drugs, reports and reaction terms that belong together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewise.schemas import SUSPECT
from casewise.session import reliable_checkpoint
from casewise.sources.store import CaseTables

#: Seriousness criteria in the order in which a listing names them.
CRITERIA = ["death", "hospitalization", "lifethreat", "disability", "congenital", "other"]


def case_line_listing(tables: CaseTables) -> DataFrame:
    """One row per stored report with its patient, criteria, drugs and reactions.

    Entries are gathered per report in their stored order; a report without any
    has empty lists.
    """

    def entries(rows: DataFrame, order: str, columns: list[str], name: str) -> DataFrame:
        listed = F.array_sort(F.collect_list(F.struct(order, F.struct(*columns).alias("entry"))))
        return rows.groupBy("safety_report_id").agg(F.transform(listed, lambda e: e["entry"]).alias(name))

    drugs = entries(
        tables.drugs, "drug_seq", ["drug_role_label", "medicinal_product", "generic_name", "indication"], "drugs")
    reactions = entries(tables.reactions, "reaction_seq", ["reaction_term", "outcome"], "reactions")
    patients = tables.patients.select("safety_report_id", "age_years", "sex", "weight_kg")
    criteria = F.array_compact(F.array(*[F.when(F.col(f"serious_{c}"), F.lit(c)) for c in CRITERIA]))
    return (
        tables.reports.select(
            "safety_report_id", "receipt_date", "reporter_country", "serious", criteria.alias("criteria"))
        .join(patients, "safety_report_id", "left")
        .join(drugs, "safety_report_id", "left")
        .join(reactions, "safety_report_id", "left")
        .select(
            "safety_report_id", "receipt_date", "reporter_country", "serious", "age_years", "sex", "weight_kg",
            "criteria", F.coalesce("drugs", F.array()).alias("drugs"),
            F.coalesce("reactions", F.array()).alias("reactions"))
    )


def co_medication_components(tables: CaseTables) -> DataFrame:
    """Groups of generic names connected by reports that list one as suspect and
    the other as concomitant.

    In a report that has both roles every name is connected with every other, so
    each is linked to the report's first name only and no pairs are listed.
    """
    named = (
        tables.drugs.where(F.col("drug_role").isin("1", "2") & (F.col("generic_name") != ""))
        .join(tables.reports.select("safety_report_id"), "safety_report_id", "left_semi")
    )
    both_roles = named.groupBy("safety_report_id").agg(
        F.min("generic_name").alias("first"), F.min("drug_role").alias("low"), F.max("drug_role").alias("high")
    ).where("low < high")
    links = named.join(both_roles, "safety_report_id").select("generic_name", "first").where("generic_name <> first")
    groups = connected(named.select(F.col("generic_name").alias("node")).distinct(), links.toDF("a", "b"))
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return groups.join(sizes, "component").select(F.col("node").alias("generic_name"), "component", "component_size")


def connected(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """The smallest node that each node is connected with, as ``component``.

    In every round a node takes the smallest component among its neighbours, then
    that component's own one, so long chains shorten by half each time.
    """
    both_ways = reliable_checkpoint(links.union(links.select("b", "a")).distinct())
    groups = reliable_checkpoint(nodes.select("node", F.col("node").alias("component")))
    while True:
        offered = both_ways.join(groups, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("near"))
        nearer = groups.join(offered, F.col("node") == F.col("a"), "left").select(
            "node", F.col("component").alias("before"), F.least("component", "near").alias("near"))
        jump = nearer.select(F.col("node").alias("near"), F.col("near").alias("component"))
        moved = reliable_checkpoint(nearer.join(jump, "near").select("node", "before", "component"))
        groups = moved.drop("before")
        if moved.where("component <> before").isEmpty():
            return groups


#: What a case is recognised by.
CASE_FIELDS = ["age_years", "sex", "reporter_country", "receive_date", "suspects", "terms"]
#: Reports that agree by chance with a given one, at most, for an agreement to tell one case.
CHANCE_MATCHES = 0.01


def near_duplicate_cases(tables: CaseTables) -> DataFrame:
    """Reports under different ids that describe the same case.

    Two reports belong together if they agree in patient age and sex, the set of
    suspect drugs and the set of reactions. They also do if at most one of
    :data:`CASE_FIELDS` differs or is missing in one of them, and the values that
    agree are so rare that fewer than :data:`CHANCE_MATCHES` other reports would share
    them by chance: a common drug and reaction say little, an unusual set or an exact
    date much. The rarity of each value is taken from the reports themselves. Upper and
    lower case and outer blanks do not matter. Groups are joined by what they share.

    One row per report of a group: ``case_group`` (its smallest id),
    ``safety_report_id``, ``receipt_date`` and the ``reports`` in the group.
    """

    def named(rows: DataFrame, column: str, name: str) -> DataFrame:
        present = rows.where(F.trim(column) != "")
        listed = F.array_sort(F.collect_set(F.lower(F.trim(column))))
        return present.groupBy("safety_report_id").agg(F.sha2(F.to_json(listed), 256).alias(name))

    cases = reliable_checkpoint(
        tables.reports.select("safety_report_id", "receipt_date", "receive_date", "reporter_country")
        .join(tables.patients.select("safety_report_id", "age_years", "sex"), "safety_report_id", "left")
        .join(named(tables.drugs.where(F.col("drug_role") == SUSPECT), "generic_name", "suspects"), "safety_report_id", "left")
        .join(named(tables.reactions, "reaction_term", "terms"), "safety_report_id", "left")
    )
    n = cases.count()
    rated = cases
    for field in CASE_FIELDS:
        counts = cases.where(F.col(field).isNotNull()).groupBy(field).agg((F.log(F.lit(float(n))) - F.log(F.count(F.lit(1)))).alias(f"{field}_rarity"))
        rated = rated.join(counts, field, "left")
    rarity = {f: F.coalesce(f"{f}_rarity", F.lit(0.0)) for f in CASE_FIELDS}

    def shared(fields: list[str], enough: Column) -> Column:
        values = F.struct(*[F.col(f).cast("string").alias(f) for f in fields])
        return F.when(enough, F.sha2(F.concat_ws(" ", F.lit(" ".join(fields)), F.to_json(values)), 256))

    whole = ["age_years", "sex", "suspects", "terms"]
    keys = [shared(whole, sum((F.col(f).isNull().cast("int") for f in whole), F.lit(0)) == 0)]
    for left_out in CASE_FIELDS:
        rest = [f for f in CASE_FIELDS if f != left_out]
        keys.append(shared(rest, sum((rarity[f] for f in rest), F.lit(0.0)) > F.log(F.lit(max(n, 1) / CHANCE_MATCHES))))
    keyed = reliable_checkpoint(rated.select("safety_report_id", F.explode(F.array_compact(F.array(*keys))).alias("key")))
    # every report is linked with the first one that shares a key, so that no pairs are listed
    first = keyed.groupBy("key").agg(F.min("safety_report_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    links = reliable_checkpoint(keyed.join(first, "key").where("safety_report_id <> first").select("safety_report_id", "first").distinct())
    nodes = links.select(F.col("safety_report_id").alias("node")).union(links.select("first")).distinct()
    groups = connected(nodes, links.toDF("a", "b"))
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("reports"))
    return groups.join(sizes, "component").join(cases, F.col("node") == F.col("safety_report_id")).select(
        F.col("component").alias("case_group"), "safety_report_id", "receipt_date", "reports")


#: Words that do not tell one clinical concept from another.
FILLERS = ["a", "an", "and", "in", "nos", "of", "the", "to", "with"]


def concept_key(term: Column) -> Column:
    """What spellings of one concept share: its words in alphabetical order, without
    fillers and plural endings, with ``ae`` and ``oe`` written as ``e``."""
    words = F.split(F.regexp_replace(F.lower(term), r"[^\p{L}\p{N}]+", " "), " ")
    kept = F.filter(words, lambda w: (w != "") & ~w.isin(FILLERS))
    plain = F.transform(kept, lambda w: F.regexp_replace(
        F.regexp_replace(F.regexp_replace(w, "[ao]e", "e"), "ies$", "y"), "(?<=[^siu])s$", ""))
    return F.array_join(F.array_sort(F.array_distinct(plain)), " ")


#: A misspelling has at least this many letters, and its right spelling is this many times as frequent.
MISSPELLED_LETTERS = 7
MISSPELLED_RATIO = 10


def misspellings(keys: DataFrame) -> DataFrame:
    """(a, b): keys ``a`` of ``keys`` (key, reactions) that are one slip away from a much more frequent ``b``.

    A slip is a letter too many, missing or wrong, or two in the wrong order. Words that
    are one slip apart are equal once each has lost one letter or none, so they meet by
    what is left of them, and only those that meet are compared.
    """
    places = F.sequence(F.lit(1), F.length("key"))
    lost = F.transform(places, lambda i: F.concat(F.substr("key", F.lit(1), i - 1), F.substr("key", i + 1)))
    left = keys.where(F.length("key") >= MISSPELLED_LETTERS).select(
        "key", "reactions", F.explode(F.array_distinct(F.array_append(lost, F.col("key")))).alias("left"))
    a, b = left.toDF("a", "n", "left"), left.toDF("b", "m", "left")
    letters = [F.array_sort(F.split(c, "")) for c in "ab"]
    slip = (F.levenshtein("a", "b") == 1) | ((F.levenshtein("a", "b") == 2) & (letters[0] == letters[1]))
    return a.join(b, "left").where((F.col("m") >= F.col("n") * MISSPELLED_RATIO) & slip).groupBy("a").agg(F.max_by("b", F.struct("m", "b")).alias("b"))


def reaction_term_clusters(tables: CaseTables) -> DataFrame:
    """Reaction terms grouped into concepts by :func:`concept_key`, rare misspellings
    with the term that they stand for (:func:`misspellings`).

    One row per term: ``concept`` (the most frequent term of the group, ties to the
    smaller one), ``reaction_term`` and its number of ``reactions``. Terms without
    any letter or digit stay alone.
    """
    terms = tables.reactions.where(F.col("reaction_term").isNotNull()).groupBy("reaction_term").agg(
        F.count(F.lit(1)).alias("reactions"))
    key = F.coalesce(F.nullif(concept_key(F.col("reaction_term")), F.lit("")), F.col("reaction_term"))
    keyed = reliable_checkpoint(terms.withColumn("key", key))
    keys = reliable_checkpoint(keyed.groupBy("key").agg(F.sum("reactions").alias("reactions")))
    groups = connected(keys.select(F.col("key").alias("node")), misspellings(keys)).withColumnRenamed("node", "key")
    grouped = keyed.join(groups, "key")
    names = grouped.groupBy("component").agg(F.min(F.struct(-F.col("reactions"), "reaction_term")).alias("first"))
    return grouped.join(names, "component").select(F.col("first.reaction_term").alias("concept"), "reaction_term", "reactions")
