"""Audits of the landed batches: field presence, date quality, term yield,
versions ignored by the first-wins rule, and the search selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casewise import schemas as S
from casewise.functions import variant as V
from casewise.operators.load import passed_shape

# Fields the loader reads, as profiled per batch.
PROFILED_FIELDS = [
    "safetyreportid", "receiptdate", "receivedate", "serious", "occurcountry", "primarysource",
    "primarysource.qualification", "patient", "patient.patientonsetage", "patient.patientsex",
    "patient.patientweight", "patient.drug", "patient.reaction",
]


def raw_field_profile(landed_v: DataFrame) -> DataFrame:
    """Per (batch_id, field): present, null_value and absent counts over the
    batch's object records. ``landed_v`` has batch_id and variant ``v`` and
    holds each record once."""
    v = F.col("v")
    states = F.array(*[
        F.struct(
            F.lit(name).alias("field"),
            F.when(V.field(v, f"$.{name}").isNull(), F.lit("absent"))
            .when(F.is_variant_null(V.field(v, f"$.{name}")), F.lit("null_value"))
            .otherwise(F.lit("present")).alias("state"),
        )
        for name in PROFILED_FIELDS
    ])
    rows = landed_v.where(V.is_object(v)).select("batch_id", F.inline(states))
    s = F.col("state")
    return rows.groupBy("batch_id", "field").agg(
        F.count_if(s == "present").alias("present"),
        F.count_if(s == "null_value").alias("null_value"),
        F.count_if(s == "absent").alias("absent"),
    )


def date_quality_by_batch(parsed: DataFrame) -> DataFrame:
    ok = passed_shape(parsed)
    parts = []
    for field, missing, value in (("receiptdate", "receipt_missing", "receipt_date"),
                                  ("receivedate", "receive_missing", "receive_date")):
        state = F.when(F.col(missing), "missing").when(F.col(value).isNotNull(), "parsed").otherwise("unreadable")
        parts.append(ok.select("batch_id", F.lit(field).alias("field"), state.alias("state")))
    rows = parts[0].unionByName(parts[1])
    s = F.col("state")
    return rows.groupBy("batch_id", "field").agg(
        F.count_if(s == "missing").alias("missing"),
        F.count_if(s == "parsed").alias("parsed"),
        F.count_if(s == "unreadable").alias("unreadable"),
    )


def term_yield(classified: DataFrame) -> DataFrame:
    d = F.col("disposition")
    names = [S.LOADED, S.SKIPPED_NO_ID, S.SKIPPED_DUPLICATE, S.SKIPPED_EXISTING, S.ERROR_SHAPE, S.ERROR_OVERFLOW]
    per_batch = classified.groupBy("search_term", "batch_id").agg(
        F.count(F.lit(1)).alias("records"), *[F.count_if(d == n).alias(n) for n in names]
    )
    return per_batch.groupBy("search_term").agg(
        F.count(F.lit(1)).alias("batches"),
        F.sum("records").cast("long").alias("records"),
        *[F.sum(n).cast("long").alias(n) for n in names],
    )


def ignored_newer_versions(classified: DataFrame) -> DataFrame:
    """Loaded reports for which another well-formed record of the same id
    carries a higher version."""
    ok = passed_shape(classified).select("safety_report_id", "batch_id", "record_pos", "version", "disposition")
    kept = ok.where(F.col("disposition") == S.LOADED).select(
        "safety_report_id", F.col("batch_id").alias("kept_batch_id"), F.col("record_pos").alias("kept_pos"),
        F.col("version").alias("kept_version"),
    )
    others = ok.join(kept, "safety_report_id").where(
        (F.col("batch_id") != F.col("kept_batch_id")) | (F.col("record_pos") != F.col("kept_pos"))
    )
    newest = others.groupBy("safety_report_id").agg(
        F.max("version").alias("newest_version"),
        # the first record in load order among those with the highest version
        F.min_by(F.struct("batch_id", "record_pos"),
                 F.struct(-F.col("version"), F.col("batch_id"), F.col("record_pos"))).alias("_first"),
    )
    return kept.join(newest, "safety_report_id").where(F.col("newest_version") > F.col("kept_version")).select(
        "safety_report_id", "kept_batch_id", "kept_pos", "kept_version", "newest_version",
        F.col("_first.batch_id").alias("newest_batch_id"), F.col("_first.record_pos").alias("newest_pos"),
    )


def whole_words(c):
    """Lower case, white-space runs as single spaces, none at the ends."""
    return F.lower(F.trim(F.regexp_replace(c, V.WHITESPACE_CHARS + "+", " ")))


def _words(c):
    """:func:`whole_words` padded by one space, so that whole-word containment
    is a plain substring test."""
    return F.concat(F.lit(" "), whole_words(c), F.lit(" "))


# The names of a drug entry. Whatever has another shape is NULL.
_NAMED = "struct<openfda:struct<brand_name:array<string>,generic_name:array<string>>>"


def reported_names(landed_v: DataFrame, *keep: str) -> DataFrame:
    """(safety_report_id, kind, name) of each openfda.brand_name (kind ``brand``) and
    openfda.generic_name (``generic``) element of the object records with an id,
    and the columns ``keep`` of their records."""
    v = F.col("v")
    records = landed_v.where(V.is_object(v)).select(
        *keep, F.when(V.is_object(v), V.id_text(V.field(v, "$.safetyreportid"))).alias("safety_report_id"),
        # a single entry may stand in place of the list
        F.coalesce(F.try_variant_get(v, "$.patient.drug", f"array<{_NAMED}>"),
                   F.array(F.try_variant_get(v, "$.patient.drug", _NAMED))).alias("_drugs"),
    ).where(F.col("safety_report_id").isNotNull())
    entries = records.select(*keep, "safety_report_id", F.explode("_drugs.openfda").alias("names"))
    lists = F.array(*[
        F.struct(F.lit(kind).alias("kind"), F.col(f"names.{kind}_name").alias("list")) for kind in ("brand", "generic")])
    return entries.select(*keep, "safety_report_id", F.inline(lists)).select(
        *keep, "safety_report_id", "kind", F.explode("list").alias("name")).where(F.col("name").isNotNull())


def smallest_ids(hits: DataFrame, cap: int) -> DataFrame:
    """The ``cap`` smallest ids (text order) of each term in ``hits``, ranked from 1."""
    ranked = hits.select("term_id", "safety_report_id").distinct().withColumn(
        "rank", F.row_number().over(Window.partitionBy("term_id").orderBy("safety_report_id")))
    return ranked.where(F.col("rank") <= cap).select("term_id", F.col("rank").cast("int"), "safety_report_id")


def search_reports(landed_v: DataFrame, terms: DataFrame, cap: int = 1000) -> DataFrame:
    """Per search term, the ``cap`` smallest ids (text order) of object records
    naming its brand (in openfda.brand_name) or generic (in openfda.generic_name)
    as whole words, case and white-space runs ignored.

    Each record's names are reduced to distinct normalized (kind, name) rows
    first; every run of consecutive words of a name is then equi-joined with
    the terms, so no name is compared with every term.
    """
    term_rows = terms.select("term_id", F.lit("brand").alias("kind"), _words(F.col("brand")).alias("needle")).unionByName(
        terms.select("term_id", F.lit("generic").alias("kind"), _words(F.col("generic")).alias("needle"))
    ).where(F.col("needle").isNotNull())
    # whole-word containment as an equi-join: every run of consecutive words of
    # a name, of a length some term has, is a candidate key
    lengths = sorted(
        r[0] for r in term_rows.select(F.size(F.split(F.trim("needle"), " ")).alias("n")).distinct().collect()
    )
    words = F.split(F.trim(F.col("name")), " ")

    def runs(n):
        return F.when(
            F.size(words) >= n,
            F.transform(F.sequence(F.lit(1), F.size(words) - n + 1),
                        lambda i: F.concat(F.lit(" "), F.array_join(F.slice(words, i, n), " "), F.lit(" "))),
        ).otherwise(F.array().cast("array<string>"))

    name_rows = reported_names(landed_v).select(
        "safety_report_id", "kind", _words(F.col("name")).alias("name")
    ).distinct()
    keys = name_rows.select(
        "safety_report_id", "kind", F.explode(F.array_distinct(F.flatten(F.array(*[runs(n) for n in lengths])))).alias("needle")
    )
    return smallest_ids(keys.join(term_rows, ["kind", "needle"]), cap)
