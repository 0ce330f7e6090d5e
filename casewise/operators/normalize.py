"""Normalization of raw case reports into the stored table shapes.

:func:`parse_records` reads every field the loader needs from a record's
VARIANT in a single projection, right after the scan, so later shuffles move
small typed columns instead of raw JSON text. The flatten and explode jobs
then turn the parsed records into report, patient, drug and reaction rows.

A record is *well formed* when it is a JSON object with a usable id and none of
its containers has the wrong shape (see ``shape_ok``); only such records
produce rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewise import schemas
from casewise.functions import variant as V
from casewise.functions.cleaning import clean_date, clean_drug_name, clean_measure, decode_code, decode_flag

KEYS = ["batch_id", "record_pos"]

# Header flag columns and the source fields they decode.
FLAG_FIELDS = [
    ("serious", "serious"),
    ("serious_death", "seriousnessdeath"),
    ("serious_hospitalization", "seriousnesshospitalization"),
    ("serious_lifethreat", "seriousnesslifethreatening"),
    ("serious_disability", "seriousnessdisabling"),
    ("serious_congenital", "seriousnesscongenitalanomali"),
    ("serious_other", "seriousnessother"),
]


def _present_not_object(v: Column, path: str) -> Column:
    return F.when(V.is_object_at(v, path), F.lit(False)).otherwise(V.field(v, path).isNotNull())


def _drug_first(e: Column) -> Column:
    return F.struct(
        e.alias("e"),
        V.field(e, "$.openfda.generic_name[0]").alias("g0"),
        V.field(e, "$.openfda.manufacturer_name[0]").alias("m0"),
    )


def _drug_read(s: Column) -> Column:
    """Expressions inside a lambda get no common-subexpression elimination, so
    every value is read in a stage of its own and the last one reads the fields.
    A list of names is looked at itself only where it has no first element."""
    e = s["e"]
    return F.struct(
        (V.is_object(e) & (s["g0"].isNotNull() | ~_present_not_object(e, "$.openfda"))).alias("obj"),
        V.scalars(
            s["g0"], F.when(s["g0"].isNull(), V.field(e, "$.openfda.generic_name")),
            s["m0"], F.when(s["m0"].isNull(), V.field(e, "$.openfda.manufacturer_name")),
            V.field(e, "$.medicinalproduct"), V.field(e, "$.drugcharacterization"),
        ).alias("read"),
        V.text_at(e, "$.drugindication").alias("indication"),
    )


def _drug_entry(s: Column) -> Column:
    """One drug entry: its stored columns plus whether it has a valid shape."""
    g0, gn, m0, mn, product, role = [s["read"][i] for i in range(6)]
    gn_is_str = gn["t"].eqNullSafe("STRING")
    mn_is_str = mn["t"].eqNullSafe("STRING")
    # the generic name comes from openfda.generic_name[0] (the first character
    # when a string stands in for the list), or from the product when falsy
    use_product = F.when(g0["t"].isNotNull(), g0["falsy"]).otherwise(~gn_is_str)
    listed = F.when(g0["t"].isNotNull(), g0["text"]).otherwise(F.substring(gn["text"], 1, 1))
    name_source = F.when(use_product, F.when(~product["falsy"], product["text"])).otherwise(listed)
    manufacturer = F.when(m0["t"].isNotNull(), m0["text"]).when(mn_is_str, F.substring(mn["text"], 1, 1))
    shape_ok = (
        s["obj"]
        # what stands in for a list must have a first element or character
        & (gn["t"].isNull() | (gn_is_str & ~gn["falsy"]))
        & (mn["t"].isNull() | (mn_is_str & ~mn["falsy"]))
        # a name taken from the list or the product must be text to be normalized
        & (use_product | gn_is_str | g0["t"].eqNullSafe("STRING"))
        & (~use_product | product["falsy"] | (product["t"] == "STRING"))
        & (m0["t"].isNull() | ~m0["t"].isin("OBJECT", "ARRAY"))
    )
    role_code = F.coalesce(role["code"], F.lit(""))
    return F.struct(
        F.coalesce(shape_ok, F.lit(False)).alias("ok"),
        product["text"].alias("medicinal_product"),
        clean_drug_name(name_source).alias("generic_name"),
        manufacturer.alias("manufacturer_name"),
        role_code.alias("drug_role"),
        decode_code(role_code, schemas.DRUG_ROLE_LABELS, schemas.DRUG_ROLE_DEFAULT).alias("drug_role_label"),
        s["indication"],
    )


def _reaction_read(e: Column) -> Column:
    return F.struct(
        V.is_object(e).alias("ok"),
        V.text_at(e, "$.reactionmeddrapt").alias("reaction_term"),
        V.scalars(V.field(e, "$.reactionoutcome")).alias("read"),
    )


def _reaction_entry(s: Column) -> Column:
    return F.struct(
        s["ok"],
        s["reaction_term"],
        decode_code(F.coalesce(s["read"][0]["code"], F.lit("")), schemas.REACTION_OUTCOME_LABELS).alias("outcome"),
    )


def _flag(s: Column) -> Column:
    """A flag; a missing or null one stays NULL."""
    return decode_flag(F.when(s["t"] != "VOID", s["code"]))


def _version_number(s: Column) -> Column:
    """Report version as a whole number: text digits or a JSON integer, else 0."""
    digits = s["t"].isin("TINYINT", "SMALLINT", "INT", "BIGINT") | ((s["t"] == "STRING") & s["text"].rlike("^[0-9]+$"))
    return F.coalesce(F.when(digits, s["text"].try_cast("long")), F.lit(0).cast("long"))


# The single values of a report whose type matters, besides its flags.
_SCALARS = {
    "sid": "$.safetyreportid",
    "version": "$.safetyreportversion",
    "receipt": "$.receiptdate",
    "receive": "$.receivedate",
    "qualification": "$.primarysource.qualification",
    "age": "$.patient.patientonsetage",
    "weight": "$.patient.patientweight",
    "sex": "$.patient.patientsex",
}


def parse_records(records: DataFrame, keep: list[str] | None = None, text_col: str | None = None) -> DataFrame:
    """Parse records held as variant column ``v`` into typed load fields.

    Output: ``keep`` columns, ``kind``, ``safety_report_id``, ``no_id``,
    ``bad_id``, ``shape_ok``, ``overflow``, the header columns, the patient
    columns and ``drugs`` / ``reactions`` arrays of entry structs. ``text_col``
    names the JSON text the variant was parsed from, when there is one; the
    record's kind is then read from its first character instead of walking
    the value.
    """
    keep = keep or []
    v = F.col("v")
    kind = F.when(v.isNull(), F.lit("invalid")).otherwise(
        V.text_kind(F.col(text_col)) if text_col else V.json_kind(v)
    )
    # stage 1: every field read once from the variant
    paths = _SCALARS | {name: f"$.{source}" for name, source in FLAG_FIELDS}
    raw = records.select(
        *keep, kind.alias("kind"),
        V.list_at(v, "$.patient.drug").alias("_drugs"), V.list_at(v, "$.patient.reaction").alias("_reactions"),
        (
            ~_present_not_object(v, "$.patient")
            & ~_present_not_object(v, "$.primarysource")
            & ~_present_not_object(v, "$.patient.patientdeath")
        ).alias("_containers_ok"),
        *[V.field(v, f"$.patient.{name}").isNull().alias(f"_no_{name}") for name in ("drug", "reaction")],
        F.when(v.isNotNull(), V.scalars(*[V.field(v, path) for path in paths.values()])).alias("_read"),
        V.text_at(v, "$.occurcountry").alias("reporter_country"),
        V.text_at(v, "$.patient.patientdeath.patientdeathdate").alias("outcome"),
    )
    value = {name: F.col("_read")[i] for i, name in enumerate(paths)}
    obj = F.col("kind") == "object"
    empty = F.array().cast("array<variant>")
    dates = F.transform(
        F.array(value["receipt"], value["receive"]), lambda s: clean_date(F.when(~s["falsy"], s["code"])))
    measures = F.transform(F.array(value["age"], value["weight"]), V.scalar_number)
    typed = raw.withColumns({"_dates": dates, "_measures": measures, "_id": V.scalar_id(value["sid"])})
    age, age_over = clean_measure(F.col("_measures")[0], 5, 1)
    weight, weight_over = clean_measure(F.col("_measures")[1], 6, 2)

    parsed = typed.select(
        *keep,
        "kind",
        F.when(obj, F.col("_id")).alias("safety_report_id"),
        (obj & value["sid"]["falsy"]).alias("no_id"),
        (obj & ~value["sid"]["falsy"] & F.col("_id").isNull()).alias("bad_id"),
        (
            F.col("_containers_ok")
            & (F.col("_no_drug") | F.col("_drugs").isNotNull())
            & (F.col("_no_reaction") | F.col("_reactions").isNotNull())
        ).alias("_containers_ok"),
        F.transform(F.transform(F.transform(F.coalesce("_drugs", empty), _drug_first), _drug_read), _drug_entry).alias("drugs"),
        F.transform(F.transform(F.coalesce("_reactions", empty), _reaction_read), _reaction_entry).alias("reactions"),
        F.col("_dates")[0].alias("receipt_date"),
        F.col("_dates")[1].alias("receive_date"),
        *[_flag(value[name]).alias(name) for name, _ in FLAG_FIELDS],
        "reporter_country",
        decode_code(F.coalesce(value["qualification"]["code"], F.lit("")), schemas.REPORTER_LABELS).alias("reporter_qualification"),
        "outcome",
        age.alias("age_years"),
        decode_code(F.coalesce(value["sex"]["code"], F.lit("")), schemas.SEX_LABELS).alias("sex"),
        weight.alias("weight_kg"),
        (age_over | weight_over).alias("overflow"),
        _version_number(value["version"]).alias("version"),
        F.coalesce(value["receipt"]["falsy"], F.lit(True)).alias("receipt_missing"),
        F.coalesce(value["receive"]["falsy"], F.lit(True)).alias("receive_missing"),
    )
    entries_ok = F.forall("drugs", lambda d: d["ok"]) & F.forall("reactions", lambda r: r["ok"])
    return parsed.withColumn(
        "shape_ok", (F.col("kind") == "object") & F.coalesce(F.col("_containers_ok") & entries_ok, F.lit(False))
    ).drop("_containers_ok")


def well_formed(parsed: DataFrame) -> DataFrame:
    """Records that pass the object, id and shape rules."""
    return parsed.where(
        F.col("shape_ok") & ~F.col("no_id") & ~F.col("bad_id")
    )


HEADER_COLUMNS = [
    "safety_report_id", "receipt_date", "receive_date", *[n for n, _ in FLAG_FIELDS],
    "reporter_country", "reporter_qualification", "outcome",
]
PATIENT_COLUMNS = ["safety_report_id", "age_years", "sex", "weight_kg"]


def flatten_report_headers(parsed: DataFrame, keys: list[str] = KEYS) -> DataFrame:
    return well_formed(parsed).select(*keys, *HEADER_COLUMNS)


def flatten_patients(parsed: DataFrame, keys: list[str] = KEYS) -> DataFrame:
    return well_formed(parsed).where(~F.col("overflow")).select(*keys, *PATIENT_COLUMNS)


DRUG_COLUMNS = ["medicinal_product", "generic_name", "manufacturer_name", "drug_role", "drug_role_label", "indication"]
REACTION_COLUMNS = ["reaction_term", "outcome"]


def explode_drugs(parsed: DataFrame, keys: list[str] = KEYS, with_id: bool = False) -> DataFrame:
    ident = ["safety_report_id"] if with_id else []
    return (
        well_formed(parsed)
        .select(*keys, *ident, F.posexplode("drugs").alias("drug_seq", "d"))
        .select(*keys, *ident, "drug_seq", *[F.col(f"d.{c}").alias(c) for c in DRUG_COLUMNS])
    )


def explode_reactions(parsed: DataFrame, keys: list[str] = KEYS, with_id: bool = False) -> DataFrame:
    ident = ["safety_report_id"] if with_id else []
    return (
        well_formed(parsed)
        .select(*keys, *ident, F.posexplode("reactions").alias("reaction_seq", "r"))
        .select(*keys, *ident, "reaction_seq", *[F.col(f"r.{c}").alias(c) for c in REACTION_COLUMNS])
    )
