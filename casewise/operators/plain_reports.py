"""Reading the usual form of a case report with a fixed schema.

Nearly all raw reports write every value that the loader needs as a JSON string,
in lists and objects where they belong. Such *plain* reports are read by
``from_json`` in one pass, several times as fast as value by value from a VARIANT.
All others, with numbers, flags, a null or an odd container among these values,
are left to :func:`casewise.operators.normalize.parse_records`, whose rules this
module gives for strings alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewise import schemas
from casewise.functions.cleaning import clean_date, clean_drug_name, clean_measure, decode_code, decode_flag
from casewise.functions.variant import parse_float_text
from casewise.operators.normalize import FLAG_FIELDS

_HEADER = ["safetyreportid", "safetyreportversion", "receiptdate", "receivedate", "occurcountry", *[s for _, s in FLAG_FIELDS]]
_PATIENT = ["patientonsetage", "patientweight", "patientsex"]
_DRUG = ["medicinalproduct", "drugindication"]
_REACTION = ["reactionmeddrapt", "reactionoutcome"]


def _fields(names: list[str]) -> str:
    return ", ".join(f"{n} string" for n in names)


# Follows the report when it is read, to show that the report ended there.
_END = "casewise-end-of-record"
_SCHEMA = f"""
    report struct<{_fields(_HEADER)}, primarysource struct<qualification string>, patient struct<
        {_fields(_PATIENT)}, patientdeath struct<patientdeathdate string>,
        drug array<struct<{_fields(_DRUG)}, drugcharacterization string,
            openfda struct<generic_name array<string>, manufacturer_name array<string>>>>,
        reaction array<struct<{_fields(_REACTION)}>>>>,
    ended string, misfit string"""


def _not_plain() -> str:
    """Pattern found in JSON text where a needed value is no string.

    ``from_json`` turns whatever it finds into text and a null into a missing value,
    so the pattern is what tells them apart. A null equals a missing value for all
    single values but the drug's role. The pattern looks for values that are no
    strings first and at their keys then, as such values are few.
    """
    colon = r"[ \t\r\n]*+:[ \t\r\n]*+"
    values = "|".join([*_HEADER, "qualification", *_PATIENT, "patientdeathdate", *_DRUG, *_REACTION])
    role, containers = "drugcharacterization", "primarysource|patient|patientdeath|openfda|drug|reaction"
    return (
        rf'"(?={colon}[-0-9tfn{{\[])(?:(?={colon}[-0-9tf{{\[])(?<="(?:{values}|{role})")'
        rf'|(?={colon}n)(?<="(?:{role}|{containers})")'
        rf'|(?<="(?:generic_name|manufacturer_name)")(?!{colon}\[[ \t\r\n]*+"))')


def read_plain(text: Column) -> Column:
    """The needed values of a plain report as a struct; fields ``ended`` and ``misfit`` are for :func:`is_plain`."""
    whole = F.concat(F.lit('{"report":'), text, F.lit(f'\n,"ended":"{_END}"}}'))
    strict = {"columnNameOfCorruptRecord": "misfit", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    # a key may hide behind escaped letters
    hidden = text.contains("\\u00") & text.rlike(r"\\u00[4-7]")
    return F.when(~hidden & ~text.rlike(_not_plain()), F.from_json(whole, _SCHEMA, strict))


def is_plain(read: Column) -> Column:
    """Whether :func:`read_plain` found a complete report in which every list and object is where it belongs."""
    patient = read["report"]["patient"]
    no_null = [F.coalesce(~F.exists(patient[c], lambda e: e.isNull()), F.lit(True)) for c in ("drug", "reaction")]
    return F.coalesce(
        (read["ended"] == _END) & read["misfit"].isNull() & read["report"].isNotNull() & no_null[0] & no_null[1], F.lit(False))


def _drug(d: Column) -> Column:
    listed, product = d["openfda"]["generic_name"][0], d["medicinalproduct"]
    role = F.coalesce(d["drugcharacterization"], F.lit(""))
    return F.struct(
        F.lit(True).alias("ok"),
        product.alias("medicinal_product"),
        clean_drug_name(F.when(listed != "", listed).when(product != "", product)).alias("generic_name"),
        d["openfda"]["manufacturer_name"][0].alias("manufacturer_name"),
        role.alias("drug_role"),
        decode_code(role, schemas.DRUG_ROLE_LABELS, schemas.DRUG_ROLE_DEFAULT).alias("drug_role_label"),
        d["drugindication"].alias("indication"),
    )


def _reaction(r: Column) -> Column:
    return F.struct(
        F.lit(True).alias("ok"),
        r["reactionmeddrapt"].alias("reaction_term"),
        decode_code(F.coalesce(r["reactionoutcome"], F.lit("")), schemas.REACTION_OUTCOME_LABELS).alias("outcome"),
    )


def plain_columns(report: Column) -> dict[str, Column]:
    """The columns of ``parse_records`` for a plain report."""
    patient, sid, version = report["patient"], report["safetyreportid"], report["safetyreportversion"]
    missing = {name: F.coalesce(report[name] == "", F.lit(True)) for name in ("safetyreportid", "receiptdate", "receivedate")}
    age, age_over = clean_measure(parse_float_text(patient["patientonsetage"]), 5, 1)
    weight, weight_over = clean_measure(parse_float_text(patient["patientweight"]), 6, 2)

    def entries(listed: Column, entry) -> Column:
        return F.when(listed.isNull(), F.array()).otherwise(F.transform(listed, entry))

    return {
        "kind": F.lit("object"),
        "safety_report_id": sid,
        "no_id": missing["safetyreportid"],
        "bad_id": F.lit(False),
        "drugs": entries(patient["drug"], _drug),
        "reactions": entries(patient["reaction"], _reaction),
        "receipt_date": clean_date(report["receiptdate"]),
        "receive_date": clean_date(report["receivedate"]),
        **{name: decode_flag(report[source]) for name, source in FLAG_FIELDS},
        "reporter_country": report["occurcountry"],
        "reporter_qualification": decode_code(
            F.coalesce(report["primarysource"]["qualification"], F.lit("")), schemas.REPORTER_LABELS),
        "outcome": patient["patientdeath"]["patientdeathdate"],
        "age_years": age,
        "sex": decode_code(F.coalesce(patient["patientsex"], F.lit("")), schemas.SEX_LABELS),
        "weight_kg": weight,
        "overflow": F.coalesce(age_over | weight_over, F.lit(False)),
        "version": F.coalesce(F.when(version.rlike("^[0-9]+$"), version.try_cast("long")), F.lit(0).cast("long")),
        "receipt_missing": missing["receiptdate"],
        "receive_missing": missing["receivedate"],
        "shape_ok": F.lit(True),
    }


def choose(parsed: DataFrame, read: str) -> DataFrame:
    """``parsed`` with the values of plain reports taken from column ``read``, which is dropped."""
    plain = plain_columns(F.col(read))
    return parsed.select(*[
        F.when(F.col(read).isNotNull(), plain[c]).otherwise(F.col(c)).alias(c) if c in plain else F.col(c)
        for c in parsed.columns if c != read])
