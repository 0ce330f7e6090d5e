"""Explicit schemas and code lists.

Every table is read with a declared schema; nothing is inferred.
"""

from pyspark.sql import types as T

CASE_REPORTS = T.StructType([
    T.StructField("safety_report_id", T.StringType(), False),
    T.StructField("receipt_date", T.DateType()),
    T.StructField("receive_date", T.DateType()),
    T.StructField("serious", T.BooleanType()),
    T.StructField("serious_death", T.BooleanType()),
    T.StructField("serious_hospitalization", T.BooleanType()),
    T.StructField("serious_lifethreat", T.BooleanType()),
    T.StructField("serious_disability", T.BooleanType()),
    T.StructField("serious_congenital", T.BooleanType()),
    T.StructField("serious_other", T.BooleanType()),
    T.StructField("reporter_country", T.StringType()),
    T.StructField("reporter_qualification", T.StringType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("created_at", T.TimestampType(), False),
    T.StructField("etl_run_id", T.LongType()),
])

CASE_PATIENTS = T.StructType([
    T.StructField("safety_report_id", T.StringType(), False),
    T.StructField("age_years", T.DecimalType(5, 1)),
    T.StructField("sex", T.StringType()),
    T.StructField("weight_kg", T.DecimalType(6, 2)),
    T.StructField("created_at", T.TimestampType(), False),
    T.StructField("etl_run_id", T.LongType()),
])

CASE_DRUGS = T.StructType([
    T.StructField("safety_report_id", T.StringType(), False),
    T.StructField("drug_seq", T.IntegerType(), False),
    T.StructField("medicinal_product", T.StringType()),
    T.StructField("generic_name", T.StringType()),
    T.StructField("manufacturer_name", T.StringType()),
    T.StructField("drug_role", T.StringType(), False),
    T.StructField("drug_role_label", T.StringType(), False),
    T.StructField("indication", T.StringType()),
    T.StructField("created_at", T.TimestampType(), False),
    T.StructField("etl_run_id", T.LongType()),
])

CASE_REACTIONS = T.StructType([
    T.StructField("safety_report_id", T.StringType(), False),
    T.StructField("reaction_seq", T.IntegerType(), False),
    T.StructField("reaction_term", T.StringType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("created_at", T.TimestampType(), False),
    T.StructField("etl_run_id", T.LongType()),
])

LOAD_RUNS = T.StructType([
    T.StructField("etl_run_id", T.LongType(), False),
    T.StructField("drug_name", T.StringType(), False),
    T.StructField("endpoint", T.StringType(), False),
    T.StructField("rows_extracted", T.LongType(), False),
    T.StructField("rows_loaded", T.LongType(), False),
    T.StructField("rows_skipped", T.LongType(), False),
    T.StructField("rows_errored", T.LongType()),
    T.StructField("status", T.StringType(), False),
    T.StructField("error_message", T.StringType()),
    T.StructField("started_at", T.TimestampType(), False),
    T.StructField("completed_at", T.TimestampType()),
])

LANDED_RECORDS = T.StructType([
    T.StructField("batch_id", T.LongType(), False),
    T.StructField("batch_name", T.StringType(), False),
    T.StructField("search_term", T.StringType(), False),
    T.StructField("record_pos", T.IntegerType(), False),
    T.StructField("landed_at", T.TimestampType(), False),
    T.StructField("payload", T.StringType(), False),
])

API_PAGES = T.StructType([
    T.StructField("fetch_id", T.LongType(), False),
    T.StructField("term_id", T.IntegerType(), False),
    T.StructField("page_no", T.IntegerType(), False),
    T.StructField("attempt", T.IntegerType(), False),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType(), False),
    T.StructField("body", T.StringType()),
])

SEARCH_TERMS = T.StructType([
    T.StructField("term_id", T.IntegerType(), False),
    T.StructField("list_name", T.StringType(), False),
    T.StructField("list_pos", T.IntegerType(), False),
    T.StructField("brand", T.StringType(), False),
    T.StructField("generic", T.StringType(), False),
])

DRUG_CATALOG = T.StructType([
    T.StructField("ordinal", T.IntegerType(), False),
    T.StructField("slug", T.StringType(), False),
    T.StructField("label", T.StringType(), False),
])

QUARANTINE = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("batch_name", T.StringType()),
    T.StructField("record_pos", T.LongType()),
    T.StructField("safety_report_id", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("etl_run_id", T.LongType()),
])

TABLE_SCHEMAS = {
    "case_reports": CASE_REPORTS,
    "case_patients": CASE_PATIENTS,
    "case_drugs": CASE_DRUGS,
    "case_reactions": CASE_REACTIONS,
    "load_runs": LOAD_RUNS,
    "landed_records": LANDED_RECORDS,
    "api_pages": API_PAGES,
    "search_terms": SEARCH_TERMS,
    "drug_catalog": DRUG_CATALOG,
}

CASE_TABLE_NAMES = ("case_reports", "case_patients", "case_drugs", "case_reactions")

# The raw report fields the loader reads, as JSON paths with the Spark type each
# is projected to. Paths under patient.drug[] and patient.reaction[] are read per
# list entry. The payload is parsed once into a VARIANT and only these paths are
# extracted, so the declared schema is the contract with the landing side.
RAW_REPORT_FIELDS = T.StructType([
    T.StructField("safetyreportid", T.StringType()),
    T.StructField("safetyreportversion", T.LongType()),
    T.StructField("receiptdate", T.StringType()),
    T.StructField("receivedate", T.StringType()),
    T.StructField("serious", T.StringType()),
    T.StructField("seriousnessdeath", T.StringType()),
    T.StructField("seriousnesshospitalization", T.StringType()),
    T.StructField("seriousnesslifethreatening", T.StringType()),
    T.StructField("seriousnessdisabling", T.StringType()),
    T.StructField("seriousnesscongenitalanomali", T.StringType()),
    T.StructField("seriousnessother", T.StringType()),
    T.StructField("occurcountry", T.StringType()),
    T.StructField("primarysource", T.StructType([
        T.StructField("qualification", T.StringType()),
    ])),
    T.StructField("patient", T.StructType([
        T.StructField("patientonsetage", T.StringType()),
        T.StructField("patientsex", T.StringType()),
        T.StructField("patientweight", T.StringType()),
        T.StructField("patientdeath", T.StructType([
            T.StructField("patientdeathdate", T.StringType()),
        ])),
        T.StructField("drug", T.ArrayType(T.StructType([
            T.StructField("drugcharacterization", T.StringType()),
            T.StructField("medicinalproduct", T.StringType()),
            T.StructField("drugindication", T.StringType()),
            T.StructField("openfda", T.StructType([
                T.StructField("generic_name", T.ArrayType(T.StringType())),
                T.StructField("manufacturer_name", T.ArrayType(T.StringType())),
                T.StructField("brand_name", T.ArrayType(T.StringType())),
            ])),
        ]))),
        T.StructField("reaction", T.ArrayType(T.StructType([
            T.StructField("reactionmeddrapt", T.StringType()),
            T.StructField("reactionoutcome", T.StringType()),
        ]))),
    ])),
])

# Code lists of the source format, code text -> stored label.
DRUG_ROLE_LABELS = {"1": "suspect", "2": "concomitant", "3": "interacting"}
DRUG_ROLE_DEFAULT = "unknown"
REPORTER_LABELS = {"1": "physician", "2": "pharmacist", "3": "other_hcp", "5": "consumer"}
REACTION_OUTCOME_LABELS = {
    "1": "recovered", "2": "recovering", "3": "not_recovered",
    "4": "fatal", "5": "unknown", "6": "recovered_with_sequelae",
}
SEX_LABELS = {"0": "unknown", "1": "male", "2": "female"}

SUSPECT = "1"
CONCOMITANT = "2"
ENDPOINT = "/drug/event"

# Dispositions of a landed record, in the order their rules are tried.
ERROR_SHAPE = "error_shape"
SKIPPED_NO_ID = "skipped_no_id"
SKIPPED_DUPLICATE = "skipped_duplicate"
SKIPPED_EXISTING = "skipped_existing"
ERROR_OVERFLOW = "error_overflow"
LOADED = "loaded"
SKIPPED = (SKIPPED_NO_ID, SKIPPED_DUPLICATE, SKIPPED_EXISTING)
ERRORS = (ERROR_SHAPE, ERROR_OVERFLOW)
