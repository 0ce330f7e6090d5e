"""Incremental, audited loads of parsed records into a :class:`CaseStore`.

One batch is one run. Runs are opened in the run log before any row is written
and closed as ``complete`` last, which makes their rows visible. A load that
stops leaves its runs open; the next load closes them as errors. The parsed
records are saved once by columns, and what classification finds is checkpointed by
record key, because it reads the very tables the load appends to and all table
writes must see the same classification. Loading
the same batches again classifies their records as ``skipped_existing`` and adds
no case rows.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casewise import schemas as S
from casewise.operators import load, normalize
from casewise.session import reliable_checkpoint, saved_columns
from casewise.sources.store import CaseStore

COUNTERS = ["rows_extracted", "rows_loaded", "rows_skipped", "rows_errored"]
#: What classification reads of a parsed record, besides its key.
RULE_COLUMNS = ["kind", "safety_report_id", "no_id", "bad_id", "shape_ok", "overflow"]


def load_batches(store: CaseStore, parsed: DataFrame, batches: DataFrame, batch: str = "batch_id",
                 pos: str = "record_pos", label: str = "search_term") -> DataFrame:
    """Load parsed records, one run per row of ``batches`` in ``batch`` order.

    ``batches`` has one row per batch with ``batch`` and ``label`` (the search
    brand recorded as the run's drug name), including batches without records.
    Returns one row per batch with its ``etl_run_id`` and counters.
    """
    store.fail_open_runs()
    parsed = saved_columns(parsed, "parsed-records")
    runs = _open_runs(store, parsed, batches, batch, label)
    stored_ids = store.table("case_reports").select("safety_report_id")
    classified = reliable_checkpoint(
        load.classify_records(parsed.select(batch, pos, *RULE_COLUMNS), stored_ids, batch, pos)
        .join(runs.select(batch, "etl_run_id"), batch).select(batch, pos, "disposition", "etl_run_id")
    )
    _write_rows(store, parsed, classified, batch, pos)

    counters = load.batch_counters(classified, [batch])
    zero = F.lit(0).cast("long")
    summary = reliable_checkpoint(
        runs.drop("rows_extracted").join(counters, batch, "left").select(
            *[c for c in runs.columns if c != "rows_extracted"], *[F.coalesce(c, zero).alias(c) for c in COUNTERS]
        )
    )
    store.log_runs(_log_rows(summary, batch, label, "complete", F.lit(_now())))
    return summary.withColumn("status", F.lit("complete"))


def _now() -> datetime.datetime:
    return datetime.datetime.now(datetime.timezone.utc)


def _open_runs(store: CaseStore, parsed: DataFrame, batches: DataFrame, batch: str, label: str) -> DataFrame:
    """Number the runs past every id in use and log them as started."""
    extracted = parsed.groupBy(batch).agg(F.count(F.lit(1)).alias("rows_extracted"))
    # one row per batch: small, ordered once to number the runs
    number = F.row_number().over(Window.orderBy(batch)) + F.lit(store.max_run_id()).cast("long")
    runs = reliable_checkpoint(
        batches.join(extracted, batch, "left").select(
            *batches.columns, F.coalesce("rows_extracted", F.lit(0).cast("long")).alias("rows_extracted"),
            number.alias("etl_run_id"), F.lit(_now()).alias("started_at"),
        )
    )
    none = F.lit(0).cast("long")
    opened = runs.withColumns({"rows_loaded": none, "rows_skipped": none, "rows_errored": F.lit(None).cast("long")})
    store.log_runs(_log_rows(opened, batch, label, "started", F.lit(None).cast("timestamp")))
    return runs


def _log_rows(runs: DataFrame, batch: str, label: str, status: str, completed_at) -> DataFrame:
    return runs.select(
        "etl_run_id", F.col(label).alias("drug_name"), F.lit(S.ENDPOINT).alias("endpoint"), *COUNTERS,
        F.lit(status).alias("status"), F.lit(None).cast("string").alias("error_message"), "started_at",
        completed_at.alias("completed_at"), F.col(batch).cast("long").alias("batch_id"),
    )


def _write_rows(store: CaseStore, parsed: DataFrame, classified: DataFrame, batch: str, pos: str) -> None:
    """Append the rows of loaded records to the case tables and set failed records aside.

    Each table joins only the columns that it stores to the keys of its records.
    """
    def having(*dispositions: str) -> DataFrame:
        return parsed.join(classified.where(F.col("disposition").isin(*dispositions)).dropDuplicates([batch, pos]), [batch, pos])

    loaded = having(S.LOADED).withColumn("created_at", F.lit(_now()))
    keys = ["etl_run_id", "created_at"]
    store.append("case_reports", loaded.select(*normalize.HEADER_COLUMNS, *keys))
    store.append("case_patients", loaded.select(*normalize.PATIENT_COLUMNS, *keys))
    store.append(
        "case_drugs",
        loaded.select("safety_report_id", *keys, F.posexplode("drugs").alias("drug_seq", "d")).select(
            "safety_report_id", "drug_seq", *[F.col(f"d.{c}").alias(c) for c in normalize.DRUG_COLUMNS], *keys
        ),
    )
    store.append(
        "case_reactions",
        loaded.select("safety_report_id", *keys, F.posexplode("reactions").alias("reaction_seq", "r")).select(
            "safety_report_id", "reaction_seq", *[F.col(f"r.{c}").alias(c) for c in normalize.REACTION_COLUMNS],
            *keys,
        ),
    )
    bad = having(*S.ERRORS)
    store.append(
        "quarantine",
        bad.select(
            F.col(batch).cast("long").alias("batch_id"),
            (F.col("batch_name") if "batch_name" in bad.columns else F.lit(None).cast("string")).alias("batch_name"),
            F.col(pos).cast("long").alias("record_pos"),
            "safety_report_id",
            F.col("disposition").alias("reason"),
            "payload",
            "etl_run_id",
        ),
    )
