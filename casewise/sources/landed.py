"""Landed raw batches: one row per record of a landed JSON array.

``landed_records`` holds each record's payload as JSON text together with its
batch and position. The same (batch, position) may be delivered more than
once as an exact copy; every job here counts such copies once. Batches load
in ``batch_id`` order and records in ``record_pos`` order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.functions import variant as V
from casewise.operators import plain_reports
from casewise.operators.normalize import parse_records
from casewise.session import accept_repeated_keys
from casewise.sources.store import read_table

RECORD_KEYS = ["batch_id", "record_pos"]
BATCH_COLUMNS = ["batch_id", "batch_name", "search_term", "record_pos", "landed_at"]


def read_landed(spark: SparkSession, root: str) -> DataFrame:
    """Scan ``landed_records`` with its declared schema (payload stays text)."""
    return read_table(spark, root, "landed_records")


# Follows each payload when it is read, to show that the payload ended there.
_END = "casewise-end-of-record"


def with_variant(df: DataFrame, text_col: str = "payload") -> DataFrame:
    """Parse JSON text once into variant column ``v``; malformed text gives NULL.

    The parser ignores whatever follows a complete value. So the text is read as
    the first of two list elements, and counts only if the known second one
    comes right after it. An object may repeat a key; its last value counts.
    """
    accept_repeated_keys(df.sparkSession)
    listed = F.try_parse_json(F.concat(F.lit("["), F.col(text_col), F.lit(f'\n,"{_END}"]')))
    complete = F.try_variant_get("_listed", "$[1]", "string") == _END
    value = F.when(complete, F.try_variant_get("_listed", "$[0]", "variant"))
    return computed_once(df.withColumn("_listed", listed).select(*df.columns, value.alias("v")), "v")


def computed_once(df: DataFrame, *columns: str) -> DataFrame:
    """``df`` with ``columns`` last, as values that later steps read and never work out again.

    A filter on a computed column otherwise moves below the computation and repeats
    it, once for each time that it names the column. It can't pass a generated row.
    """
    rest = [c for c in df.columns if c not in columns]
    return df.select(*rest, F.inline(F.array(F.struct(*columns))))


def spread(landed: DataFrame) -> DataFrame:
    """Hash-partition the records on their key.

    Parsing is CPU-bound, and a file may be a single row group, which one task
    would read and parse. The later removal of copies reuses this partitioning,
    so the input is shuffled once. The number of partitions is given, as Spark else
    joins them to about one per core, and a last task then runs alone.
    """
    return landed.repartition(int(landed.sparkSession.conf.get("spark.sql.shuffle.partitions")), *RECORD_KEYS)


def parse_landed(landed: DataFrame, keep_payload: bool = True) -> DataFrame:
    """Parsed load fields of every distinct landed record.

    Payloads are parsed in the scan stage and only typed fields travel on. Plain
    reports are read with a fixed schema and only the others by way of a variant;
    the raw text is kept only for records that may end in quarantine (shape
    errors and overflowing measures). Exact copies are dropped afterwards,
    keyed on (batch_id, record_pos), which also leaves the records hash
    partitioned on that key for the joins that follow.
    """
    read = plain_reports.read_plain(F.col("payload"))
    records = computed_once(spread(landed).withColumn("_read", read), "_read").withColumns({
        "plain": F.when(plain_reports.is_plain(F.col("_read")), F.col("_read.report")),
        "other": F.when(~plain_reports.is_plain(F.col("_read")), F.col("payload")),
    })
    parsed = plain_reports.choose(
        parse_records(with_variant(records, "other"), keep=[*BATCH_COLUMNS, "payload", "plain"], text_col="payload"), "plain")
    suspect = ~F.col("shape_ok") | F.col("no_id") | F.col("bad_id") | F.col("overflow")
    parsed = parsed.withColumn(
        "payload", F.when(suspect, F.col("payload")) if keep_payload else F.lit(None).cast("string")
    )
    return parsed.dropDuplicates(RECORD_KEYS)


def record_columns(records: DataFrame, text_col: str, keep: list[str]) -> DataFrame:
    """Columns ``keep``, the JSON ``kind`` of each record's text and the ``safety_report_id`` that it states."""
    v = F.col("v")
    return with_variant(records, text_col).select(
        *keep,
        F.when(v.isNull(), F.lit("invalid")).otherwise(V.text_kind(F.col(text_col))).alias("kind"),
        F.when(V.is_object(v), V.id_text(V.field(v, "$.safetyreportid"))).alias("safety_report_id"),
    )


def scan_landed_records(landed: DataFrame) -> DataFrame:
    """One row per distinct record: batch, position, JSON kind and id text."""
    keep = ["batch_id", "batch_name", "record_pos"]
    return record_columns(spread(landed.select(*keep, "payload")), "payload", keep).dropDuplicates(RECORD_KEYS)
