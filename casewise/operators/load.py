"""Classification of landed records and the counters of a load.

Every distinct landed record gets exactly one disposition; the first rule that
holds wins:

1. ``error_shape``: the payload is not a JSON object.
2. ``skipped_no_id``: the id is missing, null, ``""``, ``0``, ``false`` or empty.
3. ``error_shape``: a container or list entry has the wrong shape.
4. ``skipped_duplicate``: an earlier record of the batch with this id passed rule 3.
5. ``skipped_existing``: the id is stored, or is loaded by an earlier batch.
6. ``error_overflow``: age or weight does not fit its column.
7. ``loaded``.

Rules 4 to 6 are resolved for all batches at once. Within a batch the first
record per id survives rule 4 (a grouped minimum, so a hot id is combined
map-side instead of landing in one task). Across batches, an id is loaded by
the lowest batch whose survivor does not overflow: later survivors are
``skipped_existing`` and earlier ones ``error_overflow``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewise import schemas as S

KEYS = ["batch_id", "record_pos"]


def passed_shape(parsed: DataFrame) -> DataFrame:
    """Records that pass rules 1 to 3."""
    return parsed.where((F.col("kind") == "object") & ~F.col("no_id") & ~F.col("bad_id") & F.col("shape_ok"))


def dedup_first_seen(parsed: DataFrame, batch: str = "batch_id", pos: str = "record_pos") -> DataFrame:
    """The first record per (batch, id) among those passing rule 3, with its
    ``overflow`` and the number of later records of that batch with the same id."""
    # position and overflow share one number, so that the minimum stays a hash aggregate
    numbered = F.col(pos).cast("long") * 2 + F.col("overflow").cast("long")
    return passed_shape(parsed).groupBy(batch, "safety_report_id").agg(
        F.min(numbered).alias("_first"), (F.count(F.lit(1)) - 1).alias("later_copies")
    ).select(
        batch, "safety_report_id", F.shiftright("_first", 1).cast(parsed.schema[pos].dataType).alias(pos),
        (F.col("_first") % 2 == 1).alias("overflow"), "later_copies",
    )


def new_reports_only(first_seen: DataFrame, stored_ids: DataFrame, batch: str = "batch_id",
                     pos: str = "record_pos") -> DataFrame:
    """First-seen records whose id is not stored (insert-if-absent)."""
    return first_seen.join(stored_ids, "safety_report_id", "left_anti").select(batch, pos, "safety_report_id")


def classify_records(parsed: DataFrame, stored_ids: DataFrame, batch: str = "batch_id",
                     pos: str = "record_pos") -> DataFrame:
    """``parsed`` with a ``disposition`` column (one per distinct record).

    ``stored_ids`` has one column ``safety_report_id``. ``parsed`` should be
    partitioned on (batch, pos), as :func:`casewise.sources.landed.parse_landed`
    leaves it, so that the joins back on that key shuffle only the small side.
    """
    keys = [batch, pos]
    survivors = dedup_first_seen(parsed, batch, pos).drop("later_copies")
    loading_batch = (
        survivors.where(~F.col("overflow")).groupBy("safety_report_id").agg(F.min(batch).alias("_loading_batch"))
    )
    stored = stored_ids.select("safety_report_id").distinct().withColumn("_stored", F.lit(True))
    resolved = (
        survivors.join(loading_batch, "safety_report_id", "left")
        .join(stored, "safety_report_id", "left")
        .select(
            *keys,
            F.when(F.col("_stored"), F.lit(S.SKIPPED_EXISTING))
            .when(F.col(batch) > F.col("_loading_batch"), F.lit(S.SKIPPED_EXISTING))
            .when(F.col("overflow"), F.lit(S.ERROR_OVERFLOW))
            .otherwise(F.lit(S.LOADED))
            .alias("_resolved"),
        )
    )
    return (
        parsed.join(resolved, keys, "left")
        .withColumn(
            "disposition",
            F.when(F.col("kind") != "object", F.lit(S.ERROR_SHAPE))
            .when(F.col("no_id"), F.lit(S.SKIPPED_NO_ID))
            .when(~F.col("shape_ok") | F.col("bad_id"), F.lit(S.ERROR_SHAPE))
            .when(F.col("_resolved").isNull(), F.lit(S.SKIPPED_DUPLICATE))
            .otherwise(F.col("_resolved")),
        )
        .drop("_resolved")
    )


def _counters() -> list:
    d = F.col("disposition")
    return [
        F.count(F.lit(1)).alias("rows_extracted"),
        F.count_if(d == S.LOADED).alias("rows_loaded"),
        F.count_if(d.isin(*S.SKIPPED)).alias("rows_skipped"),
        F.count_if(d.isin(*S.ERRORS)).alias("rows_errored"),
    ]


def batch_counters(classified: DataFrame, batch_cols: list[str]) -> DataFrame:
    """Extracted, loaded, skipped and errored counts per batch."""
    return classified.groupBy(*batch_cols).agg(*_counters())


def audit_batches(classified: DataFrame) -> DataFrame:
    """Counters per batch plus a total row with NULL batch."""
    per_batch = batch_counters(classified, ["batch_id", "batch_name"])
    total = per_batch.agg(
        *[F.sum(c).cast("long").alias(c) for c in ["rows_extracted", "rows_loaded", "rows_skipped", "rows_errored"]]
    ).select(F.lit(None).cast("long").alias("batch_id"), F.lit(None).cast("string").alias("batch_name"), "*")
    return per_batch.unionByName(total)


def quarantine(classified: DataFrame) -> DataFrame:
    """Records that failed to load, with the reason and the raw payload."""
    return classified.where(F.col("disposition").isin(*S.ERRORS)).select(
        "batch_id", "batch_name", "record_pos", "safety_report_id",
        F.col("disposition").alias("reason"), "payload",
    )
