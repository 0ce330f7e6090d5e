"""Runnable landing and loading jobs of ``(spark, root)``.

``root`` is a folder of tables in the flat layout (``<name>.parquet``). Jobs
that write take their output folder from the session (see
:func:`casewise.session.work_folder`) and never write into ``root``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casewise.operators import incremental, load, normalize
from casewise.operators import landing_audits as LA
from casewise.sources import archive
from casewise.session import reliable_checkpoint, work_folder
from casewise.sources import landed as L
from casewise.sources import pages as P
from casewise.sources.name_index import NameIndex
from casewise.sources.store import CaseStore, read_table


def _parsed(spark: SparkSession, root: str) -> DataFrame:
    return L.parse_landed(L.read_landed(spark, root))


def _classified(spark: SparkSession, root: str) -> DataFrame:
    """Dispositions of every landed record.

    The classification reads the parsed records twice; what it and the audits
    need of them is materialized once in the shared checkpoint folder, so the
    JSON is parsed once and the lineage is cut.
    """
    parsed = reliable_checkpoint(_parsed(spark, root).select(
        *L.BATCH_COLUMNS, "payload", "kind", "safety_report_id", "no_id", "bad_id", "shape_ok", "overflow", "version"))
    return load.classify_records(parsed, _stored_ids(spark, root))


def _stored_ids(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "case_reports").select("safety_report_id")


def scan_landed_records(spark: SparkSession, root: str) -> DataFrame:
    return L.scan_landed_records(L.read_landed(spark, root))


def flatten_report_headers(spark: SparkSession, root: str) -> DataFrame:
    return normalize.flatten_report_headers(_parsed(spark, root))


def flatten_patients(spark: SparkSession, root: str) -> DataFrame:
    return normalize.flatten_patients(_parsed(spark, root))


def explode_drug_entries(spark: SparkSession, root: str) -> DataFrame:
    return normalize.explode_drugs(_parsed(spark, root))


def explode_reaction_entries(spark: SparkSession, root: str) -> DataFrame:
    return normalize.explode_reactions(_parsed(spark, root))


def classify_records(spark: SparkSession, root: str) -> DataFrame:
    return _classified(spark, root).select(
        "batch_id", "record_pos", "safety_report_id", "disposition"
    )


def dedup_first_seen(spark: SparkSession, root: str) -> DataFrame:
    return load.dedup_first_seen(_parsed(spark, root)).select(
        "batch_id", "safety_report_id", "record_pos", "later_copies"
    )


def new_reports_only(spark: SparkSession, root: str) -> DataFrame:
    return load.new_reports_only(load.dedup_first_seen(_parsed(spark, root)), _stored_ids(spark, root))


def quarantine_bad_records(spark: SparkSession, root: str) -> DataFrame:
    """Write the failed records to their own table and return it as read back."""
    bad = load.quarantine(_classified(spark, root))
    out = work_folder(spark, "quarantine")
    bad.write.mode("overwrite").partitionBy("batch_id").parquet(out)
    return spark.read.schema(bad.schema).parquet(out).select(
        F.col("batch_id").cast("long"), "batch_name", F.col("record_pos").cast("int"), "safety_report_id",
        "reason", "payload",
    )


def audit_batches(spark: SparkSession, root: str) -> DataFrame:
    return load.audit_batches(_classified(spark, root))


def _landed_batches(landed: DataFrame) -> DataFrame:
    return landed.select("batch_id", "batch_name", "search_term").dropDuplicates(["batch_id"])


def load_landed(store: CaseStore, landed: DataFrame) -> DataFrame:
    """Load landed batches into ``store``; one row per batch with its run and counters."""
    summary = incremental.load_batches(store, L.parse_landed(landed), _landed_batches(landed))
    return summary.select(
        "batch_id", "batch_name", "etl_run_id", "rows_extracted", "rows_loaded", "rows_skipped",
        "rows_errored", "status",
    )


def load_case_batches(spark: SparkSession, root: str) -> DataFrame:
    """Incremental load of the landed batches over the tables stored in ``root``.

    A new store is layered over ``root``: the stored tables are read as they
    are and the new rows and runs are written to the store's own folder.
    """
    store = CaseStore(spark, work_folder(spark, "case-store"), base=root)
    return load_landed(store, L.read_landed(spark, root))


def finish_load(store: CaseStore, landed: DataFrame) -> DataFrame:
    """Load the landed batches that no complete run of ``store`` has loaded yet."""
    done = store.own_runs().where(F.col("status") == "complete").select("batch_id")
    return load_landed(store, reliable_checkpoint(landed.join(done, "batch_id", "left_anti")))


class LoadStopped(Exception):
    """A load that was told to stop while it wrote its rows."""


class StoppingStore(CaseStore):
    """A store whose loads stop once their report rows are written."""

    def append(self, name: str, df: DataFrame) -> None:
        super().append(name, df)
        raise LoadStopped(name)


def resume_stopped_load(spark: SparkSession, root: str, stop_batch: int | None = None) -> DataFrame:
    """Rehearse a restart: a load stops in ``stop_batch``, by default the middle
    batch, and a second one finishes it. Returns every run of both loads."""
    landed = L.read_landed(spark, root)
    if stop_batch is None:
        middle = F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY batch_id)").cast("long")
        stop_batch = landed.select("batch_id").distinct().agg(middle).first()[0]
    folder = work_folder(spark, "case-store")
    store = CaseStore(spark, folder, base=root)
    load_landed(store, landed.where(F.col("batch_id") < stop_batch))
    try:
        load_landed(StoppingStore(spark, folder, base=root), landed.where(F.col("batch_id") == stop_batch))
    except LoadStopped:
        finish_load(store, landed)
    attempt = F.row_number().over(Window.partitionBy("batch_id").orderBy("etl_run_id"))
    return store.own_runs().select(
        "batch_id", attempt.alias("attempt"), "etl_run_id", "status", *incremental.COUNTERS, "error_message"
    )


def rebuild_case_tables(spark: SparkSession, root: str) -> DataFrame:
    """Full run: reset the five tables, load every landed batch, count the rows."""
    store = CaseStore(spark, work_folder(spark, "case-store"), base=root).reset()
    load_landed(store, L.read_landed(spark, root))
    return table_counts(store)


def table_counts(store: CaseStore) -> DataFrame:
    counts = None
    for name in CaseStore.TABLES:
        one = store.table(name).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows"
        )
        counts = one if counts is None else counts.unionByName(one)
    return counts


def unnest_api_pages(spark: SparkSession, root: str, stops: str | None = None) -> DataFrame:
    """The reports of every fetch. Where and why each fetch stopped is written to the
    folder ``stops``, by default a new one."""
    pages = P.read_pages(spark, root)
    P.fetch_cutoffs(pages).select("fetch_id", "pages_taken", "stop_reason").write.parquet(
        stops or work_folder(spark, "fetch-stops"))
    return P.unnest_api_pages(pages)


def fetch_stop_reasons(spark: SparkSession, root: str) -> DataFrame:
    return P.fetch_stop_reasons(P.read_pages(spark, root))


def load_topup(store: CaseStore, pages: DataFrame, terms: DataFrame, list_name: str = "topup") -> DataFrame:
    """Load every fetch of the ``list_name`` terms as one run, in fetch order.

    Records are the fetch's unnested page reports in position order; a fetch
    yielding nothing still gets a run with zero counters. Each fetch's stopping
    page and reason are written beside the store's tables.
    """
    chosen = terms.where(F.col("list_name") == list_name).select("term_id", "brand")
    fetch_pages = pages.join(chosen.select("term_id"), "term_id", "left_semi")
    stops = P.fetch_cutoffs(fetch_pages)
    stops.write.mode("append").parquet(f"{store.root}/fetch_stops")
    batches = stops.select("fetch_id", "term_id").join(chosen, "term_id")
    records = P.unnest_pages(fetch_pages).withColumn("payload", F.to_json("v"))
    parsed = normalize.parse_records(records, keep=["fetch_id", "position", "payload"], text_col="payload")
    summary = incremental.load_batches(store, parsed, batches, batch="fetch_id", pos="position", label="brand")
    return summary.select(
        "fetch_id", "term_id", "brand", "etl_run_id", "rows_extracted", "rows_loaded", "rows_skipped",
        "rows_errored", "status",
    )


def topup_load_from_pages(spark: SparkSession, root: str) -> DataFrame:
    store = CaseStore(spark, work_folder(spark, "case-store"), base=root)
    return load_topup(store, P.read_pages(spark, root), read_table(spark, root, "search_terms"))


def _landed_v(spark: SparkSession, root: str) -> DataFrame:
    landed = L.spread(L.read_landed(spark, root)).dropDuplicates(L.RECORD_KEYS)
    return L.with_variant(landed)


def raw_field_profile(spark: SparkSession, root: str) -> DataFrame:
    return LA.raw_field_profile(_landed_v(spark, root))


def date_quality_by_batch(spark: SparkSession, root: str) -> DataFrame:
    return LA.date_quality_by_batch(_parsed(spark, root))


def term_yield(spark: SparkSession, root: str) -> DataFrame:
    return LA.term_yield(_classified(spark, root))


def ignored_newer_versions(spark: SparkSession, root: str) -> DataFrame:
    return LA.ignored_newer_versions(_classified(spark, root))


def search_reports_by_term(spark: SparkSession, root: str) -> DataFrame:
    return LA.search_reports(_landed_v(spark, root), read_table(spark, root, "search_terms"))


def indexed_report_search(spark: SparkSession, root: str) -> DataFrame:
    """The reports of each search term by an index of the names in all landed
    batches; later searches and batches can go on with the same index."""
    index = NameIndex(spark, work_folder(spark, "name-index"))
    index.add_batches(L.read_landed(spark, root))
    return index.search(read_table(spark, root, "search_terms"))


def archive_raw_batches(spark: SparkSession, root: str) -> DataFrame:
    """Archive every landed batch as one JSON array per batch folder."""
    return archive.archive_batches(L.read_landed(spark, root), work_folder(spark, "raw-archive"))
