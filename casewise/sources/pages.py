"""The fetch log of a paged search service, turned into ordered report lists.

Each fetch asks for pages 0, 1, ... of 100 reports. A page's result is the
``results`` list of its lowest-numbered attempt that returned HTTP 200; a page
without such an attempt failed. A fetch takes pages from 0 upward and stops
before the first page that failed or came back empty, and after page 9. A
short page does not stop it. Everything here is per-fetch grouping over a log
of at most a few rows per page, so it shuffles only on ``fetch_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.functions import variant as V
from casewise.session import accept_repeated_keys
from casewise.sources.store import read_table

PAGE_SIZE = 100
MAX_PAGES = 10


def read_pages(spark: SparkSession, root: str) -> DataFrame:
    accept_repeated_keys(spark)
    return read_table(spark, root, "api_pages")


def page_results(pages: DataFrame) -> DataFrame:
    """Per (fetch_id, page_no) with a 200 attempt: the results list of the
    lowest such attempt, as ``array<variant>`` (empty when it has none)."""
    ok = pages.where(F.col("http_status") == 200)
    first = ok.groupBy("fetch_id", "page_no").agg(F.min_by("body", "attempt").alias("body"))
    results = F.try_variant_get(F.try_parse_json("body"), "$.results", "array<variant>")
    return first.select("fetch_id", "page_no", F.coalesce(results, F.array().cast("array<variant>")).alias("results"))


def fetch_cutoffs(pages: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Per fetch: term, ``pages_taken`` and ``stop_reason`` (cap, empty, failed
    or missing), with attempt counts."""
    results = page_results(pages)
    good = results.where(F.size("results") > 0).where(F.col("page_no") < max_pages)
    good_sets = good.groupBy("fetch_id").agg(F.collect_set("page_no").alias("_good"))
    per_fetch = pages.groupBy("fetch_id").agg(
        F.min("term_id").alias("term_id"),
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("http_status") == 429).alias("rate_limited"),
    )
    # the first page number not among the fetch's good pages (at most 10 values)
    taken = F.coalesce(
        F.array_min(F.filter(F.sequence(F.lit(0), F.lit(max_pages)),
                             lambda p: ~F.array_contains(F.coalesce("_good", F.array().cast("array<int>")), p))),
        F.lit(max_pages),
    )
    cut = per_fetch.join(good_sets, "fetch_id", "left").select(
        "fetch_id", "term_id", "attempts", "rate_limited", taken.cast("int").alias("pages_taken")
    )
    page_state = pages.groupBy("fetch_id", "page_no").agg(
        F.count_if(F.col("http_status") == 404).alias("_n404"),
        F.count_if(F.col("http_status") == 200).alias("_n200"),
    ).join(results.select("fetch_id", "page_no", F.size("results").alias("_size")), ["fetch_id", "page_no"], "left")
    stop = cut.join(
        page_state.withColumnRenamed("page_no", "pages_taken"), ["fetch_id", "pages_taken"], "left"
    )
    reason = (
        F.when(F.col("pages_taken") >= max_pages, F.lit("cap"))
        .when(((F.col("_n200") > 0) & (F.col("_size") == 0)) | (F.col("_n404") > 0), F.lit("empty"))
        .when(F.col("_n200").isNotNull(), F.lit("failed"))
        .otherwise(F.lit("missing"))
    )
    return stop.select("fetch_id", "term_id", "pages_taken", "attempts", "rate_limited", reason.alias("stop_reason"))


def unnest_pages(pages: DataFrame, page_size: int = PAGE_SIZE, max_pages: int = MAX_PAGES) -> DataFrame:
    """One row per report of each fetch's taken pages: fetch_id, term_id,
    page_no, position (page * page_size + index), the report as variant ``v``."""
    cut = fetch_cutoffs(pages, max_pages).select("fetch_id", "term_id", "pages_taken")
    taken = page_results(pages).join(cut, "fetch_id").where(F.col("page_no") < F.col("pages_taken"))
    return taken.select(
        "fetch_id", "term_id", "page_no", F.posexplode("results").alias("_i", "v")
    ).select(
        "fetch_id", "term_id", "page_no",
        (F.col("page_no").cast("long") * page_size + F.col("_i")).alias("position"), "v",
    )


def unnest_api_pages(pages: DataFrame) -> DataFrame:
    """The ordered report list of every fetch, with id text and JSON text."""
    v = F.col("v")
    return unnest_pages(pages).select(
        "fetch_id", "term_id", "page_no", "position",
        F.when(V.is_object(v), V.id_text(V.field(v, "$.safetyreportid"))).alias("safety_report_id"),
        F.to_json(v).alias("record"),
    )


def fetch_stop_reasons(pages: DataFrame) -> DataFrame:
    cut = fetch_cutoffs(pages)
    counts = unnest_pages(pages).groupBy("fetch_id").agg(F.count(F.lit(1)).alias("reports"))
    return cut.join(counts, "fetch_id", "left").select(
        "fetch_id", "term_id", "pages_taken", F.coalesce("reports", F.lit(0).cast("long")).alias("reports"),
        "attempts", "rate_limited", "stop_reason",
    )
