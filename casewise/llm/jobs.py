"""Corpus jobs over a folder of tables, ``job(spark, root)``.

Each applies one operator with its production settings to a whole table and
returns its full result in a compact form: ids, counts, digests and scores.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.llm import (
    decontamination, html_layout, language, maxent, mixing, personal_data, simhash, topk_search, url_rules,
    vector_links, web_archive, whitening)


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")


def fold(doc_id: str, folds: int) -> Column:
    """Number of the part, from 0, that a document belongs to by its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds, F.lit(0))


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """The training mix of all documents: which are taken, how often and when."""
    return mixing.mix(read(spark, root, "documents"), columns=["doc_id", "source"])


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    return simhash.near_duplicates(read(spark, root, "documents").select("doc_id", "text")).select(
        "doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of each document, learned from two thirds of them."""
    docs = read(spark, root, "documents")
    held_out = fold("doc_id", 3) == 1
    model = language.fit(language.training_sample(docs, ~held_out))
    return language.identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """How much benchmark text each document has, and from which items."""
    found = decontamination.benchmark_hits(
        read(spark, root, "documents").select("doc_id", "text"), read(spark, root, "benchmark"))
    n_hit = decontamination.hit_words()
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "hit_items"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def personal_data_report(spark: SparkSession, root: str) -> DataFrame:
    """Where each document has personal data, with counts of what its form gives away."""
    found = personal_data.find_personal_data(read(spark, root, "documents").select("doc_id", "text"))

    def listed(finds: Column) -> Column:
        return F.concat_ws(",", F.transform(finds, lambda x: F.concat_ws(":", x.kind, x.start, x.end)))

    by_form = F.filter("personal_data", lambda x: x.by_form)
    kinds = F.transform(by_form, lambda x: x.kind)
    return found.select(
        "doc_id",
        *[(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in personal_data.KINDS],
        F.sha2(listed(by_form), 256).alias("base_sha256"), listed(F.col("personal_data")).alias("spans"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to web archives and read every record back; payloads are
    checked against the digest that their record states."""
    packages = web_archive.write_archives(read(spark, root, "pages"), web_archive.archive_folder(spark))
    found = web_archive.read_archives(packages)
    stored = F.col("record_type") == "response"
    return found.select(
        "page_id", F.when(stored, F.octet_length("payload")).otherwise(F.col("payload_bytes")).cast("long").alias("payload_bytes"),
        F.when(stored, F.sha1("payload")).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type", "refers_to")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The visible text of each page."""
    return html_layout.extract_text(read(spark, root, "pages"))


#: Which language editions of the example sites are taken.
SITE_RULES = [
    url_rules.Rule("allow", "org", "/"),
    url_rules.Rule("block", "example.org", "/es/"),
    url_rules.Rule("block", "example.org", "/en/1"),
    url_rules.Rule("allow", "com", "/fr/"),
    url_rules.Rule("block", "com", "/de/"),
]


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL is allowed, and by which rule."""
    return url_rules.judge_urls(read(spark, root, "pages").select("page_id", "url"), SITE_RULES).select(
        "page_id", "host", "path", "rule", "verdict")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches of every fiftieth vector, in components of 1/256."""

    def whole(x: Column) -> Column:
        # floor() makes whole numbers of NaN and infinity, which must stay out
        scaled = x.cast("double") * 256
        return F.when(F.abs(scaled) < float("inf"), F.floor(scaled).cast("double"))

    vectors = read(spark, root, "embeddings").select("vec_id", F.transform("embedding", whole).alias("vector"))
    return topk_search.top_k(vectors, F.col("vec_id") % 50 == 0, 5)


def text_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document's text is by a language model of four fifths of them."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    held_out = fold("doc_id", 5) == 1
    return maxent.score_texts(docs, ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def linked_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Number of near duplicates of each vector within its label, and its group."""
    return vector_links.near_vectors(read(spark, root, "embeddings"), 0.93)


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The first 16 whitened components of each vector, in components of 1/64, a row for each."""
    vectors = read(spark, root, "embeddings").select("vec_id", whitening.grid("embedding", 64, 1_000_000).alias("vector"))
    found = whitening.whiten(vectors, 16)
    return found.select("*", F.posexplode("whitened").alias("at", "value")).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", F.col("value").alias("whitened"),
        F.get("explained", F.col("at")).alias("explained"), "identity_error")
