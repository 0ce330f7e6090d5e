"""The corpus operators on odd rows, and the whole pipeline on small tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from casewise.llm import decontamination, language, maxent, mixing, personal_data, simhash
from casewise.session import reliable_checkpoint

COLUMNS = "doc_id long, text string, lang string, source string, id int, doc int, row int, n int, word int, tokens int, kind int"
ODD = [
    (None, None, None, None), (1, None, "en", "web"), (2, "", None, "web"), (3, "plain words here", "en", None),
    (3, "plain words here", "en", None), (None, "plain words here", "en", "web"), (4, "long " * 200_000, "en", "web"),
    (5, "\x00 � 漢字 \U0001f600", "zh", "web")]

OPERATORS = {
    "near duplicates": simhash.near_duplicates,
    "benchmark hits": lambda docs: decontamination.benchmark_hits(docs, docs.select(F.col("doc_id").alias("item_id"), "text", "n")),
    "personal data": personal_data.find_personal_data,
    "redaction": personal_data.redact,
    "language": lambda docs: language.identify(docs, language.fit(language.training_sample(docs, F.lit(True)))),
    "scores": lambda docs: maxent.score_texts(docs, F.lit(True)),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_and_clashing_names(spark, name):
    docs = spark.createDataFrame([(*r, *range(7)) for r in ODD], COLUMNS)
    found = OPERATORS[name](docs).collect()
    assert sorted(str(r.doc_id) for r in found) == sorted(str(r[0]) for r in ODD)
    assert {(r["id"], r["doc"], r["row"], r["n"], r["word"], r["tokens"], r["kind"]) for r in found} == {tuple(range(7))}
    assert OPERATORS[name](docs.limit(0)).count() == 0


def test_mix_of_odd_rows(spark):
    mixed = mixing.mix(spark.createDataFrame([(*r, *range(7)) for r in ODD], COLUMNS))
    assert mixed.columns[:11] == [c.split()[0] for c in COLUMNS.split(", ")]
    assert {tuple(r[4:11]) for r in mixed.collect()} == {tuple(range(7))}


def test_pipeline_keeps_clean_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small_dir)
        assert kept.columns == docs.columns, name
        assert 0.5 * docs.count() < kept.count() <= docs.count(), name
        docs = reliable_checkpoint(kept)
    mixed = corpus_pipeline.run(spark, small_dir)
    assert mixed.select("doc_id").distinct().join(docs.select("doc_id"), "doc_id", "left_anti").count() == 0
    assert mixed.count() > 0.5 * docs.count()


def test_documents_stay_when_none_states_its_language(spark):
    docs = spark.createDataFrame([(1, "plain words", None), (2, "12 + 3", None), (3, None, None), (4, "\u6f22\u5b57", None)], "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_identified_languages(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 4]
