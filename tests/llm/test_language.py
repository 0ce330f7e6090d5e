"""Language identification: accuracy on texts that took no part in fitting."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from casewise.llm import language

VOCABULARY = {
    "de": "der die und nicht ein eine ist wir haben über auch nach schön größe straße werden könnte zwischen",
    "en": "the and not one is we have about also after nice size street become could between which where",
    "ru": "и не один мы есть имеем также после красивый размер улица стать между который где",
}


def texts(n: int, seed: int) -> list[tuple[str, str]]:
    rng = random.Random(seed)
    return [(lang, " ".join(rng.choices(VOCABULARY[lang].split(), k=rng.randrange(4, 30)))) for lang in VOCABULARY for _ in range(n)]


def sampled(sample) -> tuple[list[str], list[str]]:
    rows = sample.collect()
    return [r.text for r in rows], [r.lang for r in rows]


def test_held_out_texts_are_told_apart(spark):
    docs = spark.createDataFrame([(i, *x) for i, x in enumerate(texts(60, 8))], "doc_id long, lang string, text string")
    model = language.fit(language.training_sample(docs, F.lit(True)))
    assert model.languages == ["de", "en", "ru"]
    new = spark.createDataFrame(texts(50, 9), "lang string, text string")
    found = language.identify(new, model).collect()
    assert len(found) == 150 and all(0 <= r.lang_score <= 1 for r in found)
    assert sum(r.lang == r.lang_pred for r in found) >= 0.97 * len(found)


def test_texts_without_letters_are_undetermined(spark):
    model = language.fit_texts([t for _, t in texts(20, 10)], [x for x, _ in texts(20, 10)])
    rows = [(None, "a"), ("", "b"), ("12 + 3 = _15_", "c"), ("улица " * 100_000, "d")]
    found = language.identify(spark.createDataFrame(rows, "text string, lang_pred string"), model).collect()
    assert sorted((r.text or "")[:2] + r.lang_pred for r in found) == sorted(["und", "und", "12und", "улru"])


def test_the_sample_is_bounded_and_leaves_out_what_is_held_out(spark):
    rows = [(i, *x) for i, x in enumerate(texts(30, 11))] + [(None, "de", "der die"), (500, None, "ohne"), (501, "de", None)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    sample, labels = sampled(language.training_sample(docs, F.col("doc_id") % 2 == 0, per_language=7))
    assert len(sample) == len(labels) <= 21 and set(labels) == set(VOCABULARY)
    held_out = {t for i, _, t in rows if i is not None and i % 2}
    assert not held_out & set(sample)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([], "doc_id long, lang string, text string")
    model = language.fit(language.training_sample(docs, F.lit(True)))
    found = language.identify(spark.createDataFrame([("some text",)], "text string"), model).first()
    assert (found.lang_pred, found.lang_score) == ("und", 0.0)


def test_an_id_with_many_rows_gives_one_text(spark):
    rows = [(i, *x) for i, x in enumerate(texts(20, 12))] + [(7, "de", f"der die und {i}") for i in range(500)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    sample, labels = sampled(language.training_sample(docs, F.lit(True), per_language=20))
    assert len(sample) == 60 and all(labels.count(x) == 20 for x in VOCABULARY)


def test_a_common_language_gives_its_first_texts_and_no_more(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 400 == 0, "en").otherwise("de").alias("lang"),
                                      F.concat(F.lit("text "), "id").alias("text"))
    order = F.xxhash64("doc_id", F.lit("language sample"))
    first = [r.text for r in docs.where("lang = 'de'").orderBy(order).limit(30).collect()]
    texts, labels = sampled(language.training_sample(docs, F.lit(True), per_language=30))
    assert labels.count("en") == 30 and sorted(t for t, x in zip(texts, labels, strict=True) if x == "de") == sorted(first)
