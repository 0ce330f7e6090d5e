"""Language identification with string kernels.

Two texts are compared by the character n-grams that occur in both, of several
lengths at once (the blended spectrum), each counted once per text. The kernel
of texts x and y is the number of shared n-grams over the root of the product
of their numbers. Some training texts serve as landmarks, so that a text is
described by its kernel with each landmark (the Nyström approximation), and a
kernel ridge regression per language learns to tell that language from the rest.

N-grams are taken over UTF-8 bytes and hashed to ``BUCKETS`` places. A text's
scores are a product of its presence row with the landmarks' rows and the
regression's weights; the two matrices are multiplied once, after fitting, and
whole batches of presence rows are scored with the product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casewise.llm import words as W

NGRAM_BYTES = (1, 2, 3, 4)
BUCKETS = 1 << 15
LANDMARKS = 200
RIDGE = 1e-3
#: The model is fitted on at most so many texts per language and in all.
ROWS_PER_LANGUAGE = 300
TRAINING_ROWS = 6000
UNDETERMINED = "und"

_LETTER = regex.compile(r"\p{L}")
_BATCH = 128
#: Letters and non-ASCII bytes stay, in lower case; anything else is a gap.
_LETTERS = W.lower_ascii_table(bytes(c for c in range(128) if not chr(c).isalpha()))


def _presence(texts: pa.Array) -> np.ndarray:
    """A row per text with 1 for each n-gram that it has."""
    data, offsets = W.text_bytes(texts)
    data = _LETTERS[data].astype(np.uint32)
    rows = np.zeros((len(texts), BUCKETS), np.float32)
    for row, a, b in zip(rows, offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        x = data[a:b]
        code = x
        for n in NGRAM_BYTES:
            if len(x) < n:
                break
            if n > 1:
                code = (code[:-1] << np.uint32(8)) | x[n - 1 :]
            row[(code * np.uint32(0x9E3779B1) + np.uint32(n * 0x32BE5AB)) >> np.uint32(17)] = 1
    return rows


def _norms(rows: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))


@dataclass
class LanguageModel:
    """Weights per n-gram bucket and language; ``languages`` in alphabetical order."""

    languages: list[str]
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        rows = _presence(texts)
        return rows @ self.weights / _norms(rows)


def _packed_presence(texts: pa.Array) -> np.ndarray:
    """The presence rows of any number of texts, a bit for each n-gram."""
    parts = [np.packbits(_presence(texts.slice(a, _BATCH)) > 0, axis=1) for a in range(0, len(texts), _BATCH)]
    return np.concatenate([np.zeros((0, BUCKETS // 8), np.uint8), *parts])


def fit_texts(texts: list[str], labels: list[str], landmarks: int = LANDMARKS, ridge: float = RIDGE) -> LanguageModel:
    """The model of a few texts at hand."""
    return _fit(_packed_presence(pa.array(texts, pa.large_string())), labels, landmarks, ridge)


def fit(sample: DataFrame, landmarks: int = LANDMARKS, ridge: float = RIDGE) -> LanguageModel:
    """The model of the texts in :func:`training_sample`. Tasks find their n-grams, so
    that 4 KB of each text reach the driver, however long it is."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in W.slices(batches, "text"):
            bits = pa.array([r.tobytes() for r in _packed_presence(part.column(1))], pa.binary())
            yield pa.RecordBatch.from_arrays([part.column(0), bits, part.column(2)], names=["order", "bits", "lang"])

    rows = sample.select("order", "text", "lang").mapInArrow(run, "order struct<hash:long,id:string>, bits binary, lang string")
    found = sorted(rows.collect(), key=lambda r: r.order)  # as many as the sample allows
    bits = np.frombuffer(b"".join(r.bits for r in found), np.uint8).reshape(-1, BUCKETS // 8)
    return _fit(bits, [r.lang for r in found], landmarks, ridge)


def _fit(bits: np.ndarray, labels: list[str], landmarks: int, ridge: float) -> LanguageModel:
    """Kernel ridge regressions, one against the rest for each label."""
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32))

    def presence(rows: np.ndarray) -> np.ndarray:
        return np.unpackbits(rows, axis=1).astype(np.float32)

    # landmarks are spread over the texts as given, which are in random order
    marks = presence(bits[np.unique(np.linspace(0, len(bits) - 1, landmarks).astype(int))])
    marks /= _norms(marks)
    kernels = []
    for first in range(0, len(bits), _BATCH):
        rows = presence(bits[first : first + _BATCH])
        kernels.append(rows @ marks.T / _norms(rows))
    k = np.concatenate(kernels).astype(np.float64)
    among = (marks @ marks.T).astype(np.float64)
    targets = np.array([[x == y for y in languages] for x in labels], np.float64)
    # languages weigh the same, however many texts each has
    weight = (targets / targets.sum(axis=0)).sum(axis=1, keepdims=True) * len(labels) / len(languages)
    solved = np.linalg.lstsq(
        k.T @ (weight * k) + ridge * len(labels) * (among + 1e-6 * np.eye(len(among))), k.T @ (weight * targets), rcond=None)[0]
    return LanguageModel(languages, marks.T @ solved.astype(np.float32))


def has_letters(text: str = "text") -> Column:
    """Whether a text has a letter; without one, its language cannot be told."""
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def training_sample(docs: DataFrame, train: Column, doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
                    per_language: int = ROWS_PER_LANGUAGE, rows: int = TRAINING_ROWS) -> DataFrame:
    """(order, text, lang) to fit on: of the rows where ``train`` holds, the first
    ``per_language`` of each label by a hash of their id, ``rows`` in all. Of
    rows that share an id one counts. With more than ``rows`` labels, the most
    frequent ones are learned."""
    order = F.xxhash64(doc_id, F.lit("language sample"))
    labelled = docs.where(train & F.col(lang).isNotNull() & F.col(doc_id).isNotNull())
    ids = labelled.select(F.col(doc_id).alias("_id"), F.col(lang).alias("_lang"), order.alias("_order")).distinct()
    sizes = ids.groupBy("_lang").agg(F.count(F.lit(1)).alias("_n")).orderBy(F.desc("_n"), "_lang").limit(rows)
    # hashes are spread evenly, so the first of a label lie below twice their share and
    # some; a common label then brings no more rows to its ranking than a rare one
    share = F.col("_order") / 2.0**64 + 0.5
    chosen = (
        ids.join(F.broadcast(sizes), "_lang").where(share * F.col("_n") <= 2 * per_language + 100)
        .withColumn("_rank", F.row_number().over(Window.partitionBy("_lang").orderBy("_order", "_id")))
        .where(F.col("_rank") <= per_language).orderBy("_rank", "_order").limit(rows).select("_id").distinct())
    one = F.min(F.struct(F.xxhash64(text).alias("hash"), F.col(text).alias("text"), F.col(lang).alias("lang")))
    return (
        labelled.where(has_letters(text)).select(F.col(doc_id).alias("_id"), text, lang)
        .join(F.broadcast(chosen), "_id").groupBy("_id").agg(one.alias("_one"))
        .select(F.struct(F.xxhash64("_id", F.lit("language sample")).alias("hash"), F.col("_id").cast("string").alias("id")).alias("order"),
                "_one.text", "_one.lang"))


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``lang_score`` (0 to 1).

    The score is the regression's output for the chosen language, cut to 0 and 1.
    A missing text, or one without any letter, is ``und`` with score 0, as is
    every text when the model has no language. Ties go to the first language in
    alphabetical order. Columns with these names are replaced.
    """
    kept = docs.drop("lang_pred", "lang_score")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = kept.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("lang_score")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages = np.array(shared.value.languages + [UNDETERMINED], object)
        for part in W.slices(batches, text):
            texts = part.column(part.schema.names.index(text))
            lettered = np.array([bool(x and _LETTER.search(x)) for x in texts.to_pylist()])
            best = np.full(part.num_rows, len(languages) - 1)
            score = np.zeros(part.num_rows)
            if len(languages) > 1:
                for first in range(0, part.num_rows, _BATCH):
                    scores = shared.value.scores(texts.slice(first, _BATCH))
                    best[first : first + _BATCH] = scores.argmax(axis=1)
                    score[first : first + _BATCH] = np.clip(scores.max(axis=1), 0, 1)
                best[~lettered], score[~lettered] = len(languages) - 1, 0
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.array(languages[best], pa.string()), pa.array(score)], names=schema.names)

    return kept.mapInArrow(run, schema)
