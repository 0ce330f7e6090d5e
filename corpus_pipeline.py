"""From raw documents to a training mix, in stages.

Each stage takes the documents that the one before it kept. Its result is
written and read again, so that a lost executor or a stopped run costs one
stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.llm import decontamination, language, mixing, personal_data, simhash
from casewise.session import work_folder


def keep_identified_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose language can be told; those without any letter go. Those that
    do not state their language get the one that the model tells.

    If no document states its language, there is nothing to tell languages by,
    and all documents with letters stay."""
    model = language.fit(language.training_sample(docs, F.lit(True)))
    if not model.languages:
        return docs.where(language.has_letters())
    known = language.identify(docs, model).where(F.col("lang_pred") != language.UNDETERMINED)
    return known.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.drop_near_duplicates(docs)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without passages of the benchmark; those that mostly consist of them go."""
    return decontamination.remove_benchmark_text(docs, spark.read.parquet(f"{root.rstrip('/')}/benchmark.parquet"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return personal_data.redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The training mix, with a row for each time that a document is taken."""
    return mixing.mix(docs)


STAGES = [
    ("language identification", keep_identified_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", remove_benchmark_text),
    ("personal data", redact_personal_data),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents below ``root``."""
    docs = spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")
    folder = work_folder(spark, "corpus")
    for n, (_, stage) in enumerate(STAGES):
        made = stage(spark, docs, root)
        made.write.parquet(f"{folder}/{n}")
        docs = spark.read.schema(made.schema).parquet(f"{folder}/{n}")
    return docs
