"""How likely a report is serious, judged by its patient, drugs and reactions."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewise.session import reliable_checkpoint
from casewise.sources.store import CaseTables


def held_out(report_id: Column) -> Column:
    """Reports that only serve to measure a model: those whose id ends in 7."""
    return report_id.endswith("7")


def traits(tables: CaseTables) -> DataFrame:
    """Per report the set of its traits as text: sex, age by decade, weight by 20 kg,
    drugs by role, number of drugs and of reactions, and reaction terms. A missing
    value is a trait too; the seriousness flags and outcomes are none."""

    def trait(kind: str, *values: Column) -> Column:
        return F.concat_ws(":", F.lit(kind), *[F.coalesce(v.cast("string"), F.lit("?")) for v in values])

    def of(rows: DataFrame, *found: Column) -> DataFrame:
        return rows.select("safety_report_id", F.explode(F.array(*found)).alias("trait"))

    def how_many(rows: DataFrame, kind: str) -> DataFrame:
        counted = rows.groupBy("safety_report_id").agg(F.count(F.lit(1)).alias("n"))
        return of(counted, trait(kind, F.floor(F.log2("n"))))

    c = F.col
    found = (
        of(tables.patients, trait("sex", c("sex")), trait("age", F.floor(c("age_years") / 10)),
           trait("weight", F.floor(c("weight_kg") / 20)))
        .union(of(tables.drugs, trait("drug", c("drug_role"), F.lower("generic_name")),
                  trait("indication", F.lower("indication"))))
        .union(of(tables.reactions, trait("reaction", F.lower("reaction_term"))))
        .union(how_many(tables.drugs, "drugs"))
        .union(how_many(tables.reactions, "reactions"))
    )
    return found.groupBy("safety_report_id").agg(F.collect_set("trait").alias("traits"))


def seriousness_risk(tables: CaseTables, features: int = 1 << 18, penalty: float = 0.01) -> DataFrame:
    """``safety_report_id``, ``serious`` and a ``score`` from 0 to 1 for every stored report.

    A logistic regression over hashed traits learns from the reports that are not
    held out and whose ``serious`` is known; without any, every score is 0.5.
    """
    labelled = tables.reports.select("safety_report_id", "serious").join(traits(tables), "safety_report_id", "left")
    listed = labelled.withColumn("traits", F.coalesce("traits", F.array().cast("array<string>")))
    hashed = HashingTF(inputCol="traits", outputCol="features", numFeatures=features, binary=True).transform(listed)
    hashed = reliable_checkpoint(hashed.select("safety_report_id", "serious", "features"))
    known = hashed.where(F.col("serious").isNotNull() & ~held_out(F.col("safety_report_id")))
    if known.isEmpty():
        return hashed.select("safety_report_id", "serious", F.lit(0.5).alias("score"))
    model = LogisticRegression(maxIter=30, regParam=penalty, standardization=False).fit(
        known.select("features", F.col("serious").cast("double").alias("label")))
    scored = model.transform(hashed)
    return scored.select("safety_report_id", "serious", vector_to_array("probability")[1].alias("score"))


def held_out_auc(scored: DataFrame) -> float | None:
    """Area under the ROC curve over the held-out reports; None unless both kinds are there."""
    judged = scored.where(held_out(F.col("safety_report_id")) & F.col("serious").isNotNull()).select(
        F.col("serious").cast("double").alias("label"), "score")
    if judged.select("label").distinct().count() < 2:
        return None
    return BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(judged)
