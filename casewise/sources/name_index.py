"""An index of the drug names in landed reports, for searches that parse no payload.

Two tables lie side by side, both in a folder per batch. ``reports`` tells which
reports give which brand or generic name. ``words`` has every word of every
different name with its position, so a search term is found as a run of words in
a row. Names are few next to reports: terms meet the words of names first, and
only the names found are looked up in ``reports``.

A batch that is added again overwrites its folders, so an addition that was
stopped is simply repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.operators.landing_audits import reported_names, smallest_ids, whole_words
from casewise.sources import landed as L

REPORTS = "kind string, name string, safety_report_id string, batch_id long"
WORDS = "kind string, word string, position int, name string, batch_id long"


def _words_of(name: str):
    return F.posexplode(F.split(name, " "))


class NameIndex:
    """The index in ``folder``; it may not exist yet."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{table}")

    def _write(self, table: str, rows: DataFrame) -> None:
        (rows.hint("rebalance", "batch_id").sortWithinPartitions("batch_id", *rows.columns[:2])
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id")
         .parquet(f"{self.folder}/{table}"))

    def add_batches(self, landed: DataFrame) -> None:
        """Index whole batches of landed records; the only time that their payloads are read.

        A batch whose reports are written but not yet its words may lack hits;
        repeating the addition completes it.
        """
        names = reported_names(L.with_variant(L.spread(landed)), "batch_id").select(
            "kind", whole_words(F.col("name")).alias("name"), "safety_report_id", "batch_id").distinct()
        self._write("reports", names)
        # the written reports give the words, so nothing is parsed again
        added = self._read("reports", REPORTS).join(landed.select("batch_id").distinct(), "batch_id", "left_semi")
        self._write("words", added.select("kind", "name", "batch_id").distinct().select(
            "kind", _words_of("name").alias("position", "word"), "name", "batch_id").select(
            "kind", "word", "position", "name", "batch_id"))

    def search(self, terms: DataFrame, cap: int = 1000) -> DataFrame:
        """The same reports as :func:`casewise.operators.landing_audits.search_reports` finds."""
        wanted = terms.select("term_id", F.inline(F.array(*[
            F.struct(F.lit(kind).alias("kind"), whole_words(F.col(kind)).alias("phrase")) for kind in ("brand", "generic")])))
        asked = wanted.select(
            "term_id", "kind", F.size(F.split("phrase", " ")).alias("length"), _words_of("phrase").alias("offset", "word"))
        names = (
            self._read("words", WORDS).drop("batch_id").distinct().join(asked, ["kind", "word"])
            .groupBy("term_id", "kind", "name", "length", (F.col("position") - F.col("offset")).alias("start"))
            .agg(F.count(F.lit(1)).alias("found")).where(F.col("found") == F.col("length"))
            .select("term_id", "kind", "name").distinct())
        return smallest_ids(self._read("reports", REPORTS).join(names, ["kind", "name"]), cap)
