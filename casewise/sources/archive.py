"""Raw archives: each landed batch saved unmodified as one JSON array.

A batch's payloads are written in record order as the elements of one JSON array
in one file, in a folder named by the batch. The file is written and read record
by record, never as one value, so a batch may have any size; one task writes it,
as it is one file. A payload that is not valid JSON is kept as a JSON string.
Archiving a batch again replaces that batch only.

Payloads may span lines, so elements are parted by a run of white space of their
own. A valid payload that has this very run between its tokens gets a plain line
break there; every other payload reads back character by character.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casewise.sources.landed import RECORD_KEYS, with_variant

#: White space after each element.
_BREAK = "\n\r\t\r\n"
#: White space before an element that holds malformed text as a JSON string.
_MALFORMED = "\r\t\r"


def array_elements(records: DataFrame) -> DataFrame:
    """The JSON ``element`` of every distinct record, those of a batch name in one task and in order."""
    listed = F.to_json(F.array("payload"))  # ["<escaped text>"]
    element = F.when(F.col("v").isNotNull(), F.replace("payload", F.lit(_BREAK), F.lit("\n"))).otherwise(
        F.concat(F.lit(_MALFORMED), F.substring(listed, F.lit(2), F.length(listed) - 2))
    )
    # the texts are shuffled and sorted once: copies are told in the very order in which records are written
    copies = Window.partitionBy("batch_name", "batch_id", "record_pos").orderBy("record_pos")
    return (
        with_variant(records).select("batch_name", *RECORD_KEYS, element.alias("element"))
        .repartition("batch_name")
        .withColumn("_copy", F.row_number().over(copies)).where("_copy = 1")
    )


def archive_batches(landed: DataFrame, path: str) -> DataFrame:
    """Write every batch of ``landed`` as one JSON array file under
    ``path/batch_name=<name>/`` and return (batch_id, batch_name, records)."""
    records = landed.select("batch_id", "batch_name", "record_pos", "payload")
    bounds = records.dropDuplicates(RECORD_KEYS).groupBy("batch_id", "batch_name").agg(
        F.min("record_pos").alias("_first"), F.max("record_pos").alias("_last"), F.count(F.lit(1)).alias("records")
    )
    # one row per batch
    lines = array_elements(records).join(F.broadcast(bounds.select("batch_id", "_first", "_last")), "batch_id").select(
        "batch_name", *RECORD_KEYS,
        F.concat(
            F.when(F.col("record_pos") == F.col("_first"), "[").otherwise(" "),
            "element",
            F.when(F.col("record_pos") == F.col("_last"), "]").otherwise(","),
        ).alias("value"),
    )
    (
        lines.sortWithinPartitions("batch_name", *RECORD_KEYS)
        .select("value", "batch_name")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("lineSep", _BREAK)
        .partitionBy("batch_name")
        .text(path)
    )
    return bounds.select("batch_id", "batch_name", "records")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Archived batches back as (batch_name, record_pos, payload), with positions
    counted from 0 and every payload as it was landed."""
    lines = spark.read.schema("value string, batch_name string").option("lineSep", _BREAK).text(path).select(
        "batch_name",
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_line"),
        F.substring("value", F.lit(2), F.length("value") - 2).alias("_element"),
    )
    text = F.get(F.from_json(F.concat(F.lit("["), "_element", F.lit("]")), "array<string>"), F.lit(0))
    return lines.select(
        "batch_name",
        (F.row_number().over(Window.partitionBy("batch_name").orderBy("_block", "_line")) - 1).alias("record_pos"),
        F.when(F.col("_element").startswith(_MALFORMED), text).otherwise(F.col("_element")).alias("payload"),
    )
